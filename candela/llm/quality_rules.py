"""Quality rules: plain counts, and a sequence model that tells content lines from boilerplate.

A linear-chain conditional random field labels the lines of a text. It weighs
how a line looks (its length, symbols, digits, repeats) and which labels follow
each other, so a short heading inside prose stays content, and a sentence amid
menus does not save them. The most likely labels come from Viterbi decoding. A
text is kept if enough of its words stand in content lines.

The model learns from texts whose quality is known. All lines first take the label
of their text. But good texts hold some boilerplate and bad ones some content, so
each line is then relabelled by its looks, and the model is fitted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.shipping import ensure_package_on_workers
from candela.llm.arrays import find_words, mix, text_batches, text_bytes, word_hashes
from candela.llm.columns import map_texts

LEAST_WORDS = 50
MOST_REPEATED = 50        # percent of words in repeated three-word windows
CONTENT_SHARE = 0.5
TEXTS_LEARNED = 500       # of each quality, about
LINES_LEARNED = 200       # longer texts teach nothing
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_DIGITS = np.isin(np.arange(256), list(b"0123456789"))
_CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_MARKS = np.isin(np.arange(256), list(b".,;:!?"))
_STOPS = np.isin(np.arange(256), list(b".!?"))
FEATURES = 12


def _seen(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value stands earlier in its row, and whether it stands there more than once."""
    order = np.lexsort((values, rows))                      # stable: equal values keep their order
    same = np.r_[False, (rows[order][1:] == rows[order][:-1]) & (values[order][1:] == values[order][:-1])]
    earlier, repeated = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
    earlier[order] = same
    repeated[order] = same | np.r_[same[1:], False][:len(rows)]
    return earlier, repeated


def measure(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``COUNTS`` of each text; the features, text number and words of each line that has a word."""
    flat, offsets = text_bytes(column)
    counts = np.zeros((len(column), len(COUNTS)), np.int64)
    starts, ends, first = find_words(flat, offsets)
    if not len(starts):
        return counts, np.zeros((0, FEATURES)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    row_of_word = np.repeat(np.arange(len(column)), np.diff(first))
    counts[:, 0] = np.diff(first)

    hashes = word_hashes(flat, starts, ends)
    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        inside = row_of_word[2:] == row_of_word[:-2]
        windows = mix(mix(hashes[:-2]) + hashes[1:-1]) + hashes[2:]
        twice = np.zeros(len(windows), bool)
        twice[inside] = _seen(row_of_word[2:][inside], windows[inside])[1]
        for shift in range(3):
            repeated[shift:len(repeated) - 2 + shift] |= twice

    lines = np.unique(np.r_[offsets[:-1], np.flatnonzero(flat == 10) + 1])
    lines = lines[lines < len(flat)]
    words_before = np.r_[np.searchsorted(starts, lines), len(starts)]
    words = np.diff(words_before)
    characters = (flat & 0xC0) != 0x80

    def in_lines(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, lines, dtype=np.int64)

    blank = (flat == 32) | (flat >= 9) & (flat <= 13)
    chars, symbols = in_lines(characters & ~blank), in_lines(_SYMBOLS[flat])
    digits, capitals, marks = (in_lines(table[flat]) for table in (_DIGITS, _CAPITALS, _MARKS))
    row = np.searchsorted(offsets, lines, "right") - 1
    for k, values in ((1, chars), (2, symbols)):
        counts[:, k] = np.bincount(row, values, len(column))

    full = words > 0
    stop = np.r_[lines[1:], len(flat)]
    stop = stop - (flat[stop - 1] == 10)
    # two equal lines have the same length and content up to their line feed
    copied = _seen(row[full], word_hashes(flat, lines[full], stop[full]))[0]
    counts[:, 3] = np.bincount(row[full], copied, len(column))
    counts[:, 4] = np.bincount(row_of_word, repeated, len(column))

    n, row = words[full], row[full]
    last_char = flat[ends[words_before[1:][full] - 1] - 1]
    per_word = [x[full] / n for x in (symbols, capitals, marks)]
    features = np.column_stack([
        np.ones(len(n)), np.log1p(n) / 3, np.minimum(per_word[0], 2), per_word[0] > 0.3, np.minimum(per_word[1], 2),
        np.minimum(per_word[2], 2), digits[full] / chars[full], np.minimum(chars[full] / n / 10, 3), _STOPS[last_char],
        copied, np.add.reduceat(repeated, words_before[:-1][full], dtype=np.int64) / n, n == 1])
    return counts, features, row, n


class Chains:
    """Line sequences of many texts, walked side by side: step t takes the t-th line of every text that has one."""

    def __init__(self, rows: np.ndarray):
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]]) if len(rows) else np.zeros(0, np.int64)
        length = np.diff(np.r_[starts, len(rows)])
        order = np.argsort(-length, kind="stable")
        self.starts, self.length = starts[order], length[order]
        running = np.searchsorted(-self.length, -np.arange(self.length.max(initial=0)), "left")
        self.steps = [self.starts[:k] + t for t, k in enumerate(running)]
        self.ends = self.starts + self.length - 1

    def forward(self, own: np.ndarray, follow: np.ndarray, add) -> np.ndarray:
        """Score of all ways to reach each label of each line, joined by ``add`` (a log sum or a maximum)."""
        out = own.copy()
        for at in self.steps[1:]:
            out[at] += add(out[at - 1][:, :, None] + follow, axis=1)
        return out

    def backward(self, own: np.ndarray, follow: np.ndarray, add) -> np.ndarray:
        out = np.zeros_like(own)
        for at in self.steps[:0:-1]:
            out[at - 1] = add(follow + (own[at] + out[at])[:, None, :], axis=2)
        return out


def decode(features: np.ndarray, rows: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The most likely labels of all lines (1: content)."""
    weights, follow = model
    own = np.column_stack([np.zeros(len(rows)), features @ weights])
    # a label is on the best path if the best way through it is the best way of all
    chains = Chains(rows)
    best = chains.forward(own, follow, np.max) + chains.backward(own, follow, np.max)
    return (best[:, 1] >= best[:, 0]).astype(np.int64)


def fit(features: np.ndarray, rows: np.ndarray, labels: np.ndarray, turns: int = 120) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the features for content, and scores of label pairs, of greatest likelihood (with a small penalty)."""
    chains, pairs = Chains(rows), np.flatnonzero(rows[1:] == rows[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[pairs], labels[pairs + 1]), 1)
    x = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for turn in range(1, turns + 1):
        weights, follow = x[:-4], x[-4:].reshape(2, 2)
        own = np.column_stack([np.zeros(len(rows)), features @ weights])
        ahead, behind = (way(own, follow, np.logaddexp.reduce) for way in (chains.forward, chains.backward))
        total = np.empty(len(rows))
        for start, length, value in zip(chains.starts, chains.length, np.logaddexp.reduce(ahead[chains.ends], axis=1)):
            total[start:start + length] = value
        content = np.exp(ahead[:, 1] + behind[:, 1] - total)
        both = np.exp(ahead[pairs][:, :, None] + follow + (own + behind)[pairs + 1][:, None, :] - total[pairs, None, None])
        slope = np.r_[features.T @ (labels - content), (seen - both.sum(axis=0)).ravel()] / len(rows) - 1e-3 * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        x = x + 0.15 * (mean / (1 - 0.9 ** turn)) / (np.sqrt(square / (1 - 0.99 ** turn)) + 1e-8)
    return x[:-4], x[-4:].reshape(2, 2)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, most=1 << 20):
        _, features, rows, _ = measure(batch.column("text"))
        good = batch.column("good").to_numpy(zero_copy_only=False)
        found = [(bool(good[i]), features[rows == i]) for i in np.unique(rows)]
        found = [(g, x) for g, x in found if len(x) <= LINES_LEARNED]
        yield pa.record_batch([pa.array([g for g, _ in found], pa.bool_()), pa.array([x.tobytes() for _, x in found], pa.binary())],
                              names=["good", "lines"])


def train(docs: DataFrame, labels: DataFrame, texts: int = TEXTS_LEARNED) -> tuple[np.ndarray, np.ndarray] | None:
    """Learns from the ``doc_id, text`` that ``labels`` (``doc_id, quality``) rates 1 (good) or 0.

    About ``texts`` documents of each kind are used, chosen by the hash of their
    id. So what is broadcast and gathered is bounded by ``texts`` and
    ``LINES_LEARNED``. Without texts of both kinds there is no model.
    """
    ensure_package_on_workers(docs.sparkSession)
    rated = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good"))
    sizes = {r.good: r["count"] for r in rated.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("good"), texts / sizes[True]).otherwise(texts / sizes[False])
    chosen = rated.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    chosen = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good")
    found = chosen.mapInArrow(_lines, "good boolean, lines binary").collect()
    found.sort(key=lambda r: (r.good, r.lines))             # the same order whatever the partitions
    if len({r.good for r in found}) < 2:
        return None
    lines = [np.frombuffer(r.lines).reshape(-1, FEATURES) for r in found]
    rows = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    features, good = np.concatenate(lines), np.array([r.good for r in found])[rows]
    first = fit(features, rows, good.astype(np.int64))
    # judged line by line, as the neighbours' labels are what is in doubt
    return fit(features, rows, (features @ first[0] > 0).astype(np.int64))


def _judged(model: tuple[np.ndarray, np.ndarray] | None):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, most=1 << 20):
            counts, features, rows, words = measure(batch.column("text"))
            content = decode(features, rows, model) if model else np.ones(len(rows))
            share = np.bincount(rows, content * words, len(batch)) / np.maximum(counts[:, 0], 1)
            failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])
            new = [*map(pa.array, counts.T), pa.array(share), pa.array(failed), pa.array(~failed & (share >= CONTENT_SHARE))]
            yield pa.record_batch([*batch.columns, *new],
                                  names=[*batch.schema.names, *COUNTS, "content_share", "base_failed", "kept"])
    return task


def judge(docs: DataFrame, model: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Adds the rules' figures and the verdict ``kept`` to rows with a ``text``; no row is dropped.

    - ``n_words``, ``word_chars``: words and the characters in them; ``n_symbols``: characters of ``#*$%&|<>``
    - ``n_dup_lines``: lines with a word that equal an earlier line of the text
    - ``n_repeat_words``: words in three-word windows that the text holds more than once
    - ``base_failed``: fewer than 50 words, or more than half of them repeated
    - ``content_share``: share of the words that stand in content lines; ``kept`` needs half, and no failed rule

    A null text has no words. Without a model every line is content. Columns that
    already have one of these names are replaced.
    """
    ensure_package_on_workers(docs.sparkSession)
    added = [f"{c} bigint" for c in COUNTS] + ["content_share double", "base_failed boolean", "kept boolean"]
    return map_texts(docs, _judged(model), ", ".join(added))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Figures and verdict of every document, with a model learned from the rated ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judge(docs.select("doc_id", "text"), model).drop("text")
