"""Finding secrets in texts: known patterns, and random strings that a tokenizer cannot shorten.

A byte-pair vocabulary holds what often occurs in real text, so words take few
tokens and random keys take many. A long string of letters and digits with few
characters per token is reported, unless it is a known kind of harmless
identifier: a digest of a common length, a UUID, or a string without both
letters and digits. Where words around a key hide it in the average, as in a
path, stretches of the length of a key are judged one by one.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.shipping import ensure_package_on_workers
from candela.llm.arrays import text_batches
from candela.llm.columns import plain_names
from candela.llm.packing import RANK_FILE, load_encoding

KINDS = ("assign", "access", "hex", "random")
CHARACTERS_PER_TOKEN = 2.3
KEY_LENGTH = 20
KEY_CHANGES = 4           # least changes between capitals, small letters and digits in a key; dates and short words have few
PLACEHOLDER = "[secret]"

KEY_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![A-Za-z0-9])")
CHANGE = re.compile(r"(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[a-z0-9]|(?<=[0-9])[A-Za-z]")
WORD_BEFORE = re.compile(r"(?:[A-Z]?[a-z]{3,})?[/_=+-]+")
WORD_AFTER = re.compile(r"[/_+-]+(?:[A-Z]?[a-z]{3,})?\Z")

Span = tuple[int, int, int]       # start, index of the kind, end


def pattern_spans(text: str) -> list[Span]:
    """Matches of the three fixed patterns that are long enough, in order."""
    found = []
    lower = text.lower()
    if any(word in lower for word in KEY_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _mixed(word: str) -> bool:
    return any(c in word for c in "0123456789") and any(c.isalpha() for c in word)


def _outside(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What ``taken`` leaves of a range, where that is long enough for a key."""
    for s, e in [*sorted(taken), (end, end)]:
        if min(s, end) - start >= KEY_LENGTH:
            yield start, min(s, end)
        start = max(start, e)


def key_stretches(word: str, encoding, most: float) -> list[tuple[int, int]]:
    """Parts of a string that look like keys, judged over every ``KEY_LENGTH`` characters from a token on."""
    ends = list(accumulate(len(encoding.decode_single_token_bytes(t)) for t in encoding.encode_ordinary(word)))
    starts = [0, *ends[:-1]]
    named = [0, *accumulate(any(c.isalnum() for c in word[s:e]) for s, e in zip(starts, ends))]
    found: list[list[int]] = []
    for i, start in enumerate(starts):
        j = bisect_left(ends, start + KEY_LENGTH)
        if j == len(ends):
            break
        part = word[start:ends[j]]
        if (_mixed(part) and sum(map(str.isalnum, part)) < most * (named[j + 1] - named[i])
                and len(CHANGE.findall(part)) >= KEY_CHANGES):
            if found and start <= found[-1][1]:
                found[-1][1] = ends[j]
            else:
                found.append([start, ends[j]])
    out = []
    for start, end in found:
        # no part of a key may stay, but whole words beside it may
        while start and word[start - 1].isalnum() and word[start].isalnum():
            start -= 1
        while end < len(word) and word[end].isalnum() and word[end - 1].isalnum():
            end += 1
        while (m := WORD_BEFORE.match(word, start, end)) and end - m.end() >= KEY_LENGTH:
            start = m.end()
        while (m := WORD_AFTER.search(word[start:end])) and m.start() >= KEY_LENGTH:
            end = start + m.start()
        if out and start <= out[-1][1]:
            start = out.pop()[0]
        out.append((start, end))
    return out


def random_spans(text: str, known: list[Span], encoding, most: float) -> list[Span]:
    """Strings of letters and digits with fewer than ``most`` characters per token, outside of ``known``."""
    found = []
    for m in RANDOM.finditer(text):
        for start, end in _outside(*m.span(), [(s, e) for s, _, e in known if s < m.end() and m.start() < e]):
            word = text[start:end]
            if not _mixed(word) or (digest := DIGEST.match(word)) and digest.end() == len(word):
                continue
            if len(word) < most * len(encoding.encode_ordinary(word)):
                found.append((start, 3, end))
                continue
            harmless = [d.span() for d in DIGEST.finditer(word) if not d.start() or not word[d.start() - 1].isalnum()]
            for lo, hi in _outside(0, len(word), harmless):
                found += [(start + lo + s, 3, start + lo + e) for s, e in key_stretches(word[lo:hi], encoding, most)]
    return found


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def blank(text: str, spans: list[Span]) -> str:
    """The text with every stretch of overlapping spans replaced by one placeholder."""
    out, at = [], 0
    for start, _, end in sorted(spans):
        if start >= at:
            out += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join([*out, text[at:]])


ADDED = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, redacted string"


def _scan(rank_file: str, most: float, redact: bool):
    names = [field.split()[0] for field in ADDED.split(", ")]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in text_batches(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                base = pattern_spans(text or "")
                spans = sorted(base + random_spans(text or "", base, encoding, most))
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                clean = blank(text, spans) if redact and text is not None else None
                rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(spans), clean))
            types = [pa.int64()] * 3 + [pa.string()] * 3
            new = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
            yield pa.record_batch([*batch.columns, *new], names=[*batch.schema.names, *names])
    return task


def find_secrets(docs: DataFrame, rank_file: str, most: float = CHARACTERS_PER_TOKEN, redact: bool = True) -> DataFrame:
    """Adds what the scan finds in ``text`` to every row.

    New columns: ``n_assign``, ``n_access``, ``n_hex`` (matches of each fixed
    pattern), ``base_sha256`` (SHA-256 of their spans), ``spans`` (all spans as
    ``kind:start:end`` in characters, comma-joined) and ``redacted`` (the text
    with a placeholder for each; null without ``redact``). A null text has no
    spans and stays null. Columns that already have one of these names are
    replaced; all others stay as they are.
    """
    ensure_package_on_workers(docs.sparkSession)
    docs = docs.drop(*[field.split()[0] for field in ADDED.split(", ")])
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_scan(rank_file, most, redact), f"{types}, {ADDED}")


def redact_secrets(docs: DataFrame, rank_file: str) -> DataFrame:
    """The same rows and columns with secrets in ``text`` blanked out."""
    plain = plain_names(docs, "text")
    return find_secrets(plain, rank_file).withColumn("text", F.col("redacted")).select(*plain.columns).toDF(*docs.columns)


def secret_scan(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets of every document; ``tokenizers`` defaults to the folder in ``TOKENIZER_DIR``."""
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return find_secrets(docs, rank_file, redact=False).drop("text", "redacted")
