"""Removal of word sequences that repeat earlier text, by seed and extend.

Seeds are winnowed anchors: documents that share one meet in a join on its
hash. A seed is extended both ways: first over the whole stretch that its
windows cover, and where only a part of it agrees with earlier text, window
by window to the left and right of the seed. The union of all repeated
windows gives the maximal repeats of at least ``window`` words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candela.llm import repeats
from candela.llm.arrays import find_words, range_hashes, text_batches, text_bytes, word_hashes

WINDOW = 20
SEED_WORDS = 7


def _read_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, offsets = text_bytes(column)
    starts, ends, rows = find_words(flat, offsets)
    return word_hashes(flat, starts, ends), rows


def _extend(window: int, buckets: int):
    """Task function: every window of the open spans as a run of its own, so equal windows meet."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words, rows = _read_words(batch.column("text"))
            spans = batch.column("spans")
            first, count, _ = repeats.split_spans(spans.flatten().to_numpy())
            owner = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
            total = int(count.sum())
            if not total:
                continue
            owner = np.repeat(owner, count)
            start = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(total)
            at = rows[owner] + start
            whole = range_hashes(words, at, at + window)
            runs = {"gram": whole >> np.uint64(16), "stretch": whole & np.uint64(2**48 - 1),
                    "doc": batch.column("__doc").to_numpy()[owner].astype(np.uint64),
                    "digest": batch.column("__digest").to_numpy()[owner], "first": start,
                    "count": np.ones(total, np.int64), "anchor": np.zeros(total, np.int64)}
            bucket = (runs["gram"] % np.uint64(buckets)).astype(np.int64)
            yield repeats.group_runs(list(repeats._encode(runs, bucket, False)), repeats.RUN_SCHEMA)
    return task


RESULT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"


def _remove(window: int, keep_text: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            flat, offsets = text_bytes(batch.column("text"))
            starts, ends, rows = find_words(flat, offsets)
            data = flat.tobytes()
            out: dict[str, list] = {"n_words": [], "n_removed": [], "kept_sha256": [], "kept_text": []}
            for i, spans in enumerate(batch.column("spans")):
                lo, hi = rows[i], rows[i + 1]
                drop = np.zeros(hi - lo, bool)
                if spans.is_valid:
                    drop = repeats.covered(hi - lo, spans.values.to_numpy(), window)
                kept = b" ".join([data[s:e] for s, e in zip(starts[lo:hi][~drop].tolist(), ends[lo:hi][~drop].tolist())])
                out["n_words"].append(int(hi - lo))
                out["n_removed"].append(int(drop.sum()))
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                out["kept_text"].append(kept.decode() if keep_text else None)
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(out["n_words"], pa.int64()),
                                   pa.array(out["n_removed"], pa.int64()), pa.array(out["kept_sha256"], pa.string()),
                                   pa.array(out["kept_text"], pa.string())],
                                  names=["doc_id", *out])
    return task


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW, keep_text: bool = True) -> DataFrame:
    """Drops every word in a ``window``-word sequence that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or earlier in the
    same one; all windows are judged on the input. Words are runs of
    characters other than space and ASCII control white space. Returns
    ``doc_id, n_words, n_removed, kept_sha256, kept_text`` for every row: the
    kept words joined by one space, and their SHA-256.

    A null or empty text has no words. A null ``doc_id`` counts as the
    largest. Exact repeats of a row are the same document and do not remove
    each other's words. Other columns are ignored.
    """
    if window <= SEED_WORDS:
        raise ValueError(f"a window needs more than {SEED_WORDS} words")
    rows = repeats.with_identity(docs)
    buckets = repeats.bucket_count(docs)
    spans = repeats.first_pass(rows, _read_words, window, SEED_WORDS, True, buckets)
    extended = (rows.join(repeats.by_document(spans.filter("open")), repeats.IDENTITY)
                .mapInArrow(_extend(window, buckets), repeats.RUNS)
                .groupBy("bucket").applyInArrow(repeats.settle_runs(True), repeats.SPANS))
    found = repeats.by_document(spans.filter("not open").unionByName(extended))
    return rows.join(found, repeats.IDENTITY, "left").mapInArrow(_remove(window, keep_text), RESULT)


def repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document after removing 20-word sequences that occur earlier."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return remove_repeated_windows(docs, keep_text=False).drop("kept_text")
