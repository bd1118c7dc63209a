"""Finding every window of a text that already occurs earlier in the corpus, without shipping all windows.

A window is a fixed number of consecutive symbols (bytes or words). Sending
each one through a shuffle would multiply the corpus by the window length, so
the search works on winnowed anchors:

1. Each window picks the position of its least gram as anchor, by content
   alone. A run of neighbouring windows with one anchor travels as two hashes
   (the gram, and the whole stretch that the run covers) and its position:
   about 20 bytes for some 15 symbols.
2. Runs meet by gram. A stretch equal to an earlier one settles all windows
   of its run. Only where a gram has several different stretches, at the edges
   of repeated passages, the first run of each stretch stays open.
3. The caller settles the open runs window by window, from the texts.

A stretch that is frequent collapses in the task that reads it, before
anything is shuffled: copies found there are settled on the spot, so no key
gathers more than one entry for each batch of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.shipping import ensure_package_on_workers
from candela.llm.arrays import byte_symbols, from_planes, range_hashes, row_blocks, text_batches, to_planes, window_anchors
from candela.session import run_folder

LAST = 2**63 - 1
BUCKET_BYTES = 1 << 26    # text whose runs share a bucket, about
PLANES = {"gram": 6, "stretch": 6, "doc": 8, "digest": 8, "first": 4, "count": 1, "anchor": 1}
RUNS = "bucket int, settled boolean, " + ", ".join(f"{name} binary" for name in PLANES)
SPANS = "__doc bigint, __digest bigint, span bigint, open boolean"
IDENTITY = ["__doc", "__digest"]

#: symbols and row offsets of a text column
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def with_identity(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with the columns that tell rows apart: order (null last) and the text's 64-bit hash."""
    return docs.select("doc_id", "text", *[c.alias(name) for name, c in identity_columns().items()])


def identity_columns() -> dict[str, Column]:
    return {"__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)),
            "__digest": F.xxhash64("text")}


def bucket_count(docs: DataFrame) -> int:
    """Buckets for grouped runs: several for each shuffle partition, to even them out, and more for a large corpus.

    A task holds one bucket at a time, so its memory does not grow with the corpus.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))


def split_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor offset of packed spans."""
    return spans >> 16, (spans >> 8) & 255, spans & 255


def join_spans(first: np.ndarray, count: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return (first.astype(np.int64) << 16) | (count.astype(np.int64) << 8) | anchor.astype(np.int64)


def _earlier_copies(runs: dict[str, np.ndarray], within: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(settled, open)`` for runs: has the stretch an earlier copy; is it the first of several with its gram.

    ``within`` counts an earlier place in the same document; otherwise only a
    smaller document counts, and all places of the first document are first.
    """
    n = len(runs["gram"])
    settled, still_open = np.zeros(n, bool), np.zeros(n, bool)
    order = np.argsort(runs["gram"], kind="stable")
    gram = runs["gram"][order]
    new = np.ones(n, bool)
    new[1:] = gram[1:] != gram[:-1]
    sizes = np.diff(np.r_[np.flatnonzero(new), n])
    order = order[np.repeat(sizes > 1, sizes)]
    if not len(order):
        return settled, still_open
    order = order[np.lexsort([runs[k][order] for k in ("first", "doc", "stretch", "gram")])]
    gram, stretch, doc, first = (runs[k][order] for k in ("gram", "stretch", "doc", "first"))
    new_gram = np.r_[True, gram[1:] != gram[:-1]]
    new_stretch = new_gram | np.r_[True, stretch[1:] != stretch[:-1]]
    head = np.flatnonzero(new_stretch)[np.cumsum(new_stretch) - 1]
    later = doc > doc[head]
    if within:
        later |= first > first[head]
    group = np.cumsum(new_gram) - 1
    several = np.bincount(group, new_stretch)[group] > 1
    settled[order] = later
    still_open[order] = several & ~later
    return settled, still_open


def _encode(runs: dict[str, np.ndarray], bucket: np.ndarray, settled: bool) -> Iterator[dict]:
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    for b, rows in zip(found, np.split(order, starts[1:])):
        yield {"bucket": int(b), "settled": settled} | {k: to_planes(runs[k][rows], w) for k, w in PLANES.items()}


def as_symbols(part: np.ndarray) -> np.ndarray:
    """Bytes become 64-bit symbols block by block; word hashes are symbols already."""
    return byte_symbols(part) if part.dtype == np.uint8 else part


def group_runs(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


RUN_SCHEMA = pa.schema([("bucket", pa.int32()), ("settled", pa.bool_())] + [(k, pa.binary()) for k in PLANES])


def find_runs(read: Reader, window: int, gram: int, buckets: int, within: bool):
    """Task function: texts to runs of windows, grouped by the bucket of their gram."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            doc = batch.column("__doc").to_numpy(zero_copy_only=False).astype(np.uint64)
            digest = batch.column("__digest").to_numpy(zero_copy_only=False)
            parts: list[dict] = []
            symbols, offsets = read(batch.column("text"))
            for lo, hi in row_blocks(offsets):
                at = offsets[lo:hi + 1] - offsets[lo]
                part = as_symbols(symbols[offsets[lo]:offsets[hi]])
                first, last, anchor, grams = window_anchors(part, at, window, gram)
                if len(first):
                    row = np.searchsorted(at, first, "right") - 1
                    parts.append({"gram": grams >> np.uint64(16), "doc": doc[lo + row], "digest": digest[lo + row],
                                  "stretch": range_hashes(part, first, last + window) >> np.uint64(16),
                                  "first": first - at[row], "count": last - first + 1, "anchor": anchor - first})
            if not parts:
                continue
            runs = {k: np.concatenate([p[k] for p in parts]) for k in PLANES}
            settled, _ = _earlier_copies(runs, within)
            rows = []
            for known in (False, True):
                some = {k: v[settled == known] for k, v in runs.items()}
                # settled runs only pass through; they go wherever their document's number says
                key = some["doc"] if known else some["gram"]
                rows += _encode(some, (key % np.uint64(buckets)).astype(np.int64), known)
            yield group_runs(rows, RUN_SCHEMA)
    return task


def settle_runs(within: bool):
    """Task function: runs of one bucket to settled and open spans of documents."""
    def task(table: pa.Table) -> pa.Table:
        out = []
        for known in (False, True):
            rows = [r for r in table.to_pylist() if r["settled"] == known]
            if rows:
                runs = {k: np.concatenate([from_planes(r[k], w) for r in rows]) for k, w in PLANES.items()}
                settled, still_open = (np.ones(len(runs["doc"]), bool), None) if known else _earlier_copies(runs, within)
                out.append(_spans(runs, settled, False))
                if not known:
                    out.append(_spans(runs, still_open, True))
        return pa.concat_tables(out)
    return task


def _spans(runs: dict[str, np.ndarray], chosen: np.ndarray, still_open: bool) -> pa.Table:
    doc, digest = runs["doc"][chosen].astype(np.int64), runs["digest"][chosen].astype(np.int64)
    spans = join_spans(*(runs[k][chosen] for k in ("first", "count", "anchor")))
    order = np.argsort(doc, kind="stable")
    return pa.table({"__doc": doc[order], "__digest": digest[order], "span": spans[order],
                     "open": np.full(len(doc), still_open)})


def first_pass(docs: DataFrame, read: Reader, window: int, gram: int, within: bool, buckets: int) -> DataFrame:
    """Settled and open spans of all documents (``SPANS``), stored so that later steps share them."""
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    folder = run_folder(spark, "repeats")
    (docs.mapInArrow(find_runs(read, window, gram, buckets, within), RUNS)
     .groupBy("bucket").applyInArrow(settle_runs(within), SPANS)
     .write.parquet(folder))
    return spark.read.schema(SPANS).parquet(folder)


def by_document(spans: DataFrame) -> DataFrame:
    """One row for each document with all its spans."""
    return spans.groupBy(*IDENTITY).agg(F.collect_list("span").alias("spans"))


def covered(length: int, spans: np.ndarray, window: int) -> np.ndarray:
    """Mask of the symbols of one text that lie in any window of ``spans``."""
    first, count, _ = split_spans(spans)
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, np.minimum(first + count - 1 + window, length), -1)
    return np.cumsum(change[:-1]) > 0
