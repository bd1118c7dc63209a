"""Removal of byte strings that start in an earlier document, by distributed suffix sorting.

Suffixes are sorted as in a merge sort whose runs carry common prefixes: every
task sorts the suffixes that it reads and sends them front-coded (length of
the prefix shared with the string before, and the rest). The receiving task
merges the runs with a loser tree that compares two strings only from the
first character not yet known to agree. The common prefixes that the merge
yields say which suffixes share how much text.

Only suffixes that can matter are exchanged. Texts are winnowed first
(:mod:`candela.llm.repeats`), which settles the inside of repeated passages
and proves most other text unique; suffixes start at the remaining anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candela.llm import repeats
from candela.llm.arrays import (
    byte_symbols, from_planes, mix, powers, range_hashes, row_blocks, text_batches, text_bytes, to_planes)

WINDOW = 50
ANCHOR_BYTES = 20

PLANES = {"doc": 8, "digest": 8, "anchor": 4, "least": 1, "most": 1, "common": 1, "rest": 1}
RUNS = "bucket int, tails binary, lefts binary, " + ", ".join(f"{k} binary" for k in PLANES)
RUN_SCHEMA = pa.schema([("bucket", pa.int32()), ("tails", pa.binary()), ("lefts", pa.binary())]
                       + [(k, pa.binary()) for k in PLANES])


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on ``known`` characters."""
    if a == b:
        return len(a)
    most = min(len(a), len(b))
    while known + 8 <= most and a[known:known + 8] == b[known:known + 8]:
        known += 8
    while known < most and a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[tuple[list[bytes], list[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merges sorted runs of strings with a loser tree that keeps common prefixes.

    A run is its strings and the length of the prefix each shares with the one
    before. Every tree node holds the loser of its match and the prefix it
    shares with the winner, so a match of different prefix lengths needs no
    look at the strings. Returns ``(run, place)`` in sorted order and the
    prefix shared with the string before.
    """
    size = 1
    while size < len(runs):
        size *= 2
    heads = [strings[0] if strings else None for strings, _ in runs] + [None] * (size - len(runs))
    places = [0] * size
    losers, shared = [-1] * size, [0] * size

    def play(winner: int, known: int, node: int) -> tuple[int, int]:
        """Replays the matches from a leaf to the root; an empty run has prefix -1 and always loses."""
        while node:
            other = losers[node]
            if other == -1:              # while the tree is built, the first to come waits for its opponent
                losers[node], shared[node] = winner, known
                return -1, 0
            theirs = shared[node]
            if theirs > known:
                losers[node], shared[node] = winner, known
                winner, known = other, theirs
            elif theirs == known and known >= 0:
                mine, its = heads[winner], heads[other]
                agree = common_prefix(mine, its, known)
                if agree < len(its) and (agree == len(mine) or mine[agree] < its[agree]) or agree == len(its) == len(mine):
                    shared[node] = agree
                else:
                    losers[node], shared[node] = winner, agree
                    winner = other
            node >>= 1
        return winner, known

    winner, known = -1, 0
    for i in range(size):
        won = play(i, 0 if heads[i] is not None else -1, (size + i) >> 1)
        if won[0] != -1:
            winner, known = won
    order, prefixes = [], []
    while known >= 0:
        order.append((winner, places[winner]))
        prefixes.append(known)
        places[winner] += 1
        strings, common = runs[winner]
        if places[winner] < len(strings):
            heads[winner] = strings[places[winner]]
            known = common[places[winner]]
        else:
            known = -1
        winner, known = play(winner, known, (size + winner) >> 1)
    return order, prefixes


def _sorted_runs(window: int, gram: int, buckets: int):
    """Task function: suffixes at open anchors to front-coded sorted runs.

    A window reaches ``before`` its anchor by some number of bytes. Windows
    with a short reach share much text after the anchor, the others much text
    before it; each half meets by that longer text, so that a frequent gram is
    dealt over many buckets.
    """
    half = (window - gram) // 2

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            flat, offsets = text_bytes(batch.column("text"))
            column = batch.column("spans")
            edges = column.offsets.to_numpy() - column.offsets[0].as_py()
            spans = column.flatten().to_numpy()
            docs, digests = batch.column("__doc").to_numpy(), batch.column("__digest").to_numpy()
            found: dict[int, list] = {}
            for lo, hi in row_blocks(offsets):
                first, count, anchor = repeats.split_spans(spans[edges[lo]:edges[hi]])
                if not len(first):
                    continue
                row = np.repeat(np.arange(lo, hi), np.diff(edges[lo:hi + 1]))
                part = flat[offsets[lo]:offsets[hi]]
                symbols, data = byte_symbols(part), part.tobytes()
                at = offsets[row] - offsets[lo] + first + anchor
                least, most = anchor - count + 1, anchor
                for side, (a, b) in enumerate(((0, half), (half + 1, window - gram))):
                    low, high = np.maximum(least, a), np.minimum(most, b)
                    rows = np.flatnonzero(low <= high)
                    if not len(rows):
                        continue
                    place, low, high = at[rows], low[rows], high[rows]
                    meets = (range_hashes(symbols, place, place + window - half) if side == 0
                             else range_hashes(symbols, place - half - 1, place + gram))
                    for p, l, h, k, r in zip(place.tolist(), low.tolist(), high.tolist(),
                                             (meets % np.uint64(buckets)).tolist(), row[rows].tolist()):
                        found.setdefault(k, []).append(
                            (data[p:p + window - l], data[p - h:p], r, p - int(offsets[r] - offsets[lo]), l, h))
            out = []
            for bucket, run in found.items():
                run.sort()
                strings = [x[0] for x in run]
                common = [0, *map(common_prefix, strings, strings[1:])]
                tails = [s[c:] for s, c in zip(strings, common)]
                rows = np.array([x[2] for x in run])
                values = {"doc": docs[rows], "digest": digests[rows], "anchor": np.array([x[3] for x in run]),
                          "least": np.array([x[4] for x in run]), "most": np.array([x[5] for x in run]),
                          "common": np.array(common), "rest": np.array([len(t) for t in tails])}
                out.append({"bucket": bucket, "tails": b"".join(tails), "lefts": b"".join(x[1] for x in run)}
                           | {k: to_planes(values[k], w) for k, w in PLANES.items()})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=RUN_SCHEMA)
    return task


def _decode(tails: bytes, common: list[int], rest: list[int]) -> list[bytes]:
    out, last, at = [], b"", 0
    for c, r in zip(common, rest):
        last = last[:c] + tails[at:at + r]
        at += r
        out.append(last)
    return out


def _merge(window: int, gram: int):
    """Task function: runs of one bucket to the windows that start in an earlier document."""
    reach = window - gram

    def task(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        parts = [{k: from_planes(r[k], w).astype(np.int64) for k, w in PLANES.items()} for r in rows]
        runs = [(_decode(r["tails"], c := p["common"].tolist(), p["rest"].tolist()), c) for r, p in zip(rows, parts)]
        order, prefixes = merge_runs(runs)
        sizes = np.cumsum([0] + [len(c) for _, c in runs])
        run, place = np.array(order).T
        order = sizes[run] + place
        doc, digest, anchor, least, most = (np.concatenate([p[k] for p in parts])[order]
                                            for k in ("doc", "digest", "anchor", "least", "most"))
        # bytes before each anchor, nearest first
        lefts = np.frombuffer(b"".join(r["lefts"] for r in rows), np.uint8)
        ends = np.cumsum(np.concatenate([p["most"] for p in parts]))[order]
        shared, n = np.array(prefixes), len(order)
        hit = np.zeros((n, reach + 2), bool)
        before = np.zeros(n, np.uint64)
        scale = powers(reach + 1)
        for back in range(reach + 1):
            if back:
                known = most >= back
                before[known] += byte_symbols(lefts[ends[known] - back]) * scale[back]
            rows_here = np.flatnonzero((least <= back) & (most >= back))
            if len(rows_here) < 2:
                continue
            alike = np.cumsum(shared < window - back)[rows_here].astype(np.uint64)
            key = mix(mix(before[rows_here]) + alike)
            by = np.argsort(key, kind="stable")
            new = np.flatnonzero(np.r_[True, key[by][1:] != key[by][:-1]])
            smallest = np.repeat(np.minimum.reduceat(doc[rows_here][by], new), np.diff(np.r_[new, len(by)]))
            hit[rows_here[by], back] = doc[rows_here][by] > smallest
        begins = hit.copy()
        begins[:, 1:] &= ~hit[:, :-1]
        row, back = np.nonzero(begins)
        stop = np.nonzero(hit[:, :-1] & ~hit[:, 1:])[1]      # hit's last column is always empty
        spans = repeats.join_spans(anchor[row] - stop, stop - back + 1, np.zeros(len(row), np.int64))
        return pa.table({"__doc": doc[row], "__digest": digest[row], "span": spans, "open": np.zeros(len(row), bool)})
    return task


RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"


def _remove(window: int, keep_bytes: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            flat, offsets = text_bytes(batch.column("text"))
            out: dict[str, list] = {k: [] for k in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
            for i, spans in enumerate(batch.column("spans")):
                kept = flat[offsets[i]:offsets[i + 1]]
                size, removed, runs = len(kept), 0, 0
                if spans.is_valid:
                    drop = repeats.covered(size, spans.values.to_numpy(), window)
                    removed, runs = int(drop.sum()), int(drop[0]) + int((drop[1:] & ~drop[:-1]).sum())
                    kept = kept[~drop]
                data = kept.tobytes()
                for k, v in zip(out, (size, removed, runs, hashlib.sha256(data).hexdigest(), data if keep_bytes else None)):
                    out[k].append(v)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64())]
                                  + [pa.array(v, t) for v, t in zip(out.values(), types)], names=["doc_id", *out])
    return task


def remove_shared_strings(docs: DataFrame, window: int = WINDOW, gram: int = ANCHOR_BYTES,
                          keep_bytes: bool = True) -> DataFrame:
    """Drops every byte in a ``window``-byte string that also starts in a document with a smaller ``doc_id``.

    Texts are taken as UTF-8; strings are judged on the input and never cross
    documents. Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal
    removed stretches), ``kept_sha256`` and ``kept`` (the remaining bytes,
    which may split a character) for every row.

    A null text is empty. A null ``doc_id`` counts as the largest. Rows with
    the same ``doc_id`` do not remove each other's bytes. Other columns are
    ignored.
    """
    if not gram + 2 <= window <= 255:
        raise ValueError("the window must be longer than the anchor gram and at most 255 bytes")
    rows = repeats.with_identity(docs)
    buckets = repeats.bucket_count(docs)
    spans = repeats.first_pass(rows, text_bytes, window, gram, False, buckets)
    merged = (rows.join(repeats.by_document(spans.filter("open")), repeats.IDENTITY)
              .mapInArrow(_sorted_runs(window, gram, buckets), RUNS)
              .groupBy("bucket").applyInArrow(_merge(window, gram), repeats.SPANS))
    found = repeats.by_document(spans.filter("not open").unionByName(merged))
    return rows.join(found, repeats.IDENTITY, "left").mapInArrow(_remove(window, keep_bytes), RESULT)


def shared_strings(spark: SparkSession, root: str) -> DataFrame:
    """Digest of every document after removing 50-byte strings that start in an earlier document."""
    return remove_shared_strings(spark.read.parquet(f"{root}/documents.parquet"), keep_bytes=False).drop("kept")
