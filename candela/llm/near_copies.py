"""Groups of near-duplicate documents, by fast similarity sketching, banding and exact verification.

Texts are compared by their sets of five-word shingles. Documents with equal
sets form one node, so copies cost nothing further. Each node gets a sketch
whose bins are filled in rounds: a round throws every shingle into one hashed
bin, later rounds fill what is still empty, and final rounds serve one bin
each, so no bin stays empty. Nodes that agree on all bins of a band share a
bucket.

A bucket never becomes all its pairs. Each node is compared with the bucket's
leader first; linked nodes are merged into components. Where a bucket then
still holds several components, the nodes outside its main one are compared
with the others block by block in tasks, which return only links that join
components.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.shipping import ensure_package_on_workers
from candela.llm.arrays import (
    find_words, from_planes, lower_ascii, mix, range_hashes, text_batches, text_bytes, to_planes, word_hashes)
from candela.llm.columns import columns
from candela.llm.components import connected_components
from candela.llm.repeats import IDENTITY, LAST, identity_columns, with_identity
from candela.session import run_folder

SHINGLE_WORDS = 5
BANDS, BAND_BINS = 51, 5
SET_BYTES = 6
LARGEST_PART = 1024       # nodes of a bucket that are compared with as many others at a time, about
NO_NODE = 0               # of a document without words


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, and their row offsets."""
    flat, offsets = text_bytes(column)
    flat = lower_ascii(flat)
    starts, ends, rows = find_words(flat, offsets)
    words = word_hashes(flat, starts, ends)
    counts = np.diff(rows)
    shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), shingles)
    first = rows[row] + np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    hashes = range_hashes(words, first, first + np.minimum(size, counts[row]))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def sketches(elements: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """A row of ``bins`` values for every set; the share of equal values estimates the similarity.

    Round i keeps in each empty bin the least hash thrown into it. Bins filled
    in an earlier round keep their value. After ``bins`` rounds of hashed
    bins, round ``bins + j`` offers every element to bin j.
    """
    count = len(offsets) - 1
    out = np.full(count * bins, np.iinfo(np.uint64).max, np.uint64)
    row = np.repeat(np.arange(count), np.diff(offsets))
    for i in range(2 * bins):
        if not len(row):
            break
        h = mix(elements + np.uint64((i + 1) * 0xA0761D6478BD642F % 2**64))
        place = row * bins + ((h % np.uint64(bins)).astype(np.int64) if i < bins else i - bins)
        empty = np.flatnonzero(out[place] == np.iinfo(np.uint64).max)
        # the round stands in the upper bits, so values of different rounds never agree
        np.minimum.at(out, place[empty], (np.uint64(i) << np.uint64(48)) | (h[empty] >> np.uint64(16)))
        unfilled = (out.reshape(count, bins) == np.iinfo(np.uint64).max).any(axis=1)
        left = unfilled[row]
        elements, row = elements[left], row[left]
    return out.reshape(count, bins)


def _describe(bands: int, width: int):
    """Task function: texts to shingle counts, node ids and bucket ids."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                elements, offsets = shingle_sets(part.column("text"))
                nodes = range_hashes(elements, offsets[:-1], offsets[1:])
                nodes[np.diff(offsets) == 0] = NO_NODE
                signature = sketches(elements, offsets, bands * width).reshape(-1)
                at = np.arange(len(part) * bands) * width
                # the band's number takes part, so that only equal bands meet
                number = np.tile(np.arange(bands, dtype=np.uint64), len(part)) * np.uint64(0xE7037ED1A0B428DB)
                buckets = mix(range_hashes(signature, at, at + width) ^ number).view(np.int64)
                yield pa.record_batch([
                    part.column("doc_id").cast(pa.int64()), part.column("__doc"), part.column("__digest"),
                    pa.array(np.diff(offsets)), pa.array(nodes.view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * bands, buckets)],
                    names=["doc_id", *IDENTITY, "n_shingles", "node", "buckets"])
    return task


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        elements, offsets = shingle_sets(batch.column("text"))
        packed = [to_planes(np.unique(elements[a:b] >> np.uint64(16)), SET_BYTES) for a, b in zip(offsets, offsets[1:])]
        yield pa.record_batch([batch.column("node"), pa.array(packed, pa.binary())], names=["node", "shingles"])


def _similarity(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common, union = [], []
        for a, b in zip(batch.column("a_set"), batch.column("b_set")):
            a, b = (from_planes(x.as_py(), SET_BYTES) for x in (a, b))
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common.append(int((both[1:] == both[:-1]).sum()))
            union.append(len(both) - common[-1])
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(common, pa.int64()),
                               pa.array(union, pa.int64())], names=["a", "b", "common", "united"])


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Sizes of intersection and union for each pair ``a, b`` of nodes."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_similarity, "a bigint, b bigint, common bigint, united bigint")


def _link_components(percent: int):
    """Task function: links between nodes of different components, from one block of a bucket to one part of it.

    Every node that visits is compared with all that live here, until its
    component is joined to the main one. Further links of a joined component
    show up when the other side's nodes are compared.
    """
    def task(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("node", "ascending")])
        node, component = table.column("node").to_numpy(), table.column("component").to_numpy()
        sets = [from_planes(x, SET_BYTES) for x in table.column("shingles").to_pylist()]
        sizes = np.array([len(x) for x in sets])
        _, element = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        lives, visits = (table.column(k).to_numpy(zero_copy_only=False) for k in ("lives", "visits"))
        joined = {table.column("main")[0].as_py()}
        found = []
        for i in np.flatnonzero(visits).tolist():
            if component[i] in joined:
                continue
            mark = np.zeros(element.max() + 1, bool)
            mark[element[ends[i] - sizes[i]:ends[i]]] = True
            common = np.add.reduceat(mark[element], ends - sizes, dtype=np.int64)
            near = lives & (component != component[i]) & (common * 100 >= (sizes + sizes[i] - common) * percent)
            others, first = np.unique(component[near], return_index=True)
            found += [(node[i], b) for b in node[near][first]]
            if joined.intersection(others.tolist()):
                joined.add(component[i])
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return task


def _meetings(spread: DataFrame) -> DataFrame:
    """Where the nodes of buckets that hold several components meet: ``bucket, block, part`` and the nodes there.

    The nodes outside a bucket's main component (the one that most nodes have)
    are cut into blocks, and all its nodes into parts. Every block visits every
    part, each time in a group of its own, so a group has the nodes of one
    block and one part however large the bucket is.
    """
    counts = spread.groupBy("bucket", "component").count()
    mixed = (counts.groupBy("bucket")
             .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("size"),
                  F.max("count").alias("inside"), F.count("*").alias("components")).filter("components > 1"))
    parts = F.ceil(F.col("size") / LARGEST_PART).cast("int")
    blocks = F.ceil((F.col("size") - F.col("inside")) / LARGEST_PART).cast("int")
    placed = (spread.join(mixed, "bucket")
              .withColumns({"parts": parts, "blocks": blocks, "outside": F.col("component") != F.col("main")})
              .withColumns({"own_part": F.pmod(F.xxhash64("node"), "parts").cast("int"),
                            "own_block": F.when(F.col("outside"), F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int"))}))

    def meeting(block: Column, part: Column) -> Column:
        return F.struct(block.alias("block"), part.alias("part"), (part == F.col("own_part")).alias("lives"),
                        F.coalesce(block == F.col("own_block"), F.lit(False)).alias("visits"))

    at_home = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda block: meeting(block, F.col("own_part")))
    away = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda part: meeting(F.col("own_block"), part))
    return (placed.select("bucket", "node", "component", "main", F.explode(
                F.when(F.col("outside"), F.array_union(at_home, away)).otherwise(at_home)).alias("at"))
            .select("bucket", "node", "component", "main", "at.*"))


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """Every row's identity, shingle count and the identity of its component's first document (``smallest``)."""
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    folder = run_folder(spark, "near-copies")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = with_identity(docs)
    described = stored(rows.mapInArrow(_describe(BANDS, BAND_BINS), (
        "doc_id bigint, __doc bigint, __digest bigint, n_shingles bigint, node bigint, buckets array<bigint>")), "described")
    nodes = described.filter(F.col("node") != NO_NODE)
    members = (nodes.groupBy("node").agg(F.first("buckets").alias("buckets"))
               .select("node", F.explode("buckets").alias("bucket")))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("size")).filter("size > 1")
    placed = stored(members.join(leaders, "bucket"), "placed")

    tested = placed.filter("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    wanted = placed.select("node").distinct()
    place = (nodes.join(wanted, "node", "left_semi").groupBy("node")
             .agg(F.min(F.struct(*IDENTITY)).alias("at")).select("node", "at.*"))
    sets = stored(rows.join(place, IDENTITY).dropDuplicates(["node"])
                  .mapInArrow(_sets, "node bigint, shingles binary"), "sets")
    compared = stored(_compare(tested, sets), "compared")
    linked = F.col("common") * 100 >= F.col("united") * percent
    links = compared.filter(linked).select("a", "b")
    components = connected_components(links, f"{folder}/first")

    # buckets whose nodes may still lie in different components
    spread = (placed.filter("size > 2").join(components, "node", "left")
              .select("bucket", "node", F.coalesce("component", "node").alias("component")))
    late = stored(_meetings(spread).join(sets, "node").groupBy("bucket", "block", "part")
                  .applyInArrow(_link_components(percent), "a bigint, b bigint").distinct(), "late")
    if not late.isEmpty():
        components = connected_components(links.unionByName(late), f"{folder}/second")

    grouped = described.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # a document without words is a component of its own
    first = (grouped.filter(F.col("node") != NO_NODE).groupBy("component")
             .agg(F.min(F.struct(*IDENTITY)).alias("smallest")))
    return (grouped.join(first, "component", "left")
            .withColumn("smallest", F.coalesce(F.col("smallest"), F.struct(*IDENTITY))))


def near_copy_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Links documents whose shingle sets have at least ``percent`` of their union in common.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row;
    ``component_id`` is the smallest ``doc_id`` reachable over links and
    ``kept`` marks the row that has it. Letters A-Z count as lower case. A
    text of fewer than five words is one shingle. A text that is null or has
    no words links with nothing. A null ``doc_id`` counts as the largest.
    Rows that repeat a ``doc_id`` are linked by their texts like any others.
    Other columns are ignored.

    Two sets at the threshold share no bucket with a probability of 1e-6.
    """
    smallest = F.col("smallest.__doc")
    return _grouped(docs, percent).select(
        "doc_id", "n_shingles", F.when(smallest != LAST, smallest).alias("component_id"),
        (F.col("__doc") == smallest).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Keeps the first document of every group, with all its columns. Exact repeats of a row also leave one."""
    kept = _grouped(docs, percent).select("smallest.*").distinct()
    marked = docs.withColumns(identity_columns())
    return marked.join(kept, IDENTITY, "left_semi").dropDuplicates(IDENTITY).select(*columns(docs))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_copy_groups(spark.read.parquet(f"{root}/documents.parquet"))
