"""Exact mining of hard negatives with cover trees.

A hard negative of an anchor has another label, but is almost as close to it as
one of its positives. Closeness is the inner product; so that distances can
bound it, every vector gets one more component, which makes all lengths equal.
The nearer a vector then is to the anchor, the larger its inner product.

Vectors are dealt into blocks of neighbours, and each block becomes a cover
tree: nets of ever finer radius, in which every centre covers the ones below.
Centre and radius bound the products of all vectors below a node from both
sides. The search opens the most promising nodes first, skips those whose
products lie outside the wanted windows or below what was found, and compares
the vectors of the remaining leaves exactly. The trees are stored once and
searched twice: for positives, then for the negatives that their scores admit.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.shipping import ensure_package_on_workers
from candela.llm.pivot_search import choose_pivots, distances, quantise
from candela.llm.vector_blocks import matrix, sample, usable
from candela.session import run_folder

POSITIVES = 5
NEGATIVES = 3
LEAST, MOST = 50, 95      # percent of the positive's score
IN_TREE = 4096            # vectors, about
IN_LEAF = 32
SHRINK = 0.7              # radius of a net against the one above
REGIONS = 64
REGION_SAMPLE = 2000
ANCHORS_AT_ONCE = 16_384  # every tree is searched once for so many anchors
OPENED = 32               # nodes opened between two looks at the bounds


def grow_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree over ``points``: nodes with centre, radius and children, leaves with points, in ``order``."""
    squares = (points * points).sum(axis=1)
    longest = squares.max()
    lifted = np.column_stack([points, np.sqrt(longest - squares)])     # all of one length now
    # each next centre is the point farthest from those before, so any first few of them are an even net
    centres, gaps = [0], [np.inf]
    apart = distances(lifted, lifted[:1])
    nearest = apart[:, 0]
    while len(centres) < len(points) / IN_LEAF and nearest.max() > 0:
        centres.append(int(nearest.argmax()))
        gaps.append(nearest.max())
        apart = np.column_stack([apart, distances(lifted, lifted[centres[-1:]])])
        nearest = np.minimum(nearest, apart[:, -1])
    # sizes of the nets, from one centre to all; a centre stays in all finer nets
    sizes, radius = [1], gaps[1] * SHRINK if len(gaps) > 1 else 0
    while sizes[-1] < len(centres):
        sizes.append(max(sizes[-1], int((np.array(gaps) > radius).sum())))
        radius *= SHRINK if radius > gaps[-1] * 0.01 else 0
    sizes = sorted(set(sizes))
    above = [apart[centres[:size], :fewer].argmin(axis=1) for fewer, size in zip(sizes, sizes[1:])]
    member = apart.argmin(axis=1)
    levels = [member]                                                   # each point's node on each level
    for parents in above[::-1]:
        levels.insert(0, parents[levels[0]])
    order = np.lexsort(levels[::-1])
    nodes = {"centre": [], "radius": [], "first": [], "last": [], "leaf": []}
    started = 0
    for depth, level in enumerate(levels):
        ids, begin, count = np.unique(_runs(level[order], levels[:depth], order), return_index=True, return_counts=True)
        which = level[order][begin]
        reach = np.maximum.reduceat(apart[order, level[order]], begin)
        nodes["centre"].append(np.array(centres)[which])
        nodes["radius"].append(reach)
        started += len(begin)
        if depth + 1 < len(levels):
            below = np.unique(_runs(levels[depth + 1][order], levels[:depth + 1], order), return_index=True)[1]
            nodes["first"].append(started + np.searchsorted(below, begin))
            nodes["last"].append(started + np.searchsorted(below, begin + count))
        else:
            nodes["first"].append(begin)
            nodes["last"].append(begin + count)
        nodes["leaf"].append(np.full(len(begin), depth + 1 == len(levels)))
    tree = {k: np.concatenate(v) for k, v in nodes.items()}
    return tree | {"order": order, "centre": points[tree["centre"]], "square": longest}


def _runs(level: np.ndarray, above: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Numbers the runs of equal nodes along the order of the points."""
    change = np.r_[False, level[1:] != level[:-1]]
    for upper in above:
        change[1:] |= upper[order][1:] != upper[order][:-1]
    return np.cumsum(change)


def search(tree: dict, points: np.ndarray, ids: np.ndarray, wanted: np.ndarray, query: np.ndarray,
           lows: np.ndarray, highs: np.ndarray, count: int) -> list[np.ndarray]:
    """For each window from ``lows`` to ``highs``, the ``count`` largest products of ``wanted`` points in it.

    ``points``, ``ids`` and ``wanted`` are in the tree's order; ties go to smaller ids.
    """
    size = query @ query + tree["square"]
    slack = 1e-9 * size + 1e-3                               # covers rounding in the square roots
    found = [np.zeros(0, np.int64) for _ in lows]
    scores = [np.zeros(0) for _ in lows]
    least = lows.astype(float)                               # what a product must reach to count

    def bounds(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        apart = np.sqrt(np.maximum(size - 2 * (tree["centre"][nodes] @ query), 0))
        most = (size - np.maximum(apart - tree["radius"][nodes], 0) ** 2) / 2 + slack
        return nodes, most, (size - (apart + tree["radius"][nodes]) ** 2) / 2 - slack

    nodes, most, low = bounds(np.array([0]))
    while True:
        inside = ((most[:, None] >= least) & (low[:, None] <= highs)).any(axis=1)
        nodes, most, low = nodes[inside], most[inside], low[inside]
        if not len(nodes):
            return found
        best = np.zeros(len(nodes), bool)
        best[np.argsort(-most)[:OPENED]] = True
        opened = nodes[best]
        leaves = tree["leaf"][opened]
        if leaves.any():
            at = _ranges(tree["first"][opened[leaves]], tree["last"][opened[leaves]])
            at = at[wanted[at]]
            product = points[at] @ query
            for i in range(len(lows)):
                fits = (product >= least[i]) & (product <= highs[i])
                if fits.any():
                    where, value = np.r_[found[i], at[fits]], np.r_[scores[i], product[fits]]
                    top = np.lexsort((ids[where], -value))[:count]
                    found[i], scores[i] = where[top], value[top]
                    if len(top) == count:
                        least[i] = scores[i][-1]
        below = bounds(_ranges(tree["first"][opened[~leaves]], tree["last"][opened[~leaves]]))
        nodes, most, low = (np.r_[old[~best], new] for old, new in zip((nodes, most, low), below))


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each ``first`` up to, but not including, its ``last``."""
    length = last - first
    return np.repeat(first - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum()) if len(first) else first


def _regions(centres: dict[int, np.ndarray]):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = np.zeros(len(batch), np.int32)
            sizes = batch.column("components").to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                if size in centres:
                    points = quantise(matrix(batch.column("embedding").take(pa.array(at))))
                    region[at] = distances(points, centres[size]).argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(region)], names=[*batch.schema.names, "region"])
    return task


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One tree for each vector length in a block."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    sizes = table.column("components").to_numpy()
    for size in np.unique(sizes):
        part = table.take(pa.array(np.flatnonzero(sizes == size)))
        points = quantise(matrix(part.column("embedding")))
        tree = grow_tree(points)
        order = tree.pop("order")
        packed = pickle.dumps((tree, points[order], part.column("vec_id").to_numpy()[order], part.column("kind").to_numpy()[order]))
        yield pa.record_batch([part.column("block")[:1].combine_chunks(), pa.array([size], pa.int32()), pa.array([packed], pa.binary())],
                              names=["block", "components", "tree"])


def _positives(count: int):
    def task(key: tuple, trees: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        for tree, points, ids, kinds, query, own, kind, _ in _searches(trees, anchors):
            at, = search(tree, points, ids, (kinds == kind) & (ids != own), query, np.array([-np.inf]), np.array([np.inf]), count)
            out += [(own, ids[i], int(points[i] @ query)) for i in at]
        return _table(out, ("anchor_id", "positive_id", "positive_score"))
    return task


def _negatives(count: int, least: int, most: int):
    def task(key: tuple, trees: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        for tree, points, ids, kinds, query, own, kind, positives in _searches(trees, anchors):
            score = np.array([p["positive_score"] for p in positives])
            lows, highs = -(-least * score // 100), most * score // 100           # whole numbers, so these are exact
            for p, at in zip(positives, search(tree, points, ids, kinds != kind, query, lows, highs, count)):
                out += [(own, p["positive_id"], ids[i], p["positive_score"], int(points[i] @ query)) for i in at]
        return _table(out, ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))
    return task


def _searches(trees: pa.Table, anchors: pa.Table):
    if trees.num_rows and anchors.num_rows:
        tree = pickle.loads(trees.column("tree")[0].as_py())
        queries = quantise(matrix(anchors.column("embedding")))
        positives = anchors.column("positives").to_pylist() if "positives" in anchors.column_names else [None] * len(queries)
        for query, own, kind, found in zip(queries, anchors.column("vec_id").to_pylist(), anchors.column("kind").to_pylist(), positives):
            yield *tree, query, own, kind, found


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=list(names))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least: int = LEAST, most: int = MOST) -> DataFrame:
    """Hard negatives of the rows of ``vec_id, embedding, label`` that ``is_anchor`` chooses, exactly.

    Components count as ``floor(256 x)``, and the score of a row is its inner
    product with the anchor. An anchor's positives are the ``positives`` best
    other rows of its label. For each, the ``negatives`` best rows of other labels
    are returned whose score is from ``least`` to ``most`` percent of the
    positive's: ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``. Ties go to smaller ids; fewer rows are
    returned where there are no more.

    Rows take no part without ``vec_id`` or label, or with a vector that is null
    or empty or holds a null or a number that is not finite. Of several rows with
    one ``vec_id``, the one with the smallest label and vector counts. Vectors of
    different lengths are not compared. Other columns are ignored, also by
    ``is_anchor``. Scores are exact while they stay below 2**53.
    """
    spark = vectors.sparkSession
    ensure_package_on_workers(spark)
    folder = run_folder(spark, "hard_negatives")
    usable_rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    rows = (usable_rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("vec_id", F.xxhash64("row.label").alias("kind"), "row.embedding", F.size("row.embedding").alias("components")))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    total = rows.count()
    blocks = max(1, -(-total // IN_TREE))
    centres = {n: choose_pivots(quantise(x), REGIONS) for n, x in sample(rows, REGION_SAMPLE, total).items()}
    placed = (rows.mapInArrow(_regions(centres), "vec_id bigint, kind bigint, embedding array<double>, components int, region int"
                              .replace("array<double>", rows.schema["embedding"].dataType.simpleString()))
              .repartitionByRange(blocks, "region", F.xxhash64("vec_id")).withColumn("block", F.spark_partition_id()))
    placed.mapInArrow(_trees, "block int, components int, tree binary").write.parquet(f"{folder}/trees")
    trees = spark.read.schema("block int, components int, tree binary").parquet(f"{folder}/trees")

    anchors = rows.filter(is_anchor)
    parts = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))

    def searched(asking: DataFrame, task, schema: str) -> DataFrame:
        asking = (asking.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                  .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
        dealt = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        keys = ["block", "components", "part"]
        return dealt.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(task, schema)

    def ranked(found: DataFrame, what: str, by: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(f"{what}_score"), f"{what}_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    close = ranked(searched(anchors, _positives(positives), "anchor_id bigint, positive_id bigint, positive_score bigint"),
                   "positive", ["anchor_id"], positives)
    close = close.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))     # a few for each anchor
    close.write.parquet(f"{folder}/positives")
    close = spark.read.schema(close.schema).parquet(f"{folder}/positives")
    found = searched(anchors.join(close, "vec_id"), _negatives(negatives, least, most),
                     "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint")
    return ranked(found, "negative", ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
