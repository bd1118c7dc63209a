"""The prefix trie of conversations, built by peeling turns off from the deepest ones up.

Conversations that start with the same turns share a path of nodes; a node
stands for one distinct beginning. The trie shows what training can save by
encoding shared beginnings once.

Peeling works level by level, from the greatest depth to the root. On a level,
the conversations that end there meet the nodes that survived from the level
below. Equal beginnings merge into one node, which adds up what lies below it.
Then every node loses its last turn and goes up one level. So nodes are found
and summed up in the same pass.

Two things keep this short. Whole copies count as one conversation with a
weight. And from the turn on that no other conversation shares, a conversation
is a chain, whose figures are running sums; it joins the peeling where it first
meets another one. So the number of levels is that of shared turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.shipping import ensure_package_on_workers
from candela.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"
RESULT = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
          "saved_tokens bigint, ends_sha256 string")
#: one node while peeling: its identity, its conversations, what lies below, and the shared turns up to it
NODE = ("a bigint, b bigint, up_a bigint, up_b bigint, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint, path array<struct<depth: bigint, a: bigint, b: bigint, words: bigint>>")


def _turns(conversations: DataFrame) -> DataFrame:
    """Each turn's depth, words, and the identity of the beginning that it completes (``a, b``) and extends (``up_a, up_b``).

    The identity combines a hash of every turn with its place, 128 bits in all.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit("second"), text, role).alias("y"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    turns = turns.withColumns({"depth": F.row_number().over(order).cast("bigint"), "last": F.lead("words").over(order).isNull()})
    turns = turns.withColumns({"x": F.xxhash64("depth", "x"), "y": F.xxhash64("y", "depth")})
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    return turns.select("conv_id", "depth", "words", "last", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
                        F.col("b").bitwiseXOR(F.col("y")).alias("up_b"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node; rows come sorted, so one digest is open at a time."""
    node, digest = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        done = []
        a, b = (batch.column(c).to_numpy() for c in ("a", "b"))
        starts = [0, *((a[1:] != a[:-1]) | (b[1:] != b[:-1])).nonzero()[0] + 1, len(a)]
        ids = pc.cast(batch.column("conv_id"), pa.string())
        for lo, hi in zip(starts, starts[1:]):
            joined = ",".join(ids.slice(lo, hi - lo).to_pylist()).encode()
            if node == (a[lo], b[lo]):
                digest.update(b"," + joined)
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a[lo], b[lo]), hashlib.sha256(joined)
        if done:
            yield _named(done)
    if node:
        yield _named([(*node, digest.hexdigest())])


def _named(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["a", "b", "ends_sha256"])


def _merged(rows: DataFrame, depth: int) -> DataFrame:
    """Nodes of one level, from the conversations that join there and the nodes that came up."""
    last = F.try_element_at("path", F.lit(depth))
    own = {"a": last["a"], "b": last["b"], "words": last["words"]} if depth else {
        "a": F.lit(0).cast("bigint"), "b": F.lit(0).cast("bigint"), "words": F.lit(0).cast("bigint")}
    nodes = rows.withColumns(own).groupBy("a", "b", "words").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("below"), F.sum("saved_tokens").alias("saved"), F.first("path").alias("path"))
    up = F.try_element_at("path", F.lit(max(depth - 1, 1)))
    return nodes.select(
        "a", "b", *[(up[c] if depth > 1 else F.lit(0)).cast("bigint").alias(f"up_{c}") for c in "ab"],
        F.lit(depth).cast("bigint").alias("depth"), "conv_id", "n_convs", "n_children",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("below")).cast("bigint").alias("n_leaves"),
        (F.col("saved") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.slice("path", 1, max(depth - 1, 0)).alias("path"))


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations ``conv_id, turn, role, text``, the empty one included.

    - ``conv_id``: smallest conversation that starts so; ``depth``: number of turns;
      ``parent_conv_id``: ``conv_id`` of the beginning one turn shorter (null for the empty one)
    - ``n_convs``, ``n_children``: conversations that start so, and different next turns
    - ``n_leaves``, ``saved_tokens``: over the node and all below it, the nodes without
      children, and the words of each last turn times the conversations that need not repeat it
    - ``ends_sha256``: SHA-256 of the ids that end here, ascending and comma-joined

    Turns run by ``turn``, null first; turns with equal numbers run in an order
    that depends on their content only. A null role or text is empty. Repeated
    rows are repeated turns. Rows without a ``conv_id`` take no part; other
    columns are ignored. ``ids`` may name conversations (``conv_id``) that have
    no turn. Without conversations there are no rows.
    """
    spark = conversations.sparkSession
    ensure_package_on_workers(spark)
    folder = run_folder(spark, "trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    turns = stored(_turns(conversations), "turns")
    ends = turns.filter("last").select("conv_id", "depth", "a", "b")
    if ids is not None:
        silent = ids.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter("conv_id IS NOT NULL").distinct().join(
            ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.selectExpr("conv_id", "0L AS depth", "0L AS a", "0L AS b"))
    # copies count as one conversation with a weight
    kinds = ends.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("length"),
                                       F.count("*").alias("weight")).drop("a", "b")
    kinds = stored(kinds, "kinds")
    kept = stored(turns.drop("last").join(kinds, "conv_id"), "kept")
    alone = (kept.groupBy("a", "b").agg(F.count("*").alias("kinds"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"))
             .filter("kinds = 1").groupBy("conv_id").agg(F.min("depth").alias("alone")))
    kept = kept.join(alone, "conv_id", "left").withColumn("alone", F.coalesce("alone", F.col("length") + 1))

    spared = (F.col("weight") - 1) * F.col("words")
    to_end = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    chains = kept.filter("depth >= alone").select(
        "a", "b", "up_a", "up_b", "depth", "conv_id", F.col("weight").alias("n_convs"),
        (F.col("depth") < F.col("length")).cast("bigint").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"),
        F.sum(spared).over(to_end).alias("saved_tokens"), (F.col("depth") == F.col("alone")).alias("top"))
    shared = F.when(F.col("depth") < F.col("alone"), F.struct("depth", "a", "b", "words"))
    paths = kept.groupBy("conv_id").agg(
        F.min("alone").alias("alone"), F.sort_array(F.collect_list(shared)).alias("path"),
        F.coalesce(F.sum(F.when(F.col("depth") >= F.col("alone"), spared)), F.lit(0)).alias("saved_tokens"))
    chained = F.coalesce(F.col("alone") <= F.col("length"), F.lit(False)).cast("bigint")
    joining = stored(kinds.join(paths, "conv_id", "left").select(
        F.coalesce(F.col("alone") - 1, F.lit(0)).alias("depth"), "conv_id", F.col("weight").alias("n_convs"),
        chained.alias("n_children"), chained.alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
        F.coalesce("path", F.array().cast(NODE.rsplit("path ", 1)[1])).alias("path")), "joining")

    deepest = joining.agg(F.max("depth")).first()[0]
    if deepest is None:
        return spark.createDataFrame([], RESULT)
    came_up = None
    for depth in range(deepest, -1, -1):
        rows = joining.filter(F.col("depth") == depth)
        if came_up is not None:
            rows = rows.unionByName(came_up.withColumn("n_children", F.lit(1).cast("bigint")).select(*rows.columns))
        came_up = stored(_merged(rows, depth), f"levels/depth_{depth}")
    peeled = spark.read.schema(NODE).parquet(*[f"{folder}/levels/depth_{d}" for d in range(deepest + 1)]).drop("path")

    parents = peeled.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    below = peeled.filter("depth > 0").unionByName(chains.filter("top").drop("top")).join(parents, ["up_a", "up_b"])
    nodes = (below.unionByName(peeled.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint")))
             # inside a chain, all nodes have the same conversations
             .unionByName(chains.filter("NOT top").drop("top").withColumn("parent_conv_id", F.col("conv_id"))))
    digests = (ends.select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
               .mapInArrow(_digests, "a bigint, b bigint, ends_sha256 string"))
    return nodes.join(digests, ["a", "b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
