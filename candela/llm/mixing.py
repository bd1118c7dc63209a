"""Interleaving sources in proportion to target weights, by proportionate-fair scheduling.

Documents of a source form blocks, and every slot of the mix takes one block.
By slot t, source s should have placed ``min(n, w * v)`` of its n blocks, where
v is a virtual time that runs faster once a source has run out, so that all
shares together are always t. Block j may be placed from the first slot on
during which its source's share passes j, and is due when the share reaches
j + 1. Serving the earliest deadline among the released blocks meets all of
them: at every slot each source is less than one block from its exact share.

Spark schedules the mix in frames that don't depend on each other. Where one
ends, the shares rounded up or down to whole blocks say what has been placed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.columns import columns

BLOCK_DOCUMENTS = 8
FRAME = 4096              # least slots of a frame
CHUNK = 64                # slots listed together while a frame is scheduled
ROUNDING = 1e-6           # a share that passes a whole number by less has only reached it
RANKED_TOGETHER = 5_000   # documents that one task ranks, about


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _numbers(values: list, kind: str) -> Column:
    return F.array(*map(F.lit, values)).cast(f"array<{kind}>")


def schedule(spark: SparkSession, blocks: list[int], weights: list[float], frame: int = FRAME) -> DataFrame:
    """Rows ``number, block, slot``: where block ``block`` of source ``number`` goes, by earliest deadline first.

    ``blocks`` and the positive ``weights`` are lists by source. A frame has room for a
    block of each source, so rounded shares never fall from one frame to the next.
    """
    total = sum(blocks)
    if not total:
        return spark.createDataFrame([], "number int, block bigint, slot bigint")
    frame = max(frame, int(2 * sum(weights) / min(weights)) + 1)
    # virtual time by slot is convex, so it is the highest of the lines that it consists of
    left, slot, time, lines = sum(weights), 0.0, 0.0, []
    for n, w in sorted(zip(blocks, weights), key=lambda x: x[0] / x[1]):
        left = max(left, w)
        lines.append((time - slot / left, 1 / left))
        slot, time, left = slot + (n / w - time) * left, n / w, left - w
    n, w = _numbers(blocks, "bigint"), _numbers(weights, "double")
    offsets, slopes = (_numbers(list(x), "double") for x in zip(*lines))

    def virtual(t: Column) -> Column:
        return F.array_max(F.zip_with(offsets, slopes, lambda a, b: a + b * t))

    def placed(t: Column) -> Column:
        """Whole blocks of each source before slot ``t``: shares rounded down, those with the largest rest up."""
        def rounded(shares: Column) -> Column:
            down = F.transform(shares, lambda x: F.floor(x))
            rest = F.array_sort(F.transform(shares, lambda x, i: F.struct((F.floor(x) - x).alias("rest"), i.alias("i"))))
            up = F.slice(rest, 1, F.greatest(F.lit(0), t - F.aggregate(down, F.lit(0).cast("bigint"), lambda a, b: a + b)).cast("int"))
            return _let(F.transform(up, lambda x: x["i"]), lambda up: F.transform(
                down, lambda x, i: x + F.array_contains(up, i).cast("bigint")))
        return _let(virtual(t), lambda v: rounded(F.zip_with(n, w, lambda n, w: F.least(n.cast("double"), w * v))))

    # a frame holds what each source has still to place in it; at every slot, the earliest deadline of a released block wins
    def pick(state: Column, at: Column) -> Column:
        def choice(done: Column, i: Column) -> Column:
            weight = F.get(w, i)
            return F.when(done < F.get(state["until"], i), F.struct(
                (weight * at["virtual"] <= done + ROUNDING).alias("early"), ((done + 1) / weight).alias("due"), i.alias("number"), done.alias("block")))
        return _let(F.array_min(F.transform(state["done"], choice)), lambda best: F.struct(
            F.transform(state["done"], lambda done, i: done + (i == best["number"]).cast("bigint")).alias("done"),
            state["until"].alias("until"),
            F.array_append(state["order"], F.struct(best["number"].alias("number"), best["block"].alias("block"))).alias("order")))

    def chunk(state: Column, first: Column) -> Column:
        slots = F.transform(F.sequence(first, F.least(first + CHUNK, F.col("end")) - 1), lambda t: F.struct(virtual(t + 1).alias("virtual")))
        empty = F.array().cast("array<struct<number:int,block:bigint>>")
        return _let(F.aggregate(slots, F.struct(state["done"].alias("done"), state["until"].alias("until"), empty.alias("order")), pick), lambda x: F.struct(
            x["done"].alias("done"), x["until"].alias("until"), F.array_append(state["order"], x["order"]).alias("order")))

    starts = F.sequence(F.col("start"), F.col("end") - 1, F.lit(CHUNK).cast("bigint"))
    nothing = F.array().cast("array<array<struct<number:int,block:bigint>>>")
    frames = -(-total // frame)
    return (spark.range(0, frames, 1, min(frames, 10_000))
            .select((F.col("id") * frame).alias("start"), F.least(F.lit(total), (F.col("id") + 1) * frame).alias("end"))
            .select("start", F.aggregate(starts, F.struct(placed(F.col("start")).alias("done"), placed(F.col("end")).alias("until"),
                                                          nothing.alias("order")), chunk)["order"].alias("order"))
            .select("start", F.posexplode(F.flatten("order")))
            .select("col.number", "col.block", (F.col("start") + F.col("pos")).alias("slot")))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, key: str = "doc_id",
                block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Adds ``slot`` and ``position``: sorted by it, the rows follow the target weights of their ``source``.

    Every row stays. When a source runs out, the others go on in proportion to
    their weights. Without ``weights`` a source weighs the square root of its
    number of rows, which lifts small sources. A source missing from
    ``weights``, or with a weight that is not positive, comes last. A null
    ``source`` is a source of its own. Rows of one source come in the order of
    their ``key``'s hash; rows with equal keys get different positions.
    Columns named ``slot`` or ``position`` are replaced; others may have any name.

    What is planned outside Spark grows with the number of sources only.
    """
    spark = docs.sparkSession
    docs = docs.drop("slot", "position")
    counted = docs.groupBy("source").agg(F.count("*").alias("rows")).collect()
    share = {r["source"]: r["rows"] ** 0.5 if weights is None else weights.get(r["source"]) or 0.0 for r in counted}
    # sources without a weight follow in a mix of their own
    counted.sort(key=lambda r: (share[r["source"]] <= 0, r["source"] is not None, r["source"]))
    blocks = [-(-r["rows"] // block) for r in counted]
    first = sum(share[r["source"]] > 0 for r in counted)
    late = schedule(spark, blocks[first:], [1.0] * len(blocks[first:])).select(
        (F.col("number") + first).alias("number"), "block", (F.col("slot") + sum(blocks[:first])).alias("slot"))
    slots = schedule(spark, blocks[:first], [share[r["source"]] for r in counted[:first]]).unionByName(late)

    # ranks within a source without gathering it: rank in a hashed part, plus the sizes of the parts before
    parts = -(-sum(r["rows"] for r in counted) // RANKED_TOGETHER) or 1
    number = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(r["source"])), i) for i, r in enumerate(counted)], F.lit(0))
    order = F.xxhash64(F.col(key))
    rows = docs.select(F.struct(*columns(docs)).alias("row"), number.alias("number"), F.pmod(order, F.lit(parts)).alias("part"),
                       order.alias("order"), F.col(key).alias("key"))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("number", "part").agg(F.count("*").alias("size"))
              .withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))))
    touched = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    placed = (starts.select("number", "part", "start", F.explode(touched).alias("block")).join(slots, ["number", "block"])
              .groupBy("number", "part").agg(F.first("start").alias("start"), F.array_sort(F.collect_list("slot")).alias("slots")))
    place = F.col("start") + F.row_number().over(Window.partitionBy("number", "part").orderBy("order", "key")) - 1
    ranked = rows.join(placed, ["number", "part"]).withColumn("place", place)
    slot = F.get("slots", (F.floor(F.col("place") / block) - F.floor(F.col("start") / block)).cast("int"))
    return (ranked.select("row", slot.alias("slot"), (F.col("place") % block).alias("turn"))
            .select("row.*", "slot", (F.col("slot") * block + F.col("turn")).alias("position")))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Position of every document in the mix of all sources."""
    return mix_sources(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source"))
