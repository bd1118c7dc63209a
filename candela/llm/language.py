"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams, weighted by inverse document
frequency and scaled to length one. Each language's sample of labelled texts
is clustered into a few centroids, so that tables, headlines or junk do not
blur its prose. A text takes the language of the centroid with the largest
cosine. It is rejected if it lies clearly farther away than nearly all labelled
texts that were kept out of the clustering. Short texts share fewer n-grams with
any centroid, so their cosines are held to a lower limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.shipping import ensure_package_on_workers
from candela.llm.arrays import lower_ascii, text_batches, text_bytes
from candela.llm.columns import plain_names
from candela.session import run_folder

UNKNOWN = "und"
DIMENSIONS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 1000
KEPT_OUT = 4              # one of so many sample texts sets the limits instead of the centroids
LOW_QUANTILE = 0.01
MARGIN = 0.75             # share of that quantile below which a text is rejected
FULL_LENGTH = 400         # n-grams from which on a text's cosine no longer depends on its length, about


def gram_counts(column: pa.Array) -> np.ndarray:
    """Square roots of the counts of hashed 2- and 3-byte grams, a row for each text."""
    flat, offsets = text_bytes(column)
    out = np.zeros((len(column), DIMENSIONS), np.float32)
    step = 256
    for lo in range(0, len(column), step):
        hi = min(lo + step, len(column))
        part = lower_ascii(flat[offsets[lo]:offsets[hi]]).astype(np.uint32)
        # digits and ASCII marks say nothing about a language; they count as spaces
        part[(part < 97) | ((part > 122) & (part < 128))] = 32
        if len(part) < 2:
            continue
        row = np.repeat(np.arange(hi - lo, dtype=np.int64) * DIMENSIONS, np.diff(offsets[lo:hi + 1]))
        pairs = part[:-1] << 8 | part[1:]
        total = np.zeros((hi - lo) * DIMENSIONS)
        for grams, size in ((pairs, 2), (pairs[:-1] << 8 | part[2:], 3)):
            if not len(grams):
                continue
            hashed = (grams + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(20)
            inside = row[:len(grams)] == row[size - 1:]
            total += np.bincount((row[:len(grams)] + hashed)[inside], minlength=len(total))
        out[lo:hi] = np.sqrt(total).reshape(hi - lo, DIMENSIONS)
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)


def _reach(counts: np.ndarray) -> np.ndarray:
    """Share of a long text's cosine that a text of this length can be expected to have."""
    return np.sqrt(np.clip((counts ** 2).sum(axis=1) / FULL_LENGTH, 1 / FULL_LENGTH, 1))


def _limits(scores: np.ndarray, nearest: np.ndarray, count: int) -> list[float]:
    """Least score for each centroid; one with few texts of its own takes that of the whole language."""
    groups = [scores[nearest == i] for i in range(count)]
    return [MARGIN * float(np.quantile(g if len(g) >= 20 else scores, LOW_QUANTILE)) for g in groups]


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, most=1 << 20):
        rows = [v.tobytes() for v in gram_counts(batch.column("text")).astype(np.float16)]
        yield pa.record_batch([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "vector"])


def _matrix(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("vector").to_pylist()), np.float16).reshape(-1, DIMENSIONS).astype(np.float32)


def _frequencies(table: pa.Table) -> pa.Table:
    found = _matrix(table) > 0
    return pa.table({"texts": [len(found)], "found": [found.sum(axis=0).astype(np.int64).tobytes()]})


def _cluster(weights: np.ndarray, count: int):
    """Task function: spherical k-means over one language's sample, seeded with texts far apart."""
    def task(key: tuple, table: pa.Table) -> pa.Table:
        counts = _matrix(table)
        counts = counts[np.lexsort(counts.T[:64])]            # the same order whatever the partitions
        x, reach = _unit(counts * weights), _reach(counts)
        apart = np.arange(len(x)) % KEPT_OUT == 1
        few = len(x) < 10 * KEPT_OUT
        every, x = x, x if few else x[~apart]
        centres = _unit(x.mean(axis=0, keepdims=True))
        while len(centres) < min(count, len(x)):
            centres = np.vstack([centres, x[(x @ centres.T).max(axis=1).argmin()]])
        for _ in range(12):
            nearest = (x @ centres.T).argmax(axis=1)
            centres = _unit(np.array([x[nearest == i].sum(axis=0) if (nearest == i).any() else c
                                      for i, c in enumerate(centres)]))
        if few:                                               # each text is held against the others
            near = every @ every.T
            np.fill_diagonal(near, 0 if len(every) > 1 else 1 / 3)
            least = _limits(near.max(axis=1) / reach, np.zeros(len(every)), len(centres))
        else:
            near = every[apart] @ centres.T
            least = _limits(near.max(axis=1) / reach[apart], near.argmax(axis=1), len(centres))
        return pa.table({"lang": [key[0].as_py()] * len(centres), "least": least,
                         "centre": [c.astype(np.float32).tobytes() for c in centres]})
    return task


def train(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> dict:
    """Learns from ``text, lang, key``: about ``sample`` texts of each language, chosen by the hash of ``key``.

    The model holds the languages, their centroids with the least score of each, and the
    gram weights: a few arrays for each language, whatever the corpus size.
    """
    spark = labelled.sparkSession
    ensure_package_on_workers(spark)
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    share = labelled.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    folder = run_folder(spark, "language")
    # one row for each language, like the model itself; the join must not deal texts out by language
    (labelled.join(F.broadcast(share), "lang").filter(chance < F.col("share")).select("lang", "text")
     .mapInArrow(_vectors, "lang string, vector binary").write.parquet(folder))
    vectors = spark.read.schema("lang string, vector binary").parquet(folder)
    counts = vectors.groupBy("lang").applyInArrow(_frequencies, "texts bigint, found binary").collect()
    texts = sum(r.texts for r in counts)
    found = sum((np.frombuffer(r.found, np.int64) for r in counts), np.zeros(DIMENSIONS, np.int64))
    weights = np.log((1 + texts) / (1 + found)).astype(np.float32) + np.float32(0.1)
    rows = vectors.groupBy("lang").applyInArrow(_cluster(weights, centroids), "lang string, least double, centre binary").collect()
    rows.sort(key=lambda r: (r.lang, r.centre))
    return {"langs": [r.lang for r in rows], "least": np.array([r.least for r in rows]), "weights": weights,
            "centres": np.array([np.frombuffer(r.centre, np.float32) for r in rows]).reshape(-1, DIMENSIONS)}


def _predict(model: dict):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = np.array([*model["langs"], UNKNOWN], object)
        for batch in text_batches(batches, most=1 << 20):
            texts = batch.column("text")
            named = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()])
            best, score, reach = np.full(len(batch), len(langs) - 1), np.zeros(len(batch)), np.ones(len(batch))
            if len(model["langs"]):
                counts = gram_counts(texts)
                reach = _reach(counts)
                near = _unit(counts * model["weights"]) @ model["centres"].T
                best[named] = near.argmax(axis=1)[named]
                score[named] = np.clip(near.max(axis=1)[named], 0, 1)
            limit = np.r_[model["least"], np.inf][best] * reach
            new = [pa.array(langs[best], pa.string()), pa.array(score), pa.array(score < limit)]
            yield pa.record_batch([*batch.columns, *new], names=[*batch.schema.names, "lang_pred", "score", "rejected"])
    return task


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to rows with a ``text``.

    A text that is null or has no letter is ``und`` with score 0, and
    rejected; so is every text when nothing was learned. Columns that already
    have one of the three names are replaced.
    """
    ensure_package_on_workers(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "rejected")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_predict(model), f"{types}, lang_pred string, score double, rejected boolean")


def drop_unknown(docs: DataFrame, model: dict) -> DataFrame:
    """The rows, with all their columns, whose ``text`` is in a language that the model knows."""
    plain = plain_names(docs, "text")
    return identify(plain, model).filter(~F.col("rejected")).select(*plain.columns).toDF(*docs.columns)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by checksum of their id, is kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = train(docs.filter(~held_out(F.col("doc_id"))).select("text", "lang", F.col("doc_id").alias("key")))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected"))
