"""Exact search for the largest inner products, with candidates ruled out by distances to pivots.

Distances of all vectors to a few pivots are worked out first. By the triangle
inequality, the distance between a query and a vector is at least the largest
difference of their distances to any pivot. With the two lengths this bounds
their inner product from above. Candidates are evaluated in the order of that
bound, until it falls below the worst score kept.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.vector_blocks import sample, search_all, usable

PIVOTS = 16
PIVOT_SAMPLE = 2000
NEIGHBOURS = 5
SCALE = 256
AT_ONCE = 256             # candidates evaluated between two looks at the bound


def quantise(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers: ``floor(256 x)``."""
    return np.floor(vectors * SCALE)


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors far from each other, each next one the farthest from those before."""
    if not len(vectors):
        return vectors
    chosen = [int((vectors ** 2).sum(axis=1).argmax())]
    apart = distances(vectors, vectors[chosen])[:, 0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, distances(vectors, vectors[chosen[-1:]])[:, 0])
    return vectors[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def _search(pivots: dict[int, np.ndarray], count: int):
    def search(queries, query_ids, vectors, vector_ids):
        queries, vectors = quantise(queries), quantise(vectors)
        points = pivots.get(vectors.shape[1], vectors[:1])
        table, own = distances(vectors, points), distances(queries, points)
        squares = (vectors * vectors).sum(axis=1)
        out_query, out_vector, out_score = [], [], []
        for i, query in enumerate(queries):
            apart = np.abs(table - own[i]).max(axis=1)
            square = query @ query
            # the margin covers rounding in the square roots
            bound = (square + squares - apart * apart) / 2 + 1e-9 * (square + squares) + 1e-3
            bound[vector_ids == query_ids[i]] = -np.inf
            order = np.argsort(-bound)
            ids, scores = np.zeros(0, np.int64), np.zeros(0)
            for lo in range(0, len(order), AT_ONCE):
                part = order[lo:lo + AT_ONCE]
                if bound[part[0]] == -np.inf or len(scores) == count and bound[part[0]] < scores[-1]:
                    break
                part = part[bound[part] > -np.inf]
                ids, scores = np.r_[ids, part], np.r_[scores, vectors[part] @ query]
                top = np.lexsort((vector_ids[ids], -scores))[:count]
                ids, scores = ids[top], scores[top]
            out_query.append(np.full(len(ids), i))
            out_vector.append(ids)
            out_score.append(scores)
        return np.concatenate(out_query), np.concatenate(out_vector), np.concatenate(out_score).astype(np.int64)
    return search


def largest_products(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` largest inner products for each row of ``vec_id, embedding`` chosen by ``is_query``, exactly.

    Components count as ``floor(256 x)``. Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; ties go to the smaller ``vec_id``, and a row is not its
    own candidate. Vectors that are null or empty, hold a null or a number that
    is not finite, or have no ``vec_id`` take no part. Vectors of different
    lengths are not compared. Repeated rows count once. Other columns are
    ignored. Scores are exact while they stay below 2**53.
    """
    vectors = vectors.select("vec_id", "embedding").filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    total = vectors.count()
    pivots = {size: choose_pivots(quantise(x)) for size, x in sample(vectors, PIVOT_SAMPLE, total).items()}
    return search_all(vectors, is_query, _search(pivots, count), count, total, whole=True)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """Largest inner products of every fiftieth vector."""
    return largest_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
