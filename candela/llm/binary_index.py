"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become binary codes by rotations learned to lose little when only
signs are kept. A code is cut into substrings of one byte, each with an index
of its own. Two codes within a Hamming radius must be close in at least one
substring (the differing bits cannot all be spread evenly), so looking up the
near values of each substring retrieves every such code. Those within the
radius are ranked by the cosine of the original vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.vector_blocks import best, sample, search_all, usable

BITS = 128
RADIUS = 56
SAMPLE = 10_000           # vectors that the rotations are learned from
NEIGHBOURS = 5

_VALUES = np.arange(256, dtype=np.uint8)
_APART = np.bitwise_count(_VALUES[:, None] ^ _VALUES[None, :])


def learn_rotations(vectors: np.ndarray, size: int, bits: int = BITS, turns: int = 30) -> np.ndarray:
    """A ``size`` by ``bits`` matrix whose signs make the code.

    Each set of ``size`` columns is a rotation, first random, then turned so
    that the sample's coordinates come close to plus or minus one.
    """
    random = np.random.default_rng(11)
    out = []
    while len(out) * size < bits:
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(turns if len(vectors) >= size else 0):
            u, _, v = np.linalg.svd(np.sign(vectors @ rotation).T @ vectors)
            rotation = (u @ v).T
        out.append(rotation)
    return np.hstack(out)[:, :bits]


def reaches(radius: int, substrings: int) -> list[int]:
    """Distances to look up in each substring so that no code within ``radius`` is missed (-1: none)."""
    each, more = divmod(radius, substrings)
    return [each if i <= more else each - 1 for i in range(substrings)]


def retrieve(queries: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and code with a Hamming distance of at most ``radius``, found through the substring indexes."""
    found = np.zeros((len(queries), len(codes)), bool)
    for i, reach in enumerate(reaches(radius, codes.shape[1])):
        index = (_APART <= reach)[:, codes[:, i]]         # for each value, the codes whose substring is near it
        found |= index[queries[:, i]]
    query, code = np.nonzero(found)
    words = [np.ascontiguousarray(x).view(np.uint64) for x in (queries, codes)]
    apart = np.zeros(len(query), np.uint16)
    for i in range(words[0].shape[1]):
        apart += np.bitwise_count(words[0][query, i] ^ words[1][code, i])
    near = apart <= radius
    return query[near], code[near]


def _search(rotations: dict[int, np.ndarray], radius: int, count: int):
    def search(queries, query_ids, vectors, vector_ids):
        size = vectors.shape[1]
        turn = rotations.get(size)
        if turn is None:
            turn = learn_rotations(np.zeros((0, size)), size)
        # scaled first, so that the smallest and largest numbers neither vanish nor overflow
        queries, vectors = (x / np.abs(x).max(axis=1, keepdims=True) for x in (queries, vectors))
        lengths = [np.sqrt((x * x).sum(axis=1)) for x in (queries, vectors)]
        codes = [np.packbits(x @ turn > 0, axis=1) for x in (queries, vectors)]
        parts, few, reach = [], np.arange(len(queries)), radius
        while len(few):
            q, v = retrieve(codes[0][few], codes[1], reach)
            q = few[q]
            other = query_ids[q] != vector_ids[v]
            q, v = q[other], v[other]
            # a query with too few codes in reach looks farther
            lacking = np.bincount(q, minlength=len(queries))[few] < min(count, len(vectors) - 1)
            if reach >= BITS:
                lacking[:] = False
            done = np.isin(q, few[~lacking])
            parts.append((q[done], v[done]))
            few, reach = few[lacking], min(reach + 8, BITS)
        q, v = (np.concatenate(x) for x in zip(*parts))
        score = np.empty(len(q))
        for lo in range(0, len(q), 1 << 16):
            a, b = q[lo:lo + (1 << 16)], v[lo:lo + (1 << 16)]
            score[lo:lo + (1 << 16)] = np.einsum("ij,ij->i", queries[a], vectors[b]) / (lengths[0][a] * lengths[1][b])
        return best(q, v, score, vector_ids, count)
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS, radius: int = RADIUS) -> DataFrame:
    """The ``count`` nearest vectors by cosine, of those retrieved, for each row of ``vec_id, embedding`` chosen by ``is_query``.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the
    smaller ``vec_id``, and a row is not its own neighbour. Vectors that are
    null, empty or zero, hold a null or a number that is not finite, or have no
    ``vec_id`` take no part. Vectors of different lengths are not compared.
    Repeated rows count once. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding").filter(
        F.col("vec_id").isNotNull() & usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    total = vectors.count()
    rotations = {size: learn_rotations(x / np.linalg.norm(x, axis=1, keepdims=True), size)
                 for size, x in sample(vectors, SAMPLE, total).items()}
    return search_all(vectors, is_query, _search(rotations, radius, count), count, total)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate neighbours of every fiftieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
