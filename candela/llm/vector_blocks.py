"""Searching a table of vectors for each of its query rows, block against block.

Vectors and queries are dealt into blocks of bounded size by the hash of their
id. Every block of queries meets every block of vectors in a task of its own,
which returns the best few of each query; a window keeps the best of those.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.shipping import ensure_package_on_workers

VECTORS_IN_BLOCK = 2048
QUERIES_IN_BLOCK = 16_384  # every vector is sent once for each block of queries
QUERIES_AT_ONCE = 2048

#: (queries, their ids, vectors, their ids) to (query number, vector number, score) of the best candidates
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an array column of equal lengths, in double precision."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)


def sample(vectors: DataFrame, most: int, total: int) -> dict[int, np.ndarray]:
    """About ``most`` vectors, chosen by the hash of their id, by number of components."""
    part = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(min(1.0, most / max(total, 1)) * (1 << 30))
    rows = vectors.filter(part).orderBy("vec_id").collect()
    sizes = sorted({len(r.embedding) for r in rows})
    return {n: np.array([r.embedding for r in rows if len(r.embedding) == n], np.float64) for n in sizes}


def best(query: np.ndarray, vector: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int):
    """The ``count`` highest scores of each query, ties to smaller ids."""
    order = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < count
    return query[keep], vector[keep], score[keep]


def _run(search: Search, type_: pa.DataType):
    def task(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list = [([], [], [])]
        if queries.num_rows and vectors.num_rows:
            # a repeated row counts once; its copies always share a block
            query_ids, a = np.unique(queries.column("vec_id").to_numpy(), return_index=True)
            vector_ids, b = np.unique(vectors.column("vec_id").to_numpy(), return_index=True)
            questions, rows = matrix(queries.column("embedding"))[a], matrix(vectors.column("embedding"))[b]
            found = []
            for lo in range(0, len(questions), QUERIES_AT_ONCE):
                ids = query_ids[lo:lo + QUERIES_AT_ONCE]
                q, v, score = search(questions[lo:lo + QUERIES_AT_ONCE], ids, rows, vector_ids)
                found.append((ids[q], vector_ids[v], score))
        return pa.table([pa.array(np.concatenate(x), t) for x, t in zip(zip(*found), (pa.int64(), pa.int64(), type_))],
                        names=["query_id", "vec_id", "score"])
    return task


def search_all(vectors: DataFrame, is_query: Column, search: Search, count: int, total: int, whole: bool = False) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``count`` best of every query; ``total`` is the number of vectors."""
    ensure_package_on_workers(vectors.sparkSession)
    queries = vectors.filter(is_query)
    vector_blocks, query_blocks = -(-total // VECTORS_IN_BLOCK) or 1, -(-queries.count() // QUERIES_IN_BLOCK) or 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
                .withColumn("components", F.size("embedding")))

    keys = ["components", "query_block", "vector_block"]
    left = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*keys)
    right = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks).groupBy(*keys)
    kind, type_ = ("bigint", pa.int64()) if whole else ("double", pa.float64())
    found = left.cogroup(right).applyInArrow(_run(search, type_), f"query_id bigint, vec_id bigint, score {kind}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
