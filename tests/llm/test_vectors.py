"""Vector searches against a full comparison, with vectors that take no part."""

import numpy as np
from pyspark.sql import functions as F

from candela.llm.binary_index import nearest_neighbours, reaches
from candela.llm.pivot_search import largest_products

SCHEMA = "vec_id bigint, embedding array<float>"


def table(spark, count=3000, size=32):
    x = np.random.default_rng(3).normal(size=(count, size)).astype(np.float32)
    x[7] = x[50]                                           # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(4000, None), (4050, [0.0] * size), (4100, [float("nan")] * size), (4150, [float("inf")] * size),
           (4200, []), (4250, [None] * size), (None, x[0].tolist()), (4300, [1.0, 2.0]), rows[50]]
    return spark.createDataFrame(rows + odd, SCHEMA).withColumn("score", F.lit("x")), x.astype(float)


def test_largest_products_are_exact(spark):
    df, x = table(spark)
    got = largest_products(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    y = np.vstack([np.floor(x * 256), np.zeros((1, x.shape[1]))])        # the last row is the zero vector
    ids = np.r_[np.arange(len(x)), 4050]
    for q in np.flatnonzero(ids % 50 == 0):
        score = y @ y[q]
        order = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        rows = [r for r in got if r.query_id == ids[q]]
        assert [(r["rank"], r.vec_id, r.score) for r in rows] == [(k + 1, ids[i], int(score[i])) for k, i in enumerate(order)]


def test_neighbours_are_found(spark):
    df, x = table(spark)
    got = nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = 0
    for q in range(0, len(x), 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        rows = {r.vec_id: r.score for r in got if r.query_id == q}
        assert len(rows) == 5 and all(abs(cosine[i] - s) < 1e-9 for i, s in rows.items())
        found += len(set(np.argsort(-cosine)[:5]) & set(rows))
    assert found / (5 * len(x) / 50) >= 0.9
    assert not [r for r in got if r.query_id >= 4000]


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], SCHEMA)
    for search in (nearest_neighbours, largest_products):
        assert [r.vec_id for r in search(df, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2]
        assert search(df.filter("false"), F.lit(True)).count() == 0


def test_lookups_cover_the_radius():
    for radius in range(0, 129):
        # an unreachable code would exceed every substring's reach, which takes more than the radius
        assert sum(r + 1 for r in reaches(radius, 16)) > radius
