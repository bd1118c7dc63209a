"""Hard negatives against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from candela.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, `a.b` string, kind int"


def plain(x, labels, ids, anchors):
    y, out = np.floor(x.astype(float) * 256).astype(np.int64), set()
    for a in anchors:
        score = y @ y[a]
        ranked = [i for i in np.lexsort((ids, -score)) if i != a]
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            fits = [i for i in ranked if labels[i] != labels[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            out |= {(int(ids[a]), int(ids[p]), k, int(ids[i]), int(score[p]), int(score[i])) for k, i in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("clustered", [False, True])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, clustered):
    monkeypatch.setattr(hn, "IN_TREE", 400)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 20)
    rnd = np.random.default_rng(2)
    x = rnd.normal(size=(1500, 8)).astype(np.float32)
    if clustered:
        x = (rnd.normal(size=(20, 8))[rnd.integers(0, 20, 1500)] * 4 + x / 10).astype(np.float32)
    x[100:140] = x[50]                                      # ties
    labels = rnd.integers(0, 4, len(x))
    rows = [(i, v.tolist(), int(label), "x", 1) for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(2000, None, 1), (2050, [float("nan")] * 8, 1), (2100, x[0].tolist(), None), (None, x[0].tolist(), 1), (2150, [], 1),
           (2200, [None] * 8, 1), (2250, [1.0, 2.0], 1), (2251, [1.0, 2.0], 1), (2252, [0.75, 1.5], 2)]
    df = spark.createDataFrame(rows + rows[50:60] + [(*r, "x", 1) for r in odd], SCHEMA)
    got = {tuple(r) for r in hn.mine_hard_negatives(df, F.col("vec_id") % 50 == 0).collect()}
    short = {(2250, 2251, 1, 2252, 5 * 256 ** 2, 245760)}
    assert got == plain(x, labels, np.arange(len(x)), range(0, len(x), 50)) | short


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0], 1, "x", 1), (1, [1.0], 1, "x", 1), (2, [0.9], 2, "x", 1)], SCHEMA)
    assert [r.negative_id for r in hn.mine_hard_negatives(df, F.lit(True)).collect()] == [2, 2]
    assert hn.mine_hard_negatives(df.filter("false"), F.lit(True)).collect() == []


def test_tree_skips_what_cannot_count():
    rnd = np.random.default_rng(4)
    points = np.floor(np.repeat(rnd.normal(size=(40, 16)) * 2000, 100, axis=0) + rnd.normal(size=(4000, 16)) * 20)
    tree = hn.grow_tree(points)
    assert sorted(tree["order"]) == list(range(len(points)))
    points = points[tree["order"]]
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            read.append(len(at))
            return np.asarray(self)[at]

    query = points[7]
    at, = hn.search(tree, points.view(Watched), np.arange(4000), np.ones(4000, bool), query, np.array([-np.inf]), np.array([np.inf]), 5)
    score = points @ query
    assert score[at].tolist() == np.sort(score)[::-1][:5].tolist()
    assert sum(read) < len(points) / 2
