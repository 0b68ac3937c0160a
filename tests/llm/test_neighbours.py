"""Neighbours against a comparison with all vectors."""

import numpy as np
from pyspark.sql import functions as F

from kargo.llm import neighbours


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 12))
    points = (centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 12))).astype(np.float32)
    points[100:400] = points[100]
    odd = [None, [0.0] * 12, [1.0] * 11 + [None], [float("nan")] * 12, [1.0] * 3]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)] + [(3000 + 20 * i, v, 0) for i, v in enumerate(odd)] + [(None, points[0].tolist(), 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    exact = points.astype(float)
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = (exact[q] * exact).sum(1)
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]
        assert [r.rank for r in found] == list(range(1, 21)) and all(np.isclose(r.score, scores[r.vec_id], rtol=1e-12) for r in found)
        assert [r.vec_id for r in found] == [r.vec_id for r in sorted(found, key=lambda r: (-r.score, r.vec_id))]
        hits += len({r.vec_id for r in found} & set(order))
    assert hits >= 0.9 * 20 * len(got)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (20, [0.5, 0.0])], "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in found] == [(0, 1, 1.0), (0, 20, 0.5), (20, 0, 0.5), (20, 1, 0.5)]
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).collect() == []
