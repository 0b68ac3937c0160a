"""Feature choice, moving averages, k-means and its quality measures."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kargo.operators.windows import dense_position, trailing_mean
from kargo.plans.clustering import route_segments, standardized_vectors


def test_moving_average_bucketed_equals_single_window(spark):
    vals = [10.0, 20.0, 60.0, 10.0, 50.0]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "g long, i long, v double")
    out = [r.m for r in trailing_mean(df, ["g"], "i", "v", 3, "m").orderBy("i").collect()]
    assert out == pytest.approx([10, 15, 30, 30, 40])
    rnd = np.random.default_rng(1)
    many = [(g, i, float(rnd.normal())) for g in range(3) for i in range(200)]
    d = spark.createDataFrame(many, "g long, i long, v double")
    small = {(r.g, r.i): r.m for r in trailing_mean(d, ["g"], "i", "v", 4, "m", bucket_rows=7).collect()}
    for g in range(3):
        xs = [v for gg, _, v in many if gg == g]
        for i in range(200):
            lo = max(0, i - 3)
            assert small[(g, i)] == pytest.approx(sum(xs[lo:i + 1]) / (i + 1 - lo))


def test_dense_position_matches_row_number(spark):
    rows = [(g, i * 3 + g) for g in range(4) for i in range(50) if (i * 7 + g) % 5]
    df = spark.createDataFrame(rows, "g long, r long")
    out = dense_position(df, ["g"], ["r"], F.floor(F.col("r") / 10), "pos").collect()
    for g in range(4):
        mine = sorted((x.r, x.pos) for x in out if x.g == g)
        assert [p for _, p in mine] == list(range(len(mine)))


def _points(spark, xs):
    m, sd = np.mean(xs), np.std(xs)
    z = [[float((x - m) / sd)] for x in xs]
    return spark.createDataFrame([(1, i, zz) for i, zz in enumerate(z)], "gid long, idx long, z array<double>")


def test_vectors_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def point(i):
        seen.add(1)
        return [float(i)]

    vectors = spark.range(4).select(F.lit(1).cast("long").alias("upload_file_id"), F.col("id").alias("baris_index"), point("id").alias("x"))
    assert sum(r.z[0] for r in standardized_vectors(vectors).collect()) == pytest.approx(0) and seen.value == 4


def test_routes_are_segmented_per_kind(spark):
    months = [(kind, f"r{i}", m, v) for kind, n in (("muat", 40), ("ekspor", 3)) for i in range(n) for m in range(1 + i % 4) for v in [10.0 ** (i % 3)]]
    monthly = spark.createDataFrame([(k, datetime.date(2024, 1 + m, 1), r, "d", "c", v) for k, r, m, v in months],
                                    "tipe_file string, month date, origin_key string, destination_key string, commodity_key string, volume double")
    found = route_segments(monthly)
    rows = found.routes.collect()
    assert len(rows) == 40 and {r.tipe_file for r in rows} == {"muat"} and {r.cluster for r in rows} == {0, 1, 2}
    assert {(r.tipe_file, r.reason) for r in found.failed.collect()} == {("ekspor", "too few rows for k clusters")}
    assert sum(r.size for r in found.sizes.collect()) == 40
    assert {r.feature for r in found.centres.collect()} == {"volume", "n_months"}


def test_upload_kmeans_is_local_optimum(spark, data_dir):
    from kargo.plans.clustering import upload_cluster_job

    job = upload_cluster_job(spark, f"{data_dir}/sf0.001")
    rows = job.table.select("gid", "idx", "z").join(job.labels, ["gid", "idx"]).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.gid, []).append((r.cluster, r.z))
    assert groups
    for g, pts in groups.items():
        lab = np.array([c for c, _ in pts])
        z = np.array([zz for _, zz in pts])
        assert set(lab) == {0, 1, 2}
        cen = np.array([z[lab == c].mean(0) for c in range(3)])
        d2 = ((z[:, None, :] - cen[None]) ** 2).sum(-1)
        assert np.all(d2[np.arange(len(z)), lab] <= d2.min(1) + 1e-9), g
    sizes = {(r.gid, r.cluster): r.size for r in job.sizes.collect()}
    assert sum(sizes.values()) == len(rows)
