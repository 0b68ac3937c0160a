"""Feature and smoothing jobs over cleaned, unmerged sheet rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kargo.operators.features import FeaturePlan
from kargo.operators.windows import trailing_mean
from kargo.plans.sheets import sheet_pipeline

U = "upload_file_id"

# Allowed smoothing windows (rows) and the default.
MIN_WINDOW, MAX_WINDOW, DEFAULT_WINDOW = 2, 10, 3


def feature_plan(spark: SparkSession, base: str) -> FeaturePlan:
    return FeaturePlan(sheet_pipeline(spark, base))


def select_numeric(spark: SparkSession, base: str) -> DataFrame:
    return feature_plan(spark, base).select_numeric


def coerce_numeric(spark: SparkSession, base: str) -> DataFrame:
    return feature_plan(spark, base).coerce_numeric


def screen_categoricals(spark: SparkSession, base: str) -> DataFrame:
    return feature_plan(spark, base).screen_categoricals


def label_encode(spark: SparkSession, base: str) -> DataFrame:
    return feature_plan(spark, base).label_encode


def prepare_features(spark: SparkSession, base: str) -> DataFrame:
    return feature_plan(spark, base).prepare_features


def impute_features(spark: SparkSession, base: str) -> DataFrame:
    m = feature_plan(spark, base).matrix
    return m.select(U, "new_row_idx", "feature", "value")


def smooth(plan: FeaturePlan, w: int = DEFAULT_WINDOW) -> DataFrame:
    """Trailing mean of every feature over each upload's kept rows, ``w`` rows wide."""
    m = plan.matrix.select(U, "new_row_idx", "col_pos", "feature", "value")
    return trailing_mean(m, [U, "col_pos", "feature"], "new_row_idx", "value", w, "moving_avg").drop("col_pos")


def moving_average(spark: SparkSession, base: str) -> DataFrame:
    return smooth(feature_plan(spark, base), DEFAULT_WINDOW)


@dataclass
class SmoothingReport:
    """Result of the smoothing job: averages per row and feature, and a summary per upload."""

    averages: DataFrame
    summary: DataFrame


def smooth_uploads(plan: FeaturePlan, w: int = DEFAULT_WINDOW) -> SmoothingReport:
    """Clean without merging, choose features and smooth; uploads without features are reported failed."""
    if not isinstance(w, int) or not MIN_WINDOW <= w <= MAX_WINDOW:
        raise ValueError(f"window must be an integer from {MIN_WINDOW} to {MAX_WINDOW} rows, got {w!r}")
    return SmoothingReport(smooth(plan, w), plan.summary)


def smooth_upload(spark: SparkSession, base: str) -> DataFrame:
    return smooth_uploads(feature_plan(spark, base), DEFAULT_WINDOW).averages


def smoothing_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per upload, failed ones included: kept rows, features, whether they were encoded, and why there are none."""
    plan = feature_plan(spark, base)
    chosen = plan.summary.select(U, "features", "used_encoding")
    rows = plan.sheets.upload_counts.select(U, F.coalesce("n_kept_rows", F.lit(0)).cast("long").alias("total_rows"))
    found = rows.join(chosen, U, "left").withColumn("features", F.coalesce("features", F.array().cast("array<string>")))
    status = F.when(F.size("features") > 0, "ok").when(F.col("total_rows") == 0, "no rows").otherwise("no features")
    return found.select(U, "total_rows", "features", F.coalesce("used_encoding", F.lit(False)).alias("used_encoding"), status.alias("status"))
