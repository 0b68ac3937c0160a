"""Forecast jobs over stored rows and earlier forecast runs.

The single-request jobs default to kind ``muat``, target August 2023 and a
three-month window; ``pending_forecasts`` evaluates every pending request
of ``prediction_results`` in one plan, and ``forecast_backtest`` every
(kind, month) that has three months of actual history.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kargo.functions.text import month_start, norm_label
from kargo.operators.forecast import (
    RQ,
    ForecastPlan,
    extract_observations,
    forecast_observations,
    lookback,
    run_months,
    single_request,
    upload_months,
    valid,
)
from kargo.operators.windows import dense_position
from kargo.session import materialize
from kargo.sources.stored import decode_rows
from kargo.sources.tables import Tables


@dataclass(frozen=True)
class Request:
    kind: str = "muat"
    year: int = 2023
    month: int = 8
    w: int = 3


DEFAULT_REQUEST = Request()


def plan_for(spark: SparkSession, base: str, req: Request = DEFAULT_REQUEST, use_forecasts: bool = True) -> ForecastPlan:
    t = Tables(spark, base)
    return ForecastPlan(
        single_request(spark, req.kind, req.year, req.month, req.w),
        upload_months(t.upload_files),
        t.preprocessed_data,
        run_months(t.prediction_results),
        t.prediction_details,
        use_forecasts=use_forecasts,
    )


# ------------------------------------------------------------ stored rows
def decode_json_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows that are JSON objects, as member name -> value text."""
    d = decode_rows(Tables(spark, base).preprocessed_data)
    return d.select("id", "upload_file_id", "baris_index", "fields", F.col("n_fields").cast("int"))


def extract_stored_observations(spark: SparkSession, base: str) -> DataFrame:
    """Commodity and volume of every stored JSON object row."""
    t = Tables(spark, base)
    return extract_observations(t.preprocessed_data).select("id", "upload_file_id", "baris_index", "commodity", "volume")


def valid_observations(spark: SparkSession, base: str) -> DataFrame:
    """Observations with a commodity and a positive, finite volume."""
    return valid(extract_stored_observations(spark, base))


def repeated_stored_rows(spark: SparkSession, base: str) -> DataFrame:
    """(upload, position) pairs stored more than once, with their ids and distinct texts."""
    s = Tables(spark, base).preprocessed_data
    return (
        s.groupBy("upload_file_id", "baris_index")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.count_distinct("kolom_nilai").alias("n_distinct_values"),
            F.sort_array(F.collect_list("id")).alias("ids"),
        )
        .where(F.col("n_copies") > 1)
        .select("upload_file_id", "baris_index", F.col("n_copies").cast("long"),
                F.col("n_distinct_values").cast("long"), "ids")
    )


def stored_key_inventory(spark: SparkSession, base: str) -> DataFrame:
    """JSON member names of stored rows per dataset kind, with where they first appear."""
    t = Tables(spark, base)
    up = upload_months(t.upload_files).select("upload_file_id", F.col("kind").alias("tipe_file"))
    d = decode_rows(t.preprocessed_data.select("id", "upload_file_id", "kolom_nilai")).join(up, "upload_file_id")
    names = d.select("tipe_file", "upload_file_id", F.posexplode(F.transform("members", lambda m: m["name"])).alias("pos", "field_name"))
    return names.groupBy("tipe_file", "field_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("upload_file_id").cast("long").alias("n_uploads"),
        F.min("pos").cast("int").alias("first_position"),
    )


def processed_observations(t: Tables) -> DataFrame:
    """Valid observations of the stored rows of processed uploads (``id, upload_file_id, baris_index, commodity, volume``)."""
    up = upload_months(t.upload_files).where(F.col("processed"))
    stored = t.preprocessed_data.join(up.select("upload_file_id"), "upload_file_id", "left_semi")
    # materialized before filtering, so the extraction runs once (not again inside the filter)
    obs = materialize(extract_observations(stored).select("id", "upload_file_id", "baris_index", "commodity", "volume"))
    return valid(obs)


def monthly_volume(obs: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Total, rows and uploads per kind, month and commodity of processed-upload observations."""
    up = upload_months(upload_files).where(F.col("processed"))
    return obs.join(up, "upload_file_id").groupBy(F.col("kind").alias("tipe_file"), "month", "commodity").agg(
        F.sum("volume").alias("total"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("upload_file_id").cast("long").alias("n_uploads"),
    )


def commodity_monthly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Valid stored volume per kind, month and commodity over processed uploads."""
    t = Tables(spark, base)
    return monthly_volume(processed_observations(t), t.upload_files)


def kind_month_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Uploads, processed uploads, stored rows and completed runs per kind and month."""
    t = Tables(spark, base)
    up = upload_months(t.upload_files)
    rows_per_upload = t.preprocessed_data.groupBy("upload_file_id").agg(F.count(F.lit(1)).alias("_n"))
    u = (
        up.join(rows_per_upload, "upload_file_id", "left")
        .groupBy("kind", "month")
        .agg(
            F.count(F.lit(1)).alias("n_uploads"),
            F.count_if(F.col("processed")).alias("n_processed"),
            F.sum(F.when(F.col("processed"), F.coalesce(F.col("_n"), F.lit(0))).otherwise(0)).alias("n_stored_rows"),
        )
    )
    r = run_months(t.prediction_results).groupBy("kind", "month").agg(
        F.count_if(F.col("completed")).alias("n_completed_runs")
    )
    return u.join(r, ["kind", "month"], "full").where(F.col("month").isNotNull()).select(
        F.col("kind").alias("tipe_file"),
        "month",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_uploads", "n_processed", "n_stored_rows", "n_completed_runs")],
    )


# ------------------------------------------------------------ one request
def lookback_months(spark: SparkSession, base: str) -> DataFrame:
    """The window months before each stored forecast run's target."""
    r = Tables(spark, base).prediction_results.select(
        F.col("id").alias(RQ),
        F.lit("").alias("kind"),
        month_start(F.col("tahun_prediksi"), F.col("bulan_prediksi")).alias("target"),
        F.col("window_size").alias("w"),
    )
    return lookback(r).select(F.col(RQ).alias("id"), F.col("lag").cast("int"), "month", "month_key")


def actual_history(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.actual_rows.select("id", "upload_file_id", "baris_index", "month", "kolom_nilai")


def forecast_history(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.forecast_rows.select("id", "prediction_result_id", "month", "komoditas", "volume_predicted")


def fallback_history(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.fallback_rows.select("id", "prediction_result_id", "month", "komoditas", "volume_predicted")


def forecasts_as_observations(spark: SparkSession, base: str) -> DataFrame:
    """Valid details of completed runs as observations of commodity and volume."""
    t = Tables(spark, base)
    runs = run_months(t.prediction_results).where(F.col("completed"))
    rk = t.prediction_results.select(F.col("id").alias("prediction_result_id"), norm_label(F.col("tipe_file")).alias("tipe_file"))
    d = t.prediction_details.join(runs.select("prediction_result_id", "month"), "prediction_result_id").join(
        rk, "prediction_result_id"
    )
    return forecast_observations(d).select("id", "prediction_result_id", "tipe_file", "month", "commodity", "volume")


def union_history(spark: SparkSession, base: str) -> DataFrame:
    """Valid actual and fallback observations with their order (``seq``) within the month.

    ``seq`` is numbered in ordered buckets of equal first order key, so one
    month's rows are never sorted in a single task.
    """
    p = plan_for(spark, base)
    h = dense_position(p.history, ["month"], ["o1", "o2", "o3"], F.col("o1"), "seq")
    return h.select("source", "row_id", "month", "seq", "commodity", "volume")


def missing_months(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.missing.select("month", "month_key")


def monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.monthly.select("commodity", "month", "month_key", "total", F.col("n_rows").cast("long"))


def complete_series(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.complete.select("commodity", "n_rows")


def tail_observations(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.tail.select("commodity", F.col("pos").cast("int"), "month", "source", "row_id", "volume")


def forecast_mean(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.means.select("commodity", "volume_predicted", "volume_predicted_monthly")


def history_map(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.history_maps.select("commodity", "history", "history_json")


def history_coverage(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.coverage.select("month", "month_key", "source", "n_rows")


def series_consistency(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.consistency.select("n_commodities", "n_complete", "n_incomplete")


def incomplete_examples(spark: SparkSession, base: str) -> DataFrame:
    p = plan_for(spark, base)
    return p.incomplete_examples(5).select("commodity", "missing_keys", "n_present")


def forecast_month(spark: SparkSession, base: str) -> DataFrame:
    """Forecast per commodity for one kind and month; no rows when the history is incomplete."""
    p = plan_for(spark, base)
    return p.forecasts.select("komoditas", "asal", "tujuan", "volume_predicted", "history_json")


# ------------------------------------------------------------ many requests
def pending_requests(prediction_results: DataFrame) -> DataFrame:
    """Pending forecast runs as a request table (invalid parameters kept, they fail)."""
    return request_columns(prediction_results.where(norm_label(F.col("status")) == "pending"))


def request_columns(prediction_results: DataFrame, *others: str) -> DataFrame:
    """Forecast runs as a request table: dataset kind, target month and window."""
    return prediction_results.select(
        F.col("id").alias(RQ),
        norm_label(F.col("tipe_file")).alias("kind"),
        month_start(F.col("tahun_prediksi"), F.col("bulan_prediksi")).alias("target"),
        F.col("window_size").alias("w"),
        *others,
    )


def pending_plan(spark: SparkSession, base: str) -> ForecastPlan:
    t = Tables(spark, base)
    return ForecastPlan(
        pending_requests(t.prediction_results),
        upload_months(t.upload_files),
        t.preprocessed_data,
        run_months(t.prediction_results),
        t.prediction_details,
    )


def pending_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts of every pending request; requests see only runs completed before the job."""
    p = pending_plan(spark, base)
    return p.forecasts.select(
        F.col(RQ).alias("prediction_result_id"), "komoditas", "asal", "tujuan", "volume_predicted", "history_json"
    )


def request_status(plan: ForecastPlan) -> DataFrame:
    """Per request: whether it gives forecasts, else why not and which months are missing.

    ``status`` is 'invalid request', 'missing months', 'no complete commodity' or 'ok'.
    """
    found = plan.status.drop("n_complete").join(plan.consistency, RQ).join(plan.requests, RQ)
    valid_request = F.coalesce(F.col("target").isNotNull() & (F.col("w") >= 1), F.lit(False))
    status = (
        F.when(~valid_request, "invalid request")
        .when(F.size("missing_keys") > 0, "missing months")
        .when(F.col("n_complete") == 0, "no complete commodity")
        .otherwise("ok")
    )
    return found.select(RQ, status.alias("status"), "missing_keys", "n_commodities", "n_complete")


def forecast_request_status(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every pending forecast request, judged on the data before the job."""
    return request_status(pending_plan(spark, base)).withColumnRenamed(RQ, "prediction_result_id")


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Status and result count per forecast run after the pending requests have run."""
    t = Tables(spark, base)
    results = pending_forecasts(spark, base).groupBy("prediction_result_id").agg(F.count(F.lit(1)).alias("_new"))
    stored = t.prediction_details.groupBy("prediction_result_id").agg(F.count(F.lit(1)).alias("_old"))
    pr = t.prediction_results
    pending = norm_label(F.col("status")) == "pending"
    return (
        pr.join(results, pr.id == results.prediction_result_id, "left")
        .drop("prediction_result_id")
        .join(stored, pr.id == stored.prediction_result_id, "left")
        .select(
            "id",
            "tipe_file",
            "bulan_prediksi",
            "tahun_prediksi",
            F.when(pending, F.when(F.coalesce(F.col("_new"), F.lit(0)) > 0, "completed").otherwise("error"))
            .otherwise(F.col("status"))
            .alias("status"),
            F.when(pending, F.coalesce(F.col("_new"), F.lit(0)))
            .otherwise(F.coalesce(F.col("_old"), F.lit(0)))
            .cast("long")
            .alias("total_predicted"),
        )
    )


def backtest_requests(uploads: DataFrame, stored: DataFrame, w: int = 3) -> DataFrame:
    """Every (kind, target) whose ``w`` previous months all have actual stored rows."""
    have = (
        uploads.where(F.col("processed"))
        .join(stored.select("upload_file_id").distinct(), "upload_file_id", "left_semi")
        .select("kind", "month")
        .distinct()
    )
    cand = have.select("kind", F.explode(F.sequence(F.lit(1), F.lit(w))).alias("lag"), "month").select(
        "kind", F.add_months("month", F.col("lag")).alias("target")
    )
    counts = cand.groupBy("kind", "target").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == w)
    return counts.select(
        F.xxhash64("kind", "target").alias(RQ), "kind", "target", F.lit(w).alias("w")
    )


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Forecast every kind and month from actual history; compare with the actual month total."""
    t = Tables(spark, base)
    uploads = upload_months(t.upload_files)
    reqs = materialize(backtest_requests(uploads, t.preprocessed_data, 3))
    obs = processed_observations(t)
    p = ForecastPlan(reqs, uploads, t.preprocessed_data, use_forecasts=False, observations=obs)
    actual = monthly_volume(obs, t.upload_files).where(F.col("total") > 0)
    f = p.forecasts.join(reqs, RQ)
    return f.join(
        actual,
        (f.kind == actual.tipe_file) & (f.target == actual.month) & (f.komoditas == actual.commodity),
    ).select(
        "tipe_file",
        F.col("target").alias("target_month"),
        "commodity",
        F.col("volume_predicted").alias("forecast"),
        F.col("total").alias("actual"),
        F.abs(F.col("volume_predicted") - F.col("total")).alias("abs_error"),
        (F.abs(F.col("volume_predicted") - F.col("total")) / F.col("total")).alias("pct_error"),
    )


# ------------------------------------------------------------ results as SQL
# The same results stated in plain SQL (DuckDB dialect, tables as views under their own names) for
# the queries whose result plain SQL states directly.  Tests compare the
# Spark jobs with them.
_REQ_MONTHS_SQL = """
req(kind, target, w) AS (SELECT 'muat', DATE '2023-08-01', 3),
months AS (
  SELECT CAST(target - INTERVAL (lag) MONTH AS DATE) AS month, lag
  FROM req, range(1, (SELECT w FROM req) + 1) t(lag)
)"""

REPEATED_STORED_ROWS_SQL = """
SELECT upload_file_id, baris_index, count(*) AS n_copies,
       count(DISTINCT kolom_nilai) AS n_distinct_values, list_sort(list(id)) AS ids
FROM preprocessed_data
GROUP BY upload_file_id, baris_index
HAVING count(*) > 1
"""

KIND_MONTH_COVERAGE_SQL = """
WITH u AS (
  SELECT id, lower(trim(tipe_file)) AS tipe_file, make_date(tahun, bulan, 1) AS month,
         lower(trim(status)) = 'processed' AS processed
  FROM upload_files WHERE bulan BETWEEN 1 AND 12
), rows_per AS (SELECT upload_file_id, count(*) AS n FROM preprocessed_data GROUP BY 1),
ua AS (
  SELECT tipe_file, month, count(*) AS n_uploads, count(*) FILTER (WHERE processed) AS n_processed,
         coalesce(sum(CASE WHEN processed THEN coalesce(r.n, 0) ELSE 0 END), 0) AS n_stored_rows
  FROM u LEFT JOIN rows_per r ON r.upload_file_id = u.id GROUP BY 1, 2
), ra AS (
  SELECT lower(trim(tipe_file)) AS tipe_file, make_date(tahun_prediksi, bulan_prediksi, 1) AS month,
         count(*) FILTER (WHERE lower(trim(status)) = 'completed') AS n_completed_runs
  FROM prediction_results WHERE bulan_prediksi BETWEEN 1 AND 12 GROUP BY 1, 2
)
SELECT coalesce(ua.tipe_file, ra.tipe_file) AS tipe_file, coalesce(ua.month, ra.month) AS month,
       coalesce(n_uploads, 0) AS n_uploads, coalesce(n_processed, 0) AS n_processed,
       coalesce(n_stored_rows, 0) AS n_stored_rows, coalesce(n_completed_runs, 0) AS n_completed_runs
FROM ua FULL OUTER JOIN ra ON ua.tipe_file = ra.tipe_file AND ua.month = ra.month
"""

LOOKBACK_MONTHS_SQL = """
SELECT id, CAST(lag AS INTEGER) AS lag,
       CAST(make_date(tahun_prediksi, bulan_prediksi, 1) - INTERVAL (lag) MONTH AS DATE) AS month,
       strftime(CAST(make_date(tahun_prediksi, bulan_prediksi, 1) - INTERVAL (lag) MONTH AS DATE), '%-m_%Y') AS month_key
FROM prediction_results, range(1, 100) t(lag)
WHERE window_size >= 1 AND lag <= window_size AND bulan_prediksi BETWEEN 1 AND 12
"""

ACTUAL_HISTORY_SQL = f"""
WITH {_REQ_MONTHS_SQL}
SELECT p.id, p.upload_file_id, p.baris_index, m.month, p.kolom_nilai
FROM preprocessed_data p
JOIN upload_files u ON u.id = p.upload_file_id
JOIN months m ON make_date(u.tahun, u.bulan, 1) = m.month
WHERE lower(trim(u.tipe_file)) = 'muat' AND lower(trim(u.status)) = 'processed' AND u.bulan BETWEEN 1 AND 12
"""

FORECAST_HISTORY_SQL = f"""
WITH {_REQ_MONTHS_SQL}
SELECT d.id, d.prediction_result_id, m.month, d.komoditas, d.volume_predicted
FROM prediction_details d
JOIN prediction_results r ON r.id = d.prediction_result_id
JOIN months m ON make_date(r.tahun_prediksi, r.bulan_prediksi, 1) = m.month
WHERE lower(trim(r.tipe_file)) = 'muat' AND lower(trim(r.status)) = 'completed'
  AND r.bulan_prediksi BETWEEN 1 AND 12
"""

FALLBACK_HISTORY_SQL = f"""
WITH {_REQ_MONTHS_SQL},
actual_months AS (
  SELECT DISTINCT m.month FROM preprocessed_data p
  JOIN upload_files u ON u.id = p.upload_file_id
  JOIN months m ON make_date(u.tahun, u.bulan, 1) = m.month
  WHERE lower(trim(u.tipe_file)) = 'muat' AND lower(trim(u.status)) = 'processed' AND u.bulan BETWEEN 1 AND 12
)
SELECT d.id, d.prediction_result_id, m.month, d.komoditas, d.volume_predicted
FROM prediction_details d
JOIN prediction_results r ON r.id = d.prediction_result_id
JOIN months m ON make_date(r.tahun_prediksi, r.bulan_prediksi, 1) = m.month
WHERE lower(trim(r.tipe_file)) = 'muat' AND lower(trim(r.status)) = 'completed'
  AND r.bulan_prediksi BETWEEN 1 AND 12
  AND m.month NOT IN (SELECT month FROM actual_months)
"""

FORECASTS_AS_OBSERVATIONS_SQL = """
SELECT d.id, d.prediction_result_id, lower(trim(r.tipe_file)) AS tipe_file,
       make_date(r.tahun_prediksi, r.bulan_prediksi, 1) AS month,
       trim(d.komoditas) AS commodity, d.volume_predicted AS volume
FROM prediction_details d JOIN prediction_results r ON r.id = d.prediction_result_id
WHERE lower(trim(r.status)) = 'completed' AND r.bulan_prediksi BETWEEN 1 AND 12
  AND coalesce(trim(d.komoditas), '') <> ''
  AND coalesce(d.volume_predicted, 0) > 0 AND isfinite(d.volume_predicted)
"""
