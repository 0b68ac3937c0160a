"""Moving-average forecasts of monthly commodity volume from stored rows.

A forecast request names a dataset kind, a target month and a window ``w``.
Its history is the ``w`` months before the target.  A month with any stored
row of a processed upload uses those rows ("actual"); a month with none falls
back to the commodity forecasts of completed earlier runs for that month
("forecast").  A commodity is forecast when it has a valid observation in
every required month.

``ForecastPlan`` evaluates any number of requests in one Spark plan: every
intermediate table carries ``request_id``, so a batch of pending requests, a
backtest over all months, or one interactive request are the same job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kargo.functions.text import FLOAT_TEXT, float_text_value, month_key, month_start, norm_label, strip_ws
from kargo.session import materialize
from kargo.sources.stored import is_json_number, with_json_members

RQ = "request_id"

# Member names read from stored rows, case-sensitive, in the order listed.
COMMODITY_MEMBERS = ["Komoditas", "komoditas", "Commodity", "commodity", "Nama Tercetak", "nama tercetak"]
VOLUME_MEMBERS = ["volumeP8", "Volume", "volume", "Jumlah", "jumlah", "Harga Barang (Rp)"]


# --------------------------------------------------------------- observations
def extract_observations(
    stored: DataFrame,
    commodity_members: list[str] = COMMODITY_MEMBERS,
    volume_members: list[str] = VOLUME_MEMBERS,
) -> DataFrame:
    """Commodity and volume of each stored row that is a JSON object.

    Commodity: first listed member (document order) whose trimmed text is
    non-empty, else ''.  Volume: first listed member holding a number (JSON
    number, or text a float parser reads, nan/inf included) that is not
    zero; failing that, the first JSON number above zero under any name;
    else 0.0.  Booleans and nulls are never volumes.
    """
    cm = F.array(*[F.lit(x) for x in commodity_members])
    vm = F.array(*[F.lit(x) for x in volume_members])

    def numeric_value(m: Column) -> Column:
        return F.when(is_json_number(m), m["text"].try_cast("double")).when(
            (m["type"] == "STRING") & strip_ws(m["text"]).rlike(FLOAT_TEXT), float_text_value(m["text"])
        )

    commodity = F.filter(
        "_members", lambda m: F.array_contains(cm, m["name"]) & (F.coalesce(strip_ws(m["text"]), F.lit("")) != "")
    )
    volumes = F.filter(
        F.transform(
            F.filter("_members", lambda m: F.array_contains(vm, m["name"])), lambda m: numeric_value(m)
        ),
        lambda v: v.isNotNull() & (v != 0.0),
    )
    fallback = F.filter(
        F.transform(F.filter("_members", lambda m: is_json_number(m)), lambda m: m["text"].try_cast("double")),
        lambda v: v > 0.0,
    )
    return (
        with_json_members(stored, "kolom_nilai", "_members")
        .where(F.col("_members").isNotNull())
        .withColumn("commodity", F.coalesce(strip_ws(F.get(commodity, 0)["text"]), F.lit("")))
        .withColumn("volume", F.coalesce(F.get(volumes, 0), F.get(fallback, 0), F.lit(0.0)))
        .drop("_members")
    )


def valid(obs: DataFrame) -> DataFrame:
    """Observations with a commodity and a positive, finite volume (NaN > 0 holds in Spark)."""
    v = F.col("volume")
    return obs.where(
        (F.col("commodity") != "") & (v > 0) & ~F.isnan(v) & (v != F.lit(float("inf")))
    )


def forecast_observations(details: DataFrame) -> DataFrame:
    """Stored forecast details as observations; null commodity counts as '', null volume as 0."""
    return valid(
        details.withColumn("commodity", F.coalesce(strip_ws(F.col("komoditas")), F.lit(""))).withColumn(
            "volume", F.coalesce(F.col("volume_predicted"), F.lit(0.0))
        )
    )


# ------------------------------------------------------------------- inputs
def upload_months(upload_files: DataFrame) -> DataFrame:
    """Uploads with normalized kind, month and processed flag."""
    return upload_files.select(
        F.col("id").alias("upload_file_id"),
        norm_label(F.col("tipe_file")).alias("kind"),
        month_start(F.col("tahun"), F.col("bulan")).alias("month"),
        (norm_label(F.col("status")) == "processed").alias("processed"),
    )


def run_months(prediction_results: DataFrame) -> DataFrame:
    """Forecast runs with normalized kind, target month and completed flag."""
    return prediction_results.select(
        F.col("id").alias("prediction_result_id"),
        norm_label(F.col("tipe_file")).alias("kind"),
        month_start(F.col("tahun_prediksi"), F.col("bulan_prediksi")).alias("month"),
        (norm_label(F.col("status")) == "completed").alias("completed"),
    )


def single_request(spark, kind: str, year: int, month: int, w: int, request_id: int = 0) -> DataFrame:
    """A one-row request table."""
    return spark.createDataFrame(
        [(request_id, kind, year, month, w)], "request_id long, kind string, year int, month int, w int"
    ).select(RQ, norm_label(F.col("kind")).alias("kind"), month_start(F.col("year"), F.col("month")).alias("target"), "w")


def lookback(requests: DataFrame) -> DataFrame:
    """The ``w`` months before each request's target: ``lag`` 1 is the newest."""
    ok = requests.where(F.col("target").isNotNull() & (F.col("w") >= 1))
    return (
        ok.select(RQ, "kind", "target", "w", F.explode(F.sequence(F.lit(1), F.col("w"))).alias("lag"))
        .withColumn("month", F.add_months(F.col("target"), -F.col("lag")))
        .withColumn("month_key", month_key(F.col("month")))
    )


# --------------------------------------------------------------------- plan
class ForecastPlan:
    """History, diagnostics and forecasts of a table of requests.

    ``requests``: ``request_id, kind, target (date), w``.  ``stored`` are
    preprocessed rows, ``uploads``/``runs`` come from ``upload_months`` and
    ``run_months``, ``details`` are stored forecast details.  With
    ``use_forecasts=False`` the history is built from actual rows only.
    """

    def __init__(
        self,
        requests: DataFrame,
        uploads: DataFrame,
        stored: DataFrame,
        runs: DataFrame | None = None,
        details: DataFrame | None = None,
        use_forecasts: bool = True,
        observations: DataFrame | None = None,
    ):
        self.requests = requests
        self.uploads = uploads
        self.stored = stored
        self.runs = runs
        self.details = details
        self.use_forecasts = use_forecasts and runs is not None and details is not None
        # valid observations of the stored rows, when the caller already has them
        self.observations = observations

    @cached_property
    def months(self) -> DataFrame:
        return lookback(self.requests)

    @cached_property
    def upload_requests(self) -> DataFrame:
        """(request, month, upload) for processed uploads of the request's kind and months."""
        up = self.uploads.where(F.col("processed")).select("upload_file_id", "kind", "month")
        return self.months.select(RQ, "kind", "month").join(up, ["kind", "month"]).select(RQ, "month", "upload_file_id")

    @cached_property
    def actual_rows(self) -> DataFrame:
        """Stored rows of qualifying uploads, valid or not, per request and month."""
        return self.stored.join(self.upload_requests, "upload_file_id")

    @cached_property
    def actual_months(self) -> DataFrame:
        return materialize(self.actual_rows.select(RQ, "month").distinct())

    @cached_property
    def forecast_rows(self) -> DataFrame:
        """Details of completed runs whose target is a required month."""
        if not self.use_forecasts:
            return None
        rn = self.runs.where(F.col("completed")).select("prediction_result_id", "kind", "month")
        req = self.months.select(RQ, "kind", "month").join(rn, ["kind", "month"]).select(RQ, "month", "prediction_result_id")
        return self.details.join(req, "prediction_result_id")

    @cached_property
    def fallback_rows(self) -> DataFrame:
        """Forecast rows of months without any actual row (per month, never per commodity)."""
        if not self.use_forecasts:
            return None
        return self.forecast_rows.join(self.actual_months, [RQ, "month"], "left_anti")

    @cached_property
    def history(self) -> DataFrame:
        """Valid actual and fallback observations: ``request_id, source, row_id, month, commodity, volume``.

        ``o1, o2, o3`` order rows within a month: (baris_index, upload, id) for
        actual rows, (run, id) for forecasts.
        """
        needed = self.upload_requests.select("upload_file_id").distinct()
        if self.observations is not None:
            obs = self.observations.join(needed, "upload_file_id", "left_semi")
        else:
            # materialized before filtering, so the extraction runs once
            obs = valid(
                materialize(
                    extract_observations(
                        self.stored.join(needed, "upload_file_id", "left_semi").select(
                            "id", "upload_file_id", "baris_index", "kolom_nilai"
                        )
                    ).drop("kolom_nilai")
                )
            )
        actual = obs.join(self.upload_requests, "upload_file_id").select(
            RQ,
            F.lit("actual").alias("source"),
            F.col("id").alias("row_id"),
            "month",
            "commodity",
            "volume",
            F.col("baris_index").alias("o1"),
            F.col("upload_file_id").alias("o2"),
            F.col("id").alias("o3"),
        )
        if not self.use_forecasts:
            return materialize(actual)
        fc = forecast_observations(self.fallback_rows).select(
            RQ,
            F.lit("forecast").alias("source"),
            F.col("id").alias("row_id"),
            "month",
            "commodity",
            "volume",
            F.col("prediction_result_id").alias("o1"),
            F.col("id").alias("o2"),
            F.lit(0).cast("long").alias("o3"),
        )
        return materialize(actual.unionByName(fc))

    @cached_property
    def missing(self) -> DataFrame:
        """Required months with no actual row and no valid fallback observation."""
        fc_months = self.history.where(F.col("source") == "forecast").select(RQ, "month").distinct()
        return (
            self.months.join(self.actual_months, [RQ, "month"], "left_anti")
            .join(fc_months, [RQ, "month"], "left_anti")
            .select(RQ, "month", "month_key", "lag")
        )

    @cached_property
    def monthly(self) -> DataFrame:
        """Volume per request, commodity and month (unrounded)."""
        return (
            self.history.groupBy(RQ, "commodity", "month")
            .agg(F.sum("volume").alias("total"), F.count(F.lit(1)).alias("n_rows"))
            .withColumn("month_key", month_key(F.col("month")))
        )

    @cached_property
    def series(self) -> DataFrame:
        """Per request and commodity: months covered and rows, with completeness flag."""
        w = self.requests.select(RQ, "w")
        return (
            self.monthly.groupBy(RQ, "commodity")
            .agg(F.count(F.lit(1)).alias("n_months"), F.sum("n_rows").alias("n_rows"))
            .join(w, RQ)
            .withColumn("complete", F.col("n_months") == F.col("w"))
        )

    @cached_property
    def complete(self) -> DataFrame:
        return self.series.where(F.col("complete")).select(RQ, "commodity", F.col("n_rows").cast("long"))

    @cached_property
    def tail(self) -> DataFrame:
        """The last ``w`` entries of each complete commodity's list (newest month first, rows in order).

        Counted from the end, so ``pos`` 1 is the last row of the oldest month.
        The row-number filter becomes a per-group top-k, computed partially
        before the shuffle, so a hot commodity ships at most ``w`` rows per task.
        """
        order = Window.partitionBy(RQ, "commodity").orderBy(
            F.col("month").asc(), F.col("o1").desc(), F.col("o2").desc(), F.col("o3").desc()
        )
        h = self.history.join(self.complete.select(RQ, "commodity"), [RQ, "commodity"], "left_semi")
        # A literal bound lets the optimizer plan a per-group top-k before the shuffle.
        max_w = self.requests.agg(F.max("w")).first()[0] or 0
        return (
            h.withColumn("pos", F.row_number().over(order))
            .where(F.col("pos") <= F.lit(int(max_w)))
            .join(self.requests.select(RQ, "w"), RQ)
            .where(F.col("pos") <= F.col("w"))
            .drop("w")
        )

    @cached_property
    def means(self) -> DataFrame:
        """Forecast value per complete commodity, by rows (tail) and by monthly totals."""
        rows = self.tail.groupBy(RQ, "commodity").agg(F.bround(F.avg("volume"), 2).alias("volume_predicted"))
        monthly = (
            self.monthly.join(self.complete.select(RQ, "commodity"), [RQ, "commodity"], "left_semi")
            .groupBy(RQ, "commodity")
            .agg(F.bround(F.avg("total"), 2).alias("volume_predicted_monthly"))
        )
        return rows.join(monthly, [RQ, "commodity"])

    @cached_property
    def history_maps(self) -> DataFrame:
        """Per complete commodity: month key -> monthly total, newest month first."""
        m = self.monthly.join(self.complete.select(RQ, "commodity"), [RQ, "commodity"], "left_semi")
        entries = F.transform(
            F.sort_array(F.collect_list(F.struct(F.col("month"), F.col("month_key"), F.col("total"))), asc=False),
            lambda e: F.struct(e["month_key"].alias("key"), e["total"].alias("value")),
        )
        return m.groupBy(RQ, "commodity").agg(F.map_from_entries(entries).alias("history")).withColumn(
            "history_json", F.to_json("history")
        )

    @cached_property
    def status(self) -> DataFrame:
        """One row per request: ``ok`` and, when not, why (invalid, missing months, nothing complete)."""
        miss = self.missing.groupBy(RQ).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("lag", "month_key"))), lambda e: e["month_key"]).alias(
                "missing_keys"
            )
        )
        n_complete = self.complete.groupBy(RQ).agg(F.count(F.lit(1)).alias("n_complete"))
        r = self.requests.join(miss, RQ, "left").join(n_complete, RQ, "left")
        invalid = F.col("target").isNull() | F.col("w").isNull() | (F.col("w") < 1)
        reason = (
            F.when(invalid, F.lit("invalid parameters"))
            .when(F.size(F.coalesce(F.col("missing_keys"), F.array())) > 0,
                  F.concat(F.lit("incomplete data for months: "), F.array_join("missing_keys", ", ")))
            .when(F.coalesce(F.col("n_complete"), F.lit(0)) == 0, F.lit("no commodity has data in every month"))
        )
        return r.select(
            RQ,
            reason.isNull().alias("ok"),
            reason.alias("reason"),
            F.coalesce(F.col("missing_keys"), F.array().cast("array<string>")).alias("missing_keys"),
            F.coalesce(F.col("n_complete"), F.lit(0)).cast("long").alias("n_complete"),
        )

    @cached_property
    def forecasts(self) -> DataFrame:
        """Forecast rows of successful requests: ``request_id, komoditas, asal, tujuan, volume_predicted, history_json``."""
        ok = self.status.where(F.col("ok")).select(RQ)
        return (
            self.means.join(ok, RQ, "left_semi")
            .join(self.history_maps, [RQ, "commodity"])
            .select(
                RQ,
                F.col("commodity").alias("komoditas"),
                F.lit("").alias("asal"),
                F.lit("").alias("tujuan"),
                "volume_predicted",
                "history_json",
            )
        )

    # ------------------------------------------------------------ diagnostics
    @cached_property
    def coverage(self) -> DataFrame:
        """Per required month: rows and whether they are actual, forecast or missing."""
        act = self.actual_rows.groupBy(RQ, "month").agg(F.count(F.lit(1)).alias("_a"))
        m = self.months.join(act, [RQ, "month"], "left")
        if self.use_forecasts:
            fb = self.fallback_rows.groupBy(RQ, "month").agg(F.count(F.lit(1)).alias("_f"))
            m = m.join(fb, [RQ, "month"], "left")
        else:
            m = m.withColumn("_f", F.lit(None).cast("long"))
        source = F.when(F.col("_a") > 0, "actual").when(F.col("_f") > 0, "forecast").otherwise("missing")
        return m.select(
            RQ,
            "month",
            "month_key",
            source.alias("source"),
            F.coalesce(F.col("_a"), F.col("_f"), F.lit(0)).cast("long").alias("n_rows"),
        )

    @cached_property
    def consistency(self) -> DataFrame:
        s = self.series.groupBy(RQ).agg(
            F.count(F.lit(1)).alias("n_commodities"), F.count_if(F.col("complete")).alias("n_complete")
        )
        return self.requests.select(RQ).join(s, RQ, "left").select(
            RQ,
            F.coalesce(F.col("n_commodities"), F.lit(0)).cast("long").alias("n_commodities"),
            F.coalesce(F.col("n_complete"), F.lit(0)).cast("long").alias("n_complete"),
            (F.coalesce(F.col("n_commodities"), F.lit(0)) - F.coalesce(F.col("n_complete"), F.lit(0)))
            .cast("long")
            .alias("n_incomplete"),
        )

    def incomplete_examples(self, n: int = 5) -> DataFrame:
        """The first ``n`` incomplete commodities (code-point order) with the month keys they lack."""
        inc = self.series.where(~F.col("complete"))
        top = inc.withColumn("_r", F.row_number().over(Window.partitionBy(RQ).orderBy("commodity"))).where(
            F.col("_r") <= n
        )
        present = self.monthly.join(top.select(RQ, "commodity"), [RQ, "commodity"], "left_semi").select(
            RQ, "commodity", "month"
        )
        needed = top.select(RQ, "commodity").join(self.months.select(RQ, "month", "month_key", "lag"), RQ)
        lacking = needed.join(present, [RQ, "commodity", "month"], "left_anti").groupBy(RQ, "commodity").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("lag", "month_key"))), lambda e: e["month_key"]).alias(
                "missing_keys"
            )
        )
        return top.join(lacking, [RQ, "commodity"], "left").select(
            RQ,
            "commodity",
            F.coalesce(F.col("missing_keys"), F.array().cast("array<string>")).alias("missing_keys"),
            F.col("n_months").cast("int").alias("n_present"),
        )
