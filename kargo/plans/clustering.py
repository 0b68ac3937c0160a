"""Clustering jobs: standardized k-means of each upload's merged routes.

The points of an upload are its merged routes; the features are the summed
volume (named by the upload's volume header) and every other kept numeric
column, z-scored per upload with the population deviation.  All uploads are
fitted together by ``fit_kmeans``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kargo.operators.cleaning import SheetPipeline, _at
from kargo.operators.clustering import (
    GID,
    IDX,
    centroid_distance,
    sample_points,
    silhouette,
)
from kargo.operators.kmeans import KMeansFit, fit_kmeans
from kargo.operators.windows import ranked_rows
from kargo.plans.sheets import route_monthly_volume, sheet_pipeline
from kargo.functions.text import unique_names
from kargo.session import materialize

U = "upload_file_id"

# Cluster count limits and defaults of the clustering job.
MIN_K, MAX_K, DEFAULT_K = 2, 10, 3
INIT_METHODS = ("k-means++", "random")
SILHOUETTE_SAMPLE = 10_000


def check_k(k) -> int:
    if not isinstance(k, int) or isinstance(k, bool) or not MIN_K <= k <= MAX_K:
        raise ValueError(f"number of clusters must be an integer from {MIN_K} to {MAX_K}, got {k!r}")
    return k


def normalize_init(init: str | None) -> str:
    """'random' is honoured; any other start method means 'k-means++'."""
    return init if init in INIT_METHODS else "k-means++"


def route_vectors(sheets: SheetPipeline) -> DataFrame:
    """Per merged route: feature names and original values ``x`` (volume first)."""
    x = F.concat(F.array("volume"), F.transform("feature_places", lambda i: _at("nums", i)))
    return sheets.ordered.select(U, "baris_index", "features", x.alias("x"))


def standardized_vectors(vectors: DataFrame) -> DataFrame:
    """Add per-upload ``mean``, ``sd`` (population) arrays and the z-scored vector ``z``."""
    vectors = materialize(vectors)
    stats = (
        vectors.select(U, F.posexplode("x").alias("d", "v"))
        .groupBy(U, "d")
        .agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
        .groupBy(U)
        .agg(F.sort_array(F.collect_list(F.struct("d", "m", "s"))).alias("_st"))
        .select(U, F.col("_st.m").alias("mean"), F.col("_st.s").alias("sd"))
    )
    v = vectors.join(materialize(stats), U)
    z = F.transform(
        F.sequence(F.lit(0), F.size("x") - 1),
        lambda i: F.when(_at("sd", i) > 0, (_at("x", i) - _at("mean", i)) / _at("sd", i)).otherwise(F.lit(0.0)),
    )
    return v.withColumn("z", z)


@dataclass
class ClusterJob:
    """Vectors, fit and measures of one clustering run over many groups."""

    spark: SparkSession
    vectors: DataFrame  # gid, idx, features, x, mean, sd, z
    params: DataFrame  # gid, k, init

    @cached_property
    def table(self) -> DataFrame:
        """The vectors, written once to the checkpoint folder for the fit and every measure."""
        return materialize(self.vectors)

    @cached_property
    def fit(self) -> KMeansFit:
        return fit_kmeans(self.table.select(GID, IDX, "z"), self.params)

    @cached_property
    def labels(self) -> DataFrame:
        return self.fit.assignments.select(GID, IDX, "cluster")

    @cached_property
    def points(self) -> DataFrame:
        return self.table.select(GID, IDX, "z")

    @cached_property
    def distances(self) -> DataFrame:
        return centroid_distance(self.points, self.labels)

    @cached_property
    def sizes(self) -> DataFrame:
        return self.labels.groupBy(GID, "cluster").agg(F.count(F.lit(1)).cast("long").alias("size"))

    @cached_property
    def inertia(self) -> DataFrame:
        return self.distances.groupBy(GID).agg(
            F.sum(F.col("distance") * F.col("distance")).alias("inertia"), F.count(F.lit(1)).cast("long").alias("n_rows")
        )

    @cached_property
    def silhouette(self) -> DataFrame:
        return materialize(silhouette(self.points, self.labels))

    @cached_property
    def defined(self) -> DataFrame:
        """Groups whose silhouette is defined: at least two clusters, and fewer clusters than points."""
        counts = self.sizes.groupBy(GID).agg(F.count("*").alias("k"), F.sum("size").alias("n"))
        return counts.where("k >= 2 AND k < n").select(GID)

    def silhouette_sampled(self, n: int = SILHOUETTE_SAMPLE) -> DataFrame:
        return silhouette(self.points, self.labels, sample_points(self.labels, n))

    @cached_property
    def profiles(self) -> DataFrame:
        """Centroids in original units: mean of ``x`` per (group, cluster, feature)."""
        j = self.table.select(GID, IDX, unique_names(F.col("features")).alias("features"), "x").join(self.labels, [GID, IDX])
        e = j.select(GID, "cluster", F.explode(F.arrays_zip("features", "x")).alias("e"))
        return e.groupBy(GID, "cluster", F.col("e.features").alias("feature")).agg(F.avg("e.x").alias("value"))

    @cached_property
    def records(self) -> DataFrame:
        """Assignments with distance and original feature values as a map."""
        j = self.table.select(GID, IDX, "features", "x").join(self.distances, [GID, IDX])
        return j.select(GID, IDX, "cluster", "distance", F.map_from_arrays(unique_names(F.col("features")), "x").alias("features"))

    @cached_property
    def status(self) -> DataFrame:
        """Per group: 'completed', or 'failed' with a reason (fit refused or silhouette undefined)."""
        ok = self.defined.select(GID, F.lit("completed").alias("status"), F.lit(None).cast("string").alias("reason"))
        refused = self.fit.failed.select(GID, F.lit("failed").alias("status"), "reason")
        undefined = (
            self.params.select(GID)
            .join(ok.select(GID), GID, "left_anti")
            .join(refused.select(GID), GID, "left_anti")
            .select(GID, F.lit("failed").alias("status"), F.lit("silhouette undefined for these labels").alias("reason"))
        )
        return ok.unionByName(refused).unionByName(undefined)

    def completed(self, df: DataFrame) -> DataFrame:
        """Rows of groups whose clustering succeeded (silhouette defined)."""
        return df.join(self.defined, GID, "left_semi")


def upload_cluster_job(spark: SparkSession, base: str, k: int = DEFAULT_K, init: str = "k-means++") -> ClusterJob:
    check_k(k)
    sheets = sheet_pipeline(spark, base)
    vec = standardized_vectors(route_vectors(sheets)).select(
        F.col(U).alias(GID), F.col("baris_index").alias(IDX), "features", "x", "mean", "sd", "z"
    )
    params = sheets.kept_counts.select(F.col(U).alias(GID), F.lit(k).alias("k"), F.lit(normalize_init(init)).alias("init"))
    return ClusterJob(spark, vec, params)


def _as_upload(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(GID, U).withColumnRenamed(IDX, "baris_index")


# ------------------------------------------------------------------ queries
def standardize(spark: SparkSession, base: str) -> DataFrame:
    """z-score of each clustering feature per upload and merged route."""
    sheets = sheet_pipeline(spark, base)
    v = standardized_vectors(route_vectors(sheets))
    e = v.select(U, "baris_index", F.posexplode("features").alias("d", "feature"), "x", "mean", "sd", "z")
    return e.select(
        U, "baris_index", "feature",
        _at("x", "d").alias("x"), _at("mean", "d").alias("mean"), _at("sd", "d").alias("sd"), _at("z", "d").alias("z"),
    )


def kmeans(spark: SparkSession, base: str) -> DataFrame:
    job = upload_cluster_job(spark, base)
    return _as_upload(job.fit.assignments.select(GID, IDX, "cluster", "distance"))


def centroid_distance_query(spark: SparkSession, base: str) -> DataFrame:
    job = upload_cluster_job(spark, base)
    return _as_upload(job.distances.select(GID, IDX, "cluster", "distance"))


def centroid_profiles(spark: SparkSession, base: str) -> DataFrame:
    job = upload_cluster_job(spark, base)
    return _as_upload(job.profiles.select(GID, "cluster", "feature", "value"))


def inertia(spark: SparkSession, base: str) -> DataFrame:
    job = upload_cluster_job(spark, base)
    return _as_upload(job.inertia)


def silhouette_query(spark: SparkSession, base: str) -> DataFrame:
    job = upload_cluster_job(spark, base)
    return _as_upload(job.silhouette.select(GID, "silhouette", "n_rows"))


def silhouette_sampled(spark: SparkSession, base: str) -> DataFrame:
    job = upload_cluster_job(spark, base)
    return _as_upload(
        job.silhouette_sampled().select(GID, "silhouette", F.col("n_scored").cast("long").alias("sample_size"), "n_rows")
    )


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    job = upload_cluster_job(spark, base)
    return _as_upload(job.sizes)


def cluster_upload(spark: SparkSession, base: str) -> DataFrame:
    """Assignments of every clusterable upload with distance and original feature values."""
    job = upload_cluster_job(spark, base)
    return _as_upload(job.completed(job.records).select(GID, IDX, "cluster", "distance", "features"))


def point_records(spark: SparkSession, base: str) -> DataFrame:
    """Each clustered route as a report record (JSON)."""
    job = upload_cluster_job(spark, base)
    r = job.completed(job.records)
    rec = F.to_json(
        F.struct(
            F.col(IDX).alias("index"),
            F.col("features").alias("features"),
            F.col("cluster").alias("cluster_label"),
            F.col("distance").alias("distance_to_centroid"),
        ),
        {"ignoreNullFields": "false"},
    )
    return _as_upload(r.select(GID, IDX, rec.alias("record")))


def kmeans_k_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Inertia and silhouette of every upload for each k from 2 to 10, fitted together."""
    sheets = sheet_pipeline(spark, base)
    v = standardized_vectors(route_vectors(sheets))
    ks = F.explode(F.sequence(F.lit(MIN_K), F.lit(MAX_K))).alias("k")
    runs = sheets.kept_counts.select(U, ks)
    # one fitting group per (upload, k): gid packs both
    gid = (F.col(U) * F.lit(100) + F.col("k")).alias(GID)
    params = runs.select(gid, "k", F.lit("k-means++").alias("init"))
    vec = v.join(runs, U).select(gid, F.col("baris_index").alias(IDX), "features", "x", "mean", "sd", "z")
    job = ClusterJob(spark, vec, params)
    m = job.inertia.join(job.silhouette.select(GID, "silhouette"), GID, "left")
    return m.select(
        F.expr(f"{GID} div 100").alias(U), (F.col(GID) % 100).cast("int").alias("k"), "inertia", "silhouette", "n_rows"
    )


# ------------------------------------------------------- routes over all uploads
@dataclass
class RouteSegments:
    """Clusters of each dataset kind's routes by their shipping history."""

    routes: DataFrame  # tipe_file, route keys, volume, n_months, cluster
    centres: DataFrame  # tipe_file, cluster, feature, value in original units
    sizes: DataFrame  # tipe_file, cluster, size
    failed: DataFrame  # tipe_file, reason


def route_segments(monthly: DataFrame, k: int = DEFAULT_K) -> RouteSegments:
    """Cluster the routes of each kind on total volume and number of months, given their monthly volumes."""
    keys = ["origin_key", "destination_key", "commodity_key"]
    routes = monthly.groupBy("tipe_file", *keys).agg(F.sum("volume").alias("volume"), F.count_distinct("month").alias("n_months"))
    routes = materialize(ranked_rows(routes, ["tipe_file"], keys, "place").withColumn(GID, F.xxhash64("tipe_file")))
    kinds = materialize(routes.select(GID, "tipe_file").distinct())
    features = F.array(F.lit("volume"), F.lit("n_months"))
    vectors = standardized_vectors(routes.select(
        F.col(GID).alias(U), F.col("place").alias("baris_index"), features.alias("features"), F.array("volume", F.col("n_months").cast("double")).alias("x")
    )).withColumnsRenamed({U: GID, "baris_index": IDX})
    job = ClusterJob(monthly.sparkSession, vectors, kinds.select(GID, F.lit(check_k(k)).alias("k"), F.lit("k-means++").alias("init")))
    named = lambda found: found.join(kinds, GID).drop(GID)
    clustered = routes.join(job.labels.withColumnRenamed(IDX, "place"), [GID, "place"])
    return RouteSegments(clustered.select("tipe_file", *keys, "volume", "n_months", "cluster"), named(job.profiles), named(job.sizes), named(job.fit.failed))


def segment_routes(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every route within its dataset kind, by volume and months over all uploads."""
    return route_segments(route_monthly_volume(spark, base)).routes
