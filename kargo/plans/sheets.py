"""Jobs over raw uploaded sheets: cleaning, merging and data-quality reports.

Every function takes ``(spark, base)`` where ``base`` is the folder holding the
stored tables, and returns a DataFrame.  They share ``SheetPipeline`` stages, so
each returns exactly one stage of the same cleaning plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kargo.functions.text import is_missing, month_start, norm_label, normalize_key, parse_volume
from kargo.operators.cleaning import ROLES, SheetPipeline
from kargo.operators.windows import ranked_rows
from kargo.session import materialize
from kargo.sources.tables import Tables

U, R, P = "upload_file_id", "row_idx", "col_pos"


def sheet_pipeline(spark: SparkSession, base: str) -> SheetPipeline:
    t = Tables(spark, base)
    return SheetPipeline(t.sheet_rows, t.sheet_headers)


def assemble_sheets(spark: SparkSession, base: str) -> DataFrame:
    """One row per sheet cell with its reader-style header name; repeated rows count once."""
    return sheet_pipeline(spark, base).assembled


def uploads_missing_headers(spark: SparkSession, base: str) -> DataFrame:
    """Uploads whose rows have no header row (their columns get generated names)."""
    return sheet_pipeline(spark, base).missing_headers


def drop_empty_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rows with at least one non-missing cell, renumbered gap-free per upload."""
    p = sheet_pipeline(spark, base)
    return p.kept_rows.select(U, R, "new_row_idx", "n_cells")


def drop_empty_columns(spark: SparkSession, base: str) -> DataFrame:
    """Columns holding at least one value, with their rank among kept columns."""
    p = sheet_pipeline(spark, base)
    return p.column_stats.select(U, P, "header", "n_values", "kept_pos")


def column_types(spark: SparkSession, base: str) -> DataFrame:
    """Numeric when every non-missing cell is a plain decimal number, else text."""
    p = sheet_pipeline(spark, base)
    return p.column_stats.select(U, P, "kind", "n_numeric", "n_values")


def impute_median(spark: SparkSession, base: str) -> DataFrame:
    """Fill value (exact median) and missing-cell count of each numeric column."""
    p = sheet_pipeline(spark, base)
    return p.columns.where(F.col("kind") == "numeric").select(
        U, P, F.col("fill_num").alias("fill_value"), "n_missing"
    )


def impute_mode(spark: SparkSession, base: str) -> DataFrame:
    """Fill value (most frequent text, smallest on ties) of each text column."""
    p = sheet_pipeline(spark, base)
    return p.columns.where(F.col("kind") == "text").select(
        U, P, F.col("mode_value").alias("fill_value"), F.col("mode_count").alias("fill_count"), "n_missing"
    )


def detect_roles(spark: SparkSession, base: str) -> DataFrame:
    """Column position of origin, destination, commodity and volume per upload."""
    return sheet_pipeline(spark, base).roles


def normalize_keys(spark: SparkSession, base: str) -> DataFrame:
    """Merge keys from the raw role cells of every kept row."""
    p = sheet_pipeline(spark, base)
    return p.role_cells.select(U, R, *[normalize_key(F.col(x)).alias(f"{x}_key") for x in ROLES[:3]])


def parse_volumes(spark: SparkSession, base: str) -> DataFrame:
    """Locale-formatted volume text of every kept row, read as a number."""
    p = sheet_pipeline(spark, base)
    return p.role_cells.select(U, R, F.col("volume").alias("volume_text"), parse_volume(F.col("volume")).alias("volume"))


def merge_routes(spark: SparkSession, base: str) -> DataFrame:
    """Rows sharing normalized origin, destination and commodity merged, volume summed."""
    p = sheet_pipeline(spark, base)
    return p.merged.select(
        U, "origin_key", "destination_key", "commodity_key", "origin", "destination", "commodity",
        "volume", "first_row_idx", "n_rows",
    )


def repeated_routes(routes: DataFrame, upload_files: DataFrame) -> DataFrame:
    """Pairs of uploads of one kind and month that share merged routes, which forecasts would count twice.

    ``overlap`` is the share of the smaller upload's routes that the other one has too.
    """
    keys = ["tipe_file", "month", "origin_key", "destination_key", "commodity_key"]
    uploads = upload_files.select(
        F.col("id").alias(U), norm_label(F.col("tipe_file")).alias("tipe_file"), month_start(F.col("tahun"), F.col("bulan")).alias("month")
    )
    routes = materialize(routes.select(U, *keys[2:], "volume").join(uploads, U).select(U, *keys, "volume"))
    sizes = routes.groupBy(U).agg(F.count("*").alias("n"))
    first = routes.select(*keys, F.col(U).alias("upload_a"), F.col("volume").alias("volume_a"))
    second = routes.select(*keys, F.col(U).alias("upload_b"), F.col("volume").alias("volume_b"))
    shared = (
        first.join(second, keys).where("upload_a < upload_b").groupBy("upload_a", "upload_b", "tipe_file", "month")
        .agg(F.count("*").alias("shared_routes"), F.count_if(F.abs(F.col("volume_a") - F.col("volume_b")) < 0.005).alias("same_volume"))
    )
    sized = shared.join(sizes.select(F.col(U).alias("upload_a"), F.col("n").alias("n_a")), "upload_a").join(
        sizes.select(F.col(U).alias("upload_b"), F.col("n").alias("n_b")), "upload_b"
    )
    overlap = (F.col("shared_routes") / F.least("n_a", "n_b")).alias("overlap")
    return sized.select("upload_a", "upload_b", "tipe_file", "month", "shared_routes", "same_volume", overlap)


def reupload_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Uploads that repeat each other's routes for the same kind and month."""
    return repeated_routes(sheet_pipeline(spark, base).routes, Tables(spark, base).upload_files)


def order_routes(spark: SparkSession, base: str) -> DataFrame:
    """Stored row position of each merged route: rank by normalized keys within the upload."""
    p = sheet_pipeline(spark, base)
    return p.route_order.select(U, "origin_key", "destination_key", "commodity_key", "baris_index", "n_routes")


def merge_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per upload before and after dropping blanks and merging routes."""
    return sheet_pipeline(spark, base).row_counts


def cleaned_rows(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned, merged rows of every upload with sheet rows (not written anywhere)."""
    p = sheet_pipeline(spark, base)
    return p.cleaned.select(U, "baris_index", "origin", "destination", "commodity", "volume", "cells")


def encode_json_rows(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned rows as stored JSON objects of header to text."""
    p = sheet_pipeline(spark, base)
    return p.stored_json.select(U, "baris_index", "kolom_nama", "kolom_nilai")


def row_index(spark: SparkSession, base: str) -> DataFrame:
    """One gap-free position over all kept rows of all uploads, ordered by upload then row."""
    kept = sheet_pipeline(spark, base).kept_raw.select(U, R)
    ranked = materialize(ranked_rows(kept, [], [U, R], "global_idx"))
    first = ranked.groupBy(U).agg(F.min("global_idx").alias("first"))
    return ranked.join(first, U).select(U, R, (F.col("global_idx") - F.col("first")).alias("new_row_idx"), "global_idx")


def _uploads(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).upload_files.select(
        F.col("id").alias(U), "tipe_file", "bulan", "tahun", "status"
    )


def conform_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Differently headed uploads as one table of raw origin, destination, commodity, volume text."""
    p = sheet_pipeline(spark, base)
    return p.role_cells.join(_uploads(spark, base), U, "left").select(
        U, R, "tipe_file", "bulan", "tahun", "origin", "destination", "commodity",
        F.col("volume").alias("volume_text"),
    )


def upload_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """How dirty each raw upload is: repeats, empty rows and columns, missing keys, zero volumes."""
    t = Tables(spark, base)
    p = sheet_pipeline(spark, base)
    ingested = t.sheet_rows.groupBy(U).agg(F.count(F.lit(1)).alias("_ingested"))
    counts = p.upload_counts.join(ingested, U)
    n_positions = p.positions.groupBy(U).agg(F.count(F.lit(1)).alias("_positions"))
    n_kept_cols = p.column_stats.groupBy(U).agg(F.count(F.lit(1)).alias("_kept_cols"))
    rc = p.role_cells
    missing_key = is_missing(F.col("origin")) | is_missing(F.col("destination")) | is_missing(F.col("commodity"))
    zero = ~is_missing(F.col("volume")) & (parse_volume(F.col("volume")) == 0.0)
    per_row = rc.groupBy(U).agg(
        F.count_if(missing_key).alias("missing_keys"), F.count_if(zero).alias("zero_volumes")
    )
    return (
        counts.join(n_positions, U, "left")
        .join(n_kept_cols, U, "left")
        .join(per_row, U, "left")
        .join(_uploads(spark, base), U, "left")
        .select(
            U,
            "tipe_file",
            "bulan",
            "tahun",
            "status",
            (F.col("_ingested") - F.col("raw_rows")).cast("long").alias("repeated_rows"),
            (F.col("raw_rows") - F.col("n_kept_rows")).cast("long").alias("empty_rows"),
            (F.coalesce(F.col("_positions"), F.lit(0)) - F.coalesce(F.col("_kept_cols"), F.lit(0)))
            .cast("long")
            .alias("empty_columns"),
            F.coalesce(F.col("missing_keys"), F.lit(0)).cast("long").alias("missing_keys"),
            F.coalesce(F.col("zero_volumes"), F.lit(0)).cast("long").alias("zero_volumes"),
        )
    )


def commodity_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Raw commodity spellings per normalized key, with counts and share of the key's rows."""
    p = sheet_pipeline(spark, base)
    rc = p.role_cells.where(~is_missing(F.col("commodity")))
    g = rc.groupBy(normalize_key(F.col("commodity")).alias("commodity_key"), F.col("commodity").alias("spelling")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(U).alias("n_uploads")
    )
    total = F.sum("n_rows").over(Window.partitionBy("commodity_key"))
    return g.select(
        "commodity_key",
        "spelling",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_uploads").cast("long").alias("n_uploads"),
        (F.col("n_rows") / total).alias("share"),
    )


def route_monthly_volume(spark: SparkSession, base: str) -> DataFrame:
    """Merged volume per dataset kind, month and normalized route across all raw uploads."""
    p = sheet_pipeline(spark, base)
    up = _uploads(spark, base).select(
        U, norm_label(F.col("tipe_file")).alias("tipe_file"), month_start(F.col("tahun"), F.col("bulan")).alias("month")
    )
    return (
        p.routes.join(up, U)
        .groupBy("tipe_file", "month", "origin_key", "destination_key", "commodity_key")
        .agg(F.sum("volume").alias("volume"), F.count_distinct(U).alias("n_uploads"))
        .withColumn("n_uploads", F.col("n_uploads").cast("long"))
    )


# ------------------------------------------------------------ results as SQL
# The same results stated in plain SQL (DuckDB dialect, tables as views under their own names) for
# the sheet statistics that plain SQL states directly.  Tests compare the
# Spark jobs with them.  WS is the Unicode whitespace class trimmed from cells.
_WS = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"

_KEPT_CELLS_SQL = f"""
r AS (SELECT DISTINCT ON (upload_file_id, row_idx) upload_file_id, row_idx, cells FROM sheet_rows),
k AS (
  SELECT upload_file_id, row_idx, cells FROM r
  WHERE len(list_filter(cells, lambda c: c IS NOT NULL AND c <> '')) > 0
),
cells AS (
  SELECT upload_file_id, row_idx, CAST(p - 1 AS INTEGER) AS col_pos, cells[p] AS value
  FROM k, range(1, len(cells) + 1) t(p)
),
vals AS (
  SELECT upload_file_id, col_pos, value,
         regexp_matches(regexp_replace(value, '^{_WS}+|{_WS}+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)$') AS is_num
  FROM cells WHERE value IS NOT NULL AND value <> ''
),
types AS (
  SELECT upload_file_id, col_pos,
         CASE WHEN count(*) FILTER (WHERE is_num) = count(*) THEN 'numeric' ELSE 'text' END AS kind,
         count(*) FILTER (WHERE is_num) AS n_numeric, count(*) AS n_values
  FROM vals GROUP BY 1, 2
),
kept_n AS (SELECT upload_file_id, count(*) AS n_rows FROM k GROUP BY 1)"""

DROP_EMPTY_ROWS_SQL = """
WITH r AS (SELECT DISTINCT ON (upload_file_id, row_idx) upload_file_id, row_idx, cells FROM sheet_rows),
k AS (SELECT upload_file_id, row_idx, len(list_filter(cells, lambda c: c IS NOT NULL AND c <> '')) AS n_cells FROM r)
SELECT upload_file_id, row_idx,
       row_number() OVER (PARTITION BY upload_file_id ORDER BY row_idx) - 1 AS new_row_idx,
       CAST(n_cells AS INTEGER) AS n_cells
FROM k WHERE n_cells > 0
"""

COLUMN_TYPES_SQL = f"""
WITH {_KEPT_CELLS_SQL}
SELECT upload_file_id, col_pos, kind, n_numeric, n_values FROM types
"""

IMPUTE_MODE_SQL = f"""
WITH {_KEPT_CELLS_SQL},
counts AS (
  SELECT v.upload_file_id, v.col_pos, v.value, count(*) AS n
  FROM vals v JOIN types t USING (upload_file_id, col_pos) WHERE t.kind = 'text' GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY upload_file_id, col_pos ORDER BY n DESC, value) AS rk FROM counts
)
SELECT r.upload_file_id, r.col_pos, r.value AS fill_value, r.n AS fill_count, kn.n_rows - t.n_values AS n_missing
FROM ranked r JOIN types t USING (upload_file_id, col_pos) JOIN kept_n kn USING (upload_file_id)
WHERE rk = 1
"""

IMPUTE_MEDIAN_SQL = f"""
WITH {_KEPT_CELLS_SQL}
SELECT v.upload_file_id, v.col_pos,
       median(CAST(regexp_replace(v.value, '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE)) AS fill_value,
       any_value(kn.n_rows - t.n_values) AS n_missing
FROM vals v JOIN types t USING (upload_file_id, col_pos) JOIN kept_n kn USING (upload_file_id)
WHERE t.kind = 'numeric'
GROUP BY 1, 2
"""
