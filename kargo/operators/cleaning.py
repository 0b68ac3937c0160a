"""Cleaning of uploaded sheets: drop blanks, type columns, impute, merge routes.

``SheetPipeline`` holds the stages of the cleaning job as lazily built
DataFrames, so a caller asking for one stage (say the column types) builds only
what that stage needs.  The design keeps the large table row-shaped: per-column
statistics are computed once from an exploded ``(upload, col_pos, value)``
count table, folded into one small metadata row per upload, and joined back
to the rows, where higher-order array functions fill, key and parse each row
without another explode.

Statistics never mix uploads: every aggregate is keyed by ``upload_file_id``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kargo.functions.text import (
    is_decimal_with_exponent,
    is_missing,
    is_plain_decimal,
    normalize_key,
    parse_volume,
    to_double,
    unique_names,
)
from kargo.operators.windows import DEFAULT_BUCKET_ROWS, dense_position, ranked_rows
from kargo.session import materialize
from kargo.sources.sheets import assemble_cells, distinct_rows, sheet_positions, uploads_without_headers

U, R, P = "upload_file_id", "row_idx", "col_pos"

# Header aliases of the four route roles, in priority order (matched against
# lowercased headers, first exactly, then as substrings).
ORIGIN_ALIASES = ["daerah asal", "daerah_asal", "asal", "origin"]
DESTINATION_ALIASES = ["tujuan", "daerah tujuan", "destination"]
COMMODITY_ALIASES = ["komoditas", "komodity", "komoditas/jenis", "komoditi", "komodities"]
VOLUME_ALIASES = ["volume", "jumlah", "qty", "vol"]

ROLES = ("origin", "destination", "commodity", "volume")
ROUTE_KEYS = ["origin_key", "destination_key", "commodity_key"]
CLEANED_COLUMNS = [U, "baris_index", "origin", "destination", "commodity", "volume", "cells"]


def _at(arr: Column | str, idx: Column | str) -> Column:
    """0-based array access that yields null out of range."""
    a = F.col(arr) if isinstance(arr, str) else arr
    i = F.col(idx) if isinstance(idx, str) else idx
    return F.get(a, i)


def _filled(cell: Column, fill: Column) -> Column:
    """A cell's text, or the column's fill value where it is missing."""
    return F.when(is_missing(cell), fill).otherwise(cell)


def _number(cell: Column, fill: Column) -> Column:
    """A cell's number, or the column's fill value; only numeric columns have one."""
    return F.when(fill.isNotNull(), F.when(is_missing(cell), fill).otherwise(to_double(cell)))


class SheetPipeline:
    """The cleaning stages of raw sheets, each a lazily built DataFrame."""

    def __init__(self, sheet_rows: DataFrame, sheet_headers: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS):
        self.sheet_rows = sheet_rows
        self.sheet_headers = sheet_headers
        self.bucket_rows = bucket_rows

    # ------------------------------------------------------------------ rows
    @cached_property
    def rows(self) -> DataFrame:
        """Distinct raw rows with non-missing cell counts (materialized: every stage reads it)."""
        non_missing = F.filter("cells", lambda c: ~is_missing(c))
        return materialize(distinct_rows(self.sheet_rows).withColumn("n_cells", F.size(non_missing).cast("int")))

    @cached_property
    def kept_raw(self) -> DataFrame:
        """Rows with at least one non-missing cell (whitespace counts as a value)."""
        return self.rows.where(F.col("n_cells") > 0)

    @cached_property
    def kept_rows(self) -> DataFrame:
        """Kept rows with ``new_row_idx``: gap-free 0-based position within the upload."""
        bucket = F.floor(F.col(R) / F.lit(self.bucket_rows)).cast("long")
        return dense_position(self.kept_raw, [U], [R], bucket, "new_row_idx")

    # --------------------------------------------------------------- headers
    @cached_property
    def positions(self) -> DataFrame:
        return sheet_positions(self.upload_counts, self.sheet_headers)

    @cached_property
    def assembled(self) -> DataFrame:
        return assemble_cells(self.rows, self.positions)

    @cached_property
    def missing_headers(self) -> DataFrame:
        return uploads_without_headers(self.rows, self.sheet_headers)

    # ------------------------------------------------------------ statistics
    @cached_property
    def value_counts(self) -> DataFrame:
        """``(upload, col_pos, value, n)`` over non-missing cells of kept rows."""
        cells = self.kept_raw.select(U, F.posexplode("cells").alias(P, "value")).where(~is_missing(F.col("value")))
        return cells.groupBy(U, P, "value").agg(F.count(F.lit(1)).alias("n"))

    def value_counts_of(self, columns: DataFrame) -> DataFrame:
        """``value_counts`` of some columns (``upload, col_pos``) only, without a look at the cells of others."""
        places = materialize(columns.groupBy(U).agg(F.collect_set(P).alias("_places")))
        cells = self.kept_raw.join(places, U).select(U, F.explode("_places").alias(P), "cells").select(U, P, _at("cells", P).alias("value"))
        return cells.where(~is_missing(F.col("value"))).groupBy(U, P, "value").agg(F.count(F.lit(1)).alias("n"))

    @cached_property
    def upload_counts(self) -> DataFrame:
        """Per upload: distinct rows, kept rows and the widest cells array, in one pass."""
        return materialize(
            self.rows.groupBy(U).agg(
                F.count(F.lit(1)).alias("raw_rows"),
                F.count_if(F.col("n_cells") > 0).alias("n_kept_rows"),
                F.max(F.size("cells")).alias("width"),
            )
        )

    @cached_property
    def kept_counts(self) -> DataFrame:
        return self.upload_counts.where(F.col("n_kept_rows") > 0).select(U, "n_kept_rows")

    @cached_property
    def column_stats(self) -> DataFrame:
        """One row per kept column: counts, kind, mode and exact median.

        The median comes from a running sum over the distinct-value count
        table (mean of the two middle values for even counts), so no column is
        gathered into one in-memory buffer.  The running window and the final
        aggregate share one ``(upload, col_pos)`` partitioning: one shuffle.
        """
        x = F.col("x")
        vc = (
            self.value_counts.withColumn("_num", is_plain_decimal(F.col("value")))
            .withColumn("x", F.when(F.col("_num"), to_double(F.col("value"))))
        )
        nn = F.when(x.isNotNull(), F.col("n")).otherwise(F.lit(0))
        running = Window.partitionBy(U, P).orderBy(x.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
        c = vc.withColumn("_cum", F.sum(nn).over(running)).withColumn("_tot", F.sum(nn).over(Window.partitionBy(U, P)))
        lo = F.floor((F.col("_tot") - 1) / 2)
        hi = F.floor(F.col("_tot") / 2)
        start = F.col("_cum") - nn

        def hit(rank: Column) -> Column:
            return x.isNotNull() & (start <= rank) & (rank < F.col("_cum"))

        agg = c.groupBy(U, P).agg(
            F.sum("n").alias("n_values"),
            F.sum(nn).alias("n_numeric"),
            F.sum(F.when(is_decimal_with_exponent(F.col("value")), F.col("n")).otherwise(F.lit(0))).alias("n_coercible"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("_mode"),
            F.max(F.when(hit(lo), x)).alias("_lo"),
            F.max(F.when(hit(hi), x)).alias("_hi"),
        )
        kept_pos = F.row_number().over(Window.partitionBy(U).orderBy(P)) - 1
        return materialize(
            agg.join(self.positions, [U, P])
            .join(self.kept_counts, U)
            .select(
                U,
                F.col(P).cast("int").alias(P),
                "header",
                F.when(F.col("n_numeric") == F.col("n_values"), F.lit("numeric")).otherwise(F.lit("text")).alias("kind"),
                F.col("n_values").cast("long").alias("n_values"),
                F.col("n_numeric").cast("long").alias("n_numeric"),
                F.col("n_coercible").cast("long").alias("n_coercible"),
                F.col("n_distinct").cast("long").alias("n_distinct"),
                F.col("_mode.v").alias("mode_value"),
                (-F.col("_mode.neg")).cast("long").alias("mode_count"),
                (F.col("n_kept_rows") - F.col("n_values")).cast("long").alias("n_missing"),
                kept_pos.cast("int").alias("kept_pos"),
                ((F.col("_lo") + F.col("_hi")) / 2).alias("median"),
            )
        )

    @cached_property
    def columns(self) -> DataFrame:
        """Kept columns with their fill values (median for numeric, mode for text)."""
        return (
            self.column_stats.withColumn("fill_num", F.when(F.col("kind") == "numeric", F.coalesce(F.col("median"), F.lit(0.0))))
            .withColumn(
                "fill_text",
                F.when(F.col("kind") == "numeric", F.col("fill_num").cast("string")).otherwise(
                    F.coalesce(F.col("mode_value"), F.lit(""))
                ),
            )
        )

    # ----------------------------------------------------------------- roles
    @cached_property
    def roles(self) -> DataFrame:
        """Column position of each route role per upload, found from kept headers."""
        h = F.lower(F.col("header"))
        cols = self.columns.select(U, P, "kept_pos", h.alias("_h"))
        aggs = [F.sort_array(F.collect_list(P)).alias("_kept"), F.count(F.lit(1)).alias("_n")]
        for role, aliases in zip(ROLES, (ORIGIN_ALIASES, DESTINATION_ALIASES, COMMODITY_ALIASES, VOLUME_ALIASES)):
            arr = F.array(*[F.lit(a) for a in aliases])
            exact = F.array_position(arr, F.col("_h"))
            sub = F.array_position(F.transform(arr, lambda a: F.instr(F.col("_h"), a) > 0), F.lit(True))
            aggs.append(F.min(F.when(exact > 0, F.struct(exact.alias("a"), F.col(P).alias("p")))).alias(f"_{role}_x"))
            aggs.append(F.min(F.when(sub > 0, F.struct(sub.alias("a"), F.col(P).alias("p")))).alias(f"_{role}_s"))
        per = cols.groupBy(U).agg(*aggs)

        def by_rank(rank: Column) -> Column:
            return _at("_kept", rank)

        fallback = {
            "origin": by_rank(F.lit(0)),
            "destination": F.when(F.col("_n") > 1, by_rank(F.lit(1))).otherwise(by_rank(F.lit(0))),
            "commodity": F.when(F.col("_n") > 2, by_rank(F.lit(2))).otherwise(by_rank(F.lit(0))),
            "volume": by_rank(F.col("_n") - 1),
        }
        return per.select(
            U,
            *[
                F.coalesce(F.col(f"_{r}_x.p"), F.col(f"_{r}_s.p"), fallback[r]).cast("int").alias(f"{r}_pos")
                for r in ROLES
            ],
        )

    # ------------------------------------------------------------------ meta
    @cached_property
    def meta(self) -> DataFrame:
        """One row per upload: per-position arrays (header, kept, numeric, fills), role positions and output columns.

        The output columns of an upload are the same for all its rows, so their places
        and names are found here: ``cell`` for kept columns without a role, ``stored``
        for kept columns behind the volume, ``feature`` for the numeric ones of these.
        """
        per_pos = self.positions.join(
            self.columns.select(U, P, "kind", "fill_text", "fill_num", F.lit(True).alias("kept")), [U, P], "left"
        )
        packed = per_pos.groupBy(U).agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col(P).alias("p"),
                        F.col("header").alias("h"),
                        F.coalesce(F.col("kept"), F.lit(False)).alias("k"),
                        F.coalesce(F.col("kind") == "numeric", F.lit(False)).alias("num"),
                        F.col("fill_text").alias("ft"),
                        F.col("fill_num").alias("fn"),
                    )
                )
            ).alias("_p")
        )
        laid_out = packed.join(self.roles, U).select(
            U,
            F.size("_p").alias("width"),
            F.col("_p.h").alias("headers"),
            F.col("_p.k").alias("kept"),
            F.col("_p.num").alias("numeric"),
            F.col("_p.ft").alias("fill_text"),
            F.col("_p.fn").alias("fill_num"),
            *[f"{r}_pos" for r in ROLES],
        )
        kept = F.filter(F.sequence(F.lit(0), F.col("width") - 1), lambda i: _at("kept", i))
        laid_out = laid_out.select(
            "*",
            F.array_except(kept, F.array(*[f"{r}_pos" for r in ROLES])).alias("cell_places"),
            F.filter(kept, lambda i: i != F.col("volume_pos")).alias("stored_places"),
            F.filter(kept, lambda i: _at("numeric", i) & (i != F.col("volume_pos"))).alias("feature_places"),
        )

        def names(places: str) -> Column:
            return F.transform(places, lambda i: _at("headers", i))

        volume = F.array(_at("headers", "volume_pos"))
        return materialize(laid_out.select(
            "*",
            unique_names(names("cell_places")).alias("cell_names"),
            unique_names(F.concat(volume, names("stored_places"))).alias("stored_names"),
            F.concat(volume, names("feature_places")).alias("features"),
        ))

    # ---------------------------------------------------------- filled rows
    def numbered(self, rows: DataFrame) -> DataFrame:
        """Kept rows, with whatever columns are needed of them, and ``new_row_idx`` (gap-free position within the upload)."""
        bucket = F.floor(F.col(R) / F.lit(self.bucket_rows)).cast("long")
        return dense_position(rows, [U], [R], bucket, "new_row_idx")

    @cached_property
    def filled_rows(self) -> DataFrame:
        """Kept rows with filled text, numeric values, raw role cells, keys and parsed volume."""
        r = self.kept_raw.join(self.meta, U)

        def text(place: str) -> Column:
            return _filled(_at("cells", place), _at("fill_text", place))

        volume = F.when(_at("numeric", "volume_pos"), _number(_at("cells", "volume_pos"), _at("fill_num", "volume_pos")))
        return r.select(
            U,
            R,
            "cells",
            # Both fill arrays are as wide as the sheet.
            F.zip_with("cells", "fill_text", _filled).alias("filled"),
            F.zip_with("cells", "fill_num", _number).alias("nums"),
            *[f"{x}_pos" for x in ROLES],
            *[normalize_key(text(f"{x}_pos")).alias(f"{x}_key") for x in ROLES[:3]],
            volume.otherwise(parse_volume(text("volume_pos"))).alias("volume"),
        )

    # ---------------------------------------------------------------- merge
    @cached_property
    def routes(self) -> DataFrame:
        """One row per (upload, normalized route): summed volume, number of rows and the first row's place."""
        return self.filled_rows.groupBy(U, *ROUTE_KEYS).agg(
            F.sum("volume").alias("volume"), F.min(R).alias("first_row_idx"), F.count(F.lit(1)).alias("n_rows")
        )

    def with_layout(self, routes: DataFrame) -> DataFrame:
        """Routes with the columns of ``meta``, which all routes of an upload share."""
        return routes.join(self.meta.drop("fill_text", "fill_num"), U)

    def with_roles(self, routes: DataFrame) -> DataFrame:
        """Routes with the filled cells of their first row, the columns of ``meta``, and origin, destination and commodity.

        Cells are not carried through merging and ranking, and are filled once their route has them.
        """
        first = self.kept_raw.select(U, F.col(R).alias("first_row_idx"), "cells")
        filled = routes.join(first, [U, "first_row_idx"]).join(self.meta.select(U, "fill_text", "fill_num"), U).select(
            *routes.columns, F.zip_with("cells", "fill_text", _filled).alias("filled"), F.zip_with("cells", "fill_num", _number).alias("nums")
        )
        return self.with_layout(filled).select("*", *[_at("filled", f"{x}_pos").alias(x) for x in ROLES[:3]])

    @cached_property
    def merged(self) -> DataFrame:
        """``routes`` with their roles."""
        return self.with_roles(self.routes)

    @cached_property
    def route_order(self) -> DataFrame:
        """Keys of the merged routes with ``baris_index``: rank by normalized keys within the upload."""
        keys = self.filled_rows.select(U, *ROUTE_KEYS).distinct()
        return ranked_rows(keys, [U], ROUTE_KEYS, "baris_index", size="n_routes")

    @cached_property
    def ordered(self) -> DataFrame:
        """Merged routes with ``baris_index``; their cells, and what all routes of an upload share, are joined after the ranking."""
        return self.with_roles(ranked_rows(self.routes, [U], ROUTE_KEYS, "baris_index", size="n_routes"))

    @cached_property
    def cleaned(self) -> DataFrame:
        """Cleaned, merged rows: route roles, summed volume and the other kept columns as a map."""
        cells = F.map_from_arrays("cell_names", F.transform("cell_places", lambda i: _at("filled", i)))
        return self.ordered.withColumn("cells", cells)

    def written(self, path: str) -> DataFrame:
        """``cleaned`` by way of a new table at ``path``, which holds what differs between the rows of an upload."""
        self.cleaned.select(*CLEANED_COLUMNS, "filled", "n_routes").write.mode("errorifexists").parquet(path)
        return self.with_layout(self.meta.sparkSession.read.parquet(path))

    @cached_property
    def stored_json(self) -> DataFrame:
        return stored_json_rows(self.cleaned)

    # ------------------------------------------------------------ reporting
    @cached_property
    def role_cells(self) -> DataFrame:
        """Kept rows with the raw (unfilled) cells of the four roles."""
        r = self.kept_raw.join(materialize(self.roles), U)
        return r.select(U, R, *[_at("cells", f"{x}_pos").alias(x) for x in ROLES])

    @cached_property
    def row_counts(self) -> DataFrame:
        """Per upload: distinct raw rows, kept rows, merged rows."""
        merged = self.routes.groupBy(U).agg(F.count(F.lit(1)).alias("merged_rows"))
        return (
            self.upload_counts.join(merged, U, "left")
            .select(
                U,
                F.col("raw_rows").cast("long").alias("raw_rows"),
                F.coalesce(F.col("n_kept_rows"), F.lit(0)).cast("long").alias("kept_rows"),
                F.coalesce(F.col("merged_rows"), F.lit(0)).cast("long").alias("merged_rows"),
            )
        )


def stored_json_rows(cleaned: DataFrame) -> DataFrame:
    """Each cleaned row as a JSON object: volume first under its header, then kept columns in order.

    ``cleaned`` is ``SheetPipeline.cleaned``, or what ``SheetPipeline.written`` returns.
    Every value is text; missing becomes ''.
    """
    vals = F.concat(
        F.array(F.col("volume").cast("string")), F.transform("stored_places", lambda i: F.coalesce(_at("filled", i), F.lit("")))
    )
    return cleaned.select(
        U,
        "baris_index",
        F.lit("all_features").alias("kolom_nama"),
        F.to_json(F.map_from_arrays("stored_names", vals)).alias("kolom_nilai"),
        "n_routes",
    )


def csv_lines(cleaned: DataFrame) -> DataFrame:
    """Each upload's cleaned rows as CSV text lines, header first (``line`` -1).

    Columns: volume under its header, then the other kept columns in order.
    Fields holding a comma, quote or line break are quoted.
    """
    def quote(v: Column) -> Column:
        v = F.coalesce(v, F.lit(""))
        return F.when(v.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)

    header = F.concat(F.array(_at("headers", "volume_pos")), F.transform("stored_places", lambda i: _at("headers", i)))
    values = F.concat(F.array(F.col("volume").cast("string")), F.transform("stored_places", lambda i: _at("filled", i)))
    data = cleaned.select(U, F.col("baris_index").alias("line"), F.array_join(F.transform(values, quote), ",").alias("value"))
    heads = cleaned.where(F.col("baris_index") == 0).select(
        U, F.lit(-1).cast("long").alias("line"), F.array_join(F.transform(header, quote), ",").alias("value")
    )
    return heads.unionByName(data)
