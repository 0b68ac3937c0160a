"""Raw uploaded sheets: positional cells plus a header row per upload.

A sheet arrives as ``sheet_rows(upload_file_id, row_idx, cells array<string>)``
and ``sheet_headers(upload_file_id, col_pos, header)``.  Header names follow the
conventions of spreadsheet readers: a blank header becomes
``Unnamed: <col_pos>`` and a header repeated within one upload gets ``.1``,
``.2``, ... on its later occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kargo.session import materialize

U, R, P = "upload_file_id", "row_idx", "col_pos"
# Neighbouring rows that are searched for copies together.
RUN_ROWS = 8


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """Rows ingested more than once (same upload and row_idx) are exact copies; keep one.

    Runs of neighbouring places that hold a copy are found first, without the
    cells.  Only their rows are moved to be compared; all others stay in the order
    they were read, which keeps the rows of an upload together for later steps.
    """
    rows = sheet_rows.select(U, R, "cells")
    run, place = F.floor(F.col(R) / RUN_ROWS), F.expr(f"shiftleft(1, cast(pmod({R}, {RUN_ROWS}) as int))")
    runs = rows.groupBy(F.col(U).alias("_upload"), run.alias("_run")).agg(F.count("*").alias("_n"), F.bit_count(F.bit_or(place)).alias("_places"))
    repeated = materialize(runs.where(F.col("_n") > F.coalesce("_places", F.lit(0))).select("_upload", "_run"))
    same = F.col(U).eqNullSafe(F.col("_upload")) & run.eqNullSafe(F.col("_run"))
    return rows.join(repeated, same, "left_anti").unionByName(rows.join(repeated, same, "left_semi").distinct())


def upload_widths(rows: DataFrame) -> DataFrame:
    """Widest cells array per upload (``upload_file_id, width``)."""
    return rows.groupBy(U).agg(F.max(F.size("cells")).alias("width"))


def sheet_positions(widths: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Every column position of every upload with rows, with its reader-style header name.

    ``widths`` holds ``upload_file_id, width`` (see ``upload_widths``);
    headers are joined by position.  Output: ``upload_file_id, col_pos, header``.
    """
    width = widths.where(F.col("width") > 0)
    pos = width.select(U, F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias(P))
    hdr = sheet_headers.select(U, P, "header").dropDuplicates([U, P])
    named = pos.join(hdr, [U, P], "left").withColumn(
        "_base", F.coalesce(F.col("header"), F.concat(F.lit("Unnamed: "), F.col(P).cast("string")))
    )
    nth = F.row_number().over(Window.partitionBy(U, "_base").orderBy(P)) - 1
    return named.select(
        U,
        P,
        F.when(nth == 0, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("."), nth.cast("string"))).alias(
            "header"
        ),
    )


def assemble_cells(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Long table of named cells: one row per (upload, row, position), null cells included."""
    cells = rows.select(U, R, F.posexplode("cells").alias(P, "value"))
    return cells.join(positions, [U, P]).select(U, R, F.col(P).cast("int").alias(P), "header", "value")


def uploads_without_headers(rows: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Uploads whose rows have no header row at all (reported, then read with generated names)."""
    return rows.select(U).distinct().join(sheet_headers.select(U).distinct(), U, "left_anti")
