"""Small builders for test tables."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

SHEET_ROWS = "upload_file_id long, row_idx long, cells array<string>"
SHEET_HEADERS = "upload_file_id long, col_pos int, header string"


def sheet(spark: SparkSession, upload: int, headers: list[str | None], rows: list[list[str | None]]):
    """(sheet_rows, sheet_headers) DataFrames for one upload."""
    r = spark.createDataFrame([(upload, i, row) for i, row in enumerate(rows)], SHEET_ROWS)
    h = spark.createDataFrame([(upload, i, name) for i, name in enumerate(headers)], SHEET_HEADERS)
    return r, h


def stored(spark: SparkSession, rows: list[tuple[int, int, int, str]]) -> DataFrame:
    """preprocessed_data rows (id, upload_file_id, baris_index, kolom_nilai)."""
    return spark.createDataFrame(
        [(i, u, "all_features", t, b) for i, u, b, t in rows],
        "id long, upload_file_id long, kolom_nama string, kolom_nilai string, baris_index long",
    )


def obj(**kw) -> str:
    return json.dumps(kw, ensure_ascii=False)


def rows_by(df: DataFrame, *keys: str) -> dict:
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r.asDict() for r in df.collect()}
