"""Readers for the stored tables of the shipment system.

Each table lives as Parquet under one folder (``<base>/<name>.parquet``).  The
readers select the columns the jobs use, so Parquet scans prune everything
else; filters applied later are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kargo.session import path_join

# Columns each job reads from the stored tables.
TABLE_COLUMNS = {
    "upload_files": ["id", "tipe_file", "bulan", "tahun", "status", "jumlah_baris", "nama_file", "uploaded_at"],
    "sheet_headers": ["upload_file_id", "col_pos", "header"],
    "sheet_rows": ["upload_file_id", "row_idx", "cells"],
    "preprocessed_data": ["id", "upload_file_id", "kolom_nama", "kolom_nilai", "baris_index"],
    "prediction_results": [
        "id", "tipe_file", "bulan_prediksi", "tahun_prediksi", "window_size", "status", "created_at", "completed_at",
    ],
    "prediction_details": [
        "id", "prediction_result_id", "asal", "tujuan", "komoditas", "volume_predicted", "history_months",
    ],
    "clustering_results": ["id", "upload_file_id", "n_clusters", "init_method", "status", "created_at", "completed_at"],
}


def table_path(base: str, name: str) -> str:
    return path_join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table, keeping only the columns the jobs know about."""
    df = spark.read.parquet(table_path(base, name))
    wanted = TABLE_COLUMNS.get(name)
    if wanted is not None:
        df = df.select(*[c for c in wanted if c in df.columns])
    return df


@dataclass
class Tables:
    """Lazy handles to the stored tables under one folder."""

    spark: SparkSession
    base: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_COLUMNS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    properties: dict[str, str] | None = None,
    partition_column: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Read one stored table from a database over JDBC, split into parallel range reads.

    The id range is read first (one small query), then the table is read in
    ``num_partitions`` ranges of ``partition_column``; filters applied later
    are pushed into each range query.  Columns are pruned as for Parquet.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {name}) b", properties=props
    ).first()
    parts = num_partitions or spark.sparkContext.defaultParallelism
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, name, properties=props)
    else:
        df = spark.read.jdbc(
            url, name, column=partition_column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
            numPartitions=parts, properties=props,
        )
    wanted = TABLE_COLUMNS.get(name)
    if wanted is None:
        return df
    return df.select(*[c for c in wanted if c in df.columns])
