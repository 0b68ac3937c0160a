"""Write jobs: forecast runs, chained forecasts and cleaning reruns."""

import datetime
import json
import os
import tempfile

from pyspark.sql import functions as F

from kargo.operators.cleaning import SheetPipeline
from kargo.plans import forecast, sheets
from tests.helpers import sheet


def stopped_write(*path: str) -> None:
    """Leave what a write leaves that was stopped before it finished."""
    os.makedirs(os.path.join(*path, "_temporary", "0"))


def test_routes_are_ranked_by_keys_alone(spark, data_dir):
    """No cells are sorted and written to find the position of a route."""
    ranked = sheets.order_routes(spark, os.path.join(data_dir, "sf0.001"))
    columns = {c for f in ranked.inputFiles() for c in spark.read.parquet(f).columns}
    assert columns == {"upload_file_id", "origin_key", "destination_key", "commodity_key", "_place"}


def changed_tables(spark, data_dir, folder, **changes):
    """A folder of tables like ``folder``, with some of them replaced."""
    out = tempfile.mkdtemp(prefix="kargo-tables-")
    for name in ("upload_files", "sheet_headers", "sheet_rows", "preprocessed_data", "prediction_results", "prediction_details"):
        path = os.path.join(data_dir, folder, f"{name}.parquet")
        if name in changes:
            changes[name].write.parquet(os.path.join(out, f"{name}.parquet"))
        else:
            os.symlink(path, os.path.join(out, f"{name}.parquet"))
    return out


def two_uploads(spark, folder: str) -> str:
    """Tables of two uploads of one kind and month that share a route."""
    header = ["Asal", "Tujuan", "Komoditas", "Volume"]
    (a, heads), (b, more) = (sheet(spark, u, header, [["P", "Q", "Beras", "2"], ["p ", "Q", "beras", "3"], ["P", f"R{u}", "Gula", "1"]]) for u in (1, 2))
    uploads = spark.createDataFrame([(u, "muat", 5, 2024, "processed") for u in (1, 2)], "id long, tipe_file string, bulan int, tahun int, status string")
    for name, table in {"sheet_rows": a.unionByName(b), "sheet_headers": heads.unionByName(more), "upload_files": uploads}.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def no_cells(*_):
    raise AssertionError("keys and volumes of routes need no cells")


def test_monthly_route_volumes_fetch_no_cells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SheetPipeline, "with_roles", no_cells)
    got = sheets.route_monthly_volume(spark, two_uploads(spark, str(tmp_path))).collect()
    assert {(r.destination_key, r.commodity_key, r.volume, r.n_uploads) for r in got} == {("q", "beras", 10.0, 2), ("r1", "gula", 1.0, 1), ("r2", "gula", 1.0, 1)}


def test_reupload_overlap_fetches_no_cells(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SheetPipeline, "with_roles", no_cells)
    (pair,) = sheets.reupload_overlap(spark, two_uploads(spark, str(tmp_path))).collect()
    assert (pair.upload_a, pair.upload_b, pair.shared_routes, pair.same_volume, pair.overlap) == (1, 2, 1, 1, 0.5)
