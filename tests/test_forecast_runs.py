"""Runs and backtests of forecasts over a folder of small tables made up for the test; results worked out by hand."""

import datetime

import pytest

from kargo.plans.forecast import forecast_backtest, run_summary
from tests.helpers import obj, stored


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Rice in January to April 2024 (10, 20, 30, 50 tons), coffee in January and April only."""
    base = str(tmp_path_factory.mktemp("tables"))
    day = datetime.datetime(2024, 6, 1)
    tables = {
        "upload_files": spark.createDataFrame(
            [(m, "muat", m, 2024, "processed", 1, f"{m}.csv", day) for m in range(1, 5)],
            "id long, tipe_file string, bulan int, tahun int, status string, jumlah_baris long, nama_file string, uploaded_at timestamp",
        ),
        "preprocessed_data": stored(spark, [
            *[(m, m, 0, obj(Komoditas="Beras", Volume=str(v))) for m, v in enumerate([10, 20, 30, 50], 1)],
            (5, 1, 1, obj(Komoditas="Kopi", Volume="7")),
            (6, 4, 1, obj(Komoditas="Kopi", Volume="7")),
        ]),
        "prediction_results": spark.createDataFrame(
            [(1, "muat", 5, 2024, 2, "pending", day, None), (2, "muat", 1, 2024, 1, "pending", day, None), (3, "muat", 1, 2030, 2, "completed", day, day)],
            "id long, tipe_file string, bulan_prediksi int, tahun_prediksi int, window_size int, status string, created_at timestamp, completed_at timestamp",
        ),
        "prediction_details": spark.createDataFrame(
            [(1, 3, "Beras", 5.0), (2, 3, "Gula", 6.0)], "id long, prediction_result_id long, komoditas string, volume_predicted double"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{base}/{name}.parquet")
    return base


def test_summary_tells_what_became_of_each_run(spark, folder):
    got = {r.id: (r.status, r.total_predicted) for r in run_summary(spark, folder).collect()}
    assert got == {1: ("completed", 1), 2: ("error", 0), 3: ("completed", 2)}


def test_backtest_compares_months_whose_history_is_complete(spark, folder):
    (row,) = forecast_backtest(spark, folder).collect()
    assert (row.tipe_file, row.target_month, row.commodity.lower()) == ("muat", datetime.date(2024, 4, 1), "beras")
    assert (row.forecast, row.actual, row.abs_error, row.pct_error) == (20.0, 50.0, 30.0, 0.6)
