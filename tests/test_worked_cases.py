"""Results worked out by hand on small tables made up for the purpose."""

import datetime
import json

import pytest

from kargo.operators.cleaning import SheetPipeline
from kargo.operators.forecast import ForecastPlan, run_months, single_request, upload_months
from kargo.plans.forecast import request_status
from kargo.plans.sheets import repeated_routes
from kargo.sources.stored import decode_rows
from tests.helpers import obj, sheet, stored


@pytest.fixture(scope="module")
def two_sheets(spark):
    """Upload 1 has headers that collide once repeats are numbered; upload 2 is plain."""
    rows, headers = sheet(spark, 1, ["Asal", "Tujuan", "Komoditas", "Volume", "X", "X", "X.1"], [
        ["Bogor", "Medan", "Beras", "10", "1", "100", "7"],
        ["Bogor", "Medan", "beras ", "2,5", "2", "200", "8"],
        ["Aceh", "Medan", "Kopi", "1.000", "3", "300", "9"],
    ])
    more_rows, more_headers = sheet(spark, 2, ["ORIGIN", "Daerah Tujuan", "Komoditi", "Qty"], [["Solo", "Batam", "Gula", "4"]])
    return SheetPipeline(rows.unionByName(more_rows), headers.unionByName(more_headers))


def test_colliding_headers_keep_every_cell(two_sheets):
    got = {(r.upload_file_id, r.baris_index): r for r in two_sheets.cleaned.collect()}
    assert set(got) == {(1, 0), (1, 1), (2, 0)}
    coffee, rice, sugar = got[1, 0], got[1, 1], got[2, 0]
    assert (coffee.origin, coffee.commodity, coffee.volume) == ("Aceh", "Kopi", 1000.0)
    assert (rice.origin, rice.destination, rice.volume) == ("Bogor", "Medan", 12.5)
    assert sorted(coffee.cells.values()) == ["3", "300", "9"] and sorted(rice.cells.values()) == ["1", "100", "7"]
    assert (sugar.origin, sugar.destination, sugar.commodity, sugar.volume, sugar.cells) == ("Solo", "Batam", "Gula", 4.0, {})
    texts = [json.loads(r.kolom_nilai) for r in two_sheets.stored_json.where("upload_file_id = 1").collect()]
    assert [len(t) for t in texts] == [7, 7]


def test_forecast_is_the_mean_of_the_months_before(spark):
    day = datetime.datetime(2024, 1, 1)
    uploads = spark.createDataFrame(
        [(1, "muat", 1, 2024, "processed", 1, "a", day), (2, "MUAT", 2, 2024, "Processed", 1, "b", day), (3, "ekspor", 2, 2024, "processed", 1, "c", day)],
        "id long, tipe_file string, bulan int, tahun int, status string, jumlah_baris long, nama_file string, uploaded_at timestamp",
    )
    rows = stored(spark, [
        (1, 1, 0, obj(Komoditas="Beras", Volume="10")),
        (2, 2, 0, obj(Komoditas="Beras", Volume="20")),
        (3, 2, 1, obj(Komoditas="Kopi", Volume="6")),
        (4, 3, 0, obj(Komoditas="Beras", Volume="999")),
        (5, 2, 2, '{"Komoditas": "Beras", "Volume": '),
    ])
    runs = spark.createDataFrame([], "id long, tipe_file string, bulan_prediksi int, tahun_prediksi int, window_size int, status string, created_at timestamp, completed_at timestamp")
    details = spark.createDataFrame([], "id long, prediction_result_id long, komoditas string, volume_predicted double")
    plan = ForecastPlan(single_request(spark, "muat", 2024, 3, 2), upload_months(uploads), rows, run_months(runs), details)
    got = {r.komoditas.lower(): r.volume_predicted for r in plan.forecasts.collect()}
    assert got["beras"] == 15.0
    requests = spark.createDataFrame(
        [(1, "muat", datetime.date(2024, 3, 1), 2), (2, "muat", datetime.date(2024, 3, 1), 3), (3, "muat", None, 2), (4, "muat", datetime.date(2024, 3, 1), 0)],
        "request_id long, kind string, target date, w int",
    )
    outcome = request_status(ForecastPlan(requests, upload_months(uploads), rows, run_months(runs), details)).collect()
    assert {r.request_id: tuple(r)[1:] for r in outcome} == {
        1: ("ok", [], 2, 1), 2: ("missing months", ["12_2023"], 2, 0), 3: ("invalid request", [], 0, 0), 4: ("invalid request", [], 0, 0),
    }


def test_uploads_that_repeat_routes(spark):
    day = datetime.datetime(2024, 1, 1)
    uploads = spark.createDataFrame(
        [(1, "muat", 1, 2024, day), (2, " MUAT ", 1, 2024, day), (3, "muat", 2, 2024, day), (4, "muat", 1, 2024, day)],
        "id long, tipe_file string, bulan int, tahun int, uploaded_at timestamp",
    )
    routes = spark.createDataFrame(
        [(1, "a", "b", "x", 1.0), (1, "a", "b", "y", 2.0), (1, "a", "c", "x", 3.0), (2, "a", "b", "x", 1.0), (2, "a", "b", "y", 9.0),
         (3, "a", "b", "x", 1.0), (4, "z", "b", "x", 1.0), (5, "a", "b", "x", 1.0)],
        "upload_file_id long, origin_key string, destination_key string, commodity_key string, volume double",
    )
    got = [tuple(r) for r in repeated_routes(routes, uploads).collect()]
    assert got == [(1, 2, "muat", datetime.date(2024, 1, 1), 2, 1, 1.0)]


def test_only_whole_json_objects_are_read(spark):
    texts = ['{"a": "1"}', "{'a': '1'}", '{"a": "1"} x', '{"a": "1"}, {"b": "2"}', '{"a": ', "[1]", "null", "{}", ' {"a": null} ']
    rows = decode_rows(stored(spark, [(i, 1, i, t) for i, t in enumerate(texts)])).collect()
    assert {r.id: r.fields for r in rows} == {0: {"a": "1"}, 7: {}, 8: {"a": None}}


def test_numbers_stay_as_written_and_nothing_may_follow_the_object(spark):
    texts = {
        '{"a":1.50,"b":{"c":[7,8.0]},"d":1e3,"s":"x 5, [\\"6\\"]","e":-0.10,"t":true,"a":2.00}': {"a": "2.00", "b": '{"c":[7,8]}', "d": "1e3", "s": 'x 5, ["6"]', "e": "-0.10", "t": "true"},
        '{"a":1}] junk': None, '{"a":1}} junk': None, '{"a":1} {"b":2}': None, '{"a":1}] [{"b":2}': None, '{"a":"]"}': {"a": "]"}, '{"n":12345678901234567890.10}': {"n": "12345678901234567890.10"},
    }
    rows = decode_rows(stored(spark, [(i, 1, i, t) for i, t in enumerate(texts)])).collect()
    got = {r.id: r.fields for r in rows}
    for i, (text, want) in enumerate(texts.items()):
        assert got.get(i) == want, text
