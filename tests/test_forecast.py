"""Observation extraction and moving-average forecasts from stored rows."""

import json

import pytest
from pyspark.sql import functions as F

from kargo.operators.forecast import ForecastPlan, extract_observations, run_months, single_request, upload_months, valid
from tests.helpers import obj, stored

EXTRACT = [
    ('{"Volume":"10.0","Komoditas":" Beras "}', ("Beras", 10.0)),
    ('{"Jumlah":"3","volumeP8":"9","Komoditas":"Beras"}', ("Beras", 3.0)),
    ('{"Volume":"0.0","Nama Tercetak":"Kopi","Harga Barang (Rp)":"5000"}', ("Kopi", 5000.0)),
    ('{"Komoditas":"Kopi","Berat":7}', ("Kopi", 7.0)),
    ('{"Komoditas":"Kopi","Berat":"7"}', None),
    ('{"Volume":"-1","Jumlah":"4","Komoditas":"Kopi"}', None),
    ('{"Volume":"1,5","Komoditas":"Kopi"}', None),
    ('{"Volume":"nan","Komoditas":"Kopi"}', None),
    ('{"Volume":"inf","Komoditas":"Kopi"}', None),
    ('{"Volume":"5","KOMODITAS":"Kopi"}', None),
    ('{"Volume":true,"Komoditas":"Kopi"}', None),
    ('{"Volume":" 2e1 ","Komoditas":"Kopi"}', ("Kopi", 20.0)),
    ('[1]', None),
    ('{x', None),
    ('null', None),
]


def test_extract_and_validate(spark):
    df = stored(spark, [(i, 1, i, t) for i, (t, _) in enumerate(EXTRACT)])
    got = {r.id: (r.commodity, r.volume) for r in valid(extract_observations(df)).collect()}
    for i, (text, want) in enumerate(EXTRACT):
        if want is None:
            assert i not in got, text
        else:
            assert got[i][0] == want[0] and got[i][1] == pytest.approx(want[1]), text
    assert extract_observations(df).count() == len(EXTRACT) - 3  # '[1]', '{x', 'null' are not objects


def _history(spark):
    """Kind 'f': Nov 2023 .. Jan 2024 as three processed uploads, plus noise that must not count."""
    uploads = spark.createDataFrame(
        [
            (1, "F", 11, 2023, "processed"),
            (2, " f", 12, 2023, "Processed"),
            (3, "f", 1, 2024, "processed "),
            (4, "f", 1, 2024, "uploaded"),  # not processed: ignored
            (5, "g", 1, 2024, "processed"),  # another kind: ignored
        ],
        "id long, tipe_file string, bulan int, tahun int, status string",
    )
    rows = [
        (1, 1, 0, obj(Komoditas="Beras", Volume="100")),
        (2, 1, 1, obj(Komoditas="Jagung", Volume="10")),
        (3, 1, 2, obj(Komoditas="Jagung", Volume="20")),
        (4, 1, 3, obj(Komoditas="Kopi", Volume="7")),
        (5, 2, 0, obj(Komoditas="Beras", Volume="200")),
        (6, 2, 1, obj(Komoditas="Jagung", Volume="40")),
        (7, 2, 2, obj(Komoditas="Jagung", Volume="50")),
        (8, 3, 0, obj(Komoditas="Beras", Volume="300")),
        (9, 3, 1, obj(Komoditas="Jagung", Volume="1000")),
        (10, 3, 2, obj(Komoditas="Kopi", Volume="5")),
        (11, 4, 0, obj(Komoditas="Beras", Volume="99999")),
        (12, 5, 0, obj(Komoditas="Beras", Volume="99999")),
    ]
    runs = spark.createDataFrame(
        [(50, "f", 12, 2023, "completed")], "id long, tipe_file string, bulan_prediksi int, tahun_prediksi int, status string"
    )
    # a stored December forecast for Kopi changes nothing: December has actual rows
    details = spark.createDataFrame(
        [(500, 50, "Kopi", 123.0)], "id long, prediction_result_id long, komoditas string, volume_predicted double"
    )
    return upload_months(uploads), stored(spark, rows), run_months(runs), details


def _plan(spark, year, month, extra_runs=None, extra_details=None):
    up, st, runs, det = _history(spark)
    if extra_runs is not None:
        runs, det = runs.unionByName(extra_runs), det.unionByName(extra_details)
    return ForecastPlan(single_request(spark, "f", year, month, 3), up, st, runs, det)


def test_forecast_february(spark):
    p = _plan(spark, 2024, 2)
    fc = {r.komoditas: r for r in p.forecasts.collect()}
    assert sorted(fc) == ["Beras", "Jagung"]
    assert fc["Beras"].volume_predicted == pytest.approx(200.0)
    assert fc["Jagung"].volume_predicted == pytest.approx(26.67, abs=0.0051)
    assert json.loads(fc["Jagung"].history_json) == {"1_2024": 1000.0, "12_2023": 90.0, "11_2023": 30.0}
    assert list(json.loads(fc["Jagung"].history_json)) == ["1_2024", "12_2023", "11_2023"]
    means = {r.commodity: r.volume_predicted_monthly for r in p.means.collect()}
    assert means["Jagung"] == pytest.approx(373.33, abs=0.0051)
    c = p.consistency.first()
    assert (c.n_commodities, c.n_complete, c.n_incomplete) == (3, 2, 1)
    ex = p.incomplete_examples().collect()
    assert [(r.commodity, r.missing_keys, r.n_present) for r in ex] == [("Kopi", ["12_2023"], 2)]
    assert p.missing.count() == 0
    assert {r.month_key: (r.source, r.n_rows) for r in p.coverage.collect()} == {
        "1_2024": ("actual", 3), "12_2023": ("actual", 3), "11_2023": ("actual", 4)
    }


def test_march_needs_february(spark):
    p = _plan(spark, 2024, 3)
    st = p.status.first()
    assert not st.ok and st.missing_keys == ["2_2024"]
    assert p.forecasts.count() == 0


def test_march_chained(spark):
    feb = _plan(spark, 2024, 2).forecasts
    runs = run_months(
        spark.createDataFrame([(900, "f", 2, 2024, "completed")],
                              "id long, tipe_file string, bulan_prediksi int, tahun_prediksi int, status string")
    )
    det = feb.select(F.monotonically_increasing_id().alias("id"), F.lit(900).cast("long").alias("prediction_result_id"),
                     "komoditas", "volume_predicted")
    fc = {r.komoditas: r.volume_predicted for r in _plan(spark, 2024, 3, runs, det).forecasts.collect()}
    assert fc["Beras"] == pytest.approx(233.33, abs=0.0051)
    assert fc["Jagung"] == pytest.approx(363.33, abs=0.0051)
    assert "Kopi" not in fc
