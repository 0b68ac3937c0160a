"""Cleaning a raw sheet: blanks, types, imputation, roles, route merge."""

import json

import pytest
from pyspark.sql import functions as F

from kargo.operators.cleaning import SheetPipeline
from kargo.sources.sheets import distinct_rows
from tests.helpers import rows_by, sheet

HEADERS = ["No", "Daerah Asal", "Daerah Tujuan", "Komoditas", "Volume", "Satuan", "Catatan"]
ROWS = [
    ["1", "Kab. Bogor", "Jakarta", "Beras", "63.500", "kg", None],
    ["2", " kab  bogor ", "JAKARTA", "beras", "1,5", "kg", None],
    [None, None, None, None, None, None, None],
    [None, "Bandung", "Surabaya", "Jagung", "1.234,56", None, None],
    ["4", "Bandung", None, "Jagung", "200", "ton", None],
    ["10", "Bandung", "Surabaya", "Jagung", None, "ton", None],
    [None, "Aceh", "Medan", "Kopi", "200", None, None],
]


@pytest.fixture(scope="module")
def pipe(spark):
    r, h = sheet(spark, 7, HEADERS, ROWS)
    # the same upload ingested twice: exact copies of two rows
    r = r.unionByName(r.where("row_idx in (0, 4)"))
    return SheetPipeline(r, h)


def test_drop_blanks(pipe):
    kept = rows_by(pipe.kept_rows, "row_idx")
    assert sorted(kept) == [0, 1, 3, 4, 5, 6]
    assert [kept[i]["new_row_idx"] for i in [0, 1, 3, 4, 5, 6]] == [0, 1, 2, 3, 4, 5]
    cols = rows_by(pipe.column_stats, "col_pos")
    assert sorted(cols) == [0, 1, 2, 3, 4, 5]  # Catatan is empty everywhere
    assert cols[0]["kind"] == "numeric" and cols[4]["kind"] == "text"
    assert [cols[p]["kept_pos"] for p in range(6)] == list(range(6))


def test_fill_values(pipe):
    cols = rows_by(pipe.columns, "col_pos")
    assert cols[0]["fill_num"] == pytest.approx(3.0)  # median of 1, 2, 4, 10
    assert cols[2]["fill_text"] == "Surabaya"
    assert cols[4]["fill_text"] == "200"
    assert cols[5]["fill_text"] == "kg" and cols[5]["mode_count"] == 2  # tie with ton: smallest wins


def test_roles(pipe):
    r = pipe.roles.first()
    assert (r.origin_pos, r.destination_pos, r.commodity_pos, r.volume_pos) == (1, 2, 3, 4)


def test_merge_and_order(pipe):
    got = rows_by(pipe.cleaned, "baris_index")
    assert len(got) == 3
    want = {
        0: (200.0, "3.0", "Aceh", "Medan", "Kopi", "kg"),
        1: (1634.56, "3.0", "Bandung", "Surabaya", "Jagung", "kg"),
        2: (63501.5, "1", "Kab. Bogor", "Jakarta", "Beras", "kg"),
    }
    for b, (vol, no, o, d, c, sat) in want.items():
        row = got[b]
        assert row["volume"] == pytest.approx(vol)
        assert (row["origin"], row["destination"], row["commodity"]) == (o, d, c)
        assert float(row["cells"]["No"]) == pytest.approx(float(no))
        assert row["cells"]["Satuan"] == sat
    counts = pipe.row_counts.first()
    assert (counts.raw_rows, counts.kept_rows, counts.merged_rows) == (7, 6, 3)


def test_stored_json_order(pipe):
    js = {r.baris_index: r.kolom_nilai for r in pipe.stored_json.collect()}
    first = json.loads(js[2])
    assert list(first)[0] == "Volume" and float(first["Volume"]) == pytest.approx(63501.5)
    assert list(first)[1:] == ["No", "Daerah Asal", "Daerah Tujuan", "Komoditas", "Satuan"]
    assert all(isinstance(v, str) for v in first.values())


ROLE_CASES = [
    (["Qty", "Komoditi", "Destination", "ORIGIN"], (3, 2, 1, 0)),
    (["Kota Asal", "Kota Tujuan", "Jenis Komoditas", "volumeP8"], (0, 1, 2, 3)),
    (["Asal", "Tujuan", "Komoditas", "volumeP8", "Jumlah"], (0, 1, 2, 4)),
    (["a", "b", "c", "d", "e"], (0, 1, 2, 4)),
    (["a", "b"], (0, 1, 0, 1)),
]


@pytest.mark.parametrize("headers,want", ROLE_CASES)
def test_role_detection(spark, headers, want):
    r, h = sheet(spark, 1, headers, [["x"] * len(headers), ["y"] * len(headers)])
    got = SheetPipeline(r, h).roles.first()
    assert (got.origin_pos, got.destination_pos, got.commodity_pos, got.volume_pos) == want


def test_header_names(spark):
    # a blank header and a repeated header, as spreadsheet readers name them
    r, h = sheet(spark, 3, ["A", None, "A", "a"], [["1", "2", "3", "4"]])
    p = SheetPipeline(r, h)
    names = {x.col_pos: x.header for x in p.positions.collect()}
    assert names == {0: "A", 1: "Unnamed: 1", 2: "A.1", 3: "a"}
    assert p.assembled.count() == 4


def test_statistics_never_mix_uploads(spark):
    r1, h1 = sheet(spark, 1, HEADERS, ROWS)
    r2, h2 = sheet(spark, 2, ["Asal", "Tujuan", "Komoditas", "Jumlah"], [["X", "Y", "Z", "5"], ["X", "Y", "z", "7"]])
    both = SheetPipeline(r1.unionByName(r2), h1.unionByName(h2)).cleaned.where("upload_file_id = 1")
    alone = SheetPipeline(r1, h1).cleaned
    cols = ["baris_index", "origin", "destination", "commodity", "volume"]
    assert sorted(map(tuple, both.select(*cols).collect())) == sorted(map(tuple, alone.select(*cols).collect()))


def test_merge_conserves_volume(spark):
    rows = [["o%d" % (i % 3), "d", "c%d" % (i % 2), str(i)] for i in range(40)]
    r, h = sheet(spark, 5, ["Asal", "Tujuan", "Komoditas", "Volume"], rows)
    p = SheetPipeline(r, h)
    assert p.merged.agg(F.sum("volume")).first()[0] == pytest.approx(sum(range(40)))
    assert p.merged.count() == 6


def test_routes_are_merged_without_their_cells(spark):
    """Cells can't be aggregated by hash, so merging them would sort every row of the sheet."""
    r, h = sheet(spark, 5, ["Asal", "Tujuan", "Komoditas", "Volume", "Note"], [["A ", "d", "c", "1", "first"], ["a", "d", "c", "2", "second"]])
    p = SheetPipeline(r, h)
    assert "SortAggregate" not in p.routes._jdf.queryExecution().executedPlan().toString()
    merged = p.cleaned.collect()
    assert [(m.origin, m.volume, m.cells) for m in merged] == [("A ", 3.0, {"Note": "first"})]


def test_rows_without_copies_stay_in_place(spark):
    rows = [(upload, i, [str(i)]) for upload in (2, 1) for i in range(40)]
    again = [(1, 5, ["5"]), (1, 5, ["5"])]
    found = distinct_rows(spark.createDataFrame(rows + again, "upload_file_id long, row_idx long, cells array<string>").coalesce(1)).collect()
    assert sorted(map(tuple, found)) == sorted(rows)
    beside = set(range(8))  # rows next to a copy are compared with it
    assert [tuple(r) for r in found if r.upload_file_id == 2 or r.row_idx not in beside] == [r for r in rows if r[0] == 2 or r[1] not in beside]
