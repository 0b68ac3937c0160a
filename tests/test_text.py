"""Volume parsing, route keys and number patterns."""

import pytest
from pyspark.sql import functions as F

from kargo.functions.text import is_plain_decimal, normalize_key, parse_volume, strip_ws, unique_names

VOLUMES = [
    (None, 0.0), ("", 0.0), ("abc", 0.0), ("63.500", 63500.0), ("1,5", 1.5), ("1.234,56", 1234.56),
    ("1.234.567", 1234567.0), ("12.5", 12.5), ("1 000", 1000.0), ("-2,5", -2.5), ("Rp. 1.500", 1500.0),
    # locale quirks kept on purpose: thousands marks win over decimals
    ("0.125", 125.0), ("1,234", 1.234), ("1,234.56", 1.23456), ("1,234,567", 0.0), ("63.500 kg", 63.5),
    ("1.5 kg", 15.0), ("Rp. 50", 0.5), ("Rp 1.500,-", 0.0), ("(100)", 100.0), ("1e-05", 0.0), ("1e+16", 116.0),
    ("  \t", 0.0), (" 200 ", 200.0), ("-", 0.0), ("n/a", 0.0), ("#REF!", 0.0), ("200 kg", 200.0),
]


def test_parse_volume(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(VOLUMES)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", parse_volume(F.col("v")).alias("x")).collect()}
    for i, (v, want) in enumerate(VOLUMES):
        assert got[i] == pytest.approx(want), v


KEYS = [
    ("Kab. Bogor", "kab bogor"), (" kab  bogor ", "kab bogor"), ("Kab.Bogor", "kabbogor"), ("Bogor .", "bogor "),
    ("\tA, B", "a b"), ("Pare-Pare", "pare-pare"), (None, ""), ("Kab. X", "kab x"), ("SEMEN ", "semen"),
]


def test_normalize_key(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(KEYS)], "i int, v string")
    got = {r.i: r.k for r in df.select("i", normalize_key(F.col("v")).alias("k")).collect()}
    for i, (v, want) in enumerate(KEYS):
        assert got[i] == want, repr(v)


def test_plain_decimal(spark):
    cases = [("12", True), (" 12.5 ", True), ("-3", True), (".5", True), ("1e3", False), ("1,5", False),
             ("12 kg", False), ("", False), ("+4.0", True), ("1.2.3", False)]
    df = spark.createDataFrame(cases, "v string, want boolean")
    for r in df.select("v", "want", is_plain_decimal(F.col("v")).alias("got")).collect():
        assert r.got == r.want, r.v


def test_white_space_of_all_kinds(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    df = spark.createDataFrame([(w, f"{w}{w}a{w} b{w}") for w in spaces], "w string, v string")
    for r in df.select("w", "v", strip_ws(F.col("v")).alias("stripped"), normalize_key(F.col("v")).alias("key")).collect():
        assert (r.stripped, r.key) == (r.v.strip(), "a b"), hex(ord(r.w))


@pytest.mark.parametrize("expression", [parse_volume, normalize_key, unique_names])
def test_input_is_computed_once(expression):
    """An input that is repeated is computed again, with everything that it is made of."""
    assert str(expression(F.col("given"))).count("given") == 1
