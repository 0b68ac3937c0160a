"""Stored cleaned rows: JSON objects of header -> value text.

``preprocessed_data.kolom_nilai`` holds one JSON object per cleaned row, with
member names that differ between uploads.  Decoding keeps member order and the
JSON type of every value (string, number, boolean, null), which the volume
extraction needs.  Malformed text and non-object JSON decode to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A string, a bracket or a number of a JSON text.
JSON_TOKEN = r'''"(?:[^"\\]++|\\.)*+"|[\[\]{}]|-?[0-9][0-9.eE+-]*'''


def with_json_members(df: DataFrame, text: str = "kolom_nilai", out: str = "members") -> DataFrame:
    """Add ``out``: members of the JSON object in ``text`` in document order.

    ``array<struct<name, type, text>>``: ``type`` is the JSON value's SQL type
    name (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``BOOLEAN``, ``VOID`` for
    null, ...); ``text`` is the value as text (strings unquoted, numbers as they
    are written, null stays null).  When a name repeats, the member keeps its first position and takes
    the last value, as common JSON object readers do.  Null for malformed or
    non-object input.  The parsed array is materialized as a column first so
    the de-duplication lambdas never re-parse the JSON.
    """
    options = {"allowSingleQuotes": "false"}
    whole = F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), "array<map<string,variant>>", options)
    # Text after the object makes it malformed.  Only a bracket in the text could end the list before that.
    within = F.from_json(F.concat(F.lit('{"x":'), F.col(text), F.lit("}")), "map<string,map<string,variant>>", options)
    alone = F.when(F.contains(F.col(text), F.lit("]")), within.isNotNull()).otherwise(True)
    parsed = F.when((F.size(whole) == 1) & alone, F.get(whole, F.lit(0)))
    raw_col = f"_{out}_raw"
    with_raw = df.withColumn(
        raw_col,
        F.transform(
            F.map_entries(parsed),
            lambda e: F.struct(
                e["key"].alias("name"),
                F.schema_of_variant(e["value"]).alias("type"),
                e["value"].cast("string").alias("text"),
            ),
        ),
    )
    with_raw = with_raw.withColumn(raw_col, as_written(F.col(raw_col), F.col(text)))
    raw = F.col(raw_col)
    names = F.transform(raw, lambda m: m["name"])
    idx = F.sequence(F.lit(0), F.size(raw) - 1)
    first_seen = F.filter(idx, lambda i: F.array_position(names, F.get(names, i)) == i + 1)
    last_value = F.transform(
        first_seen,
        lambda i: F.element_at(F.filter(raw, lambda p: p["name"] == F.get(names, i)), -1),
    )
    repeats = F.size(F.array_distinct(names)) < F.size(names)
    return with_raw.withColumn(out, F.when(repeats, last_value).otherwise(raw)).drop(raw_col)


def as_written(members: Column, text: Column) -> Column:
    """``members`` with numbers as they stand in the JSON ``text``; the parser writes 1.50 as 1.5 and 1e3 as 1000.0."""
    state = lambda depth, numbers: F.struct(depth.cast("int").alias("depth"), numbers.cast("array<string>").alias("numbers"))
    step = lambda at, token: state(
        at["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0),
        F.when((at["depth"] == 1) & token.rlike("^[-0-9]"), F.array_append(at["numbers"], token)).otherwise(at["numbers"]),
    )
    tokens = F.regexp_extract_all(text, F.lit(JSON_TOKEN), F.lit(0))
    numbers = F.aggregate(tokens, state(F.lit(0), F.array()), step, lambda at: at["numbers"])
    before = lambda i: F.size(F.filter(F.slice(members, F.lit(1), i), is_json_number))
    restored = F.transform(
        members, lambda m, i: F.when(is_json_number(m), F.struct(m["name"].alias("name"), m["type"].alias("type"), F.get(numbers, before(i)).alias("text"))).otherwise(m)
    )
    # Most texts hold strings only, which a look at the text tells sooner than one at the members.
    return F.when(text.rlike(r":\s*+-?[0-9]"), restored).otherwise(members)


def decode_rows(stored: DataFrame) -> DataFrame:
    """Stored rows whose text is a JSON object, as ``fields`` map plus ``members`` array."""
    return (
        with_json_members(stored, "kolom_nilai", "members")
        .where(F.col("members").isNotNull())
        .withColumn(
            "fields",
            F.map_from_arrays(
                F.transform("members", lambda m: m["name"]), F.transform("members", lambda m: m["text"])
            ),
        )
        .withColumn("n_fields", F.size("members"))
    )


# SQL type names a JSON number decodes to (decimals carry their precision).
_INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def is_json_number(member: Column) -> Column:
    t = member["type"]
    return t.isin(*_INTEGRAL_TYPES) | F.startswith(t, F.lit("DECIMAL"))
