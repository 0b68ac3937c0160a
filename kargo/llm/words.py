"""Column expressions over the words of a text.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
GAP = r"[ \t\n\x0B\f\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often lambdas in ``body`` read it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of ``text`` in order; empty for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """How many words stand in a window of ``width`` words that occurs twice or more in the array.

    Windows are compared by hash.  Each hash gives its low bits to the window's
    position, so one sort brings equal windows together and keeps their places.
    """

    def position_bits(w: Column) -> Column:
        return (F.pow(F.lit(2.0), F.ceil(F.log2(F.size(w) + F.lit(1.0)))) - 1).cast("long")

    def keyed(w: Column, low: Column) -> Column:
        windows = F.sequence(F.lit(0), F.size(w) - width)
        hashed = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(width)])
        return F.sort_array(F.transform(windows, lambda i: hashed(i).bitwiseOR(low) - low + i))

    def repeated(keys: Column, low: Column) -> Column:
        same = lambda x, k: F.get(keys, k).bitwiseOR(low) == x.bitwiseOR(low)
        twice = F.filter(keys, lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False)))
        return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(low)))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda p, k: F.least(F.lit(width).cast("long"), p - F.coalesce(F.get(starts, k - 1), F.lit(-width).cast("long"))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b)

    def count(w: Column) -> Column:
        return let(position_bits(w), lambda low: let(keyed(w, low), lambda keys: let(repeated(keys, low), covered)))

    return let(tokens, lambda w: F.when(F.size(w) > width, count(w)).otherwise(F.lit(0).cast("long")))
