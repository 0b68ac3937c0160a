"""Column expressions for shipment text: volumes, route keys, numbers, months.

Everything here is a plain Spark SQL expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as a text-processing runtime sees it: the Unicode
# White_Space set (tab to carriage return, space, next line, no-break space,
# ogham space, en quad to hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space) plus the four
# ASCII separator controls 0x1C-0x1F.  Spelled out as one class, which the
# regex engine matches much faster than its Unicode-aware class mode.
# The wide characters stand behind one range test, so that others are told apart in two steps.
_WIDE_WS = r"[\x{1680}-\x{3000}&&[\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]]"
_WS = rf"[\t\n\x{{0B}}\f\r \x{{1C}}\x{{1D}}\x{{1E}}\x{{1F}}\x{{85}}\x{{A0}}{_WIDE_WS}]"
_WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
WS_RUN_PATTERN = rf"{_WS}+"

# A plain decimal number as a sheet reader infers it: optional sign, digits
# with an optional fraction, or a dot and digits.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
# A decimal number that may carry an exponent (text coerced to numbers).
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A number as a float parser reads it: decimal with exponent, or nan/inf.
FLOAT_TEXT = r"(?i)^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$"
# What is left of a volume after stripping to digits, dots and minus signs.
_VOLUME_NUMBER = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def computed_once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` names it.

    An expression that repeats its input grows with every step built on it, until
    the code that Spark generates for it is too long for the JVM to compile.
    """
    return F.get(F.transform(F.array(value), then), F.lit(0))


def strip_ws(c: Column) -> Column:
    """Remove outer Unicode whitespace (tabs and no-break spaces included)."""
    return F.btrim(c, F.lit(_WS_CHARS))


def is_missing(c: Column) -> Column:
    """A sheet cell is missing when it is null or the empty string."""
    return c.isNull() | (c == F.lit(""))


def normalize_key(c: Column) -> Column:
    """Route key: strip, lowercase, delete '.' and ',', collapse whitespace runs.

    Null becomes ''.  The steps run in this order, so 'Bogor .' keeps a
    trailing space.
    """
    s = F.lower(strip_ws(c))
    s = F.replace(F.replace(s, F.lit("."), F.lit("")), F.lit(","), F.lit(""))
    s = F.regexp_replace(s, WS_RUN_PATTERN, " ")
    return F.coalesce(s, F.lit(""))


def parse_volume(c: Column) -> Column:
    """Locale-formatted volume text to double; 0.0 when it cannot be read.

    Rules, first match wins after stripping and deleting spaces: both '.' and
    ',' present -> dots are thousands marks and the comma is decimal; several
    dots -> all thousands marks; one dot followed by exactly three characters
    -> thousands mark; otherwise commas are decimal marks.  Then everything
    but digits, '.' and '-' is removed and the rest read as a plain number.
    """

    def plain(s: Column) -> Column:
        no_dots = F.replace(s, F.lit("."), F.lit(""))
        has_dot = F.instr(s, ".") > 0
        return (
            F.when(has_dot & (F.instr(s, ",") > 0), F.replace(no_dots, F.lit(","), F.lit(".")))
            .when(F.length(s) - F.length(no_dots) > 1, no_dots)
            .when(has_dot & (F.length(F.substring_index(s, ".", -1)) == 3), no_dots)
            .otherwise(F.replace(s, F.lit(","), F.lit(".")))
        )

    rewritten = computed_once(F.replace(strip_ws(c), F.lit(" "), F.lit("")), plain)
    digits = F.regexp_replace(rewritten, r"[^0-9.\-]", "")
    value = computed_once(digits, lambda d: F.when(d.rlike(_VOLUME_NUMBER), d.try_cast("double")))
    return F.coalesce(value, F.lit(0.0))


def is_plain_decimal(c: Column) -> Column:
    return F.coalesce(strip_ws(c).rlike(PLAIN_DECIMAL), F.lit(False))


def is_decimal_with_exponent(c: Column) -> Column:
    return F.coalesce(strip_ws(c).rlike(DECIMAL_WITH_EXPONENT), F.lit(False))


def to_double(c: Column) -> Column:
    """Text that already passed a number pattern, as double."""
    return strip_ws(c).try_cast("double")


def float_text_value(c: Column) -> Column:
    """Read text as a float parser would (nan and inf included); null if not a number."""
    t = strip_ws(c)
    low = F.lower(t)
    sign = F.when(F.startswith(low, F.lit("-")), F.lit(-1.0)).otherwise(F.lit(1.0))
    bare = F.regexp_replace(low, r"^[+-]", "")
    special = (
        F.when(bare == "nan", F.lit(float("nan")))
        .when(bare.isin("inf", "infinity"), sign * F.lit(float("inf")))
    )
    return F.when(t.rlike(FLOAT_TEXT), F.coalesce(special, t.try_cast("double")))


def month_start(year: Column, month: Column) -> Column:
    """First day of (year, month); null for months outside 1..12."""
    return F.when(month.between(1, 12), F.make_date(year, month, F.lit(1)))


def month_key(month: Column) -> Column:
    """Unpadded month, underscore, four-digit year: '1_2024', '12_2023'."""
    return F.date_format(month, "M_yyyy")


def norm_label(c: Column) -> Column:
    """Kinds and statuses compare ignoring case and outer blanks."""
    return F.lower(strip_ws(c))


def unique_names(names: Column) -> Column:
    """Names of an array made distinct: one that an earlier place has taken gets the next free ``.1``, ``.2``, ... ."""

    def distinct(names: Column) -> Column:
        def free(taken: Column, name: Column) -> Column:
            others = F.transform(F.sequence(F.lit(1), F.size(names) + 1), lambda k: F.concat(name, F.lit("."), k.cast("string")))
            open_ones = F.filter(others, lambda c: ~F.array_contains(taken, c) & ~F.array_contains(names, c))
            return F.when(F.array_contains(taken, name), F.get(open_ones, F.lit(0))).otherwise(name)

        named = F.aggregate(names, F.array().cast("array<string>"), lambda taken, name: F.concat(taken, F.array(free(taken, name))))
        return F.when(F.size(F.array_distinct(names)) < F.size(names), named).otherwise(names)

    return computed_once(names, distinct)
