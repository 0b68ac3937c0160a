"""Line-first cleaning of documents.

Every line is judged by itself.  Lines that are navigation, boilerplate, symbol
noise or shouting are removed, and so are lines of paragraphs with hardly any
sentence punctuation: a line alone may lack it, as in wrapped text, lists and verse.  What marks
a line as such must make up a good part of it: prose may name a privacy policy
or hold an arrow, and a whole document may stand on one line.  A document is
rejected if the removed lines held too much of its text, if it has too few words,
or if too many of its words stand in repeated three-word windows.

Defined cases: null text counts as empty and is rejected for want of words;
repeated rows are judged alike; other columns pass through, except that
``judge`` replaces columns that have the names of its results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kargo.llm.words import GAP, let, repeated_window_words, word_count, words

SYMBOLS = "#*$%&|<>"
SENTENCE = "[.!?…。！？؟।:;]"
PARAGRAPH = r"(?<=\n\n)(?!\n)"  # begins after an empty line

# Patterns of phrases that mark a line as page furniture rather than prose, longer ones first.
BOILERPLATE = (
    r"(?:copyright|©|\(c\)).{0,80}?all rights reserved", "all rights reserved", "privacy policy", "terms of use",
    "terms of service", "cookie policy", "(?:we )?use cookies", "(?:please )?enable javascript", "subscribe to our newsletter", "sign in", "log in", "click here", "read more",
    "share this", "lorem ipsum",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of what a document may lose to them."""

    separators: int = 3  # navigation: as many bars or arrows, or more
    noise: int = 4  # symbol noise: as many doubled symbols or exclamation marks, or more
    spacing: int = 30  # characters of the line per separator or doubled symbol, at most
    boilerplate: float = 0.4  # share of the line's words in boilerplate phrases, or more
    sentences: float = 0.125  # share of a paragraph's lines with sentence punctuation, at least
    max_lost: float = 0.3  # share of a document's characters
    min_words: int = 50
    max_repeated: float = 0.5  # share of words in repeated windows


def line_passes(line: Column, rules: LineRules) -> Column:
    """False for navigation, boilerplate and noise."""
    doubled = "[#*$%&<>]{2}|!!"
    noise = rf"(?:(?:{doubled})[^#*$%&<>!]*[#*$%&<>!]*){{{rules.noise}}}"
    boilerplate = rf"(?i)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"
    dense = lambda found: F.length(line) <= F.lit(rules.spacing) * found
    # Angle marks are also quotes: those count only between spaces, and where none opens the other way.
    bars = F.regexp_count(line, F.lit(r"[|•→]|(?<!\S)·(?!\S)"))
    arrows = F.when(line.rlike("[«‹]"), 0).otherwise(F.regexp_count(line, F.lit(r"(?<!\S)[»›](?!\S)")))
    navigation = line.rlike("[|»›•·→]") & (bars + arrows >= rules.separators) & dense(bars + arrows)
    noisy = line.rlike(noise) & dense(F.regexp_count(line, F.lit(doubled)))
    prose = word_count(F.regexp_replace(line, boilerplate, " "))
    furniture = line.rlike(boilerplate) & (word_count(line) - prose >= F.lit(rules.boilerplate) * word_count(line))
    return ~navigation & ~noisy & ~furniture


def prose_lines(paragraph: Column, following: Column, rules: LineRules) -> Column:
    """The lines of a paragraph that pass; blank lines do, and a heading may lack a mark that the paragraph after it has."""
    lines = F.split(paragraph, "\n")
    blank = lambda line: F.btrim(line, F.lit(" \t\r\f\x0b")) == ""
    marked = F.size(F.filter(lines, lambda line: line.rlike(SENTENCE)))
    n_lines = F.size(F.filter(lines, lambda line: ~blank(line)))
    heading = (n_lines == 1) & F.coalesce(following.rlike(SENTENCE), F.lit(False))
    enough = heading | (marked >= F.lit(rules.sentences) * n_lines)
    return let(enough, lambda holds: F.filter(lines, lambda line: blank(line) | (holds & line_passes(line, rules))))


def clean_lines(text: Column, rules: LineRules = LineRules()) -> Column:
    """``text`` without the lines that fail."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), PARAGRAPH)
    cleaned = lambda found: F.transform(found, lambda p, i: F.array_join(prose_lines(p, F.get(found, i + 1), rules), "\n"))
    return let(paragraphs, lambda found: F.array_join(cleaned(found), ""))


def judge(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, the counts behind the verdict, ``base_failed`` and ``kept`` to ``docs``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\f\x0b")) != "")
    counted = docs.withColumns({
        "n_words": word_count(F.col(text)),
        "word_chars": F.length(F.regexp_replace(whole, GAP, "")).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_window_words(words(F.col(text))),
        "clean_text": clean_lines(F.col(text), rules),
    })
    repeated = F.col("n_repeat_words") > F.lit(rules.max_repeated) * F.col("n_words")
    lost = F.length(whole) - F.length("clean_text")
    return counted.withColumn("base_failed", (F.col("n_words") < rules.min_words) | repeated).withColumn(
        "kept", ~F.col("base_failed") & (lost <= F.lit(rules.max_lost) * F.length(whole))
    )


def keep_clean(docs: DataFrame, text: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with failed lines removed; the columns stay those of ``docs``."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    passed = judge(packed, "text", rules).where("kept")
    return passed.select(*[F.col("clean_text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])
