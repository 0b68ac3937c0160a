"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

A budget of words is shared among sources by weight; no source gets more than
``max_epochs`` times its own words, and what a full source leaves over goes to
the others by weight.  A source first gives its complete epochs.  The rest of
its target comes from its documents in the order of exponential keys,
``-ln(u) / quality``, so that better documents tend to come first, until the
running sum of their words reaches the target.  ``u`` is a hash of the
document, so reruns give the same mix.

The running sum is taken over ranges of the key first and then only inside the
range where a source's target is reached, so no task holds a whole source.

Defined cases: null text has no words; null is a source of its own, last in
order; documents with missing or non-positive quality count as quality 1;
repeated rows have the same key and are taken together; an empty table gives
an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kargo.llm.words import GAP, word_count
from kargo.session import materialize

# Ranges per unit of the logarithm of the key: about one document in 44,000 falls into the fullest.
KEY_RANGES = 1 << 14


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take ``weights`` in turn.  With the
    sources in order of the level at which each is full, the first level that
    spends the budget is the common one.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights)
    full = F.lit(float(max_epochs)) * F.col("source_size")
    by_level = Window.orderBy("full_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
        .withColumn("full_level", full / F.col("weight"))
        .withColumn("budget", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("spent", F.coalesce(F.sum(full).over(before), F.lit(0.0)))
        .withColumn("open_weight", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("budget") - F.col("spent")) / F.col("open_weight"))
    )
    common = F.min(F.when(F.col("level") <= F.col("full_level"), F.struct("full_level", "level"))).over(everything)["level"]
    target = F.least(full, F.coalesce(F.col("weight") * common, full))
    return levels.select("source", "source_size", target.alias("target"))


def letter_share(text: Column) -> Column:
    """Share of a text's characters, white space aside, that are letters: a simple quality weight."""
    solid = F.length(F.regexp_replace(text, GAP, ""))
    return F.when(solid > 0, F.length(F.regexp_replace(text, r"[^\p{L}]+", "")) / solid)


def cutoffs(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``epochs``, and the last range and key that the rest of the target takes.

    Every document of an earlier range is taken, and of ``last_range`` those
    with a key up to ``last_key``.  The document at the end is taken if that
    brings the sum nearer to the target.
    """
    goals = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    in_ranges = Window.partitionBy("source").orderBy("range")
    ranges = (
        keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(in_ranges) - F.col("words"))
        .withColumnRenamed("source", "of")
    )
    last = (
        goals.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("before") <= F.col("rest")), "left")
        .groupBy("source", "source_size", "target", "epochs", "rest")
        .agg(F.max(F.struct("range", "before")).alias("last"))
        .select("source", "source_size", "target", "epochs", "rest", F.col("last.range").alias("last_range"), F.col("last.before").alias("before"))
    )
    last = materialize(last)
    inside = keyed.select(F.col("source").alias("of"), "range", "key", "size").join(
        last, F.col("of").eqNullSafe(F.col("source")) & (F.col("range") == F.col("last_range"))
    )
    running = F.sum("size").over(Window.partitionBy("of").orderBy("key")) + F.col("before")
    taken = inside.withColumn("middle", running - F.col("size") / 2).where(F.col("middle") < F.col("rest"))
    ends = taken.groupBy("of").agg(F.max("key").alias("last_key"))
    return last.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("of_source"), "source_size", "target", "epochs", "last_range", "last_key"
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: int = 2,
    quality: Column | None = None,
) -> DataFrame:
    """One row per document of ``docs``: ``row`` (all its columns), ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; ``quality`` is a column over them, by default the share of letters.
    """
    u = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    worth = letter_share(F.col("text")) if quality is None else quality.cast("double")
    key = -F.log(u) / F.coalesce(F.when(worth > 0, worth), F.lit(1.0))
    keyed = docs.select(
        F.struct("*").alias("row"), F.col("source"), word_count(F.col("text")).alias("size"), key.alias("key")
    ).withColumn("range", F.floor(F.log("key") * KEY_RANGES))
    # Written with the rows, so that no text is split into words twice.
    keyed = materialize(keyed)
    small = keyed.drop("row")
    sizes = small.groupBy("source").agg(F.sum("size").alias("source_size"))
    ends = materialize(cutoffs(small, source_targets(sizes, weights, share, max_epochs)))
    extra = (F.col("range") < F.col("last_range")) | ((F.col("range") == F.col("last_range")) & (F.col("key") <= F.col("last_key")))
    return keyed.join(ends, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "row", "size", "source_size", "target", (F.col("epochs") + F.coalesce(extra, F.lit(False)).cast("long")).alias("copies")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document of ``docs`` as often as it is taken, with the same columns."""
    return mix(docs, **options).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    ).select("row.*")
