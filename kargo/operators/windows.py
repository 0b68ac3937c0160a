"""Ordered positions and row-window averages that scale past one task.

A plain ``row_number()`` over ``Window.partitionBy(upload)`` sorts a whole
upload in one task.  The helpers here split each partition into ordered
buckets instead: a tiny aggregate counts rows per bucket, a window over those
counts gives each bucket its starting offset, and the final numbering is a
window over one bucket only.  Trailing moving averages copy the last ``w - 1``
rows of every bucket into the next one, so frames never need a neighbour task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kargo.session import materialize

# Rows per ordered bucket.  Large enough that the bucket-count table stays
# small, small enough that one bucket sorts comfortably in one task.
DEFAULT_BUCKET_ROWS = 1 << 16


def dense_position(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the 0-based, gap-free position of each row within ``by``.

    ``bucket`` must be non-decreasing along ``order`` inside each ``by``
    group (for example ``floor(row_idx / B)``); ties in ``order`` must not
    occur.  Work per task is bounded by one bucket, not one group.
    """
    by = list(by)
    b = df.withColumn("_pos_bucket", bucket)
    counts = b.groupBy(*by, "_pos_bucket").agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.partitionBy(*by).orderBy("_pos_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *by, "_pos_bucket", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_offset")
    )
    within = Window.partitionBy(*by, "_pos_bucket").orderBy(*order)
    return (
        b.join(offsets, [*by, "_pos_bucket"])
        .withColumn(name, (F.col("_pos_offset") + F.row_number().over(within) - 1).cast("long"))
        .drop("_pos_bucket", "_pos_offset")
    )


def ranked_rows(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str, size: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based rank of each row within ``by`` along ``order``, for keys of any kind.

    Rows are dealt out by ranges of ``by`` and ``order``, so a group of any size
    is spread over many tasks and stands in sequence there.  A table with one row
    per group and range holds how many rows come before.  The dealt rows are
    written once, since a range that is computed again could begin elsewhere.
    Nulls in ``by`` form a group and come first; tied rows get different ranks.
    ``size`` names an extra column with the number of rows of the group.
    """
    keys = [*by, *order]
    dealt = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt = materialize(dealt.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)  # the upper bits of a place number the partition
    parts = dealt.groupBy(*by, part.alias("_part")).agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*by)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")
    found = [shift.alias("_shift"), *([F.sum("_n").over(group).alias(size)] if size else [])]
    parts = parts.select(*[F.col(c).alias(f"_of_{c}") for c in by], F.col("_part").alias("_of_part"), *found)
    same = F.col("_of_part") == part
    for c in by:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    ranked = dealt.join(parts, same).withColumn(name, F.col("_place") + F.col("_shift"))
    return ranked.select(*df.columns, name, *([size] if size else []))


def trailing_mean(
    df: DataFrame,
    by: Sequence[str],
    index: str,
    value: str,
    w: int,
    name: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Trailing mean of ``value`` over rows ``index - w + 1 .. index`` within ``by``.

    ``index`` must be a gap-free 0-based position.  The first rows of a group
    average the rows available.  Each bucket of ``bucket_rows`` positions also
    receives the previous bucket's last ``w - 1`` rows as read-only copies.
    """
    if w < 1:
        raise ValueError("window must be at least 1 row")
    if bucket_rows < w:
        bucket_rows = w
    by = list(by)
    bucket = F.floor(F.col(index) / F.lit(bucket_rows)).cast("long")
    own = df.withColumn("_ma_bucket", bucket).withColumn("_ma_copy", F.lit(False))
    tail = (
        own.where(F.col(index) % F.lit(bucket_rows) >= F.lit(bucket_rows - (w - 1)))
        .withColumn("_ma_bucket", F.col("_ma_bucket") + 1)
        .withColumn("_ma_copy", F.lit(True))
    )
    both = own.unionByName(tail) if w > 1 else own
    frame = Window.partitionBy(*by, "_ma_bucket").orderBy(index).rowsBetween(-(w - 1), 0)
    return (
        both.withColumn(name, F.avg(F.col(value)).over(frame))
        .where(~F.col("_ma_copy"))
        .drop("_ma_bucket", "_ma_copy")
    )
