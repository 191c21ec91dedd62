"""Positions in offset order within topic partitions, computed in parallel.

A topic partition can hold far more rows than one task should sort.  Both
operators here cut each partition's offsets into fixed blocks: a small table
of per-block counts carries the running totals, and only rows of one block
are ever ordered together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets per block: the most rows a single ordering step sees.
BLOCK_OFFSETS = 1 << 20


def _block(order: str, block: int):
    return F.floor(F.col(order) / F.lit(block)).cast("bigint")


def rank_in_group(df: DataFrame, group: str, order: str, *, block: int = BLOCK_OFFSETS) -> DataFrame:
    """Add ``rank``: 1, 2, 3... by ``order`` within each ``group``.

    ``order`` must be unique within a group (topic offsets are)."""
    blocked = df.withColumn("_block", _block(order, block))
    in_block = Window.partitionBy(group, "_block").orderBy(order)
    ranked = blocked.withColumn("_idx", F.row_number().over(in_block))
    # Block sizes come from the ranked rows themselves, so both branches read
    # the same (reused) shuffle and the input is scanned once.
    counts = ranked.groupBy(group, "_block").agg(F.max("_idx").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # The starts table has one row per block: adaptive execution broadcasts it
    # when it is small and falls back to a shuffle join when it is not.
    joined = ranked.join(starts, [group, "_block"])
    return joined.withColumn("rank", (F.col("_before") + F.col("_idx")).cast("bigint")).drop("_block", "_idx", "_before")


def number_batches(df: DataFrame, size: int = 100, group: str = "partition", order: str = "offset") -> DataFrame:
    """Add ``batch``: rows of each ``group`` numbered into consecutive batches
    of ``size`` in ``order`` order, starting at 0."""
    ranked = rank_in_group(df, group, order)
    return ranked.withColumn("batch", F.floor((F.col("rank") - 1) / F.lit(size)).cast("bigint")).drop("rank")


def count_at_or_above(
    values: DataFrame,
    thresholds: DataFrame,
    keys: list[str],
    group: str,
    value: str,
    threshold: str,
    *,
    block: int = BLOCK_OFFSETS,
) -> DataFrame:
    """For every row of ``thresholds`` (identified by ``keys``, which include
    ``group``), count the rows of ``values`` in the same group whose ``value``
    is >= ``threshold``; a null threshold counts every row of the group.

    Whole blocks above the threshold's block are summed from per-block
    counts; only the threshold's own block is compared row by row, so a row
    of ``values`` meets only the thresholds that fall inside its block."""
    blocked = values.select(group, value, _block(value, block).alias("_block"))
    counts = blocked.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    lowest = F.lit(-(1 << 62)).cast("bigint")
    t = thresholds.withColumn("_tblock", F.coalesce(_block(threshold, block), lowest))
    whole = (
        t.select(*keys, "_tblock")
        .join(counts, group)
        .where(F.col("_block") > F.col("_tblock"))
        .groupBy(*keys)
        .agg(F.sum("_n").alias("_whole"))
    )
    edge = (
        t.where(F.col(threshold).isNotNull())
        .select(*keys, F.col("_tblock").alias("_block"), F.col(threshold).alias("_threshold"))
        .join(blocked, [group, "_block"])
        .where(F.col(value) >= F.col("_threshold"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_edge"))
    )
    total = F.coalesce(F.col("_whole"), F.lit(0)) + F.coalesce(F.col("_edge"), F.lit(0))
    return (
        t.join(whole, keys, "left")
        .join(edge, keys, "left")
        .withColumn("count", total.cast("bigint"))
        .drop("_tblock", "_whole", "_edge")
    )
