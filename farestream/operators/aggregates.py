"""Aggregations over trip rows.

All of them group on small keys (a date, a cell, an hour) and use Spark's
partial + final hash aggregation, so a hot day or place is collapsed on the
map side before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def passenger_stats(column: str = "passenger_count") -> list[Column]:
    """Mean, maximum and minimum passengers; nulls skipped, zeros counted."""
    count = F.col(column)
    return [
        F.avg(count).alias("average_value"),
        F.max(count).cast("bigint").alias("max_value"),
        F.min(count).cast("bigint").alias("min_value"),
    ]


def daily_passenger_stats(df: DataFrame, time_column: str = "pickup_datetime") -> DataFrame:
    """The daily summary: one row per calendar date of ``time_column`` with
    rows; rows with a null time are dropped first."""
    ts = F.col(time_column)
    return (
        df.where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("date"))
        .agg(*passenger_stats())
    )


def daily_fare_stats(df: DataFrame, time_column: str = "pickup_datetime") -> DataFrame:
    """Trips and fare statistics per date; negative and zero fares included."""
    ts = F.col(time_column)
    fare = F.col("fare_amount")
    return (
        df.where(ts.isNotNull())
        .groupBy(F.to_date(ts).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(fare).alias("average_fare"),
            F.min(fare).alias("min_fare"),
            F.max(fare).alias("max_fare"),
            F.sum(fare).alias("total_fare"),
        )
    )


def daily_counts(df: DataFrame, time_column: str = "pickup_datetime") -> DataFrame:
    """``date``, ``trips`` for every date of ``time_column`` with rows."""
    ts = F.col(time_column)
    return df.where(ts.isNotNull()).groupBy(F.to_date(ts).alias("date")).agg(F.count(F.lit(1)).alias("trips"))


def with_share_and_rank(daily: DataFrame) -> DataFrame:
    """Add ``share`` (of all trips) and ``rank`` (by trips descending, ties by
    earlier date) to a per-date count table.

    The window has no partition key, but its input holds one row per calendar
    date, so it stays a few thousand rows whatever the data size.
    """
    everything = Window.partitionBy()
    ordered = Window.orderBy(F.col("trips").desc(), F.col("date").asc())
    return daily.select(
        "date",
        "trips",
        (F.col("trips") / F.sum("trips").over(everything)).alias("share"),
        F.row_number().over(ordered).cast("int").alias("rank"),
    )


def with_trend(daily: DataFrame, days: int = 7) -> DataFrame:
    """Add ``avg_7d`` (trailing ``days``-day mean, missing dates count 0) and
    ``change`` (from the previous date with trips) to a per-date count table.

    As in :func:`with_share_and_rank`, the window runs over one row per date.
    """
    day_number = F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    by_day = Window.orderBy(day_number).rangeBetween(-(days - 1), 0)
    previous = Window.orderBy("date")
    return daily.select(
        "date",
        "trips",
        (F.sum("trips").over(by_day) / F.lit(float(days))).alias("avg_7d"),
        (F.col("trips") - F.lag("trips").over(previous)).alias("change"),
    )
