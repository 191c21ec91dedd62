"""Running aggregates over the trip stream.

- :func:`start_daily_stats` keeps the daily passenger summary current.  The
  aggregation state (one row per date) lives in the checkpoint, and each
  micro-batch rewrites the summary table whole: it holds one row per
  calendar date, so the rewrite stays small however much data flows, and
  re-running a batch after a failure writes the same result.
- :func:`start_hourly_counts` counts trips per one-hour pickup window,
  accepting messages of any lateness.  Its state and output hold one row per
  hour of the data's time span (a calendar-bounded table), rewritten whole
  each micro-batch.
- :func:`start_hourly_counts_closed` emits an hour only once a watermark on
  pickup time has passed its end, and drops messages arriving after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farestream import session
from farestream.operators import aggregates, messages
from farestream.operators.filters import DEPLOYED, IngestFilter
from farestream.schema import SUMMARY
from farestream.sources import topic
from farestream.sources.topic import Topic

HOURLY = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("trips", T.LongType()),
        T.StructField("passengers", T.LongType()),
    ]
)


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def overwrite_dates(batch: DataFrame, target: str) -> None:
    """Replace the ``date`` partitions of ``target`` present in ``batch``;
    other dates keep their rows."""
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(target)
    )


def read_dated(spark: SparkSession, target: str, schema: T.StructType = SUMMARY) -> DataFrame:
    """A date-partitioned summary table in ``schema`` column order."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def start_daily_stats(
    spark: SparkSession,
    source: Topic,
    target: str,
    checkpoint: str,
    settings: IngestFilter = DEPLOYED,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``target`` equal to the daily summary of the accepted stream."""
    session.configure(spark)
    rows = messages.accepted(topic.read_stream(spark, source), settings)
    daily = rows.groupBy(F.to_date("pickup_datetime").alias("date")).agg(*aggregates.passenger_stats())
    writer = (
        daily.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: batch.write.mode("overwrite").parquet(target))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_daily_stats(spark: SparkSession, source: Topic, target: str, checkpoint: str, **options) -> DataFrame:
    """Run :func:`start_daily_stats` over everything available; return the summary."""
    _await(start_daily_stats(spark, source, target, checkpoint, available_now=True, **options))
    return spark.read.schema(SUMMARY).parquet(target)


def _hourly(rows: DataFrame) -> DataFrame:
    window = F.window("pickup_datetime", "1 hour")
    return rows.groupBy(window.alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers")
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "trips", "passengers")


def _valid_rows(spark: SparkSession, source: Topic, **limits) -> DataFrame:
    """Decoded, parsed and unrejected messages in lake form, with no filter."""
    classified = messages.classify(topic.read_stream(spark, source, **limits), keep=["timestamp"])
    return messages.to_lake_rows(messages.keep_rows(classified, F.col("reason").isNull()), extra=["timestamp"])


def start_hourly_counts(spark: SparkSession, source: Topic, target: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Trips and passengers per one-hour pickup window, late messages included."""
    session.configure(spark)
    hourly = _hourly(_valid_rows(spark, source))
    writer = (
        hourly.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: batch.write.mode("overwrite").parquet(target))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run_hourly_counts(spark: SparkSession, source: Topic, target: str, checkpoint: str) -> DataFrame:
    _await(start_hourly_counts(spark, source, target, checkpoint))
    return spark.read.schema(HOURLY).parquet(target)


def start_hourly_counts_closed(
    spark: SparkSession,
    source: Topic,
    target: str,
    checkpoint: str,
    *,
    watermark: str = "6 hours",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Hourly counts appended once the pickup-time watermark passes each
    window's end; messages older than the watermark are dropped.  Only
    windows still open are kept in state."""
    session.configure(spark)
    rows = _valid_rows(spark, source, max_files_per_trigger=max_files_per_trigger)
    hourly = _hourly(rows.withWatermark("pickup_datetime", watermark))
    writer = hourly.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    return (writer.trigger(availableNow=True) if available_now else writer).start(target)


def run_hourly_counts_closed(spark: SparkSession, source: Topic, target: str, checkpoint: str, **options) -> DataFrame:
    _await(start_hourly_counts_closed(spark, source, target, checkpoint, **options))
    return spark.read.schema(HOURLY).parquet(target)
