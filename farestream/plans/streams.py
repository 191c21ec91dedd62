"""Streaming jobs over the trip topic, run to completion on what is available.

Each job reads ``fare_messages`` as a file topic, runs its streaming query
with ``trigger(availableNow=True)`` against checkpoints and outputs in a new
folder under the shared root, and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farestream import session
from farestream.operators.filters import DEPLOYED
from farestream.plans import sql_parts
from farestream.plans.tables import message_topic, table
from farestream.plans.topic import RESUME_GROUP
from farestream.schema import INGESTED_COLUMNS, TOPIC_RECORD, lake_schema
from farestream.sources import lake, topic
from farestream.streaming import dedupe, ingest, spells, stats


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic into a new lake with the deployed filter and
    return the lake read back from its root."""
    paths = ingest.IngestPaths.under(session.run_folder(spark, "ingest"))
    ingest.run(spark, message_topic(data_dir), paths, DEPLOYED)
    return ingest.read_ingested(spark, paths).select(*INGESTED_COLUMNS)


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic and report for each micro-batch how many messages a second
    it read, accepted and wrote, to size triggers and clusters."""
    paths = ingest.IngestPaths.under(session.run_folder(spark, "throughput"))
    batches = ingest.run_metered(spark, message_topic(data_dir), paths, DEPLOYED)
    rates = {"messages": "read_per_second", "accepted": "accepted_per_second", "written": "written_per_second"}
    return batches.select("*", *[(F.col(count) / F.col("seconds")).alias(rate) for count, rate in rates.items()])


SUBSCRIBED_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def copy_topic(spark: SparkSession, source: topic.Topic, target: str, checkpoint: str) -> DataFrame:
    """Append everything new on ``source`` to a Parquet copy at ``target`` and
    return the copy.  Read positions live in ``checkpoint``, so each message
    lands in the copy exactly once across stops and restarts."""
    query = (
        topic.read_stream(spark, source)
        .select(*SUBSCRIBED_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    fields = [TOPIC_RECORD[c] for c in SUBSCRIBED_COLUMNS]
    return spark.read.schema(T.StructType(fields)).parquet(target)


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole topic as a stream into a Parquet copy and return it:
    every message once, bytes unchanged."""
    root = session.run_folder(spark, "subscribe")
    return copy_topic(spark, message_topic(data_dir), f"{root}/messages", f"{root}/checkpoint")


def stream_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily passenger summary kept as a running aggregate of the stream."""
    root = session.run_folder(spark, "daily-stats")
    return stats.run_daily_stats(spark, message_topic(data_dir), f"{root}/summary", f"{root}/checkpoint")


def hourly_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and passengers per one-hour pickup window of the stream."""
    root = session.run_folder(spark, "hourly")
    return stats.run_hourly_counts(spark, message_topic(data_dir), f"{root}/hourly", f"{root}/checkpoint")


def dedupe_messages_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest keeping only the first message of each trip key."""
    root = session.run_folder(spark, "dedupe")
    return dedupe.run(spark, message_topic(data_dir), f"{root}/trips", f"{root}/checkpoint")


def busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three pickups in one cell that follow each other within half an hour."""
    root = session.run_folder(spark, "spells")
    return spells.run(spark, message_topic(data_dir), f"{root}/spells", f"{root}/checkpoint")


def resume_offsets(spark: SparkSession, data_dir: str, group: str = RESUME_GROUP) -> dict[int, int]:
    """Where ``group`` resumes on each partition: its latest commit (ties: the
    larger offset); partitions with no commit, or a commit past the end,
    start from the earliest offset.

    One entry per topic partition, the same shape a Kafka source takes as
    ``startingOffsets``."""
    commits = table(spark, data_dir, "offset_commits").where(F.col("group_id") == group)
    latest = commits.groupBy("partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("start")
    )
    ends = table(spark, data_dir, "fare_messages").groupBy("partition").agg((F.max("offset") + 1).alias("end"))
    usable = F.when(F.col("start") <= F.col("end"), F.col("start")).otherwise(topic.EARLIEST)
    return {int(r[0]): int(r[1]) for r in ends.join(latest, "partition", "left").select("partition", usable).collect()}


def resume_from_commits(spark: SparkSession, data_dir: str, group: str = RESUME_GROUP) -> DataFrame:
    """Deliver, from ``group``'s committed positions on, the accepted rows
    (with partition and offset) and append them to a lake.

    The ingest job starts at those positions (rejects kept apart as usual);
    its lake only ever receives appends, and later runs continue from its
    checkpoint.  The rows returned are read from that lake."""
    paths = ingest.IngestPaths.under(session.run_folder(spark, "resume"))
    starts = resume_offsets(spark, data_dir, group)
    ingest.run(spark, message_topic(data_dir), paths, DEPLOYED, starting_offsets=starts, positions=True)
    places = [TOPIC_RECORD[c] for c in ("partition", "offset")]
    written = lake.read_lake(spark, paths.lake, schema=T.StructType([*places, *lake_schema().fields]))
    return written.select("partition", "offset", *INGESTED_COLUMNS)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages the ingest job refuses, with the first reason that applies,
    kept in a table of their own with its own restart point."""
    paths = ingest.IngestPaths.under(session.run_folder(spark, "rejects"))
    return ingest.run_rejects(spark, message_topic(data_dir), paths).select("partition", "offset", "reason")


# Reference SQL (DuckDB, tables as views under their own names).

INGESTED_ROWS_SQL = f"""
WITH {sql_parts.CLASSIFIED_MESSAGES_CTE}
SELECT {sql_parts.INGESTED_SELECT} FROM accepted
"""

MESSAGES_SQL = 'SELECT topic, "partition", "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp", "value" FROM fare_messages'

STREAM_DAILY_STATS_SQL = f"""
WITH {sql_parts.CLASSIFIED_MESSAGES_CTE}
SELECT CAST(pickup_datetime AS DATE) AS date, avg(passenger_count) AS average_value,
       max(passenger_count) AS max_value, min(passenger_count) AS min_value
FROM accepted GROUP BY 1
"""

HOURLY_COUNTS_SQL = f"""
WITH {sql_parts.CLASSIFIED_MESSAGES_CTE}
SELECT date_trunc('hour', instant) AS window_start, date_trunc('hour', instant) + INTERVAL 1 HOUR AS window_end,
       count(*) AS trips, CAST(coalesce(sum(CAST(passenger_count AS BIGINT)), 0) AS BIGINT) AS passengers
FROM classified WHERE reason IS NULL GROUP BY 1, 2
"""

RESUMED_ROWS_SQL = f"""
WITH {sql_parts.CLASSIFIED_MESSAGES_CTE},
latest AS (
  SELECT "partition", max_by(committed_offset, (committed_at, committed_offset)) AS start
  FROM offset_commits WHERE group_id = '{RESUME_GROUP}' GROUP BY ALL),
ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM fare_messages GROUP BY ALL),
starts AS (SELECT "partition", start FROM latest JOIN ends USING ("partition") WHERE start <= end_offset)
SELECT a."partition", a."offset", {", ".join("a." + c for c in sql_parts.INGESTED_SELECT.split(", "))}
FROM accepted a LEFT JOIN starts s USING ("partition")
WHERE s.start IS NULL OR a."offset" >= s.start
"""

FIRST_COPIES_SQL = f"""
WITH {sql_parts.CLASSIFIED_MESSAGES_CTE}
SELECT "partition", "offset", {sql_parts.INGESTED_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS rn FROM accepted)
WHERE key IS NULL OR rn = 1
"""

BUSY_SPELLS_SQL = f"""
WITH firsts AS ({FIRST_COPIES_SQL}),
pickups AS (
  SELECT CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_x, CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_y,
         pickup_datetime AS moment
  FROM firsts WHERE {sql_parts.in_area("pickup_longitude", "pickup_latitude")}),
begun AS (
  SELECT *, CASE WHEN moment - lag(moment) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first
  FROM pickups WINDOW w AS (PARTITION BY cell_x, cell_y ORDER BY moment)),
numbered AS (SELECT *, sum(first) OVER (PARTITION BY cell_x, cell_y ORDER BY moment ROWS UNBOUNDED PRECEDING) AS spell FROM begun)
SELECT cell_x, cell_y, min(moment) AS spell_start, max(moment) AS spell_end, count(*) AS trips
FROM numbered GROUP BY cell_x, cell_y, spell HAVING count(*) >= 3
"""
