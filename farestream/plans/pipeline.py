"""The trip pipeline: publish trip rows to the topic, ingest the topic into the
lake, and consolidate the lake into the daily passenger summary.  Also the
lake maintenance jobs (refile, compact, incremental summary refresh) and the
CSV exports.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farestream import session
from farestream.functions import payload, times
from farestream.operators import aggregates, fill, messages
from farestream.operators.filters import DEPLOYED, IngestFilter
from farestream.plans.lake import LAKE_DATA_COLUMNS
from farestream.plans import sql_parts
from farestream.plans.tables import table
from farestream.schema import PARTITION_COLUMNS, SUMMARY, TRIP, lake_schema
from farestream.sources import csv, lake, mixed_lake, topic
from farestream.sources.topic import FileTopic, Topic
from farestream.streaming import ingest, stats

# Rows of the working set cut from the trip rows.
WORKING_SET_ROWS = 3000

# Rows per file of a compacted lake.
COMPACT_ROWS_PER_FILE = 1_000_000


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _inside(child: str, parent: str) -> bool:
    return child.rstrip("/").startswith(parent.rstrip("/") + "/") or child.rstrip("/") == parent.rstrip("/")


# ---------------------------------------------------------------- publish


def trip_messages(trips: DataFrame, columns: list[str] = TRIP.fieldNames()) -> DataFrame:
    """One ``value`` per row: the JSON of its ``columns`` after numeric blanks became 0."""
    filled = fill.zero_fill(trips.select(*columns))
    return filled.select(payload.encode_row(filled).alias("value"))


def publish_trips(trips: DataFrame, sink: Topic, columns: list[str] = TRIP.fieldNames()) -> None:
    """Publish the ``columns`` of every row as one keyless message on ``sink``."""
    topic.publish(trip_messages(trips, columns), sink)


def publish_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the trip rows to a new file topic and return the published
    payloads as text."""
    sink = FileTopic(path=f"{session.run_folder(spark, 'publish')}/topic")
    publish_trips(table(spark, data_dir, "taxi_fares"), sink)
    return topic.read_batch(spark, sink).select(F.col("value").cast("string").alias("value"))


# ----------------------------------------------------------- consolidate


def consolidate(spark: SparkSession, lake_root: str, summary_path: str, *, layout: str = "partitioned", schema=None) -> DataFrame:
    """Recompute the daily passenger summary from every directory of the lake
    at ``lake_root`` and replace the summary table at ``summary_path``.

    The summary must live outside the lake, so that a later read of the lake
    never picks it up.  Write errors propagate and fail the job."""
    session.configure(spark)
    if _inside(summary_path, lake_root):
        raise ValueError("the summary table must be outside the lake")
    rows = lake.read_lake(spark, lake_root, layout=layout, schema=schema)
    aggregates.daily_passenger_stats(rows).write.mode("overwrite").parquet(summary_path)
    return spark.read.schema(SUMMARY).parquet(summary_path)


def fares_to_daily_summary(spark: SparkSession, data_dir: str, settings: IngestFilter = DEPLOYED) -> DataFrame:
    """The whole chain on one session: publish the trip rows with zero fill,
    ingest the topic into a lake with rejects, then write the summary.

    The rows arrive in bulk, so the lake gets large files: small ones would grow in number with
    the rows, and each takes as long to write as thousands of rows."""
    root = session.run_folder(spark, "pipeline")
    sink = FileTopic(path=f"{root}/topic")
    publish_trips(table(spark, data_dir, "taxi_fares"), sink)
    paths = ingest.IngestPaths.under(f"{root}/ingest")
    ingest.run(spark, sink, paths, settings, rows_per_file=COMPACT_ROWS_PER_FILE, spread_block_offsets=topic.OFFSETS_PER_TASK)
    return consolidate(spark, paths.lake, f"{root}/summary")


# ------------------------------------------------------------ csv exports


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary of the lake as CSV with a header, and return
    the written lines read back as text."""
    summary = aggregates.daily_passenger_stats(table(spark, data_dir, "lake_trips"))
    target = f"{session.run_folder(spark, 'csv-export')}/summary"
    csv.write_csv(summary.select(*SUMMARY.fieldNames()), target, single_file=True)
    return csv.read_csv_text(spark, target, SUMMARY.fieldNames())


def working_set_extract(spark: SparkSession, data_dir: str, n: int = WORKING_SET_ROWS) -> DataFrame:
    """The first ``n`` trip rows in key order, written as one CSV file with a
    header and returned as read back.

    ``orderBy(key).limit(n)`` runs as a top-k: every task keeps its ``n``
    smallest keys and only those are merged."""
    first = table(spark, data_dir, "taxi_fares").orderBy("key").limit(n)
    target = f"{session.run_folder(spark, 'working-set')}/trips"
    csv.write_csv(first, target, single_file=True)
    return csv.read_csv(spark, target, TRIP, multi_line=True)


# --------------------------------------------------------- lake upkeep


def refile(old_rows: DataFrame, target: str, quarantine: str) -> None:
    """Rewrite lake rows so each sits under the year, month and day of its own
    pickup time; rows without a pickup time go to ``quarantine``."""
    ts = F.col("pickup_datetime")
    old_rows.where(ts.isNull()).write.mode("errorifexists").parquet(quarantine)
    timed = old_rows.where(ts.isNotNull())
    parts = times.date_parts(ts)
    refiled = timed.select(*[parts[c].alias(c) if c in parts else F.col(c) for c in LAKE_DATA_COLUMNS])
    lake.write_lake(refiled, target, rows_per_file=COMPACT_ROWS_PER_FILE, mode="errorifexists")


def lake_refile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refile the old lake into a new lake and return the new lake read back."""
    root = session.run_folder(spark, "refile")
    refile(table(spark, data_dir, "lake_trips"), f"{root}/lake", f"{root}/quarantine")
    return lake.read_lake(spark, f"{root}/lake", schema=_ntz_lake()).select(*LAKE_DATA_COLUMNS)


def _ntz_lake():
    return lake_schema(T.TimestampNTZType())


def migrate(spark: SparkSession, old_root: str, target: str, rejects: str, *, start: str | None = None, end: str | None = None) -> DataFrame:
    """Bring an old lake, whose files may disagree on column types, into a new lake with one
    schema, and return the new lake.  Rows stay under the days they were filed under.

    Rows whose passenger count has a fraction go to the table ``rejects``.  With ``start`` or
    ``end`` only the day directories in that range are brought over."""
    session.configure(spark)
    rows, refused = mixed_lake.read_mixed_lake(spark, old_root, schema=_ntz_lake(), start=start, end=end)
    refused.write.mode("errorifexists").parquet(rejects)
    lake.write_lake(rows, target, rows_per_file=COMPACT_ROWS_PER_FILE, mode="errorifexists")
    return lake.read_lake(spark, target, schema=_ntz_lake())


def _refuse_streamed(spark: SparkSession, lake_root: str) -> None:
    fs, stream_log = _hadoop_fs(spark, f"{lake_root.rstrip('/')}/_spark_metadata")
    if fs.exists(stream_log):
        raise ValueError(f"{lake_root} is written by a streaming job, which keeps a list of its files")


def backfill(spark: SparkSession, lake_root: str, new_rows: DataFrame, start: str, end: str, *, schema=None) -> None:
    """Replace the days ``start`` to ``end`` (inclusive) of the lake by the rows of ``new_rows``
    filed under them.  Files of other days are left as they are; a day in the range without
    new rows ends up empty.  Running it again with the same rows changes nothing.

    The new rows are written apart first, so the lake is touched only once they are complete."""
    session.configure(spark)
    _refuse_streamed(spark, lake_root)
    fresh_root = f"{session.run_folder(spark, 'backfill')}/days"
    lake.write_lake(new_rows.where(lake.directory_date().between(F.lit(start).cast("date"), F.lit(end).cast("date"))), fresh_root)
    fresh = lake.read_lake(spark, fresh_root, schema=schema)
    old = lake.read_lake_range(spark, lake_root, start, end, schema=schema)
    days = lambda rows: {tuple(r) for r in rows.select(*PARTITION_COLUMNS).distinct().collect()}
    emptied = days(old) - days(fresh)
    lake.write_lake(fresh, lake_root, rows_per_file=COMPACT_ROWS_PER_FILE, mode="overwrite_days")
    nothing = fresh.drop(*PARTITION_COLUMNS).limit(0)
    for year, month, day in emptied:
        nothing.write.mode("overwrite").parquet(f"{lake_root}/year={year}/month={month}/day={day}")


def lake_backfill(spark: SparkSession, data_dir: str, start: str = "2014-12-01", end: str = "2014-12-31") -> DataFrame:
    """Repair a stretch of the old lake from the topic: its days are replaced by what the
    ingest job accepts for them today.  Returns the whole lake afterwards."""
    root = session.run_folder(spark, "backfill-lake")
    refile(table(spark, data_dir, "lake_trips"), f"{root}/lake", f"{root}/quarantine")
    accepted = messages.accepted(table(spark, data_dir, "fare_messages"), DEPLOYED)
    accepted = accepted.withColumn("pickup_datetime", F.col("pickup_datetime").cast("timestamp_ntz"))
    backfill(spark, f"{root}/lake", accepted, start, end, schema=_ntz_lake())
    return lake.read_lake(spark, f"{root}/lake", schema=_ntz_lake()).select(*LAKE_DATA_COLUMNS)


def compact(spark: SparkSession, lake_root: str, *, rows_per_file: int = COMPACT_ROWS_PER_FILE, schema=None) -> str:
    """Rewrite every day directory of the lake at ``lake_root`` into at most
    one file per ``rows_per_file`` rows, without changing its rows.

    The new files are written to a fresh folder beside the lake; only once
    that write has completed is the lake folder swapped for it (the old
    files stay in the returned folder for the caller to retire).  Each
    output file's rows are assigned by :func:`lake.file_numbers`, so a busy
    day is spread over many tasks while its file count stays minimal.

    Files that arrive in the meantime are moved into the new folder as they
    are.  A lake that a streaming job writes is refused: its list of committed
    files would no longer match.  Compact such a lake into a table of its own
    by :func:`refile`."""
    session.configure(spark)
    _refuse_streamed(spark, lake_root)
    rows = lake.read_lake(spark, lake_root, schema=schema)
    known = {_below(lake_root, f) for f in rows.inputFiles()}
    numbered = lake.file_numbers(rows, rows_per_file)
    staging = f"{lake_root.rstrip('/')}.compacting-{uuid.uuid4().hex}"
    (
        numbered.repartition(*PARTITION_COLUMNS, "file_no")
        .drop("file_no")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(staging)
    )
    retired = f"{lake_root.rstrip('/')}.retired-{uuid.uuid4().hex}"
    fs, old = _hadoop_fs(spark, lake_root)
    _, new = _hadoop_fs(spark, staging)
    _, gone = _hadoop_fs(spark, retired)
    _, done = _hadoop_fs(spark, f"{staging}/_SUCCESS")
    if not fs.exists(done):
        raise OSError(f"the compacted copy at {staging} is incomplete; the lake was left as it was")
    # Both folders are complete at every point: if the second rename fails,
    # the old files are at ``retired`` and the compacted ones at ``staging``.
    if not fs.rename(old, gone) or not fs.rename(new, old):
        raise OSError(f"could not swap the compacted lake into {lake_root} (old files: {retired}, new: {staging})")
    for late in {_below(retired, f) for f in lake.read_lake(spark, retired, schema=schema).inputFiles()} - known:
        _, start = _hadoop_fs(spark, f"{retired}/{late}")
        _, end = _hadoop_fs(spark, f"{lake_root.rstrip('/')}/{late}")
        fs.mkdirs(end.getParent())
        if not fs.rename(start, end):
            raise OSError(f"could not move the new file {retired}/{late} into {lake_root}")
    return retired


def _below(root: str, file: str) -> str:
    """The path of ``file`` from the folder ``root`` on."""
    name = root.rstrip("/").rsplit("/", 1)[-1]
    return file.split(f"/{name}/", 1)[1]


def refresh_summary(spark: SparkSession, summary_path: str, lake_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Bring a date-partitioned daily summary up to date after ``new_rows``
    arrived in the lake (``lake_rows`` already includes them): only the
    dates the new rows touch are recomputed and rewritten."""
    session.configure(spark)
    touched = new_rows.where(F.col("pickup_datetime").isNotNull()).select(F.to_date("pickup_datetime").alias("date")).distinct()
    dated = lake_rows.withColumn("date", F.to_date("pickup_datetime"))
    affected = dated.join(touched, "date", "left_semi")
    stats.overwrite_dates(aggregates.daily_passenger_stats(affected), summary_path)
    return stats.read_dated(spark, summary_path)


def refresh_summary_from_lake(spark: SparkSession, summary_path: str, lake_root: str, new_rows: DataFrame) -> DataFrame:
    """:func:`refresh_summary` for a lake partitioned by each row's own pickup
    day, as the ingest job writes it: only the touched day directories are
    read back, by partition pruning, instead of the whole lake.

    The touched dates are a calendar-bounded list, read on the driver to
    become the pruning predicate."""
    session.configure(spark)
    touched = [
        r["date"]
        for r in new_rows.where(F.col("pickup_datetime").isNotNull())
        .select(F.to_date("pickup_datetime").alias("date"))
        .distinct()
        .collect()
    ]
    if not touched:
        return stats.read_dated(spark, summary_path)
    rows = lake.read_lake(spark, lake_root).where(lake.directory_date().isin(touched))
    stats.overwrite_dates(aggregates.daily_passenger_stats(rows), summary_path)
    return stats.read_dated(spark, summary_path)


def write_summary_by_date(spark: SparkSession, lake_rows: DataFrame, summary_path: str) -> DataFrame:
    """Write the full daily summary of ``lake_rows`` partitioned by date, the
    layout :func:`refresh_summary` updates in place."""
    session.configure(spark)
    aggregates.daily_passenger_stats(lake_rows).write.mode("overwrite").partitionBy("date").parquet(summary_path)
    return stats.read_dated(spark, summary_path)


# Reference SQL (DuckDB, tables as views under their own names).

_COUNT = "CASE WHEN passenger_count IS NULL OR isnan(passenger_count) THEN 0.0 ELSE passenger_count END"

PUBLISHED_SUMMARY_SQL = f"""
WITH published AS (
  SELECT {sql_parts.wall_clock('pickup_datetime')} AS wall, {sql_parts.instant('pickup_datetime')} AS instant,
         {_COUNT} AS passenger_count
  FROM taxi_fares)
SELECT CAST(instant AS DATE) AS date, avg(passenger_count) AS average_value,
       CAST(max(passenger_count) AS BIGINT) AS max_value, CAST(min(passenger_count) AS BIGINT) AS min_value
FROM published
WHERE wall IS NOT NULL AND passenger_count = floor(passenger_count)
  AND wall >= {sql_parts.DEPLOYED_START} AND wall <= {sql_parts.DEPLOYED_END}
GROUP BY 1
"""

TRIP_ROWS_SQL = (
    "SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, "
    "dropoff_latitude, passenger_count FROM taxi_fares"
)

WORKING_SET_SQL = f"{TRIP_ROWS_SQL} ORDER BY key LIMIT {WORKING_SET_ROWS}"
