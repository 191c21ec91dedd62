"""Streaming ingest: the trip topic into a day-partitioned Parquet lake.

Two streaming queries read the same topic, each with its own checkpoint:

- the *lake* query keeps accepted messages and appends them, partitioned by
  the UTC year, month and day of each row's own pickup instant, with at most
  ``rows_per_file`` rows per file;
- the *rejects* query appends the refused messages and the reason to a
  separate table.

The file sink commits each micro-batch in its ``_spark_metadata`` log and the
checkpoint records the topic positions read, so a restart neither loses nor
repeats rows, and a run with nothing new adds nothing.  With
``trigger(availableNow=True)`` the job reads everything available, writes the
last partial batch and stops.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farestream import session
from farestream.operators import messages
from farestream.operators.filters import DEPLOYED, IngestFilter
from farestream.schema import PARTITION_COLUMNS, TRIP_RECORD, Record
from farestream.sources import lake, topic
from farestream.sources.topic import Topic


# Offsets of a topic partition whose rows for one day share a writer task.
SPREAD_BLOCK_OFFSETS = 100_000
LATE_BLOCKS = 16

# Counts in the progress reports of a metered run: messages read, rows kept, and rows handed to the lake's writers.
METERS = ["messages", "accepted", "written"]


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest deployment keeps its lake, rejects and checkpoints."""

    lake: str
    rejects: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        return cls(lake=f"{root}/lake", rejects=f"{root}/rejects", checkpoints=f"{root}/checkpoints")


def lake_stream(
    stream: DataFrame,
    settings: IngestFilter = DEPLOYED,
    *,
    spread_block_offsets: int = SPREAD_BLOCK_OFFSETS,
    fail_on_reject: bool = False,
    positions: bool = False,
    metered: bool = False,
    record: Record = TRIP_RECORD,
) -> DataFrame:
    """Accepted rows of a topic stream in lake form, grouped by day directory.

    A day's rows are split between writer tasks by blocks of
    ``spread_block_offsets`` offsets; rows published after their day lie further
    apart, so they are split by blocks ``LATE_BLOCKS`` times as long.  A hot day,
    live or published in bulk, spans many blocks and gets as many writers; a day
    within one block keeps a single one.  ``positions`` keeps the columns ``partition``
    and ``offset``.  ``metered`` adds the counts of METERS to the progress reports."""
    count = lambda df, name: df.observe(name, F.count(F.lit(1)).alias("rows")) if metered else df
    stream = count(stream, "messages")
    rows = messages.accepted(
        stream, settings, extra=["partition", "offset", "timestamp"], fail_on_reject=fail_on_reject, record=record
    )
    rows = count(rows, "accepted")
    on_time = F.to_date(record.time) == F.to_date("timestamp")
    length = F.when(on_time, spread_block_offsets).otherwise(spread_block_offsets * LATE_BLOCKS)
    rows = rows.repartition(*PARTITION_COLUMNS, F.floor(F.col("offset") / length)).drop("timestamp")
    rows = count(rows, "written")
    return rows if positions else rows.drop("partition", "offset")


def refused_stream(stream: DataFrame, record: Record = TRIP_RECORD) -> DataFrame:
    """Refused messages of a topic stream with the reason, in the form of REJECTS."""
    classified = messages.classify(stream, keep=["topic", "partition", "offset", "timestamp", "value"], record=record)
    return messages.keep_rows(classified.select(*REJECTS.fieldNames()), F.col("reason").isNotNull())


def _writer(df: DataFrame, paths: IngestPaths, name: str, available_now: bool = True):
    w = df.writeStream.outputMode("append").option("checkpointLocation", f"{paths.checkpoints}/{name}")
    return w.trigger(availableNow=True) if available_now else w


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_rejects(spark: SparkSession, source: Topic, paths: IngestPaths) -> DataFrame:
    """Append the messages refused since the last run to the rejects table, and return the table.
    The restart point is that of the ingest job's own rejects query."""
    session.configure(spark)
    _finish(_writer(refused_stream(topic.read_stream(spark, source)), paths, "rejects").format("parquet").start(paths.rejects))
    return read_rejects(spark, paths)


def start(
    spark: SparkSession,
    source: Topic,
    paths: IngestPaths,
    settings: IngestFilter = DEPLOYED,
    *,
    rows_per_file: int = 100,
    spread_block_offsets: int = SPREAD_BLOCK_OFFSETS,
    positions: bool = False,
    metered: bool = False,
    record: Record = TRIP_RECORD,
    on_error: str = "reject",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: dict[int, int] | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the lake and rejects queries and return them.

    ``starting_offsets`` (partition -> first offset) sets where a first run
    starts, for example a consumer group's committed positions; later runs
    continue from the checkpoint.  ``on_error="fail"`` stops the job at the
    first message that would be rejected, naming its position and reason,
    instead of writing it to the rejects table.  ``positions`` stores each
    row's ``partition`` and ``offset`` in the lake.  ``record`` says what the
    messages hold; every column of it is carried through to the lake."""
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    session.configure(spark)
    limits = {
        "max_files_per_trigger": max_files_per_trigger,
        "max_offsets_per_trigger": max_offsets_per_trigger,
        "starting_offsets": starting_offsets,
    }

    stream = topic.read_stream(spark, source, **limits)
    rows = lake_stream(
        stream,
        settings,
        spread_block_offsets=spread_block_offsets,
        fail_on_reject=on_error == "fail",
        positions=positions,
        metered=metered,
        record=record,
    )
    lake_query = (
        _writer(rows, paths, "lake", available_now)
        .format("parquet")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .start(paths.lake)
    )
    refused = refused_stream(topic.read_stream(spark, source, **limits), record)
    rejects_query = _writer(refused, paths, "rejects", available_now).format("parquet").start(paths.rejects)
    return lake_query, rejects_query


def run(spark: SparkSession, source: Topic, paths: IngestPaths, settings: IngestFilter = DEPLOYED, **options) -> None:
    """Ingest everything available now, then stop; raise if a query failed."""
    queries = start(spark, source, paths, settings, available_now=True, **options)
    for q in queries:
        _finish(q)


def run_metered(spark: SparkSession, source: Topic, paths: IngestPaths, settings: IngestFilter = DEPLOYED, **options) -> DataFrame:
    """:func:`run`, returning a row for each micro-batch that read messages: its number,
    the counts of METERS and its ``seconds``, from the progress reports.

    A query keeps only its latest reports, so they are gathered while it runs."""
    lake_query, rejects_query = start(spark, source, paths, settings, available_now=True, metered=True, **options)
    reports, done = {}, False
    while not done:
        done = lake_query.awaitTermination(5)
        reports |= {p.batchId: p for p in lake_query.recentProgress if p.observedMetrics}
    for query in (lake_query, rejects_query):
        _finish(query)
    rows = [
        (batch, *[p.observedMetrics[m]["rows"] for m in METERS], p.durationMs["triggerExecution"] / 1000)
        for batch, p in sorted(reports.items())
    ]
    found = spark.createDataFrame(rows, "batch long, messages long, accepted long, written long, seconds double")
    return found.where("messages > 0")


def read_ingested(spark: SparkSession, paths: IngestPaths, record: Record = TRIP_RECORD) -> DataFrame:
    """The lake written by the ingest job, in ingest column order."""
    return lake.read_lake(spark, paths.lake, schema=record.lake_schema())


def read_rejects(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The rejects table: topic, partition, offset, timestamp, reason, value."""
    return spark.read.schema(REJECTS).parquet(paths.rejects)


REJECTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)
