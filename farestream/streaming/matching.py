"""Matching drivers' sheets with their trips while both arrive.

Trips and sheets are two streams.  A sheet belongs to the trip whose key was typed on it, if
its drop-off lies between ``EARLIEST`` before and ``LATEST`` after the trip's pickup.  This
bound on time lets the join forget: a trip leaves the state once no sheet can follow any
more, and a sheet whose trip has not come by then is reported without one, once.

Time is told by the rows themselves: a stream has come as far as its latest row, less the
``lateness`` rows may have, and the slower stream counts.  ``close`` ends both streams, so that
the sheets still waiting are reported.  Rows without a readable time are set aside in a
table of their own.

Most sheets and trips of a micro-batch meet within it, in a plain join.  Only the rows that may
still find each other go on to the next one, in a table with a folder for each micro-batch, so
what is kept does not grow with what has arrived.  Results have folders of the same kind.  A
micro-batch that is repeated after a failure starts from the folder before it and replaces its
own, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farestream import session
from farestream.functions import free_times, times
from farestream.schema import TRIP, TRIP_SHEET

EARLIEST, LATEST = timedelta(minutes=1), timedelta(hours=6)

MATCHES = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("matched", T.BooleanType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
    ]
)
# Trips and sheets in one table: ``at`` is a trip's pickup or a sheet's drop-off, ``key`` is the trip's or the one typed in.
ARRIVALS = T.StructType(
    [
        T.StructField("is_sheet", T.BooleanType()),
        T.StructField("key", T.StringType()),
        T.StructField("at", T.TimestampType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("sheet_id", T.LongType()),
        T.StructField("tip_amount", T.DoubleType()),
    ]
)
UNREADABLE = T.StructType([T.StructField("kind", T.StringType()), T.StructField("id", T.StringType()), T.StructField("time", T.StringType())])


# Files that hold the rows kept for the next micro-batch.
WAITING_FILES = 8


@dataclass(frozen=True)
class MatchPaths:
    """Folders that trips and sheets arrive in, and where one deployment keeps its tables and checkpoints."""

    trips: str
    sheets: str
    matches: str
    unreadable: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> MatchPaths:
        return cls(*(f"{root}/{name}" for name in ("trips", "sheets", "matches", "unreadable", "checkpoints")))


def timed_trips(trips: DataFrame) -> DataFrame:
    """Trips with their pickup instant, ``at``."""
    return trips.select("key", "fare_amount", "pickup_datetime", times.as_session_timestamp(times.instant(F.col("pickup_datetime"))).alias("at"))


def timed_sheets(sheets: DataFrame) -> DataFrame:
    """Sheets with their drop-off instant, ``dropped_at``."""
    at = times.as_session_timestamp(free_times.instant(F.col("dropoff_datetime")))
    return sheets.select("sheet_id", "trip_key", "tip_amount", "dropoff_datetime", at.alias("dropped_at"))


def arrivals(trips: DataFrame, sheets: DataFrame) -> DataFrame:
    """Trips and sheets in the form of ARRIVALS, streams or tables alike."""
    trips = timed_trips(trips).select(F.lit(False).alias("is_sheet"), "key", "at", "fare_amount")
    sheets = timed_sheets(sheets).select(F.lit(True).alias("is_sheet"), "sheet_id", F.col("trip_key").alias("key"), F.col("dropped_at").alias("at"), "tip_amount")
    return trips.unionByName(sheets, allowMissingColumns=True).select(*ARRIVALS.fieldNames())


def _meet(rows: DataFrame) -> DataFrame:
    """The sheets of ``rows`` (see ARRIVALS) with a drop-off time, whether each is ``matched``, and its trip's fare.

    Trips with equal keys and times are copies and count once."""
    timed = rows.where("at is not null")
    trips = timed.where("not is_sheet").select("key", "at", "fare_amount").repartition("key").dropDuplicates(["key", "at"])
    trips = trips.select(F.col("key").alias("_key"), F.col("at").alias("_at"), "fare_amount")
    # Sheets without a key match nothing; a key of their own spreads them over the tasks.
    typed = F.coalesce("key", F.concat(F.lit("\u0000"), F.col("sheet_id").cast("string")))
    sheets = timed.where("is_sheet").drop("fare_amount").withColumn("_typed", typed)
    in_time = F.col("at").between(F.col("_at") - F.lit(EARLIEST), F.col("_at") + F.lit(LATEST))
    joined = sheets.join(trips, (F.col("_typed") == F.col("_key")) & in_time, "left_outer")
    return joined.select(*ARRIVALS.fieldNames(), F.col("_key").isNotNull().alias("matched"))


def match(trips: DataFrame, sheets: DataFrame) -> DataFrame:
    """One row for each sheet with a drop-off time, from whole tables."""
    return _meet(arrivals(trips, sheets)).select(*MATCHES.fieldNames())


def _match_batch(paths: MatchPaths, lateness: str):
    """A function that reports the sheets of a micro-batch and keeps what may still find its other half."""
    waiting = lambda batch_id: f"{paths.checkpoints}/waiting/batch={batch_id}"

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            batch = batch.unionByName(batch.sparkSession.read.schema(ARRIVALS).parquet(waiting(batch_id - 1)))
        rows = batch.where("at is not null").persist()
        # How far each stream has come.  This is kept as a row that has neither a key nor a number.
        latest = rows.groupBy("is_sheet").agg(F.max("at").alias("at"))
        reached = [r[0] for r in latest.select(F.unix_micros("at")).collect()]
        now = F.timestamp_micros(F.lit(min(reached) if len(reached) == 2 else None).cast("long")) - F.expr(f"INTERVAL '{lateness}'")
        # Until both streams have begun, everything may still follow.
        may_follow = lambda until: F.coalesce(until >= now, F.lit(True))
        sheet_waits = may_follow(F.col("at") + F.lit(EARLIEST))
        _meet(rows).where(F.col("matched") | ~sheet_waits).select(*MATCHES.fieldNames()).write.mode("overwrite").parquet(f"{paths.matches}/batch={batch_id}")

        recent = rows.where(may_follow(F.col("at") + F.lit(EARLIEST + LATEST)))
        sheets = _meet(recent).where(~F.col("matched") & sheet_waits & F.col("sheet_id").isNotNull()).drop("matched")
        trips = recent.where("not is_sheet and key is not null")
        kept = sheets.unionByName(trips).unionByName(latest, allowMissingColumns=True)
        kept.repartition(WAITING_FILES).write.mode("overwrite").parquet(waiting(batch_id))
        rows.unpersist()

    return write


def unreadable(trips: DataFrame, sheets: DataFrame) -> DataFrame:
    """Trips and sheets whose time is missing or can't be read, with what stands there."""
    lost_trips = timed_trips(trips).where("at is null").select(F.lit("trip").alias("kind"), F.col("key").alias("id"), F.col("pickup_datetime").alias("time"))
    lost_sheets = timed_sheets(sheets).where("dropped_at is null")
    return lost_trips.unionByName(lost_sheets.select(F.lit("sheet").alias("kind"), F.col("sheet_id").cast("string").alias("id"), F.col("dropoff_datetime").alias("time")))


def start(
    spark: SparkSession, paths: MatchPaths, *, lateness: str = "1 hour", available_now: bool = True, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Start matching what arrives, and setting aside what has no readable time.

    ``max_files_per_trigger`` bounds how much of each stream a micro-batch reads."""
    session.configure(spark)

    def arriving(folder: str, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(folder)

    def started(rows: DataFrame, name: str, to: Callable[[DataStreamWriter], DataStreamWriter]) -> StreamingQuery:
        writer = to(rows.writeStream.outputMode("append").option("checkpointLocation", f"{paths.checkpoints}/{name}"))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    both = lambda: (arriving(paths.trips, TRIP), arriving(paths.sheets, TRIP_SHEET))
    return [
        started(arrivals(*both()), "matches", lambda w: w.foreachBatch(_match_batch(paths, lateness))),
        started(unreadable(*both()), "unreadable", lambda w: w.format("parquet").option("path", paths.unreadable)),
    ]


def run(spark: SparkSession, paths: MatchPaths, **options) -> None:
    """Match everything that has arrived, then stop; raise if a query failed."""
    for query in start(spark, paths, available_now=True, **options):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def close(spark: SparkSession, paths: MatchPaths, at: str = "9999-01-01") -> None:
    """Tell both streams that nothing dated before ``at`` will follow: every waiting sheet's time is up.
    Run the matching once more to have them reported."""
    for folder, schema, column in ((paths.trips, TRIP, "pickup_datetime"), (paths.sheets, TRIP_SHEET, "dropoff_datetime")):
        end = spark.createDataFrame([{column: f"{at} 00:00:00 UTC"}], schema)
        end.coalesce(1).write.mode("append").parquet(folder)


def read_matches(spark: SparkSession, paths: MatchPaths) -> DataFrame:
    """Sheets reported so far.  The row that closes the stream of sheets is none."""
    return spark.read.schema(MATCHES).parquet(paths.matches).select(*MATCHES.fieldNames()).where("sheet_id is not null")
