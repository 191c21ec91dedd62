"""Jobs over the trip sheets that drivers type in: into the lake, and against the trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farestream import session
from farestream.functions import free_times, geo, times
from farestream.operators import linking
from farestream.operators.filters import DEPLOYED
from farestream.operators.upcoming import with_next
from farestream.plans import sql_parts
from farestream.plans.pipeline import publish_trips
from farestream.plans.tables import table
from farestream.schema import SHEET_RECORD, TRIP_SHEET
from farestream.sources.topic import FileTopic
from farestream.streaming import ingest

# Faster than any cab drives through a city.
TOP_SPEED_KMH = 120


def sheets_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sheets on a topic of their own and ingest them with every column, by the
    deployed date filter.  Sheets without a readable pickup time go to the rejects."""
    root = session.run_folder(spark, "sheets")
    sink = FileTopic(path=f"{root}/topic", topic="trip_sheets")
    publish_trips(table(spark, data_dir, "trip_sheets"), sink, TRIP_SHEET.fieldNames())
    paths = ingest.IngestPaths.under(f"{root}/ingest")
    ingest.run(spark, sink, paths, DEPLOYED, record=SHEET_RECORD)
    return ingest.read_ingested(spark, paths, SHEET_RECORD)


def whole_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(times.as_session_timestamp(end)) - F.unix_micros(times.as_session_timestamp(start))
    return F.floor(micros / 1_000_000).cast("bigint")


def trips_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each trip; rows with equal keys are copies."""
    return table(spark, data_dir, "taxi_fares").dropDuplicates(["key"])


def trip_speed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each sheet's trip took and how fast the cab went, with the first problem found."""
    trips = trips_by_key(spark, data_dir).select(F.col("key").alias("trip_key"), geo.trip_km().alias("distance_km"), F.lit(True).alias("_trip"))
    seconds = whole_seconds(free_times.instant(F.col("pickup_datetime")), free_times.instant(F.col("dropoff_datetime")))
    sheets = table(spark, data_dir, "trip_sheets").select("sheet_id", "trip_key", seconds.alias("seconds"))
    speed = F.when(F.col("seconds") > 0, F.col("distance_km") * 3600 / F.col("seconds"))
    problem = (
        F.when(F.col("_trip").isNull(), "no_trip")
        .when(F.col("seconds").isNull(), "no_time")
        .when(F.col("seconds") <= 0, "not_after")
        .when(F.col("distance_km").isNull(), "no_distance")
        .when(F.col("speed_kmh") > TOP_SPEED_KMH, "too_fast")
    )
    checked = sheets.join(trips, "trip_key", "left").withColumn("speed_kmh", speed)
    return checked.select("sheet_id", "seconds", "distance_km", "speed_kmh", problem.alias("problem"))


def next_fare_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sheet of a finished trip, when the next passenger was picked up in the grid
    cell of its drop-off point, and how long that took."""

    def cells(trips: DataFrame, end: str, *columns: Column) -> DataFrame:
        x, y = F.col(f"{end}_longitude"), F.col(f"{end}_latitude")
        return trips.where(geo.area_predicate(x, y)).select(geo.cell(x).alias("cell_x"), geo.cell(y).alias("cell_y"), *columns)

    ends = cells(trips_by_key(spark, data_dir), "dropoff", F.col("key").alias("trip_key"))
    sheets = table(spark, data_dir, "trip_sheets").select("sheet_id", "trip_key", free_times.instant(F.col("dropoff_datetime")).alias("at"))
    finished = sheets.where("at is not null").join(ends, "trip_key").select("sheet_id", "cell_x", "cell_y", "at")
    pickups = cells(table(spark, data_dir, "taxi_fares"), "pickup", times.instant(F.col("pickup_datetime")).alias("at")).where("at is not null")
    waits = with_next(finished, pickups, ["cell_x", "cell_y"], "at", "next_pickup")
    return waits.select(
        "sheet_id", "cell_x", "cell_y", F.col("at").alias("dropoff_at"), "next_pickup",
        whole_seconds(F.col("at"), F.col("next_pickup")).alias("wait_seconds"),
    )


def link_unkeyed_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip behind each sheet, told by pickup point and time alone, for sheets whose typed
    key is missing or wrong.  Sheets without a convincing trip are left out.

    A trip whose pickup time can't be read is dated by its key, which begins with that time.
    Rows with equal keys have one name, so the linking counts them as one trip."""
    where = linking.place(F.col("pickup_longitude"), F.col("pickup_latitude")).alias("place")
    keyed = F.substring("key", 1, 19).try_cast("timestamp_ntz")
    trips = table(spark, data_dir, "taxi_fares").select("key", where, F.coalesce(times.instant(F.col("pickup_datetime")), keyed).alias("at"))
    sheets = table(spark, data_dir, "trip_sheets").select("sheet_id", where, free_times.instant(F.col("pickup_datetime")).alias("at"))
    return linking.link(sheets, trips, "sheet_id", "key")


def daily_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares and tips of each day by kind of payment, written as a table and read back."""
    return write_takings(trips_by_key(spark, data_dir), table(spark, data_dir, "trip_sheets"), session.run_folder(spark, "takings"))


def write_takings(trips: DataFrame, sheets: DataFrame, root: str) -> DataFrame:
    """Replace the table ``takings`` under ``root`` and return it.

    Of a trip's sheets the one with the lowest number counts.  The others go to the table
    ``further_sheets``, and sheets of no trip to ``lost_sheets``, so no fare or tip counts twice."""
    spark = trips.sparkSession
    by_trip = Window.partitionBy("trip_key").orderBy("sheet_id")
    ranked = sheets.withColumn("_rank", F.row_number().over(by_trip))
    keys = trips.select(F.col("key").alias("trip_key"))
    ranked.join(keys, "trip_key", "left_anti").drop("_rank").write.mode("overwrite").parquet(f"{root}/lost_sheets")
    ranked.where("_rank > 1").join(keys, "trip_key", "left_semi").drop("_rank").write.mode("overwrite").parquet(f"{root}/further_sheets")

    word = F.lower(times.trimmed(F.col("payment")))
    first = ranked.where("_rank = 1").select(F.col("trip_key").alias("key"), F.when(word != "", word).otherwise("unknown").alias("payment"), "tip_amount")
    dated = trips.select("key", "fare_amount", F.to_date(times.instant(F.col("pickup_datetime"))).alias("date")).where("date is not null")
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0.0))
    takings = dated.join(first, "key", "left").groupBy("date", F.coalesce("payment", F.lit("no sheet")).alias("payment")).agg(
        F.count(F.lit(1)).alias("trips"), total("fare_amount").alias("fares"), total("tip_amount").alias("tips")
    )
    takings.write.mode("overwrite").parquet(f"{root}/takings")
    return spark.read.schema(takings.schema).parquet(f"{root}/takings")


# Reference SQL (DuckDB, tables as views under their own names).

DAILY_TAKINGS_SQL = f"""
WITH trips AS (SELECT DISTINCT key, fare_amount, CAST({sql_parts.instant('pickup_datetime')} AS DATE) AS date FROM taxi_fares),
sheets AS (SELECT trip_key AS key, arg_min(struct_pack(p := {sql_parts.trimmed('payment')}, t := tip_amount), sheet_id) AS s FROM trip_sheets GROUP BY 1)
SELECT date, CASE WHEN s IS NULL THEN 'no sheet' WHEN coalesce(s.p, '') = '' THEN 'unknown' ELSE lower(s.p) END AS payment,
       count(*) AS trips, coalesce(sum(fare_amount), 0) AS fares, coalesce(sum(s.t), 0) AS tips
FROM trips LEFT JOIN sheets USING (key) WHERE date IS NOT NULL GROUP BY 1, 2
"""
