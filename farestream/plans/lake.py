"""Jobs over the lake written by the earlier consumer (``lake_trips``).

That lake holds zone-less pickup instants and, per row, the file it sits in.
Rows may be misfiled under another day's directory, repeated by crash
re-reads or republished messages, or lack a pickup time.  Dates below are
always the calendar date of ``pickup_datetime`` as stored, unless a job says
it uses the directory date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farestream.functions import geo, payload
from farestream.operators import aggregates
from farestream.plans import sql_parts
from farestream.plans.tables import table
from farestream.schema import COORDINATES, OLD_LAKE
from farestream.sources.lake import directory_date

LAKE_DATA_COLUMNS = [
    "key",
    "fare_amount",
    *COORDINATES,
    "passenger_count",
    "year",
    "month",
    "day",
    "pickup_datetime",
]

# The flagship range: midnight to midnight, both inclusive.
FLAGSHIP_START = "2014-12-01"
FLAGSHIP_END = "2015-01-31"


def lake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "lake_trips")


def _timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("pickup_datetime").isNotNull())


def drop_null_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake rows that have a pickup time, all columns unchanged."""
    return _timed(lake_rows(spark, data_dir))


def daily_range_stats(df: DataFrame, start: str, end: str) -> DataFrame:
    """Daily passenger summary of rows with ``start`` <= pickup <= ``end``,
    both bounds taken at midnight.  The range predicate reaches the Parquet
    scan as a pushed filter."""
    ts = F.col("pickup_datetime")
    lo = F.lit(f"{start} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end} 00:00:00").cast("timestamp_ntz")
    return aggregates.daily_passenger_stats(df.where((ts >= lo) & (ts <= hi)))


def flagship_daily_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and minimum passengers per day, December 2014 through
    midnight of 31 January 2015."""
    return daily_range_stats(lake_rows(spark, data_dir), FLAGSHIP_START, FLAGSHIP_END)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily passenger summary over every lake row."""
    return aggregates.daily_passenger_stats(lake_rows(spark, data_dir))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lake row as one JSON object with all columns, nulls included."""
    df = lake_rows(spark, data_dir)
    return df.select(payload.encode_row(df, OLD_LAKE.fieldNames()).alias("json"))


def lake_misfiled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose directory date differs from their pickup date."""
    dated = _timed(lake_rows(spark, data_dir)).select(
        "source_file", "key", directory_date().alias("filed_date"), F.to_date("pickup_datetime").alias("pickup_date")
    )
    return dated.where(~F.col("filed_date").eqNullSafe(F.col("pickup_date")))


def lake_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, directory date, pickup span and misfiled rows of every file."""
    df = lake_rows(spark, data_dir)
    filed = directory_date()
    ts = F.col("pickup_datetime")
    misfiled = ts.isNotNull() & ~F.to_date(ts).eqNullSafe(filed)
    return df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first(filed, ignorenulls=True).alias("filed_date"),
        F.min(ts).alias("first_pickup"),
        F.max(ts).alias("last_pickup"),
        F.count(F.when(misfiled, F.lit(1))).alias("misfiled"),
    )


def lake_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trip (directory and file ignored) with the number
    of lake rows it stands for; nulls compare equal when grouping."""
    cols = ["key", "fare_amount", *COORDINATES, "passenger_count", "pickup_datetime"]
    return lake_rows(spark, data_dir).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def busiest_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day, their share of all timed rows, and the day's rank."""
    return aggregates.with_share_and_rank(aggregates.daily_counts(lake_rows(spark, data_dir)))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day with a trailing seven-day mean and the day-over-day change."""
    return aggregates.with_trend(aggregates.daily_counts(lake_rows(spark, data_dir)))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean passengers per month, per year and overall."""
    timed = _timed(lake_rows(spark, data_dir))
    ts = F.col("pickup_datetime")
    return (
        timed.rollup(F.year(ts).cast("int").alias("year"), F.month(ts).cast("int").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("passenger_count").alias("average_value"))
    )


def daily_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and fare statistics per day."""
    return aggregates.daily_fare_stats(lake_rows(spark, data_dir))


def fare_per_km_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare per kilometre per day over plausible trips (fare > 0, 0.1..100 km)."""
    km = geo.trip_km()
    trips = _timed(lake_rows(spark, data_dir)).withColumn("_km", km)
    kept = trips.where((F.col("fare_amount") > 0) & F.col("_km").between(0.1, 100.0))
    return kept.groupBy(F.to_date("pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("trips"), (F.sum("fare_amount") / F.sum("_km")).alias("fare_per_km")
    )


def fare_quantiles_daily(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Trips and approximate median and 90th percentile fare per day.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot day
    costs the same as any other; ``accuracy`` bounds the rank error by
    1 / accuracy of the day's rows."""
    kept = _timed(lake_rows(spark, data_dir)).where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return kept.groupBy(F.to_date("pickup_datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("trips"), q.alias("_q")
    ).select("date", "trips", F.col("_q")[0].alias("median_fare"), F.col("_q")[1].alias("p90_fare"))


# A trip is an outlier when its fare per km is this many times above, or
# below, its day's median.
OUTLIER_FACTOR = 3.0


def fare_outliers(spark: SparkSession, data_dir: str, factor: float = OUTLIER_FACTOR, accuracy: int = 10_000) -> DataFrame:
    """Trips whose fare per km is more than ``factor`` times above or below
    the median fare per km of their day, among the trips the daily price
    index counts (fare > 0, 0.1 to 100 km).

    The daily medians come from a mergeable quantile sketch per day; that
    table holds one row per calendar date, so it is sent to the trips however
    many there are."""
    km = geo.trip_km()
    trips = _timed(lake_rows(spark, data_dir)).select(
        "key", "fare_amount", F.to_date("pickup_datetime").alias("date"), km.alias("distance_km")
    )
    kept = trips.where((F.col("fare_amount") > 0) & F.col("distance_km").between(0.1, 100.0))
    priced = kept.withColumn("fare_per_km", F.col("fare_amount") / F.col("distance_km"))
    medians = priced.groupBy("date").agg(F.percentile_approx("fare_per_km", 0.5, accuracy).alias("day_median"))
    joined = priced.join(F.broadcast(medians), "date")
    far = (F.col("fare_per_km") > F.col("day_median") * factor) | (F.col("fare_per_km") * factor < F.col("day_median"))
    return joined.where(far).select("date", "key", "fare_amount", "distance_km", "fare_per_km", "day_median")


def _area_cells(df: DataFrame) -> DataFrame:
    kept = _timed(df).where(geo.area_predicate(F.col("pickup_longitude"), F.col("pickup_latitude")))
    return kept.withColumns(
        {
            "date": F.to_date("pickup_datetime"),
            "cell_x": geo.cell(F.col("pickup_longitude")),
            "cell_y": geo.cell(F.col("pickup_latitude")),
        }
    )


def daily_cell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily passenger summary broken down by pickup cell."""
    cells = _area_cells(lake_rows(spark, data_dir))
    return cells.groupBy("date", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("trips"), *aggregates.passenger_stats())


def approx_distinct_cells_daily(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate number of distinct pickup cells served per day.

    Each task builds a small HyperLogLog sketch per day and only sketches are
    shuffled and merged, so the cost does not grow with trips per day.  At
    ``lg_config_k`` = 14 the relative standard error is about 0.8%; small
    counts are held exactly by the sketch's list mode."""
    cells = _area_cells(lake_rows(spark, data_dir))
    cell_id = F.col("cell_x") * F.lit(100_000) + F.col("cell_y")
    return cells.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(cell_id, lg_config_k)).cast("bigint").alias("cells")
    )


def lake_directory_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day directory: rows, files, rows per file and the directory's share
    of all rows, to spot hot days and small files.

    Rows are counted per directory and file first (partial aggregation on the
    map side), so a busy directory never gathers its rows in one task."""
    per_file = lake_rows(spark, data_dir).groupBy("year", "month", "day", "source_file").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    per_dir = per_file.groupBy("year", "month", "day").agg(
        F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files")
    )
    # One row per directory: a calendar-bounded table, so the global total is cheap.
    total = F.sum("rows").over(Window.partitionBy())
    return per_dir.select(
        directory_date().alias("filed_date"),
        "rows",
        "files",
        (F.col("rows") / F.col("files")).alias("rows_per_file"),
        (F.col("rows") / total).alias("share"),
    )


# Reference SQL (DuckDB, tables as views under their own names).

_LAKE_SELECT = ", ".join(LAKE_DATA_COLUMNS)
_KM = sql_parts.TRIP_KM

DAILY_SUMMARY_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS date, avg(passenger_count) AS average_value,
       max(passenger_count) AS max_value, min(passenger_count) AS min_value
FROM lake_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

FLAGSHIP_DAILY_RANGE_SQL = f"""
SELECT CAST(pickup_datetime AS DATE) AS date, avg(passenger_count) AS average_value,
       max(passenger_count) AS max_value, min(passenger_count) AS min_value
FROM lake_trips
WHERE pickup_datetime >= TIMESTAMP '{FLAGSHIP_START} 00:00:00' AND pickup_datetime <= TIMESTAMP '{FLAGSHIP_END} 00:00:00'
GROUP BY 1
"""

TIMED_LAKE_ROWS_SQL = "SELECT * FROM lake_trips WHERE pickup_datetime IS NOT NULL"

LAKE_ROWS_SQL = f"SELECT {_LAKE_SELECT} FROM lake_trips"

MISFILED_ROWS_SQL = """
SELECT source_file, key, make_date(year, month, day) AS filed_date, CAST(pickup_datetime AS DATE) AS pickup_date
FROM lake_trips
WHERE pickup_datetime IS NOT NULL AND make_date(year, month, day) IS DISTINCT FROM CAST(pickup_datetime AS DATE)
"""

FILE_STATS_SQL = """
SELECT source_file, count(*) AS rows, any_value(make_date(year, month, day)) AS filed_date,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) FILTER (WHERE pickup_datetime IS NOT NULL
                        AND CAST(pickup_datetime AS DATE) IS DISTINCT FROM make_date(year, month, day)) AS misfiled
FROM lake_trips GROUP BY source_file
"""

DISTINCT_TRIPS_SQL = """
SELECT key, fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       passenger_count, pickup_datetime, count(*) AS copies
FROM lake_trips GROUP BY ALL
"""

_DAILY_COUNTS = "SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips FROM lake_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1"

DAY_SHARE_SQL = f"""
SELECT date, trips, trips / sum(trips) OVER () AS share,
       CAST(row_number() OVER (ORDER BY trips DESC, date) AS INTEGER) AS rank
FROM ({_DAILY_COUNTS})
"""

DAILY_TREND_SQL = f"""
SELECT date, trips,
       sum(trips) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d,
       trips - lag(trips) OVER (ORDER BY date) AS change
FROM ({_DAILY_COUNTS})
"""

MONTHLY_ROLLUP_SQL = """
SELECT CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       count(*) AS trips, avg(passenger_count) AS average_value
FROM lake_trips WHERE pickup_datetime IS NOT NULL
GROUP BY ROLLUP (CAST(year(pickup_datetime) AS INTEGER), CAST(month(pickup_datetime) AS INTEGER))
"""

DAILY_FARES_SQL = """
SELECT CAST(pickup_datetime AS DATE) AS date, count(*) AS trips, avg(fare_amount) AS average_fare,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare, sum(fare_amount) AS total_fare
FROM lake_trips WHERE pickup_datetime IS NOT NULL GROUP BY 1
"""

FARE_PER_KM_SQL = f"""
SELECT date, count(*) AS trips, sum(fare_amount) / sum(km) AS fare_per_km FROM (
  SELECT CAST(pickup_datetime AS DATE) AS date, fare_amount, {_KM} AS km FROM lake_trips
  WHERE pickup_datetime IS NOT NULL AND fare_amount > 0)
WHERE km BETWEEN 0.1 AND 100 GROUP BY date
"""

_LAKE_CELLS = f"""
SELECT CAST(pickup_datetime AS DATE) AS date,
       CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_x, CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_y,
       passenger_count
FROM lake_trips
WHERE pickup_datetime IS NOT NULL AND {sql_parts.in_area('pickup_longitude', 'pickup_latitude')}
"""

DAILY_CELL_STATS_SQL = f"""
SELECT date, cell_x, cell_y, count(*) AS trips, avg(passenger_count) AS average_value,
       max(passenger_count) AS max_value, min(passenger_count) AS min_value
FROM ({_LAKE_CELLS}) GROUP BY ALL
"""

DISTINCT_CELLS_DAILY_SQL = f"""
SELECT date, count(DISTINCT (cell_x, cell_y)) AS cells FROM ({_LAKE_CELLS}) GROUP BY date
"""

REFILED_LAKE_SQL = """
SELECT key, fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count,
       CAST(year(pickup_datetime) AS INTEGER) AS year, CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(day(pickup_datetime) AS INTEGER) AS day, pickup_datetime
FROM lake_trips WHERE pickup_datetime IS NOT NULL
"""

LAKE_DECEMBER_2014_SQL = f"""
SELECT {_LAKE_SELECT} FROM lake_trips
WHERE make_date(year, month, day) BETWEEN DATE '2014-12-01' AND DATE '2014-12-31'
"""

DIRECTORY_LOAD_SQL = """
SELECT make_date(year, month, day) AS filed_date, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(*) / count(DISTINCT source_file) AS rows_per_file, count(*) / sum(count(*)) OVER () AS share
FROM lake_trips GROUP BY year, month, day
"""

FARE_OUTLIERS_SQL = f"""
WITH priced AS (
  SELECT CAST(pickup_datetime AS DATE) AS date, key, fare_amount, {_KM} AS distance_km FROM lake_trips
  WHERE pickup_datetime IS NOT NULL AND fare_amount > 0),
kept AS (SELECT *, fare_amount / distance_km AS fare_per_km FROM priced WHERE distance_km BETWEEN 0.1 AND 100),
medians AS (SELECT date, quantile_disc(fare_per_km, 0.5) AS day_median FROM kept GROUP BY date)
SELECT date, key, fare_amount, distance_km, fare_per_km, day_median
FROM kept JOIN medians USING (date)
WHERE fare_per_km > day_median * {OUTLIER_FACTOR} OR fare_per_km * {OUTLIER_FACTOR} < day_median
"""
