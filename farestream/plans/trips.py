"""Jobs over raw trip rows (``taxi_fares``): cleaning, filters, validity and
per-place demand reports.

Every job is one declarative plan: projections and filters stay inside
whole-stage code generation, and aggregations on small keys (cells, hours,
counts) use partial aggregation before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farestream import session
from farestream.functions import geo, quality, times
from farestream.operators import fill, nearby
from farestream.operators.filters import DEPLOYED, IngestFilter, filter_trips
from farestream.plans import sql_parts
from farestream.plans.tables import table
from farestream.schema import TRIP

TRIP_COLUMNS = TRIP.fieldNames()

# The deployed date range and pickup box, each used on its own.
DATE_RANGE = IngestFilter(start_date=DEPLOYED.start_date, end_date=DEPLOYED.end_date)
BOX = IngestFilter(
    longitude_min=DEPLOYED.longitude_min,
    longitude_max=DEPLOYED.longitude_max,
    latitude_min=DEPLOYED.latitude_min,
    latitude_max=DEPLOYED.latitude_max,
)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "taxi_fares")


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows with missing numbers replaced by 0 and text left alone."""
    return fill.zero_fill(trips(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose pickup wall clock lies in 2013-06-01 .. 2015-06-01 00:00:00."""
    return filter_trips(trips(spark, data_dir), DATE_RANGE)


def filter_date_range_whole_end_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`filter_date_range`, keeping the whole end day."""
    settings = IngestFilter(start_date=DEPLOYED.start_date, end_date=DEPLOYED.end_date, include_end_day=True)
    return filter_trips(trips(spark, data_dir), settings)


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose pickup point lies in the deployed box, edges included."""
    return filter_trips(trips(spark, data_dir), BOX)


def filter_date_and_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing both the deployed date range and the box."""
    settings = IngestFilter(**{**DEPLOYED.__dict__, "combine": "all"})
    return filter_trips(trips(spark, data_dir), settings)


def filter_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the deployed ingest filter, where the date range, being
    complete, overrides the box."""
    return filter_trips(trips(spark, data_dir), DEPLOYED)


def parse_pickup_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's pickup text with its wall clock, UTC instant and the
    instant's date parts."""
    text = F.col("pickup_datetime")
    parsed = trips(spark, data_dir).select(
        "key", "pickup_datetime", times.wall_clock(text).alias("wall_clock"), times.instant(text).alias("instant")
    )
    return parsed.select("*", *[c.alias(n) for n, c in times.date_parts(F.col("instant")).items()])


def offset_date_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose wall-clock date differs from the date of their UTC instant."""
    text = F.col("pickup_datetime")
    dated = trips(spark, data_dir).select(
        "key",
        "pickup_datetime",
        F.to_date(times.wall_clock(text)).alias("wall_date"),
        F.to_date(times.instant(text)).alias("utc_date"),
    )
    return dated.where(F.col("wall_date") != F.col("utc_date"))


def trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haversine distance of every trip from pickup to drop-off."""
    return trips(spark, data_dir).select("key", geo.trip_km().alias("distance_km"))


def trip_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flag per validity rule for every raw row."""
    flags = quality.rule_flags()
    return trips(spark, data_dir).select("key", *[c.alias(n) for n, c in flags.items()])


def quarantine_invalid(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """Write the rows that fail any rule, with their flags, to ``target`` and
    return the flags of every row."""
    flags = quality.rule_flags()
    flagged = trips(spark, data_dir).select(*TRIP_COLUMNS, *[c.alias(n) for n, c in flags.items()])
    flagged.where(~F.col("valid")).write.mode("errorifexists").parquet(target)
    return flagged.select("key", *flags)


def trip_quality_flags_quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`trip_quality_flags`, also writing failing rows to a quarantine
    table under the shared folder."""
    return quarantine_invalid(spark, data_dir, f"{session.run_folder(spark, 'quarantine')}/trips")


def trip_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each rule, valid rows, all rows and repeated rows.

    Identical rows share their flags, so rows are first grouped on all eight
    columns (one shuffle, collapsed on the map side); flags are then counted
    on the distinct rows, weighted by their copies.  The last aggregate has a
    single group but takes one partial row per task."""
    grouped = trips(spark, data_dir).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flags = quality.rule_flags()
    copies = F.col("copies")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    sums = [total(F.when(c, copies).otherwise(0)).alias(n) for n, c in flags.items()]
    totals = grouped.agg(*sums, total(copies).alias("all"), total(copies - 1).alias("repeated"))
    names = [*flags, "all", "repeated"]
    stacked = ", ".join(f"'{n}', `{n}`" for n in names)
    return totals.select(F.expr(f"stack({len(names)}, {stacked}) as (rule, rows)")).select(
        "rule", F.col("rows").cast("bigint")
    )


def passenger_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw passenger count (null included) and their share."""
    counts = trips(spark, data_dir).groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    # One row per distinct count value: a small table, so a global window is cheap.
    return counts.select(
        "passenger_count", "trips", (F.col("trips") / F.sum("trips").over(Window.partitionBy())).alias("share")
    )


def _area_trips(df: DataFrame) -> DataFrame:
    return df.where(geo.area_predicate(F.col("pickup_longitude"), F.col("pickup_latitude")))


def _pickup_cells(df: DataFrame) -> DataFrame:
    return df.withColumns({"cell_x": geo.cell(F.col("pickup_longitude")), "cell_y": geo.cell(F.col("pickup_latitude"))})


def pickup_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per 0.01-degree pickup cell in the service area."""
    cells = _pickup_cells(_area_trips(trips(spark, data_dir)))
    return cells.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("average_fare")
    )


def od_cell_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per ordered pair of pickup and drop-off cells."""
    df = trips(spark, data_dir)
    both = df.where(
        geo.area_predicate(F.col("pickup_longitude"), F.col("pickup_latitude"))
        & geo.area_predicate(F.col("dropoff_longitude"), F.col("dropoff_latitude"))
    )
    return both.groupBy(
        geo.cell(F.col("pickup_longitude")).alias("from_x"),
        geo.cell(F.col("pickup_latitude")).alias("from_y"),
        geo.cell(F.col("dropoff_longitude")).alias("to_x"),
        geo.cell(F.col("dropoff_latitude")).alias("to_y"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def top_pickup_cells(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup cells, ranked by trips then cell.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its best ``n``
    and only those are merged."""
    counts = pickup_grid_counts(spark, data_dir).select("cell_x", "cell_y", "trips")
    top = counts.orderBy(F.col("trips").desc(), "cell_x", "cell_y").limit(n)
    ranked = Window.orderBy(F.col("trips").desc(), "cell_x", "cell_y")
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "cell_x", "cell_y", "trips")


def approx_hot_cells(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Pickup cells holding at least ``share`` of all area trips.

    The cell space of the service area is bounded (71 x 61 cells), so the
    per-cell counts are exact and cost one small aggregation; the total is
    taken over that bounded table."""
    counts = pickup_grid_counts(spark, data_dir).select("cell_x", "cell_y", "trips")
    total = F.sum("trips").over(Window.partitionBy())
    return counts.withColumn("_total", total).where(F.col("trips") >= F.lit(share) * F.col("_total")).drop("_total")


def nearby_pickups(spark: SparkSession, data_dir: str, km: float = 0.2, minutes: int = 10) -> DataFrame:
    """For each trip picked up in the area, how many other trips start within ``km`` and ``minutes``."""
    at = F.unix_seconds(times.as_session_timestamp(times.instant(F.col("pickup_datetime")))).alias("second")
    pickups = _area_trips(trips(spark, data_dir).dropDuplicates(["key"])).select(
        "key", F.col("pickup_longitude").alias("longitude"), F.col("pickup_latitude").alias("latitude"), at
    )
    pickups = pickups.where("second is not null")
    counted = nearby.count_nearby(pickups, km, 60 * minutes)
    return pickups.join(counted, nearby.SPOT).select("key", (F.col("near") - 1).alias("nearby"))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean passengers per ISO weekday and UTC hour of pickup."""
    instant = times.instant(F.col("pickup_datetime"))
    timed = trips(spark, data_dir).withColumn("_at", instant).where(F.col("_at").isNotNull())
    weekday = ((F.dayofweek("_at") + 5) % 7 + 1).cast("int")
    return timed.groupBy(weekday.alias("weekday"), F.hour("_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("passenger_count").alias("average_passengers")
    )


def fare_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and distance per passenger count among valid trips."""
    flags = quality.rule_flags()
    valid = trips(spark, data_dir).where(flags["valid"])
    return valid.groupBy(F.col("passenger_count").cast("bigint").alias("passenger_count")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg("fare_amount").alias("average_fare"), F.avg(geo.trip_km()).alias("average_km")
    )


def key_timestamp_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key texts that would merge if read as microsecond timestamps.

    A key reads as a timestamp when it is ``yyyy-MM-dd HH:mm:ss`` plus a dot
    and fraction digits; only the first six digits survive the reading."""
    key = F.col("key")
    shaped = key.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]+$")
    micros = F.substring(F.rpad(F.substring_index(key, ".", -1), 6, "0"), 1, 6)
    seconds = F.concat(F.substring(key, 18, 2), F.lit("."), micros).cast("decimal(8,6)")
    fields = [F.substring(key, pos, n).cast("int") for pos, n in [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2)]]
    reading = F.try_make_timestamp_ntz(*fields, seconds)
    read = trips(spark, data_dir).select(key, F.when(shaped, reading).alias("as_timestamp"))
    distinct = read.where(F.col("as_timestamp").isNotNull()).dropDuplicates(["as_timestamp", "key"])
    return (
        distinct.groupBy("as_timestamp")
        .agg(F.count(F.lit(1)).alias("keys"))
        .where(F.col("keys") >= 2)
    )


# Reference SQL (DuckDB, tables as views under their own names).

_TRIP_SELECT = (
    "key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, "
    "dropoff_longitude, dropoff_latitude, passenger_count"
)
_WALL = sql_parts.wall_clock("pickup_datetime")
_INSTANT = sql_parts.instant("pickup_datetime")

ZERO_FILL_SQL = "SELECT key, " + ", ".join(
    f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}" if c != "pickup_datetime" else c
    for c in TRIP_COLUMNS[1:]
) + " FROM taxi_fares"

DATE_RANGE_TRIPS_SQL = (
    f"SELECT {_TRIP_SELECT} FROM taxi_fares "
    f"WHERE {_WALL} >= {sql_parts.DEPLOYED_START} AND {_WALL} <= {sql_parts.DEPLOYED_END}"
)

DATE_RANGE_WHOLE_END_DAY_TRIPS_SQL = (
    f"SELECT {_TRIP_SELECT} FROM taxi_fares "
    f"WHERE {_WALL} >= {sql_parts.DEPLOYED_START} AND {_WALL} < {sql_parts.DEPLOYED_END} + INTERVAL 1 DAY"
)

_IN_BOX = "pickup_longitude BETWEEN -74.0 AND -73.0 AND pickup_latitude BETWEEN 40.5 AND 41.0"

BOX_TRIPS_SQL = f"SELECT {_TRIP_SELECT} FROM taxi_fares WHERE {_IN_BOX}"

DATE_AND_BOX_TRIPS_SQL = f"SELECT * FROM ({DATE_RANGE_TRIPS_SQL}) WHERE {_IN_BOX}"

PICKUP_TIMES_SQL = f"""
SELECT key, pickup_datetime, wall_clock, instant,
       CAST(year(instant) AS INTEGER) AS year, CAST(month(instant) AS INTEGER) AS month,
       CAST(day(instant) AS INTEGER) AS day
FROM (SELECT key, pickup_datetime, {_WALL} AS wall_clock, {_INSTANT} AS instant FROM taxi_fares)
"""

OFFSET_DATE_DISAGREEMENTS_SQL = f"""
SELECT key, pickup_datetime, wall_date, utc_date
FROM (SELECT key, pickup_datetime, CAST({_WALL} AS DATE) AS wall_date, CAST({_INSTANT} AS DATE) AS utc_date
      FROM taxi_fares)
WHERE wall_date <> utc_date
"""

TRIP_DISTANCE_SQL = f"SELECT key, {sql_parts.TRIP_KM} AS distance_km FROM taxi_fares"

_PICKUP_IN_AREA = sql_parts.in_area("pickup_longitude", "pickup_latitude")
_DROPOFF_IN_AREA = sql_parts.in_area("dropoff_longitude", "dropoff_latitude")

_FLAGS = f"""
SELECT *, NOT (bad_time OR bad_fare OR zero_point OR off_area OR bad_count) AS valid FROM (
  SELECT *,
    {_WALL} IS NULL AS bad_time,
    coalesce(fare_amount <= 0 OR fare_amount > 500, true) AS bad_fare,
    coalesce(pickup_longitude = 0 AND pickup_latitude = 0, false)
      OR coalesce(dropoff_longitude = 0 AND dropoff_latitude = 0, false) AS zero_point,
    NOT ({_PICKUP_IN_AREA} AND {_DROPOFF_IN_AREA}) AS off_area,
    coalesce(passenger_count <> floor(passenger_count) OR passenger_count < 1 OR passenger_count > 6, true) AS bad_count
  FROM taxi_fares)
"""

QUALITY_FLAGS_SQL = f"SELECT key, bad_time, bad_fare, zero_point, off_area, bad_count, valid FROM ({_FLAGS})"

VALIDATION_REPORT_SQL = f"""
WITH f AS ({_FLAGS})
SELECT 'bad_time' AS rule, count(*) FILTER (WHERE bad_time) AS rows FROM f
UNION ALL SELECT 'bad_fare', count(*) FILTER (WHERE bad_fare) FROM f
UNION ALL SELECT 'zero_point', count(*) FILTER (WHERE zero_point) FROM f
UNION ALL SELECT 'off_area', count(*) FILTER (WHERE off_area) FROM f
UNION ALL SELECT 'bad_count', count(*) FILTER (WHERE bad_count) FROM f
UNION ALL SELECT 'valid', count(*) FILTER (WHERE valid) FROM f
UNION ALL SELECT 'all', count(*) FROM f
UNION ALL SELECT 'repeated', (SELECT count(*) FROM taxi_fares) - (SELECT count(*) FROM (SELECT DISTINCT * FROM taxi_fares))
"""

PASSENGER_HISTOGRAM_SQL = """
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS share
FROM taxi_fares GROUP BY passenger_count
"""

_CELLS = f"""
SELECT CAST(floor(pickup_longitude * 100) AS BIGINT) AS cell_x,
       CAST(floor(pickup_latitude * 100) AS BIGINT) AS cell_y, fare_amount
FROM taxi_fares WHERE {_PICKUP_IN_AREA}
"""

PICKUP_GRID_SQL = f"SELECT cell_x, cell_y, count(*) AS trips, avg(fare_amount) AS average_fare FROM ({_CELLS}) GROUP BY ALL"

OD_PAIRS_SQL = f"""
SELECT CAST(floor(pickup_longitude * 100) AS BIGINT) AS from_x, CAST(floor(pickup_latitude * 100) AS BIGINT) AS from_y,
       CAST(floor(dropoff_longitude * 100) AS BIGINT) AS to_x, CAST(floor(dropoff_latitude * 100) AS BIGINT) AS to_y,
       count(*) AS trips
FROM taxi_fares WHERE {_PICKUP_IN_AREA} AND {_DROPOFF_IN_AREA}
GROUP BY ALL
"""

TOP_CELLS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, cell_x, cell_y) AS INTEGER) AS rank, cell_x, cell_y, trips
FROM (SELECT cell_x, cell_y, count(*) AS trips FROM ({_CELLS}) GROUP BY ALL)
ORDER BY rank LIMIT 10
"""

HOT_CELLS_SQL = f"""
SELECT cell_x, cell_y, trips FROM (
  SELECT cell_x, cell_y, count(*) AS trips, sum(count(*)) OVER () AS total FROM ({_CELLS}) GROUP BY ALL)
WHERE trips >= 0.01 * total
"""

HOURLY_PROFILE_SQL = f"""
SELECT CAST(isodow(picked) AS INTEGER) AS weekday, CAST(hour(picked) AS INTEGER) AS hour,
       count(*) AS trips, avg(passenger_count) AS average_passengers
FROM (SELECT {_INSTANT} AS picked, passenger_count FROM taxi_fares) WHERE picked IS NOT NULL GROUP BY ALL
"""

FARE_BY_PASSENGERS_SQL = f"""
SELECT CAST(passenger_count AS BIGINT) AS passenger_count, count(*) AS trips,
       avg(fare_amount) AS average_fare, avg({sql_parts.TRIP_KM}) AS average_km
FROM ({_FLAGS}) WHERE valid GROUP BY 1
"""

NEARBY_PICKUPS_SQL = f"""
WITH pickups AS (
  SELECT DISTINCT key, pickup_longitude AS x, pickup_latitude AS y, {_INSTANT} AS at
  FROM taxi_fares WHERE {_PICKUP_IN_AREA} AND {_INSTANT} IS NOT NULL)
SELECT a.key, count(*) FILTER ({sql_parts.haversine("a.y", "a.x", "b.y", "b.x")} <= 0.2) - 1 AS nearby
FROM pickups a JOIN pickups b ON b.at BETWEEN a.at - INTERVAL 10 MINUTE AND a.at + INTERVAL 10 MINUTE
GROUP BY a.key
"""

KEY_COLLISIONS_SQL = """
SELECT as_timestamp, count(*) AS keys FROM (
  SELECT DISTINCT key, try_strptime(substr(key, 1, 19) || '.' || rpad(substr(split_part(key, '.', 2), 1, 6), 6, '0'),
                                    '%Y-%m-%d %H:%M:%S.%f') AS as_timestamp
  FROM taxi_fares
  WHERE regexp_full_match(key, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\\.[0-9]+$'))
WHERE as_timestamp IS NOT NULL
GROUP BY as_timestamp HAVING count(*) >= 2
"""
