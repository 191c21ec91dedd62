"""Shared fragments of the reference SQL kept beside the jobs.

Each job whose result SQL can state has a top-level ``*_SQL`` constant in
its module, written for DuckDB over the trip tables registered as views under
their own names.  Tests run both and compare.  These fragments spell out, in
SQL, the time parsing and payload decoding rules the jobs implement with
Spark column expressions.
"""

from __future__ import annotations

from farestream.functions.times import ACCEPTED_TIME
from farestream.operators.filters import DEPLOYED


def trimmed(column: str) -> str:
    return f"trim({column}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def wall_clock(column: str) -> str:
    t = trimmed(column)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{ACCEPTED_TIME}') "
        f"THEN try_strptime(substr({t}, 1, 10) || ' ' || substr({t}, 12, 8), '%Y-%m-%d %H:%M:%S') END)"
    )


def offset_seconds(column: str) -> str:
    t = trimmed(column)
    return (
        f"(CASE WHEN length({t}) = 25 AND regexp_full_match({t}, '{ACCEPTED_TIME}') THEN (CASE WHEN substr({t}, 20, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({t}, 21, 2) AS INTEGER) * 3600 + CAST(substr({t}, 24, 2) AS INTEGER) * 60) ELSE 0 END)"
    )


def instant(column: str) -> str:
    return f"({wall_clock(column)} - to_seconds({offset_seconds(column)}))"


def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"(2 * 6371.0 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


TRIP_KM = haversine("pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude")


def in_area(lon: str, lat: str) -> str:
    return f"coalesce({lon} BETWEEN -74.3 AND -73.6 AND {lat} BETWEEN 40.4 AND 41.0, false)"


DEPLOYED_START = f"TIMESTAMP '{DEPLOYED.start_date} 00:00:00'"
DEPLOYED_END = f"TIMESTAMP '{DEPLOYED.end_date} 00:00:00'"


def _number(field: str) -> str:
    return (
        f"(CASE WHEN json_type(txt, '$.{field}') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST(json_extract(txt, '$.{field}') AS DOUBLE) END)"
    )


def _text(field: str) -> str:
    return (
        f"(CASE WHEN json_type(txt, '$.{field}') = 'VARCHAR' THEN json_extract_string(txt, '$.{field}') "
        f"WHEN json_type(txt, '$.{field}') IN ('NULL') OR json_type(txt, '$.{field}') IS NULL THEN NULL "
        f"ELSE CAST(json_extract(txt, '$.{field}') AS VARCHAR) END)"
    )


# Every message decoded, classified and placed: one row per message with its
# position, create time, trip fields, wall clock, instant and reject reason.
CLASSIFIED_MESSAGES_CTE = f"""
texts AS (
  SELECT "partition", "offset", "timestamp", try(decode("value")) AS txt FROM fare_messages
),
valid AS (
  SELECT "partition", "offset", "timestamp", CASE WHEN coalesce(json_valid(txt), false) THEN txt END AS txt
  FROM texts
),
decoded AS (
  SELECT "partition", "offset", "timestamp", decoded, CASE WHEN decoded THEN txt END AS txt
  FROM (SELECT *, coalesce(json_type(txt) = 'OBJECT', false) AS decoded FROM valid)
),
fields AS (
  SELECT "partition", "offset", "timestamp", decoded,
         CASE WHEN decoded THEN {_text('key')} END AS key,
         CASE WHEN decoded THEN {_number('fare_amount')} END AS fare_amount,
         CASE WHEN decoded THEN {_text('pickup_datetime')} END AS pickup_datetime,
         CASE WHEN decoded THEN {_number('pickup_longitude')} END AS pickup_longitude,
         CASE WHEN decoded THEN {_number('pickup_latitude')} END AS pickup_latitude,
         CASE WHEN decoded THEN {_number('dropoff_longitude')} END AS dropoff_longitude,
         CASE WHEN decoded THEN {_number('dropoff_latitude')} END AS dropoff_latitude,
         CASE WHEN decoded THEN {_number('passenger_count')} END AS passenger_count
  FROM decoded
),
classified AS (
  SELECT *,
         {wall_clock('pickup_datetime')} AS wall_clock,
         {instant('pickup_datetime')} AS instant,
         CASE WHEN NOT decoded THEN 'undecodable'
              WHEN {wall_clock('pickup_datetime')} IS NULL THEN 'bad_time'
              WHEN passenger_count IS NOT NULL AND passenger_count <> floor(passenger_count) THEN 'bad_count'
         END AS reason
  FROM fields
),
accepted AS (
  SELECT "partition", "offset", "timestamp", key, fare_amount, pickup_longitude, pickup_latitude,
         dropoff_longitude, dropoff_latitude, CAST(passenger_count AS BIGINT) AS passenger_count,
         CAST(year(instant) AS INTEGER) AS year, CAST(month(instant) AS INTEGER) AS month,
         CAST(day(instant) AS INTEGER) AS day, instant AS pickup_datetime
  FROM classified
  WHERE reason IS NULL AND wall_clock >= {DEPLOYED_START} AND wall_clock <= {DEPLOYED_END}
)
"""

INGESTED_SELECT = (
    "key, fare_amount, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, "
    "passenger_count, year, month, day, pickup_datetime"
)
