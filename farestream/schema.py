"""Schemas of the trip record in its three forms, and of the job outputs.

Schemas are always declared, never inferred: trip keys look like timestamps
with more than six fraction digits, and inference would turn two distinct keys
into one microsecond timestamp.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

COORDINATES = ["pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude"]

# Numeric columns of a raw trip row, all doubles as read from CSV files.
TRIP_NUMERIC = ["fare_amount", *COORDINATES, "passenger_count"]

# A raw trip row as the producer reads it (CSV files or the taxi_fares table).
TRIP = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.DoubleType()),
    ]
)

# The JSON payload of one topic message.  Text fields keep numbers as their
# text; numeric fields are doubles, so that 1 and 1.0 decode alike.
PAYLOAD = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.DoubleType()),
    ]
)

# A topic record as a Kafka source returns it; the file topic stores the same.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Data columns of the lake, in stored order: the pickup instant comes last.
LAKE_DATA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("pickup_datetime", T.TimestampType()),
    ]
)

PARTITION_COLUMNS = ["year", "month", "day"]
PARTITIONS = T.StructType([T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS])

# Column order of ingested rows: data columns, the day parts, then the instant.
INGESTED_COLUMNS = [
    "key",
    "fare_amount",
    *COORDINATES,
    "passenger_count",
    *PARTITION_COLUMNS,
    "pickup_datetime",
]


def lake_schema(timestamp: T.DataType = T.TimestampType()) -> T.StructType:
    """Lake row schema with the partition columns; ``timestamp`` is the type of
    ``pickup_datetime`` (``TimestampType`` for our lake, ``TimestampNTZType``
    for lakes written by zone-less writers)."""
    fields = [f for f in LAKE_DATA.fields if f.name != "pickup_datetime"]
    fields += list(PARTITIONS.fields)
    fields.append(T.StructField("pickup_datetime", timestamp))
    return T.StructType(fields)


# The lake as written by the earlier row-at-a-time consumer: zone-less times and
# the file each row sits in.
OLD_LAKE = T.StructType(
    [*lake_schema(T.TimestampNTZType()).fields, T.StructField("source_file", T.StringType())]
)


@dataclass(frozen=True)
class Record:
    """What the messages of a topic hold, and how the ingest job reads them.

    ``time`` is the text column whose instant files a row under its day.  Columns in
    ``whole_numbers`` may hold no fraction.  With ``free_form_times`` times are read as
    typed by hand, otherwise in the two strict formats."""

    payload: T.StructType
    time: str = "pickup_datetime"
    whole_numbers: tuple[str, ...] = ()
    free_form_times: bool = False

    def lake_schema(self) -> T.StructType:
        """Lake rows: the other columns, the day parts, then the instant."""
        whole = lambda f: T.StructField(f.name, T.LongType()) if f.name in self.whole_numbers else f
        others = [whole(f) for f in self.payload.fields if f.name != self.time]
        return T.StructType([*others, *PARTITIONS.fields, T.StructField(self.time, T.TimestampType())])


TRIP_RECORD = Record(PAYLOAD, whole_numbers=("passenger_count",))

# A sheet that a driver typed in after the trip.
TRIP_SHEET = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("trip_key", T.StringType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("payment", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

SHEET_RECORD = Record(TRIP_SHEET, free_form_times=True)

SUMMARY = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("average_value", T.DoubleType()),
        T.StructField("max_value", T.LongType()),
        T.StructField("min_value", T.LongType()),
    ]
)

OFFSET_COMMITS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

INGEST_SETTINGS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("longitude_min", T.DoubleType()),
        T.StructField("longitude_max", T.DoubleType()),
        T.StructField("latitude_min", T.DoubleType()),
        T.StructField("latitude_max", T.DoubleType()),
    ]
)
