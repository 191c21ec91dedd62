"""Parquet trip files whose times are stored with nanosecond precision.

Spark's timestamps hold microseconds, and a nanosecond Parquet timestamp is
refused by default.  The reader asks Spark to surface such columns as their
raw 64-bit nanosecond counts and lowers them to milliseconds with exact
integer arithmetic, truncating toward the past.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NANOS_PER_MILLI = 1_000_000
_EPOCH = "1970-01-01 00:00:00"


def nanos_to_millis_ntz(nanos: Column) -> Column:
    """A nanosecond count since the epoch as a zone-less timestamp truncated
    toward the past to whole milliseconds."""
    millis = (nanos - F.pmod(nanos, F.lit(NANOS_PER_MILLI))).cast("decimal(20,0)") / F.lit(NANOS_PER_MILLI)
    return F.timestamp_add("MILLISECOND", millis.cast("bigint"), F.lit(_EPOCH).cast("timestamp_ntz"))


def read_nanos(spark: SparkSession, path: str | list[str], schema: T.StructType, time_columns: list[str]) -> DataFrame:
    """Read Parquet files through ``schema``, where ``time_columns`` are stored
    as nanosecond timestamps; they come back as millisecond ``TIMESTAMP_NTZ``."""
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    raw = T.StructType(
        [T.StructField(f.name, T.LongType()) if f.name in time_columns else f for f in schema.fields]
    )
    df = spark.read.schema(raw).parquet(path)
    return df.select(
        *[nanos_to_millis_ntz(F.col(f.name)).alias(f.name) if f.name in time_columns else F.col(f.name) for f in schema.fields]
    )
