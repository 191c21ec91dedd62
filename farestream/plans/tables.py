"""Loading the trip tables, always through declared schemas.

A data folder holds one Parquet file per table: ``taxi_fares`` (raw trip
rows), ``fare_messages`` (the trip topic), ``lake_trips`` (the lake written by
the earlier consumer), ``offset_commits``, ``ingest_settings`` and ``trip_sheets``
(typed in by drivers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farestream import session
from farestream.schema import INGEST_SETTINGS, OFFSET_COMMITS, OLD_LAKE, TOPIC_RECORD, TRIP, TRIP_SHEET
from farestream.sources.topic import FileTopic

SCHEMAS = {
    "taxi_fares": TRIP,
    "fare_messages": TOPIC_RECORD,
    "lake_trips": OLD_LAKE,
    "offset_commits": OFFSET_COMMITS,
    "ingest_settings": INGEST_SETTINGS,
    "trip_sheets": TRIP_SHEET,
}


def path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``data_dir``; also pins the session settings."""
    session.configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(path(data_dir, name))


def message_topic(data_dir: str) -> FileTopic:
    """The ``fare_messages`` table of ``data_dir``, one file or a folder of files, as a file topic."""
    return FileTopic(path=path(data_dir, "fare_messages"))
