"""Trip topics: where messages are published and read from.

Two transports share one record shape (key, value, topic, partition, offset,
timestamp, timestampType), the shape a Kafka source returns:

- :class:`KafkaTopic` uses Spark's Kafka connector.  It needs the connector
  jar on the classpath.
- :class:`FileTopic` is a folder of Parquet files holding topic records, for
  archived topics and for running without a broker.  New files are new
  messages; a streaming read remembers in its checkpoint which files it has
  read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farestream.schema import TOPIC_RECORD

TRIP_TOPIC = "trip_fare_events"

# Kafka's number for the earliest offset a partition still holds.
EARLIEST = -2

# Distance between the first offsets of two tasks that publish to a file topic.
OFFSETS_PER_TASK = 2**33


@dataclass(frozen=True)
class FileTopic:
    """A folder of Parquet files with topic records, or a single such file.

    ``partitions`` is the number of topic partitions new messages spread over.
    """

    path: str
    topic: str = TRIP_TOPIC
    partitions: int = 6


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic reached through ``bootstrap_servers``."""

    bootstrap_servers: str
    topic: str = TRIP_TOPIC


Topic = FileTopic | KafkaTopic


def read_stream(
    spark: SparkSession,
    source: Topic,
    *,
    starting_offsets: dict[int, int] | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as an unbounded stream, from the earliest offset on the first
    run and from the checkpoint afterwards.

    ``starting_offsets`` (partition -> first offset to read, or ``EARLIEST``)
    must list every partition of a Kafka topic, which then applies them to a
    first run only.  A file topic leaves out earlier messages on every run:
    offsets only rise, so what arrives later is never left out.  Trigger
    limits bound how much one micro-batch reads.

    Messages that expired before they were read fail a Kafka stream."""
    if isinstance(source, KafkaTopic):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", _kafka_offsets(source.topic, starting_offsets))
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select(*TOPIC_RECORD.fieldNames())
    reader = spark.readStream.schema(TOPIC_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(source.path)
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
        # Spark streams from folders only: read the one file of its folder.
        stream = reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    else:
        stream = reader.parquet(source.path)
    if starting_offsets:
        stream = stream.where(from_offsets(starting_offsets))
    return stream


def read_batch(spark: SparkSession, source: Topic) -> DataFrame:
    """Everything currently in the topic as a batch DataFrame."""
    if isinstance(source, KafkaTopic):
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
            .select(*TOPIC_RECORD.fieldNames())
        )
    return spark.read.schema(TOPIC_RECORD).parquet(source.path)


def _kafka_offsets(topic: str, offsets: dict[int, int] | None) -> str:
    if not offsets:
        return "earliest"
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def from_offsets(offsets: dict[int, int]):
    """Rows at or after the given first offset of their partition; partitions
    not listed are read from the start."""
    cond = F.lit(True)
    for partition, first in offsets.items():
        cond = F.when(F.col("partition") == partition, F.col("offset") >= first).otherwise(cond)
    return cond


def publish(values: DataFrame, sink: Topic) -> None:
    """Append one keyless message per row of ``values`` (a ``value`` column of
    text or bytes) to ``sink``.

    For a file topic each write task appends one file; a task's messages go
    to one partition (tasks spread over the topic's partitions) and get
    increasing offsets above everything already in the topic."""
    value = F.col("value").cast("binary")
    if isinstance(sink, KafkaTopic):
        (
            values.select(value.alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("topic", sink.topic)
            .save()
        )
        return
    spark = values.sparkSession
    base = _next_offset(spark, sink)
    records = values.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(sink.topic).alias("topic"),
        F.pmod(F.spark_partition_id(), F.lit(sink.partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.write.mode("append").parquet(sink.path)


def _next_offset(spark: SparkSession, sink: FileTopic) -> int:
    """One above the largest offset in the file topic (0 when empty).  Only
    the offset column is read."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink.path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    top = read_batch(spark, sink).agg(F.max("offset")).first()[0]
    return 0 if top is None else int(top) + 1
