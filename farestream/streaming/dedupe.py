"""Ingest that keeps only the first message of each trip key.

Republished copies of a trip carry the same key.  The first copy is the one
with the smallest create timestamp (ties: smaller partition, then offset).

The stream is aggregated by key with Spark's stateful aggregation: the state
store keeps, per key, the earliest copy seen so far, and it lives in the
checkpoint, so a restart remembers every key already seen.  Aggregation is
partial before the shuffle, so the copies of a busy key collapse on the map
side.  Copies arriving in a later micro-batch are merged into the same state,
so the earliest copy wins even when it arrives last.

Each micro-batch writes the keys whose earliest copy arrived in that batch:
new keys, and the rare keys whose earlier copy came late.  Output folders are
named by batch id and overwritten on a retry, so writes are exactly-once; a
read keeps, per key, the row of the latest batch that wrote it.

Rows with a null key are never merged: each is its own group.

The state holds one entry per distinct key ever seen, so the job uses
Spark's RocksDB state store, which keeps state on local disk rather than in
executor memory.  A restart keeps using the store its checkpoint recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farestream import session
from farestream.operators import messages
from farestream.operators.filters import DEPLOYED, IngestFilter
from farestream.schema import lake_schema
from farestream.sources import topic
from farestream.sources.topic import Topic

DEDUPED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *lake_schema().fields,
    ]
)
_OUT_COLUMNS = DEDUPED.fieldNames()

ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Grouping columns: the key, plus the position for rows without a key so that
# each of those forms its own group.
_GROUP = ["key", "_no_key_partition", "_no_key_offset"]
_STORED = T.StructType(
    [
        *DEDUPED.fields,
        T.StructField("_no_key_partition", T.IntegerType()),
        T.StructField("_no_key_offset", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


def earliest_copies(stream: DataFrame, settings: IngestFilter = DEPLOYED) -> DataFrame:
    """Per key, the earliest accepted copy so far (``first``) and the arrival
    times of that copy and of the key's latest copy."""
    classified = messages.classify(stream, keep=["partition", "offset", "timestamp"])
    kept = messages.keep_rows(classified, F.col("reason").isNull() & messages.passes(settings))
    rows = messages.to_lake_rows(kept, extra=["partition", "offset", "timestamp"])
    no_key = F.col("key").isNull()
    rows = rows.withColumns(
        {
            "_no_key_partition": F.when(no_key, F.col("partition")),
            "_no_key_offset": F.when(no_key, F.col("offset")),
            # The micro-batch's processing time: constant within a batch,
            # rising across batches, and replayed unchanged on a retry.
            "_arrival": F.current_timestamp(),
        }
    )
    copy = F.struct(*_OUT_COLUMNS, "_arrival")
    order = F.struct("timestamp", "partition", "offset")
    return rows.groupBy(*_GROUP).agg(
        F.min_by(copy, order).alias("first"), F.max("_arrival").alias("_latest_arrival")
    )


def _write_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where(F.col("first._arrival") == F.col("_latest_arrival"))
        out = fresh.select(*[F.col(f"first.{c}").alias(c) for c in _OUT_COLUMNS], "_no_key_partition", "_no_key_offset")
        out.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def start(
    spark: SparkSession,
    source: Topic,
    target: str,
    checkpoint: str,
    settings: IngestFilter = DEPLOYED,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``target`` holding the first copy of each trip, with its partition
    and offset."""
    session.configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    firsts = earliest_copies(topic.read_stream(spark, source), settings)
    writer = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(target))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_first_copies(spark: SparkSession, target: str) -> DataFrame:
    """The first copy of every key written to ``target``: for each key the
    row of the latest batch that wrote it."""
    stored = spark.read.schema(_STORED).parquet(target)
    latest = F.max_by(F.struct(*_OUT_COLUMNS), "batch").alias("row")
    return stored.groupBy(*_GROUP).agg(latest).select(*[F.col(f"row.{c}").alias(c) for c in _OUT_COLUMNS])


def run(spark: SparkSession, source: Topic, target: str, checkpoint: str, **options) -> DataFrame:
    query = start(spark, source, target, checkpoint, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_first_copies(spark, target)
