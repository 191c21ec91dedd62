"""Busy spells of pickup cells, kept up to date on the trip stream.

A spell is a run of pickups in one grid cell in which each follows the last within ``GAP``.
Spark's session windows keep the spells in the checkpointed state and merge them there: a
late message may extend a spell or join two.  Nothing is dropped for lateness, so the state
holds every spell, one row each, and every trip key seen, since republished copies of a trip
count once.  Each micro-batch rewrites the table of spells, which has one row for each run of
pickups however many trips those had; let a trigger cover minutes of messages, not seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from farestream import session
from farestream.functions import geo
from farestream.operators import messages
from farestream.operators.filters import DEPLOYED, IngestFilter
from farestream.sources import topic
from farestream.sources.topic import Topic
from farestream.streaming.dedupe import ROCKSDB_STATE_STORE

# A window ends before its last instant, so pickups exactly 30 minutes apart need a little more.
GAP = "30 minutes 1 microsecond"
FEWEST_TRIPS = 3

SPELLS = T.StructType(
    [
        T.StructField("cell_x", T.LongType()),
        T.StructField("cell_y", T.LongType()),
        T.StructField("spell_start", T.TimestampType()),
        T.StructField("spell_end", T.TimestampType()),
        T.StructField("trips", T.LongType()),
    ]
)


def busy_spells(records: DataFrame, settings: IngestFilter = DEPLOYED) -> DataFrame:
    """Spells of at least FEWEST_TRIPS accepted trips, from topic records, a stream or a table.
    Trips without a key are never copies of each other."""
    x, y = F.col("pickup_longitude"), F.col("pickup_latitude")
    accepted = messages.accepted(records, settings, extra=["partition", "offset"])
    own = F.coalesce(F.concat(F.lit("k"), "key"), F.concat_ws(":", "partition", "offset"))
    trips = accepted.select(own.alias("trip"), geo.cell(x).alias("cell_x"), geo.cell(y).alias("cell_y"), F.col("pickup_datetime").alias("at"), geo.in_area(x, y).alias("inside"))
    pickups = trips.dropDuplicates(["trip"]).where("inside")
    spells = pickups.groupBy("cell_x", "cell_y", F.session_window("at", GAP)).agg(
        F.min("at").alias("spell_start"), F.max("at").alias("spell_end"), F.count(F.lit(1)).alias("trips")
    )
    return spells.where(F.col("trips") >= FEWEST_TRIPS).select(*SPELLS.fieldNames())


def start(
    spark: SparkSession, source: Topic, target: str, checkpoint: str, settings: IngestFilter = DEPLOYED, *, available_now: bool = True, **limits
) -> StreamingQuery:
    """Keep ``target`` equal to the busy spells of all messages so far.  ``limits`` bound what a
    micro-batch reads (see :func:`farestream.sources.topic.read_stream`)."""
    session.configure(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    writer = (
        busy_spells(topic.read_stream(spark, source, **limits), settings)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _id: batch.write.mode("overwrite").parquet(target))
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def run(spark: SparkSession, source: Topic, target: str, checkpoint: str, **options) -> DataFrame:
    """Take in everything available, then return the spells."""
    query = start(spark, source, target, checkpoint, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(SPELLS).parquet(target)
