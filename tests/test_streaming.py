"""Streaming invariants: the stream writes what the batch classification accepts, a
restart adds nothing, every row sits in its own day's directory, and
accepted + filtered out + rejected add up to the topic."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from farestream.operators import messages
from farestream.operators.filters import DEPLOYED
from farestream.plans.tables import message_topic, table
from farestream.schema import INGESTED_COLUMNS, TOPIC_RECORD
from farestream.sources.topic import FileTopic
from farestream.streaming import dedupe, ingest, stats


def test_ingest_equals_batch_and_restart_adds_nothing(spark, sf0001):
    paths = ingest.IngestPaths.under(tempfile.mkdtemp(prefix="farestream-test-"))
    source = message_topic(sf0001)
    ingest.run(spark, source, paths, DEPLOYED)
    lake_rows = ingest.read_ingested(spark, paths).select(*INGESTED_COLUMNS)
    batch = messages.accepted(table(spark, sf0001, "fare_messages"), DEPLOYED)
    assert lake_rows.exceptAll(batch).count() == 0 and batch.exceptAll(lake_rows).count() == 0
    first = lake_rows.count()
    ingest.run(spark, source, paths, DEPLOYED)
    assert ingest.read_ingested(spark, paths).count() == first

    files = ingest.read_ingested(spark, paths).select(
        "year", "month", "day", F.col("_metadata.file_path").alias("path"), "pickup_datetime"
    )
    own_dir = F.concat(F.lit("/year="), "year", F.lit("/month="), "month", F.lit("/day="), "day", F.lit("/"))
    assert files.where(~F.col("path").contains(own_dir)).count() == 0
    assert files.where(F.to_date("pickup_datetime") != F.make_date("year", "month", "day")).count() == 0
    assert files.groupBy("path").count().where(F.col("count") > 100).count() == 0

    total = table(spark, sf0001, "fare_messages").count()
    rejected = ingest.read_rejects(spark, paths).count()
    classified = messages.classify(table(spark, sf0001, "fare_messages"), keep=[])
    filtered = classified.where(F.col("reason").isNull() & ~messages.passes(DEPLOYED)).count()
    assert first + filtered + rejected == total


def test_dedupe_keeps_first_copy_across_deliveries(spark, sf0001):
    root = tempfile.mkdtemp(prefix="farestream-test-")
    source = FileTopic(path=f"{root}/topic")
    msgs = table(spark, sf0001, "fare_messages")
    # made-up republished copies: the first 20 messages sent again later
    copies = msgs.orderBy("timestamp").limit(20).withColumn("offset", F.col("offset") + 1_000_000).withColumn(
        "timestamp", F.col("timestamp") + F.expr("INTERVAL 1 DAY")
    )
    msgs.write.parquet(source.path, mode="append")
    out = dedupe.run(spark, source, f"{root}/trips", f"{root}/cp")
    first = out.count()
    copies.write.parquet(source.path, mode="append")
    out = dedupe.run(spark, source, f"{root}/trips", f"{root}/cp")
    assert out.count() == first
    keys = out.where(F.col("key").isNotNull()).groupBy("key").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_dedupe_prefers_an_earlier_copy_that_arrives_later(spark, sf0001):
    root = tempfile.mkdtemp(prefix="farestream-test-")
    source = FileTopic(path=f"{root}/topic")
    msgs = table(spark, sf0001, "fare_messages")
    first = dedupe.run(spark, FileTopic(path=f"{sf0001}/fare_messages.parquet"), f"{root}/ref", f"{root}/refcp")
    sample = first.where(F.col("key").isNotNull()).orderBy("partition", "offset").limit(5).select("partition", "offset").collect()
    picked = F.lit(False)
    for r in sample:
        picked = picked | ((F.col("partition") == r.partition) & (F.col("offset") == r.offset))
    msgs.write.parquet(source.path, mode="append")
    dedupe.run(spark, source, f"{root}/trips", f"{root}/cp")
    # made-up earlier copies of five kept trips, delivered after the originals
    earlier = msgs.where(picked).withColumn("offset", F.col("offset") + 2_000_000).withColumn(
        "timestamp", F.col("timestamp") - F.expr("INTERVAL 1 DAY")
    )
    earlier.write.parquet(source.path, mode="append")
    out = dedupe.run(spark, source, f"{root}/trips", f"{root}/cp")
    assert out.count() == first.count()
    moved = out.where(F.col("offset") >= 2_000_000).count()
    assert moved == len(sample)


def test_busy_live_day_is_spread_and_late_days_are_not(spark):
    def message(i, pickup, published, offset):
        # made-up trip payloads: a busy day published live, and a few late rows
        value = json.dumps({"key": f"k{i}", "fare_amount": 5.0, "pickup_datetime": pickup,
                            "pickup_longitude": -73.9, "pickup_latitude": 40.7,
                            "dropoff_longitude": -73.9, "dropoff_latitude": 40.7, "passenger_count": 1})
        return (None, value.encode(), "t", 0, offset, published, 0)

    live = [message(i, "2014-12-31 10:00:00 UTC", dt.datetime(2014, 12, 31, 11), i * 1000) for i in range(2000)]
    late = [message(10_000 + i, "2014-06-01 10:00:00 UTC", dt.datetime(2014, 12, 31, 11), i * 700_000) for i in range(3)]
    df = spark.createDataFrame(live + late, TOPIC_RECORD)
    spread = ingest.lake_stream(df, DEPLOYED, spread_block_offsets=100_000)
    # Tiny shuffles are merged by adaptive execution; look at the placement
    # the repartition itself asks for.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        placed = spread.select("day", "month", F.spark_partition_id().alias("task")).distinct().collect()
    finally:
        spark.conf.set(key, before)
    live_tasks = {r.task for r in placed if r.month == 12}
    late_tasks = {r.task for r in placed if r.month == 6}
    assert len(live_tasks) >= 3 and len(late_tasks) == 1


def test_refresh_from_lake_rewrites_only_touched_days(spark, sf0001):
    from farestream.operators import aggregates
    from farestream.plans import pipeline

    paths = ingest.IngestPaths.under(tempfile.mkdtemp(prefix="farestream-test-"))
    ingest.run(spark, message_topic(sf0001), paths, DEPLOYED)
    rows = ingest.read_ingested(spark, paths)
    summary = f"{tempfile.mkdtemp(prefix='farestream-test-')}/summary"
    pipeline.write_summary_by_date(spark, rows, summary)
    hot = rows.where(F.to_date("pickup_datetime") == F.lit("2014-12-31").cast("date"))
    refreshed = pipeline.refresh_summary_from_lake(spark, summary, paths.lake, hot)
    expected = aggregates.daily_passenger_stats(rows)
    assert refreshed.exceptAll(expected).count() == 0 and expected.exceptAll(refreshed).count() == 0
    pruned = ingest.read_ingested(spark, paths).where(
        F.make_date("year", "month", "day").isin([dt.date(2014, 12, 31)])
    )
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "make_date" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]


def test_running_summary_survives_a_restart(spark, sf0001):
    from farestream.operators import aggregates
    from farestream.streaming import stats

    root = tempfile.mkdtemp(prefix="farestream-test-")
    source = FileTopic(path=f"{root}/topic")
    msgs = table(spark, sf0001, "fare_messages")
    half = msgs.where(F.col("offset") % 2 == 0)
    rest = msgs.where(F.col("offset") % 2 == 1)
    half.write.parquet(source.path, mode="append")
    stats.run_daily_stats(spark, source, f"{root}/summary", f"{root}/cp")
    rest.write.parquet(source.path, mode="append")
    summary = stats.run_daily_stats(spark, source, f"{root}/summary", f"{root}/cp")
    expected = aggregates.daily_passenger_stats(messages.accepted(msgs, DEPLOYED))
    assert summary.exceptAll(expected).count() == 0 and expected.exceptAll(summary).count() == 0


def test_consolidate_keeps_the_summary_outside_the_lake(spark, sf0001):
    import pytest

    from farestream.operators import aggregates
    from farestream.plans import pipeline

    paths = ingest.IngestPaths.under(tempfile.mkdtemp(prefix="farestream-test-"))
    ingest.run(spark, message_topic(sf0001), paths, DEPLOYED)
    with pytest.raises(ValueError):
        pipeline.consolidate(spark, paths.lake, f"{paths.lake}/summary")
    summary = pipeline.consolidate(spark, paths.lake, f"{tempfile.mkdtemp(prefix='farestream-test-')}/summary")
    expected = aggregates.daily_passenger_stats(ingest.read_ingested(spark, paths))
    assert summary.exceptAll(expected).count() == 0 and expected.exceptAll(summary).count() == 0


def test_lake_files_store_the_instant_last_in_milliseconds(spark, sf0001):
    import glob

    import pyarrow as pa
    import pyarrow.parquet as pq

    paths = ingest.IngestPaths.under(tempfile.mkdtemp(prefix="farestream-test-"))
    ingest.run(spark, message_topic(sf0001), paths, DEPLOYED)
    files = glob.glob(f"{paths.lake}/year=*/month=*/day=*/*.parquet")
    schema = pq.read_schema(files[0])
    assert schema.names[-1] == "pickup_datetime"
    assert schema.field("pickup_datetime").type == pa.timestamp("ms", tz="UTC")
    assert "year" not in schema.names


def test_topic_copy_is_exactly_once_across_restarts(spark, sf0001):
    from farestream.plans.streams import SUBSCRIBED_COLUMNS, copy_topic

    root = tempfile.mkdtemp(prefix="farestream-test-")
    source = FileTopic(path=f"{root}/topic")
    msgs = table(spark, sf0001, "fare_messages")
    msgs.where(F.col("partition") < 3).write.parquet(source.path, mode="append")
    first = copy_topic(spark, source, f"{root}/copy", f"{root}/cp").count()
    msgs.where(F.col("partition") >= 3).write.parquet(source.path, mode="append")
    copy_topic(spark, source, f"{root}/copy", f"{root}/cp")
    copied = copy_topic(spark, source, f"{root}/copy", f"{root}/cp")
    expected = msgs.select(*SUBSCRIBED_COLUMNS)
    assert first < copied.count() == msgs.count()
    assert copied.exceptAll(expected).count() == 0 and expected.exceptAll(copied).count() == 0


def test_hourly_counts_survive_a_restart(spark, sf0001):
    from farestream.streaming import stats

    root = tempfile.mkdtemp(prefix="farestream-test-")
    source = FileTopic(path=f"{root}/topic")
    msgs = table(spark, sf0001, "fare_messages")
    msgs.where(F.col("partition") < 2).write.parquet(source.path, mode="append")
    stats.run_hourly_counts(spark, source, f"{root}/hourly", f"{root}/cp")
    msgs.where(F.col("partition") >= 2).write.parquet(source.path, mode="append")
    resumed = stats.run_hourly_counts(spark, source, f"{root}/hourly", f"{root}/cp")
    whole = stats.run_hourly_counts(
        spark, FileTopic(path=f"{sf0001}/fare_messages.parquet"), f"{root}/whole", f"{root}/cp2"
    )
    assert resumed.exceptAll(whole).count() == 0 and whole.exceptAll(resumed).count() == 0


def test_ingest_can_fail_on_the_first_reject(spark, sf0001):
    import pytest
    from pyspark.errors import StreamingQueryException

    root = tempfile.mkdtemp(prefix="farestream-test-")
    source = FileTopic(path=f"{root}/topic")
    msgs = table(spark, sf0001, "fare_messages")
    good = msgs.join(messages.rejected(msgs).select("partition", "offset"), ["partition", "offset"], "left_anti")
    good.write.parquet(source.path, mode="append")
    paths = ingest.IngestPaths.under(f"{root}/ingest")
    ingest.run(spark, source, paths, DEPLOYED, on_error="fail")
    # a made-up broken payload, truncated mid-object
    broken = spark.createDataFrame([(None, b'{"key": "x", "fare_amount": 1', "t", 0, 10**9, None, 0)], msgs.schema)
    broken.write.parquet(source.path, mode="append")
    with pytest.raises(StreamingQueryException):
        ingest.run(spark, source, paths, DEPLOYED, on_error="fail")


def test_topic_of_several_files_is_read_in_full(spark, odd, tmp_path):
    from farestream.plans import streams
    from farestream.plans.tables import table

    one, many = table(spark, odd, "fare_messages"), str(tmp_path)
    one.repartition(4).write.parquet(f"{many}/fare_messages.parquet")
    table(spark, odd, "offset_commits").write.parquet(f"{many}/offset_commits.parquet")
    jobs = ["topic_subscribe", "ingest_stream", "ingest_rejects", "resume_from_commits", "stream_daily_stats", "hourly_pickup_counts", "dedupe_messages_by_key"]
    for job in (getattr(streams, name) for name in jobs):
        a, b = job(spark, odd), job(spark, many)
        assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, job.__name__


def test_bulk_published_hot_day_has_several_writers(spark, sf001):
    from farestream.plans.tables import table

    rows = ingest.lake_stream(table(spark, sf001, "fare_messages"), DEPLOYED, spread_block_offsets=10)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        hot = rows.where("year = 2014 and month = 12 and day = 31").select(F.spark_partition_id().alias("task")).distinct().count()
    finally:
        spark.conf.set(key, before)
    assert hot >= 4


def test_compaction_refuses_a_lake_under_ingest(spark, odd):
    from farestream.plans import pipeline

    paths = ingest.IngestPaths.under(tempfile.mkdtemp(prefix="farestream-test-"))
    ingest.run(spark, message_topic(odd), paths, DEPLOYED)
    with pytest.raises(ValueError, match="streaming job"):
        pipeline.compact(spark, paths.lake)
    assert ingest.read_ingested(spark, paths).count() > 0


def test_closed_hours_are_counted_without_what_comes_after_the_watermark(spark, tmp_path):
    source = FileTopic(path=str(tmp_path / "topic"))
    # Made-up deliveries, one file each.  The first moves the watermark to 14:00, which closes earlier
    # hours in the second; whatever is older is late from the third on.
    deliveries = [["01 10:05", "01 10:50", "01 20:00"], ["01 19:30", "01 20:15"], ["01 10:30", "02 23:59"]]
    for n, times in enumerate(deliveries):
        rows = [
            (None, json.dumps({"key": f"{n}-{i}", "fare_amount": 5.0, "pickup_datetime": f"2014-06-{t}:00 UTC",
                               "pickup_longitude": -73.9, "pickup_latitude": 40.7, "dropoff_longitude": -73.9,
                               "dropoff_latitude": 40.7, "passenger_count": 2}).encode(), "t", 0, 10 * n + i, dt.datetime(2014, 6, 3), 0)
            for i, t in enumerate(times)
        ]
        spark.createDataFrame(rows, TOPIC_RECORD).coalesce(1).write.mode("append").parquet(source.path)
    closed = stats.run_hourly_counts_closed(spark, source, str(tmp_path / "out"), str(tmp_path / "state"), max_files_per_trigger=1)
    found = {r.window_start: (r.trips, r.passengers) for r in closed.collect()}
    # 10:30 came too late; the hour of 23:59 is still open.
    assert found == {dt.datetime(2014, 6, 1, 10): (2, 4), dt.datetime(2014, 6, 1, 19): (1, 2), dt.datetime(2014, 6, 1, 20): (2, 4)}
