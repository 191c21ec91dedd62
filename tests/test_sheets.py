"""Free-form times, records of another shape, next events, backfill and throughput."""

from __future__ import annotations

import bisect
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from farestream.functions import free_times
from farestream.operators import messages
from farestream.operators.filters import DEPLOYED
from farestream.operators.upcoming import with_next
from farestream.plans import pipeline, sheets, streams
from farestream.plans.tables import table
from farestream.schema import PARTITION_COLUMNS
from farestream.sources import lake

EVENING = datetime(2014, 3, 4, 22, 15)
SPELLINGS = {
    "March 4, 2014 10:15 PM": EVENING,
    "  mar 4 2014 10:15pm ": EVENING,
    "4 Mar 2014 22:15": EVENING,
    "03/04/2014 10:15 PM": EVENING,
    "20140304 22:15": EVENING,
    "2014/03/04 22:15:00": EVENING,
    "2014-03-04T22:15:00.5Z": EVENING + timedelta(milliseconds=500),
    "2014-03-04 17:15:00-05:00": EVENING,
    "2014-03-04 22:15:00 UTC": EVENING,
    "MARCH 4 2014 10pm": datetime(2014, 3, 4, 22),
    "Sept 9, 2014 12:05 am": datetime(2014, 9, 9, 0, 5),
    "12/31/2014 12:00 PM": datetime(2014, 12, 31, 12),
    "31/12/2014": datetime(2014, 12, 31),
    "Mar 4, 2014": datetime(2014, 3, 4),
    "4 Mar 2014": datetime(2014, 3, 4),
    "20140304": datetime(2014, 3, 4),
    **dict.fromkeys(
        [None, "", "0", "1419984000", "25:70", "yesterday 9pm", "2014-02-30", "2014-03-04 13:00 pm", "2014-03-04 22:15:60", "2014-03/04", "a|b|c", "Mar 2014"]
    ),
}


def test_spellings_of_times(spark):
    rows = spark.createDataFrame([(t,) for t in SPELLINGS], "t string")
    found = {r.t: r.i for r in rows.select("t", free_times.instant(F.col("t")).alias("i")).collect()}
    assert found == SPELLINGS


def test_next_event_matches_a_plain_search(spark):
    draw, start = random.Random(3), datetime(2014, 1, 1)
    moment = lambda: start + timedelta(minutes=draw.choice([0, 5, 59, 60, 61, 600, 5000]) + draw.randint(0, 3), seconds=draw.randint(0, 1))
    events = [(draw.choice("ab"), moment()) for _ in range(60)] + [("d", start)]
    asked = [(i, draw.choice("abc"), moment()) for i in range(200)] + [(200, "d", start), (201, "d", start + timedelta(seconds=1))]
    found = with_next(
        spark.createDataFrame(asked, "id int, k string, at timestamp_ntz"), spark.createDataFrame(events, "k string, at timestamp_ntz"), ["k"], "at", "next"
    ).collect()
    times = {k: sorted(t for x, t in events if x == k) for k in "abcd"}
    expected = {}
    for i, k, at in asked:
        place = bisect.bisect_left(times[k], at)
        expected[i] = times[k][place] if place < len(times[k]) else None
    assert len(found) == len(asked) and {r.id: r.next for r in found} == expected


@pytest.fixture(scope="module")
def kept_sheets(spark, sf0001):
    return sheets.sheets_to_lake(spark, sf0001).cache()


def test_sheets_reach_the_lake_with_every_column(spark, sf0001, kept_sheets):
    written = table(spark, sf0001, "trip_sheets")
    wall = free_times.wall_clock(F.col("pickup_datetime"))
    expected = written.where(wall.between(F.lit("2013-06-01").cast("timestamp_ntz"), F.lit("2015-06-01").cast("timestamp_ntz")))
    same = ["sheet_id", "trip_key", "dropoff_datetime", "payment", "note"]
    assert expected.count() == kept_sheets.count() > 0
    assert expected.select(*same).exceptAll(kept_sheets.select(*same)).count() == 0
    assert kept_sheets.where("tip_amount is null or isnan(tip_amount)").count() == 0
    assert kept_sheets.where("make_date(year, month, day) <> date(pickup_datetime)").count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_speed_checks_judge_every_sheet_once(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = sheets.trip_speed_checks(spark, data_dir).cache()
    assert found.count() == table(spark, data_dir, "trip_sheets").count()
    assert {None, "no_trip", "no_time"} <= {r.problem for r in found.collect()}
    assert found.where("problem is null and not (speed_kmh <= 120 and seconds > 0)").count() == 0


def test_waits_start_at_the_drop_off(spark, odd):
    found = sheets.next_fare_wait(spark, odd).cache()
    assert found.count() == found.select("sheet_id").distinct().count() > 0
    assert found.where("next_pickup < dropoff_at or (wait_seconds is null) <> (next_pickup is null)").count() == 0


def test_backfill_replaces_only_its_days(spark, tmp_path):
    schema = "key string, year int, month int, day int"
    root = str(tmp_path / "lake")
    old = [("a", 2014, 1, 1), ("b", 2014, 1, 2), ("b", 2014, 1, 2), ("c", 2014, 1, 3), ("d", 2014, 2, 1)]
    new = [("x", 2014, 1, 2), ("x", 2014, 1, 2), ("y", 2014, 1, 4), ("z", 2014, 2, 1)]
    lake.write_lake(spark.createDataFrame(old, schema), root)
    files = lambda: {r[0] for r in spark.read.parquet(root).where("day = 1").select("_metadata.file_path").collect()}
    before, kind = files(), spark.createDataFrame([], schema).schema
    for _ in range(2):
        pipeline.backfill(spark, root, spark.createDataFrame(new, schema), "2014-01-02", "2014-01-31", schema=kind)
        rows = sorted(tuple(r) for r in lake.read_lake(spark, root, schema=kind).select("key", *PARTITION_COLUMNS).collect())
        assert rows == [("a", 2014, 1, 1), ("d", 2014, 2, 1), ("x", 2014, 1, 2), ("x", 2014, 1, 2), ("y", 2014, 1, 4)]
        assert files() == before


def test_throughput_counts_every_message(spark, sf0001):
    found = streams.ingest_throughput(spark, sf0001).collect()
    topic = table(spark, sf0001, "fare_messages")
    assert sum(r.messages for r in found) == topic.count()
    assert sum(r.accepted for r in found) == messages.accepted(topic, DEPLOYED).count()
    assert all(r.written == r.accepted and r.seconds > 0 for r in found)
