"""Operators on place and time against comparing all pairs.  Points and times are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from farestream.functions import free_times
from farestream.operators import linking, nearby
from farestream.plans import sheets
from farestream.plans.tables import table

START = dt.datetime(2014, 3, 4)


def km(a: tuple, b: tuple) -> float:
    (x1, y1), (x2, y2) = (tuple(map(math.radians, p[:2])) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(h))


def test_nearby_counts_across_all_borders(spark):
    draw = random.Random(4)
    stand = (-73.977314, 40.752263)
    points = [stand] * 300 + [(draw.uniform(-73.99, -73.96), draw.uniform(40.74, 40.76)) for _ in range(500)] + [(draw.uniform(-74.3, -74.29), draw.uniform(40.99, 41.0)) for _ in range(200)]
    events = [(x, y, draw.choice([0, 21_600, 43_200]) + draw.randint(-700, 700)) for x, y in points]
    found = nearby.count_nearby(spark.createDataFrame(events, "longitude double, latitude double, second long"), 0.2, 600)
    expected = {e: sum(abs(e[2] - o[2]) <= 600 and km(e, o) <= 0.2 for o in events) for e in set(events)}
    assert {(r.longitude, r.latitude, r.second): r.near for r in found.collect()} == expected


def test_a_record_is_linked_to_the_only_event_that_agrees(spark):
    draw = random.Random(9)
    places = ["1 1", "2 2", "3 3", None]
    moment = lambda: START + dt.timedelta(days=draw.randint(0, 3), hours=draw.randint(0, 3), minutes=draw.randint(0, 2), seconds=draw.randint(0, 59))
    events = [(f"e{i}", draw.choice(places), draw.choice([moment(), moment(), None])) for i in range(60)]
    cut = lambda t: t and t.replace(**draw.choice([{}, {"second": 0}, {"second": 0, "minute": 0}, {"second": 0, "minute": 0, "hour": 0}]))
    records = [(i, p, cut(draw.choice([t, t, None]))) for i, (_, p, t) in enumerate(events * 5)]

    def agree(record: tuple, event: tuple) -> bool:
        _, where, at = record
        if at is None:
            return where is not None and where == event[1]
        if event[2] is None or (where is None and at.second == 0) or (where is not None and where != event[1]):
            return False
        span = 1 if at.second else 60 if at.minute else 3600 if at.hour else 86_400
        return 0 <= (event[2] - at).total_seconds() < span

    expected = {}
    for r in records:
        near = [e[0] for e in events if agree(r, e)]
        if len(near) == 1:
            expected[r[0]] = near[0]
    made = lambda rows, key: spark.createDataFrame(rows, f"{key}, place string, at timestamp_ntz")
    found = linking.link(made(records, "sheet_id int"), made(events, "key string"), "sheet_id", "key").collect()
    assert len(found) == len(expected) and {r.sheet_id: r.key for r in found} == expected and len(expected) > 50


def test_events_are_not_multiplied_and_typed_times_are_read_once(spark):
    events = spark.createDataFrame([("a", "1 1", START)], "key string, place string, at timestamp_ntz")
    typed = spark.createDataFrame([(1, "1 1", "2014-03-04")], "sheet_id int, place string, text string")
    records = typed.select("sheet_id", "place", free_times.instant(F.col("text")).alias("at"))
    links = linking.link(records, events, "sheet_id", "key")
    assert [tuple(r) for r in links.collect()] == [(1, "a")]
    plan = links._jdf.queryExecution().optimizedPlan().toString()
    # One reading for each of the three ways to link, and nothing that gives an event several rows.
    assert plan.count("regexp_replace") <= 3
    assert not [line for line in plan.splitlines() if "Generate" in line and "key#" in line]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sheets_find_their_trips_without_their_keys(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = {r.sheet_id: r.key for r in sheets.link_unkeyed_sheets(spark, data_dir).collect()}
    trips = {r.key: r for r in table(spark, data_dir, "taxi_fares").collect()}
    typed = table(spark, data_dir, "trip_sheets").withColumn("timed", free_times.instant(F.col("pickup_datetime")).isNotNull()).collect()
    keyed = [r for r in typed if r.trip_key in trips]
    right = [found[r.sheet_id] == r.trip_key for r in keyed if r.sheet_id in found]
    assert sum(right) >= 0.95 * len(right)
    told = [r for r in keyed if r.timed and r.pickup_longitude is not None and trips[r.trip_key].pickup_longitude is not None]
    assert sum(found.get(r.sheet_id) == r.trip_key for r in told) >= 0.95 * len(told)
