"""Reports on made-up data where one key, one cell and one day hold a third
of all rows: results match brute force and aggregation stays partial before
the shuffle, so the hot group never gathers in one task."""

from __future__ import annotations

import collections
import math
import random
import tempfile

import pytest

from farestream.plans import trips
from farestream.schema import TRIP


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(11)
    rows = []
    # made-up trips: a third are copies of one hot trip at one taxi stand
    hot = ("2014-12-31 10:00:00.0000001", 7.5, "2014-12-31 10:00:00 UTC", -73.977314, 40.752263, -73.95, 40.77, 1.0)
    rows += [hot] * 3000
    for i in range(6000):
        lon = round(rnd.uniform(-74.1, -73.7), 6)
        lat = round(rnd.uniform(40.6, 40.9), 6)
        rows.append(
            (f"2014-{rnd.randint(1, 12):02d}-{rnd.randint(1, 28):02d} 0{rnd.randint(0, 9)}:00:00.{i:07d}",
             round(rnd.uniform(-5, 600), 2), f"2014-06-{rnd.randint(1, 28):02d} 0{rnd.randint(0, 9)}:00:00 UTC",
             lon, lat, lon + 0.01, lat - 0.01, float(rnd.choice([0, 1, 2, 3, 7, 1.5])))
        )
    folder = tempfile.mkdtemp(prefix="farestream-skew-")
    spark.createDataFrame(rows, TRIP).repartition(6).write.parquet(f"{folder}/taxi_fares.parquet")
    return folder, rows


def test_grid_counts_with_a_hot_cell(spark, skewed):
    folder, rows = skewed
    got = {(r.cell_x, r.cell_y): r.trips for r in trips.pickup_grid_counts(spark, folder).collect()}
    expect = collections.Counter(
        (math.floor(r[3] * 100), math.floor(r[4] * 100)) for r in rows if -74.3 <= r[3] <= -73.6 and 40.4 <= r[4] <= 41.0
    )
    assert got == dict(expect)
    plan = trips.pickup_grid_counts(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_validation_report_with_a_hot_copy(spark, skewed):
    folder, rows = skewed
    report = {r.rule: r.rows for r in trips.trip_validation_report(spark, folder).collect()}
    assert report["all"] == len(rows)
    assert report["repeated"] == len(rows) - len(set(rows))
    flags = {r.key: r for r in trips.trip_quality_flags(spark, folder).collect()}
    assert report["valid"] == sum(1 for r in rows if flags[r[0]].valid)


def test_hourly_profile_with_a_hot_hour(spark, skewed):
    folder, rows = skewed
    profile = {(r.weekday, r.hour): r.trips for r in trips.hourly_demand_profile(spark, folder).collect()}
    assert profile[(3, 10)] >= 3000  # 2014-12-31 was a Wednesday
    assert sum(profile.values()) == len(rows)
