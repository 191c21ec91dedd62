"""Pickup-time parsing and the ingest filters on hand-made edge rows.

All rows here are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farestream.functions import times
from farestream.operators.filters import DEPLOYED, IngestFilter, filter_trips, valid_date
from farestream.schema import TRIP

D = dt.datetime

# key, pickup text, longitude, latitude, passengers
EDGE_ROWS = [
    ("e1", "2024-01-05 00:00:00 UTC", -74.0, 40.5, 1.0),
    ("e2", "2024-01-20 00:00:00 UTC", -73.0, 41.0, 2.0),
    ("e3", "2024-01-20 00:00:01 UTC", -73.5, 40.7, 3.0),
    ("e4", "2024-01-04 23:59:59 UTC", -73.5, 40.7, 4.0),
    ("e5", "2024-01-05T12:00:00Z", -74.000001, 40.7, 6.0),
    ("e6", "2024-01-05 13:00:00 UTC", None, None, None),
    ("e7", "2024-01-04T23:30:00-05:00", -73.5, 40.7, 5.0),
    ("e8", None, -73.5, 40.7, 1.0),
    ("e9", "junk", -73.5, 40.7, 1.0),
]

RANGE = dict(start_date="2024-01-05", end_date="2024-01-20")
BOX = dict(longitude_min=-74.0, longitude_max=-73.0, latitude_min=40.5, latitude_max=41.0)


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(k, 1.0, t, lon, lat, lon, lat, n) for k, t, lon, lat, n in EDGE_ROWS]
    return spark.createDataFrame(rows, TRIP)


def kept(df, settings):
    return sorted(r.key for r in filter_trips(df, settings).collect())


@pytest.mark.parametrize(
    "settings, expected",
    [
        (IngestFilter(**RANGE), ["e1", "e2", "e5", "e6"]),
        (IngestFilter(**RANGE, **BOX), ["e1", "e2", "e5", "e6"]),
        (IngestFilter(**RANGE, include_end_day=True), ["e1", "e2", "e3", "e5", "e6"]),
        (IngestFilter(**BOX), ["e1", "e2", "e3", "e4", "e7", "e8", "e9"]),
        (IngestFilter(**RANGE, **BOX, combine="all"), ["e1", "e2"]),
        (IngestFilter(), [r[0] for r in EDGE_ROWS]),
        (IngestFilter(start_date="2024-01-05", **BOX), ["e1", "e2", "e3", "e4", "e7", "e8", "e9"]),
        (IngestFilter(start_date="2024-01-20", end_date="2024-01-05"), []),
        (IngestFilter(longitude_min=-73.0, longitude_max=-74.0, latitude_min=40.5, latitude_max=41.0), []),
    ],
)
def test_filter_modes(edge, settings, expected):
    assert kept(edge, settings) == expected


def test_zero_is_a_real_bound(spark):
    # made-up rows: a point at the origin and one in the city
    df = spark.createDataFrame(
        [("a", 1.0, "2024-01-05 00:00:00 UTC", 0.0, 0.0, 0.0, 0.0, 1.0),
         ("b", 1.0, "2024-01-05 00:00:00 UTC", -73.9, 40.7, 0.0, 0.0, 1.0)],
        TRIP,
    )
    settings = IngestFilter(longitude_min=-74.05, longitude_max=0.0, latitude_min=0.0, latitude_max=41.0)
    assert kept(df, settings) == ["a", "b"]


def test_deployed_filter_is_date_mode():
    assert DEPLOYED.mode == "date"


@pytest.mark.parametrize(
    "text, ok", [("2014-06-01", True), ("2014/06/01", False), (" 2014-06-01", False), ("2014-02-30", False), ("2014-6-1", False), (None, False)]
)
def test_valid_date(text, ok):
    assert valid_date(text) is ok


def test_wall_clock_and_instant(spark):
    # made-up pickup texts covering every accepted shape and several rejects
    texts = [
        ("2014-03-02 10:11:12 UTC", D(2014, 3, 2, 10, 11, 12), D(2014, 3, 2, 10, 11, 12)),
        ("  2014-03-02 10:11:12 UTC\t", D(2014, 3, 2, 10, 11, 12), D(2014, 3, 2, 10, 11, 12)),
        ("2014-03-02T10:11:12Z", D(2014, 3, 2, 10, 11, 12), D(2014, 3, 2, 10, 11, 12)),
        ("2014-03-02T23:30:00-05:00", D(2014, 3, 2, 23, 30), D(2014, 3, 3, 4, 30)),
        ("2014-03-02T01:30:00+05:30", D(2014, 3, 2, 1, 30), D(2014, 3, 1, 20, 0)),
        ("2014-02-30 10:00:00 UTC", None, None),
        ("2014-03-02 24:00:00 UTC", None, None),
        ("2014-03-02T10:11:12", None, None),
        ("2014-03-02 10:11:12", None, None),
        ("1419984000", None, None),
        ("0", None, None),
        ("N/A", None, None),
        ("March 4 2014 9pm", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "t string")
    got = df.select(times.wall_clock(F.col("t")).alias("w"), times.instant(F.col("t")).alias("i")).collect()
    for (text, wall, inst), row in zip(texts, got):
        assert (row.w, row.i) == (wall, inst), text


def test_day_bound_next_day(spark):
    row = spark.range(1).select(times.day_bound("2015-06-01", next_day=True).alias("b")).first()
    assert row.b == D(2015, 6, 2)
