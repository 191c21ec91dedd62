"""Property checks of pickup-time parsing on generated texts, and results
that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farestream.functions import times
from farestream.plans import trips

moments = st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)).map(
    lambda d: d.replace(microsecond=0)
)
offsets = st.integers(min_value=-18 * 60, max_value=18 * 60)
shapes = st.sampled_from(["utc", "z", "offset"])
padding = st.sampled_from(["", " ", "  ", "\t"])


def render(moment: dt.datetime, shape: str, minutes: int) -> str:
    if shape == "utc":
        return moment.strftime("%Y-%m-%d %H:%M:%S UTC")
    if shape == "z":
        return moment.strftime("%Y-%m-%dT%H:%M:%SZ")
    sign = "-" if minutes < 0 else "+"
    return moment.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(moments, shapes, offsets, padding, padding), min_size=1, max_size=40))
def test_generated_texts_parse_to_wall_clock_and_instant(spark, cases):
    texts = [(left + render(m, shape, off) + right,) for m, shape, off, left, right in cases]
    got = spark.createDataFrame(texts, "t string").select(
        times.wall_clock(F.col("t")).alias("w"), times.instant(F.col("t")).alias("i")
    ).collect()
    for (m, shape, off, _, _), row in zip(cases, got):
        shift = dt.timedelta(minutes=off if shape == "offset" else 0)
        assert row.w == m
        assert row.i == m - shift


def test_results_do_not_depend_on_the_session_zone(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = trips.parse_pickup_times(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == trips.parse_pickup_times(spark, sf0001).collect()


texts = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\\;x0-:.')), max_size=12),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(texts, texts, st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))), min_size=1, max_size=30))
def test_csv_round_trip_of_awkward_text(spark, rows):
    import tempfile

    from farestream.schema import TRIP
    from farestream.sources import csv

    # made-up trip rows with text full of delimiters, quotes and padding
    full = [(k if k is not None else "k", f, t, f, f, f, f, f) for k, t, f in rows]
    df = spark.createDataFrame(full, TRIP)
    target = f"{tempfile.mkdtemp(prefix='farestream-test-')}/csv"
    csv.write_csv(df, target)
    back = csv.read_csv(spark, target)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


payload_texts = st.one_of(st.none(), st.text(max_size=20))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(payload_texts, payload_texts, st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))), min_size=1, max_size=30))
def test_payload_round_trip_of_awkward_text(spark, rows):
    from farestream.functions import payload
    from farestream.operators.fill import zero_fill
    from farestream.plans.pipeline import trip_messages
    from farestream.schema import TRIP

    # made-up trip rows whose text holds quotes, escapes and any unicode
    df = spark.createDataFrame([(k, f, t, f, f, f, f, f) for k, t, f in rows], TRIP)
    values = trip_messages(df).select(F.col("value").cast("binary").alias("value"))
    decoded = payload.decode_messages(values, keep=[]).drop("decoded")
    filled = zero_fill(df)
    assert decoded.exceptAll(filled).count() == 0 and filled.exceptAll(decoded).count() == 0


def test_malformed_times_give_null(spark):
    # Made-up texts, several of 25 characters like one with an offset.
    texts = ["March 4, 2014 10:30:15 AM", "pickup time not recorded;", "2014-03-04 00:00:60 UTC", "2014-03-04T10:00:60Z", "x" * 25, "2014-03-04T10:00:00+xx:yy"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {tuple(r) for r in df.select(times.wall_clock(F.col("t")), times.instant(F.col("t"))).collect()} == {(None, None)}
