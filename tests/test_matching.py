"""Matching sheets with trips while both arrive.  Trips and sheets are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from farestream.schema import TRIP, TRIP_SHEET
from farestream.streaming import matching


def deliver(spark, paths: matching.MatchPaths, trips: list[tuple], sheets: list[tuple]) -> None:
    rows = [{"key": k, "fare_amount": fare, "pickup_datetime": t} for k, t, fare in trips]
    spark.createDataFrame(rows, TRIP).coalesce(1).write.mode("append").parquet(paths.trips)
    rows = [{"sheet_id": i, "trip_key": k, "dropoff_datetime": t, "tip_amount": float(i)} for i, k, t in sheets]
    spark.createDataFrame(rows, TRIP_SHEET).coalesce(1).write.mode("append").parquet(paths.sheets)


def reported(spark, paths: matching.MatchPaths) -> dict[int, tuple]:
    matching.run(spark, paths)
    rows = matching.read_matches(spark, paths).collect()
    assert len(rows) == len({r.sheet_id for r in rows})
    return {r.sheet_id: (r.matched, r.fare_amount) for r in rows}


def test_sheets_and_trips_meet_in_either_order(spark, tmp_path):
    paths = matching.MatchPaths.under(str(tmp_path))
    trips = [("a", "2014-01-01 10:00:00 UTC", 5.0), ("a", "2014-01-01 10:00:00 UTC", 5.0), ("b", "2014-01-01 10:00:00 UTC", None), ("x", "soon", 1.0)]
    sheets = [
        (1, "a", "2014-01-01 09:59"), (2, "a", "2014-01-01 16:00"), (3, "a", "2014-01-01 16:00:01"), (4, "a", "January 1, 2014 9:58 AM"),
        (5, "b", "1 Jan 2014 10:20"), (6, None, "2014-01-01 10:20"), (7, "late", "2014-01-02 01:00"), (8, "a", None), (9, "a", "noon"), (10, "x", "2014-01-01 10:00"),
    ]
    deliver(spark, paths, trips, sheets)
    first = reported(spark, paths)
    assert first.items() >= {1: (True, 5.0), 2: (True, 5.0), 5: (True, None)}.items()
    assert 7 not in first  # its trip may still come
    deliver(spark, paths, [("late", "2014-01-02 00:59:30 UTC", 9.0)], [(11, "gone", "2014-01-02 02:00")])
    second = reported(spark, paths)
    assert second[7] == (True, 9.0) and 11 not in second
    assert reported(spark, paths) == second  # nothing new, nothing added
    matching.close(spark, paths)
    last = reported(spark, paths)
    assert last == {1: (True, 5.0), 2: (True, 5.0), 5: (True, None), 7: (True, 9.0)} | {i: (False, None) for i in (3, 4, 6, 10, 11)}
    whole = matching.match(spark.read.schema(TRIP).parquet(paths.trips), spark.read.schema(TRIP_SHEET).parquet(paths.sheets))
    assert {r.sheet_id: (r.matched, r.fare_amount) for r in whole.where("sheet_id is not null").collect()} == last
    aside = spark.read.schema(matching.UNREADABLE).parquet(paths.unreadable)
    assert {tuple(r) for r in aside.select("kind", "id", F.col("time")).collect()} == {("trip", "x", "soon"), ("sheet", "8", None), ("sheet", "9", "noon")}


def test_late_sheets_are_reported_and_little_is_kept(spark, tmp_path):
    paths = matching.MatchPaths.under(str(tmp_path))
    day = lambda d: [(f"{d}-{i}", f"2014-01-{d:02} 10:{i:02}:00 UTC", float(i)) for i in range(50)]
    sheets = lambda d: [(d * 100 + i, f"{d}-{i}", f"2014-01-{d:02} 10:{i:02}") for i in range(50)]
    expected = {}
    for d in (1, 2, 3):
        # Each day brings a sheet of the first one, whose trip came and went.
        deliver(spark, paths, day(d), [*sheets(d), (d, "gone", "2014-01-01 09:00")])
        expected |= {d * 100 + i: (True, float(i)) for i in range(50)}
        found = reported(spark, paths)
        assert {i: r for i, r in found.items() if i >= 100} == expected
    assert {i: found.get(i) for i in (2, 3)} == {2: (False, None), 3: (False, None)}
    kept = spark.read.schema(matching.ARRIVALS).parquet(f"{paths.checkpoints}/waiting/batch=2")
    assert kept.where("key is not null").agg(F.min("at")).first()[0].day == 3
