"""Reports whose result is approximate, learned or assembled on the driver,
checked against brute force or their stated error bounds."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from pyspark.sql import functions as F

from farestream.functions import geo
from farestream.operators import messages
from farestream.plans import lake, models, pipeline, trips
from farestream.plans.tables import table


def test_fare_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.date: r for r in lake.fare_quantiles_daily(spark, sf001).collect()}
    fares = (
        table(spark, sf001, "lake_trips")
        .where(F.col("pickup_datetime").isNotNull() & F.col("fare_amount").isNotNull())
        .select(F.to_date("pickup_datetime").alias("date"), "fare_amount")
        .collect()
    )
    by_day = {}
    for r in fares:
        by_day.setdefault(r.date, []).append(r.fare_amount)
    assert set(by_day) == set(got)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, col in [(0.5, "median_fare"), (0.9, "p90_fare")]:
            target = math.ceil(q * n)
            v = getattr(got[day], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack
        assert got[day].trips == n


def test_distinct_cells_within_bounds(spark, sf001):
    approx = {r.date: r.cells for r in lake.approx_distinct_cells_daily(spark, sf001).collect()}
    rows = table(spark, sf001, "lake_trips").where(F.col("pickup_datetime").isNotNull())
    rows = rows.where(F.col("pickup_longitude").between(-74.3, -73.6) & F.col("pickup_latitude").between(40.4, 41.0))
    exact = {
        r.date: r.n
        for r in rows.groupBy(F.to_date("pickup_datetime").alias("date"))
        .agg(F.countDistinct(F.floor(F.col("pickup_longitude") * 100), F.floor(F.col("pickup_latitude") * 100)).alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.05 * n


def test_hot_cells_bounds(spark, sf001):
    counts = trips.pickup_grid_counts(spark, sf001).collect()
    total = sum(r.trips for r in counts)
    hot = {(r.cell_x, r.cell_y): r.trips for r in trips.approx_hot_cells(spark, sf001).collect()}
    for r in counts:
        if r.trips >= 0.01 * total:
            assert abs(hot[(r.cell_x, r.cell_y)] - r.trips) <= 0.001 * total
        if r.trips < 0.009 * total:
            assert (r.cell_x, r.cell_y) not in hot


def test_fare_model_beats_the_mean(spark, sf01):
    # At sf0.01 one held-out fare (364.95 for a 2.6 km trip) holds most of the
    # baseline's squared error, so the bound is checked on the larger folder.
    predicted = models.fare_regression(spark, sf01)
    rows = models.valid_trips(spark, sf01)
    held = rows.where(F.substring("key", -1, 1) == "0").select("key", "fare_amount")
    mean = rows.where(F.substring("key", -1, 1) != "0").agg(F.avg("fare_amount")).first()[0]
    scored = held.join(predicted, "key")
    assert scored.count() == held.count()
    err = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_fare") - F.col("fare_amount"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.lit(mean) - F.col("fare_amount"), 2))).alias("baseline"),
    ).first()
    assert err.model <= 0.6 * err.baseline


def test_training_rows_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(models, "TRIPS_PER_TASK", 10)
    rows = models.spread(spark.range(5_000).repartition(3))
    assert rows.rdd.getNumPartitions() == 500 and rows.distinct().count() == 5_000


def test_pickup_clusters_cover_the_area(spark, sf0001):
    clusters = models.pickup_clusters(spark, sf0001, k=5).collect()
    area = trips.pickup_grid_counts(spark, sf0001).agg(F.sum("trips")).first()[0]
    assert len(clusters) == 5 and sum(c.trips for c in clusters) == area


def test_pickup_clusters_beat_random_centres(spark, sf0001):
    rows = table(spark, sf0001, "taxi_fares").where(geo.area_predicate(F.col("pickup_longitude"), F.col("pickup_latitude")))
    points = np.array([(r[0], r[1]) for r in rows.select("pickup_longitude", "pickup_latitude").collect()])
    spread = lambda centres: ((points[:, None] - centres[None]) ** 2).sum(2).min(1).sum()
    found = np.array([(c.centre_longitude, c.centre_latitude) for c in models.pickup_clusters(spark, sf0001, k=5).collect()])
    draw = np.random.default_rng(1)
    assert spread(found) < min(spread(points[draw.choice(len(points), 5, replace=False)]) for _ in range(20))
    # Settled: every centre is the mean of the points nearest to it.
    nearest = ((points[:, None] - found[None]) ** 2).sum(2).argmin(1)
    assert np.allclose([points[nearest == i].mean(0) for i in range(5)], found, atol=1e-3)


def test_forecast_covers_the_next_week(spark, sf001):
    forecast = models.daily_demand_forecast(spark, sf001)
    days = [r.date for r in forecast.select("date").distinct().orderBy("date").collect()]
    last = table(spark, sf001, "lake_trips").agg(F.to_date(F.max("pickup_datetime"))).first()[0]
    assert len(days) == models.FORECAST_DAYS and (days[0] - last).days == 1
    assert forecast.where(F.col("forecast_trips") < 0).count() == 0


def test_forecast_beats_flat_cell_means_on_the_last_weeks(spark, sf01):
    # Most cells have no trip on most days, so a single week would mostly compare chance.
    held_out = 56
    daily = models.cell_days(spark, sf01).cache()
    last = daily.agg(F.max("date")).first()[0]
    known = daily.where(F.col("date") <= F.date_sub(F.lit(last), held_out))
    days = known.agg(F.datediff(F.max("date"), F.min("date")) + 1).first()[0]
    flat = known.groupBy("cell_x", "cell_y").agg((F.sum("trips") / days).alias("flat"))
    scored = models.forecast_trips(known, held_out).join(flat, ["cell_x", "cell_y"]).join(daily, ["date", "cell_x", "cell_y"], "left")
    miss = lambda c: F.sum(F.pow(F.col(c) - F.coalesce("trips", F.lit(0)), 2)).alias(c)
    errors = scored.agg(miss("forecast_trips"), miss("flat")).first()
    assert errors.forecast_trips < errors.flat


def test_forecast_uses_all_weeks_and_withstands_odd_dates(spark):
    # Made up: ten weeks with 200 trips on Mondays and 100 on other days, one festive day, one mistyped year.
    start = date(2024, 1, 1)
    rows = [(start + timedelta(i), 0, c, (100 if i % 7 == 0 else 50)) for i in range(70) for c in (0, 1)]
    rows += [(start + timedelta(30), 0, 0, 5_000), (start + timedelta(30), 0, 1, 5_000), (date(2042, 1, 1), 0, 0, 1), (date(2042, 1, 1), 0, 1, 1)]
    daily = spark.createDataFrame(rows, "date date, cell_x long, cell_y long, trips long")
    found = {(r.date, r.cell_y): r.forecast_trips for r in models.forecast_trips(daily).collect()}
    # Both cells have the same share of all trips.
    assert found.keys() == {(start + timedelta(70 + i), c) for i in range(7) for c in (0, 1)}
    assert all(abs(v - (100 if day.weekday() == 0 else 50)) < 1e-6 for (day, _), v in found.items())
    assert models.forecast_trips(daily.limit(0)).count() == 0


def test_free_form_times_extend_the_strict_reading(spark, sf001):
    parsed = models.parse_free_form_times(spark, sf001)
    strict = trips.parse_pickup_times(spark, sf001).select("key", "pickup_datetime", F.col("instant").alias("strict"))
    both = parsed.join(strict, ["key", "pickup_datetime"]).where(F.col("strict").isNotNull())
    assert both.where(F.col("instant") != F.col("strict")).count() == 0
    assert parsed.where(F.col("pickup_datetime") == "0").where(F.col("instant").isNotNull()).count() == 0


def test_busiest_day_rank_is_dense(spark, sf001):
    ranked = lake.busiest_day_share(spark, sf001)
    n = ranked.count()
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, n + 1))
    assert abs(ranked.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_quarantine_holds_exactly_the_invalid_rows(spark, odd, tmp_path):
    flags = trips.quarantine_invalid(spark, odd, str(tmp_path / "quarantine"))
    stored = spark.read.parquet(str(tmp_path / "quarantine"))
    assert stored.count() == flags.where(~F.col("valid")).count()
    assert stored.where(F.col("valid")).count() == 0


def test_csv_export_lines_match_the_summary(spark, sf001):
    from farestream.operators import aggregates

    lines = {r.date: r for r in pipeline.csv_export(spark, sf001).collect()}
    summary = aggregates.daily_passenger_stats(table(spark, sf001, "lake_trips")).collect()
    assert len(lines) == len(summary)
    for s in summary:
        line = lines[s.date.isoformat()]
        assert float(line.average_value) == pytest.approx(s.average_value)
        assert line.max_value == (None if s.max_value is None else str(s.max_value))
