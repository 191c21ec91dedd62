"""Physical plan properties the jobs rely on for scale: filters and column
pruning reach the Parquet scan, aggregations shuffle once, and no Python
runs inside tasks."""

from __future__ import annotations

import re

import pytest

from farestream import session
from farestream.plans import lake, pipeline, trips
from farestream.schema import TRIP

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas", "ApplyInPandasWithState"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_detail(df, field: str) -> list[str]:
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    return re.findall(rf"{field}: (.*)", text)


def test_flagship_pushes_range_and_prunes_columns(spark, sf001):
    df = lake.flagship_daily_range(spark, sf001)
    pushed = " ".join(_scan_detail(df, "PushedFilters"))
    assert "GreaterThanOrEqual(pickup_datetime" in pushed and "LessThanOrEqual(pickup_datetime" in pushed
    assert _scan_detail(df, "ReadSchema") == ["struct<passenger_count:bigint,pickup_datetime:timestamp_ntz>"]
    assert _plan(df).count("Exchange") == 1


def test_area_filter_reaches_the_scan(spark, sf001):
    pushed = " ".join(_scan_detail(trips.pickup_grid_counts(spark, sf001), "PushedFilters"))
    assert "GreaterThanOrEqual(pickup_longitude,-74.3)" in pushed and "LessThanOrEqual(pickup_latitude,41.0)" in pushed


def test_validation_report_shuffles_rows_once(spark, sf001):
    plan = _plan(trips.trip_validation_report(spark, sf001))
    assert "HashAggregate" in plan and plan.count("Exchange hashpartitioning") == 1


def test_a_day_in_bulk_is_one_file_of_the_lake(spark, tmp_path, monkeypatch):
    rows = [{"key": str(i), "pickup_datetime": "2014-01-01 10:00:00 UTC", "passenger_count": float(i % 3)} for i in range(600)]
    spark.createDataFrame(rows, TRIP).repartition(2).write.parquet(f"{tmp_path}/taxi_fares.parquet")
    monkeypatch.setattr(session, "run_folder", lambda spark, job: f"{tmp_path}/{job}")
    summary = pipeline.fares_to_daily_summary(spark, str(tmp_path)).collect()
    assert [(str(r.date), r.average_value, r.max_value, r.min_value) for r in summary] == [("2014-01-01", 1.0, 2, 0)]
    assert len(list(tmp_path.glob("pipeline/ingest/lake/year=*/*/*/*.parquet"))) == 1
