"""Reading a lake whose files disagree on column types.  Its files are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farestream.plans import pipeline
from farestream.sources.mixed_lake import read_mixed_lake

FILES = {
    "2014/12/31/a.parquet": {"key": ["a1", "a2"], "passenger_count": pa.array([1, 2**60 + 1]), "fare_amount": pa.array([5, 7])},
    "2014/12/31/b.parquet": {"key": ["b1", "b2", "b3"], "passenger_count": pa.array([3.0, None, float("nan")]), "fare_amount": [2.5, None, 1.0]},
    "2015/1/2/c.parquet": {"key": ["c1", "c2"], "passenger_count": pa.array([1.5, 2.0]), "fare_amount": pa.array([1, 2])},
    "2015/1/3/d.parquet": {"key": ["d1"], "passenger_count": pa.array([None], pa.null()), "extra": ["x"]},
}


@pytest.fixture
def root(tmp_path) -> str:
    for path, columns in FILES.items():
        n = len(columns["key"])
        stamps = {"year": [1] * n, "pickup_datetime": pa.array([dt.datetime(2014, 12, 31, 5)] * n, pa.timestamp("ms"))}
        os.makedirs(os.path.dirname(f"{tmp_path}/lake/{path}"), exist_ok=True)
        pq.write_table(pa.table(columns | stamps), f"{tmp_path}/lake/{path}")
    return f"{tmp_path}/lake"


def rows_of(df) -> list[tuple]:
    return sorted(((r.key, r.passenger_count, r.fare_amount, r.year, r.month, r.day) for r in df.collect()), key=str)


def test_every_type_mix_is_read_under_one_schema(spark, root):
    rows, refused = read_mixed_lake(spark, root)
    assert rows_of(rows) == [
        ("a1", 1, 5.0, 2014, 12, 31), ("a2", 2**60 + 1, 7.0, 2014, 12, 31),
        ("b1", 3, 2.5, 2014, 12, 31), ("b2", None, None, 2014, 12, 31), ("b3", None, 1.0, 2014, 12, 31),
        ("c2", 2, 2.0, 2015, 1, 2), ("d1", None, None, 2015, 1, 3),
    ]
    assert dict(rows.dtypes)["passenger_count"] == "bigint"
    assert rows_of(refused) == [("c1", 1.5, 1.0, 2015, 1, 2)]


def test_only_the_days_asked_for_are_read(spark, root):
    rows, refused = read_mixed_lake(spark, root, start="2015-01-01", end="2015-01-02")
    assert [r[0] for r in rows_of(rows)] == ["c2"] and refused.count() == 1
    assert all("/2015/1/2/" in f for f in rows.inputFiles())
    assert read_mixed_lake(spark, root, start="2015-01-03")[0].count() == 1
    assert read_mixed_lake(spark, root, end="2000-01-01")[0].count() == 0


def test_migrated_lake_has_one_schema(spark, root, tmp_path):
    new = pipeline.migrate(spark, root, f"{tmp_path}/new", f"{tmp_path}/rejects")
    assert rows_of(new) == rows_of(read_mixed_lake(spark, root)[0])
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 1


def test_empty_lake_gives_no_rows(spark, tmp_path):
    rows, refused = read_mixed_lake(spark, str(tmp_path))
    assert rows.count() == refused.count() == 0 and "passenger_count" in rows.columns
