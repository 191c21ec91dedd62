"""Lake layouts, CSV and nanosecond Parquet round trips on small made-up
data written to fresh temporary folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farestream.plans.lake import LAKE_DATA_COLUMNS
from farestream.plans.tables import table
from farestream.schema import lake_schema
from farestream.sources import csv, lake
from farestream.sources.parquet import read_nanos

NTZ_LAKE = lake_schema(T.TimestampNTZType())


def _fresh():
    return tempfile.mkdtemp(prefix="farestream-test-")


def test_partitioned_lake_round_trip_and_pruning(spark, sf0001):
    rows = table(spark, sf0001, "lake_trips").select(*LAKE_DATA_COLUMNS)
    root = f"{_fresh()}/lake"
    lake.write_lake(rows, root, rows_per_file=50)
    back = lake.read_lake(spark, root, schema=NTZ_LAKE).select(*LAKE_DATA_COLUMNS)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    ranged = lake.read_lake_range(spark, root, "2014-12-01", "2014-12-31", schema=NTZ_LAKE)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "make_date" in partition_filters and "year" in partition_filters
    expected = rows.where(F.make_date("year", "month", "day").between(dt.date(2014, 12, 1), dt.date(2014, 12, 31)))
    assert ranged.select(*LAKE_DATA_COLUMNS).exceptAll(expected).count() == 0
    assert expected.count() == ranged.count()


def test_empty_lake_reads_as_zero_rows(spark):
    empty = lake.read_lake(spark, _fresh(), schema=NTZ_LAKE)
    assert empty.count() == 0 and empty.columns == NTZ_LAKE.fieldNames()


def test_plain_directory_layout(spark):
    root = _fresh()
    # made-up rows placed by hand in year/month/day folders
    for (y, m, d), keys in {(2013, 6, 1): ["a", "b"], (2014, 12, 31): ["c"]}.items():
        folder = f"{root}/{y}/{m}/{d}"
        t = pa.table({"key": keys, "pickup_datetime": pa.array([dt.datetime(y, m, d, 1)] * len(keys), pa.timestamp("ms"))})
        os.makedirs(folder)
        pq.write_table(t, f"{folder}/data_1.parquet")
    schema = T.StructType(
        [T.StructField("key", T.StringType()), *[T.StructField(c, T.IntegerType()) for c in ("year", "month", "day")],
         T.StructField("pickup_datetime", T.TimestampNTZType())]
    )
    got = sorted((r.key, r.year, r.month, r.day) for r in lake.read_lake(spark, root, schema=schema, layout="directories").collect())
    assert got == [("a", 2013, 6, 1), ("b", 2013, 6, 1), ("c", 2014, 12, 31)]


def test_file_numbers_split_days_into_full_files(spark, sf001):
    root = f"{_fresh()}/lake"
    table(spark, sf001, "lake_trips").select(*LAKE_DATA_COLUMNS).repartition(7).write.partitionBy(
        "year", "month", "day"
    ).option("maxRecordsPerFile", 9).parquet(root)
    rows = lake.read_lake(spark, root, schema=NTZ_LAKE)
    numbered = lake.file_numbers(rows, 25)
    sizes = numbered.groupBy("year", "month", "day", "file_no").count()
    per_day = numbered.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("n"), F.max("file_no").alias("last"))
    assert per_day.where(F.col("last") + 1 != F.ceil(F.col("n") / 25)).count() == 0
    assert sizes.where(F.col("count") > 25).count() == 0
    assert numbered.count() == rows.count()


def test_csv_round_trip_keeps_text_exactly(spark, odd):
    trips = table(spark, odd, "taxi_fares")
    target = f"{_fresh()}/csv"
    csv.write_csv(trips, target)
    back = csv.read_csv(spark, target)
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_nanosecond_times_truncate_toward_the_past(spark):
    folder = _fresh()
    # made-up instants with sub-millisecond digits, one before 1970
    nanos = [1_417_392_000_123_456_789, -1, None, 1_417_392_000_999_999_999]
    t = pa.table({"key": ["a", "b", "c", "d"], "pickup_datetime": pa.array(nanos, pa.int64()).cast(pa.timestamp("ns"))})
    pq.write_table(t, f"{folder}/nanos.parquet")
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("pickup_datetime", T.TimestampNTZType())])
    got = {r.key: r.pickup_datetime for r in read_nanos(spark, folder, schema, ["pickup_datetime"]).collect()}
    epoch = dt.datetime(1970, 1, 1)
    for key, n in zip("abcd", nanos):
        expect = None if n is None else epoch + dt.timedelta(milliseconds=n // 1_000_000)
        assert got[key] == expect, key


def test_consolidate_reads_plain_day_folders_and_empty_lakes(spark):
    from farestream.plans import pipeline

    root = _fresh()
    # made-up rows in the plain year/month/day folders of the earlier writer,
    # one of them filed under another day's folder
    placed = {
        (2013, 6, 1): [("a", 1, dt.datetime(2013, 6, 1, 9)), ("b", 3, dt.datetime(2013, 6, 2, 1))],
        (2013, 6, 2): [("c", None, dt.datetime(2013, 6, 2, 5)), ("d", 2, None)],
    }
    for (y, m, d), rows in placed.items():
        folder = f"{root}/{y}/{m}/{d}"
        os.makedirs(folder)
        t = pa.table(
            {
                "key": [r[0] for r in rows],
                "passenger_count": pa.array([r[1] for r in rows], pa.int64()),
                "pickup_datetime": pa.array([r[2] for r in rows], pa.timestamp("ms")),
            }
        )
        pq.write_table(t, f"{folder}/data_20130601_000000.parquet")
    schema = T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("passenger_count", T.LongType()),
            *[T.StructField(c, T.IntegerType()) for c in ("year", "month", "day")],
            T.StructField("pickup_datetime", T.TimestampNTZType()),
        ]
    )
    summary = pipeline.consolidate(spark, root, f"{_fresh()}/summary", layout="directories", schema=schema)
    got = {r.date.isoformat(): (r.average_value, r.max_value, r.min_value) for r in summary.collect()}
    assert got == {"2013-06-01": (1.0, 1, 1), "2013-06-02": (3.0, 3, 3)}
    empty = pipeline.consolidate(spark, _fresh(), f"{_fresh()}/summary", schema=NTZ_LAKE)
    assert empty.count() == 0


def test_csv_outputs_have_one_header_and_one_file(spark, sf0001):
    import glob

    from farestream.operators import aggregates
    from farestream.schema import SUMMARY

    summary = aggregates.daily_passenger_stats(table(spark, sf0001, "lake_trips")).select(*SUMMARY.fieldNames())
    target = f"{_fresh()}/summary"
    csv.write_csv(summary, target, single_file=True)
    files = glob.glob(f"{target}/*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "date,average_value,max_value,min_value"
    assert len(lines) == summary.count() + 1
    assert all(len(line.split(",")[0]) == 10 for line in lines[1:])
