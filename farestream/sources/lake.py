"""The trip lake: Parquet files in year / month / day directories.

Two layouts are read:

- ``partitioned``: Spark's ``year=Y/month=M/day=D`` directories, written by
  this package.  Reading from the root restores the partition columns, and a
  predicate on them prunes whole directories.
- ``directories``: plain ``Y/M/D`` directories as the earlier row-at-a-time
  consumer wrote them.  The partition values are recovered from each file's
  path.

A lake written by the streaming file sink is read from its root so that only
committed files (those in ``_spark_metadata``) are seen.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farestream.schema import PARTITION_COLUMNS, lake_schema

DIRECTORY_DATE = r"/([0-9]{1,4})/([0-9]{1,2})/([0-9]{1,2})/[^/]*$"


def read_lake(
    spark: SparkSession,
    root: str,
    *,
    schema: T.StructType | None = None,
    layout: str = "partitioned",
) -> DataFrame:
    """All rows of the lake under ``root`` with ``year``, ``month``, ``day``.

    An empty lake gives zero rows with the same columns."""
    schema = schema or lake_schema()
    if layout == "partitioned":
        return spark.read.schema(schema).option("basePath", root).parquet(root)
    if layout != "directories":
        raise ValueError("layout must be 'partitioned' or 'directories'")
    data = T.StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS])
    rows = spark.read.schema(data).parquet(f"{root}/*/*/*")
    path = F.col("_metadata.file_path")
    parts = {name: F.regexp_extract(path, DIRECTORY_DATE, i + 1).cast("int") for i, name in enumerate(PARTITION_COLUMNS)}
    return rows.select(*[parts[f.name].alias(f.name) if f.name in parts else F.col(f.name) for f in schema.fields])


def directory_date() -> Column:
    """The calendar date named by a row's ``year``, ``month`` and ``day``."""
    return F.make_date("year", "month", "day")


def read_lake_range(
    spark: SparkSession,
    root: str,
    start: date | str,
    end: date | str,
    *,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Rows of the directories whose year, month and day fall in ``start`` to
    ``end`` (inclusive).  The predicate is on partition columns only, so
    files outside the range are never listed into the scan."""
    lake = read_lake(spark, root, schema=schema)
    lo, hi = date.fromisoformat(str(start)), date.fromisoformat(str(end))
    year, month, day = F.col("year"), F.col("month"), F.col("day")
    # A coarse year bound prunes most directories cheaply; the exact date test
    # then keeps only the days in range.
    coarse = year.between(lo.year, hi.year)
    exact = directory_date().between(F.lit(lo), F.lit(hi))
    return lake.where(coarse & exact & month.isNotNull() & day.isNotNull())


def write_lake(
    df: DataFrame,
    root: str,
    *,
    rows_per_file: int = 1_000_000,
    mode: str = "append",
) -> None:
    """Write ``df`` under ``root`` partitioned by its ``year``, ``month``,
    ``day`` columns, at most ``rows_per_file`` rows per file.

    A rebalance on the day columns groups each day's rows into few tasks, and
    adaptive execution splits an oversized (hot) day over several tasks and
    merges small days, so neither a busy day nor many quiet ones hurt.

    ``mode`` is a save mode of Spark, or ``overwrite_days`` to replace only the
    days that ``df`` holds."""
    one_by_one = mode == "overwrite_days"
    (
        df.hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite" if one_by_one else mode)
        .option("partitionOverwriteMode", "dynamic" if one_by_one else "static")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def file_numbers(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Add ``file_no``: rows of each day directory numbered into consecutive
    groups of ``rows_per_file``.  ``df`` must be an unfiltered read of a
    partitioned lake (directly or through projections), where every file
    lies in one day directory.

    A row's position in its day is its file's first position plus its row
    index in the file, both fixed by the data rather than by scheduling.
    File sizes come from a metadata-only pass (one row per file); a running
    sum over that small table gives each file's first position.  No step
    orders or gathers a day's rows in one task."""
    tagged = df.withColumns({"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")})
    sizes = tagged.groupBy(*PARTITION_COLUMNS, "_file").agg((F.max("_row") + 1).alias("_n"))
    before = Window.partitionBy(*PARTITION_COLUMNS).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*PARTITION_COLUMNS, "_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    joined = tagged.join(starts, [*PARTITION_COLUMNS, "_file"])
    file_no = F.floor((F.col("_start") + F.col("_row")) / F.lit(rows_per_file)).cast("bigint")
    return joined.withColumn("file_no", file_no).drop("_file", "_row", "_start")
