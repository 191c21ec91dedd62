"""Reading the input tables, and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farestream.session import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Later steps then start from files that outlive any executor, and Spark knows
    the size of the table: it broadcasts it in a join only when it is below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'tables')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_position(df: DataFrame, name: str) -> DataFrame:
    """``df``, read from Parquet files, with each row's position in the written table, from 0.

    Spark reads files in any order, but their names and the rows inside keep the order
    in which a sorted table was written."""
    sizes = df.groupBy(F.col("_metadata.file_path").alias("_file")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = stored(sizes.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")), "file_starts")
    rows = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return rows.join(starts, "_file").select(*df.columns, (F.col("_start") + F.col("_row")).alias(name))
