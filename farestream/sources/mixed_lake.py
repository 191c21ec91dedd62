"""Lakes whose files disagree on column types.

A writer that infers types anew for every file stores a count as integers in one file
and, where a cell was blank, as doubles in the next.  Spark reads all files of a table
through one set of stored types, so such a lake is read in groups: the types stored in
each file are taken from its footer, files with equal types are read together, and the
groups are united under the declared schema.

The lake lies in plain ``Y/M/D`` directories.  Spark reads the files in every step, so any
store that it reads will do.  As in any table, the driver holds the list of files.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterator
from datetime import date
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from farestream.schema import PARTITION_COLUMNS, lake_schema
from farestream.sources.lake import DIRECTORY_DATE

# What a column without a single value is stored as.
_EMPTY = "void"


def day_directories(spark: SparkSession, root: str, start: date | str | None = None, end: date | str | None = None) -> list[str]:
    """The day directories of the lake, or those dated from ``start`` to ``end`` (inclusive).
    Directories whose name is no date belong to no range."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/[0-9]*/[0-9]*/[0-9]*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    low, high = str(start or ""), str(end or "9999")
    directories = [d.getPath().toString() for d in found if d.isDirectory()]
    if not start and not end:
        return directories
    dated = lambda d: "{:0>4}-{:0>2}-{:0>2}".format(*d.rsplit("/", 3)[1:])
    return [d for d in directories if low <= dated(d) <= high]


def _stored_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        types = []
        for footer in batch["footer"]:
            schema = pq.read_schema(io.BytesIO(b"PAR1" + footer.as_py()))
            types.append([(f.name, _EMPTY if pa.types.is_null(f.type) else from_arrow_type(f.type, True).simpleString()) for f in schema])
        yield pa.RecordBatch.from_arrays([batch["path"], pa.array(types, pa.map_(pa.string(), pa.string()))], names=["path", "types"])


def stored_types(spark: SparkSession, directories: list[str]) -> DataFrame:
    """For each Parquet file in ``directories`` its ``path`` and the ``types`` of its columns."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(directories)
    # A file ends with its footer, the footer's length as a little-endian number, and four letters.
    ending = F.hex(F.substring("content", -8, 4))
    length = F.conv(F.concat(*[F.substring(ending, i, 2) for i in (7, 5, 3, 1)]), 16, 10).cast("int")
    footer = F.expr("substring(content, -(size + 8), size + 8)")
    return files.select("path", "content", length.alias("size")).select("path", footer.alias("footer")).mapInArrow(
        _stored_types, "path string, types map<string, string>"
    )


def _declared(field: T.StructField, stored: str | None) -> Column:
    """A stored column under its declared type; one that a file lacks is null."""
    if stored in (None, _EMPTY):
        return F.lit(None).cast(field.dataType).alias(field.name)
    value = F.col(field.name)
    if stored in ("double", "float"):
        value = F.when(~F.isnan(value), value)  # some writers store a missing number as NaN
    return value.cast(field.dataType).alias(field.name)


def _fraction_in(columns: list[str]) -> Column:
    """Whether one of the columns holds a number that is not whole."""
    return F.coalesce(F.greatest(F.lit(False), F.lit(False), *[~F.isnan(c) & (F.col(c) != F.floor(c)) for c in columns]), F.lit(False))


def read_mixed_lake(
    spark: SparkSession,
    root: str,
    *,
    schema: T.StructType = lake_schema(T.TimestampNTZType()),
    start: date | str | None = None,
    end: date | str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The lake's rows under ``schema``, and the rows refused because a column declared whole
    holds a fraction.  Refused rows keep their numbers, as doubles.

    ``year``, ``month`` and ``day`` are those of the directories.  With ``start`` or ``end``
    only the day directories in that range are read.  An empty lake gives no rows."""
    doubled = T.StructType([T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.LongType) else f.dataType) for f in schema])
    rows, refused = [spark.createDataFrame([], schema)], [spark.createDataFrame([], doubled)]
    directories, groups = day_directories(spark, root, start, end), defaultdict(list)
    for file in stored_types(spark, directories).collect() if directories else []:
        groups[tuple(sorted((n, t) for n, t in file.types.items() if n in schema.names and n not in PARTITION_COLUMNS))].append(file.path)
    for types, paths in groups.items():
        stored = ", ".join(f"`{name}` {kind}" for name, kind in types if kind != _EMPTY)
        dated = {c: F.regexp_extract("_metadata.file_path", DIRECTORY_DATE, i + 1).cast("int") for i, c in enumerate(PARTITION_COLUMNS)}
        group, types = spark.read.schema(stored).parquet(*paths).withColumns(dated), dict(types) | dict.fromkeys(PARTITION_COLUMNS, "int")
        inexact = [f.name for f in schema if isinstance(f.dataType, T.LongType) and types.get(f.name) in ("double", "float")]
        if inexact:
            refused.append(group.where(_fraction_in(inexact)).select(*[_declared(f, types.get(f.name)) for f in doubled]))
            group = group.where(~_fraction_in(inexact))
        rows.append(group.select(*[_declared(f, types.get(f.name)) for f in schema]))
    return reduce(DataFrame.unionByName, rows), reduce(DataFrame.unionByName, refused)
