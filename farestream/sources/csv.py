"""CSV files of trip rows: read through a declared schema, write with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farestream.schema import TRIP

# Read options: a header line, empty fields as null, quoted text kept exactly
# (no trimming), and a permissive mode that keeps malformed lines as nulls
# rather than failing the job.
_READ = {
    "header": "true",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "false",
    "enforceSchema": "true",
}

# Quoted empty text ("") is read as this marker and turned back into an
# empty string, so that it stays apart from an empty field, which is null.
_EMPTY_TEXT = "\u0000\u0001empty\u0001\u0000"

# Write options: a header line, nulls as empty fields, text quoted whenever it
# holds a delimiter, quote or surrounding white space so that it reads back
# unchanged.
_WRITE = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def read_csv(
    spark: SparkSession, path: str | list[str], schema: T.StructType = TRIP, *, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header line through ``schema``; the schema is
    never inferred, so key texts keep every character.

    ``multi_line`` accepts quoted text spanning lines; it reads each file in
    one task, so leave it off for large single files without such text."""
    options = {**_READ, "multiLine": "true" if multi_line else "false", "emptyValue": _EMPTY_TEXT}
    raw = spark.read.schema(schema).options(**options).csv(path)
    return raw.select(*[_restore_empty(f) for f in schema.fields])


def _restore_empty(field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        c = F.when(c == F.lit(_EMPTY_TEXT), F.lit("")).otherwise(c)
    return c.alias(field.name)


def write_csv(df: DataFrame, path: str, *, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header line and no index column.

    ``single_file`` gathers the rows into one file; use it only for results
    whose size is bounded (a working set, a daily summary)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_WRITE).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read CSV files with a header back as text columns, one row per line."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema)
