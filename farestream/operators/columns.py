"""Column layout helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def replace_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with column ``name`` replaced by ``value``, moved to the end.

    Lake files keep the converted pickup instant as their last data column;
    this is how it gets there."""
    others = [F.col(c) for c in df.columns if c != name]
    return df.select(*others, value.alias(name))
