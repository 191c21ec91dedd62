"""Zero fill: missing numeric values become 0, text columns are left alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def zero_fill(df: DataFrame) -> DataFrame:
    """Replace null and NaN by 0 in every numeric column of ``df``.

    Text columns keep their nulls: writing the number 0 into a text field would
    invent a value of the wrong type."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(c.isNull() | F.isnan(c), F.lit(0).cast(field.dataType)).otherwise(c)
        elif isinstance(field.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(0).cast(field.dataType))
        cols.append(c.alias(field.name))
    return df.select(*cols)
