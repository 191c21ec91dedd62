"""The next event after a moment, for each of many moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, events: DataFrame, keys: list[str], at: str, name: str) -> DataFrame:
    """``rows`` with column ``name``: the earliest ``at`` among the ``events`` with the same
    ``keys`` that is not before the row's own ``at``; null if there is none.

    Rows and events meet within one hour of a key.  Where no event is left in that hour,
    the first one of a later hour is taken from a table with one line for each key and
    hour, so a busy key is never gathered in one task."""
    own = rows.withColumn("_asked", F.lit(True))
    both = own.unionByName(events.select(*keys, at, F.col(at).alias("_event")).distinct(), allowMissingColumns=True)
    both = both.withColumn("_hour", F.date_trunc("hour", at))
    # Latest first: the smallest event so far, ties included, is the next one.
    in_hour = Window.partitionBy(*keys, "_hour").orderBy(F.desc(at)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy(*keys).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(*keys, "_hour").agg(F.min("_event").alias("_first"))
    hours = hours.select(*keys, "_hour", F.min("_first").over(after).alias("_later"))
    asked = both.withColumn("_next", F.min("_event").over(in_hour)).where("_asked")
    found = asked.join(hours, [*keys, "_hour"], "left")
    return found.select(*rows.columns, F.coalesce("_next", "_later").alias(name))
