"""Linking records without a common key by the place and time they tell.

A record is linked to the only event that agrees with everything it tells.  Times typed by
hand are seldom exact: one without seconds stands for its whole minute, a full hour for the
hour that follows, and a date alone for its whole day.  A record without a readable time is linked by its place alone, and one
without a place by a time to the second.  Where several events agree, none is convincing.

No pairs are compared.  Records and events meet at their place and day, sorted once, and each
record sees the first and last name among the events of its second, minute, hour or day: if both
are the same, there is one event.  The few records that tell a place or a time alone are joined
with the places and seconds that saw one event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Stretches of time that a typed time can stand for, each a part of the one before.
UNITS = ["day", "hour", "minute", "second"]


def place(longitude: Column, latitude: Column) -> Column:
    """A point to a tenth of a metre as text; null without both coordinates."""
    return F.concat(F.round(longitude, 6).cast("string"), F.lit(" "), F.round(latitude, 6).cast("string"))


def _only(event: str, over: Window | None = None) -> Column:
    """The one event of a group or window; null if there are several."""
    first, last = (f(event) if over is None else f(event).over(over) for f in (F.min, F.max))
    return F.when(first == last, first)


def link(records: DataFrame, events: DataFrame, record: str, event: str) -> DataFrame:
    """Pairs of ``record`` and ``event``, the columns that identify the rows of ``records`` and
    ``events``.  Both have columns ``place`` (see :func:`place`) and ``at``, an instant; for
    ``records`` one as it was typed.  A record has one event at most."""
    where, at = F.col("place"), F.col("at")
    begins = lambda unit: at == F.date_trunc(unit, at)
    unit = F.when(~begins("minute"), "second").when(begins("day"), "day").when(begins("hour"), "hour").otherwise("minute")
    # Typed times take long to read.  Rows that leave an array are not computed anew for each later condition.
    told = records.select(record, F.explode(F.array(F.struct("place", "at"))).alias("_told")).select(record, "_told.*").withColumn("_unit", unit)

    both = told.unionByName(events.select(event, "place", "at"), allowMissingColumns=True).where(where.isNotNull() & at.isNotNull())
    both = both.withColumns({f"_{u}": F.date_trunc(u, at) for u in UNITS}).drop("at")
    both = both.repartition("place", "_day").sortWithinPartitions("place", *[f"_{u}" for u in UNITS]).withColumn("_found", F.lit(None).cast("string"))
    for i, u in enumerate(UNITS, 1):
        same = Window.partitionBy("place", *[f"_{v}" for v in UNITS[:i]])
        both = both.withColumn("_found", F.when(F.col("_unit") == u, _only(event, same)).otherwise(F.col("_found")))
    linked = both.where("_unit is not null").select(record, F.col("_found").alias(event))

    def by(sign: Column, asking: Column) -> DataFrame:
        single = events.select(event, sign.alias("_sign")).where("_sign is not null").groupBy("_sign").agg(_only(event).alias(event))
        return told.where(asking).select(record, sign.alias("_sign")).join(single, "_sign").select(record, event)

    by_place = by(where, at.isNull())
    by_second = by(F.date_trunc("second", at), where.isNull() & (F.col("_unit") == "second"))
    return linked.unionByName(by_place).unionByName(by_second).where(F.col(event).isNotNull())
