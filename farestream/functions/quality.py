"""Validity rules for raw trip rows, one boolean column per rule.

Each flag is true when the row breaks the rule; ``valid`` is true when no flag
is set.  Flags never return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farestream.functions import geo, times

RULES = ["bad_time", "bad_fare", "zero_point", "off_area", "bad_count"]

# Largest plausible fare in dollars.
MAX_FARE = 500.0
# Plausible passenger counts, inclusive.
PASSENGERS = (1, 6)


def _flag(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(True))


def _is_origin(lon: Column, lat: Column) -> Column:
    return F.coalesce((lon == 0) & (lat == 0), F.lit(False))


def rule_flags() -> dict[str, Column]:
    """The five rule flags plus ``valid`` for a row with the trip columns."""
    plon, plat = F.col("pickup_longitude"), F.col("pickup_latitude")
    dlon, dlat = F.col("dropoff_longitude"), F.col("dropoff_latitude")
    fare, count = F.col("fare_amount"), F.col("passenger_count")
    flags = {
        "bad_time": times.wall_clock(F.col("pickup_datetime")).isNull(),
        "bad_fare": _flag((fare <= 0) | (fare > MAX_FARE)),
        "zero_point": _is_origin(plon, plat) | _is_origin(dlon, dlat),
        "off_area": ~(geo.in_area(plon, plat) & geo.in_area(dlon, dlat)),
        "bad_count": _flag(
            (count != F.floor(count)) | (count < PASSENGERS[0]) | (count > PASSENGERS[1])
        ),
    }
    valid = ~(flags["bad_time"] | flags["bad_fare"] | flags["zero_point"] | flags["off_area"] | flags["bad_count"])
    return {**flags, "valid": valid}
