"""Counting events that are close to each other in place and time.

Events at one point and second are counted together from the start, so a busy taxi stand is
one row for each second at most.  Events of the same point meet in a sliding sum over time.
Those of other points meet in blocks of place and time: each event is copied to the blocks
that its surroundings reach into, twice as wide as the limits, and compared there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farestream.functions.geo import AREA_LATITUDE, EARTH_RADIUS_KM, haversine_km

SPOT = ["longitude", "latitude", "second"]

# Seconds of one point's events that are summed in one task.
STRETCH = 6 * 3600


def _reached(value: Column, limit: float, size: float) -> Column:
    """Numbers of the blocks of ``size`` that lie within ``limit`` of a value."""
    return F.sequence(F.floor((value - limit) / size), F.floor((value + limit) / size))


def count_nearby(events: DataFrame, km: float, seconds: int) -> DataFrame:
    """For each place and second with events (``longitude``, ``latitude`` and ``second``), how many
    events are at most ``km`` and ``seconds`` away, as ``near``.  Those at the place and second
    itself count too.  Latitudes are expected inside the service area."""
    spots = events.groupBy(*SPOT).agg(F.count(F.lit(1)).alias("n"))

    stretches = spots.withColumn("stretch", F.explode(_reached(F.col("second"), seconds, STRETCH)))
    around = Window.partitionBy("longitude", "latitude", "stretch").orderBy("second").rangeBetween(-seconds, seconds)
    same_point = stretches.withColumn("near", F.sum("n").over(around)).where(F.col("stretch") == F.floor(F.col("second") / STRETCH))

    # Degrees that span the distance; those of longitude are shortest where the area is farthest from the equator.
    degrees = math.degrees(km / EARTH_RADIUS_KM) * 1.001
    limits = {"longitude": degrees / math.cos(math.radians(max(map(abs, AREA_LATITUDE)) + degrees)), "latitude": degrees, "second": seconds}
    blocks = [f"{c}_block" for c in SPOT]
    here = spots
    for c, block in zip(SPOT, blocks):
        here = here.withColumn(block, F.explode(_reached(F.col(c), limits[c], 2 * limits[c])))
    there = spots.select(
        *[F.col(c).alias(f"{c}_2") for c in SPOT], F.col("n").alias("near"), *[F.floor(F.col(c) / (2 * limits[c])).alias(b) for c, b in zip(SPOT, blocks)]
    )
    close = (
        (F.abs(F.col("second") - F.col("second_2")) <= seconds)
        & ((F.col("longitude") != F.col("longitude_2")) | (F.col("latitude") != F.col("latitude_2")))
        & (haversine_km(F.col("latitude"), F.col("longitude"), F.col("latitude_2"), F.col("longitude_2")) <= km)
    )
    other_points = here.join(there, blocks).where(close)
    both = same_point.select(*SPOT, "near").unionByName(other_points.select(*SPOT, "near"))
    return both.groupBy(*SPOT).agg(F.sum("near").alias("near"))
