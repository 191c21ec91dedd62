"""Geometry of pickup and drop-off points: distances, grid cells, area test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The service area: longitude and latitude bounds in degrees, edges included.
AREA_LONGITUDE = (-74.3, -73.6)
AREA_LATITUDE = (40.4, 41.0)

# Grid cells are 0.01 degree on each side.
CELLS_PER_DEGREE = 100


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km; null when any
    coordinate is null."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def trip_km(prefix_pickup: str = "pickup", prefix_dropoff: str = "dropoff") -> Column:
    """Haversine distance from the pickup to the drop-off point of a trip row."""
    return haversine_km(
        F.col(f"{prefix_pickup}_latitude"),
        F.col(f"{prefix_pickup}_longitude"),
        F.col(f"{prefix_dropoff}_latitude"),
        F.col(f"{prefix_dropoff}_longitude"),
    )


def area_predicate(lon: Column, lat: Column) -> Column:
    """The service-area test as a filter predicate: null coordinates make it
    null, which a filter drops.  Plain range comparisons reach the Parquet
    scan as pushed filters."""
    return lon.between(*AREA_LONGITUDE) & lat.between(*AREA_LATITUDE)


def in_area(lon: Column, lat: Column) -> Column:
    """True when both coordinates are non-null and inside the service area;
    never null, for use as a flag."""
    return F.coalesce(area_predicate(lon, lat), F.lit(False))


def cell(coordinate: Column) -> Column:
    """Grid index of a coordinate: floor(degrees * 100) as BIGINT."""
    return F.floor(coordinate * CELLS_PER_DEGREE).cast("bigint")
