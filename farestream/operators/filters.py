"""Ingest filters: a date range on the pickup wall clock, or a pickup box.

The two filters combine the way the ingest job always has: when both dates
are given the date filter applies and the box is ignored; otherwise the box
applies if all four bounds are given; otherwise every row passes.  An
incomplete set of bounds silently disables its filter, 0.0 is a real bound,
and inverted bounds match nothing.  ``combine="all"`` opts into requiring
both filters instead.

The end date means midnight at the start of that day, so only 00:00:00 of
the end day passes; ``include_end_day`` keeps the whole end day.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farestream.functions import times

_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def valid_date(text: str | None) -> bool:
    """True when ``text`` is exactly ``yyyy-MM-dd`` and a real date."""
    if text is None or not _DATE.match(text):
        return False
    try:
        datetime.strptime(text, "%Y-%m-%d")
    except ValueError:
        return False
    return True


@dataclass(frozen=True)
class IngestFilter:
    """Optional date and box bounds of one ingest run."""

    start_date: str | None = None
    end_date: str | None = None
    longitude_min: float | None = None
    longitude_max: float | None = None
    latitude_min: float | None = None
    latitude_max: float | None = None
    combine: str = "first"
    include_end_day: bool = False

    def __post_init__(self) -> None:
        if self.combine not in ("first", "all"):
            raise ValueError("combine must be 'first' or 'all'")
        for bound in (self.start_date, self.end_date):
            if bound is not None and not valid_date(bound):
                raise ValueError(f"date bound {bound!r} is not yyyy-MM-dd")

    @property
    def has_dates(self) -> bool:
        return self.start_date is not None and self.end_date is not None

    @property
    def has_box(self) -> bool:
        return None not in (self.longitude_min, self.longitude_max, self.latitude_min, self.latitude_max)

    @property
    def mode(self) -> str:
        """``date``, ``box``, ``all`` (both required) or ``none``."""
        if self.combine == "all" and self.has_dates and self.has_box:
            return "all"
        if self.has_dates:
            return "date"
        if self.has_box:
            return "box"
        return "none"

    def date_condition(self, wall: Column) -> Column:
        start = times.day_bound(self.start_date)
        end = times.day_bound(self.end_date, next_day=self.include_end_day)
        upper = wall < end if self.include_end_day else wall <= end
        return (wall >= start) & upper

    def box_condition(self, lon: Column, lat: Column) -> Column:
        return lon.between(self.longitude_min, self.longitude_max) & lat.between(
            self.latitude_min, self.latitude_max
        )

    def condition(self, wall: Column, lon: Column, lat: Column) -> Column:
        """The active filter as one never-null boolean column."""
        mode = self.mode
        if mode == "date":
            cond = self.date_condition(wall)
        elif mode == "box":
            cond = self.box_condition(lon, lat)
        elif mode == "all":
            cond = self.date_condition(wall) & self.box_condition(lon, lat)
        else:
            cond = F.lit(True)
        return F.coalesce(cond, F.lit(False))


# The filter the ingest job is deployed with: both dates given, so the box
# plays no part.
DEPLOYED = IngestFilter(
    start_date="2013-06-01",
    end_date="2015-06-01",
    longitude_min=-74.0,
    longitude_max=-73.0,
    latitude_min=40.5,
    latitude_max=41.0,
)


def filter_trips(df: DataFrame, settings: IngestFilter, time_column: str = "pickup_datetime") -> DataFrame:
    """Rows of raw trip rows passing ``settings``; the wall clock is parsed from
    the text column ``time_column`` and the columns are returned unchanged."""
    wall = times.wall_clock(F.col(time_column))
    return df.where(settings.condition(wall, F.col("pickup_longitude"), F.col("pickup_latitude")))
