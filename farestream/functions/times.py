"""Pickup-time parsing as column expressions.

A pickup time text is accepted when, after trimming white space, it is either
``yyyy-MM-dd HH:mm:ss UTC`` or ISO ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or
an offset ``+HH:mm`` / ``-HH:mm``, and names a real date and time.

Two readings of an accepted text are used:

- the *wall clock*: the written date and time, the offset dropped without
  conversion (the ingest date filter compares this);
- the *instant*: the moment denoted, expressed in UTC (the lake stores,
  partitions and groups on this).

``2014-03-02T23:30:00-05:00`` has wall clock 23:30 on 2 March and instant
04:30 on 3 March.  Both are ``TIMESTAMP_NTZ`` values so they do not depend on
the session time zone.

Everything is built from fixed-width ``substring`` calls after one ``rlike``
check, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed from both ends before parsing.
_WHITE_SPACE = " \t\n\r\f\u000b"

# Accepted shapes; offsets are limited to the range java.time accepts.
ACCEPTED_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"( [0-9]{2}:[0-9]{2}:[0-5][0-9] UTC"
    r"|T[0-9]{2}:[0-9]{2}:[0-5][0-9](Z|[+-](0[0-9]|1[0-8]):[0-5][0-9]))$"
)


def trimmed(text: Column) -> Column:
    """``text`` with white space removed from both ends."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def _field(t: Column, pos: int, length: int) -> Column:
    return F.substring(t, pos, length).try_cast("int")


def wall_clock(text: Column) -> Column:
    """The written date and time of an accepted text as ``TIMESTAMP_NTZ``;
    null when the text is null, malformed or not a real date and time."""
    t = trimmed(text)
    stamp = F.try_make_timestamp_ntz(
        _field(t, 1, 4),
        _field(t, 6, 2),
        _field(t, 9, 2),
        _field(t, 12, 2),
        _field(t, 15, 2),
        _field(t, 18, 2),
    )
    return F.when(t.rlike(ACCEPTED_TIME), stamp)


def offset_seconds(text: Column) -> Column:
    """Seconds east of UTC written in an accepted text (0 for ``UTC``/``Z``)."""
    t = trimmed(text)
    sign = F.when(F.substring(t, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = _field(t, 21, 2) * 60 + _field(t, 24, 2)
    has_offset = (F.length(t) == 25) & t.rlike(ACCEPTED_TIME)
    return F.when(has_offset, sign * minutes * 60).otherwise(F.lit(0))


def instant(text: Column) -> Column:
    """The UTC instant denoted by an accepted text, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("SECOND", -offset_seconds(text), wall_clock(text))


def as_session_timestamp(utc_ntz: Column) -> Column:
    """A UTC ``TIMESTAMP_NTZ`` as ``TIMESTAMP``.  Correct under the UTC session
    zone that :func:`farestream.session.configure` sets."""
    return utc_ntz.cast("timestamp")


def to_millis(ts: Column) -> Column:
    """Truncate a timestamp toward the past to whole milliseconds."""
    return F.date_trunc("millisecond", ts)


def date_parts(ts: Column) -> dict[str, Column]:
    """Integer ``year``, ``month`` and ``day`` of a timestamp."""
    return {
        "year": F.year(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
    }


def day_bound(date_text: str, *, next_day: bool = False) -> Column:
    """Midnight at the start of ``date_text`` (``yyyy-MM-dd``) as a
    ``TIMESTAMP_NTZ`` literal; with ``next_day`` the midnight after that day."""
    bound = F.lit(f"{date_text} 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("DAY", F.lit(1), bound) if next_day else bound
