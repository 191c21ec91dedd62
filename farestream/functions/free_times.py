"""Times typed in by hand, as column expressions.

A text is read when it holds a date in one of the usual spellings, and after it,
if at all, a time of day and a zone:

- dates: ``2014-03-04``, ``2014/03/04``, ``20140304``, ``03/04/2014`` (month
  first, unless only the second number can be a month), ``March 4, 2014``,
  ``4 Mar 2014``;
- times: ``22:15``, ``22:15:30.5``, ``10:15 PM``, ``10pm``; midnight without one;
- zones: ``UTC``, ``GMT``, ``Z`` or an offset such as ``-05:00``; UTC without one.

Case and white space around the text do not matter.  Anything else is null, bare
numbers such as ``0`` or epoch seconds included.  Every text that
:mod:`farestream.functions.times` accepts is read alike here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from farestream.functions.times import trimmed

MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec"
_MONTH = (
    "jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sept?|september|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?"
)
_DATE = (
    r"(?:(?<y1>\d{4})(?<dash>[-/]?)(?<m1>\d\d)\k<dash>(?<d1>\d\d)"
    r"|(?<m2>0?[1-9]|1[0-2])/(?<d2>\d\d?)/(?<y2>\d{4})"
    r"|(?<d3>1[3-9]|[23]\d)/(?<m3>\d\d?)/(?<y3>\d{4})"
    rf"|(?<n4>{_MONTH})\.? +(?<d4>\d\d?),? +(?<y4>\d{{4}})"
    rf"|(?<d5>\d\d?) +(?<n5>{_MONTH})\.?,? +(?<y5>\d{{4}}))"
)
_TIME = (
    r"(?:(?:T|,? +)(?<h>\d\d?)(?::(?<mi>\d\d)(?::(?<s>[0-5]\d)(?:\.(?<f>\d{1,6})\d*)?)?| *(?=[ap]m))"
    r" *(?<half>[ap]m)?)?"
)
_ZONE = r"(?: *(?:UTC|GMT|Z)| *(?<east>[-+])(?<oh>0\d|1[0-8]):?(?<om>[0-5]\d))?"
SHAPE = f"(?i)^{_DATE}{_TIME}{_ZONE}$"

# What SHAPE finds, in this order, separated by bars.  Numbers that may be missing begin with a
# zero: casting an empty text fails inside, which takes longer than all the rest.
_FOUND = {
    "year": "${y1}${y2}${y3}${y4}${y5}",
    "month": "${m1}${m2}${m3}",
    "month_name": "${n4}${n5}",
    "day": "${d1}${d2}${d3}${d4}${d5}",
    "hour": "0${h}",
    "minute": "0${mi}",
    "second": "0${s}.${f}",
    "half": "${half}",
    "east": "${east}",
    "offset_hours": "0${oh}",
    "offset_minutes": "0${om}",
}


def _read(text: Column, meaning: Callable[[dict[str, Column]], Column]) -> Column:
    """What ``meaning`` makes of the parts of a text that has the right shape; they are all null for another.

    The patterns are matched once for each text, however often ``meaning`` uses a part: the parts
    are the only element of an array that is transformed."""
    t = trimmed(text)
    parts = F.split(F.when(t.rlike(SHAPE), F.regexp_replace(t, SHAPE, "|".join(_FOUND.values()))), r"\|")
    named = lambda found: {name: F.get(found, F.lit(i)) for i, name in enumerate(_FOUND)}
    return F.get(F.transform(F.array(parts), lambda found: meaning(named(found))), F.lit(0))


def _number(part: Column) -> Column:
    return F.coalesce(part.try_cast("int"), F.lit(0))


def _wall_clock(part: dict[str, Column]) -> Column:
    named = (F.position(F.lower(F.left(part["month_name"], F.lit(3))), F.lit(MONTHS)) + 3) / 4
    hour, half = _number(part["hour"]), F.lower(part["half"])
    # Twelve o'clock comes first in either half of the day; there is no 13 pm.
    hour = F.when(half == "", hour).when(hour <= 12, hour % 12 + F.when(half == "pm", 12).otherwise(0))
    return F.try_make_timestamp_ntz(
        part["year"].try_cast("int"),
        F.when(part["month_name"] == "", part["month"].try_cast("int")).otherwise(named.cast("int")),
        part["day"].try_cast("int"),
        hour,
        _number(part["minute"]),
        part["second"].try_cast("decimal(8,6)"),
    )


def _offset_seconds(part: dict[str, Column]) -> Column:
    seconds = (_number(part["offset_hours"]) * 60 + _number(part["offset_minutes"])) * 60
    return F.when(part["east"] == "-", -seconds).otherwise(seconds)


def wall_clock(text: Column) -> Column:
    """The written date and time as ``TIMESTAMP_NTZ``, or null."""
    return _read(text, _wall_clock)


def offset_seconds(text: Column) -> Column:
    """Seconds east of UTC written in the text (0 without an offset)."""
    return _read(text, _offset_seconds)


def instant(text: Column) -> Column:
    """The moment denoted, in UTC, as ``TIMESTAMP_NTZ``, or null."""
    return _read(text, lambda part: F.timestamp_add("SECOND", -_offset_seconds(part), _wall_clock(part)))
