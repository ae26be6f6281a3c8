"""Time keys and calendar attributes shared by every fact of the warehouse.

A time key is the text ``yyyy-MM-dd:HH-mm`` of a wall-clock time, cut to a grain:
day (``00-00``), hour (``HH-00``) or minute.  Keys sort chronologically as text.

All expressions here are independent of the session time zone: instants are turned
into wall-clock ``timestamp_ntz`` values in a named zone by arithmetic on epoch
seconds, and wall-clock values are formatted as text, never through an instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIENNA = "Europe/Vienna"
BERLIN = "Europe/Berlin"
UTC = "UTC"

ENGLISH_WEEKDAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_text(wall: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of a wall-clock time or date.

    Casting ``timestamp_ntz`` to text involves no zone, while ``date_format`` would
    first turn it into an instant of the session zone, which shifts times that fall
    into that zone's clock-change gap."""
    return _col(wall).cast("timestamp_ntz").cast("string")


def time_key(wall: str | Column, grain: str = "minute") -> Column:
    """Key text of a wall-clock timestamp (``timestamp_ntz``) or date at a grain."""
    text = wall_text(wall)
    day, hour, minute = F.substring(text, 1, 10), F.substring(text, 12, 2), F.substring(text, 15, 2)
    if grain == "day":
        return F.concat(day, F.lit(":00-00"))
    if grain == "hour":
        return F.concat(day, F.lit(":"), hour, F.lit("-00"))
    return F.concat(day, F.lit(":"), hour, F.lit("-"), minute)


def utc_wall(instant: str | Column) -> Column:
    """UTC wall-clock time (``timestamp_ntz``) of an instant, whatever the session zone."""
    return F.timestamp_add("SECOND", F.unix_seconds(_col(instant)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def wall_time(instant: str | Column, zone: str) -> Column:
    """Wall-clock time (``timestamp_ntz``) of an instant in ``zone``."""
    return F.convert_timezone(F.lit(UTC), F.lit(zone), utc_wall(instant))


def utc_hour_floor(instant: str | Column) -> Column:
    """The instant floored to the start of its UTC hour, as a ``timestamp``."""
    seconds = F.unix_seconds(_col(instant))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def local_hour_key(instant: str | Column, zone: str) -> Column:
    """Hour key of an instant's wall-clock time in ``zone`` (the hour is floored)."""
    return time_key(wall_time(instant, zone), "hour")


def next_full_hour(wall: str | Column) -> Column:
    """Floor to the hour, then always add one: 10:00 gives 11:00, 23:30 gives 00:00."""
    shifted = _col(wall) + F.expr("INTERVAL 1 HOUR")
    return F.make_timestamp_ntz(F.year(shifted), F.month(shifted), F.dayofmonth(shifted), F.hour(shifted),
                                F.lit(0), F.lit(0))


def parse_wall(text: str | Column, pattern: str) -> Column:
    """Parse text into a wall-clock ``timestamp_ntz``; NULL when it does not parse.

    The text is read as a UTC time and turned back into UTC wall time, which keeps the
    written fields unchanged whatever the session time zone."""
    instant = F.try_to_timestamp(F.concat(_col(text), F.lit(" Z")), F.lit(pattern + " X"))
    return utc_wall(instant)


def day_hour_keys(day: str | Column) -> Column:
    """The 24 hour keys ``yyyy-MM-dd:HH-00`` of a calendar day, hour 0 first."""
    prefix = F.concat(F.substring(wall_text(day), 1, 10), F.lit(":"))
    return F.transform(F.sequence(F.lit(0), F.lit(23)),
                       lambda h: F.concat(prefix, F.lpad(h.cast("string"), 2, "0"), F.lit("-00")))


def key_to_wall(key: str | Column) -> Column:
    """Parse a time key back into its wall-clock ``timestamp_ntz``."""
    return parse_wall(key, "yyyy-MM-dd:HH-mm")


def time_attributes(key: str | Column) -> list[Column]:
    """Columns of the time dimension for a key: date, time of day, year, month,
    quarter and the English weekday name."""
    t = key_to_wall(key)
    return [
        F.to_date(t).alias("date"),
        F.substring(wall_text(t), 12, 8).alias("time_of_day"),
        F.year(t).alias("year"),
        F.month(t).alias("month"),
        F.quarter(t).alias("quarter"),
        F.element_at(F.array(*[F.lit(d) for d in ENGLISH_WEEKDAYS]), F.dayofweek(t)).alias("weekday"),
    ]
