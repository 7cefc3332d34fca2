"""Time-zone arithmetic that does not depend on the session time zone.

Instants are moved to and from UTC wall-clock values with exact microsecond
arithmetic on TIMESTAMP_NTZ, so business dates come out the same whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Australia/Sydney"


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def utc_wall(ts: Column) -> Column:
    """The UTC wall-clock reading (TIMESTAMP_NTZ) of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())


def instant_from_utc_wall(wall: Column) -> Column:
    """The instant (TIMESTAMP) whose UTC wall-clock reading is ``wall``."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), wall))


def local_wall(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock reading of an instant in ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall(ts))


def local_date(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Calendar date of an instant in ``tz``.

    Every stock event needs one, so it is worked out from the shifted seconds:
    ``convert_timezone`` looks both zones up by name again for each row.
    """
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.from_utc_timestamp(ts, tz)) / 86_400).cast("int"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (truncated toward zero)."""
    diff = F.unix_micros(end) - F.unix_micros(start)
    return (diff / F.lit(1_000_000)).cast("long")


def whole_minutes_between(start: Column, end: Column) -> Column:
    diff = F.unix_micros(end) - F.unix_micros(start)
    return (diff / F.lit(60_000_000)).cast("long")


def instant(text: str) -> Column:
    """A literal instant from ISO text with an explicit offset, e.g. '2026-11-01T00:00:00Z'."""
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ssXXX")
