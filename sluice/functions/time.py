"""Event-time helpers that do not depend on the session time zone.

Event times are epoch seconds. Windows, hours and days are computed with
integer arithmetic on the epoch and turned into instants with
``timestamp_seconds``, so results are the same whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def floor_to(seconds: Column, size: int) -> Column:
    """Start of the epoch-aligned bucket of ``size`` seconds holding ``seconds``."""
    s = seconds.cast("long")
    return s - F.pmod(s, F.lit(size))


def to_instant(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds.cast("long"))


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds.cast("long") / 86400).cast("int"))


def parse_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text naming a real time into TIMESTAMP_NTZ, else null.

    Padding, a ``T`` separator, a zone, a slash or an impossible date such as
    February 30 all give null.
    """
    # The pattern fixes the widths, the cast checks the calendar. It needs no
    # formatter, which costs several times as much for each row.
    return F.when(text.rlike(_LOCAL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_local_time(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a whole-second TIMESTAMP_NTZ.

    Cast rather than ``date_format``, which would pass through the session
    time zone and move local times that fall in a daylight-saving gap.
    """
    return ts.cast("string")


def local_hour(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to the hour, without going through a time zone."""
    return ts.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(ts), F.lit(0), F.lit(0)
    )


def local_epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ, counted on the local clock.

    Differences of these are durations between local times, as calendar
    arithmetic gives them; ``timestamp_diff`` would go through the session
    time zone and lose or gain an hour across a daylight-saving change.
    """
    return (
        F.unix_date(ts.cast("date")).cast("long") * 86400
        + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    )
