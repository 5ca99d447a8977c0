"""UTC date and time functions that are independent of the session time zone."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

from farelake.functions.parsing import identifier

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def midnight(day: dt.date) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return timestamp_seconds(lit(calendar.timegm(day.timetuple())))


def date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_text(col_name: str) -> Column:
    """Format a timestamp column as ``yyyy-MM-dd HH:mm:ss`` in UTC, with any fractional seconds."""
    since_epoch = f"INTERVAL '0.000001' SECOND * unix_micros({identifier(col_name)})"
    return expr(f"string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {since_epoch})")


def is_in_dates(col_name: str, dates: Collection[dt.date]) -> Column:
    """Check whether a date column is in ``dates``. ``isin`` would make one JVM call per date."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"{identifier(col_name)} IN ({date_literals})") if dates else lit(False)


def year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return F.year(date(timestamp))


def month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp, from 1 to 12."""
    return F.month(date(timestamp))


def weekday(timestamp: Column | str) -> Column:
    """Return the UTC weekday of a timestamp, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date(timestamp)) + 1


def hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, SECONDS_PER_HOUR))
