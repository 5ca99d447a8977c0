"""Trip-level business rules: duration, day part, completeness and validity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, get, lit, unix_seconds

from farelake.functions import utc
from farelake.functions.parsing import identifier, sql_literal
from farelake.schema import CAST_TYPES, CRITICAL_COLUMNS, DOUBLE, DROPOFF, PICKUP

# Pickup hours for each day part; all other hours map to LATE_NIGHT.
DAY_PART_HOURS = {
    "morning": range(6, 12),
    "afternoon": range(12, 18),
    "evening": range(18, 23),
}
LATE_NIGHT = "late_night"

# Rules a valid trip must pass. There are no upper bounds, and Spark orders NaN above all numbers.
VALIDITY_RULES = {
    "duration": f"unix_seconds({DROPOFF}) > unix_seconds({PICKUP})",
    "passengers": "passenger_count > 0",
    "distance": "trip_distance > 0 AND NOT isnan(trip_distance)",
    "total": "total_amount > 0 AND NOT isnan(total_amount)",
}


def duration_seconds(
    start: Column | str = PICKUP, end: Column | str = DROPOFF
) -> Column:
    """Return seconds from start to end, each truncated to whole seconds. May be 0 or negative."""
    return unix_seconds(end) - unix_seconds(start)


def trip_duration(start: Column | str = PICKUP, end: Column | str = DROPOFF) -> Column:
    """Return :func:`duration_seconds` in minutes, unrounded."""
    return duration_seconds(start, end) / utc.SECONDS_PER_MINUTE


def day_part(timestamp: Column | str = PICKUP) -> Column:
    """Bucket the UTC hour into ``morning``, ``afternoon``, ``evening`` or ``late_night``."""
    part_by_hour = {
        hour: part for part, hours in DAY_PART_HOURS.items() for hour in hours
    }
    parts_sql = ", ".join(
        sql_literal(part_by_hour.get(hour, LATE_NIGHT)) for hour in range(24)
    )
    return coalesce(
        get(expr(f"array({parts_sql})"), utc.hour(timestamp)), lit(LATE_NIGHT)
    )


def is_valid() -> Column:
    """Return true for trips that pass all :data:`VALIDITY_RULES`."""
    return expr(" AND ".join(f"({rule})" for rule in VALIDITY_RULES.values()))


def is_complete(critical_cols: Sequence[str] = CRITICAL_COLUMNS) -> Column:
    """Return true for typed records with no null or NaN in any critical column. Never null."""
    double_cols = [name for name in critical_cols if CAST_TYPES.get(name) == DOUBLE]
    not_null_checks = [f"{identifier(name)} IS NOT NULL" for name in critical_cols]
    not_nan_checks = [f"NOT isnan({identifier(name)})" for name in double_cols]
    return expr(" AND ".join(not_null_checks + not_nan_checks))
