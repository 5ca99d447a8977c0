"""Arithmetic on doubles that may be NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when


def is_finite(value: Column | str) -> Column:
    """Return false for NaN (which Spark orders above infinity) and +/-infinity; null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def finite_sum(col_name: str) -> Column:
    """Sum the column's finite values, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(col_name)), lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null becomes ``low`` and NaN becomes ``high``."""
    return least(greatest(value, lit(low)), lit(high))
