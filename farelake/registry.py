"""Registry of built-in queries by name. Each takes a SparkSession and the input table directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import queries as analytics
from farelake.models import queries as models
from farelake.operators import queries as operators
from farelake.plans import queries as plans
from farelake.quality import queries as quality
from farelake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (operators, plans, streaming, quality, analytics, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
