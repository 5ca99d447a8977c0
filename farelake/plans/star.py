"""Star schema of valid trips for reporting tools: one fact table and five dimensions.

Dimension keys are natural keys cast to strings, or ``missing`` for null, so foreign keys need no
lookup join. The date dimension has an hourly grain so that it can include the day part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from farelake.functions import utc
from farelake.functions.trips import day_part
from farelake.schema import PERIOD_COLUMNS, PICKUP
from farelake.sources.parquet import ParquetTable
from farelake.sources.scratch import materialize

MISSING = "missing"
UNKNOWN = "unknown"

# Maps each code dimension to its source trip column.
_CODE_DIMENSIONS = {
    "vendor": "vendorid",
    "rate": "ratecodeid",
    "payment": "payment_type",
}
# Maps each foreign key in the fact table to the dimension it references.
_FOREIGN_KEYS = {
    "date_key": "date",
    "pickup_zone_key": "zone",
    "dropoff_zone_key": "zone",
    **{f"{name}_key": name for name in _CODE_DIMENSIONS},
}
_MEASURES = (
    "passenger_count",
    "trip_distance",
    "total_amount",
    "trip_duration_minutes",
)


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key does not match exactly one dimension row."""


class StarSchema:
    """The ``facts`` table, partitioned by pickup year and month, and the ``dimensions`` by name."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.facts = ParquetTable(spark, f"{path}/fact_trip", PERIOD_COLUMNS)
        self.dimensions = {
            name: ParquetTable(spark, f"{path}/dim_{name}")
            for name in _FOREIGN_KEYS.values()
        }

    def build(
        self, valid_trips: DataFrame, zones: DataFrame, code_labels: DataFrame
    ) -> None:
        """Overwrite all six tables and check that each foreign key matches exactly one row.

        Zone and code dimensions contain every lookup value plus a row for null. Values that appear
        only in trips are added with the label ``unknown``.
        """
        self.facts.overwrite(
            _build_fact_table(valid_trips).hint("rebalance", *PERIOD_COLUMNS)
        )
        fact_keys = materialize(self._references(), "references").frame

        def get_fact_keys(dimension: str) -> DataFrame:
            return fact_keys.filter(col("dimension") == dimension).select("key")

        self.dimensions["date"].overwrite(_build_date_dimension(get_fact_keys("date")))
        zone_lookup = zones.select(
            _key("zone_id").alias("key"), "zone_name", "district"
        )
        self.dimensions["zone"].overwrite(
            _build_dimension(zone_lookup, get_fact_keys("zone"), "zone_name")
        )
        for name, column in _CODE_DIMENSIONS.items():
            code_lookup = code_labels.filter(col("code_field") == column).select(
                _key("code_value").alias("key"), col("code_label").alias("label")
            )
            self.dimensions[name].overwrite(
                _build_dimension(code_lookup, get_fact_keys(name), "label")
            )
        self._check(fact_keys)

    def described_trips(self) -> DataFrame:
        """Return one row per fact, with foreign keys replaced by dimension attributes."""
        trips = self.facts.read()
        for foreign_key, dimension in _FOREIGN_KEYS.items():
            role = foreign_key.removesuffix("_key")
            dimension_df = self.dimensions[dimension].read().alias(role)
            trips = trips.join(dimension_df, col(foreign_key) == col(f"{role}.key"))
        return trips.selectExpr(
            *("trip_id", "date.trip_date", "date.weekday", "date.day_part"),
            *(
                f"{prefix}_zone.{name} AS {prefix}_{name}"
                for prefix in ("pickup", "dropoff")
                for name in ("zone_name", "district")
            ),
            *(f"{name}.label AS {name}_label" for name in _CODE_DIMENSIONS),
            *_MEASURES,
        )

    def _references(self) -> DataFrame:
        """Return the distinct ``(dimension, key)`` pairs referenced by the fact table."""
        pairs = ", ".join(
            f"'{dimension}', {key}" for key, dimension in _FOREIGN_KEYS.items()
        )
        unpivot_expr = f"stack({len(_FOREIGN_KEYS)}, {pairs}) AS (dimension, key)"
        return self.facts.read().selectExpr(unpivot_expr).distinct()

    def _check(self, fact_keys: DataFrame) -> None:
        dimension_keys = [
            table.read().select(lit(name), "key", lit(1))
            for name, table in self.dimensions.items()
        ]
        violation = (
            reduce(
                DataFrame.union, dimension_keys, fact_keys.withColumn("members", lit(0))
            )
            .groupBy("dimension", "key")
            .agg(
                F.sum("members").alias("members"),
                (F.min("members") == 0).alias("is_used"),
            )
            .filter("is_used AND members != 1")
            .first()
        )
        if violation:
            raise ReferentialIntegrityError(
                f"the {violation.dimension} dimension has {violation.members} members {violation.key}"
            )


def _key(value: Column | str) -> Column:
    return coalesce(concat(value), lit(MISSING))


def _build_fact_table(valid_trips: DataFrame) -> DataFrame:
    return valid_trips.select(
        "trip_id",
        _key(unix_seconds(utc.hour_start(PICKUP))).alias("date_key"),
        *(
            _key(f"{prefix}_zone_id").alias(f"{prefix}_zone_key")
            for prefix in ("pickup", "dropoff")
        ),
        *(
            _key(column).alias(f"{name}_key")
            for name, column in _CODE_DIMENSIONS.items()
        ),
        *_MEASURES,
        *PERIOD_COLUMNS,
    )


def _build_date_dimension(fact_keys: DataFrame) -> DataFrame:
    hour_start = timestamp_seconds(col("key").cast("long"))
    return fact_keys.select(
        "key",
        utc.date(hour_start).alias("trip_date"),
        utc.weekday(hour_start).alias("weekday"),
        utc.hour(hour_start).alias("hour"),
        day_part(hour_start).alias("day_part"),
    )


def _build_dimension(
    lookup: DataFrame, fact_keys: DataFrame, label_column: str
) -> DataFrame:
    null_member = fact_keys.sparkSession.range(1, numPartitions=1).select(lit(MISSING))
    unmatched_keys = fact_keys.union(null_member).subtract(lookup.select("key"))
    label = when(col("key") == MISSING, MISSING).otherwise(UNKNOWN)
    inferred_members = unmatched_keys.withColumn(label_column, label)
    return lookup.unionByName(inferred_members, allowMissingColumns=True).distinct()
