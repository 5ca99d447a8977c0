"""Helpers for joining, filtering and aggregating rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    max_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.sources.scratch import Materialized, materialize

# With a few numeric columns, a hash table of this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000
_MAX_HOT_KEYS = 100_000
_MIN_HOT_KEY_ROWS = 100
_SAMPLES_PER_HOT_KEY = 4


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``rows`` is within the limit; otherwise the join shuffles."""
    return broadcast(df) if rows <= MAX_BROADCAST_ROWS else df


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join. Each join key appears once in the output."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_skewed_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    salt: str,
    uses: str | None = None,
) -> DataFrame:
    """Left-join rows to a narrow lookup table with one row per ``key``, handling key skew.

    ``uses`` names the ``lookup_df`` column with each key's row count; if omitted, it is computed.
    A hot key accounts for more than 1/100,000 of the total count, so there are fewer than 100,000
    hot keys and they are broadcast. Their rows still pass through the shuffle join for the cold
    keys, salted with the ``salt`` column to avoid skew.
    """
    if uses is None:
        counted_df = lookup_df.join(
            rows.groupBy(key).agg(count("*").alias("_uses")), key
        )
        return join_skewed_lookup(rows, counted_df, key, salt=salt, uses="_uses").drop(
            "_uses"
        )

    lookup = materialize(
        lookup_df, "lookup", uses=zeroifnull(F.sum(uses)), most=F.max(uses)
    )
    hot_threshold = max(lookup.measures["uses"] // _MAX_HOT_KEYS, _MIN_HOT_KEY_ROWS)
    if (lookup.measures["most"] or 0) <= hot_threshold:
        return rows.join(lookup.frame, key, "left")

    is_hot = col(uses) > hot_threshold
    value_columns = [name for name in lookup_df.columns if name != key]
    hot_df = lookup.frame.filter(is_hot).select(
        key, struct(*value_columns).alias("_hot")
    )
    cold_df = lookup.frame.filter(~is_hot).select(
        col(key).alias("_cold_key"),
        xxhash64(key).alias("_route"),
        struct(*value_columns).alias("_cold"),
    )
    needs_match = col("_hot").isNull() & col(key).isNotNull()
    shuffle_key = when(needs_match, xxhash64(key)).otherwise(xxhash64(key, salt))
    joined_df = rows.join(broadcast(hot_df), key, "left").join(
        cold_df, (shuffle_key == col("_route")) & (col(key) == col("_cold_key")), "left"
    )
    matched_values = coalesce("_hot", "_cold")
    return joined_df.select(
        *rows.columns, *(matched_values[name].alias(name) for name in value_columns)
    )


def with_min_per_key(
    rows: Materialized, key: str, value: Column, output_column: str
) -> DataFrame:
    """Add the minimum of a narrow ``value`` per non-nullable ``key``, shuffling rows at most once.

    Likely hot keys (see :func:`join_skewed_lookup`) are aggregated and broadcast, and the rest use
    a window function. Hot keys are detected by sampling, which affects task balance but never the
    result.
    """
    hot_threshold = max(rows.rows // _MAX_HOT_KEYS, _MIN_HOT_KEY_ROWS)
    sample_df = rows.frame.select(key).sample(
        fraction=_SAMPLES_PER_HOT_KEY / hot_threshold, seed=0
    )
    frequent_keys_df = (
        sample_df.groupBy(key).count().filter(col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    hot_keys = materialize(frequent_keys_df.select(key), "hot-keys")
    hot_min_df = (
        having_key_in(rows.frame, hot_keys, key)
        .groupBy(key)
        .agg(F.min(value).alias(output_column))
    )
    hot_lookup_df = broadcast_if_small(
        materialize(hot_min_df, "least").frame, hot_keys.rows
    )
    cold_df = rows.frame.join(
        broadcast_if_small(hot_keys.frame, hot_keys.rows), key, "left_anti"
    )
    windowed_df = cold_df.withColumn(
        output_column, F.min(value).over(Window.partitionBy(key))
    )
    return windowed_df.unionByName(rows.frame.join(hot_lookup_df, key))


def having_key_in(rows: DataFrame, wanted: Materialized, key: str) -> DataFrame:
    """Semi-join ``rows`` to the materialized table ``wanted`` on a narrow ``key``."""
    keys_df = wanted.frame.select(key)
    can_broadcast = wanted.rows <= MAX_BROADCAST_ROWS
    return rows.join(
        broadcast(keys_df) if can_broadcast else keys_df.distinct(), key, "left_semi"
    )


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key according to ``order_by``.

    Partial aggregation means each task shuffles one row per key, however many rows the key has.
    """
    payload = struct(*(name for name in rows.columns if name not in keys))
    last_df = rows.groupBy(*keys).agg(
        max_by(payload, struct(*order_by)).alias("_chosen")
    )
    return last_df.select(*keys, "_chosen.*").select(*rows.columns)
