"""Approximate aggregations and sampling, at a fraction of the cost of exact queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    least,
    lit,
    month,
    percentile_approx,
    pmod,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    year,
)

from farelake.functions import utc
from farelake.operators import cleaning
from farelake.operators.enrichment import with_partition_keys
from farelake.schema import PERIOD_COLUMNS, PICKUP
from farelake.sources.scratch import materialize

PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}
PERCENTILE_ACCURACY = 10_000

# A HyperLogLog (HLL) sketch with 2 ** n registers has a standard error of about 1.04 / sqrt(2 ** n).
ROW_SKETCH_BITS = 19
CAB_SKETCH_BITS = 14

_SKETCH_MERGE_GROUPS = 64
_DRAW_BUCKETS = 1024
_DRAW_BITS = 53


def duration_percentiles(valid_trips: DataFrame) -> DataFrame:
    """Estimate duration percentiles per month and day part, with at most 0.01% rank error."""
    estimates = percentile_approx(
        "trip_duration_minutes", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        valid_trips.groupBy(*PERIOD_COLUMNS, "day_part")
        .agg(count("*").alias("trips"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("estimates")
    )


def silver_size(bronze_trips: DataFrame) -> DataFrame:
    """Count complete Bronze rows per month and estimate the row count after deduplication.

    Only sketches are shuffled, not rows. They are merged in two stages, so no single task has to
    fetch all sketches for a month.
    """
    complete_trips = cleaning.drop_incomplete(cleaning.to_typed_records(bronze_trips))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        *complete_trips.columns, *(isnull(name) for name in complete_trips.columns)
    )
    merge_group = pmod(spark_partition_id(), _SKETCH_MERGE_GROUPS)
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        with_partition_keys(complete_trips)
        .select(
            *PERIOD_COLUMNS, row_hash.alias("identity"), merge_group.alias("merger")
        )
        .groupBy(*PERIOD_COLUMNS, "merger")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("identity", ROW_SKETCH_BITS).alias("sketch"),
        )
        .groupBy(*PERIOD_COLUMNS)
        .agg(
            F.sum("rows").alias("complete_rows"),
            least(estimate, F.sum("rows")).alias("estimated_rows"),
        )
    )


def daily_cab_sketches(valid_trips: DataFrame) -> DataFrame:
    """Return the trip count and an HLL sketch of cab ids (max 16 KB) per pickup zone and day."""
    return (
        valid_trips.filter(
            col("cab_id").isNotNull() & col("pickup_zone_id").isNotNull()
        )
        .groupBy("pickup_zone_id", utc.date(PICKUP).alias("trip_date"))
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg("cab_id", CAB_SKETCH_BITS).alias("cabs"),
        )
    )


def monthly_active_cabs(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cabs per zone and month using only :func:`daily_cab_sketches` output."""
    estimate = hll_sketch_estimate(hll_union_agg("cabs"))
    return sketches.groupBy(
        "pickup_zone_id",
        year("trip_date").alias("year"),
        month("trip_date").alias("month"),
    ).agg(
        F.sum("trips").alias("trips"),
        count("*").cast("int").alias("active_days"),
        least(estimate, F.sum("trips")).alias("estimated_cabs"),
    )


def stratified_sample(
    valid_trips: DataFrame, one_in_n: int = 100, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(trips / one_in_n)`` trips from each month and day part.

    Each trip's id and the seed are hashed to a sample key, and the lowest keys in each stratum are
    selected. A fine-grained histogram of the keys locates the cutoff bucket. Only buckets up to the
    cutoff are shuffled, and each is ranked independently, which avoids sorting a whole stratum.
    """
    strata_cols = [*PERIOD_COLUMNS, "day_part"]
    sample_key = (
        shiftrightunsigned(xxhash64("trip_id", lit(seed)), 64 - _DRAW_BITS)
        / 2**_DRAW_BITS
    )
    # Keys above twice the sampling rate are only selected in tiny strata, so they share one bucket.
    bucket = least(
        floor(sample_key * (_DRAW_BUCKETS * one_in_n / 2)), lit(_DRAW_BUCKETS)
    )
    bucketed_trips = valid_trips.select(
        "trip_id",
        *strata_cols,
        "trip_duration_minutes",
        sample_key.alias("draw"),
        bucket.alias("bucket"),
    )

    window = Window.partitionBy(*strata_cols)
    stratum_size = F.sum("count").over(window)
    running_count = F.sum("count").over(window.orderBy("bucket"))
    quotas = (
        bucketed_trips.groupBy(*strata_cols, "bucket")
        .count()
        .withColumns(
            {
                "size": stratum_size,
                "wanted": ceil(stratum_size / one_in_n),
                "through": running_count,
            }
        )
        .filter(col("through") >= col("wanted"))
        .groupBy(*strata_cols)
        .agg(
            F.min("bucket").alias("last_bucket"),
            F.max(col("wanted") - col("through") + col("count")).alias(
                "from_last_bucket"
            ),
            F.max(col("size") / col("wanted")).alias("weight"),
        )
    )
    rank = row_number().over(
        Window.partitionBy(*strata_cols, "bucket").orderBy("draw", "trip_id")
    )
    last_bucket = col("last_bucket")
    return (
        bucketed_trips.join(materialize(quotas, "sample-quotas").frame, strata_cols)
        .filter(col("bucket") <= last_bucket)
        .withColumn("place", rank)
        .filter(
            (col("bucket") < last_bucket) | (col("place") <= col("from_last_bucket"))
        )
        .select("trip_id", *strata_cols, "trip_duration_minutes", "weight")
    )
