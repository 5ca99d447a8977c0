"""Cross-record checks on a cab's trips: refunds, overlaps and near-duplicates from retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    count,
    exists,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    unix_seconds,
    xxhash64,
)

from farelake.functions.numbers import is_finite
from farelake.operators.components import find_adjacent_cells, with_component
from farelake.operators.keyed import broadcast_if_small, join_skewed_lookup
from farelake.operators.running import count_before, max_before, with_running_aggregates
from farelake.schema import DROPOFF, PICKUP
from farelake.sources.scratch import materialize

RETRY_DRIFT_SECONDS = 5
_CELLS_PER_BUCKET = 100


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match refunds one-to-one to charges with the same cab, timestamps and absolute amount.

    Within each group, the n-th refund by ``trip_id`` matches the n-th charge. Including that row
    number in the join key keeps the cost linear regardless of the number of duplicates.
    """
    join_keys = ["cab_id", PICKUP, DROPOFF, "amount"]
    total = col("total_amount")
    is_refund = col("is_refund")
    payments = (
        trips.filter(is_finite(total) & (total != 0))
        .withColumns({"amount": F.abs(total), "is_refund": total < 0})
        .select("trip_id", *join_keys, "is_refund")
    )
    refunds = materialize(payments.filter(is_refund), "refunds")
    refund_keys = broadcast_if_small(
        refunds.frame.select(*join_keys).distinct(), refunds.rows
    )
    charges = materialize(
        payments.filter(~is_refund).join(refund_keys, join_keys, "left_semi"), "charges"
    )

    numbered_refunds, numbered_charges = (
        with_running_aggregates(
            side.frame, join_keys, ["trip_id"], row_count=side.rows, turn=count_before()
        )
        .withColumnRenamed("trip_id", id_column)
        .drop("is_refund")
        for side, id_column in (
            (refunds, "refund_trip_id"),
            (charges, "charge_trip_id"),
        )
    )
    matched = numbered_refunds.join(numbered_charges, [*join_keys, "turn"], "left")
    return matched.select("refund_trip_id", "cab_id", "amount", "charge_trip_id")


def find_overlapping_trips(valid_trips: DataFrame) -> DataFrame:
    """Return trips that start before an earlier trip by the same cab has ended.

    A running maximum over the preceding drop-off times avoids a pairwise self-join.
    """
    intervals = valid_trips.filter(col("cab_id").isNotNull()).select(
        "trip_id", "cab_id", *_get_epoch_second_columns()
    )
    # Bitwise NOT reverses the ID order, so ties resolve to the smallest trip_id.
    max_prior_dropoff = max_before(
        struct("dropoff", bitwise_not("trip_id").alias("reversed_id"))
    )
    with_running_max = with_running_aggregates(
        intervals, ["cab_id"], ["pickup", "trip_id"], latest=max_prior_dropoff
    )
    return with_running_max.filter(col("latest.dropoff") > col("pickup")).select(
        "trip_id",
        "cab_id",
        bitwise_not("latest.reversed_id").alias("earlier_trip_id"),
        (least("dropoff", "latest.dropoff") - col("pickup")).alias("overlap_seconds"),
    )


def cluster_near_duplicates(
    trips: DataFrame, drift_seconds: int = RETRY_DRIFT_SECONDS
) -> DataFrame:
    """Cluster near-duplicate trips using connected components.

    Two trips are connected if they share a cab and total, and their pickup and drop-off times each
    differ by at most ``drift_seconds``. Trips are binned on a pickup/drop-off time grid whose
    square cells are small enough that all trips in a cell are connected. Only adjacent cells need
    comparing, and each has a bounded number of distinct timestamps, so the cost stays linear
    regardless of how often a trip was retried.
    """
    group_keys = ["cab_id", "total_amount"]
    cell_keys = [*group_keys, "cell_x", "cell_y"]
    intervals = trips.filter(
        col("cab_id").isNotNull() & is_finite("total_amount")
    ).select("trip_id", *group_keys, *_get_epoch_second_columns())
    binned_trips = intervals.withColumns(
        {
            "cell_x": floor(col("pickup") / (drift_seconds + 1)),
            "cell_y": floor(col("dropoff") / (drift_seconds + 1)),
        }
    )
    cells = materialize(
        binned_trips.groupBy(*cell_keys).agg(
            F.min("trip_id").alias("node"),
            count("*").alias("trips"),
            collect_set(struct("pickup", "dropoff")).alias("times"),
        ),
        "retry-cells",
    ).frame

    def is_within_drift(left: Column, right: Column) -> Column:
        time_diffs = [
            F.abs(left[field] - right[field]) for field in ("pickup", "dropoff")
        ]
        return greatest(*time_diffs) <= drift_seconds

    candidate_cells = materialize(_drop_isolated_cells(cells), "retry-suspects").frame
    edges = (
        find_adjacent_cells(candidate_cells, *group_keys)
        .filter(
            exists(
                "one.times",
                lambda a: exists("other.times", lambda b: is_within_drift(a, b)),
            )
        )
        .select(col("one.node").alias("a"), col("other.node").alias("b"))
    )
    labelled_cells = with_component(candidate_cells.drop("times"), edges)
    clusters = labelled_cells.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.sum("trips").alias("cluster_size"),
        count("*").alias("cells"),
    )
    join_key = struct(*cell_keys).alias("cell")
    clustered = (
        join_skewed_lookup(
            labelled_cells, clusters, "component", salt="node", uses="cells"
        )
        .filter(col("cluster_size") > 1)
        .select(join_key, "trips", "cluster_id", "cluster_size")
    )
    members = join_skewed_lookup(
        binned_trips.select("trip_id", join_key),
        clustered,
        "cell",
        salt="trip_id",
        uses="trips",
    )
    return members.select("trip_id", "cluster_id", "cluster_size").dropna(
        subset="cluster_id"
    )


def _drop_isolated_cells(cells: DataFrame) -> DataFrame:
    """Drop cells that hold the only trip in their pickup-time bucket, which prunes most cells.

    Cells on a bucket boundary are kept because they may be adjacent to a cell in another bucket.
    """
    bucket_key = xxhash64(
        "cab_id", "total_amount", floor(col("cell_x") / _CELLS_PER_BUCKET)
    )
    bucketed_cells = cells.withColumn("slot", bucket_key)
    shared_buckets = (
        bucketed_cells.groupBy("slot")
        .agg((F.sum("trips") > 1).alias("is_shared"))
        .filter("is_shared")
    )
    is_boundary_cell = pmod(col("cell_x") + 1, lit(_CELLS_PER_BUCKET)) < 2
    flagged_cells = bucketed_cells.join(shared_buckets, "slot", "left")
    return flagged_cells.filter(col("is_shared") | is_boundary_cell).select(
        *cells.columns
    )


def _get_epoch_second_columns() -> list[Column]:
    return [
        unix_seconds(PICKUP).alias("pickup"),
        unix_seconds(DROPOFF).alias("dropoff"),
    ]
