"""Test the skew-resistant operators against brute-force results on data with one hot key."""

import statistics
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from math import inf
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from farelake.analytics.clipping import clip_durations
from farelake.analytics.network import FOLLOW_PROBABILITY, fastest_paths, flow_rank
from farelake.operators.components import connected_components
from farelake.operators.keyed import join_skewed_lookup, with_min_per_key
from farelake.operators.quantiles import continuous_median, quantile, with_ranks
from farelake.operators.running import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
    with_exclusive_prefix_sum,
)
from farelake.quality.related_trips import match_refunds, cluster_near_duplicates
from farelake.schema import BIGINT, DOUBLE, ROUTE_COLUMNS, schema_of
from farelake.sources.scratch import materialize, create_local_dataframe
from farelake.sources.tables import read_valid_trips
from tests.builders import (
    utc_timestamp,
    frame,
    square,
    make_trip,
    make_trips_df,
    make_valid_trips_df,
    make_zone,
)
from tests.comparing import collect_sorted_tuples


def make_numeric_df(spark, rows, **column_types):
    return create_local_dataframe(spark, rows, schema_of(column_types))


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize("min_slice_rows", [20, 10_000])
def test_running_aggregates_are_independent_of_slice_size(
    spark, configure, min_slice_rows
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = Random(1)
    keys = [1] * 900 + [None] * 200 + [rng.randrange(2, 60) for _ in range(100)]
    rows = [
        (key, position, rng.choice([None, *range(999)]))
        for position, key in enumerate(keys)
    ]
    value_col = col("value")
    result_df = with_running_aggregates(
        make_numeric_df(
            spark, rng.sample(rows, len(rows)), key=BIGINT, place=BIGINT, value=BIGINT
        ),
        ["key"],
        ["place"],
        min_slice_rows=min_slice_rows,
        highest=max_before(value_col),
        lowest=min_after(value_col),
        large=count_before(value_col > 500),
    )

    expected = []
    for key, group in group_by_key((key, rest) for key, *rest in rows).items():
        for index, (position, value) in enumerate(group):
            preceding = [x for _, x in group[:index] if x is not None]
            following = [x for _, x in group[index + 1 :] if x is not None]
            extrema = max(preceding, default=None), min(following, default=None)
            expected.append(
                (key, position, value, *extrema, sum(x > 500 for x in preceding))
            )
    actual = collect_sorted_tuples(result_df.withColumn("task", spark_partition_id()))
    assert Counter(row[:-1] for row in actual) == Counter(expected)
    hot_key_partitions = {row[-1] for row in actual if row[0] == 1}
    assert (len(hot_key_partitions) > 1) == (min_slice_rows == 20)


def test_exclusive_prefix_sum_spans_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = Random(1).choices(range(-5, 9), k=500)
    df = make_numeric_df(spark, enumerate(values), place=BIGINT, value=BIGINT)
    result_df = with_exclusive_prefix_sum(df, ["place"], col("value"), "before")
    assert collect_sorted_tuples(result_df) == list(
        zip(range(500), values, accumulate(values, initial=0))
    )


def test_skewed_lookup_join_spreads_hot_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    keys = [1] * 600 + [2, 2, 3, None]
    skewed_df = make_numeric_df(spark, enumerate(keys), row=BIGINT, key=BIGINT)
    value_by_key = {1: 10, 2: 20, 4: 40}
    lookup_df = make_numeric_df(spark, value_by_key.items(), key=BIGINT, value=BIGINT)
    joined_df = join_skewed_lookup(skewed_df, lookup_df, "key", salt="row").withColumn(
        "task", spark_partition_id()
    )
    actual = collect_sorted_tuples(joined_df, "row", "value", "task")
    assert [value for _, value, _ in actual] == [value_by_key.get(key) for key in keys]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 200


def test_min_per_key_handles_hot_and_regular_keys(spark):
    rng = Random(4)
    keys = [1] * 1_000 + [2] * 90 + [rng.randrange(3, 900) for _ in range(2_000)]
    rows = [(key, rng.randrange(10**6)) for key in keys]
    materialized = materialize(
        make_numeric_df(spark, rows, key=BIGINT, value=BIGINT).repartition(8), "rows"
    )
    result_df = with_min_per_key(materialized, "key", col("value"), "least")
    actual = collect_sorted_tuples(result_df.withColumn("task", spark_partition_id()))
    min_by_key = {key: min(values) for key, values in group_by_key(rows).items()}
    assert Counter(row[:3] for row in actual) == Counter(
        (*row, min_by_key[row[0]]) for row in rows
    )
    assert (
        max(
            Counter(
                partition_id for key, *_, partition_id in actual if key == 1
            ).values()
        )
        < 1_000
    )


def test_quantiles_from_value_counts_match_numpy(spark):
    rng = Random(2)
    rows = [(rng.choice([1, 1, 2, None]), rng.randrange(40)) for _ in range(500)] + [
        (3, 7)
    ]
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    counts_df = (
        make_numeric_df(spark, rows, key=BIGINT, value=BIGINT)
        .groupBy("key", "value")
        .count()
    )
    quantile_exprs = [quantile("value", probability) for probability in probabilities]
    result_df = (
        with_ranks(counts_df, ["key"], "value").groupBy("key").agg(*quantile_exprs)
    )
    actual = {key: values for key, *values in result_df.collect()}
    for key, values in group_by_key(rows).items():
        assert actual.pop(key) == pytest.approx(np.quantile(values, probabilities))
    assert not actual


def test_continuous_median_is_exact(spark):
    rng = Random(3)
    groups = {
        1: [rng.gauss(0, 1e-4) for _ in range(400)],
        2: [rng.lognormvariate(0, 9) for _ in range(101)],
        3: [-5.0, 1e9],
        4: [1.0, inf, inf],
        None: [0.0, -0.0, 0.0, 2.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = continuous_median(
        make_numeric_df(spark, rows, key=BIGINT, value=DOUBLE), ["key"], "value"
    )
    expected = {key: statistics.median(values) for key, values in groups.items()}
    assert dict(collect_sorted_tuples(result_df, "key", "median")) == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, links_per_task
):
    nodes = Random(4).sample(range(-5_000, 5_000), 703)
    chain = nodes[:400]
    star = nodes[400:700]
    pair = nodes[700:702]
    self_loop = nodes[702:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair,
        self_loop * 2,
    ]
    components_df = connected_components(
        make_numeric_df(spark, edges, a=BIGINT, b=BIGINT), links_per_task
    )
    actual = group_by_key(collect_sorted_tuples(components_df, "component", "node"))
    assert sorted(actual.values()) == sorted(
        map(sorted, [chain, star, pair, self_loop])
    )


def test_heavily_duplicated_trip_does_not_cause_join_explosion(spark):
    num_copies = 200_000
    duplicates_df = make_trips_df(spark, make_trip(0)).withColumn(
        "trip_id", explode(sequence(lit(1).cast("bigint"), lit(num_copies)))
    )
    clusters_df = (
        cluster_near_duplicates(duplicates_df)
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert collect_sorted_tuples(clusters_df) == [(1, num_copies, num_copies)]

    sign = when(col("trip_id") > num_copies // 2, -1).otherwise(1)
    refunds_df = match_refunds(
        duplicates_df.withColumn("total_amount", col("total_amount") * sign)
    )
    id_offsets_df = refunds_df.groupBy(
        col("refund_trip_id") - col("charge_trip_id")
    ).count()
    assert collect_sorted_tuples(id_offsets_df) == [(num_copies // 2, num_copies // 2)]


def test_clipping_keeps_duration_at_exactly_three_standard_deviations(spark):
    trips = [make_trip(trip_id, seconds=61) for trip_id in range(9)] + [
        make_trip(9, seconds=977)
    ]
    assert collect_sorted_tuples(
        clip_durations(make_valid_trips_df(spark, trips)), "kept_trips"
    ) == [(10,)]


def test_fastest_paths_prefers_multi_hop_path_over_slower_direct_route(spark):
    legs = [(1, 2, 60), (2, 3, 120), (3, 4, 60), (1, 4, 600)] * 3
    trips = [
        make_trip(0, seconds=duration, pickup_zone_id=src, dropoff_zone_id=dst)
        for src, dst, duration in legs
    ]
    zones_df = frame(
        spark,
        "zones",
        [make_zone(zone_id, square(zone_id, 0)) for zone_id in range(1, 5)],
    )
    paths_df = fastest_paths(make_valid_trips_df(spark, trips), zones_df).filter(
        "from_zone_id = 1"
    )
    assert collect_sorted_tuples(paths_df) == [
        (1, 2, 1, 1),
        (1, 3, 3, None),
        (1, 4, 4, 10),
    ]


def reference_stationary_distribution(routes):
    """Return each zone's departures, arrivals and stationary probability using a dense transition matrix."""
    zones = sorted({zone for route in routes for zone in route})
    trip_counts = np.zeros((len(zones), len(zones)))
    for src, dst in routes:
        trip_counts[zones.index(src), zones.index(dst)] += 1
    transitions = (
        FOLLOW_PROBABILITY
        * trip_counts
        / np.maximum(trip_counts.sum(axis=1, keepdims=True), 1)
    )
    transitions += (1 - transitions.sum(axis=1, keepdims=True)) / len(zones)
    probabilities = np.linalg.matrix_power(transitions, 1_000)[0]
    return np.column_stack(
        [zones, trip_counts.sum(axis=1), trip_counts.sum(axis=0), probabilities]
    )


def test_flow_rank_matches_stationary_distribution(spark, awkward_dir):
    valid_df = read_valid_trips(spark, awkward_dir)
    expected = reference_stationary_distribution(
        collect_sorted_tuples(valid_df.select(*ROUTE_COLUMNS).dropna())
    )
    np.testing.assert_allclose(
        collect_sorted_tuples(flow_rank(valid_df)), expected, rtol=1e-9
    )


def test_flow_rank_handles_self_loops_and_dangling_nodes(spark):
    routes = [(1, 1), (1, 2), (2, 1), (4, 1), *[(1, 3), (2, 3)] * 12]
    trips = [
        make_trip(0, pickup_zone_id=src, dropoff_zone_id=dst) for src, dst in routes
    ]
    result_df = flow_rank(make_valid_trips_df(spark, trips))
    np.testing.assert_allclose(
        collect_sorted_tuples(result_df),
        reference_stationary_distribution(routes),
        rtol=1e-9,
    )
