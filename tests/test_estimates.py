"""Test that sketches and samples stay within their error bounds relative to exact results."""

import math

import numpy as np
import pytest

from farelake.analytics import queries
from farelake.analytics.estimates import stratified_sample
from farelake.plans.queries import silver_compaction
from farelake.sources.tables import read_valid_trips
from tests.comparing import as_pandas, run_spec, collect_sorted_tuples

STRATUM_COLUMNS = ["year", "month", "day_part"]


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    estimates = as_pandas(
        queries.approx_duration_percentiles(spark, data_dir), STRATUM_COLUMNS
    )
    groups = (
        run_spec("valid_history", data_dir)
        .groupby(STRATUM_COLUMNS)
        .trip_duration_minutes
    )
    assert estimates.trips.to_dict() == groups.size().to_dict()
    for stratum, durations in groups:
        size = len(durations)
        for percentile in (50, 90, 99):
            estimate = estimates.loc[stratum, f"p{percentile}_minutes"]
            ranks = np.flatnonzero(np.sort(durations) == estimate) + 1
            assert np.abs(ranks - size * percentile / 100).min() <= 0.001 * size + 1


def test_silver_row_count_is_estimated_within_one_percent(spark, data_dir):
    estimates = as_pandas(
        queries.approx_silver_size(spark, data_dir), ["year", "month"]
    )
    pickups = run_spec("drop_incomplete", data_dir).tpep_pickup_datetime
    complete_counts = pickups.groupby([pickups.dt.year, pickups.dt.month]).size()
    distinct_counts = (
        run_spec("build_silver", data_dir).groupby(["year", "month"]).size()
    )
    assert estimates.complete_rows.to_dict() == complete_counts.to_dict()
    assert (
        (estimates.estimated_rows - distinct_counts).abs()
        <= np.maximum(0.01 * distinct_counts, 2)
    ).all()
    assert estimates.estimated_rows.between(1, estimates.complete_rows).all()


def test_active_cabs_are_estimated_within_five_percent(spark, data_dir):
    keys = ["pickup_zone_id", "year", "month"]
    estimates = as_pandas(queries.approx_active_cabs(spark, data_dir), keys)
    groups = run_spec("valid_history", data_dir).dropna(subset="cab_id").groupby(keys)
    assert estimates.trips.to_dict() == groups.size().to_dict()
    assert estimates.active_days.to_dict() == groups.trip_date.nunique().to_dict()
    cab_counts = groups.cab_id.nunique().to_numpy()
    assert (
        (estimates.estimated_cabs - cab_counts).abs()
        <= np.maximum(0.05 * cab_counts, 2)
    ).all()


def test_sample_has_expected_size_and_distribution_per_stratum(spark, data_dir):
    sample = as_pandas(queries.stratified_trip_sample(spark, data_dir), ["trip_id"])
    samples_by_stratum = dict(iter(sample.groupby(STRATUM_COLUMNS)))
    strata = (
        run_spec("valid_history", data_dir)
        .set_index("trip_id")
        .groupby(STRATUM_COLUMNS)
    )
    assert set(samples_by_stratum) == set(strata.groups)
    for stratum, trips in strata:
        sampled_trips = trips.loc[samples_by_stratum[stratum].index]
        expected_size = math.ceil(len(trips) / 100)
        assert len(sampled_trips) == expected_size
        assert samples_by_stratum[stratum].weight.sum() == pytest.approx(len(trips))
        for column in ("trip_duration_minutes", "pickup"):
            population, sample_values = np.sort(trips[column]), np.sort(
                sampled_trips[column]
            )
            ecdfs = [
                np.searchsorted(values, population, "right") / len(values)
                for values in (population, sample_values)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 3 / math.sqrt(expected_size)


def test_sample_depends_on_seed_but_not_row_order(spark, sample_dir):
    valid_df = read_valid_trips(spark, sample_dir)
    baseline_sample = collect_sorted_tuples(stratified_sample(valid_df, seed=1))
    assert (
        collect_sorted_tuples(
            stratified_sample(valid_df.repartition(7, "cab_id"), seed=1)
        )
        == baseline_sample
    )
    assert collect_sorted_tuples(stratified_sample(valid_df, seed=2)) != baseline_sample


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, awkward_dir
):
    report = as_pandas(silver_compaction(spark, awkward_dir), ["year", "month"])
    trips = run_spec("silver_scan", awkward_dir)
    trips_by_month = trips.assign(day=trips.tpep_pickup_datetime.dt.day).groupby(
        ["year", "month"]
    )
    assert (
        report.row_count.to_dict()
        == report.distinct_trips.to_dict()
        == trips_by_month.size().to_dict()
    )
    assert report.valid_trips.to_dict() == trips_by_month.is_valid.sum().to_dict()
    assert report.files_before.to_dict() == trips_by_month.day.nunique().to_dict()
    assert (report.files_after == 1).all()
