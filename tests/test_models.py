"""Test model accuracy on held-out trips and check for data leakage."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from farelake.functions import utc
from farelake.models import queries
from farelake.models.additive import fit_additive
from farelake.models.anomalies import anomaly_scores
from farelake.models.forecast import forecast_zone_demand
from farelake.models.hotspots import find_pickup_hotspots
from farelake.models.predictions import predict_durations, predict_tips
from farelake.models.tariff import fit_monthly_tariff
from farelake.operators.spatial import get_finite_vertices
from farelake.schema import DOUBLE, DROPOFF, INT, PICKUP, schema_of
from farelake.sources.scratch import create_local_dataframe
from farelake.sources.tables import read_table, read_valid_trips
from tests.builders import (
    utc_timestamp,
    frame,
    square,
    make_trip,
    make_valid_trips_df,
    make_zone,
)
from tests.comparing import (
    as_pandas,
    assert_same_table,
    run_spec,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_additive_model_matches_ridge_regression_on_one_hot_features(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=200)
    a = rng.integers(3, size=200)
    b = rng.integers(4, size=200)
    y = 2 * x + a - (b == 1) + rng.normal(size=200)
    rows = sorted(zip(x.tolist(), a.tolist(), b.tolist(), y.tolist()))
    train_df = create_local_dataframe(
        spark, rows, schema_of({"x": DOUBLE, "a": INT, "b": INT, "y": DOUBLE})
    )
    model = fit_additive(train_df, "y", ["x"], {"a": 3, "b": 5}, prior_rows=4)

    design_matrix = np.column_stack([np.ones(200), x, np.eye(3)[a], np.eye(5)[b]])
    weights = np.linalg.solve(
        design_matrix.T @ design_matrix + np.diag([0, 0, *[4] * 8]), design_matrix.T @ y
    )
    actual = collect_sorted_tuples(train_df.select("x", model.alias("prediction")))
    np.testing.assert_allclose(
        actual, sorted(zip(x, design_matrix @ weights)), atol=1e-4
    )


def test_duration_model_outperforms_median_baseline(spark, data_dir):
    predictions = as_pandas(queries.duration_prediction(spark, data_dir), ["trip_id"])
    trips = run_spec("valid_history", data_dir).query("trip_duration_minutes <= 180")
    is_train = trips.trip_date < queries.TRAIN_UNTIL
    assert set(predictions.index) == set(trips[~is_train].trip_id)
    model_mae = (
        (predictions.predicted_minutes - predictions.actual_minutes).abs().mean()
    )
    baseline_mae = (
        (trips[is_train].trip_duration_minutes.median() - predictions.actual_minutes)
        .abs()
        .mean()
    )
    assert model_mae <= 0.55 * baseline_mae


def test_tip_probabilities_meet_auc_threshold_and_are_calibrated(spark, data_dir):
    predictions = as_pandas(queries.tip_prediction(spark, data_dir), ["trip_id"])
    n_positive = predictions.tipped.sum()
    n_negative = (~predictions.tipped).sum()
    u_statistic = (
        predictions.tip_probability.rank()[predictions.tipped].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.62
    assert predictions.tip_probability.mean() == pytest.approx(
        predictions.tipped.mean(), abs=0.05
    )


def test_predictions_stay_in_range_on_edge_case_trips(spark, awkward_dir):
    durations = as_pandas(queries.duration_prediction(spark, awkward_dir), ["trip_id"])
    tips = as_pandas(queries.tip_prediction(spark, awkward_dir), ["trip_id"])
    demand = queries.zone_demand_forecast(spark, awkward_dir).toArrow().to_pandas()
    assert (
        len(durations)
        and durations.predicted_minutes.between(0, np.inf, "neither").all()
    )
    assert len(tips) and tips.tip_probability.between(0, 1).all()
    assert len(demand) and demand.forecast_trips.between(0, np.inf, "left").all()


@pytest.mark.parametrize("predict", [predict_durations, predict_tips])
def test_holdout_outcomes_do_not_leak_into_predictions(spark, awkward_dir, predict):
    valid_df = read_valid_trips(spark, awkward_dir)
    is_holdout = col(PICKUP) >= utc.midnight(queries.TRAIN_UNTIL)
    overrides = {
        DROPOFF: col(PICKUP),
        "trip_duration_minutes": col("trip_duration_minutes") + 1,
        "tip_amount": 1.5 - col("tip_amount"),
        "total_amount": lit(99.0),
        "payment_type": lit(2),
    }
    perturbed_df = valid_df.withColumns(
        {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    expected_df, actual_df = (
        predict(trips_df, queries.TRAIN_UNTIL) for trips_df in (valid_df, perturbed_df)
    )
    assert_same_table(
        expected_df.drop("actual_minutes", "tipped"),
        actual_df.drop("actual_minutes", "tipped"),
    )
    assert predict(valid_df.where(is_holdout), queries.TRAIN_UNTIL).count() == 0


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    keys = ["pickup_zone_id", "trip_date"]
    result = as_pandas(queries.zone_demand_forecast(spark, data_dir), keys)
    counts = run_spec("valid_history", data_dir).groupby(keys).size().to_dict()
    forecast_start = queries.FORECAST_FROM
    last_week_counts = {
        (zone_id, day.weekday()): trip_count
        for (zone_id, day), trip_count in counts.items()
        if 1 <= (forecast_start - day).days <= 7
    }
    assert len(result) == 14 * len(
        {zone_id for zone_id, day in counts if day < forecast_start}
    )
    for (zone_id, day), actual, baseline, _ in result.itertuples():
        assert actual == counts.get((zone_id, day), 0)
        assert baseline == last_week_counts.get((zone_id, day.weekday()), 0)
    mse = result.sub(result.actual_trips, axis=0).pow(2).mean()
    assert mse.forecast_trips < mse.baseline_trips


def test_forecast_has_no_lookahead_bias(spark, sample_dir):
    valid_df = read_valid_trips(spark, sample_dir)
    history_df = valid_df.where(col(PICKUP) < utc.midnight(queries.FORECAST_FROM))
    actual_df, expected_df = (
        forecast_zone_demand(trips_df, queries.FORECAST_FROM)
        for trips_df in (valid_df, history_df)
    )
    assert_same_table(actual_df.drop("actual_trips"), expected_df.drop("actual_trips"))


def test_spike_of_duplicates_does_not_inflate_forecast(spark):
    steady_trips = [
        make_trip(0, utc_timestamp("2015-02-06", day * 86_400))
        for day in range(70)
        for _ in range(5)
    ]
    valid_df = make_valid_trips_df(
        spark, steady_trips + [make_trip(0, "2015-04-01 10:00")] * 3_000
    )
    forecast = collect_sorted_tuples(
        forecast_zone_demand(valid_df, queries.FORECAST_FROM), "forecast_trips"
    )
    assert [trip_count for (trip_count,) in forecast] == pytest.approx([5] * 14, abs=1)


def test_forecast_uses_old_history_and_ignores_outlier_timestamps(spark):
    def collect_forecast(*trips):
        forecast_df = forecast_zone_demand(
            make_valid_trips_df(spark, trips), queries.FORECAST_FROM
        )
        return [
            trip_count
            for (trip_count,) in collect_sorted_tuples(forecast_df, "forecast_trips")
        ]

    def make_steady_trips(start_date, days):
        return [
            make_trip(0, utc_timestamp(start_date, day * 86_400))
            for day in range(days)
            for _ in range(5)
        ]

    assert min(collect_forecast(*make_steady_trips("2014-01-01", 100))) > 2
    outlier_trip = make_trip(0, "2009-01-01 00:00")
    assert collect_forecast(
        outlier_trip, *make_steady_trips("2015-03-20", 28)
    ) == pytest.approx([5] * 14)


def test_duration_model_fits_separate_effect_per_zone_id(spark):
    minutes_by_zone = {1: 5, 301: 50, 2**40 + 1: 20, None: 10}
    trips = [
        make_trip(0, pickup, 60 * minutes, pickup_zone_id=zone_id)
        for zone_id, minutes in minutes_by_zone.items()
        for pickup in ["2015-01-15 10:00"] * 500 + ["2015-04-16 10:00"]
    ]
    predictions = collect_sorted_tuples(
        predict_durations(make_valid_trips_df(spark, trips), queries.TRAIN_UNTIL)
    )
    assert [row[2] for row in predictions] == pytest.approx([5, 10, 20, 50], rel=0.1)


def test_constant_distance_yields_null_tariff_regardless_of_partitioning(spark):
    trips = [
        make_trip(0, seconds=step, trip_distance=0.7, fare_amount=step)
        for step in range(1, 99)
    ]
    for num_partitions in (3, 7, 11):
        tariff_df = fit_monthly_tariff(
            make_valid_trips_df(spark, trips).repartition(num_partitions)
        )
        assert collect_sorted_tuples(tariff_df) == [
            (2015, 1, 98, None, None, None, None)
        ]


def test_tariff_is_recovered_unless_distance_and_duration_are_collinear(spark):
    def make_metered_trip(pickup, miles, minutes):
        fare = 2.5 + 2 * miles + 0.4 * minutes
        return make_trip(0, pickup, 60 * minutes, trip_distance=miles, fare_amount=fare)

    trips = [
        make_metered_trip("2015-01-15", 1 + step / 10, 5 + step % 7)
        for step in range(30)
    ]
    trips += [
        make_metered_trip("2015-02-15", step / 10, 3 * step) for step in range(1, 31)
    ]
    trips += [
        make_metered_trip("2015-03-15", 1 + step / 10, 5 + step % 7)
        for step in range(29)
    ]
    january, february = collect_sorted_tuples(
        fit_monthly_tariff(make_valid_trips_df(spark, trips))
    )
    assert january == pytest.approx((2015, 1, 30, 2.5, 2, 0.4, 0), abs=1e-6)
    assert february == (2015, 2, 30, None, None, None, None)


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "large_sample_dir"])
def test_hotspot_clusters_converge_with_low_sse_and_exact_counts(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    result = np.array(
        collect_sorted_tuples(queries.pickup_hotspot_clusters(spark, data_dir))
    )
    cluster_ids = result[:, 0]
    centroids = result[:, 1:3]
    pickup_counts = result[:, 3]
    cluster_sse = result[:, 4]
    vertices = np.array(
        collect_sorted_tuples(get_finite_vertices(read_table(spark, data_dir, "zones")))
    )
    points = run_spec("valid_history", data_dir)[
        ["pickup_longitude", "pickup_latitude"]
    ].to_numpy()
    points = points[
        ((points >= vertices.min(axis=0)) & (points <= vertices.max(axis=0))).all(
            axis=1
        )
    ]

    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert cluster_ids.tolist() == list(range(1, 21)) and centroids.tolist() == sorted(
        centroids.tolist()
    )
    assert pickup_counts.tolist() == np.bincount(labels).tolist()
    np.testing.assert_allclose(
        cluster_sse, np.bincount(labels, squared_distances.min(axis=1)), atol=1e-12
    )

    def compute_sse(coordinates):
        return ((coordinates - coordinates.mean(axis=0)) ** 2).sum()

    assert cluster_sse.sum() <= 0.08 * compute_sse(points)
    assert (
        sum(compute_sse(points[labels == label]) for label in range(20))
        >= 0.99 * cluster_sse.sum()
    )


def test_small_input_yields_one_centroid_per_distinct_point(spark):
    longitudes = [10.5, 10.5, 10.500001, 10.500002, 11.0, 11.1]
    valid_df = make_valid_trips_df(
        spark, [make_trip(0, pickup_longitude=value) for value in longitudes]
    )
    hotspots_df = find_pickup_hotspots(
        valid_df, frame(spark, "zones", [make_zone(1, square(10, 20))])
    )
    actual = collect_sorted_tuples(
        hotspots_df, "centre_longitude", "pickups", "squared_distance"
    )
    assert actual == [(10.5, 2, 0), (10.500001, 1, 0), (10.500002, 1, 0), (11.0, 1, 0)]


def test_injected_anomalies_are_flagged_with_expected_reason(spark):
    rng = Random(5)

    def make_typical_trip(trip_id, duration_factor=1.0, **overrides):
        miles = rng.uniform(2.3, 2.6)
        fare = 2.5 + 3 * miles
        defaults = {
            "trip_distance": miles,
            "fare_amount": fare,
            "total_amount": fare * 1.2,
        }
        return make_trip(
            trip_id,
            seconds=miles * rng.uniform(220, 260) * duration_factor,
            **defaults | overrides,
        )

    anomalous_trips = [
        make_typical_trip(-1, duration_factor=0.05),
        make_typical_trip(-2, fare_amount=250.0),
        make_typical_trip(-3, total_amount=400.0),
        make_typical_trip(-4, dropoff_latitude=21.2),
    ]
    scores_df = anomaly_scores(
        make_valid_trips_df(
            spark, [*map(make_typical_trip, range(300)), *anomalous_trips]
        )
    )
    reasons_by_trip_id = dict(
        collect_sorted_tuples(scores_df.where("is_anomaly"), "trip_id", "reason")
    )
    assert reasons_by_trip_id == {-1: "speed", -2: "fare", -3: "total", -4: "detour"}


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_every_valid_trip_gets_a_finite_anomaly_score(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = as_pandas(queries.trip_anomaly_scores(spark, data_dir), ["trip_id"])
    assert set(scores.index) == set(run_spec("valid_history", data_dir).trip_id)
    assert scores.anomaly_score.between(0, np.inf, "left").all()
