"""Test reports on small synthetic datasets against hand-computed results."""

import datetime as dt

import pytest

from farelake.registry import QUERIES
from tests.builders import (
    utc_timestamp,
    delete,
    make_delivery,
    raw_trip,
    square,
    make_trip,
    write_tables,
    make_zone,
)
from tests.comparing import collect_sorted_tuples

DAY = dt.date(2015, 1, 15)


def naive_timestamp(time_str):
    return utc_timestamp(f"{DAY} {time_str}").replace(tzinfo=None)


def make_report_trip(trip_id, pickup_time, minutes, **overrides):
    return make_trip(
        trip_id,
        f"{DAY} {pickup_time}",
        60 * minutes,
        **{"total_amount": 10.0, **overrides},
    )


# A long trip that fully overlaps two short ones, a trip 15 minutes after it ends, and one after a break.
REPORT_TRIPS = [
    make_report_trip(1, "10:00", 120, dropoff_zone_id=5),
    make_report_trip(2, "10:10", 10),
    make_report_trip(3, "10:30", 10),
    make_report_trip(4, "12:15", 15, pickup_zone_id=5),
    make_report_trip(5, "16:31", 30),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return collect_sorted_tuples(
            QUERIES[name](spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_query


def test_idle_time_excludes_periods_when_cab_is_occupied(run):
    assert run("zone_idle_times", trip_history=REPORT_TRIPS) == [
        (5, "afternoon", 1, 15, 15, 1)
    ]


def test_gap_over_four_hours_starts_new_shift(run):
    assert run("cab_shifts", trip_history=REPORT_TRIPS) == [
        (7, naive_timestamp("10:00"), naive_timestamp("12:30"), 4, 155, 40),
        (7, naive_timestamp("16:31"), naive_timestamp("17:01"), 1, 30, 10),
    ]


def test_overlapping_trip_matches_earlier_trip_with_latest_dropoff(run):
    assert run("overlapping_cab_trips", trip_history=REPORT_TRIPS) == [
        (2, 7, 1, 600),
        (3, 7, 1, 600),
    ]


def test_peak_concurrency_includes_overnight_trips_and_excludes_just_ended_trips(run):
    overnight_trip = make_trip(6, "2015-01-14 23:00", 12 * 3_600)
    actual = run(
        "peak_concurrent_trips",
        trip_history=[*REPORT_TRIPS, overnight_trip, make_report_trip(7, "10:20", 5)],
    )
    assert actual[1] == (DAY, 6, 3, naive_timestamp("10:10"))


def test_net_revenue_deducts_retries_and_refunds(run):
    retries = [
        make_report_trip(1, "10:00:00", 10),
        make_report_trip(2, "10:00:04", 10),
        make_report_trip(3, "10:00:08", 10),
    ]
    refund_pair = [
        make_report_trip(4, "12:00", 10, total_amount=7.0),
        make_report_trip(5, "12:00", 10, total_amount=-7.0),
    ]
    assert run("net_daily_revenue", trip_history=retries + refund_pair) == [
        (DAY, 2, 20, 1, 7, 1, 10)
    ]


def test_missing_and_incorrect_pickup_zones_are_repaired(run):
    trips = [
        make_trip(1),
        make_trip(2, pickup_zone_id=None),
        make_trip(3, pickup_longitude=11.5),
    ]
    trips.append(make_trip(4, pickup_longitude=50.0))
    zones = [make_zone(1, square(10, 20)), make_zone(2, square(11, 20))]
    actual = run("pickup_zone_repair", trip_history=trips, zones=zones)
    assert actual == [(2, None, 1, "filled"), (3, 1, 2, "changed")]


def test_redelivery_diff_compares_lines_as_multisets(run):
    deliveries = [
        make_delivery(1, "a", "h\nx\nx\nx\ny"),
        make_delivery(2, "a", "\ufeffh\r\nz\n\ny\nx\n"),
    ]
    assert run("redelivery_diff", source_files=deliveries) == [(2, "a", 1, 3, 1, 2)]


def test_duplicate_reports_handle_heavily_duplicated_row(run):
    duplicates = [raw_trip(source_file=f"{i % 4}.csv") for i in range(500)]
    rows = duplicates + [
        raw_trip(cab_id=str(cab_id), tip_amount="9") for cab_id in range(1_000)
    ]
    assert run("duplicate_rows_report", "copies", "files", bronze_trips=rows) == [
        (500, 4)
    ]
    actual = run(
        "conflicting_resends",
        "cab_id",
        "versions",
        "differing_columns",
        bronze_trips=rows,
    )
    assert actual == [("7", 2, "tip_amount")]
