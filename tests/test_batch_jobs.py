"""Test how Silver and Gold jobs update stored tables, including interrupted runs and reruns."""

import datetime as dt
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from farelake.operators.cleaning import clean
from farelake.operators.enrichment import enrich
from farelake.operators.keyed import having_key_in
from farelake.plans.compaction import compact, repartition_by_day
from farelake.plans.corrections import merge_corrections
from farelake.plans.gold import build_daily_summary, refresh_daily_summary
from farelake.plans.redelivery import RedeliverySync
from farelake.plans.silver import (
    CleaningReport,
    AffectedDays,
    add_new_trips,
    backfill_month,
    build_silver,
    rebuild_atomically,
)
from farelake.plans.star import ReferentialIntegrityError, StarSchema
from farelake.quality.bronze import load_valid_files, find_rejected_rows
from farelake.schema import PICKUP, TRIP_COLUMNS
from farelake.sources.locations import Location, RecordLog
from farelake.sources.parquet import ParquetTable
from farelake.sources.silver import VersionedSilver
from tests.builders import (
    HEADER,
    utc_timestamp,
    make_bronze_df,
    csv_line,
    get_data_file_mtimes,
    delete,
    make_delivery,
    frame,
    raw_trip,
    make_trip,
    make_trips_df,
    make_upsert,
    make_valid_trips_df,
    make_zone,
)
from tests.comparing import assert_same_table, collect_sorted_tuples
from tests.stops import stopping

JANUARY, FEBRUARY, MARCH, APRIL = (f"2015-0{month}-15 10:00" for month in range(1, 5))


def get_month_files(silver, month):
    return get_data_file_mtimes(f"{silver.path}/year=2015/month={month}")


def make_dirty_bronze_df(spark):
    """Build Bronze data with ten unsorted distinct trips, three duplicates and two incomplete rows."""
    # The unparseable pickup timestamp is synthetic.
    return make_bronze_df(
        spark,
        *(raw_trip(f"2015-01-15 {hour}:00") for hour in (23, 11, 19, 14, 21, 12)),
        *(raw_trip(FEBRUARY, trip_distance=zero) for zero in ("-0.0", "0")),
        *(raw_trip(MARCH, cab_id=cab_id, extra="NaN") for cab_id in (None, "")),
        raw_trip("1969-12-31 23:59:59"),
        raw_trip("2014-12-31 23:59:59"),
        raw_trip(tpep_pickup_datetime="soon"),
        *[raw_trip(**dict.fromkeys(TRIP_COLUMNS))] * 2,
    )


def assert_files_in_pickup_order(silver):
    for name in get_data_file_mtimes(silver.path):
        pickups = pq.ParquetFile(f"{silver.path}/{name}").read()[PICKUP].to_pylist()
        assert pickups == sorted(pickups)


def test_build_cleans_dirty_rows_and_sorts_by_pickup(spark, silver):
    bronze_df = make_dirty_bronze_df(spark)
    assert build_silver(bronze_df, silver) == CleaningReport(15, 10, 5, 3, 2)
    assert silver.read().dtypes == clean(bronze_df).dtypes
    assert_same_table(silver.read(), clean(bronze_df))
    assert_files_in_pickup_order(silver)


def test_build_removes_stale_partitions_and_reconciles_row_counts(spark, silver):
    build_silver(make_bronze_df(spark, raw_trip(JANUARY)), silver)
    bronze_df = make_bronze_df(
        spark, *[raw_trip(MARCH)] * 3, raw_trip(total_amount=None)
    )
    assert build_silver(bronze_df, silver) == CleaningReport(4, 1, 3, 2, 1)
    assert silver.folder.entries(depth=2) == ["year=2015/month=3"]
    assert silver.read_period(2015, 1).columns == silver.read().columns
    assert silver.read_period(2015, 1).count() == 0


def test_failed_strict_build_preserves_existing_silver(spark, silver):
    build_silver(make_bronze_df(spark, raw_trip(JANUARY)), silver)
    # The unparseable amount is synthetic.
    with pytest.raises(Exception, match="unreadable extra"):
        build_silver(
            make_bronze_df(spark, raw_trip(MARCH, extra="N/A")), silver, strict=True
        )
    assert collect_sorted_tuples(silver.read(), "month") == [(1,)]


def test_build_reports_zero_counts_for_empty_input(spark, silver):
    assert build_silver(make_bronze_df(spark), silver) == CleaningReport(0, 0, 0, 0, 0)


def test_readers_see_previous_version_until_rebuild_commits(spark, tmp_path):
    versions = VersionedSilver(spark, str(tmp_path))
    rebuild_atomically(make_bronze_df(spark, raw_trip(JANUARY)), versions)
    snapshot_df = versions.current().read()
    with stopping(RecordLog, "append"):
        rebuild_atomically(make_bronze_df(spark, raw_trip(FEBRUARY)), versions)
    assert collect_sorted_tuples(versions.current().read(), "month") == [(1,)]
    rebuild_atomically(make_bronze_df(spark, raw_trip(MARCH)), versions)
    assert collect_sorted_tuples(versions.current().read(), "month") == [(3,)]
    assert collect_sorted_tuples(snapshot_df, "month") == [(1,)]


def test_catalog_table_tracks_immutable_published_versions(spark, tmp_path):
    versions = VersionedSilver(spark, str(tmp_path))
    rebuild_atomically(make_bronze_df(spark, raw_trip(JANUARY)), versions)
    versions.register("lake", "versioned")
    first_version_path = versions.current_path()
    first_version_files = get_data_file_mtimes(first_version_path)

    new_bronze_df = make_bronze_df(spark, raw_trip(FEBRUARY), raw_trip(MARCH))
    with stopping(VersionedSilver, "_publish"):
        rebuild_atomically(new_bronze_df, versions)
    assert collect_sorted_tuples(spark.table("lake.versioned"), "month") == [(1,)]
    backfill_month(new_bronze_df, versions.current(), 2015, 2)
    assert collect_sorted_tuples(spark.table("lake.versioned"), "month") == [(1,), (2,)]
    rebuild_atomically(new_bronze_df, versions)
    assert collect_sorted_tuples(spark.table("lake.versioned"), "month") == [(2,), (3,)]
    assert get_data_file_mtimes(first_version_path) == first_version_files


def test_backfill_rewrites_only_target_partition(spark, silver):
    initial_rows = [raw_trip(JANUARY), raw_trip(FEBRUARY)]
    late_rows = [raw_trip(JANUARY, cab_id="8"), raw_trip(FEBRUARY, cab_id="8")]
    build_silver(make_bronze_df(spark, *initial_rows), silver)
    february_files = get_month_files(silver, 2)
    for _ in range(2):
        backfill_month(
            make_bronze_df(spark, *initial_rows, *late_rows), silver, 2015, 1
        )
        assert collect_sorted_tuples(silver.read(), "month", "cab_id") == [
            (1, "7"),
            (1, "8"),
            (2, "7"),
        ]
    assert get_month_files(silver, 2) == february_files


def test_backfill_preserves_existing_columns_in_schema(spark, silver):
    bronze_df = make_bronze_df(spark, raw_trip(JANUARY), raw_trip(FEBRUARY))
    add_new_trips(bronze_df, silver, load_number=1)
    backfill_month(bronze_df, silver, 2015, 1)
    assert collect_sorted_tuples(silver.read(), "month", "load_number") == [
        (1, None),
        (2, 1),
    ]


@pytest.mark.parametrize("limit", [100, 0])
def test_incremental_load_adds_only_new_trips_at_any_broadcast_limit(
    spark, silver, monkeypatch, limit
):
    monkeypatch.setattr("farelake.operators.keyed.MAX_BROADCAST_ROWS", limit)
    first_batch = [
        raw_trip(JANUARY, extra="NaN"),
        raw_trip(FEBRUARY, trip_distance="0"),
    ]
    second_batch = [
        raw_trip(JANUARY, extra="NaN", total_amount="12.30"),
        raw_trip(FEBRUARY, trip_distance="-0.0"),
        raw_trip(FEBRUARY, trip_distance="0", cab_id=None),
        raw_trip(MARCH),
    ]
    add_new_trips(make_bronze_df(spark, *first_batch), silver, 1)
    january_files = get_month_files(silver, 1)
    add_new_trips(make_bronze_df(spark, *second_batch), silver, 2)
    assert collect_sorted_tuples(silver.read(), "month", "load_number") == [
        (1, 1),
        (2, 1),
        (2, 2),
        (3, 2),
    ]
    assert get_month_files(silver, 1) == january_files


def test_load_limits_lookup_to_existing_partitions_but_reports_all_days(spark, silver):
    add_new_trips(make_bronze_df(spark, raw_trip(JANUARY)), silver)
    pickups = [JANUARY, FEBRUARY, "2016-01-15 10:00"]
    with patch(
        "farelake.operators.keyed.having_key_in", wraps=having_key_in
    ) as lookup_spy:
        affected_days = add_new_trips(
            make_bronze_df(spark, *map(raw_trip, pickups)), silver
        )
    _, lookup_keys, _ = lookup_spy.call_args.args
    assert lookup_keys.rows == 1
    assert affected_days.any_trip == {
        utc_timestamp(pickup).date() for pickup in pickups
    }
    assert collect_sorted_tuples(silver.read(), "year", "month") == [
        (2015, 1),
        (2015, 2),
        (2016, 1),
    ]


def test_incremental_load_is_idempotent_for_empty_and_dirty_input(spark, silver):
    bronze_df = make_dirty_bronze_df(spark)
    valid_days = {
        utc_timestamp(pickup).date()
        for pickup in ("1969-12-31", "2014-12-31", JANUARY, MARCH)
    }
    for _ in range(2):
        for no_trips_df in (
            make_bronze_df(spark),
            make_bronze_df(spark, raw_trip(total_amount=None)),
        ):
            assert add_new_trips(no_trips_df, silver) == AffectedDays(set(), set())
        assert add_new_trips(bronze_df, silver) == AffectedDays(
            valid_days | {utc_timestamp(FEBRUARY).date()}, valid_days
        )
        assert_same_table(silver.read(), clean(bronze_df))
    assert_files_in_pickup_order(silver)


def test_subsequent_load_cleans_dirty_rows_and_sorts_by_pickup(spark, silver):
    bronze_df = make_dirty_bronze_df(spark)
    add_new_trips(make_bronze_df(spark, raw_trip("2015-01-15 14:00")), silver, 1)
    add_new_trips(bronze_df, silver, 2)
    assert_same_table(silver.read().drop("load_number"), clean(bronze_df))
    assert silver.read().columns == [*clean(bronze_df).columns, "load_number"]
    assert_files_in_pickup_order(silver)


def test_interrupted_incremental_load_can_be_retried(spark, silver):
    bronze_df = make_bronze_df(
        spark, raw_trip(JANUARY), raw_trip(FEBRUARY), raw_trip(MARCH)
    )
    with stopping(Location, "move_to", after_calls=3):
        add_new_trips(bronze_df, silver)
    add_new_trips(bronze_df, silver)
    assert_same_table(silver.read(), clean(bronze_df))


def test_read_days_selects_non_contiguous_dates(spark, silver):
    trips = [
        make_trip(day, utc_timestamp("2015-01-01 23:59:59", day * 86_400))
        for day in range(70)
    ]
    silver.overwrite(enrich(make_trips_df(spark, *trips)))
    day_offsets = [*range(0, 60, 3), 58, 69]
    days = {dt.date(2015, 1, 1) + dt.timedelta(day) for day in day_offsets}
    assert collect_sorted_tuples(silver.read_days(days), "trip_id") == [
        (day,) for day in day_offsets
    ]


def test_refresh_recomputes_only_requested_days(spark, silver, gold):
    build_silver(make_bronze_df(spark, raw_trip(JANUARY), raw_trip(FEBRUARY)), silver)
    build_daily_summary(silver, gold)
    late_rows = [raw_trip(pickup, cab_id="8") for pickup in (JANUARY, FEBRUARY, MARCH)]
    days = add_new_trips(make_bronze_df(spark, *late_rows), silver).valid_trip - {
        dt.date(2015, 1, 15)
    }

    def refresh_and_collect():
        refresh_daily_summary(silver, gold, days)
        rows = collect_sorted_tuples(
            gold.read(), "trip_date", "total_trips", "trips_before", "refresh"
        )
        return [row[1:] for row in rows]

    assert refresh_and_collect() == [(1, 1, "kept"), (2, 1, "updated"), (1, 0, "added")]
    assert refresh_and_collect() == [(1, 1, "kept"), (2, 2, "kept"), (1, 1, "kept")]


def test_corrections_rewrite_only_affected_partitions(spark, silver, tmp_path):
    silver.overwrite(
        enrich(
            make_trips_df(
                spark,
                make_trip(1, JANUARY),
                make_trip(2, FEBRUARY),
                make_trip(3, MARCH),
            )
        )
    )
    march_files = get_month_files(silver, 3)
    corrections = [
        make_upsert(5, "2015-06-02", make_trip(1, APRIL)),
        make_upsert(6, "2015-06-01", make_trip(2, FEBRUARY, passenger_count=4)),
        delete(4, "2015-06-02", 2),
        make_upsert(7, "2015-06-03", make_trip(3, MARCH, total_amount=None)),
        {**delete(8, "2015-06-03", 3), "change_kind": "review"},
    ]
    quarantine = ParquetTable(spark, str(tmp_path / "set-aside"))
    for expected_months in ([1, 2, 4], [4]):
        rewritten_months = merge_corrections(
            frame(spark, "trip_corrections", corrections), silver, quarantine
        )
        assert sorted(month for _, month in rewritten_months) == expected_months
        assert collect_sorted_tuples(silver.read(), "trip_id", "month") == [
            (1, 4),
            (3, 3),
        ]
    assert silver.folder.entries(depth=2) == ["year=2015/month=3", "year=2015/month=4"]
    assert get_month_files(silver, 3) == march_files
    assert collect_sorted_tuples(quarantine.read(), "reason") == [
        ("incomplete",),
        ("unknown_kind",),
    ]


@pytest.fixture
def daily_loads(spark, silver):
    january_trips = [
        make_trip(hour, utc_timestamp("2015-01-01", hour * 3_600))
        for hour in range(480)
    ]
    trips_df = enrich(make_trips_df(spark, *january_trips, make_trip(-1, FEBRUARY)))
    silver.overwrite(repartition_by_day(trips_df))
    assert (len(get_month_files(silver, 1)), len(get_month_files(silver, 2))) == (20, 1)
    return trips_df


def test_interrupted_compaction_preserves_rows_and_skips_compacted_partitions(
    silver, daily_loads
):
    february_files = get_month_files(silver, 2)
    with stopping(Location, "move_to", after_calls=2):
        compact(silver)
    assert compact(silver) == []
    assert_same_table(silver.read(), daily_loads)
    assert (len(get_month_files(silver, 1)), get_month_files(silver, 2)) == (
        1,
        february_files,
    )


def test_large_partition_is_compacted_into_evenly_sized_files(silver, daily_loads):
    size_bytes = silver.file_statistics().filter("month = 1").first().size_bytes
    assert compact(silver, target_bytes=size_bytes // 3) == [(2015, 1)]
    rows_by_file = (
        silver.read_period(2015, 1)
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
    )
    assert [
        row_count for _, row_count in rows_by_file.count().collect()
    ] == pytest.approx([160] * 3, abs=20)
    assert_same_table(silver.read(), daily_loads)


def test_loads_valid_files_and_quarantines_invalid_files_unchanged(
    spark, silver, tmp_path
):
    # The unparseable amount is synthetic.
    invalid_file_rows = [
        raw_trip(MARCH, source_file="b.csv", extra=extra) for extra in ("1,5", "")
    ]
    quarantine = ParquetTable(spark, str(tmp_path / "refused"))
    load_valid_files(
        make_bronze_df(spark, raw_trip(JANUARY), *invalid_file_rows), silver, quarantine
    )
    assert collect_sorted_tuples(silver.read(), "month") == [(1,)]
    assert_same_table(quarantine.read(), make_bronze_df(spark, *invalid_file_rows))


def test_redelivery_sync_recovers_from_interrupted_run(spark, silver, tmp_path):
    def make_source_files_df(**pickups_by_file):
        contents = {
            name: "\n".join([HEADER, *map(csv_line, pickups)])
            for name, pickups in pickups_by_file.items()
        }
        deliveries = [
            make_delivery(0, f"{name}.csv", text) for name, text in contents.items()
        ]
        return frame(spark, "source_files", deliveries)

    sync = RedeliverySync(str(tmp_path / "bronze"), silver, str(tmp_path / "state"))
    sync.run(make_source_files_df(a=[JANUARY, FEBRUARY, MARCH], b=[JANUARY]), number=1)
    unaffected_files = get_month_files(silver, 1), get_month_files(silver, 3)
    with stopping(ParquetTable, "append"):
        sync.run(make_source_files_df(a=[MARCH, APRIL]), number=2)
    for _ in range(2):
        sync.run(make_source_files_df(a=[MARCH, APRIL]), number=2)
        actual = collect_sorted_tuples(
            sync.changes_since(1), "month", "change", "files"
        )
        assert actual == [
            (1, "kept", 1),
            (2, "withdrawn", 0),
            (3, "kept", 1),
            (4, "added", 1),
        ]
    assert (get_month_files(silver, 1), get_month_files(silver, 3)) == unaffected_files
    assert "year=2015/month=2" not in silver.folder.entries(depth=2)


def test_star_schema_labels_unknown_members_and_rejects_duplicate_keys(spark, tmp_path):
    star = StarSchema(spark, str(tmp_path))
    valid_df = make_valid_trips_df(
        spark, [make_trip(1), make_trip(2, pickup_zone_id=None, vendorid=9)]
    )
    label = {"code_field": "vendorid", "code_value": 1, "code_label": "One"}
    labels_df = frame(spark, "code_labels", [label])
    star.build(
        valid_df,
        frame(spark, "zones", [make_zone(1, None), make_zone(5, None)]),
        labels_df,
    )
    actual = collect_sorted_tuples(
        star.described_trips(), "pickup_zone_name", "pickup_district", "vendor_label"
    )
    assert actual == [("Zone 1", "North", "One"), ("missing", None, "unknown")]
    assert collect_sorted_tuples(star.dimensions["zone"].read(), "key") == [
        ("1",),
        ("2",),
        ("5",),
        ("missing",),
    ]
    with pytest.raises(ReferentialIntegrityError, match="zone dimension has 2 members"):
        star.build(
            valid_df,
            frame(spark, "zones", [make_zone(1, None), make_zone(1, None, "South")]),
            labels_df,
        )
