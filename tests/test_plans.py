"""Test the physical plan properties that determine how the jobs perform at scale."""

import io
import re
from contextlib import redirect_stdout
from itertools import pairwise

import pytest

from farelake.operators import cleaning
from farelake.operators.keyed import MAX_BROADCAST_ROWS, broadcast_if_small
from farelake.plans.silver import add_new_trips, build_silver
from farelake.registry import QUERIES
from farelake.sources.silver import SilverTable
from farelake.sources.tables import read_table
from tests.builders import utc_timestamp, make_bronze_df, raw_trip

# The JVM does not JIT-compile methods above this size, so they run several times slower.
JIT_LIMIT_BYTES = 8_000


def get_query_plan(frame, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        frame.explain(mode=mode)
    return output.getvalue()


def count_shuffles(frame):
    return len(re.findall(r"(?<!Broadcast)Exchange ", get_query_plan(frame)))


def shuffled_columns(frame):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(frame, "formatted")
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Silver during the test."""
    captured_dfs = []
    original_write = SilverTable._write

    def capture_write(table, df, path):
        captured_dfs.append(df)
        original_write(table, df, path)

    monkeypatch.setattr(SilverTable, "_write", capture_write)
    return captured_dfs


def test_cleaning_scans_once_and_shuffles_once_after_partial_aggregation(
    spark, sample_dir
):
    cleaned_df = cleaning.clean(read_table(spark, sample_dir, "bronze_trips"))
    operators = re.findall(r"\+- (\w+)", get_query_plan(cleaned_df))
    assert (operators.count("FileScan"), count_shuffles(cleaned_df)) == (1, 1)
    assert operators[operators.index("Exchange") + 1] == "HashAggregate"
    assert not re.search("Python|Arrow|Pandas", get_query_plan(cleaned_df))
    assert not re.search(r"Filter .*RLIKE", get_query_plan(cleaned_df))


def test_build_silver_deduplicates_first_and_enriches_after_shuffles(
    spark, silver, written
):
    build_silver(make_bronze_df(spark, raw_trip()), silver)
    (written_df,) = written
    assert "total_amount" in shuffled_columns(written_df)
    assert not shuffled_columns(written_df) & {
        "trip_duration_minutes",
        "day_part",
        "is_valid",
    }

    plan_with_writer_sort = get_query_plan(
        written_df.sortWithinPartitions("year", "month")
    )
    operators = re.findall(r"\+- (Sort|Exchange|HashAggregate)", plan_with_writer_sort)
    assert operators == [
        "Sort",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert re.search(r"Sort \[year.*month.*tpep_pickup_datetime", plan_with_writer_sort)


def test_initial_and_incremental_loads_enrich_after_shuffles(spark, silver, written):
    for load_number in (1, 2):
        add_new_trips(
            make_bronze_df(spark, raw_trip(cab_id=str(load_number))),
            silver,
            load_number,
        )
    initial_columns, incremental_columns = map(shuffled_columns, written)
    assert "total_amount" in initial_columns & incremental_columns
    assert not (initial_columns | incremental_columns) & {
        "trip_duration_minutes",
        "day_part",
        "is_valid",
        "load_number",
    }


def test_load_too_large_to_broadcast_uses_shuffled_hash_semi_join(
    spark, configure, monkeypatch, silver, written
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("farelake.operators.keyed.MAX_BROADCAST_ROWS", 0)
    for _ in range(2):
        add_new_trips(make_bronze_df(spark, raw_trip()), silver)
    assert re.search(
        "ShuffledHashJoin .*LeftSemi, BuildRight", get_query_plan(written[-1])
    )
    assert silver.read().count() == 1


@pytest.mark.parametrize("name", ["duplicate_rows_report", "conflicting_resends"])
def test_duplicate_checks_aggregate_before_every_shuffle(
    spark, configure, sample_dir, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    operators = re.findall(
        r"\+- (\w+)", get_query_plan(QUERIES[name](spark, sample_dir))
    )
    exchange_children = [
        child for parent, child in pairwise(operators) if parent == "Exchange"
    ]
    assert exchange_children and all(
        operator.endswith("Aggregate") for operator in exchange_children
    )


def test_silver_reads_use_partition_pruning_and_predicate_pushdown(
    spark, sample_dir, silver
):
    build_silver(read_table(spark, sample_dir, "bronze_trips"), silver)
    month_plan = get_query_plan(silver.read_period(2015, 1), "formatted")
    assert re.search(r"PartitionFilters: .*year#\d+ = 2015.*month#\d+ = 1", month_plan)
    day_plan = get_query_plan(
        silver.read_days({utc_timestamp("2015-01-15").date()}), "formatted"
    )
    assert re.search(r"PartitionFilters: .*year=2015/month=1", day_plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(tpep_pickup_datetime", day_plan
    )


def test_reports_prune_unused_columns(spark, sample_dir):
    plan = get_query_plan(QUERIES["demand_by_day_part"](spark, sample_dir), "formatted")
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert "GreaterThan(passenger_count,0)" in plan


@pytest.mark.parametrize("rows", [MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1])
def test_broadcast_if_small_respects_row_threshold(spark, configure, rows):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(9).join(broadcast_if_small(spark.range(3), rows), "id")
    assert ("Broadcast" in get_query_plan(joined_df)) == (rows <= MAX_BROADCAST_ROWS)
