"""Test partial updates and crash recovery for Parquet tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, lit, rand

from farelake.schema import INT, schema_of
from farelake.sources.locations import Location
from farelake.sources.parquet import ParquetTable, IncompleteCommitError
from farelake.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_local_dataframe,
)
from tests.builders import get_data_file_mtimes
from tests.comparing import collect_sorted_tuples
from tests.stops import stopping

INITIAL_ROWS = [(10, 1), (20, 2), (30, 3)]


def rows(spark, *records):
    return create_local_dataframe(
        spark, records, schema_of({"value": INT, "part": INT})
    )


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"), ["part"])
    table.overwrite(rows(spark, *INITIAL_ROWS))
    return table


def test_replace_partitions_overwrites_or_drops_only_listed_partitions(spark, table):
    mtimes_before = get_data_file_mtimes(f"{table.path}/part=3")
    table.replace_partitions(rows(spark, (11, 1), (40, 4)), [(1,), (2,)])
    assert collect_sorted_tuples(table.read()) == [(11, 1), (30, 3), (40, 4)]
    assert collect_sorted_tuples(
        spark.read.parquet(table.path)
    ) == collect_sorted_tuples(table.read())
    assert get_data_file_mtimes(f"{table.path}/part=3") == mtimes_before


def test_append_adds_rows_to_existing_and_new_partitions(spark, table):
    mtimes_before = get_data_file_mtimes(table.path)
    table.append(rows(spark, (11, 1), (40, 4)))
    assert collect_sorted_tuples(table.read()) == sorted(
        [*INITIAL_ROWS, (11, 1), (40, 4)]
    )
    assert get_data_file_mtimes(table.path).items() > mtimes_before.items()


def test_overwrite_supports_reading_from_same_table_and_empty_results(table):
    table.overwrite(table.read().filter("part > 2"))
    assert collect_sorted_tuples(table.read()) == [(30, 3)]
    table.overwrite(table.read().filter("part > 3"))
    assert table.exists()
    assert (table.read().columns, table.read().count()) == (["value", "part"], 0)


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(rows(spark, (40, 4)).withColumn("note", lit("new")))
    assert collect_sorted_tuples(table.read()) == [
        *((*row, None) for row in INITIAL_ROWS),
        (40, 4, "new"),
    ]
    with pytest.raises(ValueError, match="value is stored as int"):
        table.append(rows(spark, (50, 5)).withColumn("value", lit("text")))


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = (
        rows(spark, (11, 1)).repartition(2).filter(assert_true(rand() < 0).isNull())
    )
    with pytest.raises(Exception, match="is not true"):
        table.overwrite(failing_df)
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_recovery_discards_write_interrupted_before_commit_is_recorded(spark, table):
    with stopping(Location, "move_to"):
        table.append(rows(spark, (11, 1)))
    table.recover()
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


@pytest.mark.parametrize("renames", range(1, 6))
def test_recovery_completes_commit_interrupted_after_any_rename(spark, table, renames):
    with stopping(Location, "move_to", after_calls=renames):
        table.replace_partitions(rows(spark, (11, 1), (40, 4)), [(1,), (2,)])
    with pytest.raises(IncompleteCommitError):
        table.read()
    assert spark.read.parquet(table.path).count() >= len(INITIAL_ROWS) - 1
    table.recover()
    assert collect_sorted_tuples(table.read()) == [(11, 1), (30, 3), (40, 4)]


def test_overwrite_rejects_directory_with_unrelated_contents(spark, table, tmp_path):
    with pytest.raises(FileExistsError, match="no part of this table"):
        ParquetTable(spark, str(tmp_path)).overwrite(rows(spark))
    assert collect_sorted_tuples(table.read()) == INITIAL_ROWS


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized = materialize(
        rows(spark, *INITIAL_ROWS), "example", total=F.sum("value")
    )
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized.path.startswith(checkpoint_dir)
    assert (
        materialized.rows,
        materialized.measures,
        collect_sorted_tuples(materialized.frame),
    ) == (3, {"total": 60}, INITIAL_ROWS)
