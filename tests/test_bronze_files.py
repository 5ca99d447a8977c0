"""Test raw file ingestion and reads. All files, including the corrupt ones, are synthetic."""

from random import Random

import pytest
from farelake.quality.files import audit_source_files
from farelake.schema import TRIP_COLUMNS
from farelake.sources.csv_lines import read_csv, write_csv
from farelake.sources.file_tree import FileTree
from farelake.sources.locations import Location
from tests.awkward_tables import EDGE_CASE_NOTES
from tests.builders import make_bronze_df, frame, raw_trip
from tests.comparing import assert_same_table


def test_tasks_inherit_session_object_store_settings(spark, configure):
    # The endpoint and credentials are dummy values.
    settings = {
        "access.key": "general",
        "bucket.lake.access.key": "own",
        "secret.key": "made-up",
    }
    settings |= {"endpoint": "store.example.org", "connection.timeout": "60000"}
    for name, value in settings.items():
        configure(f"fs.s3a.{name}", value)
    options = FileTree(Location(spark, "s3a://lake/bronze")).options
    assert (options["access_key"], options["secret_key"]) == ("own", "made-up")
    assert (options["endpoint_override"], options["request_timeout"]) == (
        "store.example.org",
        60,
    )


def test_csv_round_trip_preserves_string_values(spark, tmp_path):
    edge_case_rows = [
        raw_trip(driver_note=note, vendorid=note)
        for note in [*EDGE_CASE_NOTES, None]
        if note != ""
    ]
    all_null_row = raw_trip(**dict.fromkeys(TRIP_COLUMNS))
    bronze_df = make_bronze_df(spark, *edge_case_rows, all_null_row).select(
        *TRIP_COLUMNS
    )
    write_csv(bronze_df, str(tmp_path / "csv"))
    assert_same_table(read_csv(spark, str(tmp_path / "csv")), bronze_df)
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_csv(spark, str(tmp_path / "csv"), TRIP_COLUMNS[::-1]).collect()
