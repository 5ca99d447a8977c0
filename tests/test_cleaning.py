"""Test the Bronze-to-Silver cleaning rules. The corrupt values are synthetic."""

import datetime as dt
from math import inf

import pytest
from pyspark.sql.functions import col, explode, lit

from farelake.functions.parsing import parse
from farelake.operators import cleaning
from farelake.schema import (
    CAST_TYPES,
    CRITICAL_COLUMNS,
    DOUBLE,
    DROPOFF,
    INT,
    PICKUP,
    TIMESTAMP,
)
from tests.builders import make_bronze_df, raw_trip
from tests.comparing import assert_same_table, collect_sorted_tuples

TEN_AM = dt.datetime(2015, 1, 15, 10)
EXPECTED_CASTS = {
    INT: {
        "7": 7,
        " +007\t": 7,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["2147483648", "1.0", "1e3", "0x10", "-", ".", " ", "２", "1 2", "1\x01"]
        ),
    },
    DOUBLE: {
        ".5": 0.5,
        "2.": 2.0,
        " -1.5E+2 ": -150.0,
        "Infinity": inf,
        "-Infinity": -inf,
        **dict.fromkeys(
            ["1,5", "1d", "inf", "nan", "12.5.0", "--3", "$12.50", "1_000", "1e", "/"]
        ),
    },
    TIMESTAMP: {
        "2015-01-15 10:00:00": TEN_AM,
        " 2015-01-15T10:00:00.25\n": TEN_AM.replace(microsecond=250_000),
        "2015-03-08 02:30:00": dt.datetime(2015, 3, 8, 2, 30),
        "2015-02-30 00:00:00": None,
        "2015-01-15 24:00:00": None,
        "2015-01-15 10:00:00-05:00": None,
        **dict.fromkeys(
            ["0000-00-00 00:00:00", "01/15/2015 19:05", "2015", "12:00:00"]
        ),
    },
}


def clean_and_collect(spark, rows, *columns):
    """Clean the rows and return the given columns of each retained row, keyed by input index."""
    indexed_rows = [{**row, "cab_id": str(index)} for index, row in enumerate(rows)]
    cleaned_rows = collect_sorted_tuples(
        cleaning.clean(make_bronze_df(spark, *indexed_rows)), "cab_id", *columns
    )
    return {int(index): tuple(values) for index, *values in cleaned_rows}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("data_type", EXPECTED_CASTS, ids=str)
def test_parses_only_supported_formats(spark, configure, data_type, zone):
    configure("spark.sql.session.timeZone", zone)
    input_df = spark.range(1).select(
        explode(lit(list(EXPECTED_CASTS[data_type]))).alias("text")
    )
    assert (
        dict(
            collect_sorted_tuples(
                input_df.withColumn("value", parse("text", data_type))
            )
        )
        == EXPECTED_CASTS[data_type]
    )


def test_day_parts_change_on_the_hour(spark):
    expected_day_parts = {
        "00:00:00": "late_night",
        "05:59:59": "late_night",
        "06:00:00": "morning",
        "11:59:59": "morning",
        "12:00:00": "afternoon",
        "17:59:59": "afternoon",
        "18:00:00": "evening",
        "22:59:59": "evening",
        "23:00:00": "late_night",
    }
    actual = clean_and_collect(
        spark,
        [raw_trip(f"2015-01-15 {time}") for time in expected_day_parts],
        "day_part",
    )
    assert actual == {
        index: (day_part,) for index, day_part in enumerate(expected_day_parts.values())
    }


def test_duration_truncates_timestamps_to_seconds_and_partition_uses_pickup(spark):
    rows = [
        raw_trip(),
        raw_trip(**{PICKUP: "2015-01-15 10:00:00.9", DROPOFF: "2015-01-15 10:00:01.1"}),
        raw_trip("2015-12-31 23:55"),
        raw_trip(**{DROPOFF: "2015-01-15 09:58:30"}),
    ]
    assert clean_and_collect(spark, rows, "trip_duration_minutes", "year", "month") == {
        0: (10.5, 2015, 1),
        1: (1 / 60, 2015, 1),
        2: (10.5, 2015, 12),
        3: (-1.5, 2015, 1),
    }


def test_invalid_trips_are_flagged_and_kept(spark):
    invalid_rows = [raw_trip(**{DROPOFF: "2015-01-15 10:00:00"})] + [
        raw_trip(**{column: value})
        for column in ("passenger_count", "trip_distance", "total_amount")
        for value in ("0", "-1")
    ]
    valid_rows = [
        raw_trip(**{DROPOFF: "2015-01-17 10:00:00"}),
        raw_trip(trip_distance="Infinity"),
        raw_trip(fare_amount="-3"),
        raw_trip(vendorid="", tip_amount="N/A"),
    ]
    expected_flags = [(False,)] * len(invalid_rows) + [(True,)] * len(valid_rows)
    assert clean_and_collect(spark, invalid_rows + valid_rows, "is_valid") == dict(
        enumerate(expected_flags)
    )


def test_rows_missing_critical_values_are_dropped(spark):
    missing_values = (None, "", "N/A", "NaN")
    rows = [
        raw_trip(**{column: value})
        for column in CRITICAL_COLUMNS
        for value in missing_values
    ]
    assert clean_and_collect(spark, rows) == {}


def test_deduplicates_after_casting_and_ignores_source_metadata(spark):
    duplicate_rows = [
        raw_trip(),
        raw_trip(received="2015-04-01", source_file="b.csv"),
        raw_trip(
            total_amount="12.30", extra="-0.0", passenger_count="01", driver_note=""
        ),
    ]
    other_rows = [raw_trip(cab_id="07"), raw_trip(extra="NaN"), raw_trip(extra="NaN")]
    bronze_df = make_bronze_df(
        spark, *duplicate_rows, *other_rows, *[raw_trip(total_amount=None)] * 3
    )
    assert cleaning.clean(bronze_df).count() == 3
    assert_same_table(
        cleaning.clean(bronze_df.union(bronze_df).repartition(5)),
        cleaning.clean(bronze_df),
    )
    assert cleaning.audit_cleaning(bronze_df).first().asDict() == {
        "rows_in": 9,
        "rows_out": 3,
        "rows_removed": 6,
        "duplicates_removed": 5,
        "incomplete_removed": 1,
    }


def test_strict_mode_raises_on_unparseable_values_even_in_dropped_rows(spark):
    parseable_rows = [raw_trip(), raw_trip(extra=""), raw_trip(total_amount="NaN")]
    assert (
        cleaning.clean(make_bronze_df(spark, *parseable_rows), strict=True).count() == 2
    )
    malformed_df = make_bronze_df(
        spark, *parseable_rows, raw_trip(vendorid="1.0", total_amount=None)
    )
    with pytest.raises(Exception, match="unreadable vendorid: 1.0"):
        cleaning.clean(malformed_df, strict=True).count()


def test_accepts_any_schema_with_required_columns(spark):
    bronze_df = (
        make_bronze_df(spark, raw_trip(), raw_trip(cab_id="8"))
        .select(col("cab_id").alias("cab no. `1`"), *CAST_TYPES)
        .withColumnRenamed("vendorid", "VendorID")
    )
    silver_df = cleaning.clean(bronze_df)
    assert silver_df.dtypes[:2] == [("cab no. `1`", "string"), ("VendorID", "int")]
    assert silver_df.count() == 2
    with pytest.raises(ValueError, match="mta_tax"):
        cleaning.clean(bronze_df.drop("mta_tax"))
