"""Full builds and incremental refreshes of the Gold tables from Silver."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, when, year, zeroifnull

from farelake.functions import utc
from farelake.operators import summaries
from farelake.schema import PICKUP
from farelake.sources.parquet import ParquetTable
from farelake.sources.silver import SilverTable

REFRESH_COLUMNS = ("trips_before", "refresh")


def build_daily_summary(silver: SilverTable, gold: ParquetTable) -> None:
    """Overwrite Gold with a daily summary of the valid trips in the Silver table."""
    gold.overwrite(summaries.daily_trip_summary(silver.read()))


def build_zone_summary(silver_df: DataFrame, gold: ParquetTable) -> None:
    """Overwrite Gold with one summary row per pickup zone and month."""
    gold.overwrite(summaries.zone_monthly_summary(silver_df))


def refresh_daily_summary(
    silver: SilverTable, gold: ParquetTable, days: Collection[dt.date]
) -> None:
    """Recompute the given days from Silver and merge them into Gold by ``trip_date``.

    ``trips_before`` holds each row's previous trip count, and ``refresh`` holds its status:
    ``added`` (new row), ``updated`` (trip count changed) or ``kept`` (trip count unchanged). Days
    are recomputed in full, so repeating a refresh leaves the summary metrics unchanged.
    """
    gold.recover()
    recomputed_df = summaries.daily_trip_summary(silver.read_days(days))
    existing_df = (
        gold.read().select(*recomputed_df.columns)
        if gold.exists()
        else recomputed_df.limit(0)
    )
    refreshed_df = existing_df.filter(~utc.is_in_dates("trip_date", days)).unionByName(
        recomputed_df
    )

    previous_count = col("trips_before")
    refresh_status = (
        when(previous_count.isNull(), "added")
        .when(previous_count != col("total_trips"), "updated")
        .otherwise("kept")
    )
    previous_counts_df = existing_df.select(
        "trip_date", col("total_trips").alias("trips_before")
    )
    merged_df = refreshed_df.join(previous_counts_df, "trip_date", "left").withColumns(
        {"trips_before": zeroifnull(previous_count), "refresh": refresh_status}
    )
    gold.overwrite(merged_df.hint("rebalance"))


def refresh_monthly_validation(
    silver: SilverTable,
    daily_counts: ParquetTable,
    report: ParquetTable,
    days: Collection[dt.date],
) -> None:
    """Refresh ``daily_counts`` from Silver for ``days`` and roll it up into the monthly ``report``.

    If ``daily_counts`` does not exist yet, all days are backfilled.
    """
    daily_counts.recover()
    trips_df = silver.read_days(days) if daily_counts.exists() else silver.read()
    counts_df = trips_df.groupBy(
        utc.date(PICKUP).alias("trip_date"), "is_valid"
    ).count()
    if daily_counts.exists():
        counts_df = counts_df.unionByName(
            daily_counts.read().filter(~utc.is_in_dates("trip_date", days))
        )
    daily_counts.overwrite(counts_df.hint("rebalance"))
    month_keys = year("trip_date").alias("trip_year"), month("trip_date").alias(
        "trip_month"
    )
    totals_df = (
        daily_counts.read()
        .groupBy(*month_keys, "is_valid")
        .agg(F.sum("count").alias("total_trips"))
    )
    report.overwrite(totals_df)
