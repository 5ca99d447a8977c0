"""Data quality checks on delivered files before ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    get,
    least,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from farelake.functions import csv_text
from farelake.operators.deliveries import DELIVERY_ORDER, path_histories
from farelake.operators.running import max_before, with_running_aggregates
from farelake.sources.scratch import materialize


def audit_source_files(deliveries: DataFrame) -> DataFrame:
    """Report each delivery's header status, ragged lines and whether it is current or a duplicate.

    File contents are read once and never shuffled; duplicates are detected by SHA-256 digest.
    """
    lines, header = col("lines"), col("names")
    is_readable = col("status").isin(csv_text.STANDARD, csv_text.DRIFTED)

    def null_if_unreadable(line_count: Column) -> Column:
        return when(is_readable, line_count.cast("bigint"))

    profiled = (
        deliveries.withColumn("lines", csv_text.non_blank_lines(col("file_text")))
        .withColumn("names", csv_text.header_names(get(lines, 0)))
        .withColumn("status", csv_text.file_status(col("file_path"), header))
        .withColumn("widths", when(is_readable, transform(lines, csv_text.field_count)))
        .select(
            "file_path",
            *DELIVERY_ORDER,
            unhex(sha2("file_text", 256)).alias("digest"),
            "status",
            null_if_unreadable(size(lines) - 1).alias("data_lines"),
            null_if_unreadable(
                size(F.filter("widths", lambda n: n < size(header)))
            ).alias("short_lines"),
            null_if_unreadable(
                size(F.filter("widths", lambda n: n > size(header)))
            ).alias("long_lines"),
        )
    )
    file_stats = materialize(profiled, "file-facts").frame
    originals = file_stats.groupBy("digest").agg(
        F.min("file_id").alias("first_identical_id")
    )
    latest_deliveries = path_histories(file_stats).select(
        col("latest_id").alias("file_id"), lit(True).alias("is_current")
    )
    return (
        file_stats.join(originals, "digest")
        .join(latest_deliveries, "file_id", "left")
        .fillna({"is_current": False})
        .select(
            "file_id",
            "file_path",
            "is_current",
            "first_identical_id",
            "status",
            "data_lines",
            "short_lines",
            "long_lines",
        )
    )


def redelivery_diff(deliveries: DataFrame) -> DataFrame:
    """Count the lines kept, added and removed between consecutive deliveries of the same path.

    Files are compared as multisets of lines. Lines are exploded and counted per delivery pair
    rather than putting both files in one row, so even a very large diff is spread across tasks.
    """
    with_previous = with_running_aggregates(
        deliveries.select("file_path", *DELIVERY_ORDER),
        ["file_path"],
        DELIVERY_ORDER,
        previous=max_before(struct(*DELIVERY_ORDER)),
    )
    pairs = materialize(
        with_previous.filter(col("previous").isNotNull()).select(
            "file_id", "file_path", col("previous.file_id").alias("previous_file_id")
        ),
        "redeliveries",
    ).frame

    def select_version(id_col: str, is_new: bool) -> DataFrame:
        return pairs.select("file_id", id_col, lit(is_new)).toDF(
            "file_id", "text_id", "is_new"
        )

    contents = deliveries.select(col("file_id").alias("text_id"), "file_text")
    new_count = col("now")
    old_count = col("before")
    unchanged_count = least(new_count, old_count)
    changes = (
        contents.join(
            select_version("file_id", True).unionByName(
                select_version("previous_file_id", False)
            ),
            "text_id",
        )
        .withColumn("line", explode(csv_text.all_lines(col("file_text"))))
        .filter(col("line") != "")
        .groupBy("file_id", "line")
        .agg(count_if("is_new").alias("now"), count_if(~col("is_new")).alias("before"))
        .groupBy("file_id")
        .agg(
            F.sum(unchanged_count).alias("lines_kept"),
            F.sum(new_count - unchanged_count).alias("lines_added"),
            F.sum(old_count - unchanged_count).alias("lines_removed"),
        )
    )
    return pairs.join(changes, "file_id", "left").fillna(0)
