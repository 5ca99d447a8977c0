"""Line-based CSV reads that split each file across tasks, and splittable CSV exports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import encode

from farelake.functions import csv_text
from farelake.functions.parsing import identifier, sql_literal
from farelake.schema import TRIP_COLUMNS, text_schema
from farelake.session import temporary_setting

# Use Spark's CSV source only to split files into lines and skip headers. Its parser would fail on
# lines with too many fields and drop a byte order mark (BOM) at the start of a split. A line
# decoded as Latin-1 cannot contain a BOM or these separator, quote and escape characters, so it is
# read intact as a single field.
_WHOLE_LINE_CSV_OPTIONS = {
    "encoding": "ISO-8859-1",
    "sep": "\u0100",
    "quote": "\u0101",
    "escape": "\u0101",
    "charToEscapeQuoteEscaping": "\u0101",
    "header": "true",
}
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Exports escape line breaks and the escape character itself so that each record stays on one line.
_ESCAPES = {"\x1b": "\x1be", "\n": "\x1bn", "\r": "\x1br"}
# About 150 MB of trip records.
_ROWS_PER_EXPORTED_FILE = 1_000_000


def read_lines(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str], **options: object
) -> DataFrame:
    """Read each non-blank ``line`` after the header with its ``file_uri``, stripping LF or CRLF.

    Headers that do not match ``columns`` are logged. ``options`` are passed to Spark's CSV reader.
    """
    escaped_paths = [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]
    reader = spark.read.schema(text_schema([",".join(columns)])).options(
        **_WHOLE_LINE_CSV_OPTIONS
    )
    with temporary_setting(
        spark, _LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism
    ):
        raw_df = reader.options(**options).csv(escaped_paths)
    strip_cr_sql = "substring(bytes, 1, length(bytes) - int(endswith(bytes, x'0D')))"
    return (
        raw_df.select("_metadata.file_path", encode(raw_df[0], "ISO-8859-1"))
        .toDF("file_uri", "bytes")
        .selectExpr("file_uri", f"make_valid_utf8(string({strip_cr_sql})) AS line")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Export string columns to a new CSV directory that round-trips through :func:`read_csv`."""
    escaped_columns = [
        f"{_build_replace_sql(identifier(name), _ESCAPES.items())} AS {identifier(name)}"
        for name in df.columns
    ]
    df.selectExpr(*escaped_columns).write.options(
        header=True,
        maxRecordsPerFile=_ROWS_PER_EXPORTED_FILE,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **csv_text.CSV_DIALECT,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = TRIP_COLUMNS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a common header. A header mismatch fails the job.

    With ``multi_line``, quoted fields may contain unescaped line breaks, but each file is read by
    a single task.
    """
    if multi_line:
        reader = spark.read.schema(text_schema(columns)).options(**csv_text.CSV_DIALECT)
        return reader.csv(path, header=True, enforceSchema=False, multiLine=True)
    unescape_sql = _build_replace_sql(
        "line", [(escaped, char) for char, escaped in reversed(_ESCAPES.items())]
    )
    lines = read_lines(spark, [path], columns, enforceSchema=False)
    return csv_text.split_fields(lines.selectExpr(f"{unescape_sql} AS line"), columns)


def _build_replace_sql(text_sql: str, replacements: Iterable[tuple[str, str]]) -> str:
    for old, new in replacements:
        text_sql = f"replace({text_sql}, {sql_literal(old)}, {sql_literal(new)})"
    return text_sql
