"""Parse numbers and timestamps from raw strings.

A plain cast is too permissive (a bare ``12:00:00`` becomes noon on the run date) and incurs an
exception for every value it rejects, so strings are cast only when they match an accepted format.

The functions take column names. Those ending in ``_sql`` return Spark SQL, so a projection over
dozens of columns needs only one JVM call; streaming jobs build one for every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from farelake.schema import BIGINT, DOUBLE, INT, TIMESTAMP

_INTEGER_PATTERN = r"[+-]?\d++"
_PATTERNS_BY_TYPE = {
    INT: _INTEGER_PATTERN,
    BIGINT: _INTEGER_PATTERN,
    DOUBLE: r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|-?Infinity",
    TIMESTAMP: r"(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?",
}
_WHITE_SPACE = " \t\n\v\f\r"


def identifier(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def empty_as_null(name: str) -> Column:
    """Replace empty strings with null."""
    col_sql = identifier(name)
    return expr(f"IF({col_sql} = '', NULL, {col_sql})")


def is_missing(name: str) -> Column:
    """Return true where a string column is null or empty."""
    return expr(f"coalesce({identifier(name)}, '') = ''")


def parse(name: str, data_type: DataType) -> Column:
    """Parse a string column, ignoring surrounding ASCII whitespace. Malformed values become null.

    Integers are an optional sign and digits. Doubles use decimal or scientific notation, or are
    ``NaN``, ``Infinity`` or ``-Infinity``. Timestamps are ``yyyy-MM-dd HH:mm:ss`` in UTC, with an
    optional ``T`` in place of the space and optional fractional seconds.
    """
    return expr(parse_sql(name, data_type))


def parse_sql(name: str, data_type: DataType) -> str:
    """Return the Spark SQL expression for :func:`parse`."""
    if data_type not in _PATTERNS_BY_TYPE:
        raise ValueError(f"cannot parse text as {data_type.simpleString()}")
    col_sql = identifier(name)
    format_check = rf"{col_sql} RLIKE r'\A\s*+(?:{_PATTERNS_BY_TYPE[data_type]})\s*+\z'"
    if data_type == TIMESTAMP:
        col_sql = _with_utc_suffix_sql(col_sql)
    else:
        format_check = f"{_is_plain_number_sql(col_sql)} OR {format_check}"
    return (
        f"IF({format_check}, try_cast({col_sql} AS {data_type.simpleString()}), NULL)"
    )


def is_unreadable_sql(name: str, value_sql: str) -> str:
    """Return a SQL predicate that is true where a non-empty string parses to null."""
    return f"isnull({value_sql}) AND coalesce({identifier(name)}, '') != ''"


def _is_plain_number_sql(col_sql: str) -> str:
    """Return a fast-path predicate that matches most numbers and is much cheaper than a regex.

    A string that starts like a decimal number and ends in a digit can be validated by the cast.
    """
    suffix = f"octet_length({col_sql}) = 1 OR contains('0123456789', substring({col_sql}, -1, 1))"
    return f"({col_sql} >= '-' AND {col_sql} < ':' AND ({suffix}))"


def _with_utc_suffix_sql(col_sql: str) -> str:
    """Return SQL for a timestamp string that casts as UTC. The optimizer prunes the dead branch."""
    suffixed_sql = f"concat(btrim({col_sql}, '{_WHITE_SPACE}'), 'Z')"
    return f"IF(current_timezone() IN ('UTC', 'Etc/UTC'), {col_sql}, {suffixed_sql})"
