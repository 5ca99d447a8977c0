"""The serving database that the built-in queries publish to.

It is configured with ``spark.farelake.jdbc.url`` and, for credentials and other JDBC properties,
``spark.farelake.jdbc.<property>``. Without them, a local session falls back to the embedded Derby
engine bundled with Spark. Derby runs in Spark's own process, so other processes cannot connect.
"""

from __future__ import annotations

import re
import uuid
from functools import cache
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from farelake.sources.jdbc import JdbcTable
from farelake.sources.locations import Location
from farelake.sources.scratch import new_scratch_path

SETTINGS_PREFIX = "spark.farelake.jdbc."


def new_serving_table(spark: SparkSession) -> JdbcTable:
    """Return a handle to a uniquely named table in the session's serving database."""
    properties = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    url = properties.pop("url", None) or _get_embedded_database_url(spark)
    return JdbcTable(spark, url, f"trips_{uuid.uuid4().hex[:12]}", properties)


@cache
def _get_embedded_database_url(spark: SparkSession) -> str:
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    database_dir = Location(spark, new_scratch_path(spark, "database"))
    parsed_uri = urlsplit(database_dir.uri)
    if parsed_uri.scheme != "file":
        return "jdbc:derby:memory:farelake;create=true"
    database_dir.make_folder()
    path = unquote(parsed_uri.path)
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    return f"jdbc:derby:{path}/serving;create=true"
