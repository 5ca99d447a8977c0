"""Run each streaming job over a full table from ``data_dir`` in chunks, restarting between chunks.

Every query writes to new directories and tables, and returns their final contents.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from farelake.operators.enrichment import with_partition_keys
from farelake.plans.gold import REFRESH_COLUMNS
from farelake.schema import DROPOFF, PERIOD_COLUMNS
from farelake.sources.parquet import ParquetTable
from farelake.sources.scratch import new_scratch_path
from farelake.sources.serving_database import new_serving_table
from farelake.sources.silver import SilverTable, cluster_by_pickup
from farelake.sources.tables import read_table
from farelake.streaming.tables import (
    BatchTable,
    CorrectedTrips,
    DeliveredLines,
    WindowCounts,
)
