"""Test the streaming jobs with late, duplicate and out-of-order input, and with mid-batch failures."""

import uuid

import pytest
from farelake.operators.enrichment import with_partition_keys
from farelake.plans.silver import add_new_trips
from farelake.streaming.ledger import KeyVersionStore
from tests.builders import (
    delete,
    frame,
)
from tests.comparing import collect_sorted_tuples


def test_version_store_size_scales_with_keys_not_batches(spark, tmp_path):
    store = KeyVersionStore(spark, str(tmp_path), "id", ["version"])
    for batch_id in range(12):
        store.put(
            spark.range(2, numPartitions=1).selectExpr("id", f"{batch_id} AS version"),
            batch_id,
        )
    assert collect_sorted_tuples(store.current()) == [(0, 11), (1, 11)]
    assert len(list(tmp_path.rglob("*.parquet"))) <= 4
