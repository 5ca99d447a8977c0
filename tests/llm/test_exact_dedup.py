import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import substring

from farelake.llm import exact_dedup, queries
from farelake.llm.corpus import filter_kept_documents
from farelake.llm.exact_dedup import SnapshotIndex, find_exact_duplicates
from farelake.llm.fuse_filter import FuseFilter
from tests.llm.samples import documents, generate_text


@pytest.mark.parametrize("size", [0, 1, 2, 3, 17, 1_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(
        2**64, size=size + 200_000, dtype=np.uint64
    )
    serialized = FuseFilter.of(np.tile(keys[:size], 2)).to_bytes()
    matches = FuseFilter.from_bytes(serialized).contains(keys)
    assert matches[:size].all()
    assert matches[size:].sum() <= 15
    assert len(serialized) <= 2.4 * size + 500


def test_exact_duplicates_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    actual = queries.exact_duplicates(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_finds_duplicates_within_and_across_snapshots(spark, tmp_path):
    rng = random.Random(6)
    pool = [f"text {i}" for i in range(200)] + ["a third of all rows"] * 100
    texts = [rng.choice(pool) + rng.choice(["", "\t", " \r\n"]) for _ in range(900)]
    rows = list(enumerate(texts))
    for batch in (rows[:20], rows[20:500], rows[500:]):
        existing_files = {
            path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
        }
        SnapshotIndex(spark, str(tmp_path), keys_per_bucket=20).add(
            documents(spark, batch)
        )
        assert all(path.read_bytes() == data for path, data in existing_files.items())

    expected = []
    for doc_id, text in rows:
        duplicates = [
            (-len(other), other_id)
            for other_id, other in rows
            if other.strip() == text.strip()
        ]
        expected.append(
            (doc_id, min(duplicates)[1], len(duplicates), min(duplicates)[1] == doc_id)
        )
    decisions = SnapshotIndex(spark, str(tmp_path)).decisions().collect()
    assert sorted(row[:4] for row in decisions) == expected


def test_digest_collisions_are_not_treated_as_duplicates(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda body: substring(body, 1, 1))
    index = SnapshotIndex(spark, str(tmp_path))
    index.add(documents(spark, [(1, "apple"), (2, "berry")]))
    with pytest.raises(Exception, match="the same digest"):
        index.add(documents(spark, [(8, "cedar"), (9, "cherry")]))
    index.add(documents(spark, [(3, "apricot"), (4, "berry")]))
    assert dict(row[:2] for row in index.decisions().collect()) == {
        1: 1,
        2: 2,
        3: 3,
        4: 2,
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    kept_rows = [
        (3, " \v\f"),
        (4, "a\u00a0b"),
        (5, "AB"),
        (9, "ab"),
        (7, long_text),
        (None, "own"),
    ]
    kept_rows += [(8, long_text + "x"), (8, "shares its id")]
    dropped_rows = [(1, None), (2, ""), (None, "ab"), (7, long_text), (None, "own")]
    corpus_df = documents(spark, kept_rows + dropped_rows)
    deduped_df = filter_kept_documents(corpus_df, find_exact_duplicates(corpus_df))
    assert deduped_df.columns == corpus_df.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        kept_rows, key=str
    )
