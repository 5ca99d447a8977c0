"""The insults in this file are synthetic test data."""

from collections import Counter

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from farelake.llm import queries
from tests.llm.samples import generate_text, table

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
PIECE_COLUMNS = "doc_id piece start length ids_crc32 sequence_id offset"
LEADING_COLUMNS = {
    queries.personal_data: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.warc_round_trip: "page_id payload_bytes payload_digest record_type refers_to",
    queries.repeated_passages: "doc_id text removed",
    queries.similar_embeddings: "vec_id n_links component_id kept",
    queries.packed_sequences: PIECE_COLUMNS,
    queries.exact_duplicates: "doc_id keep_id group_size kept text_sha256",
    queries.stored_tokens: "doc_id start n_tokens ids_crc32",
    queries.toxicity_scores: "doc_id held_out score predicted",
    queries.source_mix: "doc_id size source_size target taken",
    queries.near_duplicates: "doc_id class_id class_size kept",
    corpus_pipeline.run: PIECE_COLUMNS,
}


def write_tables(spark, data_dir, **rows):
    for name, schema in TABLE_SCHEMAS.items():
        table(spark, rows.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_tables_produce_empty_results(spark, empty_corpus, query, monkeypatch):
    if query in (queries.personal_data, queries.source_mix):
        # These two queries must also avoid running Python on the executors (no UDFs or RDDs).
        monkeypatch.delattr(UserDefinedFunction, "__call__")
        monkeypatch.setattr(DataFrame, "rdd", None)
    result_df = query(spark, empty_corpus)
    assert " ".join(result_df.columns).startswith(LEADING_COLUMNS[query])
    assert result_df.collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), "ab"[doc_id % 2]) for doc_id in range(40)
    ]
    toxic_rows = [
        (100 + i, f"{generate_text(-i, 99)} dunce", "a") for i in range(1, 13)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], "b"),
        (201, f"{clean_rows[2][1]} more", "a"),
        clean_rows[4],
    ]
    empty_rows = [(300, None, None), (None, "", "a")]
    labels = [(row[0], 0) for row in clean_rows] + [
        (row[0], 1) for row in toxic_rows[:-1]
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=clean_rows + toxic_rows + duplicate_rows + empty_rows,
        labels=labels,
    )

    packed_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    )
    # Source "a" is capped at two copies, which leaves enough budget for one copy of "b".
    assert packed_counts == {
        doc_id: 2 if source == "a" else 1 for doc_id, _, source in clean_rows
    }
