"""Predefined queries that run the corpus operators on full tables with production parameters.

Each takes a Spark session and a directory containing the Parquet tables ``documents``, ``labels``,
``pages`` and ``embeddings``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
    translate,
    zeroifnull,
)

from farelake.llm.corpus import document_id
from farelake.llm.embedding_dedup import find_similar_vectors
from farelake.llm.exact_dedup import find_exact_duplicates
from farelake.llm.mixing import plan_mix
from farelake.llm.near_dedup import find_near_duplicates
from farelake.llm.packing import tokenize_and_split, pack
from farelake.llm.pii import find_personal_data
from farelake.llm.pii_mentions import KINDS
from farelake.llm.repeated_text import remove_repeated_text
from farelake.llm.token_store import TokenStore
from farelake.llm.tokens import ID_TYPE, default_tokenizer_path
from farelake.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from farelake.llm.warc_reader import read_archives
from farelake.llm.warc_writer import write_archives
from farelake.sources.scratch import new_scratch_path

MIN_COSINE = 0.93
PACKED_END_ID = 0
STORED_END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_REPEATS = 2

# DuckDB SQL equivalent of :func:`exact_duplicates`.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER ranked = 1 AS kept,
       sha256(body) AS text_sha256
FROM normalised
WINDOW ranked AS (PARTITION BY body ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet input table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the format-based spans."""

    def serialize_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def serialize_spans(spans: Column) -> Column:
        return array_join(transform(spans, serialize_span), ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter(format_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    format_spans = F.filter("spans", lambda span: span["by_form"])
    return find_personal_data(read_corpus_table(spark, data_dir)).spans.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in KINDS),
        sha2(serialize_spans(format_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size(format_spans)).cast("long").alias("n_discovered"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read back the record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages from each document and report the removed spans."""
    word_counts = col("removed.words")
    return remove_repeated_text(read_corpus_table(spark, data_dir)).select(
        *("doc_id", "text", "removed"),
        aggregate(word_counts, lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "removed_words"
        ),
        zeroifnull(array_max(word_counts)).alias("longest_removed_words"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each vector to its near-duplicates with the same label and identify the one to keep."""
    return find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    return packing_report(read_corpus_table(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).select(
        *("doc_id", "keep_id", "group_size", "kept"),
        translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's offset, token count and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_corpus_table(spark, data_dir), default_tokenizer_path(), STORED_END_ID
    )
    return store.documents().select(
        *("doc_id", "start"),
        expr(f"length(ids) DIV {ID_TYPE.itemsize}").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 25% of the labels held out."""
    scored = read_corpus_table(spark, data_dir).select(
        document_id(),
        _is_held_out().alias("held_out"),
        toxicity_model(spark, data_dir).score().alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document to meet the target source weights."""
    return mix_plan(read_corpus_table(spark, data_dir)).drop("document")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(read_corpus_table(spark, data_dir)).drop("document")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labeled documents, excluding the held-out set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir), train_labels)


def mix_plan(documents: DataFrame) -> DataFrame:
    """Run :func:`plan_mix` with the production weights, total share and repeat limit."""
    return plan_mix(
        documents, SOURCE_WEIGHTS, total_share=MIX_SHARE, max_repeats=MAX_REPEATS
    )


def packing_report(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a CRC32 checksum."""
    pieces = tokenize_and_split(documents, default_tokenizer_path(), PACKED_END_ID)
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
