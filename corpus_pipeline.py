"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, exact deduplication, near-duplicate removal, source mixing by
target weight, and sequence packing. Every stage except the last preserves its input schema. Each
stage's output is materialized as Parquet in the shared scratch directory, so losing an executor
never recomputes an earlier stage. Intermediate tables are released once the output is written.

See :mod:`farelake.llm.corpus` and the individual operators for how the stages handle null and empty
text, null and duplicate ids, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.llm import queries
from farelake.llm.corpus import set_small_arrow_batches, filter_kept_documents
from farelake.llm.exact_dedup import find_exact_duplicates
from farelake.llm.mixing import apply_mix_plan
from farelake.llm.near_dedup import find_near_duplicates
from farelake.sources.scratch import (
    new_scratch_path,
    short_lived_tables,
    materialize_to_path,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled documents in ``sf_dir``.

    As the first stage, it also lowers the session's Arrow batch size for the whole pipeline.
    """
    set_small_arrow_batches(spark)
    return queries.toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return filter_kept_documents(docs, find_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to meet source targets. Copies keep their id."""
    return apply_mix_plan(docs, queries.mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every row, including upsampled copies, into 2,048-token sequences."""
    return queries.packing_report(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with short_lived_tables():
            docs = materialize_to_path(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            ).frame
    return docs
