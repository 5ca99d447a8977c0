"""Small synthetic corpora and reference implementations for testing the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from farelake.llm.tokens import default_tokenizer_path
from farelake.sources.scratch import create_local_dataframe

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "document",
    "row",
    "size",
    "kept",
    "score",
    "copies",
    "start",
    "length",
    "node",
)


def table(spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns to test name collisions."""
    df = create_local_dataframe(spark, rows, StructType.fromDDL(schema_ddl)).coalesce(2)
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def generate_text(seed: object, num_words: int) -> str:
    """Generate text from random words. Texts from different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("bdfgklmnprstaeiou", k=6)) for _ in range(num_words)
    )


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


def encode_token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
