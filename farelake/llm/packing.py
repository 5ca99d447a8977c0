"""Best-fit-decreasing bin packing of documents into training sequences.

The sequential algorithm takes pieces in descending length order and assigns each to the smallest
gap that fits it. Here, each bulk-synchronous iteration processes all pending pieces in parallel:

1. Allocate empty sequences, using a lower bound on the number that the pending pieces need.
2. Range-sort gaps and pieces together by descending length. This reduces best fit to bracket
   matching: a gap opens, a piece closes, and each piece matches the smallest remaining gap that
   fits it. Pieces competing for a gap are ordered by rank, and the rest get the next larger gaps.
3. Compute each bracket's depth with a prefix sum, and match each gap to the next row at its depth.
   A depth has at most two rows of any one length, so common lengths do not create hot keys.
4. Materialize the remaining free space, and repeat with the unassigned pieces.

Packing a corpus takes about ten iterations, each over fewer rows. They do not shuffle token ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from farelake.llm.arrays import binary_array, sizes_to_offsets, concat_ranges
from farelake.llm.corpus import (
    document_id,
    small_arrow_batches,
    temp_column_name,
    text_or_empty,
)
from farelake.llm.tokens import BroadcastTokenizer
from farelake.operators.running import with_exclusive_prefix_sum
from farelake.sources.scratch import materialize

CAPACITY = 2_048

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (see ``ID_TYPE``).
    Only a document's first piece can be shorter than ``capacity``. An empty or null text yields one
    piece containing just the EOS token. Duplicate rows each yield their own pieces, so a data mix
    can repeat documents.
    """
    tokenizer = BroadcastTokenizer(documents.sparkSession, tokenizer_path, eos_id)

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, offsets in tokenizer.encode(batches):
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                doc_lengths[row_idx]
                - (piece_counts[row_idx] - 1 - piece_idx) * capacity
            )
            lengths = np.minimum(ends, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": binary_array(token_ids, sizes_to_offsets(lengths)),
                }
            )

    return documents.select(document_id(), text_or_empty()).mapInArrow(
        split_batches, _PIECE_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Sequences are filled contiguously from offset 0. Raises ``ValueError`` if a ``length`` is null,
    below 1 or above ``capacity``. Ties in length are broken by row hash, so the result does not
    depend on the input partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    item_col = temp_column_name()
    rank_col = temp_column_name()
    indexed = pieces.withColumns(
        {item_col: monotonically_increasing_id(), rank_col: xxhash64("*")}
    )
    valid_count = count_if(col("length").between(1, capacity))
    with small_arrow_batches(pieces.sparkSession):
        materialized = materialize(indexed, "pieces", fitting=valid_count)
    if materialized.measures["fitting"] != materialized.rows:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    state = materialized.frame.select(
        lit(None).cast("long").alias("sequence_id"),
        lit(0).cast("long").alias("free"),
        col(item_col).alias("item"),
        col(rank_col).alias("rank"),
        col("length").cast("long"),
    )
    states, num_sequences = [state], 0
    while True:
        pending = state.filter(col("sequence_id").isNull())
        slots = state.dropna(subset="sequence_id")
        gaps = slots.groupBy("sequence_id").agg(F.sum("free").alias("length"))
        piece_counts, gap_counts = _length_histograms(pending, gaps, capacity)
        lengths = np.flatnonzero(piece_counts).tolist()
        if not lengths:
            break
        num_needed = _min_sequences_needed(piece_counts, gap_counts)
        new_sequences = pieces.sparkSession.range(
            num_sequences, num_sequences + num_needed
        ).select("id", lit(capacity))
        num_sequences += num_needed
        usable_gaps = gaps.filter(col("length") >= lengths[0]).union(new_sequences)
        state = materialize(
            _assign_pieces_to_slots(
                pending, _split_gaps_into_slots(usable_gaps, lengths[-1])
            ),
            "sweep",
        ).frame
        states.append(state)

    assigned = reduce(DataFrame.union, states).dropna(subset=["sequence_id", "item"])
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("length"), "rank", "item"
    )
    offset = F.sum("length").over(sequence_window) - col("length")
    positions = assigned.select(
        col("item").alias(item_col), "sequence_id", offset.alias("offset")
    )
    return materialized.frame.join(positions, item_col).drop(item_col, rank_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with concatenated ``ids`` and ``pieces`` metadata."""
    piece = struct("offset", "length", "doc_id")
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sort_array(collect_list(piece)).alias("pieces"),
    )


def _length_histograms(
    pending: DataFrame, gaps: DataFrame, capacity: int
) -> np.ndarray:
    """Count the pending pieces and the gaps of each length from 0 to ``capacity``."""
    combined = pending.select(lit(0).alias("kind"), "length").union(
        gaps.select(lit(1), "length")
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for kind, length, count in combined.groupBy("kind", "length").count().collect():
        counts[kind, length] = count
    return counts


def _min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, based on piece count and total length."""
    capacity = len(piece_counts) - 1
    lengths = np.flatnonzero(piece_counts)
    pieces_at_least = _suffix_sums(piece_counts)
    gaps_at_least = _suffix_sums(gap_counts)
    # A gap fits one piece of length n for each multiple of n up to its own length.
    shortfall = pieces_at_least[lengths] - [
        gaps_at_least[length::length].sum() for length in lengths
    ]
    num_needed = np.ceil(shortfall / (capacity // lengths)).max()
    # Defer the total-length bound until all pieces over half the capacity are assigned. Otherwise,
    # extra empty sequences would take the small pieces that could share a sequence with them.
    if 2 * lengths[-1] <= capacity:
        excess_tokens = _suffix_sums(
            (piece_counts - gap_counts) * np.arange(capacity + 1)
        ).max()
        num_needed = max(num_needed, np.ceil(excess_tokens / capacity))
    return max(int(num_needed), 0)


def _suffix_sums(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def _split_gaps_into_slots(gaps: DataFrame, max_length: int) -> DataFrame:
    """Split each gap into as many slots of at least ``max_length`` as fit, or leave it whole.

    Each iteration assigns one piece per slot, so short pieces would otherwise need thousands of
    iterations.
    """
    extra_slots = greatest(expr(f"length DIV {max_length}") - 1, lit(0))
    slot_length = when(
        col("rank") == 0, col("length") - extra_slots * max_length
    ).otherwise(max_length)
    slots = gaps.withColumn("rank", explode(sequence(lit(0), extra_slots)))
    return slots.select(
        col("sequence_id").alias("id"), "rank", slot_length.alias("length")
    )


def _assign_pieces_to_slots(pending: DataFrame, slots: DataFrame) -> DataFrame:
    """Return each slot with its assigned piece, if any, plus the pieces left unassigned."""
    pieces = pending.select(
        col("item").alias("id"), "rank", "length", lit(-1).alias("step")
    )
    brackets = slots.withColumn("step", lit(1)).unionByName(pieces)
    sort_keys = [desc("length"), desc("step"), col("rank"), col("id")]
    is_slot = col("step") == 1
    depth_window = Window.partitionBy(col("depth") + is_slot.cast("int")).orderBy(
        *sort_keys
    )
    matched = with_exclusive_prefix_sum(
        brackets, sort_keys, col("step"), "depth"
    ).withColumns(
        {
            "successor": lead(struct("id", "rank", "length")).over(depth_window),
            "is_first": lag("id").over(depth_window).isNull(),
        }
    )
    piece = when(is_slot, col("successor")).otherwise(struct("id", "rank", "length"))
    return matched.filter(is_slot | col("is_first")).select(
        when(is_slot, col("id")).alias("sequence_id"),
        (col("length") - zeroifnull(piece["length"])).alias("free"),
        piece["id"].alias("item"),
        piece["rank"].alias("rank"),
        piece["length"].alias("length"),
    )
