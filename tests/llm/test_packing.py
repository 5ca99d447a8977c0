from bisect import bisect_left, insort
from itertools import groupby

import numpy as np
import pytest

from farelake.llm.packing import assemble_sequences, tokenize_and_split, pack
from farelake.llm.tokens import ID_TYPE, default_tokenizer_path
from tests.llm.samples import documents, generate_text, table, encode_token_ids


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def make_pieces_df(spark, lengths):
    pieces_df = table(spark, enumerate(lengths), "item long, offset long")
    return pieces_df.withColumn("length", pieces_df["offset"])


def get_packed_lengths(spark, lengths, capacity):
    rows = (
        pack(make_pieces_df(spark, lengths), capacity)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert sorted((row.item, row.length) for row in rows) == list(enumerate(lengths))
    sequences = []
    for _, pieces in groupby(rows, key=lambda row: row.sequence_id):
        sequences.append([])
        for piece in pieces:
            assert piece.offset == sum(sequences[-1]) <= capacity - piece.length
            sequences[-1].append(piece.length)
    return sorted(sequences)


def test_assigns_best_fit_bin_and_falls_back_to_next_best_on_conflict(spark):
    assert get_packed_lengths(spark, [90, 70, 65, 55, 28, 27, 9], 100) == [
        [55],
        [65, 27],
        [70, 28],
        [90, 9],
    ]


def test_packing_efficiency_is_close_to_sequential_best_fit(spark):
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 2_000).astype(int) % 2_048 + 1
    lengths = [*lengths.tolist(), *[700] * 1_000, *[1] * 3_000]
    sequences = get_packed_lengths(spark, lengths, 2_048)
    assert len(sequences) <= 1.01 * sequential_best_fit(lengths, 2_048)


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 100"):
        pack(make_pieces_df(spark, [5, length]), 100)


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (5, generate_text("long", 3_000)),
    ]
    rows += [(None, "no id"), (6, "twice"), (6, "twice")]
    pieces_df = tokenize_and_split(
        documents(spark, rows), default_tokenizer_path(), 0, capacity=64
    )
    packed_df = pack(pieces_df, capacity=64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*encode_token_ids(text), 0]
        for piece_index, end in enumerate(range(len(ids) % 64 or 64, len(ids) + 1, 64)):
            expected.append(
                (doc_id, piece_index, max(end - 64, 0), ids[max(end - 64, 0) : end])
            )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert sum(map(len, sequences.values())) == sum(len(piece[3]) for piece in expected)
