import io
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelake.llm import tokens
from farelake.llm.addressable_codes import CHUNK_WIDTHS, Shard, write_shard
from farelake.llm.token_store import TokenStore
from farelake.llm.tokens import ID_TYPE, Encoder, default_tokenizer_path
from tests.llm.samples import documents, generate_text, table, encode_token_ids

EDGE_CASE_CHARACTERS = [*" \n\t\r.,'sa1é×÷ß\u00a0\u0085\u2003\u3000\x00\x1c中😀"]
EDGE_CASE_CHARACTERS += ["'ll", "  ", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_CHARACTERS) | st.text(max_size=3), max_size=20
).map("".join)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer_path()).read_text("utf-8"))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_to_lists(encoder, texts) == [encode_token_ids(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 100)
    for seed in (1, 2, 1):
        assert encode_to_lists(encoder, [generate_text(seed, 300)]) == [
            encode_token_ids(generate_text(seed, 300))
        ]


def test_word_hash_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(
        tokens, "hash_strings", lambda words: np.zeros(len(words), np.uint64)
    )
    encoder = Encoder(Path(default_tokenizer_path()).read_text("utf-8"))
    for text in (generate_text(1, 30), generate_text(2, 30), generate_text(1, 30), ""):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_token_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    texts = ["Some  Words, here.", ""]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_to_lists(Encoder(tokenizer_json), texts) == [
        encoding.ids for encoding in expected
    ]


class ByteCountingFile:
    def __init__(self, data):
        self.data, self.bytes_read = data, 0

    def read_at(self, size, offset):
        self.bytes_read += size
        return self.data[offset : offset + size]


@pytest.mark.parametrize("widths", [CHUNK_WIDTHS, (8, 8, 8, 8), (1, 2, 1, 4, 8, 8, 8)])
@pytest.mark.parametrize("count", [1, 512, 3_001])
def test_shard_supports_random_access_without_decoding_other_ids(widths, count):
    rng = np.random.default_rng(count)
    ids = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        ID_TYPE
    )
    stream = io.BytesIO()
    write_shard(stream, pa.array([9]), np.array([count]), ids, widths)
    file = ByteCountingFile(stream.getvalue())
    shard = Shard(file)
    for position in range(count):
        file.bytes_read = 0
        assert shard.id_at(position) == ids[position]
        assert file.bytes_read <= 69 * len(widths)
    assert shard.all_ids().tolist() == ids.tolist()


def test_small_ids_are_encoded_compactly():
    stream = io.BytesIO()
    ids = np.array([7] * 9_999 + [50_000], ID_TYPE)
    write_shard(stream, pa.array([9]), np.array([10_000]), ids)
    assert len(stream.getvalue()) < 1.2 * 10_000


def test_store_writes_contiguous_token_stream_ordered_by_doc_id(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (-5, None),
        (0, ""),
        (1, "é 😀"),
        (1, "é 😀"),
        (2, generate_text("long", 30_000)),
    ]
    rows += [(i, generate_text(i, i)) for i in range(3, 60)] + [(None, "no id")]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, rows[::-1]), default_tokenizer_path(), 2, tokens_per_shard=500
    )

    stored_rows = store.documents().orderBy("start").collect()
    token_stream = []
    for row, (doc_id, text) in zip(stored_rows, rows, strict=True):
        ids = [*encode_token_ids(text), 2]
        assert (row.doc_id, row.start) == (doc_id, len(token_stream))
        assert np.frombuffer(row.ids, ID_TYPE).tolist() == ids
        token_stream += ids
    assert len(list(tmp_path.glob("shards/*.dac"))) == store.manifest().count() > 8

    valid_positions = [*range(0, len(token_stream), 997), len(token_stream) - 1, 0]
    invalid_positions = [-1, len(token_stream), None]
    actual = store.tokens_at(
        table(spark, zip(valid_positions + invalid_positions), "position long")
    ).collect()
    expected = [(pos, token_stream[pos]) for pos in valid_positions] + [
        (pos, None) for pos in invalid_positions
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    with pytest.raises(FileExistsError):
        store.write(documents(spark, rows), default_tokenizer_path(), 2)
