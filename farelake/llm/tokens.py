"""Tokenization with a ``tokenizers`` file, for the operators that pack and store token ids.

A byte-level BPE never merges across word boundaries, and words recur throughout a corpus. Each
worker therefore encodes a word once and caches its ids, which gives the same result as encoding
whole texts and is over ten times as fast. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from farelake.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    flatten_strings,
    hash_strings,
    slice_batches,
)

# Token ids are passed between operators as binary values with this dtype.
ID_TYPE = np.dtype("<u4")

_MAX_DEFINITION_BYTES = 256 * 1024 * 1024
# Each worker's cache uses about 50 bytes per word.
_MAX_REMEMBERED_WORDS = 1_000_000
_MAX_WORD_BYTES = 32
_WORDS_PER_CALL = 4_096


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BroadcastTokenizer:
    """A tokenizer broadcast to the executors, so only the driver needs the file."""

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        if os.path.getsize(path) > _MAX_DEFINITION_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer")
        self._end_id = end_id
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text("utf-8")}
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch slice with its token ids and per-text offsets.

        Runs inside a Spark task. The end id is appended to each text.
        """
        # Workers reuse broadcast values across tasks, so the word cache stored here persists too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        for batch in slice_batches(batches, "text"):
            ids, offsets = worker_state["encoder"].encode(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
                len(offsets)
            )


class Encoder:
    """A cached, untruncated equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_separately(self._tokenizer)
        self._remembered = _WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = _word_ends(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_strings(
            self._ids_of(words.dictionary).take(words.indices)
        )
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        return ids.view(ID_TYPE), offsets

    def _ids_of(self, words: pa.Array) -> pa.Array:
        is_cached, cached_ids = self._remembered.recall(words)
        uncached = words.filter(~is_cached)
        starts = range(0, len(uncached), _WORDS_PER_CALL)
        chunks = [
            self._encode_new(uncached.slice(start, _WORDS_PER_CALL)) for start in starts
        ]
        ids = pa.concat_arrays([cached_ids, *chunks])
        self._remembered.add(uncached, ids[len(cached_ids) :])
        positions = np.where(
            is_cached, is_cached.cumsum(), len(cached_ids) + (~is_cached).cumsum()
        )
        return ids.cast(pa.large_binary()).take(positions - 1)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode("utf-8", "replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
        )
        return binary_array(
            id_lists.values.to_numpy().astype(ID_TYPE),
            sizes_to_offsets(id_lists.value_lengths().to_numpy()),
        )


class _WordCache:
    """A cache of short words and their token ids in flat buffers, indexed by sorted hashes."""

    def __init__(self) -> None:
        # Entry 0 is an empty-word sentinel with the maximum hash, so searches stay in bounds.
        self._words = _BinaryList()
        self._ids = _BinaryList()
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of cache hits, compared byte for byte, and the token ids of those hits."""
        entries = self._entries[self._hashes.searchsorted(hash_strings(words))]
        is_cached = pc.equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        return is_cached, self._ids.take(entries[is_cached])

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        if len(self._entries) >= _MAX_REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            keep_mask = self._entries <= _MAX_REMEMBERED_WORDS // 2
            self._hashes, self._entries = (
                self._hashes[keep_mask],
                self._entries[keep_mask],
            )
        is_short = pc.binary_length(words).to_numpy() <= _MAX_WORD_BYTES
        words = words.filter(is_short)
        next_entry = len(self._entries)
        self._words.replace_from(next_entry, words)
        self._ids.replace_from(next_entry, ids.filter(is_short))
        hashes = hash_strings(words)
        order = hashes.argsort()
        insert_indices = self._hashes.searchsorted(hashes[order])
        self._hashes = np.insert(self._hashes, insert_indices, hashes[order])
        self._entries = np.insert(self._entries, insert_indices, next_entry + order)


class _BinaryList:
    """A list of binary values that can be resized in place. The first value is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._bounds = array("i", [0, 0])

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._bounds) - 1, buffers).take(
            indices
        )

    def replace_from(self, place: int, values: pa.Array) -> None:
        data, offsets = flatten_strings(values)
        start = self._bounds[place]
        self._data[start:] = data.tobytes()
        self._bounds[place:] = array("i", (start + offsets).tolist())


def _encodes_words_separately(tokenizer: Tokenizer) -> bool:
    """Return whether every boundary from :func:`_word_ends` is guaranteed to end a token."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.rstrip or re.search(r"[\s.,]", token.content)
            for token in added_tokens
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent UTF-8 byte pairs that the byte-level regex always splits.

    It splits before a space or line feed that follows a visible character, and before a full stop
    or comma that follows a letter. Characters with a lead byte from C3 to DF are never whitespace,
    and those with C3 are all letters, except the multiplication and division signs.
    """
    lead = data[:-2]
    before = data[:-1]
    after = data[1:]
    case_folded = before | 0x20
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (lead >= 0xC3) & (lead <= 0xDF)
    is_letter = (case_folded >= ord("a")) & (case_folded <= ord("z"))
    is_letter[1:] |= (lead == 0xC3) & (case_folded[1:] != 0xB7)
    is_space = (after == ord(" ")) | (after == ord("\n"))
    is_punctuation = (after == ord(".")) | (after == ord(","))
    return (is_visible & is_space) | (is_letter & is_punctuation)
