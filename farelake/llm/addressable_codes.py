"""Token shard file format: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is split into chunks of bits, least significant first. Level *k* stores the *k*-th
chunk of every id that has one, a continuation bitmap, and a rank directory with the number of set
bits before every 512th bit. An id's position in the next level is the rank of its continuation bit,
so random access takes three small reads per level and decodes no other ids. Small ids, which are the
most frequent, take fewer bits.

All integers are little-endian. A file contains, in order:

* the magic bytes ``DACIDS01``, then the counts of documents, non-null doc ids and levels (64 bits);
* for each level, its chunk width and chunk count (64 bits);
* the non-null doc ids, whose documents come first, and all documents' token offsets (64 bits);
* for each level, its chunks and, except for the last, its bitmap and rank directory (32 bits).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farelake.llm.arrays import sizes_to_offsets

# The widths sum to 32 bits; a vocabulary of up to 65,536 ids uses the first three levels.
CHUNK_WIDTHS = (8, 4, 4, 4, 4, 8)

_MAGIC = b"DACIDS01"
_HEADER_BYTES = len(_MAGIC) + 3 * 8
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def validate_widths(widths: Sequence[int]) -> None:
    """Reject chunk widths that would cross byte boundaries or cannot represent every 32-bit id."""
    if not set(widths) <= {1, 2, 4, 8} or sum(widths) < 32:
        raise ValueError(
            "chunks must be 1, 2, 4 or 8 bits wide, and 32 bits or more in all"
        )


def write_shard(
    stream: pa.NativeFile,
    doc_ids: pa.Array,
    sizes: np.ndarray,
    token_ids: np.ndarray,
    widths: Sequence[int] = CHUNK_WIDTHS,
) -> None:
    """Write ``token_ids``, split into documents by ``sizes``. Null ``doc_ids`` must come last."""
    levels, sections = [], []
    for width in widths:
        levels.append((width, len(token_ids)))
        sections.append(
            _pack_chunks(token_ids.astype(np.uint8) & (2**width - 1), width)
        )
        token_ids = token_ids >> width
        has_next = token_ids != 0
        if not has_next.any():
            break
        bitmap = _pad_to_multiple(
            np.packbits(has_next, bitorder="little"), _BLOCK_BYTES
        )
        block_popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
        sections += [bitmap, sizes_to_offsets(block_popcounts)[:-1].astype("<u4")]
        token_ids = token_ids[has_next]

    valid_ids = doc_ids.drop_null().to_numpy()
    meta = [
        (len(sizes), len(valid_ids), len(levels)),
        *levels,
        valid_ids,
        sizes_to_offsets(sizes),
    ]
    stream.write(_MAGIC)
    for section in (np.concatenate(meta).astype("<i8"), *sections):
        stream.write(section.tobytes())


class _Level(NamedTuple):
    """A level's chunk ``width`` and ``count``, and the file offsets of its three sections."""

    width: int
    count: int
    chunks: int
    bitmap: int
    directory: int


class Shard:
    """Reader for a token shard. Opening it reads only the header."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        if file.read_at(len(_MAGIC), 0) != _MAGIC:
            raise ValueError("this is not a token shard")
        self._documents, self._named, num_levels = self._array(
            len(_MAGIC), 3, "<i8"
        ).tolist()
        level_headers = self._array(_HEADER_BYTES, 2 * num_levels, "<i8")
        self._index = _HEADER_BYTES + level_headers.nbytes
        self._levels: list[_Level] = []
        start = self._index + 8 * (self._named + self._documents + 1)
        for width, count in level_headers.reshape(-1, 2).tolist():
            blocks = -(-count // _BLOCK_BITS)
            bitmap = start + -(-count * width // 8)
            self._levels.append(
                _Level(width, count, start, bitmap, bitmap + blocks * _BLOCK_BYTES)
            )
            start = self._levels[-1].directory + 4 * blocks

    def id_at(self, position: int) -> int:
        """Return the token id at the given position in the shard."""
        if not 0 <= position < self._levels[0].count:
            raise IndexError(position)
        token_id = shift = 0
        for level in self._levels:
            byte, bit = divmod(position * level.width, 8)
            token_id |= (
                self._number(level.chunks + byte, 1) >> bit
            ) % 2**level.width << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(position, _BLOCK_BITS)
            bits = self._number(level.bitmap + block * _BLOCK_BYTES, _BLOCK_BYTES)
            if not bits >> bit & 1:
                break
            position = (
                self._number(level.directory + 4 * block, 4)
                + (bits % 2**bit).bit_count()
            )
            shift += level.width
        return token_id

    def all_ids(self) -> np.ndarray:
        """Decode all token ids in the shard, in order."""
        decoded = None
        for level in reversed(self._levels):
            packed = self._array(level.chunks, level.bitmap - level.chunks, "u1")
            values = _unpack_chunks(packed, level.width)[: level.count].astype("<u4")
            if decoded is not None:
                bitmap = self._array(level.bitmap, level.directory - level.bitmap, "u1")
                has_next = np.unpackbits(
                    bitmap, count=level.count, bitorder="little"
                ).view(bool)
                high_bits = np.zeros_like(values)
                high_bits[has_next] = decoded << level.width
                values |= high_bits
            decoded = values
        return decoded

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their offsets into :meth:`all_ids`."""
        valid_ids = pa.array(self._array(self._index, self._named, "<i8"))
        doc_ids = pa.concat_arrays(
            [valid_ids, pa.nulls(self._documents - self._named, pa.int64())]
        )
        return doc_ids, self._array(
            self._index + 8 * self._named, self._documents + 1, "<i8"
        )

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._file.read_at(size, offset), "little")

    def _array(self, offset: int, count: int, dtype: str) -> np.ndarray:
        data = self._file.read_at(count * np.dtype(dtype).itemsize, offset)
        return np.frombuffer(data, dtype, count)


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    chunks_per_byte = 8 // width
    chunks = _pad_to_multiple(chunks, chunks_per_byte)
    return sum(chunks[i::chunks_per_byte] << i * width for i in range(chunks_per_byte))


def _unpack_chunks(packed: np.ndarray, width: int) -> np.ndarray:
    chunks = [packed >> shift & (2**width - 1) for shift in range(0, 8, width)]
    return np.stack(chunks, axis=1).ravel()


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))
