"""Encoding and parsing of WARC records (ISO 28500), uncompressed or one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/"
GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 31
_GZIP_LEVEL = 3
_CHUNK_BYTES = 8_192
# Real headers have about a dozen lines. The limit prevents quadratic parsing time on payloads that
# contain many copies of the magic bytes.
_MAX_HEADER_LINES = 256

# The header fields, keyed by lowercase name, and the content block.
Record = tuple[dict[str, str], bytes]


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset do not form a complete, valid record."""


def sha1_base32(data: bytes) -> str:
    """Return the conventional Base32 SHA-1 payload digest, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialise one record to bytes, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block
    record += _BLANK_LINE
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WINDOW) if compressed else record


def skip_record(stream: BinaryIO, compressed: bool) -> None:
    """Skip the record at the current stream position without loading it into memory."""
    if compressed:
        for _ in _inflate_member(stream):
            pass
    else:
        stream.seek(int(_read_fields(stream)["content-length"]), io.SEEK_CUR)
        _read_record_terminator(stream)


def read_records(
    stream: BinaryIO, end: int, compressed: bool
) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` from the current position for records that start before ``end``."""
    while (offset := stream.tell()) < end:
        if compressed:
            member = b"".join(_inflate_member(stream))
            for _, record in read_records(
                io.BytesIO(member), len(member), compressed=False
            ):
                yield offset, record
        else:
            fields = _read_fields(stream)
            block = stream.read(int(fields["content-length"]))
            _read_record_terminator(stream)
            yield offset, (fields, block)


def extract_payload(record: Record) -> bytes:
    """Return the content block, stripping the HTTP header if present."""
    fields, block = record
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(_BLANK_LINE)[2] if is_http else block


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(stream.readline(16)):
        raise InvalidRecordError("no version line")
    fields: dict[str, str] = {}
    name = ""
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline().decode("utf-8", "replace")
        if line == "\r\n" and re.fullmatch(
            "[0-9]{1,12}", fields.get("content-length", "")
        ):
            return fields
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.lower()
            fields[name] = value.strip()
        else:
            break
    raise InvalidRecordError("malformed header")


def _read_record_terminator(stream: BinaryIO) -> None:
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise InvalidRecordError("the block does not end where its length says")


def _inflate_member(stream: BinaryIO) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(_GZIP_WINDOW)
    while not decompressor.eof:
        if not (chunk := stream.read(_CHUNK_BYTES)):
            raise InvalidRecordError("the gzip member is cut off")
        try:
            yield decompressor.decompress(chunk)
        except zlib.error as error:
            raise InvalidRecordError(str(error)) from error
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
