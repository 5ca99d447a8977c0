"""Write web pages to WARC archives with payload deduplication."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, length, lit, sha2, unhex

from farelake.llm.arrays import slice_batches
from farelake.llm.warc_format import REVISIT_PROFILE, encode_record, sha1_base32
from farelake.operators.keyed import broadcast_if_small, join_skewed_lookup
from farelake.sources.file_tree import FileTree
from farelake.sources.locations import Location
from farelake.sources.scratch import materialize

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n"


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    compressed: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a ``response`` record and the others become ``revisit`` records that refer to it.
    Null ids rank lowest, a hash breaks ties, and duplicate rows produce identical records. Null
    html is written as an empty payload, and a missing URL as ``about:blank``. Other columns are
    ignored. ``Page-ID``, ``Refers-To-Page-ID`` and ``Payload-Length`` are WARC extension fields.

    ``path`` must be empty. Each task writes one archive atomically; a retry overwrites it.
    """
    folder = Location(pages.sparkSession, path)
    if folder.entries():
        raise FileExistsError(f"{path} is not empty")
    folder.make_folder()
    tree = FileTree(folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    suffix = "warc.gz" if compressed else "warc"

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        with tree.create(
            f"pages-{TaskContext.get().partitionId():08d}.{suffix}"
        ) as stream:
            for record_count, row in enumerate(chain([first_row], rows), start=1):
                stream.write(encode_record(*_build_record(row, warc_date), compressed))
        yield pa.record_batch({"records": [record_count]})

    page_key = expr("struct(bigint(page_id) AS id, xxhash64(url, html) AS tie)")
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    keyed_pages = pages.select(
        page_key.alias("page"), col("url").cast("string"), payload.alias("payload")
    )
    records = keyed_pages.join(
        _find_revisits(keyed_pages, min_revisit_bytes), "page", "left"
    )
    return (
        records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each ``page`` with a duplicate payload to its ``original``. Only digests are shuffled."""
    digests = materialize(
        pages.filter(length("payload") >= min_bytes).select(
            "page", unhex(sha2("payload", 256)).alias("content")
        ),
        "payload-digests",
    ).frame
    originals = (
        digests.groupBy("content")
        .agg(F.max("page").alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    revisits = materialize(
        join_skewed_lookup(digests, originals, "content", salt="page", uses="pages")
        .filter(col("page") != col("original"))
        .select("page", "original")
        .distinct(),
        "revisits",
    )
    return broadcast_if_small(revisits.frame, revisits.rows)


def _build_record(
    row: Mapping[str, Any], warc_date: str
) -> tuple[dict[str, object], bytes]:
    page_key = row["page"]
    original_key = row["original"]
    payload = row["payload"]
    fields = {
        "WARC-Type": "revisit" if original_key else "response",
        "WARC-Record-ID": _record_id(page_key, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(row["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_key["id"],
        "Payload-Length": len(payload),
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode() + b"\r\n"
    if not original_key:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_key, warc_date),
        "WARC-Refers-To-Date": warc_date,
        "Refers-To-Page-ID": original_key["id"],
    }
    return fields | revisit_fields, http_header


def _record_id(page_key: Mapping[str, int], warc_date: str) -> str:
    name = f"{warc_date}/{page_key['id']}/{page_key['tie']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
