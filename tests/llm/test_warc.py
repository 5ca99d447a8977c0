import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from farelake.llm.warc_format import encode_record
from farelake.llm.warc_reader import read_archives
from farelake.llm.warc_writer import write_archives
from tests.llm.samples import generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"


def make_resource_record(block, compressed=False):
    record = encode_record({"WARC-Type": "resource"}, block, compressed=False)
    # Use compression level 0 so any magic bytes in the block appear verbatim in the gzip file.
    return gzip.compress(record, compresslevel=0) if compressed else record


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    long_html = generate_text("page", 100_000)
    rows = [
        (1, "https://example.org/a b\r\nWARC-Type: forged", "<p>é</p>"),
        (7, None, "<p>é</p>"),
        (None, "https://example.org/é", "<p>é</p>"),
        (2, "", None),
        (3, "https://example.org/", ""),
        (4, "https://example.org/long", long_html),
        (4, "https://example.org/long", long_html),
    ]
    assert write_archives(table(spark, rows, PAGE_SCHEMA), str(tmp_path)) == len(rows)
    records = read_archives(spark, str(tmp_path), split_bytes=50_000).collect()

    assert sorted(
        (row.page_id or 0, row.record_type, row.refers_to) for row in records
    ) == [
        (0, "revisit", 7),
        (1, "revisit", 7),
        (2, "revisit", 3),
        (3, "response", None),
        (4, "response", None),
        (4, "response", None),
        (7, "response", None),
    ]
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    record_ids = {row.page_id: row.fields["warc-record-id"] for row in records}
    for row in records:
        payload = payloads[row.page_id]
        assert row.payload_bytes == len(payload)
        assert (
            row.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        if row.record_type == "response":
            assert row.payload == payload
        else:
            assert row.fields["warc-refers-to"] == record_ids[row.refers_to]
    for archive in tmp_path.glob("*.warc.gz"):
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_archives(table(spark, rows, PAGE_SCHEMA), str(tmp_path))


def test_deduplicates_hot_payload_but_not_payloads_below_min_revisit_bytes(
    spark, tmp_path
):
    rows = [
        (page_id, None, "tiny" if page_id < 3 else "not so tiny")
        for page_id in range(400)
    ]
    write_archives(
        table(spark, rows, PAGE_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=5,
        compressed=False,
    )
    records = read_archives(spark, str(tmp_path), split_bytes=30_000).collect()
    assert sorted((row.page_id, row.refers_to) for row in records) == [
        (page_id, 399 if 3 <= page_id < 399 else None) for page_id in range(400)
    ]


@pytest.mark.parametrize("split_bytes", [61, 1_000_000])
def test_reader_ignores_records_embedded_in_payloads(spark, tmp_path, split_bytes):
    expected = []
    for filename, compressed in (("a.warc", False), ("b.warc.gz", True)):
        embedded_record = make_resource_record(b"decoy", compressed)
        # The second block ends with an embedded record whose end offset is a real record boundary.
        blocks = [
            embedded_record * 5,
            b"x" + embedded_record.removesuffix(b"\r\n\r\n"),
            b"",
            b"WARC/1.1\r\n" * 9,
        ]
        (tmp_path / filename).write_bytes(
            b"".join(make_resource_record(block, compressed) for block in blocks)
        )
        expected += blocks
    (tmp_path / "empty.warc").touch()
    records = sorted(read_archives(spark, str(tmp_path), split_bytes).collect())
    assert [row.payload for row in records] == expected


def test_corrupt_archive_raises_instead_of_dropping_records(spark, tmp_path):
    # Simulate corruption by inserting invalid bytes between the two records.
    (tmp_path / "a.warc").write_bytes(
        make_resource_record(b"x" * 100) + b"noise" + make_resource_record(b"y")
    )
    with pytest.raises(PythonException, match="a.warc is damaged"):
        read_archives(spark, str(tmp_path), split_bytes=128).collect()
