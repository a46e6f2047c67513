"""Tests for writing and reading WARC archives. All pages and archive corruption are synthetic."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1, sha256
from io import BytesIO

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from slotwise.llm import warc, warc_format
from slotwise.llm.warc_format import pack_record, read_records
from slotwise.sources.tables import create_local_df
from tests.support import assert_rows_equal, records

PAGE_SCHEMA = "page_id long, url string, html string"
DUPLICATE_PAYLOAD = "é" * 50
NESTED_WARC_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 3
LARGE_PAYLOAD = random.Random(11).randbytes(1_500_000).hex()
# Each entry is (page, expected record type, expected ID of the referenced page).
EDGE_CASE_PAGES = [
    ((9, "http://a.example/9", DUPLICATE_PAYLOAD), "revisit", 4),
    (
        (4, "http://a.example/é \r\nWARC-Type: forged", DUPLICATE_PAYLOAD),
        "response",
        None,
    ),
    ((None, None, DUPLICATE_PAYLOAD), "revisit", 4),
    ((9, "http://a.example/9", DUPLICATE_PAYLOAD), "revisit", 4),
    ((5, "", "x" * 99), "response", None),
    ((6, "", "x" * 99), "response", None),
    ((7, None, None), "response", None),
    ((8, "http://a.example/8", ""), "response", None),
    ((-1, "http://a.example/n", NESTED_WARC_PAYLOAD), "response", None),
    ((-1, "http://a.example/n", NESTED_WARC_PAYLOAD), "response", None),
    ((2**62, "http://a.example/h", LARGE_PAYLOAD), "response", None),
]


def make_resource_record(content: bytes, **fields) -> bytes:
    return pack_record({"WARC-Type": "resource", **fields}, content, 6)


def read(archive: bytes) -> list[tuple]:
    parsed_records = list(read_records(BytesIO(archive)))
    assert sum(record.length for record in parsed_records) == len(archive)
    return [(record.payload, record.problem) for record in parsed_records]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "a 100% new folder"
    pages = create_local_df(
        spark, [page for page, _, _ in EDGE_CASE_PAGES], PAGE_SCHEMA
    )
    conflicting_columns_df = pages.withColumns(
        {name: lit(0) for name in ("payload", "digest", "original")}
    )
    write_summary = warc.write_archives(conflicting_columns_df, archive_dir)
    assert sum(row["records"] for row in records(write_summary)) == len(EDGE_CASE_PAGES)
    return archive_dir


@pytest.mark.parametrize("streamed", [True, False])
def test_round_trip_resolves_revisit_records(spark, archives, streamed):
    expected = [
        (page_id, len(payload), sha256(payload).hexdigest(), record_type, refers_to)
        for (page_id, _, html), record_type, refers_to in EDGE_CASE_PAGES
        for payload in [(html or "").encode()]
    ]
    assert_rows_equal(
        warc.payload_index(warc.read_archives(spark, archives, streamed=streamed)),
        expected,
    )


def test_each_record_is_a_gzip_member_at_its_offset(spark, archives):
    for row in records(warc.read_archives(spark, archives)):
        archive = (archives / row["archive"].rpartition("/")[2]).read_bytes()
        content = gzip.decompress(archive[row["offset"] :][: row["length"]])
        assert content.startswith(
            f"WARC/1.1\r\nWARC-Type: {row['record_type']}\r\n".encode()
        )
        assert content.endswith(b"\r\n\r\n" + (row["payload"] or b"") + b"\r\n\r\n")
        assert row["url"].isascii() and "\n" not in row["url"]


def test_write_rejects_non_empty_directory_and_accepts_empty_input(
    spark, archives, tmp_path
):
    empty_df = create_local_df(spark, [], PAGE_SCHEMA)
    with pytest.raises(FileExistsError):
        warc.write_archives(empty_df, archives)
    assert warc.write_archives(empty_df, tmp_path).isEmpty()
    assert warc.read_archives(spark, tmp_path).isEmpty()


def test_reader_raises_or_reports_corruption_and_ignores_uncommitted_files(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_resource_record(b"whole") + make_resource_record(b"cut off")[:-9]
    )
    (tmp_path / ".lost-task.draft").write_bytes(
        make_resource_record(b"never committed")
    )
    with pytest.raises(PythonException, match="cut.warc.gz at byte"):
        warc.read_archives(spark, tmp_path).collect()
    result = warc.read_archives(spark, tmp_path, strict=False).select(
        "payload", "problem"
    )
    assert_rows_equal(result, [(b"whole", None), (None, "truncated gzip member")])


def make_modified_record(old: bytes, new: bytes) -> bytes:
    return gzip.compress(
        gzip.decompress(make_resource_record(b"payload")).replace(old, new)
    )


@pytest.mark.parametrize("chunk_bytes", [7, 2**15])
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_resource_record(b"payload")[:-8] + bytes(8), "corrupt gzip member"),
        (b"junk \x1f\x8b\x08 junk" * 9, "corrupt gzip member"),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (make_modified_record(b"Length: 7", b"Length: 6"), "wrong content length"),
        (make_modified_record(b"Content-Length", b"Size"), "wrong content length"),
        (make_modified_record(b"payload", b"pAyload"), "wrong block digest"),
        (make_modified_record(b"sha256:", b"crc:"), "unknown block digest algorithm"),
        (
            make_resource_record(b"payload", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "wrong payload digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_after_corrupt_record(
    monkeypatch, chunk_bytes, damaged, problem
):
    monkeypatch.setattr(warc_format, "CHUNK_BYTES", chunk_bytes)
    archive = make_resource_record(b"before") + damaged + make_resource_record(b"after")
    assert read(archive) == [(b"before", None), (None, problem), (b"after", None)]


def test_reader_reports_oversized_record(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 1000)
    archive = make_resource_record(bytes(10**6)) + make_resource_record(b"after")
    assert read(archive) == [(None, "record too large"), (b"after", None)]


def test_reader_parses_third_party_records():
    block = b"HTTP/1.0 200 OK\r\n\r\nbody"
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\n"
        b"Content-Type: application/http;\r\n\tmsgtype=response\r\n"
        b"WARC-Payload-Digest: SHA-1:%s\r\nCONTENT-LENGTH: 0%d\r\n\r\n"
    ) % (b32encode(sha1(b"body").digest()), len(block))
    assert read(gzip.compress(header + block + b"\r\n\r\n")) == [(b"body", None)]
    assert read(b"") == []
