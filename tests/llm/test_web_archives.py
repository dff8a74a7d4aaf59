"""Test ZIP-packaged web archives (WACZ): round trips, third-party files and corrupt files.

All pages are synthetic, and the files are corrupted intentionally.
"""

import gzip
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.helpers import assert_matches_sql, assert_rows, frame
from tests.llm.corpus import generate_text
from wardlight.llm import jobs, jobs_sql, web_archives, zip_directory

PAGES_SCHEMA = "page_id long, url string, html string"
HUNDRED_BYTES = "é" * 50


def test_pages_round_trip_and_duplicates_reference_lowest_id(spark, tmp_path):
    html_with_delimiters = (
        "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06\x00</p>"
    )
    long_text = generate_text(0, 400_000)
    cases = [
        ((9, "http://a.example/", HUNDRED_BYTES), ("http://a.example/", "revisit", 0)),
        (
            (0, "http://b.example/é", HUNDRED_BYTES),
            ("http://b.example/é", "response", None),
        ),
        (
            (None, "http://c.example/", HUNDRED_BYTES),
            ("http://c.example/", "revisit", 0),
        ),
        *[((n, None, "x" * 99), ("about:blank", "response", None)) for n in (2, 3)],
        *[
            ((n, "a b\r\nc", None), ("a%20b%0D%0Ac", "response", None))
            for n in (4, 4, 5)
        ],
        ((6, "", html_with_delimiters), ("about:blank", "response", None)),
        *[((7, "u", long_text), ("u", "response", None))] * 2,
        *[((n, "u", long_text), ("u", "revisit", 7)) for n in (8, 8, 10)],
    ]
    pages = frame(spark, PAGES_SCHEMA, [page for page, _ in cases]).selectExpr(
        "*", "1 AS payload"
    )
    archives = web_archives.write_archives(
        pages, str(tmp_path / "a b%20"), archive_bytes=500
    )
    assert_rows(
        web_archives.read_archives(archives),
        [(page[0], *record, (page[2] or "").encode()) for page, record in cases],
    )
    n_records = 0
    for path in tmp_path.glob("*/*.wacz"):
        with zipfile.ZipFile(path) as zip_file:
            assert zip_file.testzip() is None
            n_records += gzip.decompress(zip_file.read("archive/data.warc.gz")).count(
                b"WARC-Type"
            )
    assert n_records == len(cases)


def test_round_trip_job_matches_reference_sql(spark, sample_tables):
    result = jobs.archive_round_trip(spark, sample_tables)
    assert_matches_sql(result, sample_tables, jobs_sql.ARCHIVED_PAGES_SQL)


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives = web_archives.write_archives(
        frame(spark, PAGES_SCHEMA, []), str(tmp_path)
    )
    assert web_archives.read_archives(archives).count() == 0 and not list(
        tmp_path.iterdir()
    )


def write_external_archive(
    path, record_type: str, body: bytes, digest: str, compression=zipfile.ZIP_STORED
):
    """Write a WACZ with an uncompressed WARC after padding and a gzipped, ZIP-deflated index."""
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: http://{path.stem}/\r\n"
    header += f"content-type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    record = header.encode() + block + b"\r\n\r\n"
    entry = {
        "offset": "7",
        "length": f"{len(record)}",
        "filename": "x.warc",
        "digest": digest,
    }
    line = f"key 2020 {json.dumps(entry | {'mime': f'warc/{record_type}'})}".encode()
    with zipfile.ZipFile(path, "w") as zip_file:
        index = gzip.compress(line[:9]) + gzip.compress(line[9:])
        zip_file.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        zip_file.writestr("archive/x.warc", b"padding" + record, compression)


def test_revisits_resolve_across_external_zip64_archives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_external_archive(tmp_path / "first.wacz", "response", b"hello", "sha1:A")
    write_external_archive(tmp_path / "second.wacz", "revisit", b"", "sha1:A")
    write_external_archive(tmp_path / "orphan.wacz", "revisit", b"", "sha1:B")
    records = web_archives.read_archives(
        web_archives.list_archives(spark, str(tmp_path))
    )
    assert_rows(
        records.select("url", "payload"),
        [
            ("http://first/", b"hello"),
            ("http://second/", b"hello"),
            ("http://orphan/", None),
        ],
    )
    write_external_archive(
        tmp_path / "packed.wacz", "response", b"", "", zipfile.ZIP_DEFLATED
    )
    with pytest.raises(PythonException, match="no stored member"):
        web_archives.read_indexes(
            web_archives.list_archives(spark, f"{tmp_path}/p*")
        ).collect()


def build_zip_bytes(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as zip_file:
        zip_file.comment = comment
        for i, (name, content) in enumerate(members.items()):
            zip_file.writestr(
                name, content, [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED][i % 2]
            )
    return buffer.getvalue()


def read_zip_members(data: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(data)
    members = zip_directory.read_directory(file)
    return {
        member.name: b"".join(zip_directory.read_member(file, member))
        for member in members
    }


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 10, 1000])
@pytest.mark.parametrize(
    "comment", [b"", b"PK\x05\x06" + b"?" * 40, b"c" * 0xFFFF], ids=len
)
def test_central_directory_locates_all_members(monkeypatch, zip64_limit, comment):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    monkeypatch.setattr(zip_directory, "CHUNK_BYTES", 64)
    members = {
        "a": b"stored" * 300,
        "dir/é.txt": b"z" * 5000,
        "small": b"s",
        "empty": b"",
    }
    data = build_zip_bytes(members, comment)
    assert (b"PK\x06\x06" in data) == (zip64_limit <= 1000)
    assert (
        read_zip_members(data) == members
        and read_zip_members(build_zip_bytes({}, comment)) == {}
    )


def test_corrupt_zip_raises_value_error():
    data = build_zip_bytes({"a": b"content"})
    for corrupt_data, message in [
        (b"", "no ZIP directory"),
        (data[:-5], "no ZIP directory"),
        (data.replace(b"PK\x01\x02", b"PK\x01\x03"), "damaged"),
        (data.replace(b"content", b"contest"), "checksum"),
    ]:
        with pytest.raises(ValueError, match=message):
            read_zip_members(corrupt_data)
