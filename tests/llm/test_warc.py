"""Test WARC validity, lossless round trips and capture assembly across files. All pages are synthetic."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from gapscout.llm.queries import archived_pages
from gapscout.llm.warc import (
    extract_page_id,
    assemble_captures,
    read_records,
    write_archives,
)
from tests.llm.support import random_text, read_sample_table
from tests.support import arrow_table, make_df, collect_sorted

PAGE_SCHEMA = "page_id bigint, url string, html string"
COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def expected_rows(pages):
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(
        set(pages), key=lambda page: (page[0] is None, page[0])
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if len(payload) >= 100 and payload in first_id_by_payload
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        rows.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return sorted(rows, key=repr)


def record(record_type, record_id, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_query_round_trips_all_pages(spark, sample_dir):
    pages = [tuple(page.values()) for page in read_sample_table(sample_dir, "pages")]
    assert collect_sorted(archived_pages(spark, sample_dir), *COLUMNS) == expected_rows(
        pages
    )


@pytest.mark.parametrize("lookup_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_handles_revisits_and_edge_case_rows(spark, tmp_path, configure, lookup_bytes):
    configure({"spark.gapscout.broadcast.lookupBytes": lookup_bytes})
    bodies = [
        None,
        "",
        "é" * 50,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0",
        random_text(1, 200_000),
    ]
    urls = [None, "", "http://a.example/x y\r\nWARC-Type: revisit", "http://é.example/"]
    pages = [
        (20 - i, urls[i % 4], html)
        for i, html in enumerate([*bodies * 2, *["é" * 50] * 400])
    ]
    pages += [pages[2], (None, None, "é" * 50), (None, None, "no id")]
    table = arrow_table(pages, PAGE_SCHEMA)
    pq.write_table(
        table.append_column("payload", table["url"]), tmp_path / "pages.parquet"
    )
    assert collect_sorted(
        archived_pages(spark, str(tmp_path)), *COLUMNS
    ) == expected_rows(pages)


def test_writes_one_gzip_member_per_record(spark, folder):
    pages = [
        (page_id, f"http://a.example/{page_id}", f"<p>{page_id}</p>\n")
        for page_id in range(5)
    ]
    write_archives(
        make_df(spark, pages, PAGE_SCHEMA).coalesce(1),
        folder / "out",
        captures_per_file=2,
    )
    files = sorted(Path(folder.path, "out").glob("*.warc.gz"))
    members = []
    for remaining in map(Path.read_bytes, files):
        while remaining:
            members.append(
                (decompressor := zlib.decompressobj(31)).decompress(remaining)
            )
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert (len(files), len(members)) == (3, 15)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    captures_df = assemble_captures(read_records(folder / "out"))
    actual_df = captures_df.select(
        extract_page_id("metadata"),
        captures_df.requests[0].target_uri,
        "response.payload",
    )
    assert collect_sorted(actual_df) == [
        (page_id, url, html.encode()) for page_id, url, html in pages
    ]


def test_assembles_captures_across_files_with_references_in_either_direction(
    spark, folder
):
    content_type_header = "Content-Type: application/http;\r\n msgtype=response"
    first_records = [
        record("request", "q1"),
        record("metadata", "m1", "WARC-Concurrent-To: <q1>"),
        record("warcinfo", "i"),
    ]
    second_records = [
        record(
            "response",
            "r1",
            "WARC-Concurrent-To: <q1>",
            content_type_header,
            block=b"HTTP/1.1 200 OK\r\n\r\nbody",
        ),
        record(
            "metadata", "m2", "WARC-Concurrent-To: <r1>", "WARC-Concurrent-To: <q1>"
        ),
        record("revisit", "r2", "WARC-Refers-To: <r1>"),
        record("request", "q2", "WARC-Concurrent-To: <r2>"),
        record("revisit", "r3", "WARC-Refers-To: <gone>"),
        record("request", "q4", "WARC-Concurrent-To: <gone>"),
    ]
    Path(folder.path, "a.warc").write_bytes(b"".join(first_records))
    Path(folder.path, "b.warc.gz").write_bytes(
        gzip.compress(b"".join(second_records + first_records))
    )
    captures_df = assemble_captures(read_records(folder))
    assert collect_sorted(
        captures_df,
        "capture_id",
        "requests.record_id",
        "metadata.record_id",
        "original.response.payload",
    ) == [
        ("<r1>", ["<q1>"], ["<m1>", "<m2>"], None),
        ("<r2>", ["<q2>"], [], b"body"),
        ("<r3>", [], [], None),
    ]


def test_corrupt_archive_error_includes_file_name(spark, folder):
    # The record is deliberately truncated.
    Path(folder.path, "cut.warc").write_bytes(
        record("response", "r", block=b"0123456789")[:-8]
    )
    with pytest.raises(PySparkException, match="cut.warc is a damaged archive"):
        read_records(folder).collect()


def test_handles_empty_input(spark, folder):
    write_archives(make_df(spark, [], PAGE_SCHEMA), folder / "out")
    assert assemble_captures(read_records(folder / "out")).count() == 0
