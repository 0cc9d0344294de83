"""Read and write WARC 1.1 archives, and assemble their records into captures.

A crawler stores each fetch as several records, which may appear anywhere in any file: the request, the
response (or a revisit of an earlier one), and metadata. Their ``WARC-Concurrent-To`` headers link them
in either direction. Assembly joins the records on those ids into one nested row per capture.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gapscout.folders import Folder
from gapscout.llm.texts import blockwise_udf, bytes_or_empty
from gapscout.operators.joins import lookup_join
from gapscout.runtime import store

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 2**21

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "headers": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: Folder,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    captures_per_file: int = 2000,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new folder, one capture per page.

    A capture consists of a request, a response with the UTF-8 HTML, and metadata with the page id, each
    a separate gzip member. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page
    with the smallest id gets the response, and the others get a revisit record that refers to it.

    Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and null ids sort last. Record ids
    are derived from the page, so rows that match on all three columns are read back as one capture.
    Long pages are not truncated, empty input produces archives with no records, and other columns are ignored.
    """
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit("about:blank"))
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    captures = (
        pages.select(
            "page_id", "url", url.alias("uri"), bytes_or_empty("html").alias("payload")
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("capture", F.md5(F.to_json(F.struct("page_id", "url", "digest"))))
    )
    original_capture = F.min_by(
        "capture", F.struct(F.isnull("page_id"), "page_id", "capture")
    ).alias("original")
    large_captures = captures.where(F.length("payload") >= min_revisit_bytes)
    duplicate_digests = store(
        large_captures.groupBy("digest")
        .agg(original_capture, F.count("*").alias("count"))
        .where("count > 1"),
        "originals",
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    gzip_members = blockwise_udf(_compress, "binary")(
        *_build_capture_records(date)
    ).cast("string")

    # Spark's text writer copies bytes unchanged. The line separator restores the zero byte that ``_compress`` drops.
    output_df = lookup_join(
        captures, duplicate_digests, ["digest"], "left", duplicate_digests
    ).select(gzip_members)
    output_df.write.option("maxRecordsPerFile", captures_per_file).text(
        folder.path, compression="none", lineSep="\0"
    )
    folder.move_all(
        "part-*.txt", lambda name: folder / f"{name.removesuffix('.txt')}.warc.gz"
    )


def read_records(folder: Folder) -> DataFrame:
    """Read the plain or gzipped archives in a folder, one row per record. Each task holds one file at a time.

    ``headers`` contains the HTTP header block or the WARC fields text, and ``payload`` the remaining raw
    bytes of the block, with their size in ``payload_bytes`` and SHA-256 in ``payload_digest``. A corrupt
    archive fails the job with its path in the error, so records are never silently dropped.
    """
    files = (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.path)
    )
    records = files.select("path", "content").mapInArrow(
        _parse_files, from_arrow_schema(RECORD_SCHEMA)
    )
    payload_columns = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    return records.withColumns(payload_columns)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with ``response``, ``requests``, ``metadata`` and ``original`` columns.

    Each record is a struct of the columns of ``records``; drop ``payload`` first if it is not needed.
    Metadata may also be linked via the request. ``original`` is the response that a revisit refers to, with its
    metadata, or null if that response is missing. Records are deduplicated by id. Records without an id,
    and requests or metadata not linked to any response, are dropped.
    """
    unique_records = records.where("record_id IS NOT NULL").dropDuplicates(
        ["record_id"]
    )
    records = store(unique_records, "warc-records").withColumn(
        "record", F.struct(*records.columns)
    )
    directed_links = records.select(
        "record_id", F.explode("concurrent_to").alias("other_id")
    )
    links = directed_links.union(directed_links.select("other_id", "record_id"))

    def find_linked_records(members: DataFrame, record_type: str) -> DataFrame:
        """Return records of the given type that are linked to a capture member in either direction."""
        linked_ids = (
            members.join(links, "record_id")
            .selectExpr("capture_id", "other_id AS record_id")
            .distinct()
        )
        return linked_ids.join(
            records.where(F.col("record_type") == record_type), "record_id"
        )

    def collect_by_capture(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("capture_id").agg(
            F.sort_array(F.collect_list("record")).alias(output_col)
        )

    responses = records.where("record_type IN ('response', 'revisit')").withColumn(
        "capture_id", F.col("record_id")
    )
    members = responses.select("capture_id", "record_id")
    requests = find_linked_records(members, "request")
    metadata = find_linked_records(
        members.union(requests.select(*members.columns)), "metadata"
    )
    captures = store(
        responses.withColumn(
            "target", F.expr("IF(record_type = 'revisit', refers_to, NULL)")
        )
        .selectExpr("capture_id", "record AS response", "target")
        .join(collect_by_capture(requests, "requests"), "capture_id", "left")
        .join(collect_by_capture(metadata, "metadata"), "capture_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
        ),
        "captures",
    )
    revisits = captures.where("target IS NOT NULL")
    originals = captures.selectExpr(
        "capture_id AS target", "struct(response, metadata) AS original"
    )
    revisit_counts = store(
        revisits.groupBy("target").count().join(originals, "target", "left"),
        "revisited",
    )
    resolved_revisits = lookup_join(
        revisits, revisit_counts.drop("count"), ["target"], "left", revisit_counts
    )
    return resolved_revisits.unionByName(
        captures.where("target IS NULL"), allowMissingColumns=True
    ).drop("target")


def extract_page_id(metadata: Column | str) -> Column:
    """Extract the page id that ``write_archives`` stored in a capture's metadata, or null if there is none."""
    return F.regexp_extract(
        F.get(metadata, 0)["headers"], r"(?m)^page-id: (-?\d+)", 1
    ).try_cast("bigint")


def _build_capture_records(date: str) -> list[Column]:
    """Build the response (or revisit), request and metadata record columns for a capture."""

    def build_record_id(capture_col: str, role: str) -> Column:
        hex_digest = F.md5(F.concat(capture_col, F.lit(role)))
        return F.regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    def build_record(
        role: str,
        record_type: Column | str,
        content_type: str,
        block: Column,
        **extra_fields: Column,
    ) -> Column:
        fields = {
            "Type": record_type,
            "Record_ID": build_record_id("capture", role),
            "Date": date,
            "Target_URI": F.col("uri"),
        }
        headers = {
            f"WARC-{name.replace('_', '-')}": value
            for name, value in (fields | extra_fields).items()
        }
        header_block = _build_header_block(
            "WARC/1.1",
            headers | {"Content-Type": content_type, "Content-Length": F.length(block)},
        )
        return F.concat(header_block, block, F.lit(b"\r\n\r\n"))

    is_revisit = F.col("original") != F.col("capture")
    content_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    response_headers = _build_header_block("HTTP/1.1 200 OK", content_headers)
    response = build_record(
        "response",
        F.when(is_revisit, "revisit").otherwise("response"),
        "application/http; msgtype=response",
        F.when(is_revisit, response_headers).otherwise(
            F.concat(response_headers, "payload")
        ),
        Payload_Digest=F.concat(F.lit("sha256:"), "digest"),
        Profile=F.when(is_revisit, REVISIT_PROFILE),
        Refers_To=F.when(is_revisit, build_record_id("original", "response")),
    )
    response_id = build_record_id("capture", "response")
    request_headers = _build_header_block(
        F.concat(F.lit("GET "), "uri", F.lit(" HTTP/1.1")),
        {"Host": F.try_parse_url("uri", F.lit("HOST"))},
    )
    request = build_record(
        "request",
        "request",
        "application/http; msgtype=request",
        request_headers,
        Concurrent_To=response_id,
    )
    metadata_fields = _build_header_block(None, {"page-id": F.col("page_id")})
    return [
        response,
        request,
        build_record(
            "metadata",
            "metadata",
            "application/warc-fields",
            metadata_fields,
            Concurrent_To=response_id,
        ),
    ]


def _build_header_block(
    start_line: Column | str | None, headers: dict[str, Column | str]
) -> Column:
    """Serialize the start line, the non-null headers and a terminating blank line to bytes."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in headers.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _compress(responses: pa.Array, requests: pa.Array, metadata: pa.Array) -> pa.Array:
    """Gzip each capture's records and drop the final byte (the high byte of the metadata length, which is zero)."""
    captures = zip(requests.to_pylist(), responses.to_pylist(), metadata.to_pylist())
    return pa.array(
        b"".join(gzip.compress(record, 1, mtime=0) for record in capture)[:-1]
        for capture in captures
    )


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                for record in _parse_records(content.as_py()):
                    buffer.append(record)
                    buffered_bytes += len(record["payload"]) + 1000
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"{path} is a damaged archive: {error}") from error
    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)


def _parse_records(content: bytes) -> Iterator[dict]:
    """Parse the records of one file. Blocks are read by ``Content-Length``, so they may contain arbitrary bytes."""
    stream = io.BytesIO(content)
    stream = (
        io.BufferedReader(gzip.GzipFile(fileobj=stream))
        if content.startswith(GZIP_MAGIC)
        else stream
    )
    for version_line in filter(bytes.strip, stream):
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        header_text = re.sub(
            r"\r?\n[ \t]+", " ", b"".join(header_lines).decode(errors="replace")
        )
        header_pairs = [
            (name.lower(), value.strip())
            for name, _, value in (
                line.partition(":") for line in header_text.split("\n")
            )
        ]
        fields = dict(header_pairs)
        if (
            not version_line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdigit()
        ):
            raise ValueError("a record lacks its version line or length")
        if len(block := stream.read(int(fields["content-length"]))) < int(
            fields["content-length"]
        ):
            raise ValueError("its last record is cut off")
        headers, payload = None, block
        if fields.get("content-type", "").startswith("application/http"):
            headers, payload, *_ = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""]
        elif fields.get("content-type", "").startswith("application/warc-fields"):
            headers, payload = block, b""
        yield {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "concurrent_to": [
                value for name, value in header_pairs if name == "warc-concurrent-to"
            ],
            "refers_to": fields.get("warc-refers-to"),
            "headers": None if headers is None else headers.decode(errors="replace"),
            "payload": payload,
        }
