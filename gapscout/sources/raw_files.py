"""Validate raw text sources and read their lines with ordering information."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gapscout.folders import Folder
from gapscout.runtime import create_scratch_folder
from gapscout.sources.quarantine import reject
from gapscout.sources.tables import Table

# Spark skips or cannot open files with these names, so they are stored percent-encoded with a prefix.
UNREADABLE_NAME_PATTERN = re.compile(r"\A[_.]|:|\._COPYING_\Z")
ESCAPE_PREFIX = "escaped~"

# Marker, metadata and checksum files that writers and file systems create alongside data files.
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(common_)?metadata|_(started|committed)_.*|\..*\.crc|\.DS_Store"
)

# File names in _metadata are URI-encoded, so a plus sign is literal and must not be decoded as a space.
STORED_NAME_SQL = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
UNESCAPED_NAME_SQL = (
    f"try_url_decode(substr({STORED_NAME_SQL}, {len(ESCAPE_PREFIX) + 1}))"
)
FILE_NAME_SQL = f"nvl(IF(startswith(_metadata.file_name, '{ESCAPE_PREFIX}'), {UNESCAPED_NAME_SQL}, NULL), {STORED_NAME_SQL}) AS file_name"

# Input below the minimum is not worth the task overhead. Above the per-core maximum, Spark splits evenly.
MIN_BYTES_PER_TASK = 2**20
MAX_BALANCED_BYTES_PER_CORE = 64 * 2**20
NO_SPLIT_PARTITION_BYTES = 2**37


def escape_file_name(name: str) -> str:
    """Escape a file name if needed, so that this module's readers can read the file and report it as ``name``."""
    if UNREADABLE_NAME_PATTERN.search(name) or name.startswith(ESCAPE_PREFIX):
        return ESCAPE_PREFIX + quote(name, safe="").replace("_", "%5F")
    return name


def check_source(name: str, source: Folder, strict: bool = False) -> DataFrame:
    """Return a one-row summary of a source's data files, raising if the source is missing or empty.

    Only file metadata is read, never the content. Files that Spark would skip because of their name,
    other than markers and checksums, log a warning or fail the job in ``strict`` mode.
    """
    if not source.exists():
        raise FileNotFoundError(f"source {name!r} is missing: {source.path}")
    if skipped_files := [
        file
        for file in source.file_names("{[_.]*,*._COPYING_}")
        if not MARKER_FILE_PATTERN.fullmatch(file)
    ]:
        reject(
            f"source {name!r} has {len(skipped_files)} files that are not read until renamed: {min(skipped_files)}",
            strict,
        )
    files_df = _list_files(source)
    manifest_df = files_df.agg(
        F.lit(name).alias("source"),
        F.count("*").alias("file_count"),
        F.sum("length").alias("total_bytes"),
        F.max("length").alias("largest_bytes"),
    )
    if files_df.filter("length > 0").isEmpty():
        raise FileNotFoundError(f"source {name!r} is empty: {source.path}")
    return manifest_df


def source_fingerprint(source: Folder) -> int:
    """Return a hash that changes when a data file is added, removed, renamed or rewritten."""
    return (
        _list_files(source)
        .agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
        .first()[0]
    )


def first_lines(source: Folder) -> DataFrame:
    """Return the ``file_name`` and first ``line_text`` of each file without scanning the whole file.

    Each file is read by its own task, which stops after one row. This uses the ``LocalLimit`` node of
    the ``limit`` plan, which the DataFrame API does not expose.
    """
    session = SparkSession(
        source.spark.sparkContext, source.spark._jsparkSession.cloneSession()
    )
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", NO_SPLIT_PARTITION_BYTES)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    lines_df = (
        session.read.text(source.path)
        .filter("_metadata.file_block_start = 0")
        .selectExpr(FILE_NAME_SQL, "value")
    )
    local_limit_plan = lines_df.limit(1)._jdf.queryExecution().analyzed().child()
    first_lines_jdf = getattr(
        session._jvm, "org.apache.spark.sql.classic.Dataset"
    ).ofRows(session._jsparkSession, local_limit_plan)
    table = Table(create_scratch_folder(source.spark, "first-lines") / "rows")
    table.replace(
        DataFrame(first_lines_jdf, session)
        .toDF("file_name", "line_text")
        .hint("rebalance")
    )
    return table.read()


def read_lines(source: Folder) -> DataFrame:
    """Read a file or flat folder into one row per line, with ``file_name``, ``position`` and ``line_text``.

    Large files are read in parallel splits. ``position`` orders the lines within a file: it holds the
    split offset and an ID that increases monotonically within the split but may differ between scans.

    For a medium-sized source, Spark may put the largest file in one split, leaving the other cores idle
    while it is parsed. Such sources are repartitioned to avoid skew; large sources are not shuffled.
    """
    lines_df = source.spark.read.text(source.path).selectExpr(
        FILE_NAME_SQL,
        "named_struct('split', _metadata.file_block_start, 'line', monotonically_increasing_id())"
        " AS position",
        "value AS line_text",
    )
    total_bytes = source.size()
    num_cores = source.spark.sparkContext.defaultParallelism
    num_partitions = min(total_bytes // MIN_BYTES_PER_TASK, num_cores)
    return (
        lines_df.repartition(num_partitions, "position")
        if num_partitions > 1 and total_bytes < num_cores * MAX_BALANCED_BYTES_PER_CORE
        else lines_df
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up new files regardless of their modification time.

    By default Spark ignores files a week older than the newest, and moving a file keeps its timestamp.
    """
    return spark.readStream.option("maxFileAge", "1000000d")


def stream_lines(source: Folder, max_bytes_per_batch: int = 64 * 2**30) -> DataFrame:
    """Stream the ``file_name`` and ``line_text`` of each line in the files that land in a folder."""
    reader = file_stream_reader(source.spark).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.text(source.path).selectExpr(FILE_NAME_SQL, "value AS line_text")


def filter_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records from decoded listing or income lines."""
    return decoded_df.filter("verdict = 'good'").drop("verdict", "line_text")


def bad_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the file name and raw text of each malformed line."""
    return decoded_df.filter("verdict = 'bad'").select("file_name", "line_text")


def _list_files(source: Folder) -> DataFrame:
    return source.spark.read.format("binaryFile").load(source.path).drop("content")
