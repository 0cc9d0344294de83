"""Jobs that validate and read the raw files archived in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscout.runtime import run_concurrently, create_scratch_folder, store
from gapscout.sources.income_files import decode_income_lines, get_rejected_input
from gapscout.sources.inputs import Inputs
from gapscout.sources.listing_files import (
    decode_listing_lines,
    profile_json_fields,
    load_valid_files,
)
from gapscout.sources.quarantine import Quarantine
from gapscout.sources.raw_files import check_source, filter_valid_records, read_lines
from gapscout.sources.tables import Table


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both raw sources exist and are not empty, and report their file counts and sizes.

    Returns one row per source. Raises ``FileNotFoundError`` naming any source that is missing or empty.
    """
    inputs = Inputs(spark, data_dir)
    listings_manifest, income_manifest = run_concurrently(
        spark,
        lambda: check_source("listings", inputs.listing_files()),
        lambda: check_source("income", inputs.income_files()),
    )
    return listings_manifest.union(income_manifest)


def read_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON Lines listing files into typed records, skipping malformed lines.

    Returns one uncleaned row per valid line, with its source file name.
    """
    lines_df = read_lines(Inputs(spark, data_dir).listing_files())
    return filter_valid_records(decode_listing_lines(lines_df)).drop("position")


def strict_listing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listing files, rejecting any file that contains a malformed line, and return a load report.

    The report has one row per file: line counts by status, records loaded, and the first malformed line.
    """
    lines_df = read_lines(Inputs(spark, data_dir).listing_files())
    return load_valid_files(
        lines_df, Table(create_scratch_folder(spark, "strict-load") / "records")
    )


def read_income_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the income CSV files into typed records, reporting malformed lines and rejected files.

    Returns one uncleaned row per valid data line, with its source file name. With ``strict``, any
    unreadable input fails the job.
    """
    decoded_df = store(
        decode_income_lines(Inputs(spark, data_dir).income_files()), "decoded-income"
    )
    Quarantine(create_scratch_folder(spark, "rejected"), strict).set_aside(
        **get_rejected_input(decoded_df)
    )
    return filter_valid_records(decoded_df)


def listing_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in the raw listing lines to detect schema drift.

    Returns one row per top-level field and JSON type, with the number of lines and files containing it.
    """
    return profile_json_fields(Inputs(spark, data_dir).listing_lines())
