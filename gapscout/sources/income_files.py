"""Parse income CSV files, using each file's own header.

Spark's CSV reader applies one header to all files and binds columns by position, but the files of
a release differ in both header and column order. Instead, all files are read as text in one scan,
and each line is joined to the column layout of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.folders import Folder
from gapscout.functions.evaluation import evaluate_once
from gapscout.functions.text import is_blank, normalize_header
from gapscout.operators.joins import lookup_join
from gapscout.schemas import INCOME_FIELDS
from gapscout.sources.raw_files import (
    bad_lines,
    first_lines,
    filter_valid_records,
    read_lines,
)

# One CSV field: either double-quoted with embedded quotes doubled, or unquoted with no quotes or commas.
CSV_FIELD_PATTERN = r'"(?:[^"]+|"")*+"|[^",]*'

# Plain decimal notation only. A cast alone would accept exponents and NaN, but reject 501.0 as an integer.
INTEGER_PATTERN = r"\A *[-+]?[0-9]+(?:\.0*)? *\z"
DECIMAL_PATTERN = r"\A *[-+.0-9]+ *\z"


def decode_income_lines(source: Folder) -> DataFrame:
    """Parse each line of a file or folder into typed income fields and a ``verdict``.

    The verdict is ``good``, ``blank``, ``header`` (including repeated headers), ``bad`` (malformed
    quoting, too many fields or an unparseable number) or ``refused`` (every line of a file that is
    missing a required column). The raw text is retained only for headers and bad lines.
    """
    typed_df = (
        lookup_join(read_lines(source), _read_header_layouts(source), ["file_name"])
        .withColumn("fields", evaluate_once(_split_fields(F.col("line_text"))))
        .selectExpr(
            "*",
            *(f"get(fields, at_{name} - 1) AS field_{name}" for name in INCOME_FIELDS),
        )
        .selectExpr(
            "*",
            *(
                f"{_unquote_sql(f'field_{name}')} AS given_{name}"
                for name in INCOME_FIELDS
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_try_cast_sql(f'given_{name}', dtype)} AS {name}"
                for name, dtype in INCOME_FIELDS.items()
            ),
        )
    )
    has_required_columns = " AND ".join(f"at_{name} > 0" for name in INCOME_FIELDS)
    has_valid_types = " AND ".join(
        f"(given_{name} IS NULL OR {name} IS NOT NULL)" for name in INCOME_FIELDS
    )
    verdict = (
        F.when(F.expr(f"({has_required_columns}) IS NOT TRUE"), "refused")
        .when(is_blank("line_text"), "blank")
        .when(
            F.expr(
                f"fields IS NOT NULL AND size(fields) <= width AND {has_valid_types}"
            ),
            "good",
        )
        .when(F.expr("line_text = header"), "header")
        .otherwise("bad")
    )
    return typed_df.withColumn("verdict", evaluate_once(verdict)).selectExpr(
        "file_name",
        *INCOME_FIELDS,
        "verdict",
        "IF(verdict IN ('header', 'bad'), line_text, NULL) AS line_text",
    )


def read_income_records(source: Folder) -> DataFrame:
    """Read the valid records of a file or folder, for analyses that do not report rejected input."""
    return filter_valid_records(decode_income_lines(source))


def get_rejected_input(decoded_df: DataFrame) -> dict[str, DataFrame]:
    """Return rejected input by reason: individual lines, and whole files with their line counts."""
    header_counts = (
        decoded_df.filter("verdict = 'header'")
        .groupBy("file_name", "line_text")
        .count()
    )
    repeated_headers = header_counts.selectExpr(
        "file_name", "line_text", "explode(array_repeat(0, int(count) - 1))"
    )
    rejected_by_file = decoded_df.filter("verdict = 'refused'").groupBy("file_name")
    return {
        "bad_income_lines": bad_lines(decoded_df).union(
            repeated_headers.select("file_name", "line_text")
        ),
        "refused_income_files": rejected_by_file.agg(F.count("*").alias("line_count")),
    }


def _read_header_layouts(source: Folder) -> DataFrame:
    """Return each file's ``header`` (first line), field count and required column positions (1-based, 0 if missing)."""
    headers = first_lines(source).withColumnRenamed("line_text", "header")
    column_names = F.transform(
        F.expr(f"transform(fields, field -> {_unquote_sql('field')})"), normalize_header
    )
    return (
        headers.withColumn("fields", _split_fields(F.col("header")))
        .withColumn("names", column_names)
        .selectExpr(
            "file_name",
            "header",
            "size(names) AS width",
            *(
                f"int(array_position(names, '{name}')) AS at_{name}"
                for name in INCOME_FIELDS
            ),
        )
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({CSV_FIELD_PATTERN}),")
    )
    has_valid_quoting = line.rlike(
        rf"\A(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN}))*+\z"
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting, fields
    )


def _unquote_sql(field: str) -> str:
    """Build SQL that unquotes a field, yielding null if it is empty."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%' THEN {unquoted} ELSE {field} END"""


def _try_cast_sql(value: str, dtype: str) -> str:
    """Build SQL that casts a field to ``dtype``, yielding null if it is unparseable or out of range."""
    if dtype == "string":
        return value
    if dtype == "double":
        return (
            f"IF({value} RLIKE r'{DECIMAL_PATTERN}', try_cast({value} AS double), NULL)"
        )
    return f"IF({value} RLIKE r'{INTEGER_PATTERN}', try_cast(substring_index({value}, '.', 1) AS {dtype}), NULL)"
