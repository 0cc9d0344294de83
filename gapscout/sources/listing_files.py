"""Parse JSON Lines listing files, classifying each line as good, bad or blank.

Spark's JSON parser is too permissive for ingestion: it ignores anything after the first value on a
line, and coerces any value into a string column. Two cheap rewrites of each line before parsing
address both problems:

* Every JSON string is prefixed with a space. A parsed value that starts with a space was therefore
  a string; any other is the JSON text of a number, boolean, array or object.
* The line is wrapped in an array, followed by a sentinel object whose key has no leading space and
  so cannot come from the line. The line was a single value only if the sentinel is the second item.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.evaluation import evaluate_once
from gapscout.functions.text import is_blank
from gapscout.operators.joins import lookup_join
from gapscout.runtime import materialize, store
from gapscout.schemas import LISTING_FIELDS, FieldType
from gapscout.sources.raw_files import filter_valid_records
from gapscout.sources.tables import Table

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Escaped backslashes and quotes are converted to Unicode escapes first, so only delimiting quotes get a space.
ESCAPE_REPLACEMENTS = ((r"\\", r"\u005c"), (r"\"", r"\u0022"))

# Pattern that a parsed number must match to be valid for each field type.
NUMBER_PATTERNS_BY_TYPE = {
    "string": r"\A-?[0-9]+\z",
    "bigint": r"\A ?-?[0-9]+\z",
    "double": r"\A ?-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z",
}


def decode_listing_lines(
    lines: DataFrame, extra_fields: Mapping[str, FieldType] | None = None
) -> DataFrame:
    """Parse each ``line_text`` into typed listing fields and a ``verdict`` of good, bad or blank.

    A line is good if it is exactly one JSON object whose listing fields match their types. String
    fields also accept integers, and numbers may be quoted. The raw text is retained only for bad lines.
    Any ``extra_fields`` are returned in the ``further`` struct, with null for a type mismatch.
    """
    raw_columns = {name: f"record.` {name}`" for name in LISTING_FIELDS}
    typed_df = _parse_json_objects(
        lines,
        f"struct<{_prefixed_fields_ddl([*LISTING_FIELDS, *(extra_fields or ())])}, closing: string>",
    ).select(
        "*",
        *(
            _try_cast_value(F.col(raw_columns[name]), dtype).alias(name)
            for name, dtype in LISTING_FIELDS.items()
        ),
    )
    if extra_fields:
        typed_df = typed_df.withColumn(
            "further", _cast_fields(F.col("record"), extra_fields)
        )
    has_valid_types = " AND ".join(
        f"({raw_columns[name]} IS NULL OR {name} IS NOT NULL)" for name in raw_columns
    )
    verdict = (
        F.when(F.expr(f"record IS NOT NULL AND {has_valid_types}"), "good")
        .when(is_blank("line_text"), "blank")
        .otherwise("bad")
    )
    return (
        typed_df.withColumn("verdict", evaluate_once(verdict))
        .withColumn("line_text", F.expr("IF(verdict = 'bad', line_text, NULL)"))
        .drop("record")
    )


def load_valid_files(lines: DataFrame, table: Table) -> DataFrame:
    """Overwrite ``table`` with the records of files that have no bad lines, and return a per-file load report."""
    decoded_df = store(decode_listing_lines(lines), "decoded-listings")
    line_counts = decoded_df.groupBy("file_name").agg(
        *(
            F.expr(f"count_if(verdict = '{verdict}') AS {verdict}_lines")
            for verdict in ("good", "bad", "blank")
        )
    )
    bad_lines_by_file = decoded_df.filter("verdict = 'bad'").groupBy("file_name")
    first_bad_lines = materialize(
        bad_lines_by_file.agg(F.min_by("line_text", "position").alias("first_bad_line"))
    )
    accepted_df = lookup_join(
        filter_valid_records(decoded_df),
        first_bad_lines.select("file_name"),
        ["file_name"],
        "left_anti",
    )
    table.replace(accepted_df.select("file_name", *LISTING_FIELDS))
    loaded_counts = (
        table.read().groupBy("file_name").agg(F.count("*").alias("loaded_rows"))
    )
    return (
        line_counts.join(loaded_counts, "file_name", "left")
        .join(first_bad_lines, "file_name", "left")
        .selectExpr(
            *line_counts.columns,
            "bad_lines = 0 AS accepted",
            "nvl(loaded_rows, 0) AS loaded_rows",
            "first_bad_line",
        )
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count the lines and files in which each top-level field occurs with each JSON type.

    Lines are pre-aggregated by schema (field names and types), since a file has few distinct schemas.
    """
    json_type_sql = """
        CASE WHEN value IS NULL THEN 'null'
             WHEN startswith(value, ' ') THEN 'string'
             WHEN startswith(value, '{') THEN 'object'
             WHEN startswith(value, '[') THEN 'array'
             WHEN value IN ('true', 'false') THEN 'boolean'
             ELSE 'number' END"""
    schema_counts = (
        _parse_json_objects(lines, "map<string, string>")
        .selectExpr(
            "file_name",
            "map_keys(record) AS names",
            f"concat_ws(',', transform(map_values(record), value -> {json_type_sql})) AS types",
        )
        .groupBy("file_name", "names", "types")
        .count()
    )
    is_last_occurrence = (
        "NOT array_contains(slice(names, place + 2, size(names)), name)"
    )
    return (
        schema_counts.selectExpr("*", "posexplode(names) AS (place, name)")
        .filter(is_last_occurrence)
        .groupBy(
            F.expr("substr(name, 2) AS field_name"),
            F.expr("split_part(types, ',', place + 1) AS json_type"),
        )
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
        )
        .withColumn("is_kept", F.col("field_name").isin(*LISTING_FIELDS))
    )


def _parse_json_objects(lines: DataFrame, record_type: str) -> DataFrame:
    """Add ``record``: the parsed object with space-prefixed strings, or null unless the line is exactly one object."""
    line = escaped = F.col("line_text")
    for escape, replacement in ESCAPE_REPLACEMENTS:
        escaped = F.replace(escaped, F.lit(escape), F.lit(replacement))
    prefixed = F.replace(
        F.when(line.contains("\\"), escaped).otherwise(line), F.lit('"'), F.lit('" ')
    )
    wrapped = F.concat(F.lit('{"items":['), prefixed, F.lit(',{"closing":""}]}'))
    parsed = F.from_json(
        wrapped, f"items array<{record_type}>, damage string", STRICT_JSON_OPTIONS
    )
    is_single_value = (
        "parsed.damage IS NULL AND get(parsed.items, 1).closing IS NOT NULL"
    )
    return lines.withColumn("parsed", evaluate_once(parsed)).selectExpr(
        *lines.columns, f"IF({is_single_value}, get(parsed.items, 0), NULL) AS record"
    )


def _prefixed_fields_ddl(names: Iterable[str]) -> str:
    """Build the DDL for string fields whose names and values carry the space prefix."""
    return ", ".join(f"` {name}`: string" for name in names)


def _cast_fields(record: Column, fields: Mapping[str, FieldType]) -> Column:
    return F.struct(
        *(
            _try_cast_value(record[f" {name}"], dtype).alias(name)
            for name, dtype in fields.items()
        )
    )


def _try_cast_value(value: Column, dtype: FieldType) -> Column:
    """Cast a parsed value (space-prefixed if it was a string) to ``dtype``, or return null on a type mismatch."""
    if isinstance(dtype, Mapping):
        return F.when(
            value.startswith("{"),
            _cast_fields(
                F.from_json(value, f"struct<{_prefixed_fields_ddl(dtype)}>"), dtype
            ),
        )
    number = F.when(
        value.rlike(NUMBER_PATTERNS_BY_TYPE[dtype]), F.ltrim(value).try_cast(dtype)
    )
    return (
        F.when(value.startswith(" "), F.substr(value, F.lit(2))).otherwise(number)
        if dtype == "string"
        else number
    )
