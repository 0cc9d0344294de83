"""Line-level deduplication over sliding windows of consecutive lines, in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.evaluation import evaluate_once
from gapscout.llm.duplicates import unique_column_name, with_duplicate_digests


def remove_duplicate_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove the lines of each ``text`` that belong to a duplicate window of lines.

    Texts are split on line feeds and matched exactly, using a 64-bit hash of every ``window_size``
    consecutive lines. The first occurrence of a window, ordered by id and then position, is not a
    duplicate, and all-blank windows are ignored. Adds ``n_lines`` and ``n_removed_lines``.

    Null and empty texts are unchanged and have zero lines, and a text shorter than the window keeps
    all of its lines. Rows that share an id are not deduplicated against each other, and a row with
    a null id is only deduplicated against itself.
    Long texts are not truncated, empty input gives empty output, and other columns are preserved unless overwritten.
    """
    lines_col = unique_column_name(documents, "lines")
    temp_col = unique_column_name(documents, "windows")
    split_lines = F.when(F.length("text") > 0, F.split("text", "\n")).otherwise(
        F.array()
    )
    doc_digests = documents.select("doc_id", split_lines.alias(lines_col)).select(
        "doc_id",
        F.explode(
            F.array_distinct(
                _hash_line_windows(F.col(lines_col), window_size)["digest"]
            )
        ).alias("digest"),
    )

    # Digests seen in earlier documents get line 0, so they sort first and every matching window counts as a duplicate.
    seen_windows = F.transform(
        temp_col,
        lambda digest: F.struct(digest.alias("digest"), F.lit(0).alias("line")),
    )
    deduplicated_text = F.array_join(
        F.transform(temp_col, lambda line_number: F.element_at(lines_col, line_number)),
        "\n",
    )
    return (
        with_duplicate_digests(documents, doc_digests, temp_col)
        .withColumn(lines_col, evaluate_once(split_lines))
        .withColumn(
            temp_col,
            evaluate_once(
                F.sort_array(
                    F.concat(
                        seen_windows, _hash_line_windows(F.col(lines_col), window_size)
                    )
                )
            ),
        )
        .withColumn(
            temp_col,
            evaluate_once(
                F.array_except(
                    _one_based_range(F.size(lines_col)),
                    _duplicate_window_lines(F.col(temp_col), window_size),
                )
            ),
        )
        .withColumns(
            {
                "text": F.when(
                    F.size(temp_col) < F.size(lines_col), deduplicated_text
                ).otherwise(F.col("text")),
                "n_lines": F.size(lines_col).cast("bigint"),
                "n_removed_lines": (F.size(lines_col) - F.size(temp_col)).cast(
                    "bigint"
                ),
            }
        )
        .drop(lines_col, temp_col)
    )


def _one_based_range(last: Column) -> Column:
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array())


def _hash_line_windows(lines: Column, window_size: int) -> Column:
    """Return the ``digest`` and starting ``line`` number of each non-blank window."""
    starts = F.filter(
        _one_based_range(F.size(lines) - window_size + 1),
        lambda start: F.exists(
            F.slice(lines, start, window_size), lambda line: line.rlike(r"\S")
        ),
    )
    return F.transform(
        starts,
        lambda start: F.struct(
            F.xxhash64(F.slice(lines, start, window_size)).alias("digest"),
            start.alias("line"),
        ),
    )


def _duplicate_window_lines(sorted_windows: Column, window_size: int) -> Column:
    """Return the line numbers covered by windows whose digest equals that of the previous window in sort order."""
    duplicates = F.filter(
        sorted_windows,
        lambda window, index: window.digest == F.get(sorted_windows, index - 1).digest,
    )
    return F.flatten(
        F.transform(
            duplicates,
            lambda window: F.sequence(window.line, window.line + window_size - 1),
        )
    )
