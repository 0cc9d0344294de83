"""Ranking and top-N selection within groups that may be far too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.operators.joins import materialize_group_stats
from gapscout.runtime import materialize

Order = Sequence[Column | str]


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    rank_col: str,
    size_col: str | None = None,
    many_groups: bool = False,
) -> DataFrame:
    """Add each row's 1-based rank within its group as ``rank_col`` and, optionally, the group size as ``size_col``.

    A window would sort a whole group in one task. Instead, the table is range-partitioned on the
    full sort key, and a row's rank is its position in its partition plus the number of the group's
    rows in earlier partitions. ``group_cols`` must not be null and ``order_by`` must leave no ties
    within a group. With ``many_groups``, the partition offsets are materialized before their size is checked.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    # These windows run over one aggregated row per group and partition, not over the input rows.
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    offsets = (
        sorted_df.groupBy(*group_cols, "_range")
        .agg(F.expr("count(*) AS _rows"), F.expr("min(_row) AS _first"))
        .selectExpr(
            *group_cols,
            "_range",
            f"sum(_rows) OVER ({partition_clause} ORDER BY _range) - _rows - _first + 1 AS _offset",
            f"sum(_rows) OVER ({partition_clause}) AS _size",
        )
    )
    output_exprs = [
        f"_row + _offset AS {rank_col}",
        *([f"_size AS {size_col}"] if size_col else []),
    ]
    offsets = materialize_group_stats(materialize(offsets) if many_groups else offsets)
    return sorted_df.join(offsets, [*group_cols, "_range"]).selectExpr(
        *df.columns, *output_exprs
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark pushes row-number limits of up to 1,000 below the shuffle, so a skewed
    group shuffles only ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")
    return top_rows.withColumn(rank_col, F.expr(f"CAST({rank_col} AS BIGINT)"))


def compute_group_cutoffs(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    id_cols: Sequence[str],
    n: int,
) -> DataFrame:
    """Compute a per-group ``cutoff`` that is an upper bound on the ``n`` smallest values of ``sort_key``.

    ``top_n_per_group`` sorts all of a task's rows before applying the limit, which spills when the task
    fans out rows. This needs no sort: each group is hashed into ``n`` buckets by ``id_cols``, and a row
    above every bucket's minimum has at least ``n`` rows ahead of it. Regardless of group size, about
    ``n * (1 + ln(n))`` rows plus ties pass the cutoff. The cutoff is null if any bucket is empty.
    """
    bucket = F.pmod(F.hash(*id_cols), F.lit(max(n, 1)))
    bucket_minimums = df.groupBy(*group_cols, bucket).agg(
        F.min(sort_key).alias("_best")
    )
    return bucket_minimums.groupBy(*group_cols).agg(
        F.expr(f"IF(count(_best) >= {n}, max(_best), NULL) AS cutoff")
    )


def filter_by_cutoff(df: DataFrame, sort_key: Column) -> DataFrame:
    """Keep rows where ``sort_key`` is at most ``cutoff`` or either value is null."""
    return df.filter(F.coalesce(sort_key <= F.col("cutoff"), F.lit(True))).drop(
        "cutoff"
    )


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1, "_position").drop("_position")
