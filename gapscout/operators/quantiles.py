"""Exact quantiles of groups whose values do not fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.joins import materialize_group_stats

SKETCH_ACCURACY = 10_000
BAND_IN_SKETCH_ERRORS = 4


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Return linearly interpolated quantiles per group, as ``group_cols``, ``quantile`` and ``value_col``.

    ``percentile`` buffers all distinct values of a group. To limit memory, a first pass uses a sketch
    to find narrow bounds guaranteed to contain the quantile, and a second pass clamps the values to
    them. This leaves few distinct values without changing the quantile. Groups of at most
    ``accuracy`` values are not clamped. ``df`` is scanned twice and should be cheap to read.
    """
    values = df.select(*group_cols, value_col).filter(f"{value_col} IS NOT NULL")
    margin = BAND_IN_SKETCH_ERRORS / accuracy
    bound_quantiles = [
        min(max(q + offset, 0.0), 1.0)
        for q in quantiles
        for offset in (-margin, margin)
    ]
    sketch_expr = (
        f"percentile_approx({value_col}, {_array(bound_quantiles)}, {accuracy})"
    )
    bounds = (
        values.groupBy(*group_cols)
        .agg(F.expr(f"IF(count(*) > {accuracy}, {sketch_expr}, NULL) AS edges"))
        .selectExpr("*", f"posexplode({_array(quantiles)}) AS (slot, quantile)")
        .selectExpr(
            *group_cols,
            "slot",
            "quantile",
            "edges[2 * slot] AS low",
            "edges[2 * slot + 1] AS high",
        )
    )
    return (
        values.join(materialize_group_stats(bounds), list(group_cols))
        .groupBy(*group_cols, "slot", "quantile")
        .agg(
            F.expr(
                f"percentile(least(greatest({value_col}, low), high), {_array(quantiles)})[slot] AS {value_col}"
            )
        )
        .drop("slot")
    )


def _array(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
