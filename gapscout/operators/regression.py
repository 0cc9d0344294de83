"""Per-group ridge regression, fitted for all groups with a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.operators.joins import materialize_group_stats


def fit_ridge(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Sequence[str],
    target_col: str,
    penalty: float = 1.0,
) -> DataFrame:
    """Return each group's ``target_mean`` and ``coefficients`` (an unpenalized intercept, then one per feature).

    Spark sums the pairwise column products to build the normal equations, which are then solved
    within a task. They take one row per group and coefficient, regardless of group size.
    """
    terms = ["1D", *features]
    product_sums = ", ".join(f"sum(term * {other})" for other in (*terms, target_col))
    normal_equations = (
        df.selectExpr(
            *group_cols,
            *features,
            target_col,
            f"posexplode(array({', '.join(terms)})) AS (place, term)",
        )
        .groupBy(*group_cols, "place")
        .agg(F.expr(f"array({product_sums}) AS sums"))
    )
    penalty_matrix = np.diag([0.0] + [penalty] * len(features))

    def solve(group: pa.Table) -> pa.Table:
        sums = np.array(group.sort_by("place")["sums"].to_pylist())
        coefficients = np.linalg.solve(sums[:, :-1] + penalty_matrix, sums[:, -1])
        keys = {key: group[key][:1] for key in group_cols}
        return pa.table(
            keys
            | {
                "target_mean": [sums[0, -1] / sums[0, 0]],
                "coefficients": [coefficients],
            }
        )

    schema = f"{df.select(*group_cols).schema.toNullable().toDDL()}, target_mean double, coefficients array<double>"
    return materialize_group_stats(
        normal_equations.groupBy(*group_cols).applyInArrow(solve, schema)
    )


def linear_prediction(features: Sequence[str]) -> Column:
    """Return the prediction of a linear model whose ``coefficients`` have been joined to the row."""
    terms = (f"coefficients[{i}] * {name}" for i, name in enumerate(features, start=1))
    return F.expr(" + ".join(["coefficients[0]", *terms]))
