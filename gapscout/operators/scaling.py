"""Z-score standardization using the population standard deviation. Constant features scale to 0."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.measures import EPSILON
from gapscout.operators.joins import materialize_group_stats


def prefixed_names(prefix: str, features: Sequence[str]) -> list[str]:
    """Return the names of the columns derived from ``features``, such as ``z_<feature>``."""
    return [f"{prefix}_{feature}" for feature in features]


def standardize(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``mean_``, ``deviation_`` and ``z_`` columns for each feature, computed globally or per group.

    ``df`` is scanned twice and should be cheap to read.
    """
    if not group_cols:
        return FeatureScaler.fit(df, features).with_zscores(df)
    return _with_zscores(
        df.join(
            materialize_group_stats(_compute_moments(df, features, group_cols)),
            list(group_cols),
        ),
        features,
    )


@dataclass(frozen=True)
class FeatureScaler:
    """Per-feature mean and standard deviation, fitted on one DataFrame and applicable to others."""

    moments: Mapping[str, tuple[float, float]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> FeatureScaler:
        """Compute the mean and standard deviation of all features in one pass."""
        [row] = _compute_moments(df, features).collect()
        return cls(
            {
                f: (row[f"mean_{f}"] or 0.0, row[f"deviation_{f}"] or 0.0)
                for f in features
            }
        )

    def of(self, features: Sequence[str]) -> FeatureScaler:
        """Return a scaler for a subset of the features."""
        return FeatureScaler({feature: self.moments[feature] for feature in features})

    def with_zscores(self, df: DataFrame) -> DataFrame:
        """Add ``mean_``, ``deviation_`` and ``z_`` columns for each feature."""
        literals = (
            f"double('{value!r}') AS {moment}_{feature}"
            for feature, values in self.moments.items()
            for moment, value in zip(("mean", "deviation"), values)
        )
        return _with_zscores(df.selectExpr("*", *literals), list(self.moments))

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add all z-scores as a single array column."""
        vector_expr = f"array({', '.join(prefixed_names('z', list(self.moments)))}) AS {output_col}"
        return self.with_zscores(df).selectExpr(*df.columns, vector_expr)


def _compute_moments(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    moment_exprs = ", ".join(
        f"avg({f}) AS mean_{f}, stddev_pop({f}) AS deviation_{f}" for f in features
    )
    return (
        df.groupBy(*group_cols)
        .agg(F.expr(f"struct({moment_exprs}) AS moments"))
        .select(*group_cols, "moments.*")
    )


def _with_zscores(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"IF(deviation_{f} < {EPSILON}, 0D, ({f} - mean_{f}) / deviation_{f}) AS z_{f}"
            for f in features
        ),
    )
