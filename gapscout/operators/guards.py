"""Inline data quality checks that need no extra pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails any job reading a null from one of ``columns``."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"{name} must not be null"))
            for name in columns
        }
    )
