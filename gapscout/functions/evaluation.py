"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Evaluate an expression once per row, regardless of how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into each filter on it, but does not inline a generator.
    """
    return F.explode(F.array(expression))
