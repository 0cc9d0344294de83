"""Numeric expressions for profiles and scores. Undefined results are null, never NaN or an error."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-12
"""Norms, deviations and ranges below this tolerance are floating-point noise and are treated as zero."""


def finite_or_null(column: str) -> Column:
    """Return the column's value, or null if it is NaN or infinite."""
    return F.when(F.abs(column) < math.inf, F.col(column))


def marriage_rate(joint_returns: str, individuals: str) -> Column:
    """Return the share of individuals who file jointly, counting two individuals per joint return."""
    return F.expr(f"try_divide(2 * {joint_returns}, {individuals})")


def business_success(stars: str = "stars", reviews: str = "review_count") -> Column:
    """Return the star rating weighted by ``log1p`` of the review count."""
    return F.when(F.col(reviews) >= 0, finite_or_null(stars) * F.log1p(reviews))


def per_capita(amount: str, population: str = "total_individuals") -> Column:
    """Return ``amount`` per person, or 0 if the population is null or not positive."""
    return F.expr(f"IF({population} > 0, {amount} / {population}, 0D)")


def min_max_scale(value: str, low: str, high: str) -> Column:
    """Scale ``value`` from [``low``, ``high``] to [0, 1]. Returns 0 for a zero-width range."""
    return F.expr(
        f"IF({high} - {low} < {EPSILON}, 0D, ({value} - {low}) / ({high} - {low}))"
    )


def dot(left: Sequence[str], right: Sequence[str]) -> Column:
    """Return the dot product of two vectors, each stored as one column per dimension."""
    return F.expr(" + ".join(f"{a} * {b}" for a, b in zip(left, right, strict=True)))


def length(vector: Sequence[str]) -> Column:
    """Return the Euclidean (L2) norm of a vector, or null if it is below ``EPSILON``.

    Using ``reduce`` keeps the surrounding generated code small enough for the JVM to compile.
    """
    sqrt_lambda = f"squares -> IF(sqrt(squares) >= {EPSILON}, sqrt(squares), NULL)"
    return F.expr(
        f"reduce(array({', '.join(vector)}), 0D, (squares, x) -> squares + x * x, {sqrt_lambda})"
    )


def cosine_similarity(
    left: Sequence[str], right: Sequence[str], norms: tuple[str, str]
) -> Column:
    """Return the cosine similarity using ``norms`` precomputed by ``length``, or 0 if either norm is null."""
    return F.coalesce(dot(left, right) / F.expr(" * ".join(norms)), F.lit(0.0))


def asc_rounded(value: Column | str) -> Column:
    """Return an ascending sort key rounded to nine decimals, so floating-point summation error cannot break ties."""
    value = F.col(value) if isinstance(value, str) else value
    return F.rint(value * 1e9)


def desc_rounded(value: Column | str) -> Column:
    """Return a descending sort key, the reverse of ``asc_rounded``."""
    return -asc_rounded(value)
