"""Pivot tax statistics from one row per income bracket to one profile per area.

``n1`` counts tax returns, ``n2`` individuals and ``mars2`` joint returns; ``agi_stub`` is the
bracket. Each pivot is a single conditional aggregation, so it needs only one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gapscout.functions.measures import finite_or_null, marriage_rate
from gapscout.functions.text import is_sentinel, pad_postal_code
from gapscout.schemas import (
    AREA_KEYS,
    INCOME_BRACKETS,
    MARRIAGE_RATE_COLUMNS,
    SHARE_COLUMNS,
)

RETURN_COUNT_COLUMNS = tuple(
    f"returns_{bracket}" for bracket in INCOME_BRACKETS.values()
)
IS_KNOWN_BRACKET = f"agi_stub BETWEEN {min(INCOME_BRACKETS)} AND {max(INCOME_BRACKETS)}"

HAS_SHARES = f"{SHARE_COLUMNS[0]} IS NOT NULL"
"""Areas with no tax returns have null shares and cannot be clustered or scored."""


def filter_area_rows(raw_income: DataFrame) -> DataFrame:
    """Keep rows with a state and a non-sentinel postal code, null out non-finite values and add ``marriage_rate``."""
    rows = raw_income.select(
        pad_postal_code(F.expr("string(zipcode)")).alias("postal_code"),
        "state",
        "agi_stub",
        *(finite_or_null(column).alias(column) for column in ("n1", "n2", "mars2")),
    )
    area_rows = rows.filter("state IS NOT NULL").filter(
        ~is_sentinel(F.col("postal_code"))
    )
    return area_rows.withColumn("marriage_rate", marriage_rate("mars2", "n2"))


def filter_valid_income_rows(raw_income: DataFrame) -> DataFrame:
    """Return the rows used to build profiles. Rows with a null bracket count only toward the population."""
    return filter_area_rows(raw_income).filter(
        f"agi_stub IS NULL OR {IS_KNOWN_BRACKET}"
    )


def unknown_brackets(raw_income: DataFrame) -> DataFrame:
    """Return raw rows with a bracket code outside the six known brackets. Profiles exclude these rows."""
    return raw_income.filter(f"NOT {IS_KNOWN_BRACKET}")


def build_area_profiles(
    raw_income: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Build one profile per area: each bracket's share of returns and marriage rate, plus the population.

    Duplicate rows for a bracket are averaged, but all of them count toward the population. Missing
    brackets default to 0. Areas with no marriage rate in any bracket are dropped. If given,
    ``observation`` collects the number of valid input rows as the ``records`` metric.
    """
    rows = filter_valid_income_rows(raw_income)
    if observation:
        rows = rows.observe(observation, F.expr("count(*) AS records"))
    pivoted = rows.groupBy(*AREA_KEYS).agg(
        *_bracket_means("n1", RETURN_COUNT_COLUMNS),
        *_bracket_means("marriage_rate", MARRIAGE_RATE_COLUMNS),
        F.expr("sum(n2) AS total_individuals"),
    )
    return _with_total_returns(
        pivoted.filter(_any_not_null(MARRIAGE_RATE_COLUMNS))
    ).selectExpr(
        *AREA_KEYS,
        *(
            f"try_divide(nvl({count_col}, 0D), total_returns) AS {share_col}"
            for count_col, share_col in zip(RETURN_COUNT_COLUMNS, SHARE_COLUMNS)
        ),
        *_fill_nulls_with_zero(MARRIAGE_RATE_COLUMNS),
        "total_individuals",
    )


def pivot_returns_by_bracket(raw_income: DataFrame) -> DataFrame:
    """Pivot return counts into one column per bracket plus a total, dropping areas whose counts are all null."""
    pivoted = (
        filter_valid_income_rows(raw_income)
        .groupBy(*AREA_KEYS)
        .agg(*_bracket_means("n1", RETURN_COUNT_COLUMNS))
    )
    with_totals = _with_total_returns(
        pivoted.filter(_any_not_null(RETURN_COUNT_COLUMNS))
    )
    return with_totals.selectExpr(
        *AREA_KEYS, *_fill_nulls_with_zero(RETURN_COUNT_COLUMNS), "total_returns"
    )


def _bracket_means(value_col: str, output_cols: tuple[str, ...]) -> list[Column]:
    return [
        F.expr(f"avg({value_col}) FILTER (WHERE agi_stub = {code}) AS {name}")
        for code, name in zip(INCOME_BRACKETS, output_cols)
    ]


def _with_total_returns(pivoted: DataFrame) -> DataFrame:
    return pivoted.withColumn(
        "total_returns",
        F.expr(
            " + ".join(f"nvl({count_col}, 0D)" for count_col in RETURN_COUNT_COLUMNS)
        ),
    )


def _any_not_null(columns: tuple[str, ...]) -> str:
    return f"coalesce({', '.join(columns)}) IS NOT NULL"


def _fill_nulls_with_zero(columns: tuple[str, ...]) -> list[str]:
    return [f"nvl({name}, 0D) AS {name}" for name in columns]
