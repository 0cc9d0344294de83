"""Data quality checks for issues in the tax statistics that aggregation into area profiles would mask."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.cleaning.profiles import IS_KNOWN_BRACKET, filter_area_rows
from gapscout.functions.measures import finite_or_null
from gapscout.functions.text import SENTINEL_CODES
from gapscout.schemas import AREA_KEYS, INCOME_BRACKETS

STATE_TOTAL, POOLED_PLACES = map(int, SENTINEL_CODES)


def find_invalid_areas(raw_income: DataFrame) -> DataFrame:
    """Return areas with missing, duplicate or invalid brackets, or with null or implausible values."""

    def count_brackets_sql(count_condition: str) -> str:
        return " + ".join(
            f"int(count_if(agi_stub = {code}) {count_condition})"
            for code in INCOME_BRACKETS
        )

    def count_bracket_rows_sql(condition: str) -> str:
        return f"count_if({IS_KNOWN_BRACKET} AND ({condition}))"

    checks = {
        "missing_brackets": count_brackets_sql("= 0"),
        "repeated_brackets": count_brackets_sql("> 1"),
        "stray_rows": f"count_if(agi_stub IS NULL OR NOT {IS_KNOWN_BRACKET})",
        "null_figure_rows": count_bracket_rows_sql(
            "n1 IS NULL OR n2 IS NULL OR mars2 IS NULL"
        ),
        "empty_rows": count_bracket_rows_sql("n1 = 0 OR n2 = 0"),
        "excess_rate_rows": count_bracket_rows_sql("n2 > 0 AND 2 * mars2 > n2"),
    }
    by_area = filter_area_rows(raw_income).groupBy(*AREA_KEYS)
    issue_counts = by_area.agg(
        *(F.expr(f"{count_sql} AS {name}") for name, count_sql in checks.items()),
        F.expr(
            f"{count_bracket_rows_sql('marriage_rate IS NOT NULL')} > 0 AS has_profile"
        ),
    )
    return issue_counts.filter(f"greatest({', '.join(checks)}) > 0")


def reconcile_state_totals(raw_income: DataFrame) -> DataFrame:
    """Compare the sum of area and pooled returns with the reported total for each state and bracket."""
    rows = raw_income.filter(
        f"zipcode IS NOT NULL AND state IS NOT NULL AND {IS_KNOWN_BRACKET}"
    )
    totals = (
        rows.withColumn("n1", F.coalesce(finite_or_null("n1"), F.lit(0.0)))
        .groupBy("state", "agi_stub")
        .agg(
            F.expr(f"sum(n1) FILTER (WHERE zipcode = {STATE_TOTAL}) AS stated_returns"),
            F.expr(f"sum(IF(zipcode = {POOLED_PLACES}, n1, 0)) AS pooled_returns"),
            F.expr(
                f"sum(IF(zipcode IN ({STATE_TOTAL}, {POOLED_PLACES}), 0, n1)) AS area_returns"
            ),
        )
    )
    return totals.selectExpr(
        "*", "try_divide(area_returns + pooled_returns, stated_returns) AS coverage"
    )
