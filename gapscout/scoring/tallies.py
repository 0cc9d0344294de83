"""Aggregate listings into supply per area and category group.

Listings are aggregated before any join, so partial aggregation reduces even a skewed postal code
with a third of all listings to a few rows per task. Later steps scale only with the number of areas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.measures import business_success
from gapscout.functions.text import has_label, split_categories
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.groups import groups_for_labels, can_inline_labels
from gapscout.settings import Groups

SUPPLY_AGG_COLUMNS = ("businesses", "rated", "success_sum")
"""Additive metrics: count of listings with an id, count with a success measure, and that measure's sum."""

SUPPLY_MAP_TYPE = (
    "map<string, struct<businesses: bigint, rated: bigint, success_sum: double>>"
)
MEAN_SUCCESS_SQL = "IF(rated > 0, success_sum / rated, 0D)"


def aggregate_supply(listings: DataFrame, memberships: Column) -> DataFrame:
    """Aggregate cleaned listings by area and by each group in the ``memberships`` array.

    Listings in no group are aggregated under a null group, since they still make the area a candidate.
    """
    exploded_df = listings.select(
        *AREA_KEYS,
        "business_id",
        business_success().alias("success"),
        F.explode_outer(memberships).alias("category_group"),
    )
    return exploded_df.groupBy(*AREA_KEYS, "category_group").agg(*map(F.expr, _tally()))


def sum_supply_aggregates(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum supply aggregates by ``keys`` and category group."""
    sum_exprs = (F.expr(f"sum({metric}) AS {metric}") for metric in SUPPLY_AGG_COLUMNS)
    return aggregates.groupBy(*keys, "category_group").agg(*sum_exprs)


def collect_supply_map(
    aggregates: DataFrame, keys: Sequence[str] = AREA_KEYS
) -> DataFrame:
    """Collect each key's aggregates into the ``own_supply`` map. Expects at most one row per key and group."""
    entry_sql = f"struct(category_group, struct({', '.join(SUPPLY_AGG_COLUMNS)}))"
    entries_sql = f"collect_list({entry_sql}) FILTER (WHERE category_group IS NOT NULL)"
    return aggregates.groupBy(*keys).agg(
        F.expr(f"map_from_entries({entries_sql}) AS own_supply")
    )


def supply_by_area(listings: DataFrame, groups: Groups) -> DataFrame:
    """Return the ``own_supply`` map for each area that has a cleaned listing.

    ``categories`` may be the staged array of labels or the raw string. With few groups, conditional
    aggregation is used, which takes one shuffle fewer than exploding to a row per group.
    """
    is_string = dict(listings.dtypes)["categories"] == "string"
    if not can_inline_labels(groups):
        labels = split_categories("categories") if is_string else F.col("categories")
        return collect_supply_map(
            aggregate_supply(listings, groups_for_labels(groups, labels))
        )

    def has_any_label(labels: Sequence[str]) -> Column:
        return (
            has_label("categories", labels)
            if is_string
            else F.arrays_overlap("categories", F.lit(list(labels)))
        )

    group_flags = {
        f"in_{index}": has_any_label(labels)
        for index, labels in enumerate(groups.values())
    }
    aggregates = F.array(
        *(F.expr(f"struct({', '.join(_tally(flag))})") for flag in group_flags)
    )
    flagged_df = listings.withColumns(group_flags | {"success": business_success()})
    return flagged_df.groupBy(*AREA_KEYS).agg(
        F.map_from_arrays(F.lit(list(groups)), aggregates).alias("own_supply")
    )


def pool_by_postal_code(areas: DataFrame) -> DataFrame:
    """Add ``supply``, the sum of ``own_supply`` over a postal code's areas (at most one per state)."""
    sums_sql = ", ".join(
        f"nvl(a.{metric}, 0) + nvl(b.{metric}, 0) AS {metric}"
        for metric in SUPPLY_AGG_COLUMNS
    )
    merge_sql = f"(total, part) -> map_zip_with(total, part, (slug, a, b) -> struct({sums_sql}))"
    collected_df = areas.selectExpr(
        "*", "collect_list(own_supply) OVER (PARTITION BY postal_code) AS parts"
    )
    initial_sql = f"CAST(parts[0] AS {SUPPLY_MAP_TYPE})"
    return collected_df.selectExpr(
        *areas.columns,
        f"reduce(slice(parts, 2, size(parts)), {initial_sql}, {merge_sql}) AS supply",
    )


def _tally(condition: str = "true") -> list[str]:
    """Return SQL expressions that compute ``SUPPLY_AGG_COLUMNS`` over listings matching ``condition``."""
    return [
        f"count(business_id) FILTER (WHERE {condition}) AS businesses",
        f"count(success) FILTER (WHERE {condition}) AS rated",
        f"nvl(sum(success) FILTER (WHERE {condition}), 0D) AS success_sum",
    ]
