"""Historical analysis of the update feed: monthly supply and score backtesting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.cleaning.listings import filter_valid_listings
from gapscout.functions.calendar import utc_month_start
from gapscout.functions.measures import per_capita
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.groups import explode_groups
from gapscout.settings import Groups
from gapscout.updates.records import (
    listings_to_versions,
    get_latest_versions,
    get_active_records,
    updates_to_versions,
)


def supply_by_month(
    raw_listings: DataFrame, updates: DataFrame, groups: Groups
) -> DataFrame:
    """Count businesses per group and state at the end of every month that has an update.

    Monthly snapshots are never built. A business's last version in a month is valid until its
    next version; versions are counted per validity interval, and only the counts are exploded by month.
    """
    changes = updates_to_versions(updates).withColumn(
        "since", utc_month_start("changed_at")
    )
    months = changes.agg(F.collect_set("since")).scalar()
    first_changes = changes.groupBy("business_id").agg(F.min("since").alias("until"))
    initial_versions = get_latest_versions(listings_to_versions(raw_listings)).join(
        first_changes, "business_id", "left"
    )
    valid_until_expr = (
        "lead(since) OVER (PARTITION BY business_id ORDER BY since) AS until"
    )
    intervals = (
        get_latest_versions(changes, "since")
        .selectExpr("*", valid_until_expr)
        .unionByName(initial_versions, allowMissingColumns=True)
    )
    group_listings = explode_groups(
        filter_valid_listings(intervals.filter("NOT removed AND state IS NOT NULL")),
        groups,
    )
    return (
        group_listings.groupBy("category_group", "state", "since", "until")
        .count()
        .withColumn("months", months)
        .selectExpr("*", "explode(months) AS month_start")
        .filter("nvl(since <= month_start, true) AND nvl(month_start < until, true)")
        .groupBy("month_start", "category_group", "state")
        .agg(F.sum("count").alias("supply"))
    )


def count_openings(
    raw_listings: DataFrame, updates: DataFrame, groups: Groups
) -> DataFrame:
    """Count ``openings`` per group and area: active businesses missing from the initial listings."""
    existing_ids = raw_listings.select("business_id").distinct()
    new_businesses = get_active_records(
        get_latest_versions(updates_to_versions(updates))
    ).join(existing_ids, "business_id", "left_anti")
    group_listings = explode_groups(filter_valid_listings(new_businesses), groups)
    return group_listings.groupBy("category_group", *AREA_KEYS).agg(
        F.count("*").alias("openings")
    )


def openings_by_decile(ranked_areas: DataFrame, openings: DataFrame) -> DataFrame:
    """Compute openings per capita by group and score decile, where decile 1 has the highest scores."""
    decile = F.expr("int(10 * (score_rank - 1) DIV area_total + 1) AS decile")
    return (
        ranked_areas.join(openings, ["category_group", *AREA_KEYS], "left")
        .groupBy("category_group", decile)
        .agg(
            F.expr("count(*) AS area_count"),
            F.expr("avg(opportunity_score) AS mean_score"),
            F.expr("sum(total_individuals) AS total_individuals"),
            F.expr("nvl(sum(openings), 0) AS openings"),
        )
        .withColumn("opening_rate", per_capita("openings"))
    )
