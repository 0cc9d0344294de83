"""Supply and success summaries: geographic rollups, ideal profiles and approximate quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.measures import per_capita, asc_rounded
from gapscout.operators.joins import materialize_group_stats
from gapscout.schemas import AREA_KEYS, FEATURE_COLUMNS
from gapscout.scoring.market import Market
from gapscout.scoring.model import (
    IDEAL_COLUMNS,
    IS_ANCHOR,
    ZSCORE_COLUMNS,
    OpportunityModel,
)
from gapscout.settings import ANCHOR_QUANTILE

OWN_SUPPLY_SQL = "nvl(own_supply[category_group].businesses, 0)"

SKETCH_ACCURACY = 2_000
"""Approximate quantiles have a relative rank error of at most ``1 / SKETCH_ACCURACY``."""


def roll_up_supply(market: Market) -> DataFrame:
    """Roll up each group's unpooled supply, population and density by city, by state and overall."""
    rollup_keys = ["category_group", "state", "city"]
    own_supply = market.supply().selectExpr(
        *rollup_keys, "total_individuals", f"{OWN_SUPPLY_SQL} AS businesses"
    )
    totals = own_supply.groupingSets(
        [rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys
    ).agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS geo_level"
        ),
        F.expr("count(*) AS area_count"),
        F.expr("count_if(businesses = 0) AS unserved_areas"),
        F.expr("sum(businesses) AS supply"),
        F.expr("sum(total_individuals) AS total_individuals"),
    )
    return totals.select(
        "category_group",
        "geo_level",
        "state",
        "city",
        "area_count",
        "unserved_areas",
        "supply",
        "total_individuals",
        per_capita("supply").alias("density"),
    )


def compare_pooled_supply(market: Market) -> DataFrame:
    """Compare pooled and unpooled supply for areas whose postal code spans several states."""
    with_state_count = market.areas.selectExpr(
        "*", "count(*) OVER (PARTITION BY postal_code) AS state_count"
    )
    supply = Market(with_state_count.filter("state_count > 1"), market.groups).supply()
    return supply.select(
        "category_group",
        *AREA_KEYS,
        "state_count",
        F.expr("current_supply AS pooled_supply"),
        F.expr(f"{OWN_SUPPLY_SQL} AS own_supply"),
        F.expr("current_density AS pooled_density"),
        per_capita(OWN_SUPPLY_SQL).alias("own_density"),
    )


def describe_anchor_profiles(model: OpportunityModel) -> DataFrame:
    """Return each group's mean anchor profile, one row per feature, as a raw value and a z-score."""
    stack_args = ", ".join(
        f"'{f}', {f}, mean_{f}, deviation_{f}, z_{f}" for f in FEATURE_COLUMNS
    )
    unpivot_expr = f"stack({len(FEATURE_COLUMNS)}, {stack_args}) AS (feature, value, mean, deviation, z)"
    return (
        model.anchors()
        .selectExpr("category_group", unpivot_expr)
        .groupBy("category_group", "feature")
        .agg(
            F.expr("count(*) AS anchor_count"),
            F.expr("avg(value) AS anchor_mean"),
            F.expr("any_value(mean) AS overall_mean"),
            F.expr("any_value(deviation) AS overall_deviation"),
            F.expr("avg(z) AS anchor_z"),
        )
    )


def explain_similarity(model: OpportunityModel) -> DataFrame:
    """Return the features with the largest and smallest additive contribution to each similarity score."""
    contributions = (
        f"nvl({z} * {ideal} / (z_length * ideal_length), 0D)"
        for z, ideal in zip(ZSCORE_COLUMNS, IDEAL_COLUMNS)
    )
    factors = F.zip_with(
        F.expr(f"array({', '.join(contributions)})"),
        F.lit(list(FEATURE_COLUMNS)),
        lambda contribution, feature: F.struct(
            asc_rounded(contribution),
            feature.alias("feature"),
            contribution.alias("part"),
        ),
    )
    return model.similarities.withColumn("factors", factors).selectExpr(
        "category_group",
        *AREA_KEYS,
        "similarity_score",
        "array_max(factors).feature AS strongest_feature",
        "array_max(factors).part AS strongest_part",
        "array_min(factors).feature AS weakest_feature",
        "array_min(factors).part AS weakest_part",
    )


def estimate_thresholds(market: Market, quantile: float = ANCHOR_QUANTILE) -> DataFrame:
    """Estimate each group's anchor threshold with a mergeable sketch and count the areas that meet it."""
    supplied = market.supplied()
    estimates = supplied.groupBy("category_group").agg(
        F.percentile_approx("avg_success", quantile, SKETCH_ACCURACY).alias(
            "success_threshold"
        )
    )
    return (
        supplied.join(materialize_group_stats(estimates), "category_group")
        .groupBy("category_group", "success_threshold")
        .agg(
            F.expr("count(*) AS supplied_areas"),
            F.expr(f"count_if({IS_ANCHOR}) AS anchor_count"),
        )
        .select("category_group", "supplied_areas", "success_threshold", "anchor_count")
    )


def estimate_success_percentiles(
    members: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate ``business_success`` percentiles using a single sketch per group and state."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        members.filter("business_success IS NOT NULL")
        .groupBy("state", "category_group")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("business_success", quantiles, SKETCH_ACCURACY).alias(
                "successes"
            ),
        )
    )
    pairs = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "successes")).alias(
        "pct", "success"
    )
    return estimates.select("*", pairs).select(
        "category_group", "state", "pct", "value_count", "success"
    )
