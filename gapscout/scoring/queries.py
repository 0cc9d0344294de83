"""Scoring jobs that read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscout.cleaning.listings import filter_valid_listings
from gapscout.cleaning.profiles import build_area_profiles
from gapscout.schemas import AREA_KEYS
from gapscout.scoring import labels, sensitivity, shortlists, summaries
from gapscout.scoring.groups import validate_catalog, get_group_members
from gapscout.scoring.market import Market, load_market
from gapscout.scoring.model import OpportunityModel
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources.inputs import Inputs

GROUP_AREA_KEYS = ("category_group", *AREA_KEYS)
SCORE_COLUMNS = ("similarity_score", "opportunity_score")


def group_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign listings in profiled areas to category groups and compute their success score.

    One row per listing and group; a listing may be in several groups or in none.
    """
    members = _load_group_members(spark, data_dir, settings)
    return members.select(
        "category_group", "src_order", "business_id", *AREA_KEYS, "business_success"
    )


def group_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before a run that each configured group is valid and matches listings.

    One row per group, with its slug, the labels not found in any listing, and a status.
    """
    inputs = Inputs(spark, data_dir)
    return validate_catalog(
        inputs.category_groups(), filter_valid_listings(inputs.listings())
    ).drop("labels")


def area_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute supply, mean success and supply per capita for every group and candidate area.

    Supply is pooled across areas that share a postal code. Areas without supply are zero-filled.
    """
    supply = _load_market(spark, data_dir, settings, with_cities=True).supply()
    return supply.select(
        *GROUP_AREA_KEYS,
        "city",
        "total_individuals",
        "current_supply",
        "avg_success",
        "current_density",
    )


def supply_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up supply, population and density per group by city, by state and overall.

    One row per group and location. Supply is not pooled across states, so the levels add up.
    """
    return summaries.roll_up_supply(
        _load_market(spark, data_dir, settings, with_cities=True)
    )


def cross_state_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how much the marts overstate supply where a postal code spans several states.

    One row per group and affected area, with its pooled and unpooled supply.
    """
    return summaries.compare_pooled_supply(_load_market(spark, data_dir, settings))


def anchor_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each group's anchors: the supplied areas with the highest average business success.

    One row per group and anchor, with the success threshold. Ties at the threshold are included.
    """
    anchors = _fit_model(spark, data_dir, settings).anchors()
    return anchors.select(
        *GROUP_AREA_KEYS, "current_supply", "avg_success", "success_threshold"
    )


def anchor_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each group's ideal profile: the mean of its anchors' features, raw and standardized.

    One row per group and feature, with the feature's mean and standard deviation over all areas.
    """
    return summaries.describe_anchor_profiles(_fit_model(spark, data_dir, settings))


def score_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break each score down into its three normalized components and rank the area in its group.

    One row per group and area. Ranks are consecutive, with ties broken by postal code and state.
    """
    ranked = _fit_model(spark, data_dir, settings).ranked(
        "similarity_norm", "density_norm", "population_norm"
    )
    return ranked.drop("area_total")


def similarity_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the features that contribute most and least to each area's similarity to a group's anchors.

    One row per group and area, with both features' contributions to the similarity score.
    """
    return summaries.explain_similarity(_fit_model(spark, data_dir, settings))


def similarity_gap_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank areas without weights, by highest similarity to the group's anchors and then lowest supply.

    One row per group and area. Population affects the ranking only as a profile feature.
    """
    return shortlists.rank_by_similarity(
        _fit_model(spark, data_dir, settings, with_cities=True)
    )


def state_level_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score areas against their own state's anchors, for businesses that operate in a single state.

    One row per group and area. Scores are comparable within a state, but not between states.
    """
    model = OpportunityModel.of(
        _load_market(spark, data_dir, settings), settings, within=["state"]
    )
    return model.scores.select(
        *GROUP_AREA_KEYS, "current_supply", "is_anchor", *SCORE_COLUMNS
    )


def city_level_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score cities instead of postal areas, aggregating areas by their consensus city.

    One row per group, state and city. Areas with no city or no population are excluded.
    """
    city_market = _load_market(spark, data_dir, settings, with_cities=True).by_city()
    metric_columns = (
        "area_count",
        "total_individuals",
        "current_supply",
        "current_density",
    )
    return OpportunityModel.of(city_market, settings).scores.select(
        "category_group", "state", "city", *metric_columns, *SCORE_COLUMNS
    )


def unlisted_area_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score areas with no listings, which the marts exclude, on the same scale as the marts.

    One row per group and unlisted area. The model is not refitted, so scores may fall outside 0 to 1.
    """
    model = _fit_model(spark, data_dir, settings)
    unlisted = model.market.unlisted(
        build_area_profiles(Inputs(spark, data_dir).income_brackets())
    )
    return model.score_others(unlisted).select(
        *GROUP_AREA_KEYS, "total_individuals", *SCORE_COLUMNS
    )


def weight_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how much each area's rank changes when each weight is varied by up to 0.10.

    One row per group and area: its baseline, best and worst rank, and how often it is in the top ten.
    """
    model = _fit_model(spark, data_dir, settings)
    return sensitivity.compute_rank_ranges(
        model, sensitivity.build_weight_grid(model.weights)
    )


def anchor_quantile_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Show how the anchors and top areas change with the anchor quantile, to help tune it.

    One row per group and percentile: 80, 90, 95, 99 and the configured one.
    """
    return sensitivity.sweep_quantiles(
        _fit_model(spark, data_dir, settings), (0.80, 0.90, 0.95, 0.99)
    )


def top_opportunities_by_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top ten areas per group and state.

    Scores match the marts. Each row has its rank within the state and across all states.
    """
    return shortlists.top_areas_per_state(
        _fit_model(spark, data_dir, settings, with_cities=True)
    )


def best_group_per_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the category group with the highest opportunity score in each area.

    One row per area, with its best group and the runner-up.
    """
    return shortlists.top_groups_per_area(
        _fit_model(spark, data_dir, settings, with_cities=True)
    )


def comparable_anchors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the three most similar anchors for each of a group's top 100 prospects.

    One row per group, prospect and matched anchor. Anchors are excluded from the prospects.
    """
    return shortlists.find_nearest_anchors(_fit_model(spark, data_dir, settings))


def leading_competitors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the three most successful businesses per group and postal code.

    Businesses with several listings are deduplicated, keeping the most successful listing.
    """
    return shortlists.find_top_competitors(
        _load_group_members(spark, data_dir, settings)
    )


def top_areas_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten areas for every frequent category label, not only for the default groups.

    A label is frequent if at least 5% of areas have a business with that label.
    """
    inputs = Inputs(spark, data_dir)
    return labels.find_top_areas_per_label(
        filter_valid_listings(inputs.listings()),
        build_area_profiles(inputs.income_brackets()),
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often category labels co-occur on listings, to help define groups.

    One row per pair of labels that share a listing, with their Jaccard similarity.
    """
    return labels.count_label_pairs(
        filter_valid_listings(Inputs(spark, data_dir).listings())
    )


def approx_label_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct businesses and postal codes for each category label.

    One row per label. Listing counts are exact; the estimates have a typical error of 1%.
    """
    return labels.estimate_label_reach(
        filter_valid_listings(Inputs(spark, data_dir).listings())
    )


def approx_anchor_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each group's anchor threshold with a bounded rank error.

    One row per group, with the exact number of anchors at the estimated threshold.
    """
    return summaries.estimate_thresholds(
        _load_market(spark, data_dir, settings), settings.anchor_quantile
    )


def approx_success_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate business success percentiles per group and state.

    One row per group, state and percentile: 25, 50, 75, 95 and 99.
    """
    return summaries.estimate_success_percentiles(
        _load_group_members(spark, data_dir, settings)
    )


def _load_market(
    spark: SparkSession, data_dir: str, settings: Settings, with_cities: bool = False
) -> Market:
    return load_market(Inputs(spark, data_dir), settings.groups, with_cities)


def _fit_model(
    spark: SparkSession, data_dir: str, settings: Settings, with_cities: bool = False
) -> OpportunityModel:
    return OpportunityModel.of(
        _load_market(spark, data_dir, settings, with_cities), settings
    )


def _load_group_members(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    profiles = build_area_profiles(inputs.income_brackets())
    return get_group_members(
        filter_valid_listings(inputs.listings()), profiles, settings.groups
    )
