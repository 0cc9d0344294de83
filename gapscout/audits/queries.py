"""Data quality reports on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscout.audits import income, listings, near_misses
from gapscout.cleaning.cities import city_map
from gapscout.cleaning.listings import filter_valid_listings
from gapscout.cleaning.profiles import build_area_profiles
from gapscout.runtime import materialize
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources.inputs import Inputs


def listing_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count raw listings by outcome: the reason they are dropped before the marts, or supply.

    Returns one row per outcome (``fate``), with its count and share of all listings.
    """
    inputs = Inputs(spark, data_dir)
    return listings.count_listing_outcomes(
        inputs.listings(),
        build_area_profiles(inputs.income_brackets()),
        settings.groups,
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matched and unmatched areas on both sides of the listing-to-profile join.

    Returns one row per area, with status ``matched``, ``no_listings``, ``other_state`` (the postal
    code has a profile only in another state) or ``no_profile``.
    """
    inputs = Inputs(spark, data_dir)
    return listings.compare_join_coverage(
        filter_valid_listings(inputs.listings()),
        build_area_profiles(inputs.income_brackets()),
    )


def repeated_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate business ids, which inflate supply because the marts count every listing.

    Returns one row per duplicate id. A ``version_count`` of 1 means its listings are exact duplicates.
    """
    return listings.find_duplicate_businesses(
        filter_valid_listings(Inputs(spark, data_dir).listings())
    )


def city_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the city names that cleaning overwrites, with the edit distance to each replacement.

    Returns one row per postal code and entered name. A large distance suggests a different city, not a typo.
    """
    raw_listings = Inputs(spark, data_dir).listings()
    return listings.find_city_corrections(
        filter_valid_listings(raw_listings), materialize(city_map(raw_listings))
    )


def recoverable_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count competitors missing from each area's mart row due to a mistyped postal code or state.

    Returns one row per group and area with recoverable listings, along with its current supply in the mart.
    """
    inputs = Inputs(spark, data_dir)
    return near_misses.count_recoverable(
        inputs.listings(),
        build_area_profiles(inputs.income_brackets()),
        settings.groups,
    )


def near_miss_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find category label variants that prevent listings from matching their intended group.

    Returns one row per group and variant, with the number of listings excluded from the group.
    """
    return near_misses.find_near_miss_labels(
        filter_valid_listings(Inputs(spark, data_dir).listings()), settings.groups
    )


def income_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas whose income rows are incomplete, duplicated or implausible.

    Returns one row per affected area, with a count for each issue type and whether it still has a profile.
    """
    return income.find_invalid_areas(Inputs(spark, data_dir).income_brackets())


def state_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that an income release is complete by reconciling its rows against its state totals.

    Returns one row per state and bracket. A ``coverage`` well below 1 means that areas are missing.
    """
    return income.reconcile_state_totals(Inputs(spark, data_dir).income_brackets())
