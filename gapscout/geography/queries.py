"""Geospatial jobs that read a data directory and measure supply by distance from area centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscout.cleaning.profiles import build_area_profiles
from gapscout.geography import catchments
from gapscout.geography.sites import plan_sites
from gapscout.runtime import materialize
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.market import load_market
from gapscout.scoring.model import OpportunityModel
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources.inputs import Inputs


def nearby_supply(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    km: float = 5.0,
) -> DataFrame:
    """Count each group's competitors and the population within ``km`` (default 5) of each area's centre.

    Returns one row per group and area with a centre, including areas with no listings or profile.
    """
    return catchments.sum_supply_within_radius(
        *_load_geography_inputs(spark, data_dir, settings), settings.groups, km
    )


def nearest_competitor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find service deserts by computing each area's distance to the nearest business in each group.

    Returns one row per group with a competitor and area with a centre. Ties are broken by source order.
    """
    return catchments.find_nearest_competitors(
        *_load_geography_inputs(spark, data_dir, settings), settings.groups
    )


def expansion_site_plan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    km: float = 10.0,
) -> DataFrame:
    """Select expansion sites from each mart in rank order, with no two within ``km`` (default 10) of each other.

    Returns one row per group and scored area with a centre, including the site that serves the area.
    """
    inputs = Inputs(spark, data_dir)
    ranked = OpportunityModel.of(
        load_market(inputs, settings.groups), settings
    ).ranked()
    return plan_sites(ranked, catchments.get_latest_centres(inputs.area_centres()), km)


def _load_geography_inputs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load area centres, competitors and area populations from a data directory."""
    inputs = Inputs(spark, data_dir)
    profiles = materialize(
        build_area_profiles(inputs.income_brackets()).select(
            *AREA_KEYS, "total_individuals"
        )
    )
    competitors = catchments.get_geolocated_competitors(
        inputs.located_listings(), profiles, settings.groups
    )
    return (
        materialize(catchments.get_latest_centres(inputs.area_centres())),
        competitors,
        profiles,
    )
