"""Build the market table used for scoring: candidate areas with their profile and supply."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.cleaning.cities import city_map
from gapscout.cleaning.listings import filter_valid_listings
from gapscout.cleaning.profiles import HAS_SHARES, build_area_profiles
from gapscout.functions.measures import per_capita
from gapscout.runtime import materialize
from gapscout.schemas import AREA_KEYS, RATIO_COLUMNS
from gapscout.scoring.tallies import (
    MEAN_SUCCESS_SQL,
    SUPPLY_MAP_TYPE,
    SUPPLY_AGG_COLUMNS,
    sum_supply_aggregates,
    collect_supply_map,
    pool_by_postal_code,
    supply_by_area,
)
from gapscout.settings import Groups
from gapscout.sources.inputs import Inputs


@dataclass(frozen=True)
class Market:
    """A materialized table with one row per area, plus the slugs of the aggregated groups.

    Besides its keys and features, each row has two maps from group to supply aggregates:
    ``supply``, pooled across states that share the postal code, and ``own_supply``, for the
    area alone. Nesting the groups in the row lets downstream steps avoid a shuffle.
    """

    areas: DataFrame
    groups: Collection[str]

    def supply(self) -> DataFrame:
        """Return one row per area and group, zero-filled where the group has no businesses in the area."""
        slugs = F.lit(list(self.groups)).cast("array<string>")
        exploded = self.areas.withColumn("category_group", F.explode(slugs))
        return _with_metrics(
            exploded.selectExpr("*", "supply[category_group] AS tally")
        )

    def supplied(self) -> DataFrame:
        """Return the ``supply`` rows that have at least one business."""
        exploded = self.areas.selectExpr(
            "*", "explode(supply) AS (category_group, tally)"
        )
        return _with_metrics(exploded.filter("tally.businesses > 0"))

    def unlisted(self, profiles: DataFrame) -> Market:
        """Return the areas in ``profiles`` that are missing from this market because they have no listings."""
        areas = profiles.filter(HAS_SHARES).join(
            self.areas, list(AREA_KEYS), "left_anti"
        )
        return Market(
            areas.selectExpr("*", f"CAST(map() AS {SUPPLY_MAP_TYPE}) AS supply"),
            self.groups,
        )

    def by_city(self) -> Market:
        """Aggregate populated areas by city, weighting their ratios by population."""
        city_keys = ("state", "city")
        areas = self.areas.filter("city IS NOT NULL AND total_individuals > 0")
        profiles = areas.groupBy(*city_keys).agg(
            F.expr("count(*) AS area_count"),
            *(
                F.expr(f"sum({r} * total_individuals) / sum(total_individuals) AS {r}")
                for r in RATIO_COLUMNS
            ),
            F.expr("sum(total_individuals) AS total_individuals"),
        )
        own_supply = areas.selectExpr(
            *city_keys, "explode_outer(own_supply) AS (category_group, tally)"
        )
        city_totals = sum_supply_aggregates(
            own_supply.select(*city_keys, "category_group", "tally.*"), city_keys
        )
        supply = collect_supply_map(city_totals, city_keys).withColumnRenamed(
            "own_supply", "supply"
        )
        return Market(materialize(profiles.join(supply, list(city_keys))), self.groups)


def build_market(
    supply: DataFrame,
    profiles: DataFrame,
    groups: Collection[str],
    cities: DataFrame | None = None,
) -> Market:
    """Build a market from the areas that have both an ``own_supply`` and a profile with shares.

    If a ``cities`` lookup table is given, each area also gets a ``city`` column.
    """
    areas = pool_by_postal_code(supply.join(profiles, list(AREA_KEYS))).filter(
        HAS_SHARES
    )
    return Market(
        materialize(areas if cities is None else with_city(areas, cities)), groups
    )


def build_market_from_joined(
    joined: DataFrame, areas: DataFrame, groups: Groups
) -> Market:
    """Build a market for the candidate ``areas`` from listings already joined to profiles."""
    supply = pool_by_postal_code(supply_by_area(joined, groups))
    return Market(materialize(areas.join(supply, list(AREA_KEYS))), groups)


def build_market_from_raw(
    raw_listings: DataFrame,
    profiles: DataFrame,
    groups: Groups,
    cities: DataFrame | None = None,
) -> Market:
    """Build a market directly from raw listings, without materializing a listings table."""
    return build_market(
        supply_by_area(filter_valid_listings(raw_listings), groups),
        profiles,
        groups,
        cities,
    )


def load_market(inputs: Inputs, groups: Groups, with_cities: bool = False) -> Market:
    """Load the market for a data directory. Consensus cities are computed only if ``with_cities`` is set."""
    listings = inputs.listings()
    cities = city_map(listings) if with_cities else None
    return build_market_from_raw(
        listings, build_area_profiles(inputs.income_brackets()), groups, cities
    )


def get_candidate_areas(raw_listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the profiles of a market's areas, for jobs that do not need supply."""
    listed_areas = filter_valid_listings(raw_listings).select(*AREA_KEYS).distinct()
    return profiles.filter(HAS_SHARES).join(listed_areas, list(AREA_KEYS))


def with_city(areas: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each area's ``city`` from the city lookup table, or null if there is no match."""
    return areas.join(
        cities.selectExpr("postal_code", "city_consensus AS city"),
        "postal_code",
        "left",
    )


def _with_metrics(df: DataFrame) -> DataFrame:
    metrics = df.select("*", "tally.*").selectExpr(
        "*",
        "nvl(businesses, 0) AS current_supply",
        f"{MEAN_SUCCESS_SQL} AS avg_success",
    )
    return metrics.withColumn("current_density", per_capita("current_supply")).drop(
        "supply", "tally", *SUPPLY_AGG_COLUMNS
    )
