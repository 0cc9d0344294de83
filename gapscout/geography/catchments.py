"""Catchment metrics: competitors and population around each area's centre."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.cleaning.listings import filter_valid_listings
from gapscout.functions.measures import per_capita
from gapscout.operators.ranking import first_per_group
from gapscout.operators.spatial import (
    HAS_VALID_POSITION,
    find_nearest_points,
    sum_within_radius,
)
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.groups import get_group_members
from gapscout.settings import Groups

POSITION_COLUMNS = ("latitude", "longitude")


def get_latest_centres(gazetteer: DataFrame) -> DataFrame:
    """Return the latest valid coordinates for each area."""
    valid_centres = gazetteer.dropna(subset=list(AREA_KEYS)).filter(HAS_VALID_POSITION)
    return first_per_group(valid_centres, AREA_KEYS, [F.desc("centre_id")]).select(
        *AREA_KEYS, *POSITION_COLUMNS
    )


def get_geolocated_competitors(
    raw_listings: DataFrame, profiles: DataFrame, groups: Groups
) -> DataFrame:
    """Return listings with valid coordinates, one row for each group whose supply they count towards."""
    listings = filter_valid_listings(
        raw_listings.filter(f"business_id IS NOT NULL AND {HAS_VALID_POSITION}")
    )
    members = get_group_members(listings, profiles, groups)
    return members.select(
        "category_group", "src_order", "business_id", *AREA_KEYS, *POSITION_COLUMNS
    )


def sum_supply_within_radius(
    centres: DataFrame,
    competitors: DataFrame,
    profiles: DataFrame,
    groups: Collection[str],
    radius_km: float,
) -> DataFrame:
    """Aggregate competitors and population within ``radius_km`` for each group and area.

    Also counts how many of those competitors are in other postal codes. A single spatial search computes
    all metrics: every point is in the ``all`` layer, and competitors are also in their postal code's layer.
    """
    layer_expr = "explode(array('all', concat('code ', postal_code))) AS layer"
    supply_columns = {
        f"supply_{n}": (F.col("category_group") == slug).cast("bigint")
        for n, slug in enumerate(groups)
    }
    businesses = competitors.withColumns(supply_columns).selectExpr(
        layer_expr, *POSITION_COLUMNS, *supply_columns
    )
    population = profiles.join(centres, list(AREA_KEYS)).selectExpr(
        "'all' AS layer", *POSITION_COLUMNS, "total_individuals"
    )
    points = businesses.unionByName(population, allowMissingColumns=True)
    sums = sum_within_radius(
        centres.selectExpr("*", layer_expr),
        points,
        [*supply_columns, "total_individuals"],
        radius_km,
    )

    def aggregate_supply(slug: str, supply_column: str) -> Column:
        return F.struct(
            F.lit(slug).alias("category_group"),
            F.expr(
                f"nvl(sum({supply_column}) FILTER (WHERE layer = 'all'), 0) AS nearby_supply"
            ),
            F.expr(
                f"nvl(sum(IF(layer = 'all', {supply_column}, -{supply_column})), 0) AS outside_supply"
            ),
        )

    by_area = (
        centres.select(*AREA_KEYS)
        .join(sums, list(AREA_KEYS), "left")
        .groupBy(*AREA_KEYS)
    )
    totals = by_area.agg(
        F.array(*map(aggregate_supply, groups, supply_columns)).alias("supplies"),
        F.expr("nvl(sum(total_individuals), 0D) AS nearby_individuals"),
    )
    return (
        totals.select("*", F.inline("supplies"))
        .select(
            "category_group",
            *AREA_KEYS,
            "nearby_supply",
            "outside_supply",
            "nearby_individuals",
        )
        .withColumn("nearby_density", per_capita("nearby_supply", "nearby_individuals"))
    )


def find_nearest_competitors(
    centres: DataFrame,
    competitors: DataFrame,
    profiles: DataFrame,
    groups: Collection[str],
) -> DataFrame:
    """Return the nearest competitor for each area and group, along with the area's population.

    There is no distance limit. Groups with no competitors are omitted.
    """
    query_points = centres.withColumn("layer", F.explode(F.lit(list(groups))))
    nearest = find_nearest_points(
        query_points,
        competitors.withColumnRenamed("category_group", "layer"),
        "src_order",
    )
    return nearest.join(profiles, list(AREA_KEYS), "left").selectExpr(
        "layer AS category_group",
        *AREA_KEYS,
        "total_individuals",
        "distance_km",
        "other.src_order",
        "other.business_id",
        *(f"other.{key} AS competitor_{key}" for key in AREA_KEYS),
    )
