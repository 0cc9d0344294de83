"""Refresh the stored city map and the published marts from the current records."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.cleaning.cities import city_map
from gapscout.schemas import AREA_KEYS
from gapscout.sources.marts import MartStore
from gapscout.sources.tables import SnapshotTable


def current_city_map(records: DataFrame) -> DataFrame:
    """Build the city map with one vote per business. Ties favor initial records over updated ones."""
    update_order_offset = 2**64
    return city_map(
        records, F.expr(f"coalesce(src_order, update_id + {update_order_offset}BD)")
    )


def replace_city_map(table: SnapshotTable, cities: DataFrame) -> DataFrame:
    """Overwrite the stored city map and return the change status of each postal code."""
    old_map = table.read().selectExpr("postal_code", "city_consensus AS old_city")
    table.replace(cities)
    new_map = table.read().selectExpr("postal_code", "city_consensus AS new_city")
    return old_map.join(new_map, "postal_code", "full").selectExpr(
        "*",
        """CASE WHEN old_city IS NULL THEN 'added'
                WHEN new_city IS NULL THEN 'removed'
                WHEN old_city = new_city THEN 'same'
                ELSE 'changed' END AS status""",
    )


def replace_marts(
    marts: MartStore, new_mart: DataFrame, slugs: Collection[str]
) -> None:
    """Publish ``new_mart``, adding the previously published score and supply to each row."""
    join_keys = ["category_group", *AREA_KEYS]
    previous_mart = marts.read().selectExpr(
        *join_keys,
        "opportunity_score AS previous_score",
        "current_supply AS previous_supply",
    )
    enriched_mart = new_mart.join(previous_mart, join_keys, "left").select(
        *new_mart.columns, "previous_score", "previous_supply"
    )
    marts.publish(enriched_mart, slugs)
