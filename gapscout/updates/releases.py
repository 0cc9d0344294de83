"""Ingest a newer income release and measure its impact on profiles and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gapscout.runtime import materialize
from gapscout.schemas import AREA_KEYS, FEATURE_COLUMNS, SHARE_COLUMNS
from gapscout.sources.tables import SnapshotTable


def upsert_profiles(table: SnapshotTable, new_profiles: DataFrame) -> DataFrame:
    """Upsert ``new_profiles`` into the table and return every area with its merge status.

    A new profile replaces the stored one entirely. ``share_shift`` is the share of tax returns that
    would have to change bracket to turn the old distribution into the new one.
    """
    old_profiles = table.read().selectExpr(
        *AREA_KEYS, "true AS was_stored", *(f"{f} AS old_{f}" for f in FEATURE_COLUMNS)
    )
    merged = materialize(
        old_profiles.join(
            new_profiles.selectExpr("*", "true AS is_newer"), list(AREA_KEYS), "full"
        ).selectExpr(
            *AREA_KEYS,
            *(f"IF(is_newer, {f}, old_{f}) AS {f}" for f in FEATURE_COLUMNS),
            "CASE WHEN is_newer IS NULL THEN 'carried' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS status",
            "old_total_individuals AS previous_individuals",
            f"({' + '.join(f'abs({share} - old_{share})' for share in SHARE_COLUMNS)}) / 2 AS share_shift",
        )
    )
    table.replace(merged.select(*AREA_KEYS, *FEATURE_COLUMNS))
    return merged


def compare_rankings(old_ranking: DataFrame, new_ranking: DataFrame) -> DataFrame:
    """Return each area's score and rank in both rankings; ``rank_gain`` is positive if its rank improved."""
    join_keys = ["category_group", *AREA_KEYS]
    before = old_ranking.selectExpr(
        *join_keys, "opportunity_score AS old_score", "score_rank AS old_rank"
    )
    after = new_ranking.selectExpr(
        *join_keys, "opportunity_score AS new_score", "score_rank AS new_rank"
    )
    return before.join(after, join_keys, "full").selectExpr(
        "*", "old_rank - new_rank AS rank_gain"
    )
