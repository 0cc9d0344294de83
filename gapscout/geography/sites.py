"""Greedy site selection from ranked areas, with a minimum spacing so that sites do not share customers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gapscout.operators.ranking import first_per_group, rank_within_groups
from gapscout.operators.spatial import find_pairs_within_radius, with_patch
from gapscout.runtime import store
from gapscout.schemas import AREA_KEYS

RANK_COLUMNS = ["layer", "score_rank"]


def plan_sites(ranked: DataFrame, centres: DataFrame, radius_km: float) -> DataFrame:
    """Select sites and assign each ranked area with a centre to the best-ranked site within ``radius_km``.

    An area is flagged ``is_site`` unless a better-ranked site in the same group is within that radius.
    """
    ranked = ranked.selectExpr(
        "category_group AS layer", *AREA_KEYS, "score_rank", "opportunity_score"
    )
    areas = store(ranked.join(centres, list(AREA_KEYS)), "ranked-areas")
    sites = rank_within_groups(
        _choose_sites(areas, radius_km), ["layer"], ["score_rank"], "site_number"
    )
    return first_per_group(
        find_pairs_within_radius(areas, sites, radius_km),
        RANK_COLUMNS,
        ["other.score_rank"],
    ).selectExpr(
        "layer AS category_group",
        *AREA_KEYS,
        "score_rank",
        "opportunity_score",
        "score_rank = other.score_rank AS is_site",
        "other.site_number",
        *(f"other.{key} AS site_{key}" for key in AREA_KEYS),
        "distance_km",
    )


def _choose_sites(remaining: DataFrame, radius_km: float) -> DataFrame:
    """Select sites as a greedy maximal independent set, in a few parallel rounds (Blelloch et al., 2012).

    The result matches a sequential pass in rank order. Each round selects the remaining areas with no
    better-ranked neighbour, then removes them and their neighbours. Only the top-ranked area in a grid
    cell (``patch``) can qualify, which avoids comparing all pairs of areas in dense regions.
    """
    sites = remaining.limit(0)
    while not remaining.isEmpty():
        candidates = first_per_group(
            with_patch(remaining, radius_km), ["layer", "patch"], ["score_rank"]
        )
        candidates = store(candidates.drop("patch"), "contenders")
        outranked = find_pairs_within_radius(remaining, candidates, radius_km).filter(
            "score_rank < other.score_rank"
        )
        outranked = outranked.select("layer", "other.score_rank").distinct()
        selected = store(candidates.join(outranked, RANK_COLUMNS, "left_anti"), "sites")
        covered = find_pairs_within_radius(remaining, selected, radius_km).select(
            *RANK_COLUMNS
        )
        remaining = store(
            remaining.join(covered, RANK_COLUMNS, "left_anti"), "undecided"
        )
        sites = sites.unionByName(selected)
    return sites
