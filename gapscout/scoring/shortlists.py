"""Rankings and top-N reports for areas, groups, anchors and competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.measures import cosine_similarity, desc_rounded
from gapscout.operators.joins import materialize_group_stats
from gapscout.operators.ranking import (
    compute_group_cutoffs,
    first_per_group,
    rank_within_groups,
    top_n_per_group,
    filter_by_cutoff,
)
from gapscout.operators.scaling import prefixed_names
from gapscout.runtime import materialize
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.model import ZSCORE_COLUMNS, OpportunityModel


def rank_by_similarity(model: OpportunityModel) -> DataFrame:
    """Rank each group's areas without weights, by highest similarity and then lowest supply."""
    similarities = model.similarities.select(
        "category_group", *AREA_KEYS, "city", "similarity_score", "current_supply"
    )
    return rank_within_groups(
        similarities,
        ["category_group"],
        [desc_rounded("similarity_score"), "current_supply", *AREA_KEYS],
        "gap_rank",
    )


def top_areas_per_state(model: OpportunityModel, count: int = 10) -> DataFrame:
    """Return the top ``count`` areas per group and state, with their rank across all states."""
    group_keys = ["category_group", "state"]
    top_areas = top_n_per_group(
        model.ranked("city", "current_supply"),
        group_keys,
        ["score_rank"],
        count,
        "state_rank",
    )
    return top_areas.select(
        *group_keys,
        "state_rank",
        "postal_code",
        "city",
        "opportunity_score",
        "current_supply",
        "score_rank",
    )


def top_groups_per_area(model: OpportunityModel) -> DataFrame:
    """Return the two highest-scoring groups per area. Each area has only one input row per group."""
    group_score = F.struct(
        desc_rounded("opportunity_score"),
        "category_group",
        "opportunity_score",
        "current_supply",
    )
    scores_by_area = model.scores.groupBy(*AREA_KEYS, "city").agg(
        F.sort_array(F.collect_list(group_score)).alias("choices")
    )
    return scores_by_area.selectExpr(
        *AREA_KEYS,
        "city",
        "choices[0].category_group AS best_group",
        "choices[0].opportunity_score AS best_score",
        "choices[0].current_supply AS best_supply",
        "get(choices, 1).category_group AS second_group",
        "get(choices, 1).opportunity_score AS second_score",
    )


def find_nearest_anchors(
    model: OpportunityModel, num_prospects: int = 100, num_matches: int = 3
) -> DataFrame:
    """Find the most similar anchors for each group's top non-anchor areas (prospects).

    A fixed number of prospects is broadcast, so the cost is linear in the number of anchors.
    Areas and pairs are pruned by a cutoff before sorting.
    """
    keys = ["category_group", *AREA_KEYS]
    anchor_keys = prefixed_names("anchor", AREA_KEYS)
    # Pack the z-scores into one struct, because the optimizer's work doubles with each renamed z-score column.
    profile = F.struct(*ZSCORE_COLUMNS, "z_length")
    top_areas = model.ranked(
        "is_anchor",
        *ZSCORE_COLUMNS,
        "z_length",
        top=num_prospects,
        among="NOT is_anchor",
    )
    non_anchors = top_areas.filter("NOT is_anchor").select(
        *keys, "score_rank", profile.alias("prospect")
    )
    prospects = materialize_group_stats(
        top_n_per_group(
            non_anchors, ["category_group"], ["score_rank"], num_prospects, "place"
        )
    )
    anchors = model.similarities.filter("is_anchor").select(
        *keys, "avg_success", profile
    )
    vectors = (
        [f"{side}.{z}" for z in ZSCORE_COLUMNS] for side in ("prospect", "anchor")
    )
    similarity = cosine_similarity(*vectors, ("prospect.z_length", "anchor.z_length"))
    sort_key = desc_rounded("similarity")

    def join_anchors(areas: DataFrame) -> DataFrame:
        renamed_anchors = anchors.toDF(
            "category_group", *anchor_keys, "anchor_success", "anchor"
        )
        return renamed_anchors.join(areas, "category_group").withColumn(
            "similarity", similarity
        )

    prospect_keys = ["category_group", "score_rank"]
    cutoffs = compute_group_cutoffs(
        join_anchors(prospects), prospect_keys, sort_key, anchor_keys, num_matches
    )
    pairs = filter_by_cutoff(
        join_anchors(materialize_group_stats(cutoffs.join(prospects, prospect_keys))),
        sort_key,
    )
    nearest = top_n_per_group(
        pairs,
        [*AREA_KEYS, "category_group"],
        [sort_key, *anchor_keys],
        num_matches,
        "match_rank",
    )
    return nearest.select(
        *keys, "match_rank", "score_rank", *anchor_keys, "similarity", "anchor_success"
    )


def find_top_competitors(members: DataFrame, count: int = 3) -> DataFrame:
    """Return the most successful distinct businesses per group and postal code, with the total competitor count."""
    group_keys = ["postal_code", "category_group"]
    sort_order = [desc_rounded("business_success"), "src_order"]
    detail_columns = [
        "business_id",
        "name",
        "stars",
        "review_count",
        "business_success",
    ]
    rated = members.filter("business_id IS NOT NULL AND business_success IS NOT NULL")
    businesses = materialize(
        first_per_group(
            rated.select(*group_keys, *detail_columns, "src_order"),
            ["business_id", *group_keys],
            sort_order,
        )
    )
    competitor_counts = businesses.groupBy(*group_keys).agg(
        F.count("*").alias("competitor_count")
    )
    top_competitors = top_n_per_group(
        businesses, group_keys, sort_order, count, "competitor_rank"
    ).join(competitor_counts, group_keys)
    return top_competitors.select(
        "category_group",
        "postal_code",
        "competitor_rank",
        "competitor_count",
        *detail_columns,
    )
