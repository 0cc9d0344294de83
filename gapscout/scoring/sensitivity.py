"""Sensitivity of the rankings to the score weights and the anchor quantile."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.measures import desc_rounded
from gapscout.operators.ranking import rank_within_groups
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.model import OpportunityModel, weighted_score
from gapscout.settings import Weights

SHORTLIST_SIZE = 10


def build_weight_grid(
    weights: Weights, step_size: float = 0.05, max_steps: int = 2
) -> list[Weights]:
    """Return all weight combinations that keep the same sum and shift each weight by at most ``max_steps`` steps."""
    offset_grid = (
        offsets
        for offsets in itertools.product(range(-max_steps, max_steps + 1), repeat=3)
        if sum(offsets) == 0
    )
    return [
        Weights(
            *(
                round(weight + step_size * offset, 12) if offset else weight
                for weight, offset in zip(weights, offsets)
            )
        )
        for offsets in offset_grid
    ]


def compute_rank_ranges(
    model: OpportunityModel, weight_grid: Sequence[Weights]
) -> DataFrame:
    """Return each area's best and worst rank over ``weight_grid``, which must include the model's weights.

    All rankings are computed in a single distributed sort.
    """
    scores = F.array(*(weighted_score(weights) for weights in weight_grid))
    grid_scores = model.scores.select(
        "category_group", *AREA_KEYS, F.posexplode(scores).alias("weighting", "score")
    )
    with_sort_key = grid_scores.withColumn("score", desc_rounded("score"))
    ranked = rank_within_groups(
        with_sort_key, ["weighting", "category_group"], ["score", *AREA_KEYS], "place"
    )
    return ranked.groupBy("category_group", *AREA_KEYS).agg(
        F.expr(
            f"max(place) FILTER (WHERE weighting = {weight_grid.index(model.weights)}) AS score_rank"
        ),
        F.expr("min(place) AS best_rank"),
        F.expr("max(place) AS worst_rank"),
        F.expr(f"count_if(place <= {SHORTLIST_SIZE}) AS top_ten_count"),
    )


def sweep_quantiles(model: OpportunityModel, quantiles: Sequence[float]) -> DataFrame:
    """Return the anchor count, mean score and overlap with the baseline top ten per group and quantile.

    The model's own quantile is always included as the baseline. All quantiles are fitted in the same passes.
    """
    [baseline_quantile] = model.quantiles
    model = replace(model, quantiles=sorted({baseline_quantile, *quantiles}))
    group_keys = ["category_group", "quantile"]
    mean_scores = model.scores.groupBy(*group_keys).agg(
        F.avg("opportunity_score").alias("mean_score")
    )
    overlaps = (
        model.best(SHORTLIST_SIZE)
        .selectExpr(
            *group_keys,
            f"any(quantile = {baseline_quantile}D) OVER (PARTITION BY category_group, postal_code, state) AS kept",
        )
        .groupBy(*group_keys)
        .agg(F.expr("count_if(kept) AS top_ten_kept"))
    )
    results = mean_scores.join(overlaps, group_keys).join(model.ideals, group_keys)
    return results.selectExpr(
        "category_group",
        "int(rint(100 * quantile)) AS anchor_percentile",
        "success_threshold",
        "anchor_count",
        "mean_score",
        "top_ten_kept",
    )
