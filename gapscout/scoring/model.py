"""The opportunity scoring model.

For each category group, the *anchors* are the supplied areas with the highest average business
success, and the *ideal* is the centroid of their z-scores. An area scores high if it has high
cosine similarity to the ideal, few of the group's businesses per capita, and a large population.
Each component is min-max scaled to 0..1 over the group's areas before weighting.

All groups are fitted together. Every step aggregates the market and joins the small result
back, so a group's areas never have to be shuffled into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.measures import (
    cosine_similarity,
    desc_rounded,
    length,
    min_max_scale,
)
from gapscout.operators.joins import materialize_group_stats
from gapscout.operators.quantiles import exact_quantiles
from gapscout.operators.ranking import (
    compute_group_cutoffs,
    rank_within_groups,
    top_n_per_group,
    filter_by_cutoff,
)
from gapscout.operators.scaling import FeatureScaler, prefixed_names, standardize
from gapscout.runtime import run_concurrently, materialize
from gapscout.schemas import AREA_KEYS, FEATURE_COLUMNS, RATIO_COLUMNS
from gapscout.scoring.market import Market
from gapscout.settings import ANCHOR_QUANTILE, Settings, Weights

IS_ANCHOR = "current_supply > 0 AND avg_success >= success_threshold - 1e-9"
"""The tolerance keeps areas tied with the threshold, regardless of floating-point summation order."""

ZSCORE_COLUMNS = prefixed_names("z", FEATURE_COLUMNS)
IDEAL_COLUMNS = prefixed_names("ideal", FEATURE_COLUMNS)

# SQL expression for each score component before min-max scaling.
SCORE_COMPONENTS = {
    "similarity": "similarity_score",
    "density": "log1p(current_density)",
    "population": "log1p(greatest(total_individuals, 0))",
}

# Output columns of a mart. `cluster_id` is present only if the areas were clustered.
MART_COLUMNS = (
    "category_group",
    "postal_code",
    "city",
    "state",
    "cluster_id",
    "total_individuals",
    "similarity_score",
    "opportunity_score",
    "current_supply",
    "current_density",
)


@dataclass(frozen=True)
class OpportunityModel:
    """The opportunity score fitted to a market. Intermediate results are computed lazily and cached.

    Each of the ``quantiles`` produces its own set of rows, identified by the ``quantile`` column.
    ``within`` lists extra grouping columns, such as the state; each value is fitted separately.
    Passing a ``scaling`` already fitted to all of the market's areas saves one scan of them.
    """

    market: Market
    quantiles: Sequence[float] = (ANCHOR_QUANTILE,)
    weights: Weights = Weights()
    within: Sequence[str] = ()
    scaling: FeatureScaler | None = None

    @classmethod
    def of(
        cls,
        market: Market,
        settings: Settings,
        within: Sequence[str] = (),
        scaling: FeatureScaler | None = None,
    ) -> OpportunityModel:
        """Create a model with the anchor quantile and weights from ``settings``."""
        return cls(
            market, [settings.anchor_quantile], settings.weights, within, scaling
        )

    @cached_property
    def thresholds(self) -> DataFrame:
        """The ``success_threshold`` of each group that has any supply."""
        success_quantiles = exact_quantiles(
            self.market.supplied(), self._scope, "avg_success", self.quantiles
        )
        return materialize_group_stats(
            success_quantiles.withColumnRenamed("avg_success", "success_threshold")
        )

    @cached_property
    def standardized(self) -> Market:
        """The market with each area's z-scores and their L2 norm."""
        areas = self.market.areas
        areas = (
            standardize(areas, FEATURE_COLUMNS, self.within)
            if self.within
            else self._scaling.with_zscores(areas)
        )
        return Market(
            areas.withColumn("z_length", length(ZSCORE_COLUMNS)), self.market.groups
        )

    def anchors(self) -> DataFrame:
        """Return the supplied areas that meet their group's threshold, with their z-scores."""
        spark = self.market.areas.sparkSession
        thresholds, supplied = run_concurrently(
            spark, lambda: self.thresholds, lambda: self.standardized.supplied()
        )
        return supplied.join(thresholds, self._scope).filter(IS_ANCHOR)

    @cached_property
    def ideals(self) -> DataFrame:
        """Each group's threshold, ``anchor_count`` and ``ideal_<feature>``."""
        means = (
            F.expr(f"avg({z}) AS {ideal}")
            for z, ideal in zip(ZSCORE_COLUMNS, IDEAL_COLUMNS)
        )
        grouped = self.anchors().groupBy(*self._scope, "quantile", "success_threshold")
        return materialize_group_stats(
            grouped.agg(F.expr("count(*) AS anchor_count"), *means).withColumn(
                "ideal_length", length(IDEAL_COLUMNS)
            )
        )

    @cached_property
    def similarities(self) -> DataFrame:
        """The supply rows of groups that have anchors, with ``is_anchor`` and ``similarity_score``."""
        return self._compare(self.standardized)

    @cached_property
    def scores(self) -> DataFrame:
        """``similarities`` with the three ``<component>_norm`` columns and ``opportunity_score``."""
        return self._weigh(self.similarities)

    def score_others(self, new_market: Market) -> DataFrame:
        """Score additional areas with the model fitted to the whole market, without refitting it."""
        if self.within:
            raise ValueError("only a model of the whole market can score further areas")
        areas = self._scaling.with_zscores(new_market.areas)
        return self._weigh(
            self._compare(
                Market(
                    areas.withColumn("z_length", length(ZSCORE_COLUMNS)),
                    new_market.groups,
                )
            )
        )

    def mart(self) -> DataFrame:
        """Select the published mart columns from the scores."""
        available_columns = set(self.scores.columns)
        return self.scores.select(
            *(name for name in MART_COLUMNS if name in available_columns)
        )

    def ranked(
        self, *columns: str, top: int | None = None, among: str = "true"
    ) -> DataFrame:
        """Rank each group's areas, returning their score, ``score_rank``, ``area_total`` and ``columns``.

        If ``top`` is set, ``area_total`` is omitted and each ranking is truncated shortly after the best
        ``top`` areas that match the SQL predicate ``among``. Ranks are still relative to all areas.
        """
        output_columns = ["category_group", *AREA_KEYS, *columns, "opportunity_score"]
        if top is None:
            return rank_within_groups(
                self.scores.select(*output_columns),
                self._scope,
                ranking_order(),
                "score_rank",
                "area_total",
            )
        candidates = materialize(self._contenders(top, among).select(*output_columns))
        return rank_within_groups(
            candidates, self._scope, ranking_order(), "score_rank"
        )

    def best(self, count: int, many_groups: bool = False) -> DataFrame:
        """Return the top ``count`` areas per group with their ``score_rank``, without a global sort.

        Each task sorts one row per area and group in its partition. With ``many_groups``, an extra
        pass over the scores first prunes rows that cannot reach the top ``count``.
        """
        scores = self._contenders(count) if many_groups else self.scores
        return top_n_per_group(
            scores, [*self._scope, "quantile"], ranking_order(), count, "score_rank"
        )

    @property
    def _scope(self) -> list[str]:
        return ["category_group", *self.within]

    @cached_property
    def _scaling(self) -> FeatureScaler:
        return self.scaling or FeatureScaler.fit(self.market.areas, FEATURE_COLUMNS)

    def _compare(self, standardized: Market) -> DataFrame:
        areas = standardized.areas.drop(
            *RATIO_COLUMNS,
            *prefixed_names("mean", FEATURE_COLUMNS),
            *prefixed_names("deviation", FEATURE_COLUMNS),
        )
        joined = (
            Market(areas, standardized.groups).supply().join(self.ideals, self._scope)
        )
        similarity = cosine_similarity(
            ZSCORE_COLUMNS, IDEAL_COLUMNS, ("z_length", "ideal_length")
        )
        return joined.withColumns(
            {"is_anchor": F.expr(IS_ANCHOR), "similarity_score": similarity}
        )

    def _contenders(self, count: int, among: str = "true") -> DataFrame:
        """Prune ``scores`` to each group's highest rows, covering at least the top ``count`` that match ``among``."""
        group_keys = [*self._scope, "quantile"]
        sort_key = ranking_order()[0]
        cutoffs = compute_group_cutoffs(
            self.scores, group_keys, F.when(F.expr(among), sort_key), AREA_KEYS, count
        )
        return filter_by_cutoff(
            self._weigh(
                self.similarities,
                materialize_group_stats(cutoffs.join(self._ranges, group_keys)),
            ),
            sort_key,
        )

    def _weigh(
        self, similarities: DataFrame, ranges: DataFrame | None = None
    ) -> DataFrame:
        ranges = self._ranges if ranges is None else ranges
        norm_columns = {
            f"{name}_norm": min_max_scale(expr, f"min_{name}", f"max_{name}")
            for name, expr in SCORE_COMPONENTS.items()
        }
        normalized = similarities.join(ranges, [*self._scope, "quantile"]).withColumns(
            norm_columns
        )
        return normalized.withColumn("opportunity_score", weighted_score(self.weights))

    @cached_property
    def _ranges(self) -> DataFrame:
        min_max_aggs = (
            F.expr(f"{agg_func}({expr}) AS {agg_func}_{name}")
            for name, expr in SCORE_COMPONENTS.items()
            for agg_func in ("min", "max")
        )
        return materialize_group_stats(
            self.similarities.groupBy(*self._scope, "quantile").agg(*min_max_aggs)
        )


def weighted_score(weights: Weights) -> Column:
    """Return the weighted sum of the normalized components. Density is inverted because lower is better."""
    return F.expr(
        f"{weights.similarity}D * similarity_norm"
        f" + {weights.scarcity}D * (1 - density_norm)"
        f" + {weights.population}D * population_norm"
    )


def ranking_order() -> list[Column | str]:
    """Return the sort order for rankings: score descending, with the area keys as tie-breakers."""
    return [desc_rounded("opportunity_score"), *AREA_KEYS]
