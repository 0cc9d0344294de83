"""Segment areas by k-means clustering on their standardized income and marriage ratios."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.measures import per_capita, asc_rounded
from gapscout.operators.joins import lookup_join, materialize_group_stats
from gapscout.operators.kmeans import Clustering, init_centres, run_lloyd, with_labels
from gapscout.operators.ranking import rank_within_groups
from gapscout.operators.scaling import FeatureScaler
from gapscout.runtime import materialize
from gapscout.schemas import AREA_KEYS, RATIO_COLUMNS, SHARE_COLUMNS
from gapscout.scoring.market import Market
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources.tables import Table


@dataclass(frozen=True)
class SegmentModel:
    """A feature scaler and the result of each k-means run, sorted by ascending cost."""

    scaling: FeatureScaler
    runs: Sequence[Clustering]

    @classmethod
    def fit(
        cls,
        areas: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        scaler: FeatureScaler | None = None,
    ) -> SegmentModel:
        """Cluster a materialized DataFrame of equally weighted areas, reusing ``scaler`` if provided.

        If there are fewer distinct profiles than requested clusters, the model has fewer clusters.
        """
        k = settings.cluster_count
        scaler = (scaler or FeatureScaler.fit(areas, settings.cluster_features)).of(
            settings.cluster_features
        )
        points = scaler.with_vector(areas, "point")
        initial_centres = init_centres(
            points, [k], settings.cluster_starts, settings.seed
        )
        if not initial_centres:
            if areas.count() < k:
                raise ValueError(f"{k} clusters need at least {k} areas")
            distinct_count = points.select("point").distinct().count()
            initial_centres = init_centres(
                points, [distinct_count], settings.cluster_starts, settings.seed
            )
        return cls(scaler, _sort_by_cost(run_lloyd(points, initial_centres)))

    def label(self, areas: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` from the lowest-cost run and the ``squared_distance`` to its centroid."""
        labelled_df = with_labels(
            self.scaling.with_vector(areas, "point"), self.runs[:1]
        )
        return labelled_df.selectExpr(
            *areas.columns,
            "labels[0] AS cluster_id",
            "squared_distances[0] AS squared_distance",
        )

    def save(self, table: Table) -> None:
        """Save the scaler parameters and segment centroids, one row per feature."""
        rows = [
            {
                "feature": name,
                "mean": mean,
                "deviation": stddev,
                "centres": centres.tolist(),
            }
            for (name, (mean, stddev)), centres in zip(
                self.scaling.moments.items(), self.runs[0].means.T
            )
        ]
        table.replace(table.folder.spark.createDataFrame(pa.Table.from_pylist(rows)))

    @classmethod
    def load(cls, table: Table) -> SegmentModel:
        """Load a saved model, which assigns any area to the segment with the nearest centroid."""
        rows = sorted(table.read().collect())
        centroids = np.array([row.centres for row in rows]).T
        scaler = FeatureScaler({row.feature: (row.mean, row.deviation) for row in rows})
        return cls(scaler, [Clustering(centroids, centroids, cost=np.nan)])


def describe_segments(areas: DataFrame, model: SegmentModel) -> DataFrame:
    """Return each segment's size, population, mean unscaled ratios and k-means cost."""
    segments = model.label(areas).groupBy("cluster_id")
    return segments.agg(
        F.expr("count(*) AS area_count"),
        F.expr("sum(total_individuals) AS total_individuals"),
        *(F.expr(f"avg({ratio}) AS {ratio}") for ratio in RATIO_COLUMNS),
        F.expr("sum(squared_distance) AS cost"),
    )


def segment_stability(areas: DataFrame, model: SegmentModel) -> DataFrame:
    """Return, per area, the mean share of its segment that the other runs also cluster with it.

    Avoids a pairwise self-join of areas. The shares come from a contingency table of each run's
    labels against the segments, and are computed once per distinct combination of labels.
    """
    if len(model.runs) < 2:
        raise ValueError("stability needs a model with at least two starts")
    points = model.scaling.with_vector(areas, "point").select(*AREA_KEYS, "point")
    labelled_df = materialize(
        with_labels(points, model.runs).selectExpr(*AREA_KEYS, "labels AS start_labels")
    )
    contingency_keys = ["cluster_id", "run", "label"]
    label_combinations = (
        labelled_df.groupBy("start_labels")
        .count()
        .selectExpr(
            "*",
            "start_labels[0] AS cluster_id",
            "posexplode(start_labels) AS (run, label)",
        )
        .filter("run > 0")
    )
    shares = (
        label_combinations.groupBy(*contingency_keys)
        .agg(F.sum("count").alias("areas"))
        .selectExpr(
            *contingency_keys,
            "areas / sum(areas) OVER (PARTITION BY cluster_id, run) AS share",
        )
    )
    stability_df = (
        label_combinations.join(materialize_group_stats(shares), contingency_keys)
        .groupBy("start_labels", "cluster_id")
        .agg(F.avg("share").alias("stability"))
    )
    joined_df = lookup_join(labelled_df, materialize(stability_df), ["start_labels"])
    return joined_df.select(*AREA_KEYS, "cluster_id", "start_labels", "stability")


def sweep_segment_counts(
    areas: DataFrame, k_values: Sequence[int], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label every area for each cluster count ``k``. All runs share the same passes over the data."""
    points = (
        FeatureScaler.fit(areas, settings.cluster_features)
        .with_vector(areas, "point")
        .select(*AREA_KEYS, "point")
    )
    initial_centres = init_centres(
        points, k_values, settings.cluster_starts, settings.seed
    )
    best_run_by_k: dict[int, Clustering] = {}
    for run in _sort_by_cost(run_lloyd(points, initial_centres)):
        best_run_by_k.setdefault(len(run.centres), run)
    run_columns = {
        "counts": F.lit(list(best_run_by_k)).cast("array<int>"),
        "costs": F.lit([run.cost for run in best_run_by_k.values()]).cast(
            "array<double>"
        ),
    }
    return (
        with_labels(points, list(best_run_by_k.values()))
        .selectExpr("*", "posexplode(labels) AS (run, cluster_id)")
        .withColumns(run_columns)
        .selectExpr(
            "counts[run] AS k",
            *AREA_KEYS,
            "cluster_id",
            "squared_distances[run] AS squared_distance",
            "costs[run] AS total_cost",
        )
    )


def segment_with_fixed_init(
    areas: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run k-means until no label changes, initialized with areas evenly spaced by top income bracket share."""
    k = settings.cluster_count
    scaler = FeatureScaler.fit(areas, settings.cluster_features)
    top_bracket_col = SHARE_COLUMNS[-1]
    points = scaler.with_vector(areas, "point").select(
        *AREA_KEYS, top_bracket_col, "point"
    )
    seed_points = (
        rank_within_groups(
            points, [], [asc_rounded(top_bracket_col), *AREA_KEYS], "place", "total"
        )
        .selectExpr("*", f"explode(sequence(0, {k - 1})) AS centre")
        .filter(f"place - 1 = (2 * centre + 1) * total DIV {2 * k}")
        .select("centre", "point")
    )
    initial_centres = np.array([point for _, point in sorted(seed_points.collect())])
    runs = run_lloyd(points, [initial_centres] if len(initial_centres) else [])
    labelled_df = SegmentModel(scaler, runs).label(areas)
    return labelled_df.selectExpr(
        *AREA_KEYS, "cluster_id", "sqrt(squared_distance) AS distance"
    )


def segment_supply_gaps(market: Market, model: SegmentModel) -> DataFrame:
    """Compute how many more businesses of each group an area needs to match its segment's per-capita supply."""
    labelled_df = model.label(market.areas.drop("own_supply")).select(
        *AREA_KEYS, "total_individuals", "supply", "cluster_id"
    )
    supply_df = Market(materialize(labelled_df), market.groups).supply()
    peer_density_df = (
        supply_df.groupBy("category_group", "cluster_id")
        .agg(
            F.sum("current_supply").alias("businesses"),
            F.sum("total_individuals").alias("people"),
        )
        .select(
            "category_group",
            "cluster_id",
            per_capita("businesses", "people").alias("peer_density"),
        )
    )
    return supply_df.join(
        materialize_group_stats(peer_density_df), ["category_group", "cluster_id"]
    ).selectExpr(
        "category_group",
        *AREA_KEYS,
        "total_individuals",
        "current_supply",
        "cluster_id",
        "peer_density",
        "peer_density * total_individuals AS expected_supply",
        "peer_density * total_individuals - current_supply AS supply_gap",
    )


def _sort_by_cost(runs: Sequence[Clustering]) -> list[Clustering]:
    return sorted(runs, key=lambda run: run.cost)
