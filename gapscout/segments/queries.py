"""Segmentation, similarity and success prediction jobs that run on a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscout.cleaning.cities import city_map
from gapscout.cleaning.profiles import HAS_SHARES, build_area_profiles
from gapscout.operators.scaling import standardize
from gapscout.runtime import run_concurrently, materialize, create_scratch_folder
from gapscout.schemas import AREA_KEYS, FEATURE_COLUMNS
from gapscout.scoring.market import get_candidate_areas, load_market, with_city
from gapscout.scoring.model import ZSCORE_COLUMNS
from gapscout.segments import clustering, likeness
from gapscout.segments.clustering import SegmentModel
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources.income_files import read_income_records
from gapscout.sources.inputs import Inputs
from gapscout.sources.tables import Table


def area_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of standardized features per candidate area, for clustering and similarity search.

    A candidate has at least one listing and a profile with shares. It counts once regardless of listing count.
    """
    inputs = Inputs(spark, data_dir)
    areas = get_candidate_areas(
        inputs.listings(), build_area_profiles(inputs.income_brackets())
    )
    areas_with_city = materialize(with_city(areas, city_map(inputs.listings())))
    return standardize(areas_with_city, FEATURE_COLUMNS).select(
        *AREA_KEYS, "city", *ZSCORE_COLUMNS
    )


def cluster_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Describe the segments by size, typical income distribution and marriage rates.

    Returns one row per segment, with the unweighted means of its areas' unscaled ratios.
    """
    areas = _candidates(Inputs(spark, data_dir))
    return clustering.describe_segments(areas, SegmentModel.fit(areas, settings))


def cluster_count_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster the areas for every ``k`` from 2 to 8, to help choose the number of clusters.

    Returns one row per ``k`` and area. Look for the elbow where ``total_cost`` levels off.
    """
    return clustering.sweep_segment_counts(
        _candidates(Inputs(spark, data_dir)), range(2, 9), settings
    )


def cluster_stability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how stable each area's segment assignment is across k-means runs.

    Returns one row per area. A ``stability`` of 1 means that every run clusters it with its whole segment.
    """
    areas = _candidates(Inputs(spark, data_dir))
    return clustering.segment_stability(areas, SegmentModel.fit(areas, settings))


def reproducible_area_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment the areas deterministically, so that every rerun gives the same labels.

    Returns one row per area, with its distance from the centroid of its segment.
    """
    return clustering.segment_with_fixed_init(
        _candidates(Inputs(spark, data_dir)), settings
    )


def cluster_supply_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each area's shortfall of businesses relative to its segment.

    Returns one row per group and area. A positive ``supply_gap`` indicates an under-served area.
    """
    market = load_market(Inputs(spark, data_dir), settings.groups)
    return clustering.segment_supply_gaps(
        market, SegmentModel.fit(market.areas, settings)
    )


def assign_release_to_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save the fitted segment model and apply it to the newer income release without refitting.

    Returns one row per area in either release, with its old and new segments where available.
    """
    inputs = Inputs(spark, data_dir)
    model_table = Table(create_scratch_folder(spark, "segments") / "model")

    def fit_and_save() -> DataFrame:
        areas = _candidates(inputs)
        model = SegmentModel.fit(areas, settings)
        model.save(model_table)
        return model.label(areas).selectExpr(*AREA_KEYS, "cluster_id AS old_cluster_id")

    def build_release_profiles() -> DataFrame:
        return materialize(
            build_area_profiles(read_income_records(inputs.income_files())).filter(
                HAS_SHARES
            )
        )

    old_labels, new_profiles = run_concurrently(
        spark, fit_and_save, build_release_profiles
    )
    new_labels = SegmentModel.load(model_table).label(new_profiles)
    return old_labels.join(new_labels, list(AREA_KEYS), "full").selectExpr(
        *AREA_KEYS,
        "old_cluster_id IS NOT NULL AS was_fitted",
        "cluster_id IS NOT NULL AS has_newer",
        "old_cluster_id",
        "cluster_id AS new_cluster_id",
        "sqrt(squared_distance) AS distance",
    )


def lookalike_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten areas with the most similar profile to each area.

    Similarity scores are exact, but the search is approximate and may miss a few nearest neighbours.
    """
    return likeness.find_similar_areas(_candidates(Inputs(spark, data_dir)))


def area_success_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each group's business success from area profiles, including areas with no supply.

    Returns one row per group and area, with the observed success where available.
    """
    return likeness.predict_success(
        load_market(Inputs(spark, data_dir), settings.groups)
    )


def success_model_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate how well area profiles predict each group's success.

    Returns one row per group. A ``skill`` of 0 or less means the model is no better than the group's mean.
    """
    return likeness.cross_validate_success(
        load_market(Inputs(spark, data_dir), settings.groups)
    )


def _candidates(inputs: Inputs) -> DataFrame:
    return materialize(
        get_candidate_areas(
            inputs.listings(), build_area_profiles(inputs.income_brackets())
        )
    )
