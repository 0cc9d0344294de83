"""Entry points that run the batch pipeline's stages as jobs over a data folder.

Each job builds its upstream tables in a new scratch folder and returns the output table it wrote there.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gapscout.folders import Folder
from gapscout.plans.flow import run_flow
from gapscout.plans.stages import Stages
from gapscout.runtime import run_concurrently, create_scratch_folder
from gapscout.scoring.market import Market, load_market
from gapscout.scoring.model import OpportunityModel
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources.inputs import Inputs
from gapscout.sources.marts import read_exports
from gapscout.sources.raw_files import check_source

# The listing fields that a business directory would display.
DIRECTORY_COLUMNS = {
    "business_id": "string",
    "name": "string",
    "address": "string",
    "city": "string",
    "state": "string",
    "postal_code": "string",
    "latitude": "double",
    "longitude": "double",
    "stars": "double",
    "review_count": "bigint",
    "is_open": "bigint",
    "categories": "string",
    "hours": {"weekdays": "string", "saturday": "string", "sunday": "string"},
}


def city_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve inconsistent city spellings to one canonical city per postal code.

    The most frequent cleaned city name is chosen. Ties go to the spelling that appears first in the source.
    """
    stages = _create_stages(spark)
    stages.build_city_map(Inputs(spark, data_dir).listings())
    return stages.city_map.read()


def clean_listings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage the listings with valid postal codes, canonical cities, normalized states and category arrays.

    Returns one row per valid listing, without deduplication. Otherwise valid listings with no review count are quarantined.
    """
    stages = _create_stages(spark, settings)
    _stage_listings(stages, Inputs(spark, data_dir).listings())
    return stages.listings.read()


def area_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Stage one profile per area: income bracket shares, marriage rates and population.

    State totals and pooled small areas are excluded. Rows with unknown brackets are quarantined.
    """
    stages = _create_stages(spark, settings)
    stages.build_profiles(Inputs(spark, data_dir).income_brackets())
    return stages.profiles.read()


def join_listings_to_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join the cleaned listings to area profiles on postal code and state, and stage the result.

    Returns one row per listing whose area has a profile; ``join_coverage`` reports what is unmatched.
    """
    return _build_joined_stages(spark, data_dir, settings).joined.read()


def cluster_areas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster the areas that have businesses by income distribution and marriage rates.

    Returns one row per area, with its unscaled profile and its segment from the lowest-cost k-means initialization.
    """
    stages = _build_joined_stages(spark, data_dir, settings)
    stages.build_clusters()
    return stages.clusters.read()


def opportunity_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score every area for each category group and publish one ranked mart per group.

    Returns one row per group and area. No mart is published for a group with no businesses.
    """
    stages = _build_joined_stages(spark, data_dir, settings)
    stages.build_clusters()
    stages.build_marts()
    return stages.marts.read()


def export_marts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    export_dir: str | None = None,
    earlier_quantile: float = 0.90,
) -> DataFrame:
    """Export each mart to a fixed path in two runs, then read back the exports as a dashboard would.

    The first run uses ``earlier_quantile`` and the second ``settings.anchor_quantile``; both use the same staged tables.
    Returns one row per group and area, with the export name and the row's position in that export.
    """
    exports = (
        Folder(spark, export_dir)
        if export_dir
        else create_scratch_folder(spark, "dashboard") / "exports"
    )
    stages = _build_joined_stages(spark, data_dir, settings, exports)
    stages.build_clusters()
    for quantile in (earlier_quantile, settings.anchor_quantile):
        stages.settings = replace(settings, anchor_quantile=quantile)
        stages.build_marts()
    return read_exports(
        exports, settings.groups, stages.marts.read().drop("category_group").schema
    )


def ingest_listing_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the listing branch from raw JSON Lines files to the staged city map and listings.

    Returns one row per valid listing. Ties between city spellings are broken by file name, then by position in the file.
    """
    source = Inputs(spark, data_dir).listing_files()
    check_source("listings", source, settings.strict)
    stages = _create_stages(spark, settings)
    _stage_listings(stages, stages.decode_listing_files(source))
    return stages.listings.read()


def ingest_kept_columns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(kept_columns=DIRECTORY_COLUMNS),
) -> DataFrame:
    """Run the listing branch, retaining address, coordinates, status and hours in the staged listings.

    Returns the same rows as ``ingest_listing_files``. Extra fields that are missing or have the wrong type are null.
    """
    return ingest_listing_files(spark, data_dir, settings)


def ingest_income_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the income branch from raw CSV files to the staged area profiles.

    Returns one row per area. An area's records may span multiple files.
    """
    source = Inputs(spark, data_dir).income_files()
    check_source("income", source, settings.strict)
    stages = _create_stages(spark, settings)
    stages.build_profiles(stages.decode_income_files(source))
    return stages.profiles.read()


def files_to_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run the full pipeline from raw listing and income files to clustered, ranked marts.

    Equivalent to ``opportunity_marts``, but reads the archived files instead of the input tables.
    """
    inputs = Inputs(spark, data_dir)
    stages = _create_stages(spark, settings)
    run_flow(
        *run_concurrently(spark, inputs.listing_files, inputs.income_files), stages
    )
    return stages.marts.read()


def configured_group_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish marts for all valid user-defined category groups in one run.

    Returns one unclustered row per group and area. Groups that fail ``group_catalog_check`` are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    stages = _create_stages(spark, settings)
    run_concurrently(
        spark,
        lambda: stages.build_city_map(inputs.listings()),
        lambda: stages.build_profiles(inputs.income_brackets()),
    )
    stages.build_catalog_marts(inputs.category_groups(), inputs.listings())
    return stages.marts.read()


def republish_group_mart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    group: str = "shopping",
    quantile: float = 0.90,
) -> DataFrame:
    """Publish all marts, then recompute one group with a different quantile and overwrite only its mart.

    Returns all unclustered mart rows after the overwrite.
    """
    marts = _create_stages(spark).marts
    market = load_market(Inputs(spark, data_dir), settings.groups, with_cities=True)
    _, recomputed_mart = run_concurrently(
        spark,
        lambda: marts.publish(
            OpportunityModel.of(market, settings).mart(), market.groups
        ),
        OpportunityModel(
            Market(market.areas, [group]), [quantile], settings.weights
        ).mart,
    )
    marts.republish(recomputed_mart, [group])
    return marts.read()


def _create_stages(
    spark: SparkSession,
    settings: Settings = DEFAULT_SETTINGS,
    exports: Folder | None = None,
) -> Stages:
    folder = create_scratch_folder(spark, "flow")
    return Stages(folder / "staging", folder / "marts", settings, exports)


def _stage_listings(stages: Stages, raw_listings: DataFrame) -> None:
    stages.build_city_map(raw_listings)
    stages.build_listings(raw_listings)


def _build_joined_stages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    exports: Folder | None = None,
) -> Stages:
    inputs = Inputs(spark, data_dir)
    stages = _create_stages(spark, settings, exports)
    run_concurrently(
        spark,
        lambda: _stage_listings(stages, inputs.listings()),
        lambda: stages.build_profiles(inputs.income_brackets()),
    )
    stages.build_joined()
    return stages
