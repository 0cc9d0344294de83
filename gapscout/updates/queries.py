"""Batch jobs that apply the update feed or the newer income release from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscout.cleaning.cities import city_map
from gapscout.cleaning.listings import filter_valid_listings
from gapscout.cleaning.profiles import build_area_profiles
from gapscout.runtime import run_concurrently, materialize, create_scratch_folder, store
from gapscout.scoring.market import build_market, load_market, build_market_from_raw
from gapscout.scoring.model import OpportunityModel
from gapscout.scoring.tallies import supply_by_area
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources.archive import split_batches_by_arrival
from gapscout.sources.income_files import read_income_records
from gapscout.sources.inputs import Inputs
from gapscout.sources.marts import MartStore
from gapscout.sources.tables import SnapshotTable
from gapscout.updates import history, refresh, releases
from gapscout.updates.records import (
    ListingStore,
    get_current_records,
    deduplicate_listings,
)


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into the listing store in batches, keeping one current record per business.

    Returns one raw row per business that is active at the end. The latest change wins, regardless of arrival order.
    """
    inputs = Inputs(spark, data_dir)
    listing_store = ListingStore(create_scratch_folder(spark, "listing-store"))
    listing_store.start_from(inputs.listings())
    for batch_id, updates in enumerate(
        split_batches_by_arrival(inputs.listing_updates())
    ):
        listing_store.merge(updates, batch_id)
    return listing_store.records()


def refresh_city_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored city map from the update feed and report which postal codes changed.

    Returns one row per postal code in either map, with status added, removed, changed or same.
    """
    inputs = Inputs(spark, data_dir)
    city_table = SnapshotTable(create_scratch_folder(spark, "city-map"))
    city_table.replace(city_map(inputs.listings()))
    records = get_current_records(inputs.listings(), inputs.listing_updates())
    return refresh.replace_city_map(city_table, refresh.current_city_map(records))


def refresh_marts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the marts, then refresh them from the update feed, retaining the previous scores.

    Returns one row per group and area, matching a full rebuild from the current records.
    """
    inputs = Inputs(spark, data_dir)
    marts = MartStore(create_scratch_folder(spark, "marts"))

    def publish_initial_marts() -> None:
        market = load_market(inputs, settings.groups, with_cities=True)
        marts.publish(OpportunityModel.of(market, settings).mart(), settings.groups)

    def score_current_records() -> DataFrame:
        records = store(
            get_current_records(inputs.listings(), inputs.listing_updates()).drop(
                "name"
            ),
            "records",
        )
        profiles = build_area_profiles(inputs.income_brackets())
        market = build_market_from_raw(
            records, profiles, settings.groups, refresh.current_city_map(records)
        )
        return OpportunityModel.of(market, settings).mart()

    _, new_mart = run_concurrently(spark, publish_initial_marts, score_current_records)
    refresh.replace_marts(marts, new_mart, settings.groups)
    return marts.read()


def monthly_supply_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute monthly supply per group and state as businesses open, change and close.

    Returns one row per UTC month, group and state with supply. Late updates are counted by event time.
    """
    inputs = Inputs(spark, data_dir)
    return history.supply_by_month(
        inputs.listings(), inputs.listing_updates(), settings.groups
    )


def score_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the opportunity score by counting subsequent business openings per score decile.

    Returns one row per group and decile. Openings come from the update feed, which is held out from the ranking.
    """
    inputs = Inputs(spark, data_dir)
    ranked_areas, openings = run_concurrently(
        spark,
        lambda: OpportunityModel.of(
            load_market(inputs, settings.groups), settings
        ).ranked("total_individuals"),
        lambda: materialize(
            history.count_openings(
                inputs.listings(), inputs.listing_updates(), settings.groups
            )
        ),
    )
    return history.openings_by_decile(ranked_areas, openings)


def deduplicated_rank_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare area ranks in each mart before and after deduplicating listings.

    Returns one row per group and area. The old rank counts every listing. The new rank counts only each
    business's last valid listing in a profiled area; filtering before deduplicating ensures no business is lost.
    """
    inputs = Inputs(spark, data_dir)
    profiles = materialize(build_area_profiles(inputs.income_brackets()))

    def rank_areas(listings: DataFrame) -> DataFrame:
        return OpportunityModel.of(
            build_market_from_raw(listings, profiles, settings.groups), settings
        ).ranked()

    listings = inputs.listings()
    old_ranking, new_ranking = run_concurrently(
        spark,
        lambda: rank_areas(listings),
        lambda: rank_areas(deduplicate_listings(listings, profiles)),
    )
    return releases.compare_rankings(old_ranking, new_ranking)


def merge_income_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer income release into the stored profiles and measure the change in each area.

    Returns one row per area in either release, with status updated, inserted or carried.
    """
    inputs = Inputs(spark, data_dir)
    profile_table = SnapshotTable(create_scratch_folder(spark, "profiles"))
    _, new_income = run_concurrently(
        spark,
        lambda: profile_table.replace(build_area_profiles(inputs.income_brackets())),
        lambda: read_income_records(inputs.income_files()),
    )
    return releases.upsert_profiles(profile_table, build_area_profiles(new_income))


def release_rank_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare area ranks in each mart between the older and newer income releases.

    Returns one row per group and area scored under either release. Both rankings use the same listings.
    """
    inputs = Inputs(spark, data_dir)
    supply, new_income = run_concurrently(
        spark,
        lambda: materialize(
            supply_by_area(filter_valid_listings(inputs.listings()), settings.groups)
        ),
        lambda: read_income_records(inputs.income_files()),
    )

    def rank_areas(income: DataFrame) -> DataFrame:
        return OpportunityModel.of(
            build_market(supply, build_area_profiles(income), settings.groups), settings
        ).ranked()

    old_ranking, new_ranking = run_concurrently(
        spark,
        lambda: rank_areas(inputs.income_brackets()),
        lambda: rank_areas(new_income),
    )
    return releases.compare_rankings(old_ranking, new_ranking)
