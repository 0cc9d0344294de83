"""Replay a data folder's archived input through the streaming jobs.

The input is split into several batches. After each one lands, the job resumes from its checkpoint,
processes the new data and stops, as in a scheduled run. The result is its output after the last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.cleaning.cities import city_map
from gapscout.cleaning.profiles import build_area_profiles
from gapscout.runtime import run_concurrently, create_scratch_folder
from gapscout.scoring.market import load_market
from gapscout.scoring.model import OpportunityModel
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources import archive
from gapscout.sources.inputs import Inputs
from gapscout.sources.raw_files import stream_lines
from gapscout.sources.tables import Table
from gapscout.streaming.activity import CompetitorAlerts, WeeklyActivity
from gapscout.streaming.listings import ListingIngestion, LiveCityMap
from gapscout.streaming.supply import LiveShortlist, LiveSupply


def stream_listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listing files as they land in a folder and stage each file exactly once.

    Returns one row per valid listing, with its city looked up in a map built from the ``listings`` table.
    """
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "listing-intake")
    city_map_table = Table(folder / "city_map")
    city_map_table.replace(city_map(inputs.listings()))
    job = ListingIngestion(folder, city_map_table)
    for lines_df in archive.split_batches_by_file(inputs.listing_lines()):
        job.catch_up(stream_lines(archive.restore_files(lines_df, folder / "inbox")))
    return job.read()


def stream_city_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the city map from a stream of listings.

    Returns one row per postal code: the city the batch job would select, its vote count and the total votes.
    """
    job = LiveCityMap(create_scratch_folder(spark, "live-city-map"))
    listings_df = (
        Inputs(spark, data_dir).listings().select("src_order", "postal_code", "city")
    )
    job.replay(archive.split_batches_by_range(listings_df, F.col("src_order")))
    return job.read()


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count listing activity by event-time week, category group and state.

    Updates are deduplicated, and late updates always count toward the week in which they occurred.
    """
    job = WeeklyActivity(
        create_scratch_folder(spark, "weekly-activity"), settings.groups
    )
    job.replay(
        archive.split_batches_by_arrival(Inputs(spark, data_dir).listing_updates())
    )
    return job.read()


def stream_competitor_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Emit an alert when the feed reports a competitor in the top decile of a group's areas.

    Returns one row per update and group. The watchlist is fixed before the stream starts.
    """
    inputs = Inputs(spark, data_dir)
    job = CompetitorAlerts(
        create_scratch_folder(spark, "competitor-alerts"), settings.groups
    )
    job.watch(
        OpportunityModel.of(load_market(inputs, settings.groups), settings).ranked()
    )
    job.replay(archive.split_batches_by_arrival(inputs.listing_updates()))
    return job.read()


def stream_current_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally maintain supply and mean success per group and postal code from a stream of updates.

    Returns one row per group and postal code with an active business. No income profile is required.
    """
    inputs = Inputs(spark, data_dir)
    job = LiveSupply(create_scratch_folder(spark, "live-supply"), settings)
    job.start_from(inputs.listings())
    job.replay(archive.split_batches_by_arrival(inputs.listing_updates()))
    return job.read()


def stream_live_shortlist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each group's top 20 areas from a stream of listing updates.

    Anchors and scales are refitted after each batch, so the result matches a full rebuild.
    """
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "live-shortlist")
    job = LiveShortlist(folder, Table(folder / "profiles"), settings)
    run_concurrently(
        spark,
        lambda: job.profiles.replace(build_area_profiles(inputs.income_brackets())),
        lambda: job.supply.start_from(inputs.listings()),
    )
    job.replay(archive.split_batches_by_arrival(inputs.listing_updates()))
    return job.read()
