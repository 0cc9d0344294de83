"""Process the update feed as a CDC stream to maintain current supply and the shortlist derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gapscout.cleaning.listings import filter_valid_listings
from gapscout.folders import Folder
from gapscout.functions.measures import finite_or_null
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.groups import matching_groups
from gapscout.scoring.market import build_market
from gapscout.scoring.model import OpportunityModel
from gapscout.scoring.tallies import (
    MEAN_SUCCESS_SQL,
    SUPPLY_AGG_COLUMNS,
    sum_supply_aggregates,
    collect_supply_map,
    aggregate_supply,
)
from gapscout.settings import DEFAULT_SETTINGS, Settings
from gapscout.sources.tables import SnapshotTable, Table
from gapscout.streaming.job import StreamJob
from gapscout.updates.records import ListingStore, get_active_records

MAX_RETRACTABLE_RATING = 1e4
"""Ratings above this magnitude cost a sum floating-point precision, so retracting one forces a full recompute."""

SUPPLY_INPUT_COLUMNS = (*AREA_KEYS, "categories", "stars", "review_count")


class LiveSupply(StreamJob):
    """Incrementally maintain the supply aggregates as businesses open, change, move and close.

    The first batch aggregates all records. Later batches retract the records they supersede and add
    the new ones, so unchanged businesses are neither shuffled nor re-aggregated. The aggregate table's
    version is the number of batches applied, which prevents double counting when a batch is replayed.
    """

    def __init__(
        self,
        folder: Folder,
        settings: Settings = DEFAULT_SETTINGS,
        compact_every: int = 100,
    ) -> None:
        super().__init__(folder)
        self.settings = settings
        self.compact_every = compact_every
        self.store = ListingStore(folder / "records")
        self.tallies = SnapshotTable(folder / "supply")

    def start_from(self, raw_listings_df: DataFrame) -> None:
        """Store the initial snapshot that updates apply to, unless the job is already initialized."""
        self.store.start_from(raw_listings_df)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the listing store and the aggregates, unless it has already been applied."""
        if self.tallies.version() > batch_id:
            return
        if self.tallies.is_complete():
            aggregates_df = self._adjusted(
                self.store.merge(updates_df, batch_id, recall=SUPPLY_INPUT_COLUMNS),
                batch_id,
            )
        else:
            self.store.merge(updates_df, batch_id)
            aggregates_df = self._tally(self.store.records())
        self.tallies.replace(
            aggregates_df.filter("businesses > 0"), version=batch_id + 1
        )
        if batch_id + 1 - self.store.base.version() >= self.compact_every:
            self.store.compact()

    def read(self) -> DataFrame:
        """Return supply and mean success per group and postal code."""
        aggregates_df = (
            self.tallies.read()
            if self.tallies.is_complete()
            else self._tally(get_active_records(self.store.base.read()))
        )
        postal_code_totals_df = sum_supply_aggregates(
            aggregates_df.filter("category_group IS NOT NULL"), ["postal_code"]
        )
        return postal_code_totals_df.selectExpr(
            "category_group",
            "postal_code",
            "businesses AS current_supply",
            f"{MEAN_SUCCESS_SQL} AS avg_success",
        )

    def _adjusted(self, merged_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored aggregates with a merged batch's changes applied."""
        superseded_df = get_active_records(
            self.store.superseded_by(batch_id, merged_df)
        )
        if not superseded_df.filter(
            F.abs(finite_or_null("stars")) > MAX_RETRACTABLE_RATING
        ).isEmpty():
            return self._tally(self.store.records())
        upserted_df = get_active_records(merged_df.filter("is_new"))
        retractions_df = self._tally(superseded_df).withColumns(
            {name: -F.col(name) for name in SUPPLY_AGG_COLUMNS}
        )
        return sum_supply_aggregates(
            self.tallies.read().union(retractions_df).union(self._tally(upserted_df)),
            AREA_KEYS,
        )

    def _tally(self, records_df: DataFrame) -> DataFrame:
        return aggregate_supply(
            filter_valid_listings(records_df), matching_groups(self.settings.groups)
        )


class LiveShortlist(StreamJob):
    """Publish each group's top areas after every batch, scored from the live supply aggregates."""

    def __init__(
        self,
        folder: Folder,
        profiles: Table,
        settings: Settings = DEFAULT_SETTINGS,
        length: int = 20,
    ) -> None:
        super().__init__(folder)
        self.profiles = profiles
        self.length = length
        self.supply = LiveSupply(folder, settings)
        self.shortlist = SnapshotTable(folder / "shortlist")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._rescore)

    def read(self) -> DataFrame:
        return self.shortlist.read()

    def _rescore(self, updates_df: DataFrame, batch_id: int) -> None:
        self.supply.apply(updates_df, batch_id)
        settings = self.supply.settings
        market = build_market(
            collect_supply_map(self.supply.tallies.read()),
            self.profiles.read(),
            settings.groups,
        )
        top_areas_df = OpportunityModel.of(market, settings).best(self.length)
        columns = (
            "category_group",
            "score_rank",
            *AREA_KEYS,
            "opportunity_score",
            "current_supply",
        )
        self.shortlist.replace(top_areas_df.select(*columns))
