"""Streaming jobs that stage incoming listing files and keep the city map up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gapscout.cleaning.cities import build_city_votes
from gapscout.cleaning.listings import clean
from gapscout.folders import Folder
from gapscout.runtime import run_concurrently, materialize
from gapscout.schemas import CLEAN_LISTINGS_SCHEMA, LISTING_FIELDS
from gapscout.sources.listing_files import decode_listing_lines
from gapscout.sources.raw_files import bad_lines, filter_valid_records
from gapscout.sources.tables import BatchTable, SnapshotTable, Table
from gapscout.streaming.job import StreamJob


class ListingIngestion(StreamJob):
    """Clean the output of ``stream_lines`` and append it to a staging table exactly once.

    Cities are looked up in an existing map, reloaded for each batch. Incoming listings do not update it.
    """

    def __init__(self, folder: Folder, city_map: Table | SnapshotTable) -> None:
        super().__init__(folder)
        self.city_map = city_map
        self.listings = BatchTable(folder / "listings", CLEAN_LISTINGS_SCHEMA)
        self.bad_lines = BatchTable(
            folder / "bad_lines", "file_name string, line_text string"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._stage)

    def read(self) -> DataFrame:
        return self.listings.read()

    def _stage(self, lines_df: DataFrame, batch_id: int) -> None:
        # Rebalance batches with few partitions, where one large file would leave all but one core idle.
        if (
            lines_df.rdd.getNumPartitions()
            < 2 * lines_df.sparkSession.sparkContext.defaultParallelism
        ):
            lines_df = lines_df.hint("rebalance")
        decoded_df = materialize(decode_listing_lines(lines_df))
        listings_df = clean(filter_valid_records(decoded_df), self.city_map.read())
        run_concurrently(
            lines_df.sparkSession,
            lambda: self.listings.append(listings_df.select(*LISTING_FIELDS), batch_id),
            lambda: self.bad_lines.append(bad_lines(decoded_df), batch_id),
        )


class LiveCityMap(StreamJob):
    """Incrementally maintain the city map, matching the batch result for all raw listings streamed so far.

    The state store holds running vote counts, and each batch emits those that changed. Counts never
    decrease, so a postal code's top city is either its stored winner or one of the updated candidates.
    """

    def __init__(self, folder: Folder) -> None:
        super().__init__(folder)
        self.city_map = SnapshotTable(folder / "city_map")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Also count each vote under a null city to get the total for the postal code.
        votes_df = build_city_votes(stream_df).selectExpr(
            "postal_code", "cast_at", "explode(array(city, NULL)) AS city_consensus"
        )
        vote_counts_df = votes_df.groupBy("postal_code", "city_consensus").agg(
            F.expr("count(*) AS votes"), F.expr("min(cast_at) AS first_vote")
        )
        return vote_counts_df.writeStream.outputMode("update").foreachBatch(self._elect)

    def read(self) -> DataFrame:
        return self.city_map.read().drop("first_vote")

    def _elect(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = batch_df.selectExpr("*", "votes AS total_votes")
        if self.city_map.is_complete():
            candidates_df = candidates_df.union(self.city_map.read())
        sort_key_sql = "IF(city_consensus IS NULL, NULL, struct(-votes, first_vote))"
        top_cities_df = candidates_df.groupBy("postal_code").agg(
            F.expr(
                f"min_by(struct(city_consensus, votes, first_vote), {sort_key_sql}) AS winner"
            ),
            F.expr("max(total_votes) AS total_votes"),
        )
        self.city_map.replace(
            top_cities_df.select("postal_code", "winner.*", "total_votes")
        )
