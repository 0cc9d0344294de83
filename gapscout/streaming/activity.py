"""Process the update feed as an event stream: weekly counts and alerts for watched areas.

Neither job uses a watermark, because late updates must never be dropped. Their state therefore
grows with the number of updates processed; use the RocksDB state store on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gapscout.cleaning.listings import filter_valid_listings
from gapscout.folders import Folder
from gapscout.functions.calendar import utc_week_start
from gapscout.operators.joins import stream_lookup_join
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.groups import explode_groups
from gapscout.settings import DEFAULT_GROUPS, Groups
from gapscout.sources.tables import SnapshotTable, Table
from gapscout.streaming.job import StreamJob

WEEKLY_KEYS = ("week_start", "category_group", "state")
EVENT_KEYS = ["update_id", "category_group"]


class WeeklyActivity(StreamJob):
    """Count new and changed listings by event-time week, category group and state."""

    def __init__(self, folder: Folder, groups: Groups = DEFAULT_GROUPS) -> None:
        super().__init__(folder)
        self.groups = groups
        self.weeks = SnapshotTable(folder / "weeks")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = stream_df.filter("changed_at IS NOT NULL AND state IS NOT NULL")
        events_df = _extract_competitors(valid_df, self.groups).select(
            *EVENT_KEYS,
            "state",
            utc_week_start("changed_at").alias("week_start"),
            utc_week_start("received_at").alias("week_received"),
        )
        counts_df = (
            events_df.dropDuplicates(EVENT_KEYS)
            .groupBy(*WEEKLY_KEYS)
            .agg(
                F.expr("count(*) AS update_count"),
                F.expr("count_if(week_received > week_start) AS late_count"),
            )
        )
        return counts_df.writeStream.outputMode("update").foreachBatch(self._correct)

    def read(self) -> DataFrame:
        return self.weeks.read()

    def _correct(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the running weekly counts. Counts never decrease, so the maximum is the latest value."""
        combined_df = (
            batch_df.union(self.weeks.read()) if self.weeks.is_complete() else batch_df
        )
        max_counts = (
            F.max(name).alias(name) for name in ("update_count", "late_count")
        )
        self.weeks.replace(combined_df.groupBy(*WEEKLY_KEYS).agg(*max_counts))


class CompetitorAlerts(StreamJob):
    """Append an alert when an update reports a business in an area on its group's watchlist."""

    def __init__(self, folder: Folder, groups: Groups = DEFAULT_GROUPS) -> None:
        super().__init__(folder)
        self.groups = groups
        self.watched = Table(folder / "watched")
        self.alerts = Table(folder / "alerts")

    def watch(self, ranked_df: DataFrame, num_quantiles: int = 10) -> None:
        """Save each group's top quantile of areas as the watchlist, unless one already exists."""
        if not self.watched.is_complete():
            top_areas_df = ranked_df.filter(
                f"(score_rank - 1) * {num_quantiles} < area_total"
            )
            self.watched.replace(
                top_areas_df.select(
                    "category_group", *AREA_KEYS, "score_rank", "opportunity_score"
                )
            )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        competitors_df = _extract_competitors(
            stream_df.filter("business_id IS NOT NULL"), self.groups
        )
        alerts_df = (
            stream_lookup_join(
                competitors_df,
                self.watched.read(),
                ["category_group", *AREA_KEYS],
                spread_by="update_id",
            )
            .select(
                *EVENT_KEYS,
                *AREA_KEYS,
                "business_id",
                "changed_at",
                "score_rank",
                "opportunity_score",
            )
            .dropDuplicates(EVENT_KEYS)
        )
        return alerts_df.writeStream.format("parquet").option(
            "path", self.alerts.folder.path
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


def _extract_competitors(updates_df: DataFrame, groups: Groups) -> DataFrame:
    """Return the valid listings from updates that are not deletes, with one row per matching group."""
    return explode_groups(
        filter_valid_listings(updates_df.filter("removed IS NOT TRUE")), groups
    )
