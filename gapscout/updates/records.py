"""Maintain one current record per business from the initial listings and subsequent updates.

Each update is a full record. The one with the greatest ``changed_at``, then ``update_id``, wins
regardless of arrival order, and any update takes precedence over the initial record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapscout.cleaning.listings import filter_valid_listings
from gapscout.folders import Folder
from gapscout.operators.joins import lookup_join
from gapscout.operators.ranking import first_per_group
from gapscout.runtime import run_concurrently, materialize
from gapscout.schemas import (
    AREA_KEYS,
    LISTING_FIELDS,
    LISTING_UPDATES_SCHEMA,
    RAW_LISTINGS_SCHEMA,
)
from gapscout.sources.tables import BatchTable, BucketedSnapshotTable

IS_VALID_UPDATE = "business_id IS NOT NULL AND changed_at IS NOT NULL"
VERSION_SCHEMA = (
    f"{RAW_LISTINGS_SCHEMA}, update_id bigint, changed_at timestamp, removed boolean"
)
RECENCY_COLUMNS = ("changed_at", "update_id", "src_order")

# Maximum number of ids to push down as a filter on the base table scan.
MAX_FILTER_IDS = 1000


def listings_to_versions(raw_listings: DataFrame) -> DataFrame:
    """Convert the initial listings to the version schema, dropping rows with a null id."""
    return raw_listings.filter("business_id IS NOT NULL").selectExpr(
        "src_order",
        *LISTING_FIELDS,
        "bigint(NULL) AS update_id",
        "timestamp(NULL) AS changed_at",
        "false AS removed",
    )


def updates_to_versions(updates: DataFrame) -> DataFrame:
    """Convert valid updates to the version schema."""
    return updates.filter(IS_VALID_UPDATE).selectExpr(
        "bigint(NULL) AS src_order",
        *LISTING_FIELDS,
        "update_id",
        "changed_at",
        "removed IS TRUE AS removed",
    )


def get_latest_versions(versions: DataFrame, *period_columns: str) -> DataFrame:
    """Return the latest version per business, or per business and period. It may be a tombstone."""
    return first_per_group(
        versions, ["business_id", *period_columns], _latest_first_order()
    )


def get_active_records(versions: DataFrame) -> DataFrame:
    """Drop tombstones and return the rest as raw records with their ``src_order`` or ``update_id``."""
    return versions.filter("NOT removed").select(
        *LISTING_FIELDS, "src_order", "update_id"
    )


def get_current_records(raw_listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the record of every active business after applying all ``updates``, using one shuffle."""
    return get_active_records(
        get_latest_versions(
            listings_to_versions(raw_listings).union(updates_to_versions(updates))
        )
    )


def deduplicate_listings(
    raw_listings: DataFrame, stored_profiles: DataFrame
) -> DataFrame:
    """Keep each business's last valid listing in a profiled area. Rows with a null id are not deduplicated."""
    eligible_listings = lookup_join(
        filter_valid_listings(raw_listings),
        stored_profiles.select(*AREA_KEYS),
        AREA_KEYS,
        "left_semi",
    )
    latest_listings = get_latest_versions(
        listings_to_versions(eligible_listings)
    ).select(*raw_listings.columns)
    return latest_listings.unionByName(eligible_listings.filter("business_id IS NULL"))


class ListingStore:
    """Merge-on-read store of listings, updated in numbered batches.

    A merge appends only the winning versions to a change log and never rewrites the large base
    table. Deletes are kept as tombstones so that a late, older update cannot restore a business.
    The base table's version is the id of the first batch that it does not contain.

    The base table is bucketed and sorted by business id. Joining it to a batch never shuffles it,
    and a small batch reads only the buckets and row groups that can contain its businesses.
    """

    def __init__(self, folder: Folder, buckets: int | None = None) -> None:
        self.base = BucketedSnapshotTable(
            folder / "base", VERSION_SCHEMA, "business_id", buckets
        )
        self.changes = BatchTable(folder / "changes", VERSION_SCHEMA)
        self.unusable = BatchTable(folder / "unusable", LISTING_UPDATES_SCHEMA)

    def start_from(self, raw_listings: DataFrame) -> None:
        """Initialize the base table with each business's last listing, unless already initialized."""
        if not self.base.is_complete():
            self.base.replace(
                self.base.in_buckets(
                    get_latest_versions(listings_to_versions(raw_listings))
                )
            )

    def merge(
        self, updates: DataFrame, batch_id: int, recall: Sequence[str] = ()
    ) -> DataFrame | None:
        """Merge a batch of updates. Replaying them is idempotent, even under a different batch id.

        If ``recall`` names any fields, return the change set: the winning versions, flagged ``is_new``,
        and the versions they supersede, in which listing fields outside ``recall`` are null.
        """
        incoming = materialize(get_latest_versions(updates_to_versions(updates)))
        existing = self._versions_of(incoming, batch_id).select(
            "business_id", "removed", *RECENCY_COLUMNS, *recall
        )
        if recall:
            change_set = materialize(_find_superseding_versions(incoming, existing))
        else:
            # Initial records never take precedence over an update, so the base scan can skip them all.
            change_set = _find_superseding_versions(
                incoming, existing.filter("update_id IS NOT NULL")
            )
        run_concurrently(
            updates.sparkSession,
            lambda: self.changes.append(
                change_set.filter("is_new").drop("is_new"), batch_id
            ),
            lambda: self.unusable.append(
                updates.filter(f"NOT ({IS_VALID_UPDATE})"), batch_id
            ),
        )
        return change_set if recall else None

    def superseded_by(
        self, batch_id: int, change_set: DataFrame | None = None
    ) -> DataFrame:
        """Return the versions that were current until the given merged batch replaced them.

        Pass the result of the batch's ``merge`` as ``change_set`` to avoid a second lookup in the store.
        """
        if change_set is not None:
            return change_set.filter("NOT is_new").drop("is_new")
        return get_latest_versions(
            self._versions_of(
                self.changes.read(range(batch_id, batch_id + 1)), batch_id
            )
        )

    def records(self) -> DataFrame:
        """Return the current record of every active business."""
        return get_active_records(self._current())

    def compact(self) -> None:
        """Compact the change log into the base table to keep later merges and reads fast."""
        if self.next_batch() > self.base.version():
            self.base.replace(self._current(), self.next_batch())

    def next_batch(self) -> int:
        """Return the batch id that follows the last merged batch."""
        return max(self.changes.batches(), default=-1) + 1

    def _log(self, before_batch_id: int) -> DataFrame:
        return self.changes.read(range(self.base.version(), before_batch_id))

    def _versions_of(
        self, stored_businesses: DataFrame, before_batch_id: int
    ) -> DataFrame:
        """Look up the businesses' versions in the base table and in batches before ``before_batch_id``."""
        ids = stored_businesses.select("business_id")
        base = self.base.read()
        change_log = self._log(before_batch_id)
        if len(id_rows := ids.take(MAX_FILTER_IDS + 1)) <= MAX_FILTER_IDS:
            return base.unionByName(change_log).filter(
                F.col("business_id").isin([row.business_id for row in id_rows])
            )
        return base.join(ids, "business_id", "left_semi").unionByName(
            change_log.join(ids, "business_id", "left_semi")
        )

    def _current(self) -> DataFrame:
        change_log = self._log(self.next_batch())
        unchanged = self.base.read().join(
            change_log.select("business_id"), "business_id", "left_anti"
        )
        return unchanged.unionByName(
            self.base.in_buckets(get_latest_versions(change_log))
        )


def _latest_first_order() -> list[Column]:
    return [F.desc(name) for name in RECENCY_COLUMNS]


def _find_superseding_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each business's single incoming version and its latest existing version, if any.

    Businesses whose existing version is at least as recent are omitted. Each window partition holds
    at most one version per batch, no matter how often the business was updated.
    """
    versions = incoming.withColumn("is_new", F.lit(True)).unionByName(
        existing.withColumn("is_new", F.lit(False)), allowMissingColumns=True
    )
    window = Window.partitionBy("business_id").orderBy(*_latest_first_order(), "is_new")
    ranked_versions = versions.withColumns(
        {"place": F.row_number().over(window), "wins": F.first("is_new").over(window)}
    )
    return ranked_versions.filter("wins AND place <= 2").drop("place", "wins")
