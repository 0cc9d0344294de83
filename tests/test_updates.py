"""Tests for upserting listing updates and income releases, including late, duplicate and out-of-order input."""

import pytest
from pyspark.sql import functions as F

from gapscout import schemas
from gapscout.cleaning.profiles import build_area_profiles
from gapscout.runtime import materialize
from gapscout.sources.inputs import Inputs
from gapscout.sources.tables import SnapshotTable
from gapscout.updates.records import (
    MAX_FILTER_IDS,
    ListingStore,
    get_current_records,
    deduplicate_listings,
)
from gapscout.updates.refresh import current_city_map
from gapscout.updates.releases import upsert_profiles
from tests.support import (
    expected,
    files_in,
    make_df,
    listings,
    physical_plan,
    collect_sorted,
    update,
    updates,
)


@pytest.fixture
def store(spark, folder):
    store = ListingStore(folder)
    store.start_from(
        listings(spark, {"name": "first"}, {"name": "last"}, {"business_id": None})
    )
    return store


def test_merge_keeps_latest_change_regardless_of_arrival_order(spark, store):
    assert collect_sorted(store.records(), "name", "src_order", "update_id") == [
        ("last", 1, None)
    ]
    base_files = files_in(store.base.folder)
    store.merge(
        updates(spark, update(1, day=5, name="tied"), update(2, day=5, name=None)), 0
    )
    store.merge(updates(spark, update(3, day=4, name="late")), 1)
    assert collect_sorted(store.records(), "name", "src_order", "update_id") == [
        (None, None, 2)
    ]
    assert files_in(store.base.folder) == base_files


def test_tombstone_survives_compaction_until_newer_update(spark, store):
    store.merge(updates(spark, update(1, day=5, removed=True)), 0)
    store.compact()
    store.merge(updates(spark, update(2, day=4)), 1)
    assert store.records().isEmpty()
    store.merge(updates(spark, update(3, day=6, removed=None)), 2)
    assert collect_sorted(store.records(), "update_id") == [(3,)]


def test_merge_is_idempotent(spark, store):
    batch_df = updates(
        spark, update(1, day=1), update(1, day=1), update(2, day=1, business_id="new")
    )
    for batch_id in (0, 0, 1):
        store.merge(batch_df, batch_id)
    assert (
        collect_sorted(store.records(), "update_id")
        == collect_sorted(store.changes.read(), "update_id")
        == [(1,), (2,)]
    )


def test_invalid_updates_are_quarantined(spark, store):
    store.merge(
        updates(
            spark, update(1, day=1, changed_at=None), update(2, day=1, business_id=None)
        ),
        0,
    )
    assert collect_sorted(store.unusable.read(), "update_id") == [(1,), (2,)]
    assert collect_sorted(store.records(), "name") == [("last",)]


def test_city_vote_tie_prefers_base_records_over_updates(spark):
    base_df = listings(spark, {"src_order": 2**63 - 1, "city": "Zell"})
    updates_df = updates(spark, update(-(2**63), day=1, business_id="new", city="Alt"))
    assert collect_sorted(
        current_city_map(get_current_records(base_df, updates_df))
    ) == [("10001", "ZELL")]


def test_profile_upsert_replaces_entire_rows_and_is_idempotent(spark, folder):
    def make_profiles(*rows):
        income_rows = [
            (code, "QB", bracket, returns, 10, 0) for code, bracket, returns in rows
        ]
        return build_area_profiles(
            make_df(spark, income_rows, schemas.RAW_INCOME_SCHEMA)
        )

    table = SnapshotTable(folder)
    table.replace(make_profiles((1, 1, 10), (2, 1, 10), (3, 1, 10)))
    new_release_df = make_profiles((2, 1, 30), (2, 2, 10), (3, 1, 0), (4, 1, 10))
    assert collect_sorted(
        upsert_profiles(table, new_release_df),
        "postal_code",
        "status",
        "ratio_under_25k",
        "share_shift",
    ) == [
        ("00001", "carried", 1, None),
        ("00002", "updated", 0.75, 0.25),
        ("00003", "updated", None, None),
        ("00004", "inserted", 1, None),
    ]
    rows_after_first_upsert = collect_sorted(table.read())
    upsert_profiles(table, new_release_df)
    assert collect_sorted(table.read()) == rows_after_first_upsert


def test_small_batch_prunes_buckets_and_large_batch_does_not_shuffle_base(
    spark, folder, many_partitions
):
    batch_size = MAX_FILTER_IDS + 1
    store = ListingStore(folder, buckets=8)
    store.start_from(
        listings(spark, *({"business_id": f"b{n}"} for n in range(2 * batch_size)))
    )
    store.merge(updates(spark, update(0, day=1, business_id="b7")), 0)
    assert collect_sorted(store.superseded_by(0), "src_order") == [(7,)]
    plan = physical_plan(store.superseded_by(0))
    assert (
        "SelectedBucketsCount: 1 out of 8" in plan and "EqualTo(business_id,b7)" in plan
    )

    store.merge(
        updates(
            spark,
            *(update(n + 1, day=2, business_id=f"b{n}") for n in range(batch_size)),
        ),
        1,
    )
    assert collect_sorted(
        store.superseded_by(1).agg(F.count("src_order"), F.count("update_id"))
    ) == [(batch_size - 1, 1)]
    base_plan_parts = (
        physical_plan(store.superseded_by(1))
        .partition("SortMergeJoin")[2]
        .partition("Bucketed: true")
    )
    assert base_plan_parts[1] and "Exchange" not in base_plan_parts[0]


def test_deduplication_retains_every_business_that_joins_to_an_area(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    deduplicated_df = deduplicate_listings(
        inputs.listings(), materialize(build_area_profiles(inputs.income_brackets()))
    )
    actual_ids = (
        deduplicated_df.filter("business_id IS NOT NULL")
        .toArrow()["business_id"]
        .to_pylist()
    )
    joined_ids = expected("join_listings_to_areas", awkward_dir)["business_id"]
    assert sorted(actual_ids) == sorted(joined_ids.drop_null().unique().to_pylist())


def test_repeated_compaction_leaves_one_record_per_business(spark, store):
    for batch_id in range(3):
        store.merge(
            updates(
                spark,
                update(batch_id, day=batch_id),
                update(batch_id + 10, day=0, business_id=f"{batch_id}"),
            ),
            batch_id,
        )
        store.compact()
    assert collect_sorted(store.base.read(), "business_id", "update_id") == [
        ("0", 10),
        ("1", 11),
        ("2", 12),
        ("b", 2),
    ]
