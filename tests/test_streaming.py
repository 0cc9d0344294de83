"""Tests for streaming output after each micro-batch, and recovery from a crash between sink write and checkpoint commit."""

import json
import math
import os
import time
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from gapscout import schemas
from gapscout.cleaning.profiles import build_area_profiles
from gapscout.sources.raw_files import stream_lines
from gapscout.sources.tables import Table
from gapscout.streaming.activity import CompetitorAlerts, WeeklyActivity
from gapscout.streaming.listings import ListingIngestion, LiveCityMap
from gapscout.streaming.supply import LiveShortlist, LiveSupply
from tests.support import (
    DEFAULT_LISTING,
    BASE_TIMESTAMP,
    make_df,
    listings,
    collect_sorted,
    update,
    updates,
    write_files,
)


def delete_checkpoint_commit(job, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash after the sink write, so the batch is reprocessed."""
    commits_dir = Path(job.folder.path, "progress", "commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_each_file_is_staged_exactly_once(spark, folder):
    cities_table = Table(folder / "cities")
    cities_table.replace(
        make_df(spark, [("10001", "ORVA")], "postal_code string, city_consensus string")
    )
    # The truncated line is synthetic test data.
    input_dir = write_files(
        folder / "inbox",
        {"a": [json.dumps(DEFAULT_LISTING), json.dumps(DEFAULT_LISTING), '{"cut']},
    )
    job = ListingIngestion(folder, cities_table)
    job.catch_up(stream_lines(input_dir))
    delete_checkpoint_commit(job, 0)

    write_files(input_dir, {"b": [json.dumps(DEFAULT_LISTING | {"postal_code": "2"})]})
    job = ListingIngestion(folder, cities_table)
    job.catch_up(stream_lines(input_dir))
    assert collect_sorted(job.read(), "postal_code", "city") == [
        ("00002", None),
        ("10001", "ORVA"),
        ("10001", "ORVA"),
    ]
    assert collect_sorted(job.bad_lines.read()) == [("a", '{"cut')]


def test_city_votes_count_once_and_ties_break_by_source_order(spark, folder):
    job = LiveCityMap(folder)
    job.replay(
        [
            listings(
                spark,
                {"city": "Esk"},
                {"city": "Esk"},
                {"city": "Orva"},
                {"postal_code": "2"},
            )
        ]
    )
    assert collect_sorted(job.read()) == [
        ("00002", "ESK", 1, 1),
        ("10001", "ESK", 2, 3),
    ]
    delete_checkpoint_commit(job, 0)

    LiveCityMap(folder).replay([listings(spark, {"city": "Orva", "src_order": -1})])
    assert collect_sorted(job.read()) == [
        ("00002", "ESK", 1, 1),
        ("10001", "ORVA", 2, 4),
    ]


def test_weekly_activity_counts_late_updates_and_ignores_duplicates(spark, folder):
    job = WeeklyActivity(folder)
    job.replay([updates(spark, update(1, day=0), update(2, day=364))])
    delete_checkpoint_commit(job, 0)

    late_update = update(3, day=6, received_at=BASE_TIMESTAMP + timedelta(days=400))
    WeeklyActivity(folder).replay([updates(spark, update(1, day=0), late_update)])
    weekly_counts = collect_sorted(
        job.read(), "week_start", "update_count", "late_count"
    )
    assert weekly_counts == [(date(2024, 1, 1), 2, 1), (date(2024, 12, 30), 1, 0)]


def test_update_in_watched_area_alerts_exactly_once(spark, folder):
    ranking_rows = [
        ("shopping", f"1000{rank}", "QB", rank, 1 / rank, 11) for rank in (1, 2, 3)
    ]
    key_schema = "category_group string, postal_code string, state string"
    job = CompetitorAlerts(folder)
    job.watch(
        make_df(
            spark,
            ranking_rows,
            f"{key_schema}, score_rank bigint, opportunity_score double, area_total bigint",
        )
    )
    job.replay(
        [
            updates(
                spark,
                update(1, 0),
                update(2, 0, removed=True),
                update(3, 0, postal_code="10003"),
            )
        ]
    )
    delete_checkpoint_commit(job, 0)

    CompetitorAlerts(folder).replay(
        [
            updates(
                spark, update(1, 0), update(4, 0, postal_code="10002", changed_at=None)
            )
        ]
    )
    assert collect_sorted(job.read(), "update_id", "score_rank") == [(1, 1), (4, 2)]


@pytest.mark.parametrize("compact_every", [1, 100])
def test_supply_reflects_relocations_and_deletes(spark, folder, compact_every):
    job = LiveSupply(folder, compact_every=compact_every)
    job.start_from(
        listings(
            spark,
            {"business_id": "moves"},
            {"business_id": "closes", "categories": "Bars"},
        )
    )
    job.replay([updates(spark, update(1, day=5, business_id="moves", postal_code="2"))])
    columns = ("category_group", "postal_code", "current_supply")
    assert collect_sorted(job.read(), *columns) == [
        ("bars_nightlife", "10001", 1),
        ("shopping", "00002", 1),
    ]
    assert job.store.base.version() == (compact_every == 1)
    delete_checkpoint_commit(job, 0)

    updates_df = updates(
        spark,
        update(2, day=1, business_id="moves"),
        update(3, day=1, business_id="closes", removed=True),
    )
    LiveSupply(folder).replay([updates_df])
    assert collect_sorted(job.read(), *columns) == [("shopping", "00002", 1)]


def test_corrected_outlier_rating_from_initial_load_does_not_affect_average(
    spark, folder
):
    job = LiveSupply(folder)
    job.start_from(listings(spark, {"business_id": "usual"}, {"stars": 1e300}))
    job.apply(updates(spark, update(1, day=1, stars=2.0)), 0)
    assert collect_sorted(job.read(), "current_supply", "avg_success") == [
        (2, pytest.approx(3 * math.log(10)))
    ]


def test_corrected_outlier_rating_from_update_does_not_affect_average(spark, folder):
    job = LiveSupply(folder)
    job.start_from(listings(spark, {"business_id": "usual"}))
    job.apply(updates(spark, update(1, day=1, stars=1e300)), 0)
    job.apply(updates(spark, update(2, day=2, stars=2.0)), 1)
    assert collect_sorted(job.read(), "current_supply", "avg_success") == [
        (2, pytest.approx(3 * math.log(10)))
    ]


def test_store_is_not_read_on_initial_load_and_read_once_by_later_batch(spark, folder):
    job = LiveSupply(folder)
    base_read_spy = job.store.base.read = Mock(wraps=job.store.base.read)
    job.start_from(listings(spark, {}))
    assert base_read_spy.call_count == 0
    assert collect_sorted(job.read(), "postal_code", "current_supply") == [("10001", 1)]

    job.apply(updates(spark, update(1, day=1, postal_code="2")), 0)
    base_read_spy.reset_mock()
    changes_read_spy = job.store.changes.read = Mock(wraps=job.store.changes.read)
    job.apply(updates(spark, update(2, day=2, postal_code="3")), 1)
    assert (base_read_spy.call_count, changes_read_spy.call_count) == (1, 1)
    assert collect_sorted(job.read(), "postal_code", "current_supply") == [("00003", 1)]


def test_retry_after_failed_aggregate_write_handles_late_duplicate_null_and_empty_updates(
    spark, folder
):
    LiveSupply(folder).start_from(
        listings(spark, {}, {}, {"business_id": None}, {"business_id": "blank"})
    )
    relocation = update(1, day=5, postal_code="2")
    invalid_updates = [
        update(2, day=6, business_id=None),
        update(3, day=6, changed_at=None),
    ]
    batches = [
        ([relocation, relocation, *invalid_updates], [("00002", 1), ("10001", 1)]),
        (
            [relocation, update(4, day=1, business_id="blank", categories=None)],
            [("00002", 1)],
        ),
        (
            [update(5, day=4), update(6, day=2, business_id="blank", state=None)],
            [("00002", 1), ("10001", 1)],
        ),
        ([], [("00002", 1), ("10001", 1)]),
    ]
    for batch_id, (rows, expected_supply) in enumerate(batches):
        failing_job = LiveSupply(folder)
        job = LiveSupply(folder)
        failing_job.tallies.replace = Mock(side_effect=InterruptedError)
        with pytest.raises(InterruptedError):
            failing_job.apply(updates(spark, *rows), batch_id)
        job.apply(updates(spark, *rows), batch_id)
        assert (
            collect_sorted(job.read(), "postal_code", "current_supply")
            == expected_supply
        )
    assert collect_sorted(job.store.changes.read(), "update_id", "name") == [
        (n, DEFAULT_LISTING["name"]) for n in (1, 4, 6)
    ]


def test_shortlist_is_complete_after_each_batch(spark, folder):
    profiles_table = Table(folder / "profiles")
    income_rows = [(code, "QB", 1, 10, 10**code, 0) for code in (1, 2, 3)]
    profiles_table.replace(
        build_area_profiles(make_df(spark, income_rows, schemas.RAW_INCOME_SCHEMA))
    )
    job = LiveShortlist(folder, profiles_table, length=2)
    job.supply.start_from(listings(spark, {"postal_code": "1"}))
    job.replay(
        [
            updates(
                spark, update(1, day=1, business_id="new", postal_code="2", stars=5.0)
            )
        ]
    )
    assert collect_sorted(job.read(), "score_rank", "postal_code") == [
        (1, "00002"),
        (2, "00001"),
    ]
    delete_checkpoint_commit(job, 0)

    job = LiveShortlist(folder, profiles_table, length=2)
    job.replay(
        [
            updates(
                spark, update(2, day=2, business_id="new", postal_code="3", stars=5.0)
            )
        ]
    )
    assert collect_sorted(
        job.read(), "score_rank", "postal_code", "current_supply"
    ) == [(1, "00003", 1), (2, "00001", 1)]


def test_new_file_with_old_mtime_is_staged_exactly_once(spark, folder):
    cities_table = Table(folder / "cities")
    cities_table.replace(
        make_df(spark, [], "postal_code string, city_consensus string")
    )
    input_dir = write_files(folder / "inbox", {"fresh": [json.dumps(DEFAULT_LISTING)]})
    job = ListingIngestion(folder, cities_table)
    job.catch_up(stream_lines(input_dir))

    write_files(
        input_dir, {"old": [json.dumps(DEFAULT_LISTING | {"business_id": "old"})]}
    )
    os.utime(Path(input_dir.path, "old"), (time.time() - 365 * 86_400,) * 2)
    for _ in range(2):
        job.catch_up(stream_lines(input_dir))
    assert collect_sorted(job.read(), "business_id") == [("b",), ("old",)]
