"""Check that jobs match their reference SQL, where available, on typical and edge-case data."""

import pytest

from gapscout import statements
from gapscout.jobs import discover_jobs
from tests.support import assert_same_rows, expected, run_jobs, write_tables

JOBS_WITH_SQL = [name for name in discover_jobs() if name in statements.available()]


@pytest.fixture(scope="module")
def results(spark, data_dir, request):
    """Run only the jobs whose tests were selected and return their results by job name."""
    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_job_returns_what_its_statement_says
    ]
    return run_jobs(
        spark,
        data_dir,
        dict.fromkeys(
            item.callspec.params["name"] for item in reversed(selected_tests)
        ),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_returns_what_its_statement_says(results, data_dir, name):
    expected_table = expected(name, data_dir)
    assert expected_table.num_rows > 0
    assert_same_rows(results[name].result(), expected_table)


def test_results_do_not_depend_on_partitioning(spark, awkward_dir, many_partitions):
    order_sensitive_jobs = [
        "ingest_listing_files",
        "ingest_income_files",
        "strict_listing_load",
        "city_votes",
        "weight_sensitivity",
        "state_level_marts",
        "leading_competitors",
        "upsert_listings",
    ]
    for name, future in run_jobs(spark, awkward_dir, order_sensitive_jobs).items():
        assert_same_rows(future.result(), expected(name, awkward_dir))


def test_results_match_with_broadcast_joins_disabled(spark, awkward_dir, configure):
    threshold_keys = (
        "sql.autoBroadcastJoinThreshold",
        "gapscout.broadcast.lookupBytes",
        "gapscout.broadcast.summaryRows",
    )
    configure({f"spark.{key}": 0 for key in threshold_keys})
    jobs_with_joins = [
        "join_listings_to_areas",
        "read_income_files",
        "strict_listing_load",
        "stream_competitor_alerts",
        "repeated_business_ids",
        "group_catalog_check",
        "comparable_anchors",
        "top_areas_per_label",
        "city_alias_groups",
        "upsert_listings",
    ]
    for name, future in run_jobs(spark, awkward_dir, jobs_with_joins).items():
        assert_same_rows(future.result(), expected(name, awkward_dir))


def test_jobs_handle_empty_tables(spark, tmp_path):
    empty_dir = write_tables(tmp_path)
    job_names = [
        "listing_funnel",
        "read_income_files",
        "score_breakdown",
        "configured_group_marts",
        "stream_listing_files",
    ]
    for name, future in run_jobs(spark, empty_dir, job_names).items():
        assert_same_rows(future.result(), expected(name, empty_dir))
