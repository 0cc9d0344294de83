"""Check jobs against hand-computed results on a small synthetic dataset.

The profiles differ only in population, so an area's similarity is 1 if it lies on the same side of
the mean population as the anchors, and -1 otherwise. Only area 00003 lies above that mean.
"""

from math import log, log1p

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.support import (
    DEFAULT_LISTING,
    assert_same_rows,
    run_jobs,
    update,
    write_tables,
)

INCOME = [
    *(
        (code, "QB", 1, 10, population, 0)
        for code, population in [(1, 99), (2, 9), (3, 999), (4, 9999)]
    ),
    (2, "XC", 1, 10, 9, 0),
    *[(5, "QB", 1, 0, 0, 0), (5, "QB", 1, None, 0, 0), (5, "QB", 9, 10, 10, 0)],
    *[(0, "QB", 1, 100, 100, 0), (99999, "QB", 1, 20, 20, 0)],
]
LISTINGS = [
    ("a", "1", {"stars": 2.0}),
    ("b", "2", {"stars": 3.0}),
    (
        "c",
        "2",
        {"stars": 3.0, "state": "XC", "city": "Eske", "categories": "Shopping, Bars"},
    ),
    ("d", "3", {"stars": 5.0, "city": "Orva"}),
    ("d", "3", {"stars": 5.0, "city": "Orva", "state": "ZZ"}),
    ("e", "2", {"state": "ZZ"}),
    ("f", "00004-1234", {}),
    ("g", "1", {"categories": "shopping;Food"}),
    (None, "1", {"stars": 2.0}),
    ("h", None, {}),
    ("i", "0", {}),
    ("j", "1", {"review_count": None}),
    ("k", "7", {}),
    ("a", "1", {"stars": 2.0}),
]
UPDATES = [
    update(1, 1, business_id="opens", postal_code="3"),
    update(2, 1, business_id="a", postal_code="3"),
    update(3, 1, business_id="opens and closes", postal_code="1"),
    update(4, 2, business_id="opens and closes", removed=True),
]


def scarcity(density):
    """Return the shopping score component for a per-capita supply, which ranges from 1/999 to 2/9."""
    return 0.25 * (log1p(2 / 9) - log1p(density)) / (log1p(2 / 9) - log1p(1 / 999))


# Shopping success is highest in 00003, which scores 1; both 00002 areas score 0. Bars exist only in 00002.
AREA_1_SHOPPING_SCORE = scarcity(2 / 99) + 0.15 / 2
FUNNEL_OUTCOMES = "null_code sentinel_code non_numeric_code null_review_count no_profile no_group null_business_id".split()

# Job name -> (optional category group filter, columns to compare, expected rows).
CASES = {
    "listing_funnel": (
        None,
        "fate row_count",
        [
            *((outcome, 1) for outcome in FUNNEL_OUTCOMES),
            ("state_mismatch", 2),
            ("supply", 5),
        ],
    ),
    "join_coverage": (
        None,
        "postal_code state listing_count status",
        [
            *[
                ("00001", "QB", 4, "matched"),
                ("00002", "QB", 1, "matched"),
                ("00002", "XC", 1, "matched"),
            ],
            *[
                ("00002", "ZZ", 1, "other_state"),
                ("00003", "QB", 1, "matched"),
                ("00003", "ZZ", 1, "other_state"),
            ],
            *[("00004", "QB", 0, "no_listings"), ("00007", "QB", 1, "no_profile")],
        ],
    ),
    "repeated_business_ids": (
        None,
        "business_id row_count version_count first_src_order last_src_order",
        [("a", 2, 1, 0, 13), ("d", 2, 2, 3, 4)],
    ),
    "city_corrections": (
        None,
        "postal_code entered_city city_consensus edit_distance",
        [("00002", "ESKE", "ESK", 1)],
    ),
    "income_area_audit": (
        None,
        "missing_brackets repeated_brackets stray_rows null_figure_rows empty_rows has_profile",
        [*[(5, 0, 0, 0, 0, True)] * 5, (5, 1, 1, 1, 2, False)],
    ),
    "state_total_reconciliation": (
        None,
        "state stated_returns pooled_returns area_returns coverage",
        [("QB", 100, 20, 40, 0.6), ("XC", None, 0, 10, None)],
    ),
    "recoverable_supply": (
        None,
        "postal_code state counted code_repairs state_repairs new_candidate",
        [
            *[("00002", "QB", 2, 0, 1, False), ("00002", "XC", 2, 0, 1, False)],
            *[("00003", "QB", 1, 0, 1, False), ("00004", "QB", 0, 1, 0, True)],
        ],
    ),
    "near_miss_labels": (
        None,
        "category_group item listing_count",
        [("restaurants_food", "shopping;Food", 1), ("shopping", "shopping;Food", 1)],
    ),
    "cross_state_supply": (
        "bars_nightlife",
        "state state_count pooled_supply own_supply pooled_density",
        [("QB", 2, 1, 0, 1 / 9), ("XC", 2, 1, 1, 1 / 9)],
    ),
    "city_level_marts": (
        "bars_nightlife",
        "state city area_count total_individuals current_supply opportunity_score",
        [
            ("QB", "ESK", 2, 108, 0, 0.85 + 0.15 * log(109 / 10) / log(1000 / 10)),
            ("XC", "ESK", 1, 9, 1, 0.6),
            ("QB", "ORVA", 1, 999, 0, 0.4),
        ],
    ),
    "unlisted_area_scores": (
        None,
        "category_group postal_code similarity_score opportunity_score",
        [
            ("shopping", "00004", 1, 0.6 + scarcity(0) + 0.15 * 1.5),
            ("bars_nightlife", "00004", -1, 0.25 + 0.15 * 1.5),
        ],
    ),
    "anchor_quantile_sweep": (
        "shopping",
        "anchor_percentile success_threshold anchor_count mean_score top_ten_kept",
        [
            (percentile, stars * log(10), 1, (1 + AREA_1_SHOPPING_SCORE) / 4, 4)
            for percentile, stars in [(80, 3.8), (90, 4.4), (95, 4.7), (99, 4.94)]
        ],
    ),
    "supply_rollup": (
        "bars_nightlife",
        "geo_level state city area_count unserved_areas supply total_individuals",
        [
            *[
                ("city", "QB", "ESK", 2, 2, 0, 108),
                ("city", "QB", "ORVA", 1, 1, 0, 999),
            ],
            *[("city", "XC", "ESK", 1, 0, 1, 9), ("state", "XC", None, 1, 0, 1, 9)],
            *[("state", "QB", None, 3, 3, 0, 1107), ("all", None, None, 4, 3, 1, 1116)],
        ],
    ),
    "best_group_per_area": (
        None,
        "postal_code best_group best_score best_supply second_score",
        [
            ("00001", "bars_nightlife", 0.925, 0, AREA_1_SHOPPING_SCORE),
            *[("00002", "bars_nightlife", 0.6, 1, 0)] * 2,
            ("00003", "shopping", 1, 1, 0.4),
        ],
    ),
    "score_backtest": (
        "shopping",
        "decile mean_score openings opening_rate",
        [
            (1, 1, 1, 1 / 999),
            (3, AREA_1_SHOPPING_SCORE, 0, 0),
            (6, 0, 0, 0),
            (8, 0, 0, 0),
        ],
    ),
    "similarity_factors": (
        "shopping",
        "postal_code strongest_part weakest_part weakest_feature",
        [
            *(
                (code, 0, -1, "total_individuals")
                for code in ("00001", "00002", "00002")
            ),
            ("00003", 1, 0, "marriage_ratio_100k_to_200k"),
        ],
    ),
    "deduplicated_rank_shifts": (
        "shopping",
        "postal_code old_score new_score new_rank",
        [
            ("00001", AREA_1_SHOPPING_SCORE, scarcity(1 / 99) + 0.15 / 2, 2),
            *[("00002", 0, 0, 3), ("00002", 0, 0, 4), ("00003", 1, 1, 1)],
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    listings = [
        DEFAULT_LISTING
        | {"src_order": src_order, "business_id": business_id, "postal_code": code}
        | overrides
        for src_order, (business_id, code, overrides) in enumerate(LISTINGS)
    ]
    tables = {
        "listings": listings,
        "income_brackets": INCOME,
        "listing_updates": UPDATES,
    }
    return run_jobs(
        spark, write_tables(tmp_path_factory.mktemp("by-hand"), **tables), CASES
    )


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_rows(results, name):
    group, columns, expected_rows = CASES[name]
    table = results[name].result()
    table = (
        table.filter(pc.field("category_group") == group) if group else table
    ).select(columns.split())
    schema = pa.schema(field.with_nullable(True) for field in table.schema)
    assert_same_rows(
        table, pa.table(list(map(list, zip(*expected_rows))), schema=schema)
    )
