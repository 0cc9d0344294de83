"""Tests for opportunity scoring: hand-computed results on a small market, and query plan checks."""

import math

import pytest

from gapscout import schemas
from gapscout.cleaning.listings import filter_valid_listings
from gapscout.cleaning.profiles import build_area_profiles
from gapscout.scoring.groups import (
    MAX_INLINE_LABELS,
    iter_group_batches,
    matching_groups,
    explode_groups,
)
from gapscout.scoring.labels import find_top_areas_per_label, count_label_pairs
from gapscout.scoring.market import build_market_from_raw
from gapscout.scoring.model import OpportunityModel
from gapscout.scoring.queries import comparable_anchors
from gapscout.scoring.sensitivity import build_weight_grid
from gapscout.scoring.shortlists import find_nearest_anchors
from gapscout.scoring.tallies import supply_by_area, aggregate_supply
from gapscout.settings import DEFAULT_GROUPS, Settings, Weights
from gapscout.sources.inputs import Inputs
from tests.support import (
    assert_same_rows,
    expected,
    make_df,
    listings,
    physical_plan,
    collect_sorted,
    count_largest_sort_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def market(spark):
    """Build a market of three areas that differ only in population. Shops rate highest in the largest; the smallest has none."""
    income_rows = [
        (code, "QB", 1, 10, population, 0)
        for code, population in [(1, 9), (2, 99), (3, 999)]
    ]
    raw_df = listings(
        spark,
        {"postal_code": "1", "categories": "Florists"},
        {"postal_code": "2", "stars": 2.0},
        {"postal_code": "3", "stars": 5.0},
    )
    return build_market_from_raw(
        raw_df,
        build_area_profiles(make_df(spark, income_rows, schemas.RAW_INCOME_SCHEMA)),
        DEFAULT_GROUPS,
    )


@pytest.fixture(scope="module")
def model(market):
    return OpportunityModel(market)


@pytest.fixture(scope="module")
def many_areas(spark):
    """Return raw listings and profiles for 2,000 areas, including duplicate listings and null fields."""
    codes = range(1, 2001)
    income_rows = [
        (code, "QB", stub, 1 + code * stub % 89, 100 + code, code % 37)
        for code in codes
        for stub in (1, 2)
    ]
    valid_rows = [
        {
            "postal_code": str(code),
            "review_count": code * 7 % 499,
            "categories": "Bars, Food",
        }
        for code in codes
    ]
    rows_with_nulls = [
        valid_rows[0] | {field: None}
        for field in ("business_id", "postal_code", "state", "stars", "categories")
    ]
    return listings(
        spark, *valid_rows, *valid_rows[:50], *rows_with_nulls
    ), build_area_profiles(make_df(spark, income_rows, schemas.RAW_INCOME_SCHEMA))


def test_scores_match_hand_computed_values(model):
    small, medium, large = model.scores.orderBy("postal_code").collect()
    assert large.success_threshold == pytest.approx((2 + 0.95 * 3) * math.log(10))
    assert [area.is_anchor for area in (small, medium, large)] == [False, False, True]
    assert [area.similarity_score for area in (small, medium, large)] == pytest.approx(
        [-1, -1, 1]
    )
    assert small.opportunity_score == pytest.approx(0.25)
    assert medium.opportunity_score == pytest.approx(0.15 / 2)
    assert large.opportunity_score == pytest.approx(
        1 - 0.25 * math.log1p(1 / 999) / math.log1p(1 / 99)
    )


def test_groups_without_supply_have_no_mart(market, model):
    assert market.supply().count() == 3 * len(DEFAULT_GROUPS)
    assert set(collect_sorted(model.mart(), "category_group")) == {("shopping",)}


def test_settings_override_anchor_quantile_and_weights(market):
    scores_df = OpportunityModel.of(
        market, Settings(anchor_quantile=0, weights=Weights(0, 0, 1))
    ).scores
    areas = scores_df.orderBy("postal_code").collect()
    assert [area.is_anchor for area in areas] == [False, True, True]
    assert [area.opportunity_score for area in areas] == pytest.approx([0, 0.5, 1])


def test_supply_is_aggregated_per_postal_code_across_profiled_states(spark):
    income_rows = [
        (10001, "QB", 1, 10, 10, 0),
        (10001, "XC", 1, 10, 20, 0),
        (10001, "JH", 1, 0, 30, 0),
    ]
    raw_df = listings(
        spark,
        {},
        {"state": "XC"},
        {"state": "JH"},
        {"state": "ZZ"},
        {"business_id": None},
    )
    market = build_market_from_raw(
        raw_df,
        build_area_profiles(make_df(spark, income_rows, schemas.RAW_INCOME_SCHEMA)),
        DEFAULT_GROUPS,
    )
    assert collect_sorted(
        market.supplied(), "state", "current_supply", "current_density"
    ) == [("QB", 3, 0.3), ("XC", 3, 0.15)]


@pytest.mark.parametrize("further_labels", [1, MAX_INLINE_LABELS])
def test_listing_counts_once_per_matching_group(spark, further_labels):
    groups = {
        "eat": ["Food", "Bars"],
        "it's": ["Bars", "A\\'é\""],
        "other": list(map(str, range(further_labels))),
    }
    raw_df = listings(
        spark,
        *(
            {"categories": text}
            for text in ("Food, Bars", "Fast Food, food", "A\\'é\"", None)
        )
    )
    exploded_df = explode_groups(filter_valid_listings(raw_df), groups)
    assert set(collect_sorted(exploded_df, "src_order", "category_group")) == {
        (0, "eat"),
        (0, "it's"),
        (2, "it's"),
    }
    assert exploded_df.count() == 3


def test_batches_cover_all_groups(spark):
    catalog_df = make_df(
        spark,
        [(slug, [slug]) for slug in "abcde"],
        "category_group string, labels array<string>",
    )
    assert ["".join(groups) for groups in iter_group_batches(catalog_df, 2)] == [
        "ab",
        "cd",
        "e",
    ]
    assert list(iter_group_batches(catalog_df.limit(0))) == [{}]


def test_label_pair_counts_include_all_pairs_from_long_lists(spark):
    raw_df = listings(
        spark,
        {"categories": "C, A, B, A,"},
        {"categories": "B, A"},
        {"categories": "A"},
    )
    assert collect_sorted(
        count_label_pairs(filter_valid_listings(raw_df), long_list=2)
    ) == [
        ("A", "B", 2, 3, 2, 2 / 3),
        ("A", "C", 1, 3, 1, 1 / 3),
        ("B", "C", 1, 2, 1, 1 / 2),
    ]


def test_weight_grid_entries_sum_to_one():
    weight_grid = build_weight_grid(Weights())
    assert len(set(weight_grid)) == 19 and Weights() in weight_grid
    assert [sum(weights) for weights in weight_grid] == pytest.approx([1] * 19)


def test_supply_is_partially_aggregated_before_single_shuffle(spark, sample_dir):
    valid_df = filter_valid_listings(Inputs(spark, sample_dir).listings())
    for supply_df in (
        supply_by_area(valid_df, DEFAULT_GROUPS),
        aggregate_supply(valid_df, matching_groups(DEFAULT_GROUPS)),
    ):
        _, pre_shuffle_plan = physical_plan(supply_df).split("Exchange")
        assert "partial_count" in pre_shuffle_plan
        assert "name#" not in pre_shuffle_plan and "city#" not in pre_shuffle_plan


def test_fitted_model_scores_without_shuffles_or_python_udfs(model):
    plan = physical_plan(model.mart())
    assert not any(
        operator in plan
        for operator in (" Exchange", "Window", "Python", "NestedLoop", "Cartesian")
    )


def test_top_areas_per_label_prunes_rows_before_sort(many_areas):
    raw_df, profiles_df = many_areas
    top_areas_df = find_top_areas_per_label(filter_valid_listings(raw_df), profiles_df)
    ranked_df = OpportunityModel(
        build_market_from_raw(raw_df, profiles_df, {"Bars": ["Bars"], "Food": ["Food"]})
    ).ranked()
    expected_rows = collect_sorted(
        ranked_df.filter("score_rank <= 10"),
        "category_group",
        "score_rank",
        "postal_code",
    )
    assert (
        collect_sorted(top_areas_df, "label", "score_rank", "postal_code")
        == expected_rows
    )
    assert 20 <= count_largest_sort_rows(top_areas_df) < 400


def test_nearest_anchors_plan_has_bounded_constraint_count(model):
    nearest_df = find_nearest_anchors(model)
    assert (
        nearest_df._jdf.queryExecution().analyzed().child().constraints().size() < 200
    )
    assert collect_sorted(nearest_df, "postal_code", "anchor_postal_code") == [
        ("00001", "00003"),
        ("00002", "00003"),
    ]


def test_top_n_ranking_is_prefix_of_full_ranking(many_areas):
    model = OpportunityModel(
        build_market_from_raw(*many_areas, {"bars": ["Bars"]}), quantiles=[0.5]
    )
    columns = ("score_rank", "is_anchor", "postal_code")
    top_rows = sorted(
        collect_sorted(
            model.ranked("is_anchor", top=10, among="NOT is_anchor"), *columns
        )
    )
    assert (
        top_rows
        == sorted(collect_sorted(model.ranked("is_anchor"), *columns))[: len(top_rows)]
    )
    assert (
        10 <= sum(not is_anchor for _, is_anchor, _ in top_rows) < len(top_rows) < 400
    )


def test_comparable_anchors_prunes_pairs_before_sort(spark, many_areas, tmp_path):
    income_rows = [
        (code, "QB", 1, 10, 100 + code % 701, code % 701 % 37)
        for code in range(1, 2001)
    ]
    data_dir = write_tables(
        tmp_path,
        listings=many_areas[0].toArrow().to_pylist(),
        income_brackets=income_rows,
    )
    result_df = comparable_anchors(spark, data_dir)
    expected_table = expected("comparable_anchors", data_dir)
    assert_same_rows(result_df, expected_table)
    assert (
        0
        < expected_table.num_rows
        <= count_largest_sort_rows(result_df)
        < 5 * expected_table.num_rows
    )
