"""Test the cleaning rules on inputs small enough to verify by hand."""

from gapscout import schemas
from gapscout.cleaning.cities import city_map
from gapscout.cleaning.listings import (
    clean,
    find_missing_review_counts,
    filter_valid_listings,
    with_area_profile,
)
from gapscout.cleaning.profiles import build_area_profiles
from gapscout.sources.inputs import Inputs
from tests.support import make_df, listings, physical_plan, collect_sorted


def profiles(spark, *rows):
    return build_area_profiles(make_df(spark, rows, schemas.RAW_INCOME_SCHEMA))


def test_city_map_picks_most_frequent_city_and_breaks_ties_by_first_seen(spark):
    cities_by_code = {
        "10001": ["Orva", "esk", " ESK"],
        "10002": ["Zell", "Alt", "Alt", "Zell"],
        "10003": [None, "?", "Ul"],
    }
    raw_df = listings(
        spark,
        *(
            {"postal_code": code, "city": city}
            for code in cities_by_code
            for city in cities_by_code[code]
        )
    )
    assert collect_sorted(city_map(raw_df)) == [
        ("10001", "ESK"),
        ("10002", "ZELL"),
        ("10003", "UL"),
    ]


def test_city_map_can_include_postal_codes_of_invalid_listings(spark):
    raw_df = listings(
        spark,
        *(
            {"postal_code": code}
            for code in ("501", " 10001", "Q2Z 8U0", "", "99999", None)
        )
    )
    assert collect_sorted(city_map(raw_df), "postal_code") == [
        ("00501",),
        ("10001",),
        ("Q2Z 8U0",),
    ]
    assert collect_sorted(filter_valid_listings(raw_df), "postal_code") == [("00501",)]


def test_unmatched_postal_code_does_not_fall_back_to_raw_city(spark):
    cities_df = make_df(
        spark, [("10001", "ORVA")], "postal_code string, city_consensus string"
    )
    cleaned_df = clean(listings(spark, {}, {"postal_code": "10002"}), cities_df)
    assert collect_sorted(cleaned_df, "src_order", "city") == [(0, "ORVA"), (1, None)]


def test_missing_review_count_is_reported_only_for_otherwise_valid_listings(spark):
    raw_df = listings(
        spark, {}, {"review_count": None}, {"review_count": None, "postal_code": "x"}
    )
    assert collect_sorted(filter_valid_listings(raw_df), "src_order") == [(0,)]
    assert collect_sorted(find_missing_review_counts(raw_df), "src_order") == [(1,)]


def test_duplicate_brackets_are_averaged_and_population_sums_all_rows(spark):
    rows = [
        (1, 10, 20, 5),
        (1, 50, 40, 20),
        (6, 10, 0, 10),
        (None, 99, 7, 1),
        (7, 99, 1000, 1),
    ]
    assert collect_sorted(profiles(spark, *((501, "QB", *row) for row in rows))) == [
        ("00501", "QB", *(0.75, 0, 0, 0, 0, 0.25), *(0.75, 0, 0, 0, 0, 0), 67)
    ]


def test_profile_requires_valid_area_and_marriage_rate_but_allows_zero_returns(spark):
    invalid_area_rows = [
        (0, "QB", 1, 1, 1, 0),
        (99999, "QB", 1, 1, 1, 0),
        (None, "QB", 1, 1, 1, 0),
        (1, None, 1, 1, 1, 0),
    ]
    profiles_df = profiles(
        spark, *invalid_area_rows, (2, "QB", 1, 10, 0, 0), (3, "QB", 1, 0, 10, 0)
    )
    assert collect_sorted(profiles_df, "postal_code", "ratio_under_25k") == [
        ("00003", None)
    ]


def test_join_key_is_normalized_only_on_listing_side(spark):
    raw_df = listings(spark, {"state": " qb "}, {"state": "xc"}, {"state": None})
    profiles_df = profiles(
        spark, (10001, "QB", 1, 1, 20, 0), (10001, "xc", 1, 1, 30, 0)
    )
    assert collect_sorted(
        with_area_profile(filter_valid_listings(raw_df), profiles_df),
        "state",
        "total_individuals",
    ) == [("QB", 20)]


def test_area_profiles_use_single_shuffle(spark, sample_dir):
    assert (
        physical_plan(
            build_area_profiles(Inputs(spark, sample_dir).income_brackets())
        ).count("Exchange")
        == 1
    )
