"""Audits of listings that are dropped, duplicated or modified between the raw input and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.cleaning.listings import normalize_listing_fields
from gapscout.functions.text import (
    is_numeric,
    is_sentinel,
    normalize_city,
    split_categories,
)
from gapscout.operators.joins import lookup_join
from gapscout.runtime import materialize
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.groups import matching_groups
from gapscout.settings import Groups

# Possible outcomes for a raw listing, in evaluation order.
LISTING_OUTCOMES = (
    "null_code",
    "sentinel_code",
    "non_numeric_code",
    "null_review_count",
    "no_profile",
    "state_mismatch",
    "no_group",
    "null_business_id",
    "supply",
)


def count_listing_outcomes(
    raw_listings: DataFrame, profiles: DataFrame, groups: Groups
) -> DataFrame:
    """Count raw listings by outcome: the first drop reason that applies, otherwise ``supply``.

    Row-level outcomes are pre-aggregated by area, so only the counts are joined to the profiles.
    """
    postal_code = F.col("postal_code")
    cleaning_outcome = (
        F.when(postal_code.isNull(), "null_code")
        .when(is_sentinel(postal_code), "sentinel_code")
        .when(~is_numeric(postal_code), "non_numeric_code")
        .when(F.isnull("review_count"), "null_review_count")
        .alias("in_cleaning")
    )
    scoring_outcome = (
        F.when(F.size(matching_groups(groups)) == 0, "no_group")
        .when(F.isnull("business_id"), "null_business_id")
        .otherwise("supply")
        .alias("in_scoring")
    )
    counts = (
        normalize_listing_fields(raw_listings)
        .groupBy(*AREA_KEYS, cleaning_outcome, scoring_outcome)
        .count()
    )
    joined = counts.join(
        profiles.selectExpr(*AREA_KEYS, "true AS known_area"), list(AREA_KEYS), "left"
    )
    outcomes = _with_known_code(joined, profiles).selectExpr(
        """CASE WHEN in_cleaning IS NOT NULL THEN in_cleaning
                WHEN known_code IS NULL THEN 'no_profile'
                WHEN known_area IS NULL THEN 'state_mismatch'
                ELSE in_scoring END AS fate""",
        "count",
    )
    totals = outcomes.selectExpr(
        "sum(count) AS total",
        *(
            f"nvl(sum(count) FILTER (WHERE fate = '{name}'), 0) AS {name}"
            for name in LISTING_OUTCOMES
        ),
    )
    return totals.unpivot("total", LISTING_OUTCOMES, "fate", "row_count").selectExpr(
        "fate", "row_count", "nvl(row_count / total, 0D) AS row_share"
    )


def compare_join_coverage(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return every area that has clean listings or a profile, with its join ``status``."""
    listing_counts = listings.filter("state IS NOT NULL").groupBy(*AREA_KEYS).count()
    joined = listing_counts.join(
        profiles.selectExpr(*AREA_KEYS, "total_individuals", "true AS known_area"),
        list(AREA_KEYS),
        "full",
    )
    return _with_known_code(joined, profiles).selectExpr(
        *AREA_KEYS,
        "nvl(count, 0) AS listing_count",
        "total_individuals",
        """CASE WHEN count IS NULL THEN 'no_listings'
                WHEN known_area THEN 'matched'
                WHEN known_code THEN 'other_state'
                ELSE 'no_profile' END AS status""",
    )


def find_duplicate_businesses(listings: DataFrame) -> DataFrame:
    """Return business ids with multiple clean listings, with counts of distinct versions and postal codes.

    The small set of duplicate ids is computed first, so full rows are shuffled only for those ids.
    City is excluded when comparing versions because cleaning derives it from the postal code.
    """
    listings_with_id = listings.filter("business_id IS NOT NULL")
    duplicate_ids = materialize(
        listings_with_id.groupBy("business_id")
        .count()
        .filter("count > 1")
        .select("business_id")
    )
    versions = (
        lookup_join(listings_with_id, duplicate_ids, ["business_id"], "left_semi")
        .withColumn("categories", split_categories("categories"))
        .groupBy(
            "business_id",
            "name",
            "state",
            "stars",
            "review_count",
            "categories",
            "postal_code",
        )
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(src_order) AS earliest"),
            F.expr("max(src_order) AS latest"),
        )
    )
    return versions.groupBy("business_id").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("count(*) AS version_count"),
        F.expr("count(DISTINCT postal_code) AS postal_code_count"),
        F.expr("min(earliest) AS first_src_order"),
        F.expr("max(latest) AS last_src_order"),
    )


def find_city_corrections(listings: DataFrame, stored_city_map: DataFrame) -> DataFrame:
    """Return the city names that the city map overwrites, with the edit distance to each replacement."""
    entered_city = F.coalesce(normalize_city("city"), F.lit("")).alias("entered_city")
    spelling_counts = listings.groupBy("postal_code", entered_city).agg(
        F.count("*").alias("listing_count")
    )
    return (
        lookup_join(spelling_counts, stored_city_map, ["postal_code"])
        .filter("entered_city != city_consensus")
        .selectExpr(
            "postal_code",
            "entered_city",
            "city_consensus",
            "listing_count",
            "levenshtein(entered_city, city_consensus) AS edit_distance",
        )
    )


def _with_known_code(areas: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``known_code``: true if any state has a profile for the postal code, else null."""
    return areas.join(
        profiles.selectExpr("postal_code", "true AS known_code").distinct(),
        "postal_code",
        "left",
    )
