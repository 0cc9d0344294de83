"""Clean business listings: validate postal codes, assign one city per code, normalize states and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.text import (
    is_numeric,
    is_sentinel,
    normalize_state,
    pad_postal_code,
    split_categories,
)
from gapscout.operators.guards import require_not_null
from gapscout.operators.joins import lookup_join
from gapscout.schemas import AREA_KEYS, FEATURE_COLUMNS


def has_valid_code() -> Column:
    """Check whether a raw listing's padded postal code is numeric and not a sentinel value."""
    postal_code = pad_postal_code("postal_code")
    return is_numeric(postal_code) & ~is_sentinel(postal_code)


def normalize_listing_fields(raw_listings: DataFrame) -> DataFrame:
    """Normalize each listing's state, stars and postal code. City and categories are unchanged."""
    return raw_listings.withColumns(
        {
            "state": normalize_state("state"),
            "stars": F.expr("nanvl(stars, NULL)"),
            "postal_code": pad_postal_code("postal_code"),
        }
    )


def filter_valid_listings(raw_listings: DataFrame) -> DataFrame:
    """Return normalized listings with a valid postal code and a non-null review count. Duplicates are kept.

    The transformation is stateless, so it also works on streaming DataFrames.
    """
    return normalize_listing_fields(
        raw_listings.filter(has_valid_code()).filter("review_count IS NOT NULL")
    )


def find_missing_review_counts(raw_listings: DataFrame) -> DataFrame:
    """Return the raw listings that are rejected only because their review count is null."""
    return raw_listings.filter("review_count IS NULL").filter(has_valid_code())


def clean(raw_listings: DataFrame, stored_city_map: DataFrame) -> DataFrame:
    """Return valid listings with categories as an array and the postal code's consensus city, or null if none."""
    listings = filter_valid_listings(raw_listings)
    city_lookup = stored_city_map.selectExpr("postal_code", "city_consensus AS city")
    with_city = lookup_join(listings.drop("city"), city_lookup, ["postal_code"], "left")
    return with_city.withColumn("categories", split_categories("categories")).select(
        *listings.columns
    )


def with_area_profile(listings: DataFrame, stored_profiles: DataFrame) -> DataFrame:
    """Enrich listings with their area's profile features, dropping listings without a matching profile."""
    joined = lookup_join(listings, stored_profiles, AREA_KEYS)
    return require_not_null(joined, AREA_KEYS).select(
        *listings.columns, *FEATURE_COLUMNS
    )
