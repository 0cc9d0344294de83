"""Audits of listings excluded from the marts by data entry errors, which can make an area look under-served."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.cleaning.listings import filter_valid_listings
from gapscout.cleaning.profiles import HAS_SHARES
from gapscout.functions.text import distinct_labels, pad_postal_code, strip
from gapscout.runtime import materialize
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.groups import matching_groups
from gapscout.settings import Groups


def count_recoverable(
    raw_listings: DataFrame, profiles: DataFrame, groups: Groups
) -> DataFrame:
    """Count current and recoverable supply for each group and area whose mart row would gain listings.

    ``counted`` is the current supply. ``code_repairs`` counts listings that only need whitespace or a ZIP+4
    suffix removed from their postal code. ``state_repairs`` counts listings whose postal code has no profile
    in the given state. Like supply in the marts, all three are aggregated by postal code, so an ambiguous
    state does not affect them. ``new_candidate`` flags areas that have no mart row yet but would get one
    from a repaired listing.
    """
    repaired_code = pad_postal_code(
        F.regexp_replace(strip("postal_code"), r"-[0-9]{4}\z", "")
    )
    repaired = raw_listings.withColumns(
        {
            "postal_code": repaired_code,
            "recoded": repaired_code != pad_postal_code("postal_code"),
        }
    )
    profiles = materialize(
        profiles.selectExpr(*AREA_KEYS, f"{HAS_SHARES} AS has_shares")
    )
    states_by_code = profiles.groupBy("postal_code").agg(
        F.collect_set("state").alias("states")
    )
    listing_counts = materialize(
        filter_valid_listings(repaired)
        .withColumn("category_group", F.explode_outer(matching_groups(groups)))
        .groupBy("category_group", *AREA_KEYS, "recoded")
        .agg(F.count("business_id").alias("count"))
        .join(states_by_code, "postal_code")
        .selectExpr("*", "array_contains(states, state) IS TRUE AS known_area")
    )
    totals = listing_counts.groupBy("category_group", "postal_code").agg(
        F.expr("sum(IF(known_area AND NOT recoded, count, 0)) AS counted"),
        F.expr("sum(IF(known_area AND recoded, count, 0)) AS code_repairs"),
        F.expr("sum(IF(known_area, 0, count)) AS state_repairs"),
    )
    inferred_state = F.expr(
        "CASE WHEN known_area THEN state WHEN size(states) = 1 THEN states[0] END AS state"
    )
    candidates = (
        listing_counts.groupBy("postal_code", inferred_state)
        .agg(F.expr("every(recoded OR NOT known_area) AS new_candidate"))
        .join(profiles.filter("has_shares"), list(AREA_KEYS), "left_semi")
    )
    recoverable = totals.filter(
        "category_group IS NOT NULL AND code_repairs + state_repairs > 0"
    )
    return recoverable.join(candidates, "postal_code").select(
        "category_group",
        *AREA_KEYS,
        "counted",
        "code_repairs",
        "state_repairs",
        "new_candidate",
    )


def find_near_miss_labels(listings: DataFrame, groups: Groups) -> DataFrame:
    """Return category labels that fail to match a group only because of letter case or a semicolon delimiter.

    ``listing_count`` excludes listings that already match the group through another label.
    """
    lowercase_groups = {
        slug: [label.lower() for label in labels] for slug, labels in groups.items()
    }
    lenient_matches = matching_groups(
        lowercase_groups, F.lower(F.translate("item", ";", ","))
    )
    return (
        listings.select(matching_groups(groups).alias("matched"), "categories")
        .select("matched", F.explode(distinct_labels("categories")).alias("item"))
        .groupBy("item", "matched")
        .count()
        .withColumn(
            "category_group", F.explode(F.array_except(lenient_matches, "matched"))
        )
        .groupBy("category_group", "item")
        .agg(F.sum("count").alias("listing_count"))
    )
