"""Assign listings to category groups and validate the group catalog."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.measures import business_success
from gapscout.functions.text import group_slug, has_label, split_categories
from gapscout.operators.joins import lookup_join
from gapscout.runtime import materialize
from gapscout.schemas import AREA_KEYS
from gapscout.settings import Groups

GROUPS_PER_BATCH = 256
MAX_INLINE_LABELS = 12


def can_inline_labels(groups: Groups) -> bool:
    """Return whether to inline one predicate per label, which is fastest but bloats codegen for many labels."""
    return 0 < sum(map(len, groups.values())) <= MAX_INLINE_LABELS


def matching_groups(groups: Groups, categories: Column | str = "categories") -> Column:
    """Return the slugs of the groups that share a label with a listing's ``categories`` string.

    Matching is exact and case-sensitive, so neither 'Fast Food' nor 'food' matches 'Food'.
    """
    if not can_inline_labels(groups):
        return groups_for_labels(groups, split_categories(categories))
    matches = (
        F.when(has_label(categories, groups[slug]), F.lit([slug])).otherwise(F.array())
        for slug in groups
    )
    return F.concat(*matches)


def groups_for_labels(groups: Groups, label_array: Column) -> Column:
    """Return the slugs of the groups that contain any label in ``label_array``."""
    slugs_by_label: dict[str, list[str]] = {}
    for slug, labels in groups.items():
        for label in labels:
            slugs_by_label.setdefault(label, []).append(slug)
    lookup = F.from_json(
        F.lit(json.dumps(slugs_by_label)), "map<string, array<string>>"
    )
    return F.array_distinct(
        F.flatten(
            F.transform(label_array, lambda label: F.coalesce(lookup[label], F.array()))
        )
    )


def explode_groups(listings: DataFrame, groups: Groups) -> DataFrame:
    """Explode listings into one row per matching ``category_group``."""
    return listings.withColumn("category_group", F.explode(matching_groups(groups)))


def get_group_members(
    listings: DataFrame, profiles: DataFrame, groups: Groups
) -> DataFrame:
    """Return the valid listings in profiled areas, one row per matching group, with ``business_success``."""
    matched = lookup_join(
        listings, materialize(profiles.select(*AREA_KEYS)), AREA_KEYS, "left_semi"
    )
    return explode_groups(
        matched.withColumn("business_success", business_success()), groups
    )


def validate_catalog(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Return each catalog group's slug, matching listing count and validation ``status``.

    Listings are pre-aggregated by ``categories``, so only distinct category lists are joined to the catalog.
    """
    groups = catalog.select(
        "group_id",
        group_slug("labels").alias("category_group"),
        F.expr("array_distinct(array_compact(coalesce(labels, array()))) AS labels"),
    )
    catalog_labels = groups.selectExpr("group_id", "explode(labels) AS label")
    label = F.explode(F.array_distinct(split_categories("categories")))
    listing_labels = listings.groupBy("categories").count().withColumn("label", label)
    matches = materialize(lookup_join(listing_labels, catalog_labels, ["label"]))
    listing_counts = (
        matches.select("group_id", "categories", "count")
        .distinct()
        .groupBy("group_id")
        .agg(F.sum("count").alias("listing_count"))
    )
    unknown_labels = (
        catalog_labels.join(matches.select("label").distinct(), "label", "left_anti")
        .groupBy("group_id")
        .agg(F.sort_array(F.collect_list("label")).alias("unknown_labels"))
    )
    slug_counts = groups.groupBy("category_group").agg(F.count("*").alias("namesakes"))
    return (
        groups.join(slug_counts, "category_group")
        .join(listing_counts, "group_id", "left")
        .join(unknown_labels, "group_id", "left")
        .selectExpr(
            "group_id",
            "category_group",
            "labels",
            "nvl(listing_count, 0) AS listing_count",
            "nvl(unknown_labels, array()) AS unknown_labels",
            """CASE WHEN size(labels) = 0 THEN 'no_labels'
                    WHEN namesakes > 1 THEN 'slug_clash'
                    WHEN listing_count IS NULL THEN 'no_listings'
                    ELSE 'ok' END AS status""",
        )
    )


def iter_group_batches(
    groups: DataFrame, batch_size: int = GROUPS_PER_BATCH
) -> Iterator[Groups]:
    """Yield mappings from ``category_group`` to ``labels`` with at most ``batch_size`` groups each.

    Groups are scored independently, so any number of them can be processed in batches.
    At least one batch is always yielded, even if it is empty.
    """
    rows = groups.select("category_group", "labels").toLocalIterator()
    yield dict(itertools.islice(rows, batch_size))
    while batch := dict(itertools.islice(rows, batch_size)):
        yield batch
