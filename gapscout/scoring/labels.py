"""Per-label analytics: co-occurrence, reach and top-scoring areas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.cleaning.profiles import HAS_SHARES
from gapscout.functions.text import distinct_labels
from gapscout.operators.joins import lookup_join
from gapscout.runtime import materialize
from gapscout.schemas import AREA_KEYS
from gapscout.scoring.groups import iter_group_batches
from gapscout.scoring.market import build_market
from gapscout.scoring.model import OpportunityModel
from gapscout.scoring.tallies import collect_supply_map, aggregate_supply

LONG_LIST_THRESHOLD = 200
HLL_PRECISION_BITS = 13


def count_label_pairs(
    listings: DataFrame, long_list: int = LONG_LIST_THRESHOLD
) -> DataFrame:
    """Return the co-occurrence count and Jaccard similarity of each label pair that shares a listing.

    Listings are pre-aggregated by label set, so each distinct set is exploded only once.
    Sets with more than ``long_list`` labels are repartitioned before pairing to avoid skew.
    """
    label_sets = materialize(
        listings.groupBy(
            F.sort_array(distinct_labels("categories")).alias("labels")
        ).count()
    )
    exploded = label_sets.selectExpr("*", "posexplode(labels) AS (place, label_a)")
    repartitioned = exploded.filter(f"size(labels) > {long_list}").repartition(
        "label_a", "labels"
    )
    pairs = (
        exploded.filter(f"size(labels) <= {long_list}")
        .union(repartitioned)
        .selectExpr(
            "label_a",
            "count",
            "explode(slice(labels, place + 2, size(labels))) AS label_b",
        )
        .groupBy("label_a", "label_b")
        .agg(F.sum("count").alias("pair_count"))
    )
    label_counts = materialize(
        label_sets.selectExpr("explode(labels) AS label", "count")
        .groupBy("label")
        .sum("count")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            label_counts.toDF(f"label_{side}", f"count_{side}"),
            [f"label_{side}"],
        )
    jaccard = "pair_count / (count_a + count_b - pair_count) AS jaccard"
    return pairs.selectExpr(
        "label_a", "label_b", "pair_count", "count_a", "count_b", jaccard
    )


def estimate_label_reach(listings: DataFrame) -> DataFrame:
    """Return each label's listing count and HyperLogLog estimates of its distinct businesses and postal codes."""
    listing_labels = listings.select(
        "business_id",
        "postal_code",
        F.explode(distinct_labels("categories")).alias("label"),
    )
    return listing_labels.groupBy("label").agg(
        F.count("*").alias("listing_count"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg("business_id", HLL_PRECISION_BITS)
        ).alias("business_count"),
        F.hll_sketch_estimate(
            F.hll_sketch_agg("postal_code", HLL_PRECISION_BITS)
        ).alias("postal_code_count"),
    )


def find_top_areas_per_label(
    listings: DataFrame,
    profiles: DataFrame,
    count: int = 10,
    coverage_divisor: int = 20,
) -> DataFrame:
    """Return the top ``count`` areas per label, scoring each label as its own group.

    Only labels with supply in at least ``1 / coverage_divisor`` of the candidate areas are scored.
    """
    profiles = materialize(profiles)
    matched = lookup_join(listings, profiles.select(*AREA_KEYS), AREA_KEYS, "left_semi")
    label_supply = materialize(aggregate_supply(matched, distinct_labels("categories")))
    candidates = materialize(
        label_supply.select(*AREA_KEYS)
        .distinct()
        .join(profiles.filter(HAS_SHARES), list(AREA_KEYS), "left_semi")
    )
    nonzero_supply = label_supply.filter(
        "businesses > 0 AND category_group IS NOT NULL"
    )
    frequent_labels = materialize(
        lookup_join(
            nonzero_supply.select("postal_code", "category_group").distinct(),
            candidates,
            ["postal_code"],
        )
        .groupBy("category_group")
        .agg(F.count("*").alias("supplied_areas"))
        .filter(f"{coverage_divisor} * supplied_areas >= {candidates.count()}")
    )

    def get_top_areas(labels: list[str]) -> DataFrame:
        label = F.col("category_group")
        batch_supply = label_supply.withColumn(
            "category_group", F.when(label.isin(labels), label)
        )
        return OpportunityModel(
            build_market(collect_supply_map(batch_supply), profiles, labels)
        ).best(count, many_groups=True)

    batches = iter_group_batches(
        frequent_labels.withColumn("labels", F.array("category_group"))
    )
    top_areas = reduce(
        DataFrame.union, (get_top_areas(list(groups)) for groups in batches)
    )
    return top_areas.join(frequent_labels, "category_group").selectExpr(
        "category_group AS label",
        "score_rank",
        *AREA_KEYS,
        "supplied_areas",
        "current_supply",
        "similarity_score",
        "opportunity_score",
    )
