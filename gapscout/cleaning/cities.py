"""Standardize inconsistent city spellings by majority vote among the listings in each postal code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.evaluation import evaluate_once
from gapscout.functions.text import is_sentinel, normalize_city, pad_postal_code, strip
from gapscout.operators.components import connected_components
from gapscout.operators.joins import lookup_join
from gapscout.operators.ranking import rank_within_groups
from gapscout.operators.spelling import link_similar_names
from gapscout.runtime import materialize


def build_city_votes(
    raw_listings: DataFrame, order: Column | str = "src_order"
) -> DataFrame:
    """Return one vote per listing: its postal code, normalized ``city`` and ``order`` value as ``cast_at``.

    Listings with a null or empty city, or a null or sentinel postal code, are excluded. State is ignored.
    """
    votes = raw_listings.select(
        evaluate_once(pad_postal_code(strip("postal_code"))),
        evaluate_once(normalize_city("city")),
        order,
    )
    return (
        votes.toDF("postal_code", "city", "cast_at")
        .filter("city != ''")
        .filter(~is_sentinel(F.col("postal_code")))
    )


def count_votes(
    raw_listings: DataFrame, order: Column | str = "src_order"
) -> DataFrame:
    """Count ``votes`` per postal code and normalized city, with the minimum ``order`` as ``first_vote``."""
    by_spelling = build_city_votes(raw_listings, order).groupBy("postal_code", "city")
    return by_spelling.agg(
        F.expr("count(*) AS votes"), F.expr("min(cast_at) AS first_vote")
    )


def count_votes_in_files(records: DataFrame) -> DataFrame:
    """Count votes like ``count_votes``, using ``file_name`` and ``position`` as the order.

    Taking the minimum of a struct requires a sort aggregate. Within a file split the order is a
    plain number, so a hash aggregate first reduces each split to one row per postal code and city.
    """
    votes = build_city_votes(
        records, F.struct("file_name", "position.split", "position.line")
    )
    by_split = votes.groupBy(
        "postal_code", "city", "cast_at.file_name", "cast_at.split"
    )
    return (
        by_split.agg(F.expr("count(*) AS votes"), F.expr("min(cast_at.line) AS line"))
        .groupBy("postal_code", "city")
        .agg(
            F.expr("sum(votes) AS votes"),
            F.expr("min(struct(file_name, split, line)) AS first_vote"),
        )
    )


def elect_cities(votes: DataFrame) -> DataFrame:
    """Select the most frequent city spelling for each postal code, breaking ties by first occurrence."""
    consensus_city = F.expr(
        "min_by(city, struct(-votes, first_vote)) AS city_consensus"
    )
    return votes.groupBy("postal_code").agg(consensus_city)


def city_map(raw_listings: DataFrame, order: Column | str = "src_order") -> DataFrame:
    """Return the ``city_consensus`` for each ``postal_code`` with at least one vote."""
    return elect_cities(count_votes(raw_listings, order))


def rank_votes(votes: DataFrame) -> DataFrame:
    """Add each spelling's ``vote_share`` and ``vote_rank`` within its postal code."""
    ranked = rank_within_groups(
        votes,
        ["postal_code"],
        [F.desc("votes"), "first_vote"],
        "vote_rank",
        many_groups=True,
    )
    totals = ranked.groupBy("postal_code").agg(F.sum("votes").alias("total_votes"))
    with_totals = lookup_join(ranked, materialize(totals), ["postal_code"])
    return with_totals.selectExpr(
        *votes.columns, "votes / total_votes AS vote_share", "vote_rank"
    )


def group_aliases(votes: DataFrame) -> DataFrame:
    """Cluster city spellings and use the most frequent one in each cluster as its canonical name.

    Clusters are the connected components of a graph in which two spellings share an edge if they
    occur in the same postal code and have an edit distance of at most two.
    """
    votes = materialize(votes.select("postal_code", "city", "votes"))
    edges = link_similar_names(votes, scope="postal_code", name="city")
    components = connected_components(edges).withColumnRenamed("node", "city")
    clustered_names = materialize(
        votes.groupBy("city")
        .agg(F.sum("votes").alias("votes"))
        .join(components, "city", "left")
        .selectExpr("city", "votes", "coalesce(component, city) AS family")
    )
    canonical_names = clustered_names.groupBy("family").agg(
        F.expr("min_by(city, struct(-votes, city)) AS canonical_city"),
        F.expr("count(*) AS group_size"),
    )
    return lookup_join(clustered_names, materialize(canonical_names), ["family"]).drop(
        "family"
    )
