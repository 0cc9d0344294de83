"""Jobs that report the intermediate data used to build the city map and area profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscout.cleaning.cities import count_votes, group_aliases, rank_votes
from gapscout.cleaning.profiles import pivot_returns_by_bracket
from gapscout.sources.inputs import Inputs


def city_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes used to build the city map, showing postal codes with conflicting city names.

    Returns one row per postal code and normalized spelling. Rank 1 is the spelling used in the city map.
    """
    votes = rank_votes(count_votes(Inputs(spark, data_dir).listings()))
    return votes.withColumnRenamed("first_vote", "first_src_order")


def city_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spellings of each city across postal codes under one canonical name.

    Returns one row per normalized spelling, with its cluster's size and most frequent name.
    """
    return group_aliases(count_votes(Inputs(spark, data_dir).listings()))


def bracket_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each area's market size as tax return counts pivoted by income bracket.

    Returns one row per area with at least one non-null return count, whether or not it has a profile.
    """
    return pivot_returns_by_bracket(Inputs(spark, data_dir).income_brackets())
