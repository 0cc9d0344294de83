"""Link names within an edit distance of two, using blocking to avoid an all-pairs comparison.

Two edits leave at least one of a name's three segments unchanged, so only names that share a segment
at about the same position need comparing (Li, Deng, Wang and Feng, "Pass-Join", 2011). Oversized blocks
skip pairwise comparison: each name is expanded into the patterns that it matches with two optional
wildcards, and is linked to the lexicographically smallest name that matches the same pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.joins import lookup_join
from gapscout.runtime import materialize, get_shuffle_partitions

MAX_EDIT_DISTANCE = 2
MAX_BLOCK_SIZE = 100
NAMES_PER_PART = 100

# Possible positions of a name's segment in another name that is `length_diff` characters longer, as
# (length_diff, segment, shift): the first is fixed, the last shifts by `length_diff`, the middle by at most one.
SEGMENT_ALIGNMENTS = [
    (length_diff, segment, shift)
    for length_diff in range(MAX_EDIT_DISTANCE + 1)
    for segment in range(MAX_EDIT_DISTANCE + 1)
    for shift in range(-segment, segment + 1)
    if abs(length_diff - shift) <= MAX_EDIT_DISTANCE - segment
]


def link_similar_names(
    names: DataFrame, scope: str, name: str, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all similar names within a scope, directly or transitively.

    ``names`` is read twice and must contain each name once per scope. A name of length n has about
    2 * n^2 wildcard patterns, so a block switches to pattern matching once its size exceeds both
    that number and ``max_block_size``.
    """
    keyed_names = _with_blocking_keys(
        names.selectExpr(f"{scope} AS scope", f"{name} AS name")
    )
    candidate_blocks = materialize(
        keyed_names.groupBy("block")
        .agg(
            F.expr("count(*) AS names"),
            F.expr("max(length(name)) AS longest"),
            F.expr("any(own) AS owned"),
        )
        .filter("names > 1 AND owned")
        .selectExpr(
            "block",
            f"names > greatest({max_block_size}, 2L * longest * longest) AS crowded",
            f"ceil(names / {NAMES_PER_PART}) AS parts",
        )
    )
    block_members = materialize(lookup_join(keyed_names, candidate_blocks, ["block"]))
    pairwise_edges = _compare(block_members.filter("NOT crowded"))
    oversized_block_names = block_members.filter("crowded").select("scope", "name")
    return (
        pairwise_edges
        if oversized_block_names.isEmpty()
        else pairwise_edges.union(
            _link_by_wildcard_patterns(oversized_block_names.distinct())
        )
    )


def _with_blocking_keys(names: DataFrame) -> DataFrame:
    """Emit a blocking key for each of a name's segments (flagged ``own``) and each segment a similar name could have."""
    alignments_sql = ", ".join(
        f"struct({length_diff}, {segment}, {shift})"
        for length_diff, segment, shift in SEGMENT_ALIGNMENTS
    )
    return (
        names.selectExpr(
            "*", f"inline(array({alignments_sql})) AS (extra, third, shift)"
        )
        .selectExpr("*", "length(name) - extra AS size")
        .selectExpr(
            "*",
            "int(third * size DIV 3) + shift AS start",
            "int((third + 1) * size DIV 3) + shift AS stop",
        )
        .filter("size >= 0 AND start >= 0 AND stop <= length(name)")
        .selectExpr(
            "scope",
            "name",
            "extra = 0 AND shift = 0 AS own",
            "xxhash64(scope, size, third, substr(name, start + 1, stop - start)) AS block",
        )
    )


def _compare(block_members: DataFrame) -> DataFrame:
    """Compare names pairwise within each block. Large blocks are salted so that each pair of buckets is joined separately."""
    salt_expr = "pmod(xxhash64(name), parts)"
    all_salts_expr = "explode(sequence(0, parts - 1))"
    index_side = block_members.filter("own").selectExpr(
        "block", "scope", f"{salt_expr} AS i", f"{all_salts_expr} AS j", "name AS a"
    )
    probe_side = block_members.selectExpr(
        "block", "scope", f"{all_salts_expr} AS i", f"{salt_expr} AS j", "name AS b"
    )
    join_keys = ["block", "scope", "i", "j"]
    num_partitions = get_shuffle_partitions(block_members.sparkSession)
    pairs = index_side.repartition(num_partitions, *join_keys).join(
        probe_side.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.filter(
        f"a != b AND levenshtein(a, b, {MAX_EDIT_DISTANCE}) >= 0"
    ).select("a", "b")


def _link_by_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Link names that match a common pattern ``head?middle?tail``, where ? matches zero or one character.

    Two names match a common pattern if and only if their edit distance is at most two.
    """
    patterns = (
        names.repartition(
            names.sparkSession.sparkContext.defaultParallelism, "scope", "name"
        )
        .selectExpr("*", "explode(sequence(0, length(name))) AS head_end")
        .selectExpr(
            "*",
            "explode(sequence(head_end, least(head_end + 1, length(name)))) AS middle",
        )
        .selectExpr("*", "explode(sequence(middle, length(name))) AS middle_end")
        .selectExpr(
            "*",
            "explode(sequence(middle_end, least(middle_end + 1, length(name)))) AS tail",
        )
        .selectExpr(
            "name",
            "scope",
            "substr(name, 1, head_end) AS head",
            "substr(name, middle + 1, middle_end - middle) AS middle",
            "substr(name, tail + 1) AS tail",
        )
    )
    # The number of names per pattern is bounded by the alphabet size squared. The hash only speeds up the sort.
    window_spec = (
        "PARTITION BY xxhash64(scope, head, middle, tail), scope, head, middle, tail"
    )
    return patterns.selectExpr(
        "name AS a", f"min(name) OVER ({window_spec}) AS b"
    ).filter("a != b")
