"""Test that the epsilon grid order join matches a brute-force comparison and prunes distant intervals."""

import math

import numpy as np
import pytest

from gapscout.llm.embedding_dedup import (
    find_candidate_intervals,
    find_near_duplicate_vectors,
)
from gapscout.llm.queries import embedding_groups
from tests.llm.support import read_sample_table, min_reachable_ids
from tests.support import make_df, collect_sorted

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    group_ids = min_reachable_ids(ids, adjacency)
    return sorted(
        (
            (i, int(row.sum()) - 1, group_ids[i], group_ids[i] == i)
            for i, row in zip(ids, adjacency)
        ),
        key=repr,
    )


@pytest.mark.parametrize(("width", "block_size"), [(3, 30), (8, 700)])
def test_neighbor_counts_and_groups_match_brute_force(spark, width, block_size):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(1500, width))
    vectors[:500] = vectors[0] + 0.2 * rng.normal(size=(500, width))
    vectors[500:700] = vectors[1]
    ids = rng.permutation(len(vectors)).tolist()
    result = find_near_duplicate_vectors(
        make_df(spark, zip(ids, vectors.tolist()), VECTOR_SCHEMA), block_size=block_size
    )
    assert collect_sorted(result) == brute_force_dedup(ids, vectors)


def test_prunes_distant_intervals():
    points = np.linspace(0, 100, 2**15)[:, None]
    assert (
        len(
            list(
                find_candidate_intervals(points, slice(0, 2**15), slice(0, 2**15), 0.5)
            )
        )
        == 64 + 63
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_table(sample_dir, "embeddings")
    expected = brute_force_dedup(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert collect_sorted(embedding_groups(spark, sample_dir)) == expected


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [math.inf, 1.0],
    ]
    cases = [
        *((vec_id, vector, 0, vec_id) for vec_id, vector in enumerate(invalid_vectors)),
        (10, [3.0, 1.0, 0.0], 1, 10),
        (11, [3.0, 0.0, 1.0], 1, 10),
        (12, [3.0, 1.0], 0, 12),
        (13, [0.0, 1e300], 3, 13),
        (14, [0.0, 1e-300], 3, 13),
        (14, [0.0, 1e-300], 3, 13),
        (None, [-0.0, 2.0], 3, 13),
    ]
    source_df = make_df(spark, [case[:2] for case in cases], VECTOR_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS digest"
    )
    expected = [
        (vec_id, num_neighbors, group_id, vec_id == group_id)
        for vec_id, _, num_neighbors, group_id in cases
    ]
    assert collect_sorted(find_near_duplicate_vectors(source_df)) == sorted(
        expected, key=repr
    )
    assert find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).count() == 0
