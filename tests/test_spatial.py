"""Tests that spatial searches match brute force without broadcasting points or shuffling candidate pairs."""

import numpy as np
import pytest

from gapscout.operators import spatial
from gapscout.runtime import store
from tests.support import make_df, physical_plan, collect_sorted

POINT_SCHEMA = "id bigint, layer string, latitude double, longitude double"


def make_random_points(seed, count, layers):
    """Generate town-scale, street-scale, polar, antimeridian and global point clusters, with some duplicate coordinates."""
    rng = np.random.default_rng(seed)
    centres = np.repeat(
        [(37, -96), (37.03, -96), (90, 0), (0, 180), (0, 0)], count, axis=0
    )
    std_devs = np.repeat(
        [(0.03, 0.03), (1e-4, 1e-4), (0.03, 99), (0.03, 0.03), (40, 99)], count, axis=0
    )
    lat, lon = rng.normal(centres, std_devs).round(5).T
    positions = list(zip(lat.clip(-90, 90), (lon + 180) % 360 - 180))
    return [
        (point_id, str(rng.choice(layers)), *position)
        for point_id, position in enumerate(positions + positions[::7])
    ]


def distances(query, points):
    """Return the IDs and haversine distances (km) of all points in the query point's layer."""
    ids, lat, lon = (
        np.array(
            [
                (point_id, *coords)
                for point_id, layer, *coords in points
                if layer == query[1]
            ]
        )
        .reshape(-1, 3)
        .T
    )
    lon_term = (
        np.cos(np.radians(query[2]))
        * np.cos(np.radians(lat))
        * np.sin(np.radians(lon - query[3]) / 2) ** 2
    )
    haversine = np.sin(np.radians(lat - query[2]) / 2) ** 2 + lon_term
    return ids.astype(int), 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(max=1)))


@pytest.mark.parametrize("km", [5, 900])
def test_radius_sums_match_brute_force_in_dense_and_sparse_cells(spark, km):
    queries = make_random_points(1, 60, ["a", "b", "empty"])
    points = make_random_points(2, 600, ["a", "b"])
    weighted_df = make_df(spark, points, POINT_SCHEMA).withColumnRenamed("id", "weight")
    result_df = spatial.sum_within_radius(
        make_df(spark, queries, POINT_SCHEMA), weighted_df, ["weight"], km, crowd=8
    )
    neighbor_ids = {
        query[0]: ids[distances_km <= km]
        for query in queries
        for ids, distances_km in [distances(query, points)]
    }
    assert dict(collect_sorted(result_df, "id", "weight")) == {
        query_id: ids.sum() for query_id, ids in neighbor_ids.items() if len(ids)
    }


def test_radius_sums_do_not_broadcast_points_or_sparse_cells(spark, many_partitions):
    points_df = make_df(spark, make_random_points(3, 20, ["a"]), POINT_SCHEMA)
    plan = physical_plan(
        spatial.sum_within_radius(
            points_df, points_df.withColumnRenamed("id", "n"), ["n"], 5
        )
    )
    joins = [line for line in plan.splitlines() if "Join" in line and "layer" in line]
    assert joins and not any("Broadcast" in join for join in joins)


@pytest.mark.parametrize("crowd", [None, 20])
def test_nearest_point_matches_brute_force_at_any_distance(spark, crowd):
    queries, points = make_random_points(
        4, 100, ["a", "b", "lone", "ring", "empty"]
    ), make_random_points(5, 400, ["a", "b"])
    queries += [(-1, "ring", 90.0, 0.0), (-2, "lone", 37.0, -96.0)]
    points += [
        (-1, "lone", -37.0, 84.0),
        *((-2 - lon, "ring", 80.0, float(lon)) for lon in range(180)),
    ]
    result_df = spatial.find_nearest_points(
        make_df(spark, queries, POINT_SCHEMA),
        make_df(spark, points, POINT_SCHEMA),
        "id",
        crowd,
    )
    actual = {row.id: (row.other.id, row.distance_km) for row in result_df.collect()}
    expected = {}
    for query in (query for query in queries if query[1] != "empty"):
        ids, distances_km = distances(query, points)
        nearest_idx = np.lexsort((ids, distances_km.round(6)))[0]
        expected[query[0]] = (
            ids[nearest_idx],
            pytest.approx(distances_km[nearest_idx]),
        )
    assert actual == expected


def test_nearest_search_materializes_few_rows_beyond_input_points(spark, monkeypatch):
    stored_dfs = []

    def store_spy(df, purpose):
        stored_dfs.append(store(df, purpose))
        return stored_dfs[-1]

    monkeypatch.setattr(spatial, "store", store_spy)
    points_df = spark.range(5000).selectExpr(
        "id", "'a' AS layer", "9 * rand(1) AS latitude", "9 * rand(99) AS longitude"
    )
    assert (
        spatial.find_nearest_points(points_df.filter("id < 50"), points_df, "id")
        .filter("other.id = id")
        .count()
        == 50
    )
    assert sum(df.count() for df in stored_dfs) < 5500
