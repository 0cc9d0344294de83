"""Check clustering, model-fitting and approximate jobs against local brute-force implementations."""

import json
import math
import zlib
from contextlib import suppress

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose

from gapscout import statements
from gapscout.jobs import discover_jobs
from gapscout.plans.queries import DIRECTORY_COLUMNS
from gapscout.schemas import AREA_KEYS, FEATURE_COLUMNS, RATIO_COLUMNS
from gapscout.scoring.model import ZSCORE_COLUMNS
from tests.support import (
    assert_same_rows,
    index_by_area,
    expected,
    reference_kmeans,
    run_jobs,
    squared_distances,
)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    results = run_jobs(
        spark,
        data_dir,
        [name for name in discover_jobs() if name not in statements.available()],
    )
    return lambda name: results[name].result()


@pytest.fixture(scope="module")
def zscores(data_dir):
    return index_by_area(expected("area_zscores", data_dir))[ZSCORE_COLUMNS]


@pytest.fixture(scope="module")
def profiles(data_dir, zscores):
    return index_by_area(expected("area_profiles", data_dir)).loc[zscores.index]


@pytest.fixture(scope="module")
def points(zscores):
    return zscores.to_numpy()[:, : len(RATIO_COLUMNS)]


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def kmeans_cost(points, labels):
    return ((points - compute_centroids(points, labels)[labels]) ** 2).sum()


def best_kmeans_cost(points, k):
    """Return the lowest cost of ten converged k-means++ runs."""
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(10):
        centres = rng.choice(points, size=1)
        while len(centres) < k:
            min_sq_distances = squared_distances(points, centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        costs.append(
            squared_distances(points, reference_kmeans(points, centres)[1])
            .min(axis=1)
            .sum()
        )
    return min(costs)


def assert_converged(points, labels):
    assert (
        squared_distances(points, compute_centroids(points, labels)).argmin(axis=1)
        == labels
    ).mean() >= 0.99


def assert_good_clustering(points, labels, k=5):
    labels = np.asarray(labels, int)
    assert set(labels) == set(range(k))
    assert_converged(points, labels)
    assert kmeans_cost(points, labels) <= 1.10 * best_kmeans_cost(points, k)
    assert len(np.unique(np.column_stack([points, labels]), axis=0)) == len(
        np.unique(points, axis=0)
    )


def one_label_per_area(rows):
    labels = rows.groupby(list(AREA_KEYS)).cluster_id
    assert (labels.nunique() == 1).all()
    return labels.first()


def assert_near_quantile(estimate, values, quantile):
    values = np.sort(values)
    min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
    max_rank = min(len(values), math.ceil((quantile + 0.005) * len(values)) + 1)
    assert values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9


def ridge_predictions(zscores, target):
    """Fit ridge regression on the areas in ``target`` by augmented least squares and predict all areas."""
    features = zscores.loc[target.index]
    augmented = np.vstack([features - features.mean(), np.eye(len(FEATURE_COLUMNS))])
    coefficients = np.linalg.lstsq(
        augmented, np.append(target - target.mean(), np.zeros(len(FEATURE_COLUMNS)))
    )[0]
    return (zscores - features.mean()) @ coefficients + target.mean()


def test_cluster_areas(result, points, profiles):
    areas = index_by_area(result("cluster_areas"))
    assert areas.index.equals(profiles.index)
    assert_allclose(areas[list(FEATURE_COLUMNS)], profiles)
    assert_good_clustering(points, areas.cluster_id)


def test_opportunity_marts(result, data_dir, points):
    marts = result("opportunity_marts")
    assert_same_rows(
        marts.drop_columns("cluster_id"), expected("unclustered_marts", data_dir)
    )
    assert_good_clustering(points, one_label_per_area(index_by_area(marts)))


def test_files_to_marts(result, data_dir):
    marts = result("files_to_marts")
    assert_same_rows(
        marts.drop_columns("cluster_id"),
        expected("unclustered_marts_of_files", data_dir),
    )
    assert set(one_label_per_area(index_by_area(marts))) == set(range(5))


def test_cluster_profiles(result, points, profiles):
    clusters = result("cluster_profiles").to_pandas().sort_values("cluster_id")
    ratios = profiles[list(RATIO_COLUMNS)]
    centres = (clusters[list(RATIO_COLUMNS)] - ratios.mean()) / ratios.std(ddof=0)
    labels = squared_distances(points, centres.to_numpy()).argmin(axis=1)
    assert_good_clustering(points, labels)
    assert_allclose(np.bincount(labels), clusters.area_count, atol=0.01 * len(points))
    assert_allclose(
        np.average(clusters[list(RATIO_COLUMNS)], axis=0, weights=clusters.area_count),
        ratios.mean(),
    )
    assert clusters.total_individuals.sum() == pytest.approx(
        profiles.total_individuals.sum()
    )
    assert clusters.cost.sum() == pytest.approx(kmeans_cost(points, labels), rel=0.01)


def test_cluster_count_sweep(result, points):
    sweep = index_by_area(result("cluster_count_sweep"))
    assert set(sweep.k) == set(range(2, 9))
    for k, rows in sweep.groupby("k"):
        labels = rows.cluster_id.to_numpy()
        assert_good_clustering(points, labels, k)
        assert_allclose(
            rows.squared_distance,
            ((points - compute_centroids(points, labels)[labels]) ** 2).sum(1),
            atol=1e-9,
        )
        assert_allclose(rows.total_cost, rows.squared_distance.sum())


def test_cluster_stability(result, points):
    areas = index_by_area(result("cluster_stability"))
    best_run, *other_runs = runs = np.stack(areas.start_labels).T
    assert len(runs) == 10 and (areas.cluster_id == best_run).all()
    assert_good_clustering(points, best_run)
    for labels in other_runs:
        assert_converged(points, labels)
    assert (np.diff([kmeans_cost(points, labels) for labels in runs]) > -1e-6).all()
    expected_stability = [
        np.mean([run[best_run == best_run[area]] == run[area] for run in other_runs])
        for area in range(len(points))
    ]
    assert_allclose(areas.stability, expected_stability)


def test_cluster_supply_gaps(result, data_dir, points):
    shared_columns = [
        "category_group",
        *AREA_KEYS,
        "total_individuals",
        "current_supply",
    ]
    assert_same_rows(
        result("cluster_supply_gaps").select(shared_columns),
        expected("area_supply", data_dir).select(shared_columns),
    )
    rows = result("cluster_supply_gaps").to_pandas()
    assert_good_clustering(points, one_label_per_area(rows))
    peer_totals = rows.groupby(["category_group", "cluster_id"])[
        ["current_supply", "total_individuals"]
    ].transform("sum")
    density = (peer_totals.current_supply / peer_totals.total_individuals).where(
        peer_totals.total_individuals > 0, 0
    )
    assert_allclose(rows.peer_density, density)
    assert_allclose(rows.expected_supply, density * rows.total_individuals)
    assert_allclose(rows.supply_gap, rows.expected_supply - rows.current_supply)


def test_assign_release_to_clusters(result, data_dir, points, profiles):
    areas = index_by_area(result("assign_release_to_clusters"))
    new_ratios = index_by_area(expected("ingest_income_files", data_dir))[
        list(RATIO_COLUMNS)
    ].dropna()
    assert areas.index.equals(profiles.index.union(new_ratios.index))
    fitted_labels = areas[areas.was_fitted].old_cluster_id.to_numpy(int)
    assert_good_clustering(points, fitted_labels)
    ratios = profiles[list(RATIO_COLUMNS)]
    sq_distances = squared_distances(
        ((new_ratios - ratios.mean()) / ratios.std(ddof=0)).to_numpy(),
        compute_centroids(points, fitted_labels),
    )
    assert (areas[areas.has_newer].new_cluster_id == sq_distances.argmin(axis=1)).all()
    assert_allclose(
        areas[areas.has_newer].distance, np.sqrt(sq_distances.min(axis=1)), atol=1e-9
    )
    assert areas[~areas.has_newer].distance.isna().all()


def test_reproducible_area_clusters(result, points, profiles):
    income_order = np.argsort(
        profiles.ratio_over_200k.round(9).to_numpy(), kind="stable"
    )
    labels, centres = reference_kmeans(
        points,
        points[income_order[[(2 * j + 1) * len(points) // 10 for j in range(5)]]],
    )
    areas = index_by_area(result("reproducible_area_clusters"))
    assert (areas.cluster_id == labels).all()
    assert_allclose(
        areas.distance, np.linalg.norm(points - centres[labels], axis=1), atol=1e-9
    )


def test_area_success_model(result, data_dir, zscores):
    predictions = index_by_area(result("area_success_model")).groupby("category_group")
    supplied_areas = (
        index_by_area(expected("area_supply", data_dir))
        .query("current_supply > 0")
        .groupby("category_group")
    )
    assert predictions.groups.keys() == supplied_areas.groups.keys()
    for group, training in supplied_areas:
        target = training.avg_success
        rows = predictions.get_group(group)
        assert_allclose(
            rows.predicted_success, ridge_predictions(zscores, target), atol=1e-9
        )
        assert_allclose(rows.observed_success, target.reindex(zscores.index))


def test_success_model_validation(result, data_dir, zscores):
    rows = result("success_model_validation").to_pandas().set_index("category_group")
    supplied_areas = (
        index_by_area(expected("area_supply", data_dir))
        .query("current_supply > 0")
        .groupby("category_group")
    )
    assert sorted(rows.index) == sorted(supplied_areas.groups)
    for group, success in supplied_areas.avg_success:
        model_sse = baseline_sse = 0
        for _, held_out in success.groupby(
            [zlib.crc32(code.encode()) % 5 for code, _ in success.index]
        ):
            training = success.drop(held_out.index)
            model_sse += (
                (ridge_predictions(zscores, training)[held_out.index] - held_out) ** 2
            ).sum()
            baseline_sse += ((training.mean() - held_out) ** 2).sum()
        rmse = np.sqrt(np.array([model_sse, baseline_sse]) / len(success))
        assert_allclose(
            rows.loc[group], [len(success), *rmse, 1 - model_sse / baseline_sse]
        )


def test_lookalike_areas(result, zscores):
    unit_vectors = zscores.to_numpy() / np.linalg.norm(zscores, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    rows = result("lookalike_areas").to_pandas().sort_values([*AREA_KEYS, "match_rank"])
    assert list(rows.match_rank) == list(range(1, 11)) * len(unit_vectors)
    match_keys = pd.MultiIndex.from_frame(rows[["match_postal_code", "match_state"]])
    match_indices = zscores.index.get_indexer(match_keys).reshape(-1, 10)
    similarities = rows.similarity.to_numpy().reshape(-1, 10)
    assert all(len(set(row)) == 10 for row in match_indices)
    assert_allclose(
        similarities, np.take_along_axis(cosines, match_indices, axis=1), atol=1e-9
    )
    assert (np.diff(similarities) <= 0).all()
    assert (similarities >= np.sort(cosines)[:, [-10]] - 1e-9).mean() >= 0.95


def test_approx_anchor_thresholds(result, data_dir):
    supplied_areas = (
        expected("area_supply", data_dir)
        .to_pandas()
        .query("current_supply > 0")
        .groupby("category_group")
    )
    rows = result("approx_anchor_thresholds").to_pandas()
    assert sorted(rows.category_group) == sorted(supplied_areas.groups)
    for row in rows.itertuples():
        values = supplied_areas.get_group(row.category_group).avg_success
        assert_near_quantile(row.success_threshold, values, 0.95)
        assert (row.supplied_areas, row.anchor_count) == (
            len(values),
            (values >= row.success_threshold - 1e-9).sum(),
        )


def test_approx_success_percentiles(result, data_dir):
    keys = ["category_group", "state"]
    members = (
        expected("group_members", data_dir)
        .to_pandas()
        .dropna(subset="business_success")
        .groupby(keys)
    )
    estimates = (
        result("approx_success_percentiles")
        .to_pandas()
        .sort_values("pct")
        .groupby(keys)
    )
    assert estimates.groups.keys() == members.groups.keys()
    for key, rows in estimates:
        values = members.get_group(key).business_success
        assert list(rows.pct) == [25, 50, 75, 95, 99]
        assert (
            rows.success.is_monotonic_increasing
            and (rows.value_count == len(values)).all()
        )
        for row in rows.itertuples():
            assert_near_quantile(row.success, values, row.pct / 100)


def test_approx_label_reach(result, data_dir):
    estimated, exact = (
        table.to_pandas().set_index("label").sort_index()
        for table in (result("approx_label_reach"), expected("label_reach", data_dir))
    )
    assert estimated.listing_count.equals(exact.listing_count)
    assert ((estimated - exact).abs() <= np.maximum(0.05 * exact, 2)).all(axis=None)


def test_expansion_site_plan_matches_greedy_selection(result, data_dir):
    pairs = (
        expected("centre_distances", data_dir).to_pandas().query("distance_km <= 10")
    )
    nearby_distances = {
        (tuple(pair[:2]), tuple(pair[2:4])): pair[4] for pair in pairs.values
    }
    sites_by_group, expected_rows = {}, []
    for row in expected("score_breakdown", data_dir).sort_by("score_rank").to_pylist():
        area, selected_sites = (
            row["postal_code"],
            row["state"],
        ), sites_by_group.setdefault(row["category_group"], [])
        if (area, area) in nearby_distances:
            if not any((area, site) in nearby_distances for site in selected_sites):
                selected_sites.append(area)
            site = next(
                site for site in selected_sites if (area, site) in nearby_distances
            )
            ranking_fields = (
                row["category_group"],
                *area,
                row["score_rank"],
                row["opportunity_score"],
            )
            expected_rows.append(
                (
                    *ranking_fields,
                    site == area,
                    selected_sites.index(site) + 1,
                    *site,
                    nearby_distances[area, site],
                )
            )
    plan = result("expansion_site_plan")
    assert not all(plan["is_site"].to_pylist())
    assert_same_rows(
        plan,
        type(plan).from_pylist(
            [dict(zip(plan.column_names, row)) for row in expected_rows]
        ),
    )


def test_export_marts_contains_latest_run_sorted_by_score(result, data_dir):
    exports = result("export_marts")
    marts = exports.drop_columns(["export_name", "row_position", "cluster_id"])
    assert_same_rows(marts, expected("unclustered_marts", data_dir))
    for (slug, name), rows in exports.to_pandas().groupby(
        ["category_group", "export_name"]
    ):
        sorted_rows = rows.sort_values(
            ["opportunity_score", *AREA_KEYS], ascending=[False, True, True]
        )
        assert name == f"opportunity_mart_{slug}.parquet"
        assert sorted_rows.row_position.tolist() == list(range(1, len(rows) + 1))


def test_extra_columns_match_source_line_and_leave_records_unchanged(result, data_dir):
    staged = result("ingest_kept_columns")
    baseline = expected("ingest_listing_files", data_dir)
    assert staged.column_names == list(DIRECTORY_COLUMNS)
    assert_same_rows(staged.select(baseline.column_names), baseline)
    source_values = set()
    for line in pq.read_table(f"{data_dir}/listing_lines.parquet")[
        "line_text"
    ].to_pylist():
        with suppress(ValueError, AttributeError, TypeError):
            record = json.loads(line)
            source_values.add(
                (
                    record.get("business_id"),
                    record.get("address"),
                    (record.get("hours") or {}).get("sunday"),
                )
            )
    rows = staged.to_pylist()
    assert {
        (row["business_id"], row["address"], (row["hours"] or {}).get("sunday"))
        for row in rows
    } <= source_values
