"""K-means that fits multiple runs in each pass over the data.

MLlib fits one run at a time and does not accept initial centres. Here each pass sends the
current centres of all unconverged runs to the tasks, which return per-cluster partial sums.
Ten runs, or seventy for a sweep over cluster counts, take only as many passes as the slowest run.

Points are read from the ``point`` array column of a DataFrame that should be cheap to scan repeatedly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from gapscout.runtime import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 300
NUM_CANDIDATES = 3


@dataclass(frozen=True)
class Clustering:
    """Result of a run. Points are labelled by the nearest of ``centres``; ``means`` and ``cost`` use those labels."""

    centres: np.ndarray
    means: np.ndarray
    cost: float


def init_centres(
    points: DataFrame, k_values: Sequence[int], num_runs: int, seed: int
) -> list[np.ndarray]:
    """Return initial centres for ``num_runs`` runs of each k, skipping any k above the number of distinct points.

    Uses greedy k-means++ over all points, with one pass per centre: a few candidates are sampled in proportion
    to their squared distance from the existing centres, and the one with the lowest cost is kept. A smaller k
    uses a prefix of the centres of a larger k. Sampling does not depend on how the points are partitioned.
    """
    distinct_points = points.groupBy("point").agg(F.count("*").alias("copies"))
    distinct_points = materialize(
        distinct_points.withColumn(
            "lot", F.expr(f"xxhash64({seed}, CAST(point AS array<float>))")
        )
    )
    centres_by_run: list[list[np.ndarray]] = [[] for _ in range(num_runs)]
    trials = [(run, []) for run in range(num_runs)]
    for step in range(max(k_values) + 1):
        results = (
            _evaluate_candidate_centres(
                distinct_points, [centres for _, centres in trials], step
            )
            if trials
            else []
        )
        best_by_run = {}
        for (run, centres), (_, candidates) in sorted(
            zip(trials, results), key=lambda trial: trial[1][0]
        ):
            centres_by_run[run] = best_by_run.setdefault(run, (centres, candidates))[0]
        trials = [
            (run, [*centres_by_run[run], point])
            for run in sorted(best_by_run)
            for point in best_by_run[run][1]
        ]
    return [
        np.array(centres[:k])
        for k in k_values
        for centres in centres_by_run
        if k <= len(centres)
    ]


def run_lloyd(
    points: DataFrame,
    initial_centres: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Clustering]:
    """Run Lloyd's algorithm from each initialization until no label changes. Empty clusters keep their centre."""
    points = materialize(points.select("point"))
    results: dict[int, Clustering] = {}
    active_runs = dict(enumerate(initial_centres))
    for _ in range(max_iterations):
        if not active_runs:
            break
        prev_centres = [
            results[run].centres if run in results else None for run in active_runs
        ]
        totals = _run_iteration(points, list(zip(active_runs.values(), prev_centres)))
        for (run, centres), run_totals in zip(list(active_runs.items()), totals):
            sums, (sizes, costs, changed) = run_totals[:, :-3], run_totals[:, -3:].T
            if run in results and not changed.any():
                del active_runs[run]
                continue
            means = _compute_means(sums, sizes, centres)
            cost = costs.sum() - sizes @ ((means - centres) ** 2).sum(axis=1)
            results[run], active_runs[run] = (
                Clustering(centres, means, max(float(cost), 0.0)),
                means,
            )
    return list(results.values())


def with_labels(points: DataFrame, clusterings: Sequence[Clustering]) -> DataFrame:
    """Replace ``point`` with two array columns that have one element per clustering.

    ``labels`` holds the point's cluster and ``squared_distances`` its squared distance to that cluster's mean.
    """

    def assign_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = _to_coordinate_matrix(batch["point"])
            labels = np.empty((batch.num_rows, len(clusterings)), np.int32)
            distances = np.empty(labels.shape)
            for run, clustering in enumerate(clusterings):
                labels[:, run] = _find_nearest_centres(coordinates, clustering.centres)[
                    0
                ]
                distances[:, run] = (
                    (coordinates.T - clustering.means[labels[:, run]]) ** 2
                ).sum(axis=1)
            labelled = batch.drop_columns("point").append_column(
                "labels", _to_list_array(labels)
            )
            yield labelled.append_column("squared_distances", _to_list_array(distances))

    new_fields = [
        StructField("labels", ArrayType(IntegerType())),
        StructField("squared_distances", ArrayType(DoubleType())),
    ]
    return points.mapInArrow(
        assign_labels, StructType([*points.drop("point").schema, *new_fields])
    )


def _run_iteration(
    points: DataFrame, runs: list[tuple[np.ndarray, np.ndarray | None]]
) -> list[np.ndarray]:
    """Aggregate ``_compute_cluster_totals`` over all points for each run's (current, previous) centres.

    Each task returns one row, whose size depends only on the number of centres.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            coordinates = _to_coordinate_matrix(batch["point"])
            batch_totals = np.vstack(
                [_compute_cluster_totals(coordinates, *run) for run in runs]
            )
            totals = batch_totals if totals is None else totals + batch_totals
        if totals is not None:
            yield pa.record_batch({"totals": [totals.tobytes()]})

    partials = points.mapInArrow(aggregate_partition, "totals binary").collect()
    end_offsets = np.cumsum([len(centres) for centres, _ in runs])
    return np.split(
        sum(np.frombuffer(row.totals) for row in partials).reshape(end_offsets[-1], -1),
        end_offsets[:-1],
    )


def _compute_cluster_totals(
    coordinates: np.ndarray, centres: np.ndarray, prev_centres: np.ndarray | None
) -> np.ndarray:
    """Return each cluster's coordinate sums, size, cost, and number of points reassigned since ``prev_centres``."""
    labels, distances = _find_nearest_centres(coordinates, centres)
    ones = np.ones(len(labels))
    changed = (
        ones
        if prev_centres is None
        else labels != _find_nearest_centres(coordinates, prev_centres)[0]
    )
    return _sums(labels, [*coordinates, ones, distances, changed], len(centres))


def _evaluate_candidate_centres(
    distinct_points: DataFrame, trials: list[list[np.ndarray]], step: int
) -> list[tuple[float, list]]:
    """Return the cost of each trial's centres and sampled candidates for its next centre.

    Uses weighted reservoir sampling: each point gets an exponentially distributed key whose rate is
    the point's weight, and the points with the smallest keys are selected.
    """

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros(len(trials))
        reservoirs = [[] for _ in trials]
        for batch in batches:
            coordinates = _to_coordinate_matrix(batch["point"])
            counts = batch["copies"].to_numpy()
            hashes = batch["lot"].to_numpy()
            for trial, centres in enumerate(trials):
                weights = (
                    counts * _find_nearest_centres(coordinates, np.array(centres))[1]
                    if centres
                    else counts
                )
                rows = np.flatnonzero(weights)
                keys = (
                    -np.log(_hash_to_uniform(hashes[rows], [step, trial]))
                    / weights[rows]
                )
                samples = [
                    (keys[row], coordinates[:, rows[row]].tolist())
                    for row in np.argsort(keys)[:NUM_CANDIDATES]
                ]
                costs[trial] += weights.sum()
                reservoirs[trial] = sorted(reservoirs[trial] + samples)[:NUM_CANDIDATES]
        reservoirs = pa.array(
            reservoirs,
            pa.list_(
                pa.struct({"time": pa.float64(), "point": pa.list_(pa.float64())})
            ),
        )
        yield pa.record_batch(
            {"trial": range(len(trials)), "cost": costs, "winners": reservoirs}
        )

    costs = np.zeros(len(trials))
    reservoirs = [[] for _ in trials]
    schema = "trial bigint, cost double, winners array<struct<time: double, point: array<double>>>"
    for trial, cost, samples in distinct_points.mapInArrow(
        sample_partition, schema
    ).collect():
        costs[trial] += cost
        reservoirs[trial] = sorted(reservoirs[trial] + samples)[:NUM_CANDIDATES]
    return [
        (cost, [np.array(point) for _, point in samples])
        for cost, samples in zip(costs, reservoirs)
    ]


def _hash_to_uniform(hashes: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """A number between 0 and 1 for each hash, which is new for each draw."""
    offset, multiplier_a, multiplier_b = (
        np.random.default_rng(seed).integers(2**64, size=3, dtype=np.uint64) | 1
    )
    mixed = (hashes.view(np.uint64) + offset) * multiplier_a
    return (((mixed ^ mixed >> 32) * multiplier_b >> 11) + 0.5) / 2**53


def _to_coordinate_matrix(points: pa.ListArray) -> np.ndarray:
    """Convert points to a matrix with one row per dimension and one column per point."""
    return np.ascontiguousarray(points.flatten().to_numpy().reshape(len(points), -1).T)


def _squared_distances(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return one row of squared distances per centre. Direct subtraction keeps equal points and centres exactly tied."""
    distances = np.zeros((len(centres), coordinates.shape[1]))
    for point_values, centre_values in zip(coordinates, centres.T):
        distances += (point_values - centre_values[:, None]) ** 2
    return distances


def _find_nearest_centres(
    coordinates: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = _squared_distances(coordinates, centres)
    return distances.argmin(axis=0), distances.min(axis=0)


def _sums(
    labels: np.ndarray, columns: Sequence[np.ndarray], num_clusters: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(labels, column, num_clusters) for column in columns]
    )


def _compute_means(
    sums: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
