"""Approximate k-nearest-neighbour search by cosine similarity, without an all-pairs comparison.

About sqrt(n) rows are sampled as pivots, and each row is assigned to the Voronoi cell of its nearest
pivot, so dense regions get more cells. A row first searches its own cell. Its k-th best match
there sets a search radius, and it then probes every other cell whose boundary lies within
``reach`` times that radius. A reach of 1 is exact; the default gives about 97% recall at a
fraction of the cost. Each task processes a bounded number of a cell's indexed rows and
queries, however dense the cell is.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.functions.measures import length
from gapscout.operators.joins import lookup_join, materialize_group_stats
from gapscout.operators.ranking import top_n_per_group
from gapscout.runtime import materialize, get_shuffle_partitions, store

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_REACH = 0.45
ROWS_PER_TASK = 20_000
SCORES_PER_BLOCK = 2**21

SIMILARITY_RESOLUTION = 1e-7
"""Quantization step for unit vectors. Cosine similarity cannot separate closer ones, so they would skew one cell."""


def find_most_similar(
    df: DataFrame,
    keys: Sequence[str],
    vector_cols: Sequence[str],
    count: int,
    reach: float = DEFAULT_REACH,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each row's top ``count`` matches as ``keys``, ``match_rank``, ``match_<key>`` and exact ``similarity``.

    Only the first ``count + 1`` rows with the same direction are indexed: any further duplicate
    cannot be a better match than those rows, and they are also its own best matches.
    """
    unit_exprs = ", ".join(f"nvl({name} / norm, 0D)" for name in vector_cols)
    points = (
        df.withColumn("norm", length(vector_cols))
        .selectExpr(
            f"struct({', '.join(keys)}) AS id",
            f"array({unit_exprs}) AS unit",
            "norm IS NULL AS zero",
        )
        .selectExpr(
            "*",
            f"transform(unit, x -> bigint(rint(x / {SIMILARITY_RESOLUTION}))) AS direction",
        )
    )
    indexed = materialize(
        top_n_per_group(points, ["direction"], ["id"], count + 1, "copy")
    )
    total, max_duplicates = indexed.selectExpr("count(*)", "nvl(max(copy), 0)").first()
    candidates = search_cells(
        indexed.select("id", "unit"), total, count, reach, rows_per_task
    )
    if max_duplicates > count:
        unindexed = points.join(indexed, "id", "left_anti")
        representatives = indexed.filter(f"copy <= {count}").selectExpr(
            "direction", "id AS match"
        )
        representatives = materialize(
            representatives.join(
                indexed.filter(f"copy > {count}"), "direction", "left_semi"
            )
        )
        duplicate_matches = lookup_join(
            unindexed.select("id", "zero", "direction"), representatives, ["direction"]
        )
        candidates = candidates.union(
            duplicate_matches.selectExpr("id", "match", "IF(zero, 0D, 1D)")
        )
    match_keys = [f"match_{key}" for key in keys]
    pairs = candidates.select("id.*", "match.*", "similarity").toDF(
        *keys, *match_keys, "similarity"
    )
    top_matches = top_n_per_group(
        pairs, keys, [F.desc("similarity"), *match_keys], count, "match_rank"
    )
    return top_matches.selectExpr(
        *keys, "int(match_rank) AS match_rank", *match_keys, "similarity"
    )


def search_cells(
    points: DataFrame, total: int, count: int, reach: float, rows_per_task: int
) -> DataFrame:
    """Return ``id``, ``match`` and ``similarity`` candidates, about ``count`` per query and probed cell shard."""
    pivot_count = min(math.isqrt(total), total // (4 * count)) + 1
    pivot_rows = points.orderBy(F.xxhash64("id")).limit(pivot_count).collect()
    pivots = points.sparkSession.sparkContext.broadcast(
        np.unique([row.unit for row in pivot_rows], axis=0)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [
                scores.argmax(axis=1)
                for _, scores in _iter_score_blocks(
                    _to_unit_matrix(batch), pivots.value
                )
            ]
            yield batch.append_column("cell", pa.array(np.concatenate(cells)))

    def plan_probes(shard: pa.Table) -> pa.Table:
        return _plan_cell_probes(shard, pivots.value, count, reach)

    def match_tile(tile: pa.Table) -> pa.Table:
        return _find_top_matches(tile, count)

    id_type = points.schema["id"].dataType.simpleString()
    indexed_schema = f"id {id_type}, unit array<double>, cell bigint"
    indexed = materialize(points.mapInArrow(assign_cells, indexed_schema))
    shard_counts = materialize_group_stats(
        indexed.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_task).alias("parts"))
    )
    shards = indexed.join(shard_counts, "cell").groupBy(
        "cell", F.expr("pmod(hash(id), parts) AS part")
    )
    probes = store(
        shards.applyInArrow(plan_probes, f"{indexed_schema}, to_beat double"), "visits"
    )
    probe_shard_counts = materialize_group_stats(
        probes.groupBy("cell").agg(F.ceil(F.count("*") / rows_per_task).alias("shifts"))
    )

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        tile_exprs = (
            f"pmod(hash(id), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}",
        )
        return (
            df.join(shard_counts, "cell")
            .join(probe_shard_counts, "cell")
            .selectExpr(*df.columns, *tile_exprs)
        )

    tile_keys = ["cell", "part", "shift"]
    tiles = assign_tiles(probes, "shift", "part").unionByName(
        assign_tiles(indexed, "part", "shift"), allowMissingColumns=True
    )
    tiles = tiles.repartition(
        get_shuffle_partitions(points.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(
        match_tile, f"id {id_type}, match {id_type}, similarity double"
    ).filter("id != match")


def _plan_cell_probes(
    shard: pa.Table, pivots: np.ndarray, count: int, reach: float
) -> pa.Table:
    """Replicate each row of a cell shard once for every cell it must probe, including its own."""
    unit_vectors = _to_unit_matrix(shard)
    own_cell = shard["cell"][0].as_py()
    thresholds = np.full(len(unit_vectors), -np.inf)
    if len(unit_vectors) > count:
        # A row is its own best match, so the threshold is its (count + 1)-th highest score.
        thresholds = np.concatenate(
            [
                np.partition(s, -count - 1)[:, -count - 1]
                for _, s in _iter_score_blocks(unit_vectors, unit_vectors)
            ]
        )
    sine = np.sqrt(1 - np.clip(thresholds, 0, 1) ** 2)
    radius = np.where(thresholds > 0, reach * sine, 2.0)
    pivot_distances = np.linalg.norm(pivots - pivots[own_cell], axis=1)
    rows, cells = [], []
    for block, scores in _iter_score_blocks(unit_vectors, pivots):
        block_rows, probed_cells = np.nonzero(
            scores[:, [own_cell]] - scores <= radius[block, None] * pivot_distances
        )
        rows.append(block_rows + block.start)
        cells.append(probed_cells)
    rows = np.concatenate(rows)
    cells = np.concatenate(cells)
    return pa.table(
        {
            "id": shard["id"].take(rows),
            "unit": shard["unit"].take(rows),
            "cell": cells,
            "to_beat": thresholds[rows] - 1e-12,
        }
    )


def _find_top_matches(tile: pa.Table, count: int) -> pa.Table:
    """Return each query's top matches among the indexed rows that meet its ``to_beat`` threshold.

    Indexed rows are those with a null ``to_beat``. A query may match itself, so up to ``count + 1``
    matches are kept.
    """
    queries, indexed = (
        tile.filter(predicate(tile["to_beat"]))
        for predicate in (pc.is_valid, pc.is_null)
    )
    thresholds = queries["to_beat"].to_numpy()
    matches = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    for block, scores in (
        _iter_score_blocks(_to_unit_matrix(queries), _to_unit_matrix(indexed))
        if len(queries) and len(indexed)
        else ()
    ):
        block_rows, match_idx = np.nonzero(scores >= thresholds[block, None])
        similarity = scores[block_rows, match_idx]
        order = np.lexsort((-similarity, block_rows))
        top = order[
            np.arange(len(order))
            - np.searchsorted(block_rows[order], block_rows[order])
            <= count
        ]
        matches.append((block_rows[top] + block.start, match_idx[top], similarity[top]))
    query_idx, match_idx, similarity = map(np.concatenate, zip(*matches))
    columns = [queries["id"].take(query_idx), indexed["id"].take(match_idx), similarity]
    return pa.table(columns, ["id", "match", "similarity"])


def _to_unit_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pa.chunked_array(rows["unit"])
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, -1)
    )


def _iter_score_blocks(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the dot products of ``queries`` with ``targets`` in blocks to bound memory usage."""
    block_size = max(SCORES_PER_BLOCK // max(len(targets), 1), 1)
    for start in range(0, len(queries), block_size):
        block = slice(start, start + block_size)
        yield block, queries[block] @ targets.T
