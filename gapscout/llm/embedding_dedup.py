"""Near-duplicate vector detection with an epsilon grid order join (Boehm, Braunmueller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least ``c`` are at most ``epsilon = sqrt(2 - 2c)`` apart, and
so are their projections onto the leading principal components. Vectors are sorted by cell in a grid of
that width and self-joined recursively: interval pairs whose bounding boxes are more than epsilon apart
are pruned, and the rest are split. Spark recurses down to the block level, and tasks continue within each
candidate block pair. The result is exact. Pruning efficiency depends on how much of the variance the
leading components explain.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.llm.duplicates import with_component_ids
from gapscout.llm.texts import blockwise_udf, get_sizes
from gapscout.operators.components import merge_roots
from gapscout.operators.joins import salted_join
from gapscout.operators.ranking import rank_within_groups
from gapscout.runtime import get_shuffle_partitions, store

FAN_OUT = 16
LEAF_SIZE = 512

# Safety margin so that rounding error never causes pruning or prefiltering to drop a true match.
DISTANCE_TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    dimensions: int = 8,
    block_size: int = 4096,
) -> DataFrame:
    """Cluster rows whose ``embedding`` cosine similarity, in double precision, is at least ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows it matches directly),
    ``component_id`` (smallest id in its connected component) and ``kept`` (whether the two ids are equal).
    ``dimensions`` and ``block_size`` affect performance only. Exact duplicates are collapsed before the
    join, and tasks return counts and a spanning forest instead of pairs.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match. Vectors of
    different lengths never match each other. Rows with null or duplicate ids are treated as separate vectors.
    Empty input gives empty output, and other columns are ignored.
    """
    is_valid_expr = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    digest_expr = "named_struct('high', xxhash64(embedding), 'low', xxhash64(1, embedding)) AS digest"
    hashed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        digest_expr,
        f"({is_valid_expr}) <=> true AS usable",
    )
    by_vector = hashed.filter("usable").groupBy("digest", "embedding")
    distinct_vectors = store(
        by_vector.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("count")),
        "distinct-vectors",
    )

    epsilon = math.sqrt(2 - 2 * min_cosine) + DISTANCE_TOLERANCE
    sorted_vectors = _sort_by_grid_order(
        distinct_vectors, dimensions, epsilon
    ).selectExpr("*", f"(node - 1) DIV {block_size} AS block")

    def join_blocks(block_pair: tuple, table: pa.Table) -> pa.Table:
        return _join_blocks(
            table.sort_by("node"),
            block_pair[0].as_py(),
            block_pair[1].as_py(),
            min_cosine,
            epsilon,
        )

    block_pairs = _find_candidate_block_pairs(
        sorted_vectors, dimensions, epsilon
    ).selectExpr("*", "explode(array_distinct(array(a, b))) AS block")
    tiles = sorted_vectors.select("block", "node", "count", "point", "embedding").join(
        block_pairs, "block"
    )
    tiles = tiles.repartition(
        get_shuffle_partitions(vectors.sparkSession), "a", "b"
    ).groupBy("a", "b")
    edges = store(
        tiles.applyInArrow(join_blocks, "node bigint, root bigint, links bigint"),
        "vector-links",
    )

    nodes = with_component_ids(
        sorted_vectors.select("node", "digest", "first_id", "count"),
        edges.toDF("a", "b", "links"),
    )
    nodes = nodes.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    clustered = salted_join(
        hashed.filter("usable").select("vec_id", "digest"),
        nodes,
        ["digest"],
        counts=distinct_vectors,
    )
    return (
        clustered.selectExpr(
            "vec_id", "nvl(links, 0) + count - 1 AS n_links", "component_id"
        )
        .union(hashed.filter("NOT usable").selectExpr("vec_id", "0L", "vec_id"))
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def find_candidate_intervals(
    points: np.ndarray, a: slice, b: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals that may contain points within ``epsilon``. ``a`` and ``b`` must be equal or disjoint."""
    gaps = np.maximum(
        points[a].min(axis=0) - points[b].max(axis=0),
        points[b].min(axis=0) - points[a].max(axis=0),
    )
    if np.linalg.norm(gaps.clip(0)) > epsilon:
        return
    a, b = sorted([a, b], key=lambda interval: interval.start - interval.stop)
    if a.stop - a.start <= LEAF_SIZE:
        yield a, b
        return
    middle = (a.start + a.stop) // 2
    low = slice(a.start, middle)
    high = slice(middle, a.stop)
    for interval_pair in (
        [(low, low), (low, high), (high, high)] if a == b else [(low, b), (high, b)]
    ):
        yield from find_candidate_intervals(points, *interval_pair, epsilon)


def _sort_by_grid_order(
    distinct_vectors: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Add each vector's PCA projection as ``point`` and its rank in grid cell order as ``node``."""
    axes = _compute_principal_axes(distinct_vectors, dimensions)

    def project(embeddings: pa.Array) -> pa.Array:
        points = _l2_normalize(_to_scaled_matrix(embeddings, len(axes))) @ axes
        return pa.FixedSizeListArray.from_arrays(points.ravel(), dimensions).cast(
            pa.list_(pa.float64())
        )

    points = distinct_vectors.withColumn(
        "point", blockwise_udf(project, "array<double>")("embedding")
    )
    return rank_within_groups(
        points,
        [],
        [F.transform("point", lambda x: F.floor(x / epsilon)), "digest"],
        "node",
    )


def _compute_principal_axes(distinct_vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Return, as columns, the leading covariance eigenvectors of the normalized vectors of the most common length."""
    most_common = (
        distinct_vectors.groupBy(F.size("embedding").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    width, count = most_common or (1, 1)
    moment_sums = (
        distinct_vectors.select("embedding")
        .mapInArrow(
            partial(_compute_partial_moments, width), "place bigint, total double"
        )
        .groupBy("place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    moments = (
        np.bincount(
            moment_sums["place"].to_numpy(),
            moment_sums["total"].to_numpy(),
            (width + 1) * width,
        )
        / count
    )
    mean = moments[:width]
    second_moment = moments[width:].reshape(width, width)
    axes = np.linalg.eigh(second_moment - np.outer(mean, mean)).eigenvectors[:, ::-1][
        :, :dimensions
    ]
    return np.pad(axes, [(0, 0), (0, dimensions - axes.shape[1])])


def _compute_partial_moments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((width + 1, width))
    for batch in batches:
        unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"], width))
        totals += np.vstack([unit_vectors.sum(axis=0), unit_vectors.T @ unit_vectors])
    yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})


def _find_candidate_block_pairs(
    sorted_vectors: DataFrame, dimensions: int, epsilon: float
) -> DataFrame:
    """Return the block pairs ``a <= b`` that may contain a match, using top-down bounding box pruning."""

    def merge_bounding_boxes(boxes: DataFrame, span: int) -> DataFrame:
        low = F.array(*(F.min(F.col("low")[axis]) for axis in range(dimensions)))
        high = F.array(*(F.max(F.col("high")[axis]) for axis in range(dimensions)))
        return boxes.groupBy(F.expr(f"block DIV {span} AS block")).agg(
            low.alias("low"), high.alias("high")
        )

    block_boxes = store(
        merge_bounding_boxes(
            sorted_vectors.selectExpr("block", "point AS low", "point AS high"), 1
        ),
        "block-boxes",
    )
    gaps_expr = "zip_with(zip_with(low_a, high_b, (l, h) -> l - h), zip_with(low_b, high_a, (l, h) -> l - h), "
    gaps_expr += "(x, y) -> greatest(x, y, 0D))"
    pairs = block_boxes.filter("block = 0").selectExpr("block AS a", "block AS b")
    for level in reversed(range(int(math.log(block_boxes.count() + 1, FAN_OUT)) + 1)):
        boxes = merge_bounding_boxes(block_boxes, FAN_OUT**level)
        for side in "ab":
            children = F.explode(
                F.sequence(F.col(side) * FAN_OUT, (F.col(side) + 1) * FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children).join(
                boxes.toDF(side, f"low_{side}", f"high_{side}"), side
            )
        pairs = pairs.filter(
            f"a <= b AND aggregate({gaps_expr}, 0D, (sum, gap) -> sum + gap * gap) <= {epsilon**2}"
        )
        pairs = pairs.select("a", "b")
    return pairs


def _join_blocks(
    table: pa.Table, block_a: int, block_b: int, min_cosine: float, epsilon: float
) -> pa.Table:
    """Similarity-join two blocks, returning each matched vector's match count (``links``) and union-find ``root``."""
    nodes, blocks, counts = (
        table[name].to_numpy() for name in ("node", "block", "count")
    )
    embeddings, points = (
        table[name].combine_chunks() for name in ("embedding", "point")
    )
    points = points.flatten().to_numpy().reshape(len(nodes), -1)
    widths = get_sizes(embeddings)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for width in np.intersect1d(widths[blocks == block_a], widths[blocks == block_b]):
        rows = np.flatnonzero(widths == width)
        matrix = _to_scaled_matrix(embeddings.take(rows), width)
        unit_f32 = _l2_normalize(matrix).astype(np.float32)
        sq_norms = (matrix * matrix).sum(axis=1)
        block_slices = (
            slice(*np.searchsorted(blocks[rows], [block, block + 1]))
            for block in (block_a, block_b)
        )
        for a, b in find_candidate_intervals(points[rows], *block_slices, epsilon):
            candidates = a.start + np.flatnonzero(
                (unit_f32[a] @ unit_f32[b].T).max(axis=1)
                >= min_cosine - DISTANCE_TOLERANCE
            )
            i, j = np.nonzero(
                matrix[candidates]
                @ matrix[b].T
                / np.sqrt(np.outer(sq_norms[candidates], sq_norms[b]))
                >= min_cosine
            )
            i, j = rows[candidates[i]], rows[b.start + j]
            i, j = (i[i < j], j[i < j]) if a == b else (i, j)
            np.add.at(link_counts, i, counts[j])
            np.add.at(link_counts, j, counts[i])
            roots = merge_roots(roots, i, j)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Stack vectors of length ``width`` into a matrix, with zero rows for vectors of other lengths.

    Each row is scaled by a power of two, which is exact and prevents overflow when squaring.
    """
    matches_width = get_sizes(embeddings) == width
    matrix = np.zeros((len(embeddings), width))
    matrix[matches_width] = (
        embeddings.filter(matches_width).flatten().to_numpy().reshape(-1, width)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
