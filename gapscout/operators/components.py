"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.operators.joins import salted_join
from gapscout.runtime import store

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_LINKS_IN_MEMORY = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``node`` and ``component`` row for each node of the edge list with columns ``a`` and ``b``.

    The component label is one of the component's nodes. In each iteration, tasks compute local
    components over bounded batches of edges, and every node merges into the lowest-hash node in its
    local components. This shrinks any graph by a constant factor on average, so even a long chain
    takes a logarithmic number of iterations. Nodes that only have self-loops are excluded.
    """
    mappings = []
    for iteration in itertools.count():
        edges = store(
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct(),
            "links",
        )
        if edges.isEmpty():
            break
        mapping = store(_find_merge_targets(edges, iteration), "merges")
        mappings.append(mapping)
        for endpoint in "ab":
            targets = mapping.toDF(endpoint, "target", "count")
            edges = salted_join(
                edges, targets.drop("count"), [endpoint], counts=targets
            )
            edges = edges.withColumn(endpoint, F.col("target")).drop("target")
    labels = (
        mappings.pop().drop("count") if mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(mappings):
        sizes = mapping.groupBy("component").count()
        labels = salted_join(
            mapping.drop("count"),
            labels.toDF("component", "final"),
            ["component"],
            "left",
            sizes,
        )
        labels = labels.selectExpr("node", "coalesce(final, component) AS component")
    return labels


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find over edges ``(a, b)`` to a copy of ``roots``, each node's lowest reachable node index."""
    roots = roots.copy()
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node with the ``component`` it merges into and its degree as ``count``."""
    node_type = edges.schema["a"].dataType.simpleString()
    hashed = edges.selectExpr(
        "a",
        "b",
        f"xxhash64({iteration}, a) AS hash_a",
        f"xxhash64({iteration}, b) AS hash_b",
    )
    return (
        hashed.mapInArrow(
            _find_local_components, f"node {node_type}, root {node_type}, links bigint"
        )
        .groupBy("node")
        .agg(
            F.expr(f"min_by(root, xxhash64({iteration}, root)) AS component"),
            F.expr("sum(links) AS count"),
        )
    )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches):
        endpoints = pa.concat_arrays([edges["a"], edges["b"]])
        nodes = endpoints.take(
            np.argsort(np.concatenate([edges["hash_a"], edges["hash_b"]]))
        ).unique()
        node_indices = pc.index_in(endpoints, nodes).to_numpy()
        roots = merge_roots(np.arange(len(nodes)), *np.split(node_indices, 2))
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(roots),
                "links": np.bincount(node_indices),
            }
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_LINKS_IN_MEMORY:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)
