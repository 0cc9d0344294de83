"""Near-duplicate detection with SimHash, using deletion-variant signatures to generate candidates.

Fingerprints within Hamming distance ``k`` differ by at most one bit in at least one of ``k // 2 + 1``
segments. A signature is a segment with one bit replaced by a wildcard, so such fingerprints share
at least one of their 64 signatures. These segments are almost twice as long as the ``k + 1`` segments
needed for exact matching, which reduces false-positive candidates by orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.llm.duplicates import row_key, unique_column_name, with_component_ids
from gapscout.llm.texts import (
    blockwise_udf,
    bytes_or_empty,
    slice_by_size,
    get_sizes,
    expand_spans,
)
from gapscout.operators.components import merge_roots
from gapscout.operators.joins import lookup_join, salted_join
from gapscout.runtime import get_shuffle_partitions, store

SHINGLE_SEED = 42
MAX_COMPARISONS_IN_MEMORY = 2**20


def fingerprint(column: str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text: a per-bit majority vote over the XXH64 hashes of its shingles.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A null text or one without words has fingerprint zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return blockwise_udf(simhash, "bigint")(bytes_or_empty(column))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 256,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``. Null and
    empty texts are matched like any other. Rows with a null or duplicate id count as separate documents; a
    group with only null ids has a null ``component_id``. ``block_size`` only affects how work is partitioned.
    Long texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    groups = _assign_components(documents, shingle_words, max_distance, block_size)
    return groups.select(
        "row.doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 256,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id.

    Null ids sort last, and ties are broken by the hash of the text.
    All columns are preserved, and empty input gives empty output.
    """
    groups = _assign_components(documents, shingle_words, max_distance, block_size)
    key_col = unique_column_name(documents, "row")
    canonical_keys = groups.groupBy("component").agg(
        F.min_by("row", F.struct(F.isnull("row.doc_id"), "row")).alias(key_col)
    )
    return (
        documents.withColumn(key_col, row_key())
        .join(canonical_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_size: int = 256
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all similar values of ``node``, which must be materialized and distinct.

    Fingerprints are bucketed by signature. Buckets larger than ``block_size`` are hash-partitioned
    into blocks, and each pair of blocks gets its own join key. Tasks verify the Hamming distances
    and return a spanning forest, so a large cluster of near duplicates never explodes into one row per pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    signature_cols = ["wildcard", "bits"]
    tile_cols = ["wildcard", "bits", "row", "column"]
    variants = fingerprints.select(
        "node",
        F.posexplode(F.lit(_build_segment_masks(max_distance))).alias(
            "wildcard", "mask"
        ),
    )
    variants = variants.selectExpr("wildcard", "node & mask AS bits", "node")
    hot_signatures = store(
        variants.groupBy(*signature_cols).count().filter(f"count > {block_size}"),
        "crowded-signatures",
    )

    buckets = (
        lookup_join(
            variants, hot_signatures, signature_cols, "left_anti", hot_signatures
        )
        .repartition(*signature_cols)
        .groupBy(*signature_cols)
        .agg(F.collect_list("node").alias("members"))
        .filter("size(members) > 1")
    )
    blocks = (
        lookup_join(variants, hot_signatures, signature_cols, counts=hot_signatures)
        .withColumn("parts", F.ceil(F.col("count") / block_size))
        .groupBy(
            *signature_cols, "parts", F.expr("pmod(xxhash64(node), parts) AS part")
        )
        .agg(F.collect_list("node").alias("members"))
    )
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    left = blocks.selectExpr(
        *signature_cols,
        "part AS row",
        "explode(sequence(part, parts - 1)) AS column",
        "members AS a",
    )
    right = blocks.selectExpr(
        *signature_cols,
        "explode(sequence(0, part)) AS row",
        "part AS column",
        "members AS b",
    )
    tiles = (
        left.repartition(num_partitions, *tile_cols)
        .join(right.repartition(num_partitions, *tile_cols), tile_cols)
        .select("a", "b")
    )
    candidates = buckets.selectExpr("members AS a", "members AS b").union(tiles)
    return candidates.mapInArrow(
        partial(_verify_candidates, max_distance), "a bigint, b bigint"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each document's ``row`` key, fingerprint (``node``), ``component`` and ``component_id``."""
    fingerprints = documents.select(
        row_key().alias("row"), fingerprint("text", shingle_words).alias("node")
    )
    fingerprints = store(fingerprints, "fingerprints").select("*", "row.doc_id")
    nodes = fingerprints.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    nodes = store(nodes, "distinct-fingerprints")
    partitioned_nodes = nodes.select("node").repartition(
        get_shuffle_partitions(documents.sparkSession), "node"
    )
    components = with_component_ids(
        nodes.drop("count"),
        link_similar_fingerprints(partitioned_nodes, max_distance, block_size),
    )
    return salted_join(fingerprints, components, ["node"], counts=nodes)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _build_segment_masks(max_distance: int) -> np.ndarray:
    """Return one mask for each of the 64 bits, selecting the other bits in its segment."""
    num_segments = max_distance // 2 + 1
    boundaries = [64 * segment // num_segments for segment in range(num_segments + 1)]
    masks = [
        2**stop - 2**start - 2**bit
        for start, stop in pairwise(boundaries)
        for bit in range(start, stop)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _verify_candidates(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs from each row's lists ``a`` and ``b``, and link each match to its component's smallest fingerprint."""
    for batch in batches:
        a_sizes = get_sizes(batch["a"])
        b_sizes = get_sizes(batch["b"])
        for row_slice in slice_by_size(a_sizes * b_sizes, MAX_COMPARISONS_IN_MEMORY):
            n_a, n_b = a_sizes[row_slice], b_sizes[row_slice]
            pair_counts = np.repeat(n_b, n_a)
            a = np.repeat(batch["a"][row_slice].flatten().to_numpy(), pair_counts)
            b = (
                batch["b"][row_slice]
                .flatten()
                .to_numpy()[
                    expand_spans(np.repeat(np.cumsum(n_b) - n_b, n_a), pair_counts)
                ]
            )
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            nodes, endpoints = np.unique(
                np.concatenate([a[is_match], b[is_match]]), return_inverse=True
            )
            roots = nodes[merge_roots(np.arange(len(nodes)), *np.split(endpoints, 2))]
            yield pa.record_batch(
                {"a": roots[roots != nodes], "b": nodes[roots != nodes]}
            )
