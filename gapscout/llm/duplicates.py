"""Shared deduplication helpers: row keys, first-occurrence detection and connected component ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.operators.components import connected_components
from gapscout.operators.joins import salted_join
from gapscout.runtime import store


def row_key() -> Column:
    """Build a composite key of id and text hash that distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_duplicate_digests(
    documents: DataFrame, doc_digests: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``, an array of each document's digests that also occur in a document with a smaller id.

    ``doc_digests`` has ``doc_id`` and ``digest`` columns and is read twice. Digests are counted with
    partial aggregation, and the counts are used to salt hot keys in the subsequent join. The texts
    are shuffled once, by id.
    """
    doc_digests = doc_digests.filter("doc_id IS NOT NULL")
    digest_stats = doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("count")
    )
    shared_digests = store(digest_stats.filter("count > 1"), "shared-digests")
    duplicates = (
        salted_join(
            doc_digests, shared_digests.drop("count"), ["digest"], counts=shared_digests
        )
        .filter("doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_set("digest").alias(output_column))
    )
    return documents.join(duplicates, "doc_id", "left").withColumn(
        output_column, F.coalesce(output_column, F.array())
    )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in the connected component of each stored ``node``.

    Also adds ``component``, a label that distinguishes components even when ids are null or duplicated.
    """
    labelled = nodes.join(connected_components(edges), "node", "left")
    labelled = store(
        labelled.withColumn("component", F.coalesce("component", "node")),
        "labelled-nodes",
    )
    components = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("count")
    )
    non_singletons = store(components.filter("count > 1"), "components")
    joined = salted_join(
        labelled, non_singletons.drop("count"), ["component"], "left", non_singletons
    )
    return joined.withColumn("component_id", F.coalesce("component_id", "first_id"))
