"""Skew-aware joins that broadcast tables measured to be small and otherwise salt hot keys."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gapscout.runtime import materialize, get_shuffle_partitions

# Broadcast thresholds as (session config key, default value).
BROADCAST_LOOKUP_BYTES = ("spark.gapscout.broadcast.lookupBytes", 64 * 2**20)
BROADCAST_SUMMARY_ROWS = ("spark.gapscout.broadcast.summaryRows", 20_000)

MIN_ROWS_PER_SALT = 100
SALTS_PER_TASK = 16
HOT_KEY_SAMPLE_FRACTION = 0.01
STREAM_SALT_BUCKETS = 16


def materialize_group_stats(stats: DataFrame) -> DataFrame:
    """Eagerly compute per-group statistics so they can be joined back to their source rows.

    Small results are broadcast, because shuffling by group would send each group to a single task.
    Results of up to ``BROADCAST_SUMMARY_ROWS`` rows are inlined in the plan; larger ones are
    checkpointed. Above ``BROADCAST_LOOKUP_BYTES`` no broadcast hint is applied.
    """
    max_rows = _get_int_conf(stats, *BROADCAST_SUMMARY_ROWS)
    head = stats.limit(max_rows + 1).toArrow()
    if head.num_rows <= max_rows and head.nbytes <= _get_int_conf(
        stats, *BROADCAST_LOOKUP_BYTES
    ):
        return F.broadcast(stats.sparkSession.createDataFrame(head, stats.schema))
    materialized = materialize(stats)
    return (
        F.broadcast(materialized) if _is_broadcastable(materialized) else materialized
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a large, skewed ``facts`` table to a stored or materialized ``lookup`` with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A lookup that fits within
    ``BROADCAST_LOOKUP_BYTES`` is broadcast to avoid shuffling the facts; otherwise this uses ``salted_join``.
    """
    if _is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, how, counts)


def stream_lookup_join(
    stream: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Streaming variant of an inner ``lookup_join``, where hot keys cannot be known in advance.

    If the lookup exceeds ``BROADCAST_LOOKUP_BYTES``, every key is salted into ``STREAM_SALT_BUCKETS``
    buckets by hashing the ``spread_by`` column.
    """
    if _is_broadcastable(lookup):
        return stream.join(F.broadcast(lookup), list(keys))
    salted_stream = stream.withColumn(
        "_part", F.pmod(F.hash(spread_by), F.lit(STREAM_SALT_BUCKETS))
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {STREAM_SALT_BUCKETS - 1})) AS _part"
    )
    return salted_stream.join(replicated_lookup, [*keys, "_part"]).drop("_part")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    rows_per_salt: int = MIN_ROWS_PER_SALT,
) -> DataFrame:
    """Shuffle join that salts hot keys, limiting each salt bucket to a fraction of a task's share of rows.

    ``counts`` is a stored table with the number of fact rows per key in a ``count`` column. If omitted,
    it is estimated by sampling ``facts`` in an extra pass. The target bucket size is at least
    ``rows_per_salt`` rows. There are at most ``SALTS_PER_TASK`` hot keys per task.

    The counts only affect partitioning, never the join result. A fact row's salt is a hash of its
    numeric columns and its input partition ID, which spreads out exact duplicates. The salt does
    not depend on row order, so it is deterministic across task retries.
    """
    spark, keys = facts.sparkSession, list(keys)
    if counts is None:
        key_sample = facts.select(*keys).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        counts = materialize(
            key_sample.groupBy(*keys).agg(
                (F.count("*") / HOT_KEY_SAMPLE_FRACTION).alias("count")
            )
        )
    [[total_rows]] = counts.agg(F.sum("count")).collect()
    bucket_size = max(
        rows_per_salt,
        (total_rows or 0) / (SALTS_PER_TASK * get_shuffle_partitions(spark)),
    )

    # Cast to the fact table's key types: equal keys only hash the same if their types match.
    fact_schema = facts.schema.toNullable()
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(fact_schema[key].dataType) for key in keys)
    ).alias("_key")
    hot_keys = counts.select(
        key_hash, F.ceil(F.col("count") / bucket_size).alias("_parts")
    ).filter("_parts > 1")
    salt_counts = dict(hot_keys.collect())
    if not salt_counts:
        return facts.join(lookup, keys, how)
    hot_keys = F.broadcast(
        spark.createDataFrame(
            pa.table([list(salt_counts), list(salt_counts.values())], hot_keys.columns)
        )
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key", key_hash).join(hot_keys, "_key", "left").drop("_key")
        )

    num_salts = F.coalesce("_parts", F.lit(1))
    numeric_cols = (
        f"`{field.name}`"
        for field in facts.schema
        if isinstance(field.dataType, NumericType)
    )
    salted_facts = with_salt_count(facts).withColumn(
        "_parts", F.pmod(F.xxhash64(F.spark_partition_id(), *numeric_cols), num_salts)
    )
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_parts", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_parts"], how).drop("_parts")


def _is_broadcastable(lookup: DataFrame) -> bool:
    """Check the uncompressed size against the broadcast threshold, sizing nested values by their string length."""
    non_numeric_cols = (
        field.name
        for field in lookup.schema
        if not isinstance(field.dataType, NumericType)
    )
    size_exprs = [
        f"{8 * (len(lookup.columns) + 1)}L",
        *(f"nvl(octet_length(string(`{name}`)), 0)" for name in non_numeric_cols),
    ]
    [size_bytes] = lookup.selectExpr(f"nvl(sum({' + '.join(size_exprs)}), 0)").first()
    return size_bytes <= _get_int_conf(lookup, *BROADCAST_LOOKUP_BYTES)


def _get_int_conf(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))
