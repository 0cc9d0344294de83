"""An incremental index of sparse suffix arrays, built with the logarithmic method (Bentley and Saxe, 1980).

Each batch gets its own suffix array, which is merge-joined against the existing levels. Levels with the same
number of batches are then merged, like carries in a binary counter, so ``n`` batches occupy at most
``log2(n) + 1`` levels and each suffix is rewritten at most that many times.

Each substring of the configured length is represented by one suffix, selected from the substring's bytes alone
(its minimizer), so adjacent substrings usually share a suffix. Identical substrings select suffixes with
the same prefix (the ``head`` column), so every long match appears as a prefix match, or tie.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscout.folders import Folder
from gapscout.llm.texts import iter_text_blocks, bytes_or_empty, sliding_minimum
from gapscout.runtime import get_shuffle_partitions, store
from gapscout.sources.tables import BatchTable, BucketedTable

PREFIX_BYTES = 32
MAX_SUFFIXES_IN_MEMORY = 250_000
LOCATION_SCHEMA = "key bigint, position int"

# ``leads`` marks the first suffix with a given prefix. ``tied`` marks every suffix whose prefix is not unique.
SUFFIX_SCHEMA = f"head binary, {LOCATION_SCHEMA}, leads boolean, tied boolean"


@dataclass(frozen=True)
class SuffixSampler:
    """Selects the minimizer suffixes that represent a text's substrings of ``length`` bytes."""

    length: int

    def sample(
        self, text: bytes
    ) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
        """Return each minimizer position with the start and stop of the substrings it represents, and redundant spans.

        A span is redundant if its bytes have already occurred twice, as in periodic text. It is a known
        duplicate, so indexing its suffix would add no information.
        """
        if len(text) < self.length:
            return [], []
        hashes = np.frombuffer(text, np.uint8).astype(np.uint32)
        width = 1
        while width < PREFIX_BYTES:
            hashes = (hashes[:-width] ^ hashes[:-width] >> 15) * np.uint32(
                0x9E3779B1
            ) + hashes[width:]
            width *= 2
        sort_keys = hashes.astype(np.uint64) << 32 | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = sliding_minimum(sort_keys, self.length - PREFIX_BYTES + 1).astype(
            np.uint32
        )
        starts = [0, *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()]
        samples = []
        redundant_spans = []
        span_counts = Counter()
        for position, start, next_start in zip(
            minimizers[starts].tolist(), starts, [*starts[1:], len(minimizers)]
        ):
            stop = next_start - 1 + self.length
            span_counts[span := text[start:stop]] += 1
            if span_counts[span] <= 2:
                samples.append((position, start, stop))
            elif redundant_spans and start <= redundant_spans[-1][1]:
                redundant_spans[-1] = (redundant_spans[-1][0], stop)
            else:
                redundant_spans.append((start, stop))
        return samples, redundant_spans


class SuffixIndex:
    """A persistent suffix array index for finding duplicate substrings of ``length`` bytes.

    Arrays are hash-partitioned into sorted ``buckets`` (one per shuffle partition by default), so scans and
    merges need no shuffle. Reopening the folder resumes the index with its original bucket count.
    Arrays that have been merged are no longer read, but are not deleted.
    """

    def __init__(
        self, folder: Folder, length: int = 400, buckets: int | None = None
    ) -> None:
        if length < PREFIX_BYTES:
            raise ValueError(f"repeats must be at least {PREFIX_BYTES} bytes long")
        if not folder.find("_LAYOUT_*"):
            folder.mark(
                f"_LAYOUT_{length}_{buckets or get_shuffle_partitions(folder.spark)}"
            )
        stored_length, self.buckets = map(
            int, folder.find("_LAYOUT_*")[0].split("_")[-2:]
        )
        if stored_length != length:
            raise ValueError(
                f"{folder.path} is an index for repeats of {stored_length} bytes"
            )
        self.folder = folder
        self.sampler = SuffixSampler(length)
        self._ties = BatchTable(folder / "ties", LOCATION_SCHEMA)

    def levels(self) -> list[range]:
        """Return the range of batch ids in each level, oldest and largest first."""
        batch_count = len(self._ties.batches())
        levels = []
        while batch_count:
            levels.insert(0, range(batch_count & (batch_count - 1), batch_count))
            batch_count &= batch_count - 1
        return levels

    def add(self, documents: DataFrame) -> None:
        """Index the next batch. Writing its ties commits the batch, so an interrupted call is safe to retry."""
        levels = self.levels()
        batch_id = levels[-1].stop if levels else 0
        new_level = range(batch_id, batch_id + 1)

        # Sort within each task first, so that a frequent prefix is shuffled only once per task.
        sorted_runs = store(
            build_keyed_texts(documents).mapInArrow(
                partial(_iter_sorted_runs, self.sampler), SUFFIX_SCHEMA
            ),
            "suffix-runs",
        )
        prefix_window = Window.partitionBy("head").orderBy("key", "position")
        is_first, is_last = (
            F.isnull(F.lag("key", offset).over(prefix_window)) for offset in (1, -1)
        )
        representatives = sorted_runs.filter("leads").repartition(self.buckets, "head")
        self._array(new_level).replace(
            representatives.withColumns(
                {"leads": is_first, "tied": ~(is_first & is_last)}
            )
        )

        suffix_array = self._array(new_level).read()
        tie_dfs = [
            df.filter("tied").select("key", "position")
            for df in (sorted_runs, suffix_array)
        ]
        for level in levels:
            matches = self._leaders(new_level, "new").join(
                self._leaders(level, "old"), "head"
            )
            tie_dfs.append(matches.selectExpr("inline(array(new, old))"))
        self._merge_equal_levels(levels, new_level)
        self._ties.append(reduce(DataFrame.union, tie_dfs), batch_id)

    def ties(self) -> DataFrame:
        """Return the ``key`` and ``position`` of every indexed suffix with a non-unique prefix. Rows may repeat."""
        return self._ties.read()

    def _merge_equal_levels(self, levels: list[range], new_level: range) -> None:
        suffixes = self._leaders(new_level, "new")
        for level in reversed(levels):
            if len(level) != len(new_level):
                break
            joined = suffixes.join(self._leaders(level, "old"), "head", "full")
            new_level = range(level.start, new_level.stop)
            merged = joined.selectExpr(
                "head",
                "inline(array(coalesce(old, new)))",
                "true AS leads",
                "false AS tied",
            )
            self._array(new_level).replace(merged)
            suffixes = self._leaders(new_level, "new")

    def _array(self, batches: range) -> BucketedTable:
        return BucketedTable(
            self.folder / f"batches-{batches[0]}-{batches[-1]}",
            SUFFIX_SCHEMA,
            "head",
            self.buckets,
        )

    def _leaders(self, batches: range, location_col: str) -> DataFrame:
        """Return one suffix per distinct prefix in an array. The others are already recorded as ties."""
        representatives = self._array(batches).read().filter("leads")
        return representatives.select(
            "head", F.struct("key", "position").alias(location_col)
        ).hint("merge")


def build_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return each document's index ``key``, ``doc_id`` and text as bytes."""
    doc_id = F.col("doc_id").cast("bigint")
    return documents.select(
        F.coalesce(doc_id, F.xxhash64("text")).alias("key"),
        doc_id,
        bytes_or_empty().alias("text"),
    )


def _iter_sorted_runs(
    sampler: SuffixSampler, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for block in iter_text_blocks(batches):
        for key, text in zip(block["key"].to_pylist(), block["text"].to_pylist()):
            buffer += [
                (text[pos : pos + PREFIX_BYTES], key, pos)
                for pos, _, _ in sampler.sample(text)[0]
            ]
        if len(buffer) >= MAX_SUFFIXES_IN_MEMORY:
            yield _build_sorted_run(buffer)
            buffer = []
    if buffer:
        yield _build_sorted_run(buffer)


def _build_sorted_run(suffixes: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
    prefixes, keys, positions = zip(*suffixes)
    run = pa.record_batch(
        {"head": prefixes, "key": keys, "position": pa.array(positions, pa.int32())}
    ).sort_by("head")
    same_prefix = np.pad(
        pc.equal(run["head"][1:], run["head"][:-1]).to_numpy(zero_copy_only=False), 1
    )
    return run.append_column("leads", pa.array(~same_prefix[:-1])).append_column(
        "tied", pa.array(same_prefix[:-1] | same_prefix[1:])
    )
