"""Exact substring deduplication using the prefix matches recorded in a ``SuffixIndex``.

Candidate suffixes are range-partitioned and sorted by their text, which spreads even the most frequent
passage across partitions. Comparing adjacent suffixes then finds the exact duplicates within each sorted block.
A suffix can only match across blocks if it shares a long enough prefix with its block's first or last suffix.
Those suffixes are sorted and scanned again in reverse, and the few unresolved substrings are grouped by value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapscout.llm.suffix_index import (
    PREFIX_BYTES,
    SuffixSampler,
    SuffixIndex,
    build_keyed_texts,
)
from gapscout.llm.texts import (
    iter_text_blocks,
    blockwise_udf,
    runs,
    get_sizes,
    to_struct_array,
)
from gapscout.runtime import create_scratch_folder, get_shuffle_partitions

SCAN_BLOCK_ROWS = 8192

# Suffix rows hold their preceding bytes, reversed, in ``before``. Duplicate span rows have a size and a null suffix.
SCAN_RESULTS_SCHEMA = "key bigint, text_hash bigint, position bigint, size bigint, suffix binary, before binary"


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 400, batches: int = 4
) -> DataFrame:
    """Index the documents in ``batches`` batches, then remove duplicate substrings of at least ``length`` bytes."""
    index = SuffixIndex(
        create_scratch_folder(documents.sparkSession, "suffix-index"), length
    )
    for batch_id in range(batches):
        index.add(
            documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_id)
        )
    return remove_indexed_duplicates(documents, index)


def remove_indexed_duplicates(documents: DataFrame, index: SuffixIndex) -> DataFrame:
    """Remove every substring of the index's configured length that occurs more than once in ``documents``.

    The documents must already be indexed. Returns one row per document with its ``doc_id``, ``n_bytes``,
    the maximal removed ``spans`` (``start`` and ``end`` byte offsets) and the ``kept`` bytes, which may
    end mid-character. All occurrences are removed, including overlapping ones within a single text.

    Null text is treated as empty. Rows with a null or duplicate id count as separate documents, so a
    sufficiently long duplicate row has all of its text removed.
    Long texts are not truncated, empty input returns no rows, and other columns are ignored.
    """
    sampler = index.sampler
    num_partitions = get_shuffle_partitions(documents.sparkSession)

    def sort_by_suffix(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(
            num_partitions, "suffix", "key", "position"
        ).sortWithinPartitions("suffix")

    def remove_block_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept_bytes, merged_spans = zip(
            *map(partial(_remove_spans, sampler), texts.to_pylist(), spans.to_pylist())
        )
        return to_struct_array(
            kept=pa.array(kept_bytes),
            spans=pa.array(merged_spans, pa.list_(pa.list_(pa.int64()))),
        )

    # Repartition once so that both joins reuse the same shuffle.
    texts = build_keyed_texts(documents).repartition(num_partitions, "key")
    candidates = texts.join(
        index.ties().groupBy("key").agg(F.collect_set("position").alias("positions")),
        "key",
    )
    suffixes = candidates.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        partial(_read_suffixes, sampler), SCAN_RESULTS_SCHEMA
    )
    scan_results = sort_by_suffix(suffixes).mapInArrow(
        partial(_scan_forwards, sampler.length), SCAN_RESULTS_SCHEMA
    )
    scan_results = sort_by_suffix(scan_results).mapInArrow(
        partial(_scan_backwards, sampler.length), SCAN_RESULTS_SCHEMA
    )
    suffix_window = Window.partitionBy(
        "suffix", F.when(F.isnull("suffix"), F.col("key"))
    )
    spans = (
        scan_results.withColumn("occurrences", F.count("*").over(suffix_window))
        .filter("suffix IS NULL OR occurrences > 1")
        .groupBy("key")
        .agg(
            F.expr(
                "collect_set(struct(text_hash, array(position, position + size) AS span)) AS found"
            )
        )
    )
    document_spans = F.expr(
        "filter(found, finding -> finding.text_hash = own_hash).span"
    )
    return (
        texts.join(spans, "key", "left")
        .selectExpr("*", "explode(array(xxhash64(text))) AS own_hash")
        .withColumn(
            "cut",
            blockwise_udf(
                remove_block_spans, "kept binary, spans array<array<bigint>>"
            )("text", document_spans),
        )
        .selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "transform(cut.spans, span -> named_struct('start', span[0], 'end', span[1])) AS spans",
            "cut.kept",
        )
    )


class BlockScan:
    """Finds duplicate substrings within a block of sorted suffixes.

    ``repeated[row, offset]`` is true if the substring starting ``offset`` bytes before that row's suffix has
    a duplicate in the block, and ``follows[row, offset]`` is true if it has an earlier duplicate. ``reach`` is
    an upper bound on each suffix's longest common prefix (LCP) with any suffix outside the block.
    """

    def __init__(self, block: pa.RecordBatch, length: int) -> None:
        self.block, self.length = block, length
        self.positions = block["position"].to_numpy()
        sizes = get_sizes(block["suffix"])
        self.depths = get_sizes(block["before"])
        suffixes, preceding = (
            _to_padded_matrix(block[name], length + 1) for name in ("suffix", "before")
        )
        mismatches = suffixes[1:] != suffixes[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(sizes[1:], sizes[:-1]))
        lcp_with_first = np.minimum.accumulate(np.append(sizes[0], lcp))
        lcp_with_last = np.minimum.accumulate(np.append(sizes[-1], lcp[::-1]))[::-1]
        self.reach = np.maximum(lcp_with_first, lcp_with_last)

        # Each iteration splits the equal-prefix groups by one more preceding byte, preserving order within groups.
        self.repeated, self.follows = np.zeros((2, len(block), length + 1), bool)
        rows = np.arange(len(block))
        lcp = np.append(lcp, 0)
        for offset in range(self.depths.max() + 1):
            matches = np.flatnonzero(lcp >= length - offset)
            self.repeated[rows[matches], offset] = self.follows[
                rows[matches + 1], offset
            ] = True
            matches_next = lcp >= PREFIX_BYTES
            matches_previous = np.roll(matches_next, 1)
            group_ids = np.cumsum(~matches_previous) * 256 + preceding[rows, offset]
            order = np.flatnonzero(
                (matches_next | matches_previous) & (self.depths[rows] > offset)
            )
            if not len(order):
                break
            order = order[np.argsort(group_ids[order], kind="stable")]
            rows = rows[order]
            lcp = np.minimum.reduceat(lcp, order) * (
                np.diff(group_ids[order], append=-1) == 0
            )
        self.repeated |= self.follows

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, start position and size of each run of duplicate substrings."""
        starts, stops = runs(self.repeated.ravel())
        rows, max_offsets = np.divmod(stops - 1, self.length + 1)
        return (
            rows,
            self.positions[rows] - max_offsets,
            stops - starts - 1 + self.length,
        )

    def open_suffixes(self) -> tuple[np.ndarray, list[bytes], list[bytes]]:
        """Return rows that may match outside the block, their suffixes truncated to ``reach``, and the preceding bytes."""
        rows = np.flatnonzero(self.reach + self.depths >= self.length)
        suffixes, preceding = (
            self.block[name].take(rows).to_pylist() for name in ("suffix", "before")
        )
        return (
            rows,
            [suffix[:max_lcp] for suffix, max_lcp in zip(suffixes, self.reach[rows])],
            preceding,
        )


def _to_padded_matrix(values: pa.Array, width: int) -> np.ndarray:
    return np.array(values.to_pylist(), f"S{width}").view(np.uint8).reshape(-1, width)


def _build_scan_results(
    block: pa.RecordBatch, rows, positions, sizes=None, suffixes=None, preceding=None
) -> pa.RecordBatch:
    """Build a batch of scan results for the documents at the given rows of a block."""
    results = block.select(["key", "text_hash"]).take(pa.array(rows, pa.int64()))
    columns = {
        "position": positions,
        "size": sizes,
        "suffix": suffixes,
        "before": preceding,
    }
    for (name, values), data_type in zip(
        columns.items(), [pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    ):
        results = results.append_column(
            name,
            (
                pa.nulls(len(results), data_type)
                if values is None
                else pa.array(values, data_type)
            ),
        )
    return pa.record_batch(results.columns, results.schema.names)


def _read_suffixes(
    sampler: SuffixSampler, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 2**20):
        suffix_rows = []
        for row, (text, candidate_positions) in enumerate(
            zip(block["text"].to_pylist(), map(set, block["positions"].to_pylist()))
        ):
            samples = (
                sample
                for sample in sampler.sample(text)[0]
                if sample[0] in candidate_positions
            )
            suffix_rows += [
                (row, pos, None, text[pos:stop], text[start:pos][::-1])
                for pos, start, stop in samples
            ]
        if suffix_rows:
            yield _build_scan_results(block, *zip(*suffix_rows))


def _iter_block_scans(suffixes: pa.RecordBatch, length: int) -> Iterator[BlockScan]:
    return (
        BlockScan(suffixes[start : start + SCAN_BLOCK_ROWS], length)
        for start in range(0, len(suffixes), SCAN_BLOCK_ROWS)
    )


def _scan_forwards(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, plus unresolved suffixes as suffixes of the reversed text with negative positions."""
    for batch in batches:
        for scan in _iter_block_scans(batch, length):
            yield _build_scan_results(scan.block, *scan.spans())
            rows, suffixes, preceding = scan.open_suffixes()
            reversed_suffixes = [
                suffix[:PREFIX_BYTES][::-1] + context
                for suffix, context in zip(suffixes, preceding)
            ]
            following = [suffix[PREFIX_BYTES:] for suffix in suffixes]
            yield _build_scan_results(
                scan.block,
                rows,
                -scan.positions[rows] - PREFIX_BYTES,
                None,
                reversed_suffixes,
                following,
            )


def _scan_backwards(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, plus each distinct unresolved substring as a span with its bytes in ``suffix``."""
    for batch in batches:
        yield pa.record_batch(
            batch.filter(batch["suffix"].is_null()).columns, batch.schema.names
        )
        for scan in _iter_block_scans(batch.filter(batch["suffix"].is_valid()), length):
            rows, positions, sizes = scan.spans()
            yield _build_scan_results(scan.block, rows, -positions - sizes, sizes)
            unresolved = [
                (
                    row,
                    offset - scan.positions[row] - length,
                    length,
                    preceding[:offset][::-1] + suffix[: length - offset],
                )
                for row, suffix, preceding in zip(*scan.open_suffixes())
                for offset in range(length - len(suffix), len(preceding) + 1)
                if not scan.follows[row, offset]
            ]
            if unresolved:
                yield _build_scan_results(scan.block, *zip(*unresolved))


def _remove_spans(
    sampler: SuffixSampler, text: bytes, spans: list[list[int]] | None
) -> tuple[bytes, list[list[int]]]:
    """Return the text with the spans removed, along with the merged spans."""
    merged_spans = []
    for start, stop in (
        sorted([*map(tuple, spans), *sampler.sample(text)[1]]) if spans else ()
    ):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], stop)
        else:
            merged_spans.append([start, stop])
    boundaries = [
        0,
        *(boundary for span in merged_spans for boundary in span),
        len(text),
    ]
    return (
        b"".join(
            text[start:stop] for start, stop in zip(boundaries[0::2], boundaries[1::2])
        ),
        merged_spans,
    )
