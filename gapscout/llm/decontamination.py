"""Benchmark decontamination by approximate substring matching with a pigeonhole filter.

If an item occurs with at most ``k`` edits, one of its ``k + 1`` pieces matches exactly, so a single
Aho-Corasick search for all pieces finds every candidate position. Likewise, at least one run of ``g``
consecutive pieces has at most ``g - 1`` edits. Runs fit in a machine word, so checking them is vectorized
and discards nearly all false positives before the full item is verified. Both checks use Myers'
bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.llm.duplicates import row_key, unique_column_name
from gapscout.llm.texts import (
    Characters,
    iter_text_blocks,
    slice_by_size,
    expand_spans,
    text_or_empty,
)
from gapscout.operators.joins import lookup_join
from gapscout.runtime import store

PIECES_PER_RUN = 3
WORD_BITS = 64
MAX_HITS_IN_MEMORY = 2**14
MATCHES_SCHEMA = (
    "row struct<doc_id: bigint, text_hash: bigint>, item_id bigint, distance bigint"
)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_characters: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``distance`` for each benchmark item found in a document.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space. An item
    of normalized length ``m`` matches if some substring is within ``error_rate * m`` insertions,
    deletions and substitutions of it; ``distance`` is the minimum such edit distance.

    The benchmark is broadcast in blocks of about ``block_characters``, and the documents are scanned
    once per block without a shuffle. Texts and items that are null or have no alphanumeric characters
    never match. There is no minimum item length. Duplicate rows produce duplicate matches.
    Long texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    return _find_matches(documents, benchmark, error_rate, block_characters).select(
        "row.doc_id", "item_id", "distance"
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_characters: int = 1_000_000,
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and ``min_distance`` (null if clean), matching as in ``find_benchmark_matches``.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    Null and empty texts are never flagged, and nothing is flagged if the benchmark is empty.
    Long texts are not truncated, empty input gives empty output, and other columns are kept unless overwritten.
    """
    join_key = unique_column_name(documents, "row")
    temp_column = unique_column_name(documents, "matches")
    best_matches = (
        _find_matches(documents, benchmark, error_rate, block_characters)
        .groupBy("row", "item_id")
        .min("distance")
    )
    match_stats = F.struct(
        F.count("*").alias("items"), F.min("min(distance)").alias("distance")
    )
    contaminated = store(
        best_matches.groupBy(F.col("row").alias(join_key)).agg(
            match_stats.alias(temp_column)
        ),
        "contaminated",
    )
    new_columns = {
        "contaminated": F.isnotnull(temp_column),
        "n_items": F.coalesce(f"{temp_column}.items", F.lit(0)),
        "min_distance": F.col(f"{temp_column}.distance"),
    }
    return (
        lookup_join(
            documents.withColumn(join_key, row_key()), contaminated, [join_key], "left"
        )
        .withColumns(new_columns)
        .drop(join_key, temp_column)
    )


def normalize_texts(texts: pa.Array) -> list[str]:
    """Normalize each text to lowercase alphanumeric words separated by single spaces."""
    code_points = Characters(pc.utf8_lower(texts).to_pylist())
    is_alnum = code_points.mapped(np.strings.isalnum)
    codes = np.where(is_alnum, code_points.codes, ord(" "))
    keep_mask = is_alnum | np.roll(is_alnum, 1)
    codes[code_points.starts[1:] - 1], keep_mask[code_points.starts[1:] - 1] = (
        ord("\n"),
        True,
    )
    return [
        text.rstrip()
        for text in codes[keep_mask].tobytes().decode("utf-32-le").split("\n")[:-1]
    ]


def min_edit_distance(
    match_masks: Iterable, pattern_length: int | np.ndarray
) -> int | np.ndarray:
    """Compute the minimum edit distance between a pattern and any substring of a text (Myers, 1999).

    ``match_masks`` yields, for each text character, a bitmask of the pattern positions that match it.
    Masks are Python integers for one pattern of any length, or 64-bit arrays for many patterns at once.
    """
    minimum = np.minimum if isinstance(pattern_length, np.ndarray) else min
    last_bit = pattern_length - 1
    # As in the literature, vp/vn and hp/hn mark positive/negative vertical and horizontal deltas.
    vp = all_ones = (2 << last_bit) - 1
    vn = 0
    distance = pattern_length
    min_distance = pattern_length
    for mask in match_masks:
        diagonal = (((mask & vp) + vp) ^ vp) | mask | vn
        hp, hn = vn | ~(diagonal | vp), vp & diagonal
        distance = distance + (hp >> last_bit & 1) - (hn >> last_bit & 1)
        min_distance = minimum(min_distance, distance)
        hp <<= 1
        vp = (hn << 1 | ~(diagonal | hp)) & all_ones
        vn = hp & diagonal & all_ones
    return min_distance


class PieceIndex:
    """Inverted index from each piece of a block of benchmark items to its offsets within items and runs."""

    def __init__(self, items: list[str], error_rate: float) -> None:
        self.items = items
        self.budgets = np.array([int(len(item) * error_rate + 1e-9) for item in items])
        self.lengths = np.array(list(map(len, items)))
        postings: dict[str, list[tuple[int, ...]]] = {}
        run_texts = []
        for index, (item, max_edits) in enumerate(zip(items, self.budgets)):
            offsets = [
                len(item) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ]
            for run in (
                np.array_split(
                    range(max_edits + 1), max(1, (max_edits + 1) // PIECES_PER_RUN)
                )
                if item
                else ()
            ):
                for piece in run:
                    posting = (
                        index,
                        offsets[piece],
                        len(run_texts),
                        offsets[piece] - offsets[run[0]],
                        len(run) - 1,
                    )
                    postings.setdefault(
                        item[offsets[piece] : offsets[piece + 1]], []
                    ).append(posting)
                # Truncating is safe because a prefix never has more edits than the full run.
                run_texts.append(
                    item[offsets[run[0]] : offsets[run[-1] + 1]][:WORD_BITS]
                )

        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, piece in enumerate(postings):
            self.automaton.add_word(piece, index)
        self.automaton.make_automaton()
        self.piece_lengths = np.array(list(map(len, postings)))
        self.use_counts = np.array(list(map(len, postings.values())))
        self.first_uses = np.cumsum(self.use_counts) - self.use_counts
        self.uses = np.array(list(chain.from_iterable(postings.values())))

        # The run filter compares only the low byte of each character, which can only add false positives.
        self.run_lengths = np.array(list(map(len, run_texts)), np.uint64)
        self.run_bits = np.zeros((len(run_texts), 256), np.uint64)
        for bitmasks, text in zip(self.run_bits, run_texts):
            for character, mask in _build_pattern_bitmasks(text).items():
                bitmasks[ord(character) % 256] |= mask

    def matches(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each matching (text index, item index) pair."""
        code_points, distances = Characters(texts), {}
        for (row, item), starts in self._candidates(code_points).items():
            bitmasks, max_edits, length = (
                _build_pattern_bitmasks(self.items[item]),
                self.budgets[item],
                len(self.items[item]),
            )
            starts = np.sort(list(starts))
            for cluster in np.split(
                starts, np.flatnonzero(np.diff(starts) > length) + 1
            ):
                window = texts[row][
                    max(0, cluster[0] - max_edits) : cluster[-1] + length + max_edits
                ]
                distance = min_edit_distance(
                    (bitmasks.get(character, 0) for character in window), length
                )
                if distance <= distances.get((row, item), max_edits):
                    distances[row, item] = distance
        return distances

    def _candidates(self, code_points: Characters) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets per (text index, item index), from exact hits that pass the run filter."""
        low_bytes = code_points.codes.astype(np.uint8)
        candidates = {}
        for positions, postings in self._hits(code_points.text):
            items, item_offsets, runs, run_offsets, run_max_edits = postings.T
            window_starts, lengths, table_offsets = (
                positions - run_offsets - run_max_edits,
                self.run_lengths[runs],
                runs * 256,
            )
            steps = range(int(lengths.max()) + 2 * run_max_edits.max())
            masks = (
                self.run_bits.take(
                    table_offsets + low_bytes.take(window_starts + step, mode="clip")
                )
                for step in steps
            )
            is_candidate = min_edit_distance(masks, lengths) <= run_max_edits
            rows = (
                np.searchsorted(code_points.starts, positions[is_candidate], "right")
                - 1
            )
            starts = (
                positions[is_candidate]
                - item_offsets[is_candidate]
                - code_points.starts[rows]
            )
            for row, item, start in zip(
                rows.tolist(), items[is_candidate].tolist(), starts.tolist()
            ):
                candidates.setdefault((row, item), set()).add(start)
        return candidates

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield exact hit positions paired with each posting of the matched piece, in batches to bound memory."""
        hits = self.automaton.iter(text) if len(self.automaton) else ()
        while len(
            hit_batch := np.fromiter(
                chain.from_iterable(islice(hits, MAX_HITS_IN_MEMORY)), np.int64
            )
        ):
            pieces = hit_batch[1::2]
            positions = hit_batch[0::2] + 1 - self.piece_lengths[pieces]
            counts = self.use_counts[pieces]
            for part in slice_by_size(counts, 2 * MAX_HITS_IN_MEMORY):
                postings = self.uses[
                    expand_spans(self.first_uses[pieces[part]], counts[part])
                ]
                yield np.repeat(positions[part], counts[part]), postings


def _build_pattern_bitmasks(pattern: str) -> dict[str, int]:
    bitmasks = dict.fromkeys(pattern, 0)
    for position, character in enumerate(pattern):
        bitmasks[character] |= 1 << position
    return bitmasks


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, error_rate: float, block_characters: int
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    spark = documents.sparkSession
    texts = documents.select(row_key().alias("row"), text_or_empty().alias("text"))
    block_matches = [
        texts.mapInArrow(
            partial(_search_batches, spark.sparkContext.broadcast(items), error_rate),
            MATCHES_SCHEMA,
        )
        for items in _iter_item_blocks(benchmark, block_characters)
    ]
    return (
        reduce(DataFrame.union, block_matches)
        if block_matches
        else spark.createDataFrame([], MATCHES_SCHEMA)
    )


def _iter_item_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[tuple[int, str]]]:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).filter("text != ''")
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        size += len(text)
        if size >= block_characters:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_batches(
    items: Broadcast, error_rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, item_texts = zip(*items.value)
    item_ids = pa.array(item_ids, pa.int64())
    index = PieceIndex(normalize_texts(pa.array(item_texts)), error_rate)
    for block in iter_text_blocks(batches, 2**20):
        if distances := index.matches(normalize_texts(block["text"])):
            row_indices, item_indices = np.array(list(distances)).T
            columns = [
                block["row"].take(row_indices),
                item_ids.take(item_indices),
                pa.array(distances.values()),
            ]
            yield pa.record_batch(columns, ["row", "item_id", "distance"])
