"""Columns of texts as NumPy arrays, in blocks small enough for a task's memory and cache.

A block holds whole texts, so a task's memory follows its longest text and not its partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2**18
HASH_BASE = 0x9E3779B97F4A7C15


def text_or_empty(column: str = "text") -> Column:
    """A text column in which null is the empty text and bytes that are no UTF-8 are U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def bytes_or_empty(column: str = "text") -> Column:
    """The bytes of a text column; null has none."""
    return F.coalesce(column, F.lit("")).cast("binary")


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes add up to less than ``limit`` plus that of their last item."""
    before = np.cumsum(sizes) - sizes
    firsts = np.flatnonzero(np.diff(before // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(sizes)])
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into blocks of about ``limit`` bytes of their column ``text``."""
    for batch in batches:
        for rows in slice_by_size(get_sizes(batch["text"]) + 1, limit):
            yield batch[rows]


def blockwise_udf(
    function: Callable[..., pa.Array], result_type: str, limit: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``function`` on blocks of its arguments, cut by the sizes of the first."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = slice_by_size(get_sizes(columns[0]) + 1, limit)
        return pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in parts]
        )

    apply.__name__ = function.__name__
    # Otherwise the optimizer copies the call into every filter on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def get_sizes(values: pa.Array) -> np.ndarray:
    """The bytes of texts or the lengths of lists. Numbers are their own sizes."""
    if pa.types.is_list(values.type):
        values = values.value_lengths()
    elif not pa.types.is_integer(values.type):
        values = pc.binary_length(values)
    return values.to_numpy().astype(np.int64)


class Characters:
    """A block of texts as one array of code points, with a line feed after each text."""

    def __init__(self, texts: list[str]) -> None:
        self.text = "\n".join([*texts, ""])
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        self.starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self._alphabet = np.flatnonzero(np.bincount(self.codes)).astype(np.uint32)

    def mapped(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The value of a NumPy string function for each character."""
        values = function(self._alphabet.view("U1"))
        table = np.zeros(self._alphabet[-1] + 1, values.dtype)
        table[self._alphabet] = values
        return table.take(self.codes)

    def rows(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text in which each of the ascending positions lies."""
        return np.repeat(
            np.arange(len(self.starts) - 1),
            np.diff(np.searchsorted(positions, self.starts)),
        )


class SpanHashes:
    """64-bit polynomial hashes of any spans of a sequence, each in constant time."""

    def __init__(self, codes: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(codes), HASH_BASE, np.uint64))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(powers * codes, out=self._sums[1:])
        self._inverses = powers[::-1] * np.uint64(pow(HASH_BASE, -len(codes), 2**64))

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return (self._sums.take(stops) - self._sums.take(starts)) * self._inverses.take(
            starts
        )


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the maximal runs of true values start and stop."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given spans, span after span."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_values_by_row(
    rows: np.ndarray, row_count: int, values: pa.Array
) -> pa.ListArray:
    """One list per row, of the values whose ascending ``rows`` name it."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )
