"""Substring deduplication by content-defined chunking with a gear rolling hash.

Chunk boundaries are local minima of the gear hash within ``radius`` bytes on either side. They depend
only on nearby content, so an insertion affects only the surrounding chunks and a passage is chunked
the same way at any offset. Chunk sizes vary far less than with the bitmask approach (splitting where
certain hash bits are zero), so even a short passage contains complete chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.llm.duplicates import unique_column_name, with_duplicate_digests
from gapscout.llm.texts import (
    iter_text_blocks,
    blockwise_udf,
    bytes_or_empty,
    runs,
    sliding_minimum,
    expand_spans,
    to_struct_array,
)

# One pseudorandom value per byte value. A byte is shifted out of the 16-bit gear hash after 16 steps.
GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
GEAR_WINDOW = 16


@dataclass(frozen=True)
class Chunker:
    """Splits UTF-8 at character boundaries into chunks of about ``2 * radius`` and at most ``max_bytes`` bytes."""

    radius: int = 20
    max_bytes: int = 256

    def __post_init__(self) -> None:
        if self.radius < 1 or self.max_bytes < 8:
            raise ValueError(
                "chunks need a radius of at least 1 and room for at least 8 bytes"
            )

    def chunks(self, text: bytes) -> list[bytes]:
        """Split ``text`` into chunks that concatenate back to the original."""
        data = np.frombuffer(text, np.uint8)
        hashes = gear_hashes(data)
        is_local_min = hashes[self.radius : -self.radius] == sliding_minimum(
            hashes, 2 * self.radius + 1
        )
        boundaries = np.flatnonzero(is_local_min) + self.radius

        # Tied minima split periodic text once per period, but a run of one repeated byte is split only by size.
        starts = np.concatenate(
            [[0], boundaries[hashes[boundaries] != hashes[boundaries - 1]]]
        )

        # Reserve three bytes, since a boundary may move back that far to the start of a UTF-8 character.
        step = self.max_bytes - 3
        part_counts = -(-np.diff(starts, append=len(data)) // step)
        starts = np.repeat(starts, part_counts) + step * expand_spans(
            np.zeros_like(part_counts), part_counts
        )
        for _ in range(3):
            starts -= (data[starts] & 0xC0 == 0x80) & (starts > 0)
        return [
            text[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(text)])
            if start < stop
        ]


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash ``h = 2 * h + GEAR_TABLE[byte]`` at each byte by repeatedly doubling the window."""
    hashes = GEAR_TABLE.take(data)
    width = 1
    while width < GEAR_WINDOW:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def remove_duplicate_chunks(
    documents: DataFrame, chunker: Chunker = Chunker(), min_run_bytes: int = 100
) -> DataFrame:
    """Remove passages made up of duplicate chunks from each ``text``.

    A chunk is a duplicate if its digest occurs earlier in the text or in a document with a smaller
    id. A run of duplicates is removed only if it totals at least ``min_run_bytes``, which preserves
    common phrases and makes an isolated 64-bit hash collision harmless. Adds ``n_bytes``,
    ``n_chunks``, ``n_removed_chunks`` and ``n_removed`` (bytes).

    Null and empty texts are unchanged and have no chunks. Rows that share an id are not deduplicated
    against each other, and a row with a null id is deduplicated only against itself.
    Long texts are not truncated, empty input gives empty output, and other columns are kept unless overwritten.
    """

    def extract_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            digests = [
                np.unique(_hash_chunks(chunker.chunks(text)))
                for text in block["text"].to_pylist()
            ]
            row_indices = np.repeat(np.arange(len(digests)), list(map(len, digests)))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_indices),
                    "digest": np.concatenate(digests),
                }
            )

    def deduplicate_texts(texts: pa.Array, duplicate_digests: pa.Array) -> pa.Array:
        chunks = [chunker.chunks(text) for text in texts.to_pylist()]
        keep_masks = [
            _kept(doc_chunks, digests, min_run_bytes)
            for doc_chunks, digests in zip(chunks, duplicate_digests.to_pylist())
        ]
        return to_struct_array(
            text=pa.array(
                [b"".join(compress(*pair)) for pair in zip(chunks, keep_masks)]
            ),
            n_chunks=pa.array(map(len, chunks)),
            n_kept=pa.array(map(np.count_nonzero, keep_masks), pa.int64()),
        )

    texts = documents.select(
        F.col("doc_id").cast("bigint"), bytes_or_empty().alias("text")
    )
    temp_column = unique_column_name(documents, "chunks")
    deduplicate_udf = blockwise_udf(
        deduplicate_texts, "text binary, n_chunks bigint, n_kept bigint"
    )
    n_bytes = F.length(bytes_or_empty()).cast("bigint")
    return (
        with_duplicate_digests(
            documents,
            texts.mapInArrow(extract_digests, "doc_id bigint, digest bigint"),
            temp_column,
        )
        .withColumn(temp_column, deduplicate_udf(bytes_or_empty(), temp_column))
        .withColumns(
            {
                "text": F.when(
                    F.isnotnull("text"), F.col(f"{temp_column}.text").cast("string")
                ),
                "n_bytes": n_bytes,
                "n_chunks": F.col(f"{temp_column}.n_chunks"),
                "n_removed_chunks": F.col(f"{temp_column}.n_chunks")
                - F.col(f"{temp_column}.n_kept"),
                "n_removed": n_bytes - F.length(f"{temp_column}.text"),
            }
        )
        .drop(temp_column)
    )


def _hash_chunks(chunks: list[bytes]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, chunks), np.uint64, len(chunks)
    ).view(np.int64)


def _kept(
    chunks: list[bytes], duplicate_digests: list[int], min_run_bytes: int
) -> np.ndarray:
    """Return a boolean mask of the chunks to keep."""
    first_seen = dict.fromkeys(duplicate_digests, -1)
    digests = _hash_chunks(chunks).tolist()
    is_duplicate = np.array(
        [
            first_seen.setdefault(digest, index) < index
            for index, digest in enumerate(digests)
        ],
        bool,
    )
    for start, stop in zip(*runs(is_duplicate)):
        is_duplicate[start:stop] = sum(map(len, chunks[start:stop])) >= min_run_bytes
    return ~is_duplicate
