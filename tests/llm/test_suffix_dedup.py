"""Test suffix-array deduplication against a brute-force count of all fixed-length substrings."""

import hashlib
import random
import re
from collections import Counter

import pytest

from gapscout.llm.queries import suffix_dedup
from gapscout.llm.suffix_dedup import (
    remove_indexed_duplicates,
    remove_duplicate_substrings,
)
from gapscout.llm.suffix_index import SuffixIndex
from tests.llm.support import documents, odd_rows, random_text, read_sample_table
from tests.support import physical_plan, collect_sorted


def brute_force_dedup(rows, min_length):
    """Return the ID, size in bytes, removed spans and remaining bytes of each row."""
    texts = [(text or "").encode() for _, text in rows]
    hashes_by_doc = [
        [
            hash(text[offset : offset + min_length])
            for offset in range(len(text) - min_length + 1)
        ]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, hashes_by_doc):
        duplicate_mask = bytearray(len(text))
        for offset in (
            offset
            for offset, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ):
            duplicate_mask[offset : offset + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return sorted(results, key=repr)


def collect_results(df):
    rows = (
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in df.collect()
    )
    return sorted(rows, key=repr)


def make_overlapping_texts(seed, count):
    """Generate texts from a small alphabet and slices of a shared passage to produce many near matches."""
    rng = random.Random(seed)
    passage = "".join(rng.choices("ab\0é", k=100))

    def make_fragment():
        start = rng.randrange(30)
        shared = passage[start : start + rng.randint(30, 75)]
        return rng.choice(
            [
                shared,
                shared,
                "".join(rng.choices("ab\0é", k=20)),
                "ab" * start,
                "b" * start,
            ]
        )

    return list(
        enumerate(
            "".join(make_fragment() for _ in range(rng.randint(0, 4)))
            for _ in range(count)
        )
    )


@pytest.mark.parametrize("rows_per_block", [10_000, 7, 1])
def test_dedup_matches_brute_force_for_any_arrow_batch_size(
    spark, configure, rows_per_block
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_block})
    rows = make_overlapping_texts(rows_per_block, 150)
    assert collect_results(
        remove_duplicate_substrings(documents(spark, rows), length=70, batches=1)
    ) == brute_force_dedup(rows, 70)


def test_matches_respect_minimum_length_and_document_boundaries(spark):
    short_text, long_text, split_text = (
        random_text(seed, 200).encode("ascii", "ignore").decode()[: 399 + seed]
        for seed in range(3)
    )
    texts = [
        f"A{short_text}B",
        f"C{short_text}D",
        f"E{long_text}F",
        long_text,
        split_text,
        split_text[:200],
        split_text[200:],
    ]
    result_df = remove_duplicate_substrings(documents(spark, texts), batches=2)
    assert [spans for _, _, spans, _ in collect_results(result_df)] == [
        [],
        [],
        [(1, 401)],
        [(0, 400)],
        [],
        [],
        [],
    ]
    assert "ReusedExchange" in physical_plan(result_df)


def test_index_merges_equal_sized_levels_and_persists_across_reopens(spark, folder):
    rows = make_overlapping_texts(0, 100)
    level_sizes = []
    for batch in range(5):
        index = SuffixIndex(folder, length=70, buckets=2 + batch)
        index.add(documents(spark, rows[batch::5]))
        level_sizes.append(list(map(len, index.levels())))
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert collect_results(
        remove_indexed_duplicates(documents(spark, rows), index)
    ) == brute_force_dedup(rows, 70)
    with pytest.raises(ValueError, match="70 bytes"):
        SuffixIndex(folder, length=71)


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_table(sample_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_dedup(rows, 400)
    ]
    assert collect_sorted(suffix_dedup(spark, sample_dir)) == sorted(expected, key=repr)


def test_handles_edge_case_rows_and_empty_input(spark):
    assert collect_results(
        remove_duplicate_substrings(documents(spark, odd_rows()), batches=2)
    ) == brute_force_dedup(odd_rows(), 400)
    assert remove_duplicate_substrings(documents(spark, []), batches=2).collect() == []
