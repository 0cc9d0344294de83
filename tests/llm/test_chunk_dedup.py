"""Test that content-defined chunking is shift-resistant and deduplication matches a sequential reference."""

from itertools import groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gapscout.llm.chunk_dedup import (
    GEAR_TABLE,
    Chunker,
    gear_hashes,
    remove_duplicate_chunks,
)
from gapscout.llm.queries import chunk_dedup
from tests.llm.support import (
    collect_by_id,
    documents,
    odd_rows,
    random_text,
    read_sample_table,
)
from tests.support import collect_sorted


def sequential_dedup(texts):
    seen = set()
    for text in texts:
        flagged_chunks = []
        for chunk in Chunker().chunks(text.encode()):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, b"".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0])
        ]
        yield b"".join(
            run for is_duplicate, run in runs if not is_duplicate or len(run) < 100
        ).decode()


@given(st.binary(max_size=60))
def test_gear_hashes_match_sequential_rolling_hash(data):
    state, expected = 0, []
    for byte in data:
        expected.append(state := (2 * state + int(GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text(max_size=40), st.integers(1, 30))
def test_chunks_round_trip_and_respect_size_limit_and_character_boundaries(
    text, repeats
):
    chunks = Chunker(radius=3, max_bytes=12).chunks((text * repeats).encode())
    assert "".join(chunk.decode() for chunk in chunks) == text * repeats
    assert all(0 < len(chunk) <= 12 for chunk in chunks)


def test_insertion_changes_only_nearby_chunks():
    text = random_text(1, 2000).encode()
    before = Chunker().chunks(text)
    after = Chunker().chunks(text[:500] + b"inserted" + text[500:])
    assert len(before) > 200 and len(set(after) - set(before)) <= 3


def test_removes_duplicate_fifty_word_passages_from_later_documents_only(spark):
    texts = [
        f"{random_text(-n - 1, 20 + n % 7)} {random_text(n % 100 + 1000, 51)} {random_text(n + 5000, 20)}"
        for n in range(200)
    ]
    result = collect_by_id(remove_duplicate_chunks(documents(spark, texts)))
    assert [result[doc_id].text for doc_id in range(100)] == texts[:100]
    for doc_id in range(100, 200):
        assert (
            result[doc_id].n_removed
            == len(texts[doc_id].encode()) - len(result[doc_id].text.encode())
            >= 100
        )
        assert result[doc_id].text.endswith(random_text(doc_id + 5000, 20)[10:])


def test_query_matches_sequential_reference(spark, sample_dir, many_partitions):
    rows = sorted(
        read_sample_table(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    result = collect_by_id(chunk_dedup(spark, sample_dir))
    assert [result[row["doc_id"]].text for row in rows] == list(
        sequential_dedup(row["text"] for row in rows)
    )


def test_handles_edge_cases_and_empty_input(spark):
    source_df = documents(spark, odd_rows())
    result = remove_duplicate_chunks(source_df)
    assert collect_sorted(
        result.filter("NOT doc_id <=> 7"), *source_df.columns
    ) == collect_sorted(source_df.filter("NOT doc_id <=> 7"))
    assert len(result.filter("doc_id = 7").first().text) < 1000
    assert remove_duplicate_chunks(documents(spark, [])).count() == 0


def test_periodic_text_is_split_once_per_period():
    assert set(Chunker().chunks(b"again " * 60)[1:-1]) <= {
        (b"again " * 2)[shift : shift + 6] for shift in range(6)
    }
    assert (
        len(Chunker().chunks(b"again " * 60)) > 50 > len(Chunker().chunks(b"a" * 360))
    )
