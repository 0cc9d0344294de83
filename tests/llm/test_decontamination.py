"""Test that benchmark matching agrees exactly with a reference edit distance implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gapscout.llm.decontamination import (
    PieceIndex,
    find_benchmark_matches,
    flag_contaminated,
    min_edit_distance,
    normalize_texts,
)
from gapscout.llm.queries import benchmark_contamination
from tests.llm.support import (
    collect_by_id,
    documents,
    odd_rows,
    random_text,
    read_sample_table,
)
from tests.support import make_df, collect_sorted

ITEM_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_char in item:
        prev_row, row = row, [row[0] + 1]
        for position, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[position] + (item_char != text_char),
                    prev_row[position + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "š"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@given(
    st.text("abc", min_size=1, max_size=8),
    st.integers(1, 8),
    st.text("abc", max_size=80),
)
def test_scalar_and_vectorized_bit_parallel_distances_match_reference(
    unit, repeats, text
):
    item = unit * repeats
    match_masks = [
        sum(
            1 << position
            for position, item_char in enumerate(item)
            if item_char == text_char
        )
        for text_char in text
    ]
    mask_array = np.array(match_masks, np.uint64)[:, None]
    assert min_edit_distance(match_masks, len(item)) == reference_edit_distance(
        item, text
    )
    assert min_edit_distance(
        mask_array, np.array([len(item)], np.uint64)
    ) == reference_edit_distance(item, text)


@pytest.mark.parametrize("error_rate", [0.0, 0.02, 0.1, 0.3])
def test_finds_all_matches_within_error_rate(error_rate):
    rng = random.Random(1)
    items = [
        "".join(rng.choices("abcš", k=length))
        for length in (1, 5, 10, 23, 40, 64, 65, 130)
    ]
    texts = [
        "cb" * rng.randrange(4)
        + apply_random_edits(rng, item, int(len(item) * error_rate * 1.5) + 1)
        + "b" * (n % 3)
        for item in items
        for n in range(10)
    ]
    pairs = [
        (text_idx, item_idx)
        for text_idx in range(len(texts))
        for item_idx in range(len(items))
    ]
    distances = {
        (text_idx, item_idx): reference_edit_distance(items[item_idx], texts[text_idx])
        for text_idx, item_idx in pairs
    }
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) * error_rate + 1e-9
    }
    assert PieceIndex(items, error_rate).matches(texts) == expected


def test_normalizes_case_whitespace_and_punctuation():
    assert normalize_texts(pa.array([" Über,\n ALL!", "", "?", "a", " b-1 "])) == [
        "über all",
        "",
        "",
        "a",
        "b 1",
    ]


@pytest.mark.parametrize("block_characters", [1, 10_000])
def test_finds_items_regardless_of_block_size(spark, block_characters):
    first = random_text("first", 30)
    second = random_text("second", 30)
    texts = [
        f"{random_text(1, 50_000)} {first.replace(' ', '*** ')}",
        f"{second[:50]}000{second[53:]}. {first}",
        first[:100],
    ]
    items = make_df(
        spark, [(1, first), (2, second), (3, None), (4, ""), (5, "?!")], ITEM_SCHEMA
    )
    matches = find_benchmark_matches(
        documents(spark, texts), items, block_characters=block_characters
    )
    assert collect_sorted(matches) == [(0, 1, 0), (1, 1, 0), (1, 2, 3)]


def test_query_flags_exact_matches_and_few_other_documents(spark, sample_dir):
    rows = read_sample_table(sample_dir, "documents")
    result = collect_by_id(benchmark_contamination(spark, sample_dir))
    items = normalize_texts(
        pa.array(item["text"] for item in read_sample_table(sample_dir, "benchmark"))
    )
    texts = normalize_texts(pa.array(row["text"] for row in rows))
    exact_match_ids = {
        row["doc_id"]
        for row, text in zip(rows, texts)
        if any(item in text for item in items)
    }
    assert exact_match_ids and exact_match_ids == {
        doc_id for doc_id, row in result.items() if row.min_distance == 0
    }
    assert len(result) == len(rows) and sum(
        row.contaminated for row in result.values()
    ) <= 1.2 * len(exact_match_ids)


def test_handles_edge_cases_and_empty_inputs(spark):
    source_df = documents(spark, odd_rows())
    items = make_df(
        spark,
        [
            (None, random_text("no id", 20)),
            (1, random_text("five", 20)),
            (1, random_text("five", 20)),
        ],
        ITEM_SCHEMA,
    )
    flagged_df = flag_contaminated(source_df, items)
    assert collect_sorted(flagged_df, *source_df.columns) == collect_sorted(source_df)
    assert collect_sorted(
        flagged_df.filter("contaminated"), "doc_id", "n_items", "min_distance"
    ) == [(5, 1, 0), (None, 1, 0)]
    assert flag_contaminated(source_df, make_df(spark, [], ITEM_SCHEMA)).filter(
        "NOT contaminated"
    ).count() == len(odd_rows())
    assert flag_contaminated(documents(spark, []), items).count() == 0
