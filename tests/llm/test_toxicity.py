"""Test that sentence-level toxicity scores are learned from document-level labels alone."""

import math
import zlib

import pytest

from gapscout.llm.queries import toxicity_scores
from gapscout.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    collect_by_id,
    documents,
    odd_rows,
    random_text,
    read_sample_table,
)
from tests.support import make_df, collect_sorted

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Made-up words stand in for insults.
TOXIC_WORDS = ["zorblat", "Quaxing", "VEXWÜRM"]


@pytest.fixture(scope="module")
def model(spark):
    texts = []
    for doc_id in range(300):
        sentences = [
            f"You {random_text(f'{doc_id} {position}', 5)}."
            for position in range(3 + doc_id % 20)
        ]
        if doc_id % 5 == 0:
            sentences.insert(
                doc_id % 4, f"You {TOXIC_WORDS[doc_id % 3]} {random_text(doc_id, 3)}!"
            )
        texts.append(" ".join(sentences))
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)),
        (None, 1),
        (1, None),
        (5, 1),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, texts), make_df(spark, labels, LABEL_SCHEMA)
    )


def test_locates_toxic_sentence_in_long_document(spark, model):
    clean_text = " ".join(
        f"İ 𝔞 you {random_text(position, 6)}." for position in range(3000)
    )
    texts = [f"{clean_text} What a vexwürm you are! {clean_text}", clean_text]
    toxic_row, clean_row = (
        score_toxicity(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    assert (
        toxic_row.predicted,
        clean_row.predicted,
        clean_row.offending_sentences,
    ) == (1, 0, [])
    assert [
        toxic_row.text[span.start : span.end] for span in toxic_row.offending_sentences
    ] == ["What a vexwürm you are"]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    sentences = ["zor is here", "nothing at all", "so qua"]
    scored = collect_by_id(
        score_toxicity(documents(spark, [*sentences, "\n".join(sentences)]), model)
    )
    assert scored[3].score == pytest.approx(
        1 - math.prod(1 - scored[doc_id].score for doc_id in range(3))
    )


def test_query_meets_f1_threshold_on_held_out_labels(spark, sample_dir):
    scored = collect_by_id(toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scored.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    labels = [
        label
        for label in read_sample_table(sample_dir, "labels")
        if scored[label["doc_id"]].held_out
    ]
    true_positives = sum(
        label["toxic"] * scored[label["doc_id"]].predicted for label in labels
    )
    assert (
        2
        * true_positives
        / sum(label["toxic"] + scored[label["doc_id"]].predicted for label in labels)
        >= 0.8
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    source_df = documents(spark, odd_rows())
    scored_df = score_toxicity(source_df, model)
    assert scored_df.filter(
        "score BETWEEN 0 AND 1 AND toxicity = 'own'"
    ).count() == len(odd_rows())
    assert (
        collect_sorted(scored_df.filter("doc_id IN (1, 2, 3)"), "score", "predicted")
        == [(0, 0)] * 3
    )
    edge_case_model = train_toxicity_model(
        source_df,
        make_df(spark, [(1, 1), (2, 0), (4, 1), (4, 0), (5, 0), (6, 1)], LABEL_SCHEMA),
    )
    assert score_toxicity(source_df, edge_case_model).filter(
        "score BETWEEN 0 AND 1"
    ).count() == len(odd_rows())
    untrained_model = train_toxicity_model(
        documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(source_df, untrained_model).filter("score != 0").count() == 0
    assert score_toxicity(documents(spark, []), model).collect() == []
