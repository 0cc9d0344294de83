"""Test the corpus pipeline end to end, with each stage consuming the previous stage's output."""

import os

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gapscout.llm.piece_lattice import decode
from gapscout.llm.piece_model import load_piece_model
from gapscout.runtime import store
from tests.llm.support import documents, odd_rows, random_text
from tests.support import arrow_table, collect_sorted

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder"
)

FOOTER = "\nhome\nabout\ncontact"
CLEAN_DOCS = {doc_id: random_text(doc_id, 40) for doc_id in range(60)} | {
    60: random_text(60, 40) + FOOTER,
    61: random_text(61, 5000),
}

# "zorblat" is a made-up insult.
TOXIC_DOCS = {
    doc_id: f"{random_text(doc_id, 20)}. Zorblat {random_text(-doc_id, 3)}!"
    for doc_id in range(100, 130)
}
PLANTED_DOCS = {
    200: random_text(200, 40) + FOOTER,
    201: CLEAN_DOCS[60],
    202: CLEAN_DOCS[61] + " more",
    203: f"see {random_text('item', 30)} here",
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (CLEAN_DOCS | TOXIC_DOCS | PLANTED_DOCS).items()
    ]
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(120)]
    tables = {
        "documents": arrow_table(
            rows,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
        ),
        "labels": arrow_table(labels, "doc_id bigint, toxic int"),
        "benchmark": arrow_table(
            [(0, random_text("item", 30))], "item_id bigint, text string"
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_removes_injected_defects_and_keeps_clean_documents(spark, corpus_dir):
    tokens_df = corpus_pipeline.run(spark, corpus_dir)
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in (CLEAN_DOCS | {200: random_text(200, 40)}).items()
    ]
    assert collect_sorted(
        tokens_df, "doc_id", decode("token_ids", load_piece_model()), "n_chars"
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize(
    ("rows", "kept"), [(odd_rows(), 8), ([], 0)], ids=["odd", "empty"]
)
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, corpus_dir, rows, kept
):
    docs_df = source_df = documents(spark, rows).selectExpr(
        "*", "1 AS predicted", "true AS contaminated", "0 AS n_lines"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.dtypes == source_df.dtypes
    assert set(docs_df.collect()) <= set(source_df.collect())
    assert len(corpus_pipeline.tokenize(spark, docs_df, corpus_dir).collect()) == kept
