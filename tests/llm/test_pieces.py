"""Test that the DataFrame encoder matches SentencePiece token IDs and that decoding round-trips."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from gapscout.llm.piece_lattice import (
    _merge_candidates_by_boundary,
    decode,
    encode,
    encode_words,
)
from gapscout.llm.piece_model import DEFAULT_MODEL, PieceModel, load_piece_model
from gapscout.llm.queries import piece_tokens
from tests.llm.support import collect_by_id, documents, odd_rows, read_sample_table
from tests.support import make_df, physical_plan, collect_sorted

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizer folder"
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.mark.parametrize("broadcast_characters", [0, 3000])
def test_token_ids_match_sentencepiece_on_adversarial_texts(
    spark, model, library, broadcast_characters
):
    rng = random.Random(broadcast_characters)
    pieces = list(model.pieces)
    texts = [
        "".join(rng.choices(pieces, k=30)).replace(" ", " " * (i % 3))
        for i in range(600)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=100))
        for alphabet in ("ab", "e s", " -", "=*", "l.\r") * 30
    ]
    texts += [
        f"x{char * count}y"
        for char in " a-.=▁\t"
        for count in (*range(1, 50), 127, 128, 129, 1000)
    ]
    result = collect_by_id(encode(documents(spark, texts), model, broadcast_characters))
    assert [result[doc_id].token_ids for doc_id in range(len(texts))] == library.encode(
        texts
    )


def test_encode_words_uses_broadcast_join_without_python_udfs_or_extra_shuffles(
    spark, model
):
    words_df = make_df(spark, [(" unbelievable",), ("\n",)], "word string").repartition(
        2, "word"
    )
    plan = physical_plan(encode_words(words_df, model))
    assert (
        "BroadcastHashJoin" in plan
        and "Python" not in plan
        and plan.count("Exchange hashpartitioning") == 1
    )


def test_merge_candidates_are_grouped_by_boundary(spark):
    pieces = {
        piece: (piece_id, -float(piece_id))
        for piece_id, piece in enumerate(["bc", "ab", "abc", "a", "b", "c"])
    }
    merge_offsets = {
        row["piece"]: row["joint"]
        for row in PieceModel(pieces, [], [], 0).table().to_pylist()
    }
    assert merge_offsets == {"bc": 1, "ab": 1, "abc": 1, "a": 0, "b": 0, "c": 0}
    edges = [
        (piece, start := "abc".index(piece), start + merge_offsets[piece])
        for piece in "a ab b abc bc c".split()
    ]
    lattice_df = spark.createDataFrame(
        [(edges,)], "edges array<struct<piece: string, start: int, joint: int>>"
    )
    [merges_by_boundary] = lattice_df.select(
        _merge_candidates_by_boundary(F.col("edges"))
    ).first()
    assert [[merge.piece for merge in merges] for merges in merges_by_boundary] == [
        [],
        ["ab", "abc"],
        ["bc"],
    ]


def test_query_matches_sentencepiece_and_round_trips(spark, sample_dir, library):
    result = collect_by_id(tokens_df := piece_tokens(spark, sample_dir))
    assert "ReusedExchange" in physical_plan(tokens_df)
    for row in read_sample_table(sample_dir, "documents"):
        ids = library.encode(row["text"])
        assert tuple(result[row["doc_id"]]) == (row["doc_id"], ids, len(ids), True)


def test_decode_handles_special_and_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    lead_byte_id = library.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None],
        [*word_ids, -1],
        [*word_ids, 10**6],
        [*word_ids, lead_byte_id],
    ]
    decoded_df = make_df(spark, enumerate(id_lists), "n int, ids array<int>").select(
        "n", decode("ids", model)
    )
    assert [text for _, text in collect_sorted(decoded_df)] == [
        "",
        "",
        "word",
        "word ⁇ ",
        "word ⁇ ",
        "word ⁇ ",
        "word�",
    ]


def test_handles_edge_case_rows_and_empty_input(spark, model, library):
    source_df = documents(spark, odd_rows()).selectExpr(
        "*", "nvl(text, '') AS original"
    )
    rows = (
        encode(source_df, model, 100)
        .withColumn("decoded", decode("token_ids", model))
        .collect()
    )
    assert len(rows) == len(odd_rows())
    for row in rows:
        assert (row.token_ids, row.decoded, row.key) == (
            library.encode(row.original),
            row.original,
            "own",
        )
    assert collect_sorted(encode(documents(spark, [None, ""]), model), "token_ids") == [
        ([],),
        ([],),
    ]
    assert encode(documents(spark, []), model).collect() == []
