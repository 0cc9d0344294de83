"""SentencePiece encoding over a lattice built with DataFrame operations, and the matching decoder.

Each distinct word in the corpus is encoded once: its substrings are joined to the piece table, the
matches are grouped into the word's lattice, and a higher-order aggregate runs Viterbi over them.

BPE scores are merge ranks, so the highest-scoring path is not necessarily the one the model
produces. A path is the BPE encoding if and only if no merge would cross the boundary between two
adjacent tokens on it (Berglund and van der Merwe, 2023). Viterbi is therefore restricted to such
transitions, and the resulting ids match those of the SentencePiece library.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.llm.duplicates import unique_column_name
from gapscout.llm.piece_model import PieceModel
from gapscout.llm.texts import iter_text_blocks, blockwise_udf, get_sizes, text_or_empty
from gapscout.runtime import get_shuffle_partitions, store

# A lattice is a single row and aggregating it takes quadratic time, so longer words fall back to direct BPE merging.
MAX_LATTICE_CHARACTERS = 128
MAX_WORDS_IN_MEMORY = 500_000
TEXT_BLOCK_BYTES = 2**20

# A word's edges are about 100x the size of the word, so the lattice stage uses more partitions than other shuffles.
LATTICE_TASKS_PER_PARTITION = 4


def encode(
    documents: DataFrame, model: PieceModel, max_broadcast_chars: int = 2_000_000
) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, without BOS or EOS tokens.

    The ids of the most frequent words, up to ``max_broadcast_chars`` characters in total, are broadcast
    to avoid skewed join keys. The ids of the remaining words are joined to each document, whose text
    is compressed for the shuffle. The choice of broadcast words does not affect the output.

    A null or empty text has no tokens. Each row is encoded from its own text, regardless of its id.
    Long texts are not truncated, empty input gives empty output, and other columns are preserved unless overwritten.
    """
    spark = documents.sparkSession
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    key_col, rare_col, size_col = (
        unique_column_name(documents, name) for name in ("key", "rare", "size")
    )
    keyed_docs = documents.withColumns(
        {key_col: F.coalesce("doc_id", F.xxhash64("text")), "text": text_or_empty()}
    )

    word_counts = keyed_docs.select("text").mapInArrow(
        partial(_count_recurring_words, model), "word string, count bigint"
    )
    word_counts = store(
        word_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    frequent_words = _select_frequent_words(
        word_counts, max_broadcast_chars
    ).repartition(num_partitions, "word")
    broadcast_lookup = spark.sparkContext.broadcast(
        encode_words(frequent_words, model).toArrow().combine_chunks()
    )

    doc_words = (
        keyed_docs.select(F.col(key_col).alias("key"), "text")
        .mapInArrow(
            partial(_extract_rare_words, model, broadcast_lookup),
            "key bigint not null, word string not null",
        )
        .repartition(LATTICE_TASKS_PER_PARTITION * num_partitions, "word")
    )
    # Both sides of the join must reference both columns for Spark to reuse the shuffle and scan the texts only once.
    rare_words = (
        doc_words.groupBy("word")
        .agg(F.min("key").alias("key"))
        .filter("key IS NOT NULL")
        .drop("key")
    )
    encoded = doc_words.join(
        encode_words(rare_words, model).hint("merge"), "word"
    ).select(F.col("key").alias(key_col), "ids")
    rare_ids_by_doc = (
        encoded.repartition(num_partitions, key_col)
        .groupBy(key_col)
        .agg(F.collect_set("ids").alias(rare_col))
    )

    def assemble(
        _sizes: pa.Array, compressed_texts: pa.Array, rare_ids: pa.Array
    ) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        texts = [decompress(text).decode() for text in compressed_texts.to_pylist()]
        return _assemble_token_ids(
            model, texts, broadcast_lookup.value, rare_ids.flatten()
        )

    return (
        keyed_docs.withColumns(
            {
                size_col: F.octet_length("text"),
                "text": blockwise_udf(_pack, "binary")("text"),
            }
        )
        .join(rare_ids_by_doc, key_col, "left")
        .withColumn(
            "token_ids",
            blockwise_udf(assemble, "array<int>", TEXT_BLOCK_BYTES)(
                size_col, "text", rare_col
            ),
        )
        .drop(key_col, rare_col, size_col, "text")
    )


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text, stripping the leading space added by encoding.

    This inverts ``encode``, except that a literal space marker (U+2581) is decoded as a space. A null
    array decodes to an empty string, control ids produce no output, null or out-of-range ids are
    treated as the unknown token, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    surfaces_json = json.dumps(
        [base64.b64encode(surface).decode() for surface in model.surfaces.to_pylist()]
    )
    surfaces = F.from_json(F.lit(surfaces_json), "array<binary>").cast("array<string>")
    pieces = F.transform(
        F.coalesce(token_ids, F.array()), lambda token_id: F.get(surfaces, token_id)
    )
    text = F.make_valid_utf8(
        F.array_join(pieces, "", model.surfaces[model.unknown_id].as_py().decode())
    )
    return F.transform(
        F.array(text),
        lambda decoded: F.substr(decoded, 1 + decoded.startswith(" ").cast("int")),
    )[0]


def encode_and_verify(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Run ``encode`` and add ``n_tokens`` and ``round_trip``, which is true if decoding restores the text."""
    hash_col = unique_column_name(documents, "text_hash")
    new_columns = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "round_trip": F.xxhash64(decode("token_ids", model)) == F.col(hash_col),
    }
    return (
        encode(documents.withColumn(hash_col, F.xxhash64(text_or_empty())), model)
        .withColumns(new_columns)
        .drop(hash_col)
    )


def encode_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the token ``ids`` of each distinct ``word``. Input already partitioned by ``word`` is not shuffled."""
    start_expr = (
        f"explode(sequence(greatest(0, stop - {model.longest}), stop - 1)) AS start"
    )
    byte_ids = F.transform(
        F.regexp_extract_all(F.hex("word"), F.lit("(..)")),
        lambda byte: F.get(
            F.lit(np.array(model.byte_ids, np.int32)), F.conv(byte, 16, 10).cast("int")
        ),
    )
    piece_ids = _bind_once(
        F.transform("edges", lambda edge, index: edge.withField("number", index)),
        _viterbi,
    )
    # An out-of-vocabulary character is always split into its own word and encoded with byte fallback.
    return (
        words.selectExpr("*", "explode(sequence(1, length(word))) AS stop")
        .selectExpr("*", start_expr)
        .withColumn("piece", F.expr("substr(word, start + 1, stop - start)"))
        .join(
            F.broadcast(words.sparkSession.createDataFrame(model.table())),
            "piece",
            "left",
        )
        .filter("id IS NOT NULL OR stop = 1")
        .withColumn("joint", F.col("start") + F.col("joint"))
        .groupBy(*words.columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(stop, start, id, score, formed, joint, closes))) AS edges"
            )
        )
        .withColumn(
            "ids", F.when(F.expr("edges[0].id IS NULL"), byte_ids).otherwise(piece_ids)
        )
        .drop("edges")
    )


def _viterbi(edges: Column) -> Column:
    """Return the token ids on the best path. Edges must be sorted by ``stop`` and hold their index in ``number``."""

    def relax(merges_by_boundary: Column, state: Column, edge: Column) -> Column:
        """Relax one edge. ``state`` holds the best ``scores`` so far per position and their backpointers (``lasts``)."""
        left_edge = edges[state.lasts[edge.start]]
        score = state.scores[edge.start] + edge.score

        def blocks_transition(merge: Column) -> Column:
            right_unmerged = (merge.stop <= edge.stop) & (
                merge.formed <= F.get(edge.closes, merge.stop - edge.start)
            )
            return right_unmerged & (
                merge.formed < F.get(left_edge.closes, merge.start - left_edge.start)
            )

        def append_edge(scores: Column, backpointers: Column) -> Column:
            return make_state(
                F.array_append(scores, score), F.array_append(backpointers, edge.number)
            )

        prefixes = (
            F.slice(values, 1, edge.stop) for values in (state.scores, state.lasts)
        )
        return (
            F.when(F.exists(merges_by_boundary[edge.start], blocks_transition), state)
            .when(
                F.size(state.scores) == edge.stop,
                append_edge(state.scores, state.lasts),
            )
            .when(score > state.scores[edge.stop], append_edge(*prefixes))
            .otherwise(state)
        )

    def make_state(scores: Column, backpointers: Column) -> Column:
        return F.struct(scores.alias("scores"), backpointers.alias("lasts"))

    def run_forward_pass(merges_by_boundary: Column) -> Column:
        initial_state = make_state(F.array(F.lit(0.0)), F.array(F.lit(-1)))
        return F.aggregate(
            edges,
            initial_state,
            lambda state, edge: relax(merges_by_boundary, state, edge),
        ).lasts

    def backtrack(path: Column, edge_index: Column) -> Column:
        on_path = (F.size(path) == 0) | (
            F.get(edges, edge_index).stop == F.get(edges, F.get(path, 0)).start
        )
        return F.when(on_path, F.array_prepend(path, edge_index)).otherwise(path)

    backpointers = _bind_once(_merge_candidates_by_boundary(edges), run_forward_pass)
    path = F.aggregate(F.reverse(backpointers), F.array().cast("array<int>"), backtrack)
    return F.transform(path, lambda edge_index: edges[edge_index].id)


def _merge_candidates_by_boundary(edges: Column) -> Column:
    """Group edges by the boundary of their final merge. Only these can be the first merge across that boundary."""
    boundaries = F.sequence(F.lit(0), F.element_at(edges, -1).start)

    def group_by_boundary(merges: Column) -> Column:
        return F.transform(
            boundaries,
            lambda boundary: F.filter(merges, lambda merge: merge.joint == boundary),
        )

    return _bind_once(
        F.filter(edges, lambda edge: edge.joint > edge.start), group_by_boundary
    )


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), function)[0]


def _select_frequent_words(word_counts: DataFrame, max_characters: int) -> DataFrame:
    """Select the words above a count threshold chosen to keep their total length within ``max_characters``."""
    histogram = (
        word_counts.groupBy(F.floor(16 * F.log2("count")))
        .agg(F.max("count"), F.sum(F.length("word")))
        .collect()
    )
    total_characters, count_threshold = 0, 0
    for _, max_count, bin_characters in sorted(histogram, reverse=True):
        total_characters += bin_characters
        if total_characters > max_characters:
            count_threshold = max(count_threshold, max_count)
    return word_counts.filter(F.col("count") > count_threshold).select("word")


def _count_recurring_words(
    model: PieceModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the words that recur within a task. Other words are not worth broadcasting."""

    def sum_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return (
            totals.rename_columns(["word", "count"])
            .filter(pc.greater(totals["count_sum"], 1))
            .to_batches()
        )

    buffer = []
    for block in iter_text_blocks(batches, TEXT_BLOCK_BYTES):
        words, counts = (
            model.words(block["text"].to_pylist()).flatten().value_counts().flatten()
        )
        buffer.append(
            pa.table({"word": words, "count": counts}).filter(_fits_lattice(words))
        )
        if sum(map(len, buffer)) > MAX_WORDS_IN_MEMORY:
            yield from sum_counts(buffer)
            buffer = []
    if buffer:
        yield from sum_counts(buffer)


def _extract_rare_words(
    model: PieceModel, frequent: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct words that fit a lattice and are not in the broadcast lookup table."""
    for block in iter_text_blocks(batches, TEXT_BLOCK_BYTES):
        words = model.words(block["text"].to_pylist())
        doc_words = pa.table(
            {
                "key": block["key"].take(words.value_parent_indices()),
                "word": words.flatten(),
            }
        )
        doc_words = doc_words.filter(
            _lookup_word_indices(frequent.value["word"], words.flatten()) < 0
        )
        distinct = (
            doc_words.filter(_fits_lattice(doc_words["word"]))
            .group_by(["key", "word"], use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def _lookup_word_indices(lexicon: pa.ChunkedArray, words: pa.Array) -> np.ndarray:
    """Return each word's index in the lexicon, or -1. The hash table is built on the distinct words, the smaller side."""
    encoded = words.dictionary_encode()
    matches = pc.index_in(lexicon, encoded.dictionary)
    lexicon_indices = np.full(len(encoded.dictionary), -1)
    lexicon_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
        matches.is_valid().to_numpy()
    )
    return lexicon_indices.take(encoded.indices.to_numpy())


def _fits_lattice(words: pa.Array) -> pa.Array:
    return pc.less_equal(pc.utf8_length(words), MAX_LATTICE_CHARACTERS)


def _pack(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, texts.cast(pa.binary()).to_pylist())
    )


def _assemble_token_ids(
    model: PieceModel, texts: list[str], frequent: pa.Table, rare_ids: pa.ListArray
) -> pa.ListArray:
    """Concatenate the token ids of each text's words. Rare words are recovered by decoding ``rare_ids``."""
    words = model.words(texts)
    long_candidates = words.values.filter(
        get_sizes(words.values) > MAX_LATTICE_CHARACTERS
    ).unique()
    long_words = long_candidates.filter(
        pc.invert(_fits_lattice(long_candidates))
    ).to_pylist()
    pieces = pa.ListArray.from_arrays(
        np.cumsum(np.append(0, get_sizes(rare_ids))),
        model.surfaces.take(rare_ids.flatten()),
    )
    extra_entries = [
        [pc.binary_join(pieces, b""), rare_ids],
        [long_words, list(map(model.merge_directly, long_words))],
    ]
    lexicon = pa.concat_tables(
        [
            frequent,
            *(pa.table(columns, schema=frequent.schema) for columns in extra_entries),
        ]
    )
    ids = (
        lexicon["ids"]
        .combine_chunks()
        .take(_lookup_word_indices(lexicon["word"], words.values))
    )
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
