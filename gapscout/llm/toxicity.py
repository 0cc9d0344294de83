"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A sentence is toxic with probability ``p = sigmoid(bias + weights of its cues)``, and a document with the
noisy-OR probability ``1 - prod(1 - p)``. Only documents are labelled, but the maximum-likelihood weights
attribute toxicity to the right sentences. Cues are the selected word and word stem features. Weights are
non-negative, so adding harmless text can never mask a toxic sentence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.llm.duplicates import unique_column_name
from gapscout.llm.texts import (
    Characters,
    SpanHashes,
    iter_text_blocks,
    blockwise_udf,
    group_values_by_row,
    runs,
    to_struct_array,
    text_or_empty,
)
from gapscout.runtime import store

SENTENCE_TERMINATORS = [*"\n.!?。！？"]
STEM_LENGTHS = range(3, 8)

# A cue must occur in at least MIN_SUPPORT toxic documents, and at least MIN_LIFT times as often as in clean ones.
MIN_SUPPORT = 2
MIN_LIFT = 3.0

TRAINING_STEPS = 600
LEARNING_RATE = 0.3
L2_PENALTY = 10.0
INITIAL_BIAS = -5.0


@dataclass(frozen=True)
class ToxicityModel:
    """Cue hashes, their weights, and the bias (the log-odds of a sentence with no cues)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


class SentenceBlock:
    """Sentence spans (first word to last word) and hashed features for a block of texts."""

    def __init__(self, texts: pa.Array) -> None:
        characters = Characters(pc.utf8_lower(texts).to_pylist())
        word_starts, word_stops = runs(characters.mapped(np.strings.isalnum))
        terminators = np.flatnonzero(
            characters.mapped(lambda chars: np.isin(chars, SENTENCE_TERMINATORS))
        )
        sentence_bounds = np.unique(
            np.concatenate([[0], np.searchsorted(word_starts, terminators)])
        )
        self.rows = characters.rows(word_starts[sentence_bounds[:-1]])
        self.starts = word_starts[sentence_bounds[:-1]] - characters.starts[self.rows]
        self.stops = word_stops[sentence_bounds[1:] - 1] - characters.starts[self.rows]

        hashes = SpanHashes(characters.codes)
        sentence_ids = np.repeat(np.arange(len(self.rows)), np.diff(sentence_bounds))
        feature_groups = [(sentence_ids, hashes.of(word_starts, word_stops))]
        for length in STEM_LENGTHS:
            long_words = np.flatnonzero(word_stops - word_starts > length)
            feature_groups.append(
                (
                    sentence_ids[long_words],
                    ~hashes.of(
                        word_starts[long_words], word_starts[long_words] + length
                    ),
                )
            )
        self.owners, features = map(np.concatenate, zip(*feature_groups))
        self.features = features.view(np.int64)

    def hits(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) matches as two parallel arrays."""
        cue_ids = pc.index_in(self.features, pa.array(cues)).fill_null(-1).to_numpy()
        is_cue = cue_ids >= 0
        return np.divmod(
            np.unique(self.owners[is_cue] * len(cues) + cue_ids[is_cue]), len(cues)
        )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Train a sentence-level model from ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1) columns.

    Uses at most ``max_documents`` labelled documents, sampled by a hash of their id. Spark counts
    their features and selects the ``max_cues`` most informative; only the occurrences of those
    features are collected to the driver to fit the weights.

    Null ids and labels are ignored. Duplicate texts count once, and are toxic if any copy is labelled toxic.
    With no toxic examples, the model classifies nothing as toxic.
    """
    valid_labels = labels.dropna(subset=["doc_id", "toxic"]).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    training_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    training_labels = training_labels.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    examples = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(training_labels), "doc_id"
    )
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = store(
        examples.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity-examples"
    )

    cues, evidence = _select_features(examples, max_cues)
    schema = "toxic boolean, sentences bigint, hits array<struct<sentence: bigint, cue: bigint>>"
    weights, bias = _fit_noisy_or(
        examples.mapInArrow(partial(_build_bags, cues), schema)
        .filter("sentences > 0")
        .toArrow(),
        evidence,
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, ``predicted`` (1 if the score is at least ``threshold``) and ``offending_sentences`` columns.

    Offending sentences are those that reach the threshold individually, or the highest-scoring one if only the
    document does. Each has ``start`` and ``end`` (code points, end exclusive) and ``score``. Rows are scored
    independently on their full text. A text that is null or has no words scores 0.
    Long texts are not truncated, empty input returns no rows, and other columns are kept unless overwritten.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        sentences = SentenceBlock(texts)
        sentence_ids, cue_ids = sentences.hits(model.cues)
        hazards = np.logaddexp(
            0,
            model.bias
            + np.bincount(sentence_ids, model.weights[cue_ids], len(sentences.rows)),
        )
        sentence_scores = -np.expm1(-hazards)
        doc_scores = 1 - np.exp(-np.bincount(sentences.rows, hazards, len(texts)))
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, sentences.rows, sentence_scores)
        flagged = (
            sentence_scores
            >= np.where(
                doc_scores >= threshold, np.minimum(max_scores, threshold), np.inf
            )[sentences.rows]
        )
        spans = to_struct_array(
            start=sentences.starts[flagged],
            end=sentences.stops[flagged],
            score=sentence_scores[flagged],
        )
        return to_struct_array(
            score=doc_scores,
            sentences=group_values_by_row(sentences.rows[flagged], len(texts), spans),
        )

    temp_col = unique_column_name(documents, "toxicity")
    score_udf = blockwise_udf(
        score_texts,
        "score double, sentences array<struct<start: bigint, end: bigint, score: double>>",
    )
    output_columns = {
        "score": F.col(f"{temp_col}.score"),
        "predicted": (F.col(f"{temp_col}.score") >= threshold).cast("int"),
        "offending_sentences": F.col(f"{temp_col}.sentences"),
    }
    return (
        documents.withColumn(temp_col, score_udf(text_or_empty()))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _select_features(examples: DataFrame, limit: int) -> list[np.ndarray]:
    """Return the features most associated with toxic documents and their evidence (their KL divergence term)."""
    class_counts = dict(examples.groupBy("toxic").count().collect())
    lift = (F.col("toxic") / (class_counts.get(True, 0) + 1)) / (
        (F.col("clean") + 0.5) / (class_counts.get(False, 0) + 1)
    )
    top_features = (
        examples.mapInArrow(
            _count_features, "feature bigint, toxic bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") >= MIN_SUPPORT) & (lift >= MIN_LIFT))
        .select("feature", (F.col("toxic") * F.log(lift)).alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
        .limit(limit)
    )
    return [column.to_numpy() for column in top_features.toArrow().columns]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents containing each feature, per block."""
    for block in iter_text_blocks(batches, 2**21):
        sentences = SentenceBlock(block["text"])
        features, feature_ids = np.unique(sentences.features, return_inverse=True)
        pair_keys = np.sort(
            sentences.rows[sentences.owners] * len(features) + feature_ids
        )
        rows, feature_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(features)
        )
        is_toxic = block["toxic"].to_numpy(zero_copy_only=False)[rows]
        counts = [
            np.bincount(feature_ids[mask], minlength=len(features))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch([features, *counts], ["feature", "toxic", "clean"])


def _build_bags(
    cues: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce each document to a training bag: its label, sentence count and cue occurrences."""
    for block in iter_text_blocks(batches):
        sentences = SentenceBlock(block["text"])
        sentence_ids, cue_ids = sentences.hits(cues)
        rows = sentences.rows[sentence_ids]
        bag_sizes = np.bincount(sentences.rows, minlength=len(block))
        hits = to_struct_array(
            sentence=sentence_ids - (np.cumsum(bag_sizes) - bag_sizes)[rows],
            cue=cue_ids,
        )
        columns = [
            block["toxic"],
            bag_sizes,
            group_values_by_row(rows, len(block), hits),
        ]
        yield pa.record_batch(columns, ["toxic", "sentences", "hits"])


def _fit_noisy_or(bags: pa.Table, evidence: np.ndarray) -> tuple[np.ndarray, float]:
    """Maximize the regularized noisy-OR likelihood with Adam, clipping weights to be non-negative.

    The L2 penalty lets cues that usually co-occur each keep a weight. It decreases as a cue's evidence
    grows, so the model does not overfit to the rare words of a single toxic document.
    """
    is_toxic = bags["toxic"].to_numpy()
    bag_sizes = bags["sentences"].to_numpy()
    cue_count = len(evidence)
    if not is_toxic.any():
        return np.zeros(cue_count), -np.inf
    hits = bags["hits"].combine_chunks()
    sentence_ids, cue_ids = (field.to_numpy() for field in hits.flatten().flatten())
    instance_keys, instance_ids = np.unique(
        hits.value_parent_indices().to_numpy() * bag_sizes.max() + sentence_ids,
        return_inverse=True,
    )
    bag_ids = instance_keys // bag_sizes.max()

    # Collapse each document's sentences without cues into one extra instance, weighted by their count.
    instance_counts = np.concatenate(
        [
            np.ones(len(bag_ids)),
            bag_sizes - np.bincount(bag_ids, minlength=len(bag_sizes)),
        ]
    )
    bag_ids = np.concatenate([bag_ids, np.arange(len(bag_sizes))])
    parameters, first_moment, second_moment = np.zeros((3, cue_count + 1))
    weights = parameters[:-1]
    parameters[-1] = INITIAL_BIAS
    for step in range(TRAINING_STEPS):
        logits = parameters[-1] + np.bincount(
            instance_ids, weights[cue_ids], len(bag_ids)
        )
        hazards = np.logaddexp(0, logits)
        bag_hazards = np.bincount(bag_ids, instance_counts * hazards).clip(1e-12, 50)
        logit_grads = (
            np.where(is_toxic, 1 / np.expm1(bag_hazards), -1)[bag_ids]
            * instance_counts
            * np.exp(logits - hazards)
        )
        weight_grads = (
            np.bincount(cue_ids, logit_grads[instance_ids], cue_count)
            - L2_PENALTY * weights / evidence**2
        )
        gradient = np.append(weight_grads, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        parameters += (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
