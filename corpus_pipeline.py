"""Pipeline from raw documents to a clean, tokenized training corpus, built on ``gapscout.llm`` operators.

Each stage takes the session, the previous stage's output, and the data folder containing the labels
and the benchmark. Its output is written to the shared folder as Parquet and read back by the next
stage, so losing an executor reruns only a few tasks rather than a whole stage.

Every stage processes texts without truncation, returns empty output for empty input, and passes extra
columns through unchanged regardless of their names. Rows with a null or duplicate id are evaluated on
their own text; the SimHash stage keeps only one of any set of identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.llm.corpus import Corpus
from gapscout.llm.decontamination import flag_contaminated
from gapscout.llm.line_dedup import remove_duplicate_lines
from gapscout.llm.piece_lattice import encode_and_verify
from gapscout.llm.piece_model import load_piece_model
from gapscout.llm.simhash import drop_near_duplicates
from gapscout.llm.toxicity import score_toxicity, train_toxicity_model
from gapscout.runtime import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop predicted toxic rows. Null and empty texts are kept."""
    corpus = Corpus(spark, sf_dir)
    model = train_toxicity_model(corpus.documents(), corpus.training_labels())
    return _restore_passthrough_columns(
        score_toxicity(_prefix_passthrough_columns(docs), model).filter(
            "predicted = 0"
        ),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans and recompute ``n_chars``.

    Documents with every line removed are dropped. Null and empty texts have no lines to remove and are kept.
    """
    deduplicated = remove_duplicate_lines(_prefix_passthrough_columns(docs)).filter(
        "n_removed_lines = 0 OR n_removed_lines < n_lines"
    )
    result = _restore_passthrough_columns(deduplicated, docs)
    if "n_chars" not in docs.columns:
        return result
    return result.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged = flag_contaminated(
        _prefix_passthrough_columns(docs), Corpus(spark, sf_dir).benchmark()
    )
    return _restore_passthrough_columns(flagged.filter("NOT contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids`` and verify the round trip. Null and empty texts have no tokens."""
    return encode_and_verify(docs, load_piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _prefix_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename all columns except ``doc_id`` and ``text`` to avoid collisions with columns an operator adds."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"own_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def _restore_passthrough_columns(result: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of ``docs`` from an operator's result and restore their original names."""
    return result.select(_prefix_passthrough_columns(docs).columns).toDF(*docs.columns)
