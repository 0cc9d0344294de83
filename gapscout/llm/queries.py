"""Queries that run each corpus operator with default parameters on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.llm import warc
from gapscout.llm.chunk_dedup import remove_duplicate_chunks
from gapscout.llm.corpus import Corpus, held_out
from gapscout.llm.decontamination import flag_contaminated
from gapscout.llm.embedding_dedup import find_near_duplicate_vectors
from gapscout.llm.line_dedup import remove_duplicate_lines
from gapscout.llm.piece_lattice import encode_and_verify
from gapscout.llm.piece_model import load_piece_model
from gapscout.llm.simhash import find_near_duplicate_groups
from gapscout.llm.suffix_dedup import remove_duplicate_substrings
from gapscout.llm.toxicity import score_toxicity, train_toxicity_model
from gapscout.runtime import create_scratch_folder


def chunk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate chunks removed, and the amount removed."""
    return remove_duplicate_chunks(
        Corpus(spark, data_dir).documents().select("doc_id", "text")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences, from a model trained without held-out labels."""
    corpus = Corpus(spark, data_dir)
    scored = score_toxicity(
        corpus.documents(),
        train_toxicity_model(corpus.documents(), corpus.training_labels()),
    )
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "offending_sentences",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether it is the group's representative."""
    return find_near_duplicate_vectors(Corpus(spark, data_dir).embeddings())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and best match score."""
    corpus = Corpus(spark, data_dir)
    return flag_contaminated(
        corpus.documents().select("doc_id", "text"), corpus.benchmark()
    ).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate three-line windows removed, and the number of lines removed."""
    return remove_duplicate_lines(
        Corpus(spark, data_dir).documents().select("doc_id", "text")
    )


def piece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count, and whether decoding restores the text."""
    return encode_and_verify(
        Corpus(spark, data_dir).documents().select("doc_id", "text"), load_piece_model()
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(Corpus(spark, data_dir).documents())
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read back each page's payload size, payload digest and revisit target."""
    archive_dir = create_scratch_folder(spark, "warc") / "archives"
    warc.write_archives(Corpus(spark, data_dir).pages(), archive_dir)
    payload_record = F.coalesce("original.response", "response")
    return warc.assemble_captures(
        warc.read_records(archive_dir).drop("payload")
    ).select(
        warc.extract_page_id("metadata").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        warc.extract_page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count within duplicate 400-byte substrings, and a digest of the remaining text."""
    return remove_duplicate_substrings(Corpus(spark, data_dir).documents()).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
