"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


class Corpus:
    """Reads tables stored as ``<name>.parquet`` in a data directory.

    With Spark's default Arrow batch size, long texts use far more Python worker memory than necessary.
    Creating a corpus therefore lowers the session's limit, unless one is already configured.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        if spark.conf.get(ARROW_BATCH_BYTES[0], None) is None:
            spark.conf.set(*ARROW_BATCH_BYTES)
        self.spark = spark
        self.data_dir = data_dir

    def documents(self) -> DataFrame:
        """Read texts keyed by ``doc_id``, with their ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def training_labels(self) -> DataFrame:
        """Read the ``toxic`` labels, excluding documents in the ``held_out`` split."""
        return self._read("labels").filter(~held_out())

    def benchmark(self) -> DataFrame:
        """Read benchmark items keyed by ``item_id``, whose ``text`` must be excluded from training data."""
        return self._read("benchmark")

    def embeddings(self) -> DataFrame:
        """Read ``embedding`` vectors keyed by ``vec_id``."""
        return self._read("embeddings")

    def pages(self) -> DataFrame:
        """Read web pages keyed by ``page_id``, with their ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{table}.parquet")


def held_out() -> Column:
    """Return a predicate for the 25% holdout split used only for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
