"""Base class for streaming jobs: checkpoint and output location, triggers and replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gapscout.folders import Folder
from gapscout.sources.raw_files import file_stream_reader


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and tables in one folder on shared storage.

    A new instance on the same folder resumes from the checkpoint. Spark may then reprocess
    the last micro-batch, so every job must write its batches idempotently.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Transform ``stream_df`` and return a writer configured with the job's sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``'1 minute'``, or with ``availableNow`` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        checkpoint_path = (self.folder / "progress").path
        return (
            self.writer(stream_df)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(stream_df).awaitTermination()

    def replay(self, batches: Iterable[DataFrame]) -> None:
        """Append archived batches to the job's landing folder one at a time, processing each in turn."""
        landing_folder = self.folder / "inbox"
        for batch_df in batches:
            batch_df.write.mode("append").parquet(landing_folder.path)
            self.catch_up(
                file_stream_reader(landing_folder.spark)
                .schema(batch_df.schema)
                .parquet(landing_folder.path)
            )
