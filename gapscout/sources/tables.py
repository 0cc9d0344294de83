"""Parquet tables shared between jobs, with overwrite, atomic swap or append semantics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from gapscout.folders import Folder
from gapscout.runtime import get_shuffle_partitions


class Table:
    """A plain Parquet folder that is overwritten on each run."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._written_schema: StructType | None = None

    def is_complete(self) -> bool:
        """Return whether the last write completed successfully."""
        return (self.folder / "_SUCCESS").exists()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table, writing a ``_SUCCESS`` marker even if the cluster disables them."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.folder.path, mode="overwrite")
        self._written_schema = df.schema

    def read(self) -> DataFrame:
        return _read(self.folder, self._written_schema)


class SnapshotTable:
    """A table that stays readable while being replaced, even by a job that also reads from it.

    Versions alternate between the ``blue`` and ``green`` subfolders. A version is committed once its
    marker file exists, so a partial write leaves the previous version current. The table supports
    one writer at a time, and a reader stays valid until the second replacement after it was opened.
    """

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self._written_schema: StructType | None = None

    def is_complete(self) -> bool:
        """Return whether any version has been published."""
        return self.version() >= 0

    def version(self) -> int:
        """Return the current version number, or -1 if nothing has been published."""
        return self._latest()[0]

    def current_folder(self) -> Folder:
        """Return the plain Parquet folder containing the current version."""
        version, active_slot = self._latest()
        if version < 0:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self.folder / active_slot

    def replace(
        self, df: DataFrame, version: int | None = None, partition_by: str | None = None
    ) -> None:
        """Publish ``df`` as the next version, or as ``version``, which must exceed the current one."""
        current_version, active_slot = self._latest()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            raise ValueError(
                f"{self.folder.path} is already at version {current_version}"
            )
        standby_folder = self.folder / ("green" if active_slot == "blue" else "blue")
        self._write(df, standby_folder, partition_by)
        standby_folder.mark(f"_VERSION_{version}")
        self._written_schema = df.schema

    def read(self) -> DataFrame:
        return _read(self.current_folder(), self._written_schema)

    def _write(
        self, df: DataFrame, target_folder: Folder, partition_by: str | None
    ) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(target_folder.path, partitionBy=partition_by)
        if partition_by and not target_folder.find(f"{partition_by}=*"):
            # An empty partitioned write produces no files for readers to infer the schema from.
            Table(target_folder).replace(df.limit(0))

    def _latest(self) -> tuple[int, str]:
        markers = (
            path.split("/_VERSION_") for path in self.folder.find("*/_VERSION_*")
        )
        return max(
            ((int(version), slot) for slot, version in markers), default=(-1, "")
        )


class BatchTable:
    """An append-only table with idempotent writes keyed by batch ID."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the sorted IDs of all committed batches."""
        markers = self.folder.find("batch=*/_SUCCESS")
        return sorted(
            int(path.split("/")[0].removeprefix("batch=")) for path in markers
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed. A partially written batch is overwritten."""
        if not self._part(batch_id).is_complete():
            self._part(batch_id).replace(df)

    def read(self, batch_ids: range | None = None) -> DataFrame:
        """Read all committed batches, or only those in ``batch_ids`` without listing the other partitions."""
        committed_ids = (
            self.batches()
            if batch_ids is None
            else [
                batch_id for batch_id in batch_ids if self._part(batch_id).is_complete()
            ]
        )
        return self.folder.spark.read.schema(self.schema).parquet(
            *(self._part(batch_id).folder.path for batch_id in committed_ids)
        )

    def _part(self, batch_id: int) -> Table:
        return Table(self.folder / f"batch={batch_id}")


class BucketedTable:
    """A Parquet table bucketed and sorted by one key column.

    Tables with the same bucket count can be joined and merged on the key without a shuffle, and
    filters on the key benefit from bucket pruning. The table is registered in the catalog only while
    it is being written or opened, so no metastore is needed.
    """

    def __init__(self, folder: Folder, schema: str, key: str, buckets: int) -> None:
        self.folder = folder
        self.schema = schema
        self.key = key
        self.buckets = buckets

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. Writes one file per bucket if the partitions of ``df`` match the buckets."""
        with self._catalog_name() as table_name:
            writer = df.write.bucketBy(self.buckets, self.key).sortBy(self.key)
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=self.folder.path,
                compression="zstd",
            )

    def read(self) -> DataFrame:
        with self._catalog_name() as table_name:
            location = self.folder.path.replace("\\", "\\\\").replace("'", "\\'")
            self.folder.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({self.key}) "
                f"SORTED BY ({self.key}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.folder.spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"gapscout_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.folder.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketedSnapshotTable(SnapshotTable):
    """A ``SnapshotTable`` with the same bucketing in every version, by default one bucket per shuffle partition."""

    def __init__(
        self, folder: Folder, schema: str, key: str, buckets: int | None = None
    ) -> None:
        super().__init__(folder)
        self.schema = schema
        self.key = key
        self._wanted_buckets = buckets

    @cached_property
    def buckets(self) -> int:
        """The bucket count, persisted on first use of the folder and fixed from then on."""
        if not self.folder.find("_BUCKETS_*"):
            self.folder.mark(
                f"_BUCKETS_{self._wanted_buckets or get_shuffle_partitions(self.folder.spark)}"
            )
        return int(self.folder.find("_BUCKETS_*")[0].rpartition("_")[2])

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each task writes a single file."""
        return df.repartition(self.buckets, self.key)

    def read(self) -> DataFrame:
        return BucketedTable(
            self.current_folder(), self.schema, self.key, self.buckets
        ).read()

    def _write(
        self, df: DataFrame, target_folder: Folder, partition_by: str | None
    ) -> None:
        if partition_by:
            raise ValueError("a bucketed table is not partitioned")
        BucketedTable(target_folder, self.schema, self.key, self.buckets).replace(df)


def _read(folder: Folder, known_schema: StructType | None) -> DataFrame:
    """Read a Parquet folder, skipping the schema inference job if the schema is known."""
    reader = folder.spark.read
    return (reader.schema(known_schema) if known_schema else reader).parquet(
        folder.path
    )
