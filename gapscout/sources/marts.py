"""Published output: one sorted Parquet mart per category group."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gapscout.folders import Folder
from gapscout.operators.ranking import rank_within_groups
from gapscout.runtime import run_concurrently, materialize
from gapscout.schemas import AREA_KEYS
from gapscout.sources.tables import SnapshotTable, Table

MAX_FOLDER_NAME_LENGTH = 100
RERUNS_DIR = "_reruns"


class MartStore:
    """Marts partitioned as ``mart=<slug>``, sorted by descending score when read in file name order.

    A large mart is sorted and written by multiple tasks. Each row also stores its original slug in
    ``category_group``, since not every slug is a valid folder name. A mart that is republished
    individually gets its own snapshot inside the current one, which overrides its original partition.
    """

    def __init__(self, folder: Folder) -> None:
        self._snapshots = SnapshotTable(folder)

    def is_complete(self) -> bool:
        return self._snapshots.is_complete()

    def mart_folder(self, slug: str) -> Folder:
        """Return the folder containing a group's current mart."""
        if (rerun := self._rerun(_safe_folder_name(slug))).is_complete():
            return rerun.current_folder()
        return self._snapshots.current_folder() / f"mart={_safe_folder_name(slug)}"

    def publish(self, df: DataFrame, slugs: Collection[str]) -> None:
        """Atomically replace all marts. Readers see the previous version until the write succeeds."""
        self._snapshots.replace(_sort_for_write(df, slugs), partition_by="mart")

    def republish(self, df: DataFrame, slugs: Collection[str]) -> None:
        """Replace the marts for ``slugs``, each atomically, leaving other groups' files untouched."""
        df = materialize(df) if len(slugs) > 1 else df
        for slug in slugs:
            self._rerun(_safe_folder_name(slug)).replace(_select_mart(df, slug))

    def read(self) -> DataFrame:
        """Read all current marts. Filtering on ``category_group`` skips the other groups' data."""
        rerun_names = (self._snapshots.current_folder() / RERUNS_DIR).find("*")
        completed_reruns = [
            name for name in rerun_names if self._rerun(name).is_complete()
        ]
        base_df = self._snapshots.read()
        if completed_reruns:
            base_df = base_df.filter(
                ~F.regexp_extract(
                    "_metadata.file_path", "/mart=([^/]*)/[^/]*$", 1
                ).isin(completed_reruns)
            )
        return reduce(
            DataFrame.unionByName,
            (self._rerun(name).read() for name in completed_reruns),
            base_df.drop("mart"),
        )

    def export(self, folder: Folder, slugs: Collection[str]) -> None:
        """Copy marts to stable paths in ``folder``, overwriting previous exports.

        A group without a mart is skipped, unless it has an existing export, which is truncated.
        """
        df = self.read()
        targets = {slug: Table(folder / export_name(slug)) for slug in slugs}
        slugs_to_export = [
            slug
            for slug, target in targets.items()
            if self.mart_folder(slug).exists() or target.folder.exists()
        ]
        folder.create()
        export_tasks = (
            partial(
                targets[slug].replace, _select_mart(df, slug).drop("category_group")
            )
            for slug in slugs_to_export
        )
        run_concurrently(folder.spark, *export_tasks)

    def _rerun(self, name: str) -> SnapshotTable:
        return SnapshotTable(self._snapshots.current_folder() / RERUNS_DIR / name)


def export_name(slug: str) -> str:
    """Return the folder name for a mart's export."""
    return f"opportunity_mart_{_safe_folder_name(slug)}.parquet"


def read_exports(
    folder: Folder, slugs: Collection[str], schema: StructType
) -> DataFrame:
    """Read the exported marts, adding a ``row_position`` ordered by file name and row index."""

    def read_export(slug: str) -> DataFrame:
        export_folder = folder / export_name(slug)
        paths = [export_folder.path] if export_folder.exists() else []
        return (
            folder.spark.read.schema(schema)
            .parquet(*paths)
            .select(
                F.lit(slug).alias("category_group"),
                F.lit(export_name(slug)).alias("export_name"),
                F.struct("_metadata.file_name", "_metadata.row_index").alias("place"),
                *schema.names,
            )
        )

    ranked_df = rank_within_groups(
        reduce(DataFrame.union, map(read_export, slugs)),
        ["category_group"],
        ["place"],
        "row_position",
    )
    return ranked_df.select(
        "category_group", "export_name", "row_position", *schema.names
    )


def _select_mart(df: DataFrame, slug: str) -> DataFrame:
    return df.filter(F.col("category_group") == slug).orderBy(
        F.desc("opportunity_score"), *AREA_KEYS
    )


def _sort_for_write(df: DataFrame, slugs: Collection[str]) -> DataFrame:
    map_entries = [
        name
        for slug in slugs
        if slug != _safe_folder_name(slug)
        for name in (slug, _safe_folder_name(slug))
    ]
    partition_col = F.col("category_group")
    if map_entries:
        partition_col = F.coalesce(
            F.try_element_at(F.create_map(*map(F.lit, map_entries)), partition_col),
            partition_col,
        )
    return df.withColumn("mart", partition_col).orderBy(
        "mart", F.desc("opportunity_score"), *AREA_KEYS
    )


def _safe_folder_name(slug: str) -> str:
    """Return the slug if it is valid on any file system, otherwise a sanitized name with a hash suffix."""
    sanitized = re.sub(r"[^a-z0-9_]", "-", slug)[:MAX_FOLDER_NAME_LENGTH]
    if slug and sanitized == slug:
        return slug
    return f"{sanitized}.{hashlib.sha256(slug.encode()).hexdigest()[:12]}"
