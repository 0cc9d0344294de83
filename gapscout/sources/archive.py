"""Restore input that was archived as a table to its original files and batches."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.folders import Folder
from gapscout.runtime import create_scratch_folder
from gapscout.sources.raw_files import escape_file_name

DEFAULT_BATCH_COUNT = 3


def restore_files(lines: DataFrame, target: Folder) -> Folder:
    """Write one UTF-8 file per ``file_name`` into ``target``, with lines in ``line_id`` order.

    Each file is written by a single task, streaming from a sort that can spill to disk. Files are
    written in parallel and split again on read. Each is moved into place only when complete, so a
    streaming query can watch ``target``, which must be on the same file system as the shared folder.
    File names that Spark cannot read are escaped with ``escape_file_name``.
    """
    temp_folder = create_scratch_folder(lines.sparkSession, "restoring") / "files"
    (
        lines.repartition("file_name")
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .options(compression="none", maxRecordsPerFile=0)
        .text(temp_folder.path)
    )

    def get_destination(part_path: str) -> Folder:
        return target / escape_file_name(
            unquote(part_path.split("/")[0].removeprefix("file_name="))
        )

    target.create()
    temp_folder.move_all("file_name=*/part-*", get_destination)
    return target


def split_batches_by_range(
    df: DataFrame, order_col: Column, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split an archived feed into ``num_batches`` roughly equal-sized batches by ranges of a numeric column."""
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    upper_bounds = (
        df.agg(F.percentile_approx(order_col, quantiles, 100)).first()[0] or []
    )
    batch_index = sum(
        ((order_col > bound).cast("int") for bound in upper_bounds[:-1]), F.lit(0)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def split_batches_by_arrival(
    updates: DataFrame, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split archived updates into batches by arrival time (``received_at``)."""
    return split_batches_by_range(updates, F.unix_seconds("received_at"), num_batches)


def split_batches_by_file(
    lines: DataFrame, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Hash-partition archived lines into ``num_batches`` batches by file name, keeping each file whole."""
    return [
        lines.filter(f"pmod(hash(file_name), {num_batches}) = {i}")
        for i in range(num_batches)
    ]
