"""Read the input tables of a data folder with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gapscout import schemas
from gapscout.folders import Folder
from gapscout.runtime import create_scratch_folder
from gapscout.sources.archive import restore_files


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder that stores each input table as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    data_dir: str

    def listings(self) -> DataFrame:
        """Read one batch of business records, sequenced by ``src_order`` and parsed but not cleaned."""
        return self._read("listings", schemas.RAW_LISTINGS_SCHEMA)

    def located_listings(self) -> DataFrame:
        """Read the ``listings`` with their ``latitude`` and ``longitude``."""
        return self._read(
            "listings", f"{schemas.RAW_LISTINGS_SCHEMA}, {schemas.POSITION_SCHEMA}"
        )

    def area_centres(self) -> DataFrame:
        """Read the gazetteer of area coordinates, in which a higher ``centre_id`` is more recent."""
        return self._read("area_centres", schemas.AREA_CENTRES_SCHEMA)

    def listing_updates(self) -> DataFrame:
        """Read the change feed of business inserts, updates and deletes that follows the ``listings`` batch."""
        return self._read("listing_updates", schemas.LISTING_UPDATES_SCHEMA)

    def income_brackets(self) -> DataFrame:
        """Read one year's tax statistics per area and income bracket, parsed but not cleaned."""
        return self._read("income_brackets", schemas.RAW_INCOME_SCHEMA)

    def category_groups(self) -> DataFrame:
        """Read the user-defined groups of category labels."""
        return self._read("category_groups", schemas.GROUP_CATALOG_SCHEMA)

    def listing_lines(self) -> DataFrame:
        """Read a batch of JSON Lines listing files, archived as one row per line."""
        return self._read("listing_lines", schemas.ARCHIVED_LINES_SCHEMA)

    def income_lines(self) -> DataFrame:
        """Read the CSV files of a newer income release, archived as one row per line."""
        return self._read("income_lines", schemas.ARCHIVED_LINES_SCHEMA)

    def listing_files(self) -> Folder:
        """Restore the archived listing files into a new folder."""
        return restore_files(
            self.listing_lines(), create_scratch_folder(self.spark, "listing-files")
        )

    def income_files(self) -> Folder:
        """Restore the archived income files into a new folder."""
        return restore_files(
            self.income_lines(), create_scratch_folder(self.spark, "income-files")
        )

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.data_dir}/{table_name}.parquet"
        )
