"""Quarantine invalid input and log a warning, or fail the job in strict mode."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gapscout.folders import Folder
from gapscout.runtime import run_concurrently, get_observed_counts
from gapscout.sources.tables import Table

log = logging.getLogger(__name__)


class RejectedInputError(ValueError):
    """Raised when a job running in strict mode encounters invalid input."""


def reject(message: str, strict: bool) -> None:
    """Log a warning about invalid input, or raise ``RejectedInputError`` in strict mode."""
    if strict:
        raise RejectedInputError(message)
    log.warning(message)


@dataclass(frozen=True)
class Quarantine:
    """A folder with one table of rejected rows per rejection reason."""

    folder: Folder
    strict: bool = False

    def read(self, reason: str) -> DataFrame:
        """Read the rows that the last run rejected for the given reason."""
        return Table(self.folder / reason).read()

    def set_aside(self, **rejected_dfs: DataFrame) -> None:
        """Write and report rejected rows. Each keyword is a rejection reason."""
        run_concurrently(
            self.folder.spark,
            *(partial(self._report, reason, df) for reason, df in rejected_dfs.items()),
        )

    def guard(self, job: Callable[[], None], **rejected_dfs: DataFrame) -> None:
        """Run a job and quarantine its rejected rows. In strict mode, the job runs only if there are none."""
        if self.strict:
            self.set_aside(**rejected_dfs)
            job()
        else:
            run_concurrently(
                self.folder.spark, job, partial(self.set_aside, **rejected_dfs)
            )

    def _report(self, reason: str, df: DataFrame) -> None:
        table = Table(self.folder / reason)
        observation = Observation()
        table.replace(df.observe(observation, F.count("*").alias("rows")))
        if count := get_observed_counts(observation)["rows"]:
            reject(
                f"{reason}: {count} rows set aside in {table.folder.path}", self.strict
            )
