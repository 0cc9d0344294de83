"""The end-to-end pipeline from raw listing and income files to clustered, ranked marts.

listing files -> city_map -> listings -+
                                       +-> joined -> clusters -> marts
income files  -> profiles -------------+
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.folders import Folder
from gapscout.plans.journal import RunJournal
from gapscout.plans.stages import Stages
from gapscout.runtime import run_concurrently
from gapscout.schemas import LISTING_FIELDS
from gapscout.sources.raw_files import check_source, source_fingerprint

log = logging.getLogger(__name__)

# Maps each stage, named after its output table, to the upstream tables it reads.
STAGE_DEPENDENCIES = {
    "city_map": (),
    "listings": ("city_map",),
    "profiles": (),
    "joined": ("listings", "profiles"),
    "clusters": ("joined", "profiles"),
    "marts": ("joined", "clusters"),
}


def run_flow(
    listing_files: Folder, income_files: Folder, stages: Stages, resume: bool = False
) -> None:
    """Build all tables, running the listing and income branches concurrently.

    With ``resume``, stages completed by an interrupted run are skipped, unless their table is
    no longer complete or an upstream table has since been rebuilt. All stages are rerun if the
    settings or the path, size or modification time of any raw file have changed.
    """
    spark = stages.staging.spark
    if (
        missing_columns := LISTING_FIELDS.keys()
        - stages.settings.kept_columns.keys()
        - {"name"}
    ):
        raise ValueError(
            f"the marts need these kept columns: {', '.join(sorted(missing_columns))}"
        )

    def validate_and_fingerprint(name: str, source: Folder) -> int:
        check_source(name, source, stages.settings.strict)
        return source_fingerprint(source)

    source_fingerprints = run_concurrently(
        spark,
        lambda: validate_and_fingerprint("listings", listing_files),
        lambda: validate_and_fingerprint("income", income_files),
    )
    journal = _open_journal(stages)
    run_signature = repr((source_fingerprints, stages.settings))
    run_id = journal.start(
        hashlib.sha256(run_signature.encode()).hexdigest()[:16], resume
    )

    def run_stage(name: str, build: Callable[[], None]) -> None:
        finished_run_id = journal.finished_in(name)
        is_up_to_date = finished_run_id and all(
            journal.finished_in(upstream) <= finished_run_id
            for upstream in STAGE_DEPENDENCIES[name]
        )
        if is_up_to_date and stages.tables()[name].is_complete():
            log.info("%s: kept from run %d", name, finished_run_id)
            return
        build()
        journal.finish(run_id, name)
        log.info("%s: finished in run %d", name, run_id)

    def run_listing_branch() -> None:
        load_records = cache(lambda: stages.decode_listing_files(listing_files))
        run_stage("city_map", lambda: stages.build_city_map(load_records()))
        run_stage("listings", lambda: stages.build_listings(load_records()))

    def run_income_branch() -> None:
        run_stage(
            "profiles",
            lambda: stages.build_profiles(stages.decode_income_files(income_files)),
        )

    run_concurrently(spark, run_listing_branch, run_income_branch)
    run_stage("joined", stages.build_joined)
    run_stage("clusters", stages.build_clusters)
    run_stage("marts", stages.build_marts)


def get_flow_status(stages: Stages) -> DataFrame:
    """Return one row per ``stage`` with its ``finished_in_run`` and ``row_count``, both null if it is incomplete."""
    journal = _open_journal(stages)

    def get_stage_status(name: str) -> DataFrame:
        table = stages.tables()[name]
        run_id = journal.finished_in(name) if table.is_complete() else None
        df = table.read() if run_id else stages.staging.spark.range(0)
        return df.agg(
            F.lit(name).alias("stage"),
            F.lit(run_id).cast("int").alias("finished_in_run"),
            F.when(F.lit(run_id is not None), F.count("*")).alias("row_count"),
        )

    return reduce(DataFrame.union, map(get_stage_status, STAGE_DEPENDENCIES))


def _open_journal(stages: Stages) -> RunJournal:
    return RunJournal(stages.staging / "journal")
