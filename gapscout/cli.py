"""Find under-served markets from business listings and income statistics."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from gapscout.config import Config
from gapscout.jobs import discover_jobs
from gapscout.plans.flow import get_flow_status, run_flow
from gapscout.plans.stages import Stages
from gapscout.runtime import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, or in the arguments of the process."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gapscout").setLevel(logging.INFO)
    arguments.command(arguments)


def run(arguments: argparse.Namespace) -> None:
    """Run the flow from raw listing and income files to published marts."""
    config, spark = arguments.config, _get_session()
    sources = config.folder(spark, "listing_files"), config.folder(
        spark, "income_files"
    )
    run_flow(*sources, _build_stages(spark, config), resume=arguments.resume)


def status(arguments: argparse.Namespace) -> None:
    """Show which run finished each stage of the flow, and how many rows it stored."""
    get_flow_status(_build_stages(_get_session(), arguments.config)).show()


def republish(arguments: argparse.Namespace) -> None:
    """Score some groups again from the staged tables, and replace only their marts."""
    config = arguments.config
    known = config.settings.groups
    if unknown := set(arguments.groups) - set(known):
        raise SystemExit(
            f"no such group: {', '.join(sorted(unknown))} (choose from {', '.join(known)})"
        )
    settings = replace(
        config.settings, groups={slug: known[slug] for slug in arguments.groups}
    )
    _build_stages(_get_session(), replace(config, settings=settings)).build_marts(
        keep_other_groups=True
    )


def jobs(_: argparse.Namespace) -> None:
    """List the jobs that work on a data folder."""
    for name, function in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(function).splitlines()[0]}")


def job(arguments: argparse.Namespace) -> None:
    """Run one job on a data folder, and store its result or show its first rows."""
    function = discover_jobs()[arguments.name]
    options = {}
    if arguments.config:
        if "settings" not in inspect.signature(function).parameters:
            raise SystemExit(f"{arguments.name} has no settings")
        options["settings"] = arguments.config.settings
    result = function(_get_session(), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gapscout", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    configured = argparse.ArgumentParser(add_help=False)
    configured.add_argument(
        "config", type=_config, help="a TOML file with folders and settings"
    )

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        purpose = command.__doc__
        added = commands.add_parser(
            command.__name__, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(command=command)
        return added

    add(run, configured).add_argument(
        "--resume", action="store_true", help="keep what a stopped run finished"
    )
    add(status, configured)
    add(republish, configured).add_argument(
        "groups", nargs="+", help="the slugs of configured groups"
    )
    add(jobs)
    one_job = add(job)
    one_job.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="name",
        help="as listed by 'gapscout jobs'",
    )
    one_job.add_argument("data_dir", help="the folder with the input tables")
    one_job.add_argument("--config", type=_config, help="a TOML file with settings")
    one_job.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def _config(path: str) -> Config:
    try:
        return Config.load(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _build_stages(spark: SparkSession, config: Config) -> Stages:
    exports = config.folder(spark, "exports") if "exports" in config.folders else None
    return Stages(
        config.folder(spark, "staging"),
        config.folder(spark, "marts"),
        config.settings,
        exports,
    )
