"""Size a market and score its leads from a national company registry."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import Any

from garimpo import catalog
from garimpo.errors import ConfigurationError, GarimpoError, MissingInputError
from garimpo.plans.funnel import Funnel
from garimpo.plans.monthly.outputs import RunFolder
from garimpo.plans.monthly.publishing import copy_aggregates
from garimpo.plans.monthly.refresh import refresh
from garimpo.plans.monthly.stages import STAGES
from garimpo.plans.quality.validation import inspect_outputs
from garimpo.plans.upkeep.companies import import_release
from garimpo.rules import DEFAULT_RULES, Rules
from garimpo.session import build_session
from garimpo.sources import database
from garimpo.sources.csv import CsvExport
from garimpo.sources.files import Location
from garimpo.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("garimpo").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except GarimpoError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(arguments: argparse.Namespace) -> None:
    """Run all stages of the monthly refresh."""
    spark = build_session()
    funnel = Funnel(spark, arguments.data, _load_rules(arguments))
    refresh(funnel, RunFolder(spark, arguments.out), resume=arguments.resume)


def _run_stage(arguments: argparse.Namespace) -> None:
    spark = build_session()
    funnel = Funnel(spark, arguments.data, _load_rules(arguments))
    arguments.stage.run(funnel, RunFolder(spark, arguments.out))


def _publish_aggregates(arguments: argparse.Namespace) -> None:
    """Copy a run's market and ranking files into the aggregate-only store."""
    copy_aggregates(RunFolder(build_session(), arguments.out))


def _inspect(arguments: argparse.Namespace) -> None:
    """Show which outputs of a run exist, and how large they are."""
    inspect_outputs(RunFolder(build_session(), arguments.out)).show(truncate=False)


def _share(arguments: argparse.Namespace) -> None:
    """Expose a store's tables to dashboards as catalog views or database tables."""
    store = _open_existing_store(arguments.store)
    if arguments.database:
        store.create_views(arguments.database)
    else:
        database.export_tables(store, arguments.jdbc_url)


def _list_unused(arguments: argparse.Namespace) -> None:
    """List the folders in a store that are no longer referenced by any table."""
    for folder in _open_existing_store(arguments.store).unused_folders():
        print(folder)


def _import_registry(arguments: argparse.Namespace) -> None:
    """Copy the registry's three tables from a database into the data folder."""
    database.import_registry(
        arguments.jdbc_url, Location(build_session(), arguments.data)
    )


def _import_release(arguments: argparse.Namespace) -> None:
    """Ingest the text files of a monthly company release into the raw lines table."""
    spark = build_session()
    import_release(
        spark, arguments.data, arguments.files, arguments.release, arguments.encoding
    )


def _list_jobs(_arguments: argparse.Namespace) -> None:
    """List the jobs that `run` accepts."""
    for area, jobs in catalog.AREAS.items():
        print(area)
        for job in jobs:
            print(f"  {job.__name__:<31}{_get_docstring_summary(job)}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run any job, and show or save its result."""
    job = catalog.JOBS[arguments.job]
    options = _parse_job_options(job, arguments)
    spark = build_session()
    result_df = job(spark, arguments.data, **options)
    if arguments.save is None:
        result_df.show(truncate=False)
    elif arguments.format == "csv":
        CsvExport(Location(spark, arguments.save), arguments.job).replace(result_df)
    else:
        target = Location(spark, arguments.save) / arguments.job
        result_df.write.parquet(target.claim().path, mode="overwrite")


def _parse_job_options(
    job: catalog.Job, arguments: argparse.Namespace
) -> dict[str, Any]:
    signature = inspect.signature(job)
    options: dict[str, Any] = {}
    if arguments.out:
        options["out_dir"] = arguments.out
    if arguments.rules:
        options["rules"] = _load_rules(arguments)
    try:
        for setting in arguments.set:
            name, _, text = setting.partition("=")
            parameter = signature.parameters.get(name)
            options[name] = _parse_option_value(
                text, parameter.default if parameter else None
            )
        signature.bind("spark", "data_dir", **options)
    except (TypeError, ValueError) as error:
        raise ConfigurationError(f"{job.__name__}: {error}") from error
    return options


def _parse_option_value(text: str, default: Any) -> Any:
    """Parse ``text`` as a JSON list or according to the type of the parameter's default."""
    if isinstance(default, date):
        return date.fromisoformat(text)
    return (
        json.loads(text)
        if isinstance(default, (int, float)) or text.startswith("[")
        else text
    )


def _open_existing_store(path: str) -> TableStore:
    store = TableStore(Location(build_session(), path))
    if not store.version:
        raise MissingInputError(f"There is no table store at {path}")
    return store


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _load_rules(arguments: argparse.Namespace) -> Rules:
    if arguments.rules is None:
        return DEFAULT_RULES
    try:
        return Rules.from_json(arguments.rules.read_text(encoding="utf-8"))
    except OSError as error:
        raise ConfigurationError(f"Cannot read the rules: {error}") from error


def _get_docstring_summary(function: Any) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", default=".", help="folder of the input tables (default: .)"
    )
    input_parser = argparse.ArgumentParser(add_help=False, parents=[data_parser])
    input_parser.add_argument(
        "--rules", type=Path, help="JSON file of the rules that differ"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", required=True, help="folder of the run's outputs"
    )
    store_parser = argparse.ArgumentParser(add_help=False)
    store_parser.add_argument("--store", required=True, help="folder of a table store")

    parser = argparse.ArgumentParser(prog="garimpo", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name, command, *parents, help_source=None
    ) -> argparse.ArgumentParser:
        summary = _get_docstring_summary(help_source or command)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("refresh", _refresh, input_parser, output_parser).add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that an earlier attempt finished",
    )
    for stage in STAGES:
        stage_parser = add_command(
            stage.name, _run_stage, input_parser, output_parser, help_source=stage.run
        )
        stage_parser.set_defaults(stage=stage)
    add_command("publish-aggregates", _publish_aggregates, output_parser)
    add_command("inspect", _inspect, output_parser)

    share_parser = add_command("share", _share, store_parser)
    target_group = share_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--database", help="catalog database to create the views in"
    )
    target_group.add_argument("--jdbc-url", help="database to replace the tables in")
    add_command("unused", _list_unused, store_parser)

    add_command("import-registry", _import_registry, data_parser).add_argument(
        "--jdbc-url", required=True
    )
    release_parser = add_command("import-release", _import_release, data_parser)
    release_parser.add_argument(
        "--files", required=True, help="folder or pattern of the release's files"
    )
    release_parser.add_argument(
        "--release", required=True, type=_month, help="its month, as yyyy-MM"
    )
    release_parser.add_argument("--encoding", default="ISO-8859-1")

    add_command("list", _list_jobs)
    run_parser = add_command("run", _run_job, input_parser)
    run_parser.add_argument("job", choices=catalog.JOBS, metavar="job")
    run_parser.add_argument(
        "--out", help="folder in which the job keeps its own files and tables"
    )
    run_parser.add_argument(
        "--save", help="folder to save the result in, under the job's name"
    )
    run_parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    return parser
