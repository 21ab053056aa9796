"""Command-line interface: ``python -m orelens COMMAND ...``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from orelens.plans import audit, dashboard, load, report, retention, upkeep
from orelens.queries import condition, downtime, kpis, quality, series, workings
from orelens.session import build_session
from orelens.sources.sql_access import sql_query
from orelens.sources.store import TableMissingError
from orelens.streaming import watch

_QUERY_MODULES = (kpis, downtime, series, quality, condition, workings)
_JOBS = (
    load.load_all,
    load.resume_load,
    load.load_to_daily_kpis,
    load.inbox_audit,
    load.misfit_report,
    load.row_counts,
    sql_query,
    report.daily_summary,
    report.daily_report,
    report.equipment_day_mart,
    report.approx_distinct_readings,
    dashboard.dashboard_refresh,
    dashboard.read_panel,
    audit.log_findings,
    audit.audit_orphan_keys,
    audit.audit_constraints,
    audit.telemetry_quarantine,
    upkeep.telemetry_upsert,
    upkeep.compact_telemetry,
    retention.archive_telemetry,
    retention.hourly_history,
    watch.watch_inbox,
    watch.watch_readings,
    watch.learn_baselines,
    watch.show_live,
)
# These parameters take Python objects, so the CLI leaves them at their defaults.
_PYTHON_ONLY_PARAMS = ("table", "keys", "rules")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    run_command(build_parser(), argv, spark)


def run_command(
    parser: argparse.ArgumentParser,
    argv: Sequence[str] | None,
    spark: SparkSession | None,
) -> None:
    """Run the job selected by ``argv`` and print or save its result."""
    arguments = vars(parser.parse_args(argv))
    job, num_rows, output_path = (
        arguments.pop(name) for name in ("job", "show", "save")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("orelens").setLevel(logging.INFO)
    try:
        result = job(spark or build_session(), **arguments)
    except (load.MissingInputError, TableMissingError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is None:
        return
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    return build_job_parser(
        [*_JOBS, *_discover_queries()], "orelens", "Plant telemetry on Spark."
    )


def build_job_parser(
    jobs: Sequence[Callable], prog: str, description: str
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog=prog, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        help_text = inspect.getdoc(job).replace("``", "").replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=help_text.splitlines()[0],
            description=help_text,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(command, parameter)
        command.add_argument(
            "--show", type=int, default=50, metavar="ROWS", help="rows to print"
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="write all rows as Parquet instead"
        )
        command.set_defaults(job=job)
    return parser


def _discover_queries() -> list[Callable[..., DataFrame]]:
    return [
        function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    flag = "--" + name.replace("_", "-")
    if default is parameter.empty:
        command.add_argument(name)
    elif name == "machines":
        command.add_argument(flag, nargs="*", metavar="ID")
    elif name == "parameters":
        command.add_argument(flag, type=json.loads, default=default, metavar="JSON")
    elif parameter.annotation is bool:
        command.add_argument(flag, action="store_true")
    elif name not in _PYTHON_ONLY_PARAMS:
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        help_text = None if default is None else f"default: {default}"
        command.add_argument(flag, type=arg_type, default=default, help=help_text)
