"""Command-line interface for running any report, batch job or streaming job by name."""

import argparse
import inspect
import os
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from faultlens.domain import RiskFactor
from faultlens.jobs import (
    by_unit,
    conforming,
    dashboard,
    incremental,
    modelling,
    on_request,
    refresh,
    reporting,
    scoring,
)
from faultlens.models.factors import parse_factors
from faultlens.plans.catalog import REPORTS, validate_request, get_report_options
from faultlens.schema import Table, table_named
from faultlens.session import build_session
from faultlens.sources import reports
from faultlens.sources.database import Database
from faultlens.streaming import lab, telemetry

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        refresh.full_refresh,
        refresh.strict_refresh,
        refresh.stage_table,
        incremental.upsert_units,
        incremental.append_test_runs,
        incremental.remove_reloaded_runs,
        incremental.merge_weekly_failure_rate,
        by_unit.unit_timeline,
        by_unit.bucket_by_unit,
        conforming.conform_spellings,
        reporting.publish_kpi_reports,
        reporting.publish_root_cause_reports,
        reporting.export_table,
        on_request.review_limits,
        modelling.publish_results,
        modelling.fit_lifetimes,
        modelling.publish_scorecard,
        modelling.score_test_runs,
        modelling.report_on_model,
        scoring.publish_failure_model,
        scoring.publish_and_score,
        scoring.delivery_drift,
        dashboard.dashboard_refresh,
        dashboard.rank_exported_drivers,
        dashboard.files_to_dashboard,
        lab.station_failure_rate,
        lab.monthly_scorecard,
        lab.unit_status,
        telemetry.ingest_telemetry,
        telemetry.burnin_sessions,
        telemetry.failure_context,
    )
}
OPTION_PARSERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Table: table_named,
    RiskFactor: parse_factors,
}
# Read credentials from the environment so they do not appear in process listings.
CREDENTIAL_VARIABLES = {
    "user": "FAULTLENS_DB_USER",
    "password": "FAULTLENS_DB_PASSWORD",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faultlens", description=__doc__)
    commands = parser.add_subparsers(dest="name", required=True, metavar="NAME")

    def add_command(
        function: Callable, handler: Callable, input_kind: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            function.__name__, help=summary, description=description
        )
        command.add_argument("--input", required=True, help=f"the {input_kind} to read")
        requires_output = handler not in (_run_report, _run_fetch)
        command.add_argument(
            "--output", required=requires_output, help="where to write"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        command.set_defaults(run=handler)
        return command

    for name, function in (JOBS | REPORTS).items():
        command = add_command(
            function, _run_job if name in JOBS else _run_report, "folder"
        )
        for option in _get_command_options(name):
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=partial(_read_option, option),
                default=option.default,
                help=f"default: {getattr(option.default, 'name', option.default)}",
            )
    export_command = add_command(on_request.export_reports, _run_requests, "folder")
    export_command.add_argument(
        "requests", nargs="+", action=_Requests, metavar="REPORT [OPTION=VALUE]"
    )
    db_command = add_command(
        modelling.publish_database_results, _run_on_database, "JDBC URL"
    )
    db_command.add_argument("--connections", type=int, default=Database.connections)
    db_command.add_argument(
        "--exact-like", action="store_true", help="LIKE compares code points there"
    )
    for score in (
        scoring.score_delivery,
        scoring.score_stored_runs,
        scoring.model_drift,
    ):
        command = add_command(score, partial(_run_scoring, score), "folder")
        command.add_argument(
            "--model", required=True, help="the folder of a published model"
        )
    fetch_command = add_command(by_unit.fetch_units, _run_fetch, "folder")
    serials_group = fetch_command.add_mutually_exclusive_group(required=True)
    serials_group.add_argument("serials", nargs="*", default=[], metavar="SERIAL")
    serials_group.add_argument(
        "--listed-in", help="a Parquet table with a column unit_serial"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit status: 1 if a strict refresh rejects its delivery, else 0."""
    args = build_parser().parse_args(argv)
    results = args.run(build_session(), args)
    if args.show:
        for result in results:
            result.show(args.show, truncate=False)
    return int(
        args.name == refresh.strict_refresh.__name__
        and not results[0].first().published
    )


class _Requests(argparse.Action):
    """Parse report names, each followed by its own ``OPTION=VALUE`` arguments."""

    def __call__(self, parser, namespace, values, option_string=None):
        requests: dict[str, dict] = {}
        try:
            for token in values:
                option, is_option, text = token.partition("=")
                if is_option and requests:
                    name = list(requests)[-1]
                    validate_request(name, {option: text})
                    requests[name][option] = _get_option_parser(
                        get_report_options(name)[option]
                    )(text)
                elif token in requests:
                    raise ValueError(f"{token} is named twice")
                else:
                    validate_request(token, requests.setdefault(token, {}))
        except ValueError as error:
            parser.error(str(error))
        setattr(namespace, self.dest, requests)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    return [JOBS[args.name](spark, args.input, args.output, **_get_option_values(args))]


def _run_report(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    return _write_if_requested(
        REPORTS[args.name](spark, args.input, **_get_option_values(args)), args
    )


def _run_requests(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    return list(
        on_request.export_reports(
            spark, args.input, args.output, args.requests
        ).values()
    )


def _run_on_database(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    credentials = {
        key: value
        for key, name in CREDENTIAL_VARIABLES.items()
        if (value := os.getenv(name))
    }
    database = Database(args.input, credentials, args.connections, args.exact_like)
    return [modelling.publish_database_results(spark, database, args.output)]


def _run_scoring(
    score: Callable, spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    return [score(spark, args.model, args.input, args.output)]


def _run_fetch(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    serials = spark.read.parquet(args.listed_in) if args.listed_in else args.serials
    return _write_if_requested(by_unit.fetch_units(spark, args.input, serials), args)


def _write_if_requested(result: DataFrame, args: argparse.Namespace) -> list[DataFrame]:
    return [
        reports.write_table(result, args.output, args.name) if args.output else result
    ]


def _get_command_options(name: str) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the session and the input and output directories."""
    if name in JOBS:
        return list(inspect.signature(JOBS[name]).parameters.values())[3:]
    return list(get_report_options(name).values())


def _get_option_values(args: argparse.Namespace) -> dict[str, object]:
    return {
        option.name: getattr(args, option.name)
        for option in _get_command_options(args.name)
    }


def _read_option(option: inspect.Parameter, text: str) -> object:
    """Parse an option value, wrapping ``ValueError`` because argparse would hide its message."""
    try:
        return _get_option_parser(option)(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_option_parser(option: inspect.Parameter) -> Callable[[str], object]:
    """Return the parser for an option's annotated type, ignoring ``None`` in optional types."""
    type_args = typing.get_args(option.annotation) or [option.annotation]

    def parse_choice(text: str) -> str:
        if text not in type_args:
            raise ValueError(f"{option.name} must be one of {', '.join(type_args)}")
        return text

    if typing.get_origin(option.annotation) is typing.Literal:
        return parse_choice
    return OPTION_PARSERS.get(type_args[0], type_args[0])
