"""Command-line interface. Run with ``python -m tradepanel <command>`` or ``spark-submit``."""

import inspect
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tradepanel.catalog import available_queries
from tradepanel.countries.names import CountryLookup
from tradepanel.incremental.tariffs import CumulativePanel, CurrentPanel, RateHistory
from tradepanel.incremental.treaties import CurrentTreatyPanel
from tradepanel.operators.columns import MissingColumnsError
from tradepanel.plans.conversion import convert_panel_folders
from tradepanel.plans.full_build import build_all
from tradepanel.plans.outputs import Actions
from tradepanel.plans.tariff_job import SOURCES, TariffJob
from tradepanel.plans.treaty_job import run_treaty_job
from tradepanel.schema import FIRST_YEAR, PANEL_REVISION, REVISIONS, STUDY_YEARS
from tradepanel.session import create_local_session
from tradepanel.sources.inputs import INPUT_TABLES, Inputs
from tradepanel.storage.datasets import publish
from tradepanel.streaming import loading, monitors
from tradepanel.tariffs.cleaning import clean_tariffs

STREAMS = {
    "tariff-panel": loading.TariffPanelStream,
    "csv-ingest": loading.CsvIngestStream,
    "treaty-status": monitors.TreatyStatusStream,
    "reporter-audit": monitors.ReporterAuditStream,
    "delivery-monitor": monitors.DeliveryMonitorStream,
    "rate-revisions": monitors.RateRevisionStream,
}
STORED_TABLES = ("all-tariffs", "current-tariffs", "rate-history", "current-treaties")

_USER_ERRORS = (
    AnalysisException,
    ArgumentTypeError,
    FileExistsError,
    FileNotFoundError,
    MissingColumnsError,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        actions = args.run(args)
    except _USER_ERRORS as error:
        print(f"tradepanel: {error}", file=sys.stderr)
        return 1
    for output, action in (actions or {}).items():
        print(f"{output}: {action}")
    return 0


def _treaties(args: Namespace) -> Actions:
    """Publish the treaty panel."""
    return run_treaty_job(_build_inputs(args), args.output, args.first_year)


def _tariffs(args: Namespace) -> Actions:
    """Publish the tariff panel and its audits."""
    job = TariffJob(
        _build_inputs(args),
        args.source,
        args.first_year,
        args.target,
        **_get_column_options(args),
    )
    return job.run(args.output, audit=args.audit, rebuild=args.rebuild)


def _audit(args: Namespace) -> Actions:
    """Publish the audit of reporter codes."""
    return TariffJob(_build_inputs(args), args.source, args.first_year).audit(
        args.output
    )


def _validate(args: Namespace) -> Actions:
    """Split tariff records into accepted and quarantined ones."""
    return TariffJob(_build_inputs(args), args.source, args.first_year).validate(
        args.output
    )


def _all(args: Namespace) -> Actions:
    """Publish both panels, the audits and a manifest."""
    options = {
        "source": args.source,
        "rebuild": args.rebuild,
        **_get_column_options(args),
    }
    return build_all(_build_inputs(args), args.output, args.first_year, **options)


def _load(args: Namespace) -> None:
    """Load the inputs as one batch into a stored table."""
    inputs = _build_inputs(args)
    spark, path = inputs.spark, args.output
    if args.into == "current-treaties":
        panel = CurrentTreatyPanel(
            spark, path, CountryLookup.load(inputs), args.first_year
        )
        panel.load(inputs.table("treaty_dyads"))
        return
    cleaned_df = clean_tariffs(inputs.table("tariff_lines"), args.first_year)
    if args.into == "all-tariffs":
        CumulativePanel(spark, path, inputs.table("hs_concordance")).load(
            cleaned_df, args.batch
        )
    elif args.into == "current-tariffs":
        CurrentPanel(spark, path, inputs.table("hs_concordance")).load(cleaned_df)
    else:
        RateHistory(spark, path).load(cleaned_df)


def _stream(args: Namespace) -> None:
    """Process input files as they arrive, resuming from the last checkpoint."""
    column_options = {
        option: value for option, value in _get_column_options(args).items() if value
    }
    if column_options and args.job != "csv-ingest":
        raise ArgumentTypeError("only csv-ingest takes extra columns and types")
    job = STREAMS[args.job](
        _build_inputs(args), args.output, args.first_year, **column_options
    )
    job.start(args.interval, args.files_per_batch).awaitTermination()


def _convert(args: Namespace) -> None:
    """Copy a tariff panel from value-only partition directories to Hive-style key=value ones."""
    convert_panel_folders(_get_session(), args.panel, args.output, tuple(args.years))


def _query(args: Namespace) -> None:
    """Run a built-in query and show or save its result."""
    query = available_queries()[args.name]
    options = {}
    query_params = dict(list(inspect.signature(query).parameters.items())[2:])
    for name, raw_value in args.set:
        if name not in query_params:
            raise ArgumentTypeError(
                f"{args.name} takes {', '.join(query_params) or 'no parameters'}"
            )
        options[name] = (
            int(raw_value) if query_params[name].annotation is int else raw_value
        )
    result = query(_get_session(), args.input, **options)
    if args.output:
        publish(result, args.output)
    else:
        result.show()


def _queries(args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in available_queries().items():
        summary = inspect.getdoc(query).splitlines()[0].replace("``", "")
        print(f"{name:30} {summary}")


def _get_session() -> SparkSession:
    started_by_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    if started_by_spark_submit or SparkSession.getActiveSession():
        return SparkSession.builder.getOrCreate()
    return create_local_session()


def _build_inputs(args: Namespace) -> Inputs:
    return Inputs(_get_session(), args.input, **dict(args.table))


def _get_column_options(args: Namespace) -> dict:
    return {"extra_columns": args.extra_columns, "types": dict(args.type)}


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in INPUT_TABLES or not path:
        raise ArgumentTypeError(
            f"expected NAME=PATH, with one of: {', '.join(INPUT_TABLES)}"
        )
    return name, path


def _build_parser() -> ArgumentParser:
    job_args = ArgumentParser(add_help=False)
    job_args.add_argument(
        "--input", help="folder that holds the input tables under their names"
    )
    job_args.add_argument(
        "--table",
        type=_parse_table_path,
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="path of one input table; may be repeated",
    )
    job_args.add_argument("--output", required=True, help="folder to write under")
    job_args.add_argument(
        "--first-year", type=int, default=FIRST_YEAR, help="earliest year to keep"
    )
    source_args = ArgumentParser(add_help=False)
    source_args.add_argument(
        "--source", choices=SOURCES, default="lines", help="tariff input to read"
    )
    rebuild_args = ArgumentParser(add_help=False)
    rebuild_args.add_argument(
        "--rebuild", action="store_true", help="replace complete outputs too"
    )
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    column_args = ArgumentParser(add_help=False)
    column_args.add_argument(
        "--extra-columns",
        nargs="*",
        metavar="NAME",
        help="the only extra columns to keep",
    )
    column_args.add_argument(
        "--type", **key_value_kwargs, help="SQL type of an extra column"
    )

    parser = ArgumentParser(
        prog="tradepanel", description="Build treaty and tariff panels."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("treaties", _treaties, job_args)
    tariffs_parser = add_command(
        "tariffs", _tariffs, job_args, source_args, rebuild_args, column_args
    )
    tariffs_parser.add_argument(
        "--target",
        choices=REVISIONS,
        default=PANEL_REVISION,
        help="revision of the product codes",
    )
    tariffs_parser.add_argument(
        "--audit",
        action=BooleanOptionalAction,
        default=True,
        help="audit the reporter codes too",
    )
    add_command("audit", _audit, job_args, source_args)
    add_command("validate", _validate, job_args, source_args)
    add_command("all", _all, job_args, source_args, rebuild_args, column_args)

    load_parser = add_command("load", _load, job_args)
    load_parser.add_argument("into", choices=STORED_TABLES)
    load_parser.add_argument(
        "--batch", type=int, default=1, help="number that all-tariffs notes per row"
    )
    stream_parser = add_command("stream", _stream, job_args, column_args)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="like '5 minutes'; without it, stop when up to date"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    convert_parser = add_command("convert", _convert)
    convert_parser.add_argument("panel")
    convert_parser.add_argument("--output", required=True)
    convert_parser.add_argument(
        "--years", type=int, nargs=2, default=STUDY_YEARS, metavar=("FROM", "TO")
    )
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=available_queries(), metavar="name")
    query_parser.add_argument("--input", required=True)
    query_parser.add_argument(
        "--output", help="save the result here instead of showing its first rows"
    )
    query_parser.add_argument(
        "--set", **key_value_kwargs, help="a parameter of the query; may be repeated"
    )
    add_command("queries", _queries)
    return parser
