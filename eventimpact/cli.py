"""Command-line interface: validate and ingest feeds, run the analysis, a report or a query, and inspect the store."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from eventimpact.catalog import all_queries
from eventimpact.plans.analysis_run import run_analysis
from eventimpact.quality.intake import ingest_feeds
from eventimpact.reports.landed import MAIN_REPORTS, build_landed_report
from eventimpact.scope import (
    MATCH_KEYS,
    STANDARD_CITIES,
    STANDARD_IMPACT_CITIES,
    STANDARD_TYPES,
    ReportScope,
)
from eventimpact.scratch import temporary_scratch
from eventimpact.session import build_session
from eventimpact.sources.export import FORMATS, export
from eventimpact.store import viewer
from eventimpact.store.document_store import DocumentStore

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except viewer.UnknownCollection as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run(arguments: argparse.Namespace) -> None:
    paths = arguments.traffic, arguments.weather, arguments.work, arguments.store
    spark = build_session()
    with temporary_scratch(spark):
        run_analysis(
            spark,
            *paths,
            _scope(arguments),
            arguments.resume,
            all_weather=arguments.all_weather,
        )


def _run_ingest(arguments: argparse.Namespace) -> None:
    spark = build_session()
    with temporary_scratch(spark):
        ingest_feeds(spark, arguments.traffic, arguments.weather, arguments.work)


def _run_report(arguments: argparse.Namespace) -> None:
    spark = build_session()
    with temporary_scratch(spark):
        _output_result(
            build_landed_report(
                spark, arguments.work, arguments.name, _scope(arguments)
            ),
            arguments,
        )


def _view_collection(arguments: argparse.Namespace) -> None:
    documents_df = DocumentStore(build_session(), arguments.store).documents()
    if arguments.collection is None:
        collections_df = viewer.list_collections(documents_df).orderBy("collection")
        print(*collections_df.columns, sep="\t")
        for collection in collections_df.toLocalIterator():
            print(*collection, sep="\t")
        return
    for text in viewer.render_collection(
        documents_df, arguments.collection, arguments.limit
    ):
        print(text)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:<31} {query.__doc__}")


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    with temporary_scratch(spark):
        _output_result(
            all_queries()[arguments.name](spark, arguments.tables), arguments
        )


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        export(result_df, arguments.output, arguments.format)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _scope(arguments: argparse.Namespace) -> ReportScope:
    name_lists = arguments.cities, arguments.types, arguments.impact_cities
    return ReportScope(*map(tuple, name_lists), match_on=arguments.match_on)


def _parse_limit(text: str) -> int | None:
    try:
        return viewer.parse_limit(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventimpact", description="Measure how rain changes road-traffic events."
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", help="land the CSV deliveries, print the reports and store the documents"
    )
    run.add_argument(
        "--traffic",
        required=True,
        help="a CSV file, a folder of them, or a lines table (*.parquet)",
    )
    run.add_argument("--weather", required=True, help="the same for the weather")
    run.add_argument(
        "--work",
        required=True,
        help="folder for the staged files and the landed tables",
    )
    run.add_argument("--store", required=True, help="folder of the document store")
    _add_scope_options(run)
    run.add_argument(
        "--all-weather",
        action="store_true",
        help="also store documents on every kind of weather",
    )
    run.add_argument("--resume", metavar="RUN_ID", help="take up a run that stopped")
    run.set_defaults(command=_run)

    intake = commands.add_parser(
        "intake", help="count, type and check CSV files, and land the usable records"
    )
    intake.add_argument(
        "--traffic", required=True, help="a CSV file or a folder of them"
    )
    intake.add_argument("--weather", required=True, help="the same for the weather")
    intake.add_argument(
        "--work",
        required=True,
        help="new folder for the landed tables and the quarantine",
    )
    intake.set_defaults(command=_run_ingest)

    report = commands.add_parser(
        "report", help="run one report on the tables that run or intake has landed"
    )
    report.add_argument("name", choices=MAIN_REPORTS)
    report.add_argument("work", help="folder that holds the landed tables")
    _add_scope_options(report)
    _add_output_options(report, "csv")
    report.set_defaults(command=_run_report)

    view = commands.add_parser(
        "view", help="list the stored collections, or print the documents of one"
    )
    view.add_argument("store", help="folder of the document store")
    view.add_argument("collection", nargs="?")
    view.add_argument(
        "limit",
        nargs="?",
        type=_parse_limit,
        help="how many documents; all if left out or 0",
    )
    view.set_defaults(command=_view_collection)

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    query = commands.add_parser("query", help="run one query over a folder of tables")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument(
        "tables", help="folder that holds traffic_events.parquet and the other tables"
    )
    _add_output_options(query, "parquet")
    query.set_defaults(command=_run_query)
    return parser


def _add_scope_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--cities",
        nargs="+",
        default=STANDARD_CITIES,
        help="cities to report on, in print order",
    )
    command.add_argument(
        "--types",
        nargs="+",
        default=STANDARD_TYPES,
        help="traffic types, in print order",
    )
    command.add_argument(
        "--impact-cities",
        nargs="*",
        default=STANDARD_IMPACT_CITIES,
        help="cities of the rain-intensity report",
    )
    command.add_argument(
        "--match-on",
        choices=MATCH_KEYS,
        default="city",
        help="what rain and traffic must share",
    )


def _add_output_options(command: argparse.ArgumentParser, default_format: str) -> None:
    command.add_argument(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    command.add_argument("--format", choices=FORMATS, default=default_format)
