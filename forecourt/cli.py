"""Command-line interface for maintaining a lake and running built-in queries against a data directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame

from forecourt import defaults
from forecourt.plans.compaction import (
    compact_prices,
    migrate_mixed_tree,
    find_outdated_months,
)
from forecourt.plans.inputs import StoredDownloads, WebDownloads
from forecourt.plans.publishing import export_lake, publish_extracts
from forecourt.plans.update import update_lake
from forecourt.schemas import COMMUNE_NUMERIC_COLUMNS
from forecourt.session import build_session
from forecourt.sources.csv_files import parse_communes, scan_csv_typed
from forecourt.sources.tables import read_table
from forecourt.storage.lake import Lake

QUERY_PACKAGES = ("plans", "sources", "analytics", "streaming", "models")
MAX_DISPLAY_ROWS = 100


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = (
        import_module(f"forecourt.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    arguments = _parser().parse_args(argv)
    result = arguments.command(arguments)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _update(arguments: argparse.Namespace) -> DataFrame:
    """Load prices, quotes and communes into a lake, look up new stations, and compact."""
    lake = Lake(build_session(), arguments.lake)
    spark, input_dir = lake.spark, arguments.inputs
    web_source = WebDownloads(
        spark,
        f"{lake.root}/downloads/{arguments.today}",
        arguments.feed_url,
        arguments.page_url,
    )
    source = web_source if arguments.download else StoredDownloads(spark, input_dir)

    def load_communes() -> DataFrame:
        if arguments.communes_csv:
            return scan_csv_typed(
                spark, arguments.communes_csv, COMMUNE_NUMERIC_COLUMNS
            )
        if arguments.communes_url:
            return parse_communes(
                web_source.csv_files(
                    spark.createDataFrame(zip(arguments.communes_url), "url string")
                )
            )
        return parse_communes(read_table(spark, input_dir, "commune_files"))

    quotes = read_table(spark, input_dir, "market_quotes")
    update_lake(
        lake, source, quotes, load_communes, arguments.today, arguments.from_year
    )
    return lake.row_counts().orderBy("table_name", "period")


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a lake's recent and missing months."""
    lake = Lake(build_session(), arguments.lake)
    for month in compact_prices(
        lake,
        forced=[
            *arguments.force,
            *(find_outdated_months(lake) if arguments.verify else ()),
        ],
    ):
        print(f"{month:%Y-%m}")


def _publish(arguments: argparse.Namespace) -> DataFrame:
    """Write the dashboard extracts to a lake."""
    return publish_extracts(Lake(build_session(), arguments.lake), arguments.today)


def _export(arguments: argparse.Namespace) -> None:
    """Write a lake's tables and extracts as plain Parquet at fixed paths, for other engines."""
    export_lake(Lake(build_session(), arguments.lake), arguments.to, arguments.today)


def _unused(arguments: argparse.Namespace) -> None:
    """List the lake folders that are no longer referenced by any retained table version."""
    for folder in Lake(build_session(), arguments.lake).unused_folders():
        print(folder)


def _migrate(arguments: argparse.Namespace) -> DataFrame:
    """Copy a directory tree of mixed daily and monthly files, and its lookup tables, into a lake."""
    lake = Lake(build_session(), arguments.lake)
    migrate_mixed_tree(arguments.tree, lake)
    lookup_paths = {
        "station_infos": arguments.station_infos,
        "communes": arguments.communes,
    }
    lake.import_tables(
        **{
            name: lake.spark.read.parquet(path)
            for name, path in lookup_paths.items()
            if path
        }
    )
    return lake.row_counts().orderBy("table_name", "period")


def _list(arguments: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in discover_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> DataFrame | None:
    """Run a built-in query against a data directory."""
    query = discover_queries()[arguments.query]
    query_kwargs = (
        {"today": arguments.today}
        if "today" in inspect.signature(query).parameters
        else {}
    )
    result = query(build_session(), arguments.inputs, **query_kwargs)
    if arguments.output is None:
        return result
    result.write.parquet(arguments.output)
    return None


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _parser() -> argparse.ArgumentParser:
    lake_parser, inputs_parser, today_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_parser.add_argument("--lake", required=True, help="the lake's root folder")
    inputs_parser.add_argument(
        "--inputs",
        required=True,
        help="the folder of input tables, or for reports a lake's root",
    )
    today_parser.add_argument(
        "--today", type=date.fromisoformat, default=date.today(), metavar="YYYY-MM-DD"
    )

    parser = argparse.ArgumentParser(
        prog="forecourt", description="A data lake for retail fuel prices."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    update = add_command("update", _update, lake_parser, inputs_parser, today_parser)
    update.add_argument(
        "--from-year",
        type=int,
        help="load the yearly feeds from this year, instead of refreshing",
    )
    update.add_argument(
        "--download",
        action="store_true",
        help="fetch feeds and pages instead of reading them",
    )
    update.add_argument(
        "--feed-url",
        default=defaults.FEED_BASE_URL,
        help="where the feeds are published",
    )
    update.add_argument(
        "--page-url",
        default=defaults.PAGE_BASE_URL,
        help="where the station pages are published",
    )
    update.add_argument(
        "--communes-csv",
        help="read the municipality list from CSV files, keeping every column",
    )
    update.add_argument(
        "--communes-url",
        nargs="+",
        metavar="URL",
        help="download the municipality list, once",
    )
    compact = add_command("compact", _compact, lake_parser)
    compact.add_argument(
        "--force",
        type=_month,
        nargs="+",
        default=(),
        metavar="YYYY-MM",
        help="more months",
    )
    compact.add_argument(
        "--verify",
        action="store_true",
        help="scan both tables and rebuild the months that differ",
    )
    add_command("publish", _publish, lake_parser, today_parser)
    export = add_command("export", _export, lake_parser, today_parser)
    export.add_argument(
        "--to",
        required=True,
        help="a new or empty folder, or that of an earlier export",
    )
    add_command("unused", _unused, lake_parser)
    migrate = add_command("migrate", _migrate, lake_parser)
    migrate.add_argument("--tree", required=True, help="the root of the mixed tree")
    migrate.add_argument(
        "--station-infos",
        help="a Parquet table of station names and brands to take over",
    )
    migrate.add_argument("--communes", help="a Parquet table of communes to take over")
    add_command("list", _list)
    run = add_command("run", _run, inputs_parser, today_parser)
    run.add_argument("query", choices=discover_queries(), metavar="QUERY")
    run.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    return parser
