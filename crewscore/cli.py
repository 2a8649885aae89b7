"""The command line: run the daily job, close a week, or run a ready-made query."""

import argparse
import logging
from collections.abc import Sequence
from datetime import datetime

from crewscore.model.policy import DEFAULT_STYLE, OverdueRule, ReportStyle
from crewscore.plans.closing import close_week
from crewscore.plans.daily import RunSettings, daily_run
from crewscore.plans.facts import UNREADABLE_TABLE
from crewscore.plans.roster import REJECTED_TABLE
from crewscore.queries.index import QUERIES
from crewscore.session import build_session
from crewscore.sources.archives import scan_archives
from crewscore.sources.sheets import read_downloads
from crewscore.sources.tables import ParquetTables
from crewscore.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crewscore").setLevel(logging.INFO)
    options.run(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crewscore", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    daily = subparsers.add_parser(
        "daily", help="load the day's deliveries, score the week and write the reports"
    )
    daily.add_argument(
        "--tables",
        required=True,
        help="folder of the settings, attendance grid and seed tables",
    )
    daily.add_argument("--drop", required=True, help="folder of ZIP archives to load")
    daily.add_argument(
        "--sheets",
        help="folder of <block>.zip workbooks, to load instead of the attendance grid",
    )
    daily.add_argument(
        "--warehouse", required=True, help="folder in which the job keeps its tables"
    )
    daily.add_argument(
        "--output", required=True, help="folder under which each run writes its reports"
    )
    daily.add_argument(
        "--company",
        required=True,
        help="whose corrective actions go on the overdue list",
    )
    daily.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="local time of the run (default: now)",
    )
    daily.add_argument(
        "--title",
        default=DEFAULT_STYLE.prefix,
        help="what report titles and names begin with",
    )
    daily.add_argument(
        "--rows",
        type=int,
        default=DEFAULT_STYLE.row_limit,
        help="rows per report, 0 for all",
    )
    daily.add_argument(
        "--strict", action="store_true", help="fail on bad input instead of listing it"
    )
    daily.add_argument(
        "--namespace",
        help="catalog namespace in which to keep the scorecard and overdue views",
    )
    daily.set_defaults(run=_run_daily)

    close = subparsers.add_parser(
        "close", help="store a finished week's scorecard as final and advance the week"
    )
    close.add_argument(
        "--tables", required=True, help="folder of the settings and seed tables"
    )
    close.add_argument(
        "--warehouse",
        required=True,
        help="folder in which the daily job keeps its tables",
    )
    close.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="local time of the run (default: now)",
    )
    close.set_defaults(run=_run_close)

    query = subparsers.add_parser("query", help="run a ready-made query")
    query.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query.add_argument("--tables", required=True, help="folder of Parquet tables")
    query.add_argument(
        "--save",
        help="new folder to write the result to as Parquet, instead of showing its start",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _run_daily(options: argparse.Namespace) -> None:
    spark = build_session()
    as_of = options.as_of or datetime.now().replace(microsecond=0)
    seed = ParquetTables(spark, options.tables)
    style = ReportStyle(prefix=options.title, row_limit=options.rows)
    result = daily_run(
        Warehouse(options.warehouse, seed),
        options.drop,
        (
            read_downloads(scan_archives(spark, options.sheets), as_of)
            if options.sheets
            else seed.read("attendance_grid")
        ),
        options.output,
        as_of,
        RunSettings(
            OverdueRule(options.company),
            style=style,
            strict=options.strict,
            namespace=options.namespace,
        ),
    )
    for error_table in (UNREADABLE_TABLE, REJECTED_TABLE):
        print(f"{error_table}: {result.tables.read(error_table).count()}")
    print(f"reports and manifest: {result.outbox.folder.path}")


def _run_close(options: argparse.Namespace) -> None:
    warehouse = Warehouse(
        options.warehouse, ParquetTables(build_session(), options.tables)
    )
    tables = close_week(
        warehouse, options.as_of or datetime.now().replace(microsecond=0)
    )
    print(f"active week: {tables.active_week().week_key}")


def _run_query(options: argparse.Namespace) -> None:
    result = QUERIES[options.name](build_session(), options.tables)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")
