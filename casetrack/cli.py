"""The command line. A job that leaves a table failed or missing exits with 1."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from casetrack.catalog import discover_queries
from casetrack.dashboard.filters import Filters
from casetrack.dashboard.stored import Dashboard
from casetrack.delivery import Delivery
from casetrack.errors import CasetrackError
from casetrack.plans import refresh as jobs
from casetrack.plans.bronze import audit_bronze, describe_bronze, resume_bronze
from casetrack.plans.gold import build_gold, publish_gold
from casetrack.plans.report import Report
from casetrack.plans.warehouse import GoldTable, Warehouse
from casetrack.schema import DEFAULT_PERIOD, DISEASES, Period
from casetrack.session import build_session
from casetrack.sources.base import Source
from casetrack.sources.database import DatabaseSettings, DatabaseSource
from casetrack.streaming.follow import STREAMS, run_stream

DASHBOARD_VIEWS = ("cards", "options", "states", "cases", "areas", "chart", "table")
MAX_DISPLAY_ROWS = 500

Result = Report | DataFrame | list[str]


def refresh(args: Namespace) -> Result:
    """Refresh one layer, or all three."""
    if args.stage in jobs.DERIVED_LAYERS:
        return rebuild(args)
    return jobs.refresh(
        _build_warehouse(args),
        _build_source(args),
        args.stage,
        _build_period(args),
        args.strict,
    )


def rebuild(args: Namespace) -> Result:
    """Rebuild silver, gold or both from what is stored."""
    return jobs.rebuild(_build_warehouse(args), args.stage, args.strict)


def gold(args: Namespace) -> Result:
    """Rebuild one gold table from stored silver."""
    return build_gold(
        _build_warehouse(args), [GoldTable(args.table)], strict=args.strict
    )


def publish(args: Namespace) -> Result:
    """Replace the four gold tables straight from a delivery folder."""
    return publish_gold(
        _build_warehouse(args),
        Delivery(build_session(), args.delivery),
        _build_period(args),
    )


def status(args: Namespace) -> Result:
    """Read and count every bronze table, and say which are missing or damaged."""
    return audit_bronze(_build_warehouse(args))


def resume(args: Namespace) -> Result:
    """Load the bronze tables that are missing, unreadable or empty."""
    return resume_bronze(
        _build_warehouse(args), _build_source(args), _build_period(args)
    )


def recover(args: Namespace) -> Result:
    """Resume bronze, rebuild silver and gold, and cross-check the totals."""
    return jobs.recover(
        _build_warehouse(args), _build_source(args), _build_period(args), args.strict
    )


def reload(args: Namespace) -> Result:
    """Take one disease through all layers."""
    source = _build_source(args)
    return jobs.reload_disease(
        _build_warehouse(args), source, args.disease, _build_period(args), args.strict
    )


def describe(args: Namespace) -> Result:
    """List the columns of the bronze tables."""
    return describe_bronze(_build_warehouse(args))


def unused(args: Namespace) -> Result:
    """List the folders of superseded and unfinished writes."""
    return _build_warehouse(args).unused_folders()


def dashboard(args: Namespace) -> Result:
    """Answer a dashboard view from the stored gold tables."""
    filters = Filters(args.disease, args.year, args.region, args.state)
    return getattr(Dashboard(_build_warehouse(args), filters), args.view)()


def sql(args: Namespace) -> Result:
    """Run Spark SQL over the stored tables, which are named like gold_casos_mensais."""
    _build_warehouse(args).create_views()
    return build_session().sql(args.statement)


def stream(args: Namespace) -> Result:
    """Keep a table current from delivered files; run again, it goes on where it stopped."""
    return run_stream(
        args.name, Delivery(build_session(), args.delivery), args.table, args.every
    )


def query(args: Namespace) -> Result:
    """Run a ready-made query over a delivery folder."""
    return discover_queries()[args.name](build_session(), args.delivery)


def queries(_: Namespace) -> Result:
    """List the ready-made queries."""
    return [
        f"{name:34}{function.__doc__}" for name, function in discover_queries().items()
    ]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casetrack").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        result = args.run(args)
    except (CasetrackError, AnalysisException, ValueError) as error:
        print(f"casetrack: {error}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        for line in result:
            print(line)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    return 1 if isinstance(result, Report) and result.failures else 0


def _build_parser() -> ArgumentParser:
    stored, dated, strict, output = (ArgumentParser(add_help=False) for _ in range(4))
    stored.add_argument(
        "warehouse", help="root path of the bronze, silver and gold tables"
    )
    stored.add_argument(
        "--diseases", default=",".join(DISEASES), help="those to work on: a,b,c"
    )
    stored.add_argument(
        "--drop-others", action="store_true", help="unpublish all other diseases"
    )
    dated.add_argument("--first-year", type=int, default=DEFAULT_PERIOD.first)
    dated.add_argument("--last-year", type=int, default=DEFAULT_PERIOD.last)
    sourced = ArgumentParser(add_help=False, parents=[dated])
    sourced.add_argument(
        "--delivery", help="load from this folder, not from CASETRACK_JDBC_URL"
    )
    strict.add_argument(
        "--strict", action="store_true", help="require all counters; cut no key"
    )
    output.add_argument("--output", help="write all rows to this new Parquet folder")

    parser = ArgumentParser(prog="casetrack")
    parser.add_argument(
        "--verbose", action="store_true", help="log row counts along the way"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], Result], *options: ArgumentParser
    ) -> ArgumentParser:
        about = run.__doc__
        added = commands.add_parser(
            run.__name__, parents=options, help=about, description=about
        )
        added.set_defaults(run=run)
        return added

    stage = {"nargs": "?", "default": jobs.ALL_STAGES}
    refreshing = command(refresh, stored, sourced, strict)
    refreshing.add_argument(
        "stage", choices=list(map(str, jobs.REFRESH_STAGES)), **stage
    )
    rebuilding = command(rebuild, stored, strict)
    rebuilding.add_argument(
        "stage", choices=list(map(str, jobs.REBUILD_STAGES)), **stage
    )
    command(gold, stored, strict).add_argument(
        "table", choices=list(map(str, GoldTable))
    )
    command(publish, stored, dated).add_argument("delivery")
    command(status, stored)
    command(resume, stored, sourced)
    command(recover, stored, sourced, strict)
    command(reload, stored, sourced, strict).add_argument("disease")
    command(describe, stored, output)
    command(unused, stored)
    viewing = command(dashboard, stored, output)
    viewing.add_argument("view", choices=DASHBOARD_VIEWS)
    for choice in ("--disease", "--year", "--region", "--state"):
        viewing.add_argument(choice)
    command(sql, stored, output).add_argument("statement")
    streaming = command(stream, output)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("delivery")
    streaming.add_argument("table", help="the folder of the table and its checkpoint")
    streaming.add_argument(
        "--every", help='keep watching at this interval, such as "10 minutes"'
    )
    querying = command(query, output)
    querying.add_argument("name", choices=discover_queries(), metavar="name")
    querying.add_argument("delivery")
    command(queries)
    return parser


def _build_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(
        build_session(), args.warehouse, args.diseases.split(","), args.drop_others
    )


def _build_period(args: Namespace) -> Period:
    return Period(args.first_year, args.last_year)


def _build_source(args: Namespace) -> Source:
    if args.delivery:
        return Delivery(build_session(), args.delivery)
    return DatabaseSource(
        build_session(), DatabaseSettings.from_environment(), _build_period(args)
    )
