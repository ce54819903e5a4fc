"""Command-line interface: ``python -m adtally <command>`` or ``spark-submit adtally/__main__.py <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from adtally.functions.times import Period, as_day
from adtally.plans import all_jobs, summaries
from adtally.plans.rollups import DEFAULT_LOOKBACK
from adtally.plans.warehouse import copy_tables, populate_database
from adtally.queries.catalog import all_queries
from adtally.session import build_session
from adtally.sources import results
from adtally.sources.csv_exports import ExportFiles
from adtally.sources.jdbc import Database
from adtally.sources.store import ConcurrentWriteError, MissingTableError, Store
from adtally.streaming import alerts, ingest, totals, users
from adtally.streaming.sink import read_file_stream
from adtally.tables import AD_EVENTS, RAW_EVENTS, WAREHOUSE_TABLES

# Streaming job name -> (start function, table defining the input schema, whether the job reads the warehouse).
STREAMS = {
    "ingest": (ingest.ingest_events, RAW_EVENTS, True),
    "campaign-daily": (totals.maintain_campaign_daily, AD_EVENTS, False),
    "region-spend": (totals.maintain_region_spend, AD_EVENTS, True),
    "sessions": (totals.maintain_sessions, AD_EVENTS, False),
    "click-windows": (totals.maintain_click_windows, AD_EVENTS, False),
    "suppression-list": (users.maintain_suppression_list, AD_EVENTS, False),
    "recent-clicks": (users.maintain_recent_clicks, AD_EVENTS, False),
    "budget-alerts": (alerts.maintain_budget_alerts, AD_EVENTS, True),
}
QUERY_ARGUMENTS = ("anchor", "cutoff", "region", "user_id", "advertiser")
WRITERS = {
    "csv": results.write_csv,
    "json": results.write_json,
    "text": results.write_tuples,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    try:
        return options.command(build_session(), options)
    except (
        AnalysisException,
        ConcurrentWriteError,
        MissingTableError,
        ValueError,
    ) as error:
        print(f"adtally: {error}", file=sys.stderr)
        return 1


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> int:
    files = None
    if options.events and options.users:
        files = ExportFiles(
            options.events, options.users, options.campaigns, options.multiline
        )
    settings = all_jobs.Settings(
        period=_build_period(options),
        anchor=options.anchor or datetime.now(),
        cutoff=options.cutoff,
        region=options.region or "USA",
        user_id=options.user_id,
        advertiser=options.advertiser,
        delivery_name=options.merge_as,
        strict=options.strict,
    )
    all_jobs.run_jobs(
        all_jobs.Workspace(spark, options.workspace), files, settings, options.only
    )
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = all_queries()[options.name]
    query_kwargs = {
        name: value
        for name in QUERY_ARGUMENTS
        if (value := getattr(options, name)) is not None
    }
    if options.first_day or options.last_day or options.whole_last_day:
        query_kwargs["period"] = _build_period(options)
    if unsupported_args := sorted(
        set(query_kwargs).difference(inspect.signature(query).parameters)
    ):
        raise ValueError(f"{options.name} takes no {', '.join(unsupported_args)}")
    result_df = query(spark, options.tables, **query_kwargs)
    if options.out:
        WRITERS[options.format](result_df, options.out)
    else:
        result_df.show(truncate=False)
    return 0


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> int:
    all_jobs.stage_totals(all_jobs.Workspace(spark, options.workspace)).show()
    return 0


def _run_lookup(spark: SparkSession, options: argparse.Namespace) -> int:
    record = summaries.look_up(
        all_jobs.Workspace(spark, options.workspace).tables, options.entity, options.id
    )
    print(json.dumps(record, default=_json_default))
    return 0 if record else 1


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    start_stream, table, uses_warehouse = STREAMS[options.job]
    workspace = all_jobs.Workspace(spark, options.workspace)
    events_df = read_file_stream(spark, options.folder, table, options.files_per_batch)
    warehouse_args = [workspace.tables] if uses_warehouse else []
    start_stream(
        workspace.live(options.job), events_df, *warehouse_args, every=options.every
    ).awaitTermination()
    return 0


def _run_database_command(spark: SparkSession, options: argparse.Namespace) -> int:
    settings = json.loads(options.settings.read_text()) if options.settings else {}
    database = Database(
        spark,
        options.url,
        settings.get("options"),
        settings.get("relations"),
        options.connections,
    )
    store = all_jobs.Workspace(spark, options.workspace).tables
    if options.direction == "import":
        copy_tables(database, store, *WAREHOUSE_TABLES)
    else:
        populate_database(store, database)
    return 0


def _run_folders_command(spark: SparkSession, options: argparse.Namespace) -> int:
    store = Store(spark, options.store)
    for folder in (
        store.unused_folders() if options.unused else store.snapshot().all_folders()
    ):
        print(folder)
    return 0


def _build_period(options: argparse.Namespace) -> Period:
    last_day = options.last_day or date.today()
    return Period(
        options.first_day or last_day - DEFAULT_LOOKBACK,
        last_day,
        options.whole_last_day,
    )


def _parse_date_arg(text: str) -> date:
    try:
        return as_day(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _json_default(value: object) -> object:
    return value.isoformat() if isinstance(value, date) else float(value)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--first-day",
        type=_parse_date_arg,
        help="start of the reporting period (30 days before its end)",
    )
    parser.add_argument(
        "--last-day", type=_parse_date_arg, help="end of the period, at 00:00"
    )
    parser.add_argument(
        "--whole-last-day",
        action="store_true",
        help="let the period take in all of its last day",
    )
    parser.add_argument(
        "--anchor",
        type=datetime.fromisoformat,
        help="end of the 24 hours of the hourly clicks",
    )
    parser.add_argument(
        "--cutoff", type=_parse_date_arg, help="first day of the dashboard rankings"
    )
    parser.add_argument("--region", help="the targeted country of the regional ranking")
    parser.add_argument(
        "--user",
        type=int,
        dest="user_id",
        help="answer the per-user questions for this user only",
    )
    parser.add_argument(
        "--advertiser", help="count hourly clicks for this advertiser only"
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adtally", description="Advertising analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_epilog = "By default the period ends today, the anchor is now, the cutoff is 30 days ago and the region is USA."
    run = subparsers.add_parser(
        "run", help="run all batch jobs, or some", epilog=run_epilog
    )
    run.set_defaults(command=_run_pipeline)
    run.add_argument("workspace", help="the folder for all tables and exports")
    run.add_argument(
        "--only",
        nargs="+",
        choices=all_jobs.JOBS,
        default=all_jobs.JOBS,
        help="the jobs to run",
    )
    for export in ("events", "users", "campaigns"):
        run.add_argument(
            f"--{export}", help=f"a CSV file of {export}, or a folder of them"
        )
    run.add_argument(
        "--multiline", action="store_true", help="quoted values may hold line breaks"
    )
    run.add_argument(
        "--merge-as",
        metavar="NAME",
        help="add the exports to what is stored, as the delivery NAME",
    )
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail the warehouse load if any row is rejected",
    )
    _add_query_options(run)

    descriptions = {
        name: query_fn.__doc__.splitlines()[0]
        for name, query_fn in all_queries().items()
    }
    query = subparsers.add_parser(
        "query",
        help="run a ready-made query",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="queries:\n"
        + "\n".join(
            f"  {name}: {description}" for name, description in descriptions.items()
        ),
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "tables",
        help="a store such as <workspace>/tables, or a folder of <table>.parquet",
    )
    query.add_argument(
        "name", choices=descriptions, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--out", help="a new folder for the whole result (show the first rows)"
    )
    query.add_argument("--format", choices=WRITERS, default="csv")
    _add_query_options(query)

    reconcile = subparsers.add_parser(
        "reconcile", help="show the impressions and clicks that each stage holds"
    )
    reconcile.set_defaults(command=_reconcile)
    reconcile.add_argument("workspace")

    lookup = subparsers.add_parser(
        "look-up", help="print one published summary as JSON"
    )
    lookup.set_defaults(command=_run_lookup)
    lookup.add_argument("workspace")
    lookup.add_argument("entity", choices=summaries.LOOKUP_TABLES)
    lookup.add_argument("id", type=int)

    stream = subparsers.add_parser(
        "stream",
        help="keep a table in <workspace>/live/<job> current from Parquet files",
    )
    stream.set_defaults(command=_run_stream)
    stream.add_argument("workspace")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("folder", help="where the files arrive")
    stream.add_argument(
        "--every",
        help='how often to look for files, such as "1 minute" (catch up once and end)',
    )
    stream.add_argument("--files-per-batch", type=int)

    database = subparsers.add_parser(
        "database", help="copy the eight warehouse tables from or to a database"
    )
    database.set_defaults(command=_run_database_command)
    database.add_argument("workspace")
    database.add_argument(
        "direction",
        choices=("import", "export"),
        help="import replaces tables; export inserts rows",
    )
    database.add_argument("url", help="a JDBC URL")
    database.add_argument(
        "--settings",
        type=Path,
        help='a JSON file of JDBC "options" and the "relations" of tables',
    )
    database.add_argument(
        "--connections",
        type=int,
        default=16,
        help="the most that one table uses at once (16)",
    )

    folders = subparsers.add_parser(
        "folders", help="list the folders that hold a store's current tables or exports"
    )
    folders.set_defaults(command=_run_folders_command)
    folders.add_argument("store", help="such as <workspace>/reports")
    folders.add_argument(
        "--unused",
        action="store_true",
        help="list instead the folders that can be deleted",
    )
    return parser
