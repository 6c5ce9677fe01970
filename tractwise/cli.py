"""Run the jobs from a shell or a scheduler.

Job output is stored under --home: the lake, the quarantine, the warehouse and mart tables,
stream checkpoints and dashboard datasets. Secrets are read from the environment, never from flags.
"""

import argparse
import inspect
import logging
import os
import pkgutil
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from tractwise.analytics.maps import AREA_LEVELS
from tractwise.analytics.trends import TREND_SLICES
from tractwise.analytics.volumes import compute_daily_counts
from tractwise.jobs import daily, dashboard, ingest, maintenance, marts, scoring, sync
from tractwise.operators.categories import CategoryRules
from tractwise.operators.columns import conform_to_schema
from tractwise.operators.copies import get_latest_records
from tractwise.operators.cursors import after_id, time_cursor
from tractwise.plans import get_all_plans
from tractwise.schema import LAKE_TYPES, NEIGHBORHOOD, REQUESTED_AT
from tractwise.session import build_session
from tractwise.sources import catalog, files, lake, open_data
from tractwise.sources.database import Database
from tractwise.sources.feed import (
    read_boundaries,
    read_entries,
    explode_records_as_maps,
)
from tractwise.sources.geocoder import Geocoder
from tractwise.sources.merge import MergedTable
from tractwise.sources.snapshot import read_table
from tractwise.streaming import alerts, live_tables, loads
from tractwise.streaming.arrivals import FileStreamSource
from tractwise.workspace import Workspace

_LIVE_TABLES = (
    *("daily_total", "status", "tract_load", "alerts/surges"),
    *("lateness/sightings", "lateness/blocks", "lateness/pulls"),
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tractwise").setLevel(logging.INFO)
    with build_session(options.local) as spark:
        options.run(spark, options)


def _fetch(spark: SparkSession, options: Namespace) -> None:
    """Fetch requests or boundaries from an open-data service into a folder of raw pages.

    Uses TRACTWISE_APP_TOKEN, and TRACTWISE_USER with TRACTWISE_PASSWORD, if they are set.
    """
    user = os.environ.get("TRACTWISE_USER")
    credentials = (user, os.environ["TRACTWISE_PASSWORD"]) if user else None
    token = os.environ.get("TRACTWISE_APP_TOKEN")
    source = open_data.OpenDataset(options.site, options.dataset, token, credentials)
    if options.test:
        explode_records_as_maps(open_data.fetch_first_page(spark, source)).show(
            truncate=150
        )
        return
    since = None
    if options.new_only:
        lake_df = lake.read_batches(spark, _open_workspace(spark, options).path("lake"))
        since = time_cursor(lake_df, options.lookback_days)
    pages_df = open_data.fetch_pages(spark, source, options.into, since)
    print(f"Fetched {pages_df.count()} pages.")


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Clean, repair, tag and load feed requests into the lake, starting at its time cursor."""
    workspace = _open_workspace(spark, options)
    ingest.ingest(
        spark,
        _get_ingest_locations(workspace, options),
        **_get_ingest_options(workspace, options),
    )


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Append the lake's distinct rows above the id cursor to the warehouse.

    With --jdbc-table, the warehouse is that table in the database at TRACTWISE_JDBC_URL. Uses
    TRACTWISE_JDBC_USER and TRACTWISE_JDBC_PASSWORD if they are set.
    """
    workspace = _open_workspace(spark, options)
    lake_table = workspace.table("request_lake")
    catalog.register_folder(spark, lake_table, workspace.path("lake"), LAKE_TYPES)
    if options.jdbc_table is None:
        sync.sync(spark, lake_table, workspace.table("request_warehouse"))
    else:
        sync.sync_database(spark, lake_table, _open_database(spark), options.jdbc_table)


def _marts(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the marts, or with --after-id recompute only the dates affected by newer rows.

    With --jdbc-marts, the marts are fully rebuilt as tables in the database at TRACTWISE_JDBC_URL.
    """
    workspace = _open_workspace(spark, options)
    rules = _rules(spark, options)
    warehouse_table = workspace.table("request_warehouse")
    mart_names = options.only or marts.MARTS
    if options.jdbc_table is not None:
        warehouse_table = "database_warehouse"
        _open_database(spark).scan(options.jdbc_table).createOrReplaceTempView(
            warehouse_table
        )
    if options.jdbc_marts:
        marts.publish_marts(
            catalog.open_table(spark, warehouse_table),
            _open_database(spark),
            rules,
            mart_names,
        )
        return
    if options.after_id is None:
        marts.refresh_marts(
            spark,
            warehouse_table,
            workspace.database,
            rules,
            mart_names,
            options.by_date,
        )
        return
    new_rows_df = after_id(catalog.open_table(spark, warehouse_table), options.after_id)
    for name in mart_names:
        marts.update_mart(
            spark, warehouse_table, workspace.database, rules, new_rows_df, name
        )


def _daily(spark: SparkSession, options: Namespace) -> None:
    """Run ingest, sync and marts in order."""
    workspace = _open_workspace(spark, options)
    locations = _get_ingest_locations(workspace, options)
    warehouse_table = workspace.table("request_warehouse")
    rules = _rules(spark, options)
    daily.run_daily_pipeline(
        spark,
        locations,
        warehouse_table,
        workspace.database,
        rules,
        **_get_ingest_options(workspace, options),
    )


def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write the dashboard's datasets for the given options, or for a table of saved views."""
    workspace = _open_workspace(spark, options)
    view = dashboard.DashboardView(
        options.category,
        options.area_level,
        options.trend_slice,
        options.window,
        options.clicked,
    )
    views_df = view.as_selection(spark)
    if options.views:
        views_df = read_table(spark, "map_selections", options.views)
    boundaries_df = read_boundaries(spark, options.boundaries)
    output_dir = options.out or workspace.path(
        "dashboard", lake.format_batch_name(lake.get_current_run_time())
    )
    database = (
        _open_database(spark) if options.jdbc_marts else workspace.open_database()
    )
    dashboard.refresh_dashboard(
        spark, database, boundaries_df, views_df, output_dir
    ).show()
    print(f"Written to {output_dir}")


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train the closing-time and routing models on the warehouse and save them to a new folder."""
    warehouse_df = catalog.open_table(
        spark, _open_workspace(spark, options).table("request_warehouse")
    )
    scoring.train_models(
        conform_to_schema(warehouse_df), _rules(spark, options), options.models
    )


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score fetched requests not yet in the warehouse and write them to request_scores."""
    workspace = _open_workspace(spark, options)
    rules = _rules(spark, options)
    warehouse_table = workspace.table("request_warehouse")
    existing_df = (
        spark.table(warehouse_table)
        if catalog.discover_table(spark, warehouse_table)
        else None
    )
    outputs = workspace.table("request_scores"), workspace.path("quarantine")
    entries_df = read_entries(spark, options.feed)
    scoring.score_requests(entries_df, rules, options.models, *outputs, existing_df)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Write a deduplicated copy of the lake, partitioned by month, and compact the live tables."""
    workspace = _open_workspace(spark, options)
    maintenance.compact_lake(spark, workspace.path("lake"), workspace.path("compacted"))
    for name in _LIVE_TABLES:
        if table := MergedTable.at(spark, workspace.path("live", name)):
            table.compact()


def _stream_ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest the feed pages received since the last run, including late-arriving records."""
    workspace = _open_workspace(spark, options)
    source = FileStreamSource(
        spark, options.feed, workspace.path("checkpoints", "ingest")
    )
    loads.ingest_stream(
        source, _get_ingest_locations(workspace, options), _geocoder(workspace, options)
    )


def _stream_sync(spark: SparkSession, options: Namespace) -> None:
    """Load rows missing from the warehouse from new lake files, including late-arriving ids."""
    workspace = _open_workspace(spark, options)
    source = FileStreamSource(
        spark, workspace.path("lake"), workspace.path("checkpoints", "sync")
    )
    loads.sync_stream(source, workspace.table("request_warehouse"))


def _watch_feed(spark: SparkSession, options: Namespace) -> None:
    """Update the live daily total, status and feed lateness tables from the feed."""
    workspace = _open_workspace(spark, options)

    def create_source(name: str) -> FileStreamSource:
        return FileStreamSource(
            spark, options.feed, workspace.path("checkpoints", name)
        )

    def get_output_paths(name: str) -> tuple[str, str]:
        return workspace.path("live", name), workspace.path(
            "live", f"{name}_quarantine"
        )

    rules = _rules(spark, options)
    live_tables.maintain_daily_total(
        create_source("daily_total"), rules, *get_output_paths("daily_total")
    )
    live_tables.maintain_current_status(
        create_source("status"), *get_output_paths("status")
    )
    live_tables.maintain_feed_lateness(
        create_source("lateness"), workspace.path("live", "lateness")
    )


def _watch_lake(spark: SparkSession, options: Namespace) -> None:
    """Update the live tract load table from new lake files, and log new surges."""
    workspace = _open_workspace(spark, options)

    def create_source(name: str) -> FileStreamSource:
        return FileStreamSource(
            spark, workspace.path("lake"), workspace.path("checkpoints", name)
        )

    live_tables.maintain_tract_load(
        create_source("tract_load"), workspace.path("live", "tract_load")
    )
    warehouse_df = conform_to_schema(
        catalog.open_table(spark, workspace.table("request_warehouse"))
    )
    latest_df = marts.add_calendar_columns(
        get_latest_records(warehouse_df, REQUESTED_AT, NEIGHBORHOOD)
    )
    history_df = compute_daily_counts(latest_df, NEIGHBORHOOD)
    alerts.detect_surges(
        create_source("alerts"), history_df, workspace.path("live", "alerts")
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a data folder, and show or save its result."""
    result_df = get_all_plans()[options.name](spark, options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show()


def _open_workspace(spark: SparkSession, options: Namespace) -> Workspace:
    return Workspace(spark, files.qualify_path(spark, options.home), options.database)


def _get_ingest_locations(
    workspace: Workspace, options: Namespace
) -> ingest.IngestLocations:
    return ingest.IngestLocations.within(
        workspace, options.feed, options.boundaries, options.addresses
    )


def _get_ingest_options(workspace: Workspace, options: Namespace) -> dict:
    ingest_options = {
        name: getattr(options, name) for name in ("run_time", "lookback_days", "strict")
    }
    return ingest_options | {"geocoder": _geocoder(workspace, options)}


def _geocoder(workspace: Workspace, options: Namespace) -> Geocoder | None:
    if options.geocoder is None:
        return None
    lookup = pkgutil.resolve_name(options.geocoder)
    return Geocoder(lookup, workspace.path("geocoder"), options.calls_per_second)


def _open_database(spark: SparkSession) -> Database:
    env_vars = {"user": "TRACTWISE_JDBC_USER", "password": "TRACTWISE_JDBC_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return Database(spark, os.environ["TRACTWISE_JDBC_URL"], credentials)


def _rules(spark: SparkSession, options: Namespace) -> CategoryRules:
    if options.rules is None:
        return CategoryRules.standard(spark)
    return CategoryRules(read_table(spark, "category_rules", options.rules))


_FLAGS = {
    "--home": {
        "required": True,
        "help": "the folder that holds all that the jobs store",
    },
    "--database": {
        "default": "tractwise",
        "help": "the catalog database of the tables",
    },
    "--site": {"required": True, "help": "the service's host name"},
    "--dataset": {"required": True, "help": "the dataset's id at the service"},
    "--into": {"required": True, "help": "the folder for the raw pages"},
    "--new-only": {
        "action": "store_true",
        "help": "only requests from the lake's time cursor on",
    },
    "--test": {"action": "store_true", "help": "show the first page and store nothing"},
    "--feed": {"required": True, "help": "Parquet of raw pages or of fetched records"},
    "--boundaries": {
        "required": True,
        "help": "Parquet of tracts, or of raw pages of them",
    },
    "--addresses": {
        "help": "Parquet of the address lookup; without it nothing is repaired"
    },
    "--rules": {
        "help": "Parquet of category rules; without it the standard rules apply"
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "names the batch; by default, now",
    },
    "--lookback-days": {"type": int, "default": 0, "help": "move the time cursor back"},
    "--strict": {"action": "store_true", "help": "fail on any malformed input"},
    "--geocoder": {
        "help": "module:function that turns an address into (lat, long) or None"
    },
    "--calls-per-second": {
        "type": float,
        "default": 1.0,
        "help": "the geocoder's rate limit",
    },
    "--models": {"required": True, "help": "the folder of the fitted models"},
    "--jdbc-marts": {
        "action": "store_true",
        "help": "the marts are in the relational database",
    },
    "--jdbc-table": {"help": "the warehouse's table in a relational database"},
    "--only": {
        "nargs": "+",
        "choices": marts.MARTS,
        "help": "the marts to build; by default, all",
    },
    "--by-date": {
        "action": "store_true",
        "help": "partition by date, as --after-id needs",
    },
    "--after-id": {"type": int, "help": "the id cursor that the last sync reported"},
    "--views": {"help": "Parquet of saved views, in place of the options below"},
    "--category": {
        "default": dashboard.DashboardView.category,
        "help": "a service category, or all",
    },
    "--area-level": {
        "choices": AREA_LEVELS,
        "default": dashboard.DashboardView.area_level,
    },
    "--trend-slice": {
        "choices": TREND_SLICES,
        "default": dashboard.DashboardView.trend_slice,
    },
    "--window": {
        "type": int,
        "default": 1,
        "help": "the rows that the moving average spans",
    },
    "--clicked": {"nargs": "+", "default": (), "help": "clicked map positions"},
    "--data": {"required": True, "help": "the folder with the input tables"},
    "--out": {"help": "a new folder for the result"},
}
_WORKSPACE_FLAGS = ("--home", "--database")
_INPUT_FLAGS = (*_WORKSPACE_FLAGS, "--feed", "--boundaries", "--addresses")
_SERVICE_FLAGS = ("--site", "--dataset", "--into", "--test")
_GEOCODING_FLAGS = ("--geocoder", "--calls-per-second")
_INGEST_FLAGS = (
    *_INPUT_FLAGS,
    *_GEOCODING_FLAGS,
    "--run-time",
    "--lookback-days",
    "--strict",
)
_MART_FLAGS = ("--jdbc-marts", "--rules", "--only", "--by-date", "--after-id")
_VIEW_FLAGS = (
    "--views",
    "--category",
    "--area-level",
    "--trend-slice",
    "--window",
    "--clicked",
)
_COMMANDS = {
    "fetch": (
        _fetch,
        *_WORKSPACE_FLAGS,
        *_SERVICE_FLAGS,
        "--new-only",
        "--lookback-days",
    ),
    "ingest": (_ingest, *_INGEST_FLAGS),
    "sync": (_sync, *_WORKSPACE_FLAGS, "--jdbc-table"),
    "marts": (_marts, *_WORKSPACE_FLAGS, "--jdbc-table", *_MART_FLAGS),
    "daily": (_daily, *_INGEST_FLAGS, "--rules"),
    "dashboard": (
        _dashboard,
        *_WORKSPACE_FLAGS,
        "--jdbc-marts",
        "--boundaries",
        "--out",
        *_VIEW_FLAGS,
    ),
    "train": (_train, *_WORKSPACE_FLAGS, "--rules", "--models"),
    "score": (_score, *_WORKSPACE_FLAGS, "--feed", "--rules", "--models"),
    "compact": (_compact, *_WORKSPACE_FLAGS),
    "stream-ingest": (_stream_ingest, *_INPUT_FLAGS, *_GEOCODING_FLAGS),
    "stream-sync": (_stream_sync, *_WORKSPACE_FLAGS),
    "watch-feed": (_watch_feed, *_WORKSPACE_FLAGS, "--feed", "--rules"),
    "watch-lake": (_watch_lake, *_WORKSPACE_FLAGS),
    "report": (_report, "--data", "--out"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Run a parsed command with ``options.run(spark, options)``."""
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser("tractwise", description=__doc__, **parser_kwargs)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *flags) in _COMMANDS.items():
        description = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(handler),
            description=description,
            **parser_kwargs,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for flag in flags:
            subparser.add_argument(flag, **_FLAGS[flag])

    plans = get_all_plans()
    report_parser = subparsers.choices["report"]
    report_parser.add_argument(
        "name", choices=plans, metavar="NAME", help="one of the queries below"
    )
    report_parser.epilog = "\n".join(
        f"{name}\n    {_get_doc_summary(plan)}" for name, plan in plans.items()
    )
    return parser


def _get_doc_summary(function: object) -> str:
    return inspect.getdoc(function).partition("\n")[0]
