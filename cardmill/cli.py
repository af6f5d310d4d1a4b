"""Command-line interface for scheduled jobs and ad hoc queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cardmill.catalog import discover_queries
from cardmill.cleaning.warehouse import FINAL_TABLES
from cardmill.plans.daily_run import daily_etl_run
from cardmill.plans.generic_refresh import refresh_generic
from cardmill.plans.ingest import IngestFailed
from cardmill.plans.rules_refresh import refresh_rules
from cardmill.plans.serving import DatabaseBackend, CatalogBackend
from cardmill.plans.staging import stage_extracts
from cardmill.plans.warehouse_refresh import (
    Warehouse,
    refresh_warehouse,
    refresh_warehouse_quarantine,
    serve_warehouse,
)
from cardmill.session import build_session
from cardmill.sinks.jdbc import URL_SETTING, Database
from cardmill.snapshot import AS_OF_SETTING, DESTINATION_SETTING
from cardmill.sources.column_map import ColumnMap, Feed, InvalidColumnMap
from cardmill.sources.decoding import UnreadableFile
from cardmill.sources.folder import read_landing_folder
from cardmill.sources.tables import read_table

MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if the run failed or the refresh was rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardmill").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    try:
        return (
            0
            if args.run(SparkSession.getActiveSession() or build_session(), args)
            else 1
        )
    except (
        InvalidColumnMap,
        IngestFailed,
        UnreadableFile,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        parser.exit(1, f"{error}\n")


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest, clean, load and create views. Rerun with the same --as-of to resume an interrupted run."""
    column_map = ColumnMap.from_file(spark, args.map)
    files_df = _read_landing_files(spark, args, column_map.known_feeds())
    report = daily_etl_run(
        files_df,
        column_map,
        args.destination,
        args.as_of,
        database=Database.configured(spark),
    )
    return report.error is None and _show(report.row_counts())


def _refresh_rules(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Archive, decode and clean the six known extracts, and validate their keys."""
    column_map = ColumnMap.from_file(spark, args.map)
    files_df = _read_landing_files(spark, args, column_map.known_feeds())
    return _show(
        refresh_rules(
            files_df,
            column_map,
            args.destination,
            args.as_of,
            database=Database.configured(spark),
        )
    )


def _refresh_generic(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load every table in the column map and derive the fraud, VIP and block lists."""
    column_map = ColumnMap.from_file(spark, args.map)
    files_df = _read_landing_files(spark, args, column_map.catalog_feeds())
    return _show(
        refresh_generic(
            files_df,
            column_map,
            args.destination,
            args.as_of,
            database=Database.configured(spark),
        )
    )


def _stage(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load one CSV file of any size per extract into staging tables in a new data folder."""
    tables = stage_extracts(
        spark, args.landing, ColumnMap.from_file(spark, args.map), args.data
    )
    print(f"Staged: {', '.join(tables) or 'nothing'}")
    return bool(tables)


def _refresh_warehouse(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build, validate and publish the warehouse from staging tables."""
    staging_tables = _read_staging_tables(spark, args.data)
    if args.quarantine:
        return _show(
            refresh_warehouse_quarantine(staging_tables, args.destination, args.as_of)
        )
    checks_df = refresh_warehouse(staging_tables, args.destination, args.as_of)
    return _show(checks_df) and checks_df.first().published


def _share(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Register the warehouse's tables and views in a catalog namespace, now and after every later publish."""
    Warehouse(spark, args.destination).share(args.namespace)
    return True


def _serve(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Refresh the warehouse from staging tables in the given namespace or, by default, the configured database."""
    database = Database.configured(spark)
    if not args.namespace and database is None:
        raise SystemExit(f"Give --namespace or set {URL_SETTING}.")
    backend = (
        CatalogBackend(spark, args.namespace, args.destination)
        if args.namespace
        else DatabaseBackend(database)
    )
    if args.data:
        backend.stage(_read_staging_tables(spark, args.data))
    counts_df = serve_warehouse(backend, args.destination)
    backend.set_clock(args.as_of)
    return _show(counts_df)


def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a SQL statement against the published warehouse's tables and views."""
    Warehouse(spark, args.destination).open(args.as_of)
    return _show(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a named query over a data folder."""
    for setting, value in (
        (AS_OF_SETTING, args.as_of),
        (DESTINATION_SETTING, args.destination),
    ):
        if value is not None:
            spark.conf.set(setting, str(value))
    return _show(discover_queries()[args.name](spark, args.data), args.output)


def _read_landing_files(
    spark: SparkSession, args: argparse.Namespace, feeds: Sequence[Feed]
) -> DataFrame:
    expected_files = (feed.file_name for feed in feeds if feed.file_name)
    return read_landing_folder(spark, args.landing, expected_files, args.destination)


def _read_staging_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        table.extract: read_table(spark, data_dir, f"stg_{table.extract}")
        for table in FINAL_TABLES.values()
    }


def _show(df: DataFrame, output_path: str | None = None) -> bool:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
    return True


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": {
            "choices": discover_queries(),
            "metavar": "NAME",
            "help": "one of the names that `list` prints",
        },
        "statement": {"help": "Spark SQL, such as 'SELECT * FROM vw_VipUsers'"},
        "namespace": {
            "help": "a namespace of the session's catalog; created if absent"
        },
        "--namespace": {
            "help": "a namespace of the session's catalog; created if absent"
        },
        "--landing": {"required": True, "help": "folder of delivered CSV files"},
        "--map": {"required": True, "help": "the column map's JSON file"},
        "--data": {"required": True, "help": "folder of input tables in Parquet"},
        "--destination": {"required": True, "help": "folder of the stored tables"},
        "--as-of": {
            "type": datetime.fromisoformat,
            "default": datetime.now(),
            "help": "run time; now by default",
        },
        "--quarantine": {
            "action": "store_true",
            "help": "set offending rows aside instead of refusing",
        },
        "--output": {
            "help": "new folder to write the whole result to, instead of showing its first rows"
        },
    }
    ingest_args = ("--landing", "--map", "--destination", "--as-of")
    commands = {
        "daily-run": (_daily_run, ingest_args),
        "refresh-rules": (_refresh_rules, ingest_args),
        "refresh-generic": (_refresh_generic, ingest_args),
        "stage": (_stage, ("--landing", "--map", "--data")),
        "refresh-warehouse": (
            _refresh_warehouse,
            ("--data", "--destination", "--as-of", "--quarantine"),
        ),
        "share": (_share, ("namespace", "--destination")),
        "serve": (_serve, ("--namespace", "--destination", "--data?", "--as-of?")),
        "sql": (_sql, ("statement", "--destination", "--as-of", "--output")),
        "query": (_query, ("name", "--data", "--destination?", "--as-of?", "--output")),
    }
    parser = argparse.ArgumentParser(
        prog="cardmill", description="Card-banking extracts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            # A trailing `?` makes the argument optional for this command, with a default of None.
            overrides = (
                {"required": False, "default": None} if arg_name.endswith("?") else {}
            )
            subparser.add_argument(
                arg_name.rstrip("?"), **arg_specs[arg_name.rstrip("?")] | overrides
            )
    return parser
