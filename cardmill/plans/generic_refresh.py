"""Config-driven refresh: load and cast every table in the column map, then derive the fraud, VIP and block lists.

The destination holds the `retrieveinfo` audit table and this run's `retrieveinfo_log.csv`. Each typed and
derived table is written under `tables` along with its CSV export.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.analytics import derived
from cardmill.cleaning.generic import clean_generic
from cardmill.operators.columns import union_all
from cardmill.plans.ingest import generic_outcomes
from cardmill.plans.rules_refresh import get_money_column
from cardmill.policy import DEFAULT_POLICY, Policy
from cardmill.sinks.audit import get_audit_sink, export_audit
from cardmill.sinks.csv import read_csv, store_and_export
from cardmill.sinks.jdbc import Database
from cardmill.sources.column_map import ColumnMap, InvalidColumnMap
from cardmill.sources.decoding import Delivery, by_key
from cardmill.sources.tables import FILE_POSITION
from cardmill.workspace import map_concurrently, run_concurrently

DERIVED_TABLES = ("fraud_detection", "vip_users", "blocked_users")


def refresh_generic(
    files: DataFrame,
    column_map: ColumnMap,
    destination: str,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
    database: Database | None = None,
) -> DataFrame:
    """Run a full refresh, also loading `database` if given, and return one summary row per table.

    If entries share a table name, the last with a readable file is loaded. A derived table overrides an entry of the
    same name. Every entry's files are audited. An entry without a table name fails the run before any write.
    """
    spark = files.sparkSession
    tables_dir = f"{destination}/tables"
    entries = column_map.catalog_feeds()
    if unnamed_ids := [feed.table_id for feed in entries if feed.table_name is None]:
        raise InvalidColumnMap(
            f"These entries of the column map name no table: {', '.join(unnamed_ids)}."
        )
    delivery = Delivery(files, entries, by_key)
    sorted_entries = sorted(entries, key=delivery.has_records_for)
    feeds = {
        feed.table_name: feed
        for feed in sorted_entries
        if feed.table_name not in DERIVED_TABLES
    }

    def load_table(name: str) -> DataFrame:
        cleaned = clean_generic(
            delivery.table(feeds[name]), delivery.files_of(feeds[name])
        )
        return store_and_export(cleaned.drop(*FILE_POSITION), tables_dir, name)

    outcomes = generic_outcomes(delivery.files, as_of)
    tables, *_ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, feeds, load_table),
        lambda: get_audit_sink(spark, destination, database).try_to_record(
            outcomes, order=["file_id", "table_id"]
        ),
        lambda: export_audit(outcomes, destination),
    )

    def read_export(name: str) -> DataFrame:
        return (
            read_csv(spark, tables_dir, name, tables[name].schema)
            if name in tables
            else spark.range(0)
        )

    users, cards, transactions = map(read_export, ("users", "cards", "transactions"))
    derived_dfs = {
        "fraud_detection": derived.fraud_detection(transactions, cards),
        "vip_users": derived.vip_users(users, as_of, policy),
        "blocked_users": derived.blocked_users(cards, as_of),
    }
    tables |= map_concurrently(
        spark,
        derived_dfs,
        lambda name: store_and_export(derived_dfs[name], tables_dir, name),
    )
    if database is not None:
        database.replace_tables(tables)
    return _summarize(tables)


def _summarize(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count("created_at" if "created_at" in df.columns else F.lit(None)).alias(
                "timed_rows"
            ),
            F.zeroifnull(F.sum(get_money_column(df))).alias("money_total"),
        )
        for name, df in tables.items()
    )
