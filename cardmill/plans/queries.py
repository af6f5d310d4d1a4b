"""Named queries: each runs one end-to-end job on a data directory and returns its report or output table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.analytics.views import VIEW_NAMES, view_totals
from cardmill.cleaning.warehouse import FINAL_TABLES
from cardmill.operators.columns import union_all
from cardmill.plans import (
    daily_run,
    generic_refresh,
    ingest,
    rules_refresh,
    warehouse_refresh,
    watchlists,
)
from cardmill.plans.incremental import TransactionLedger
from cardmill.plans.serving import CatalogBackend
from cardmill.sinks.audit import get_audit_sink
from cardmill.sinks.jdbc import Database
from cardmill.snapshot import Snapshot
from cardmill.sources.decoding import inspect_feeds
from cardmill.sources.tables import EXTRACT_COLUMNS, prepend_delivered_records
from cardmill.workspace import checkpoint, map_concurrently


def ingest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and write the six known extracts; return each file's outcome."""
    snapshot = Snapshot(spark, data_dir)
    return ingest.ingest_tables(
        snapshot.files,
        snapshot.column_map,
        snapshot.destination("ingest_tables"),
        snapshot.as_of,
    ).outcomes


def ingest_tables_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and write every table in the column map; return each file's outcome."""
    snapshot = Snapshot(spark, data_dir)
    destination = snapshot.destination("ingest_tables_generic")
    return ingest.ingest_tables_generic(
        snapshot.files, snapshot.column_map, destination, snapshot.as_of
    ).outcomes


def append_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered files' outcomes to a persisted copy of the audit trail; return the full audit trail."""
    snapshot = Snapshot(spark, data_dir)
    outcomes_df = ingest.rules_outcomes(
        inspect_feeds(snapshot.files, snapshot.column_map.known_feeds()), snapshot.as_of
    )
    audit_sink = get_audit_sink(
        spark, snapshot.destination("append_audit"), Database.configured(spark)
    )
    audit_sink.adopt(snapshot.table("retrieveinfo"))
    audit_sink.record(outcomes_df)
    return audit_sink.read()


def refresh_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, decode and clean the delivered files and validate their keys; return one row of counts per table."""
    snapshot = Snapshot(spark, data_dir)
    return rules_refresh.refresh_rules(
        snapshot.files,
        snapshot.column_map,
        snapshot.destination("refresh_rules"),
        snapshot.as_of,
    )


def refresh_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and cast every table in the column map and build three derived tables; return their counts."""
    snapshot = Snapshot(spark, data_dir)
    destination = snapshot.destination("refresh_generic")
    return generic_refresh.refresh_generic(
        snapshot.files, snapshot.column_map, destination, snapshot.as_of
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four final tables and publish them only if all eleven checks pass; return the check results."""
    snapshot = Snapshot(spark, data_dir)
    return warehouse_refresh.refresh_warehouse(
        snapshot.staging(), snapshot.destination("warehouse"), snapshot.as_of
    )


def refresh_warehouse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse with invalid rows quarantined; return the published and quarantined row counts."""
    snapshot = Snapshot(spark, data_dir)
    return warehouse_refresh.refresh_warehouse_quarantine(
        snapshot.staging(), snapshot.destination("warehouse"), snapshot.as_of
    )


def serve_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to a catalog; return the view totals another session reads initially, after a delivery and 30 days later."""
    snapshot = Snapshot(spark, data_dir)
    reader_session = spark.newSession()
    reader_session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    destination = snapshot.destination("serve_warehouse")
    backend = CatalogBackend(spark, snapshot.namespace(destination), destination)
    staging_tables = {
        table.extract: snapshot.staged(table.extract) for table in FINAL_TABLES.values()
    }

    def read_view_totals(label: str) -> DataFrame:
        totals_df = view_totals(
            {name: reader_session.table(backend.qualified(name)) for name in VIEW_NAMES}
        )
        return checkpoint(totals_df.select(F.lit(label).alias("reading"), "*"))

    def publish_and_read_totals(
        extracts: dict[str, DataFrame], label: str
    ) -> DataFrame:
        backend.stage(extracts)
        warehouse_refresh.serve_warehouse(backend, destination)
        return read_view_totals(label)

    backend.set_clock(snapshot.as_of)
    initial_df = publish_and_read_totals(staging_tables, "first")
    republished_df = publish_and_read_totals(
        {
            name: prepend_delivered_records(snapshot.delivered(name), df)
            for name, df in staging_tables.items()
        },
        "republished",
    )
    backend.set_clock(snapshot.as_of + timedelta(days=30))
    later_df = read_view_totals("later")
    backend.set_clock(None)
    return union_all([initial_df, republished_df, later_df])


def watchlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the changes to the fraud, VIP and blocked watchlists caused by the delivered files."""
    snapshot = Snapshot(spark, data_dir)
    delivered_tables = {name: snapshot.delivered(name) for name in watchlists.CLEANERS}
    return watchlists.watchlist_changes(
        snapshot.staging(),
        delivered_tables,
        snapshot.destination("watchlists"),
        snapshot.as_of,
    )


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, clean and load the delivered files and create the views; return the row count of each output."""
    snapshot = Snapshot(spark, data_dir)
    report = daily_run.daily_etl_run(
        snapshot.files,
        snapshot.column_map,
        snapshot.destination("daily_etl_run"),
        snapshot.as_of,
    )
    return report.row_counts()


def upsert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered transaction files into the target table; return it with each row's merge outcome."""
    snapshot = Snapshot(spark, data_dir)
    ledger = TransactionLedger(spark, snapshot.destination("upsert_transactions"))
    ledger.start(snapshot.movements)
    ledger.merge(snapshot.delivered("transactions"))
    return ledger.transactions()


def refresh_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered transaction files and rewrite the summary for the affected days only."""
    snapshot = Snapshot(spark, data_dir)
    ledger = TransactionLedger(spark, snapshot.destination("refresh_changed_days"))
    ledger.start(snapshot.movements, summarize=True)
    ledger.merge(snapshot.delivered("transactions"))
    ledger.refresh_summary()
    return ledger.summary()
