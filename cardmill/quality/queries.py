"""Named queries: data-quality reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.cleaning.warehouse import FINAL_TABLES
from cardmill.operators.columns import union_all
from cardmill.quality import counts, deliveries, keys, reconcile, rows
from cardmill.sinks.tables import replace_table
from cardmill.snapshot import Snapshot
from cardmill.sources.tables import EXTRACT_COLUMNS
from cardmill.workspace import checkpoint, map_concurrently


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in the cleaned tables, skipping constraints whose tables are absent."""
    snapshot = Snapshot(spark, data_dir)

    def load_cleaned_keys(extract_name: str) -> DataFrame:
        return checkpoint(
            keys.cleaned_key_columns(extract_name, snapshot.as_staged(extract_name))
        )

    available_extracts = filter(snapshot.has_staged, keys.LINKED_EXTRACTS)
    return keys.foreign_key_violations(
        map_concurrently(spark, available_extracts, load_cleaned_keys)
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in the staged extracts, before deduplication."""
    return keys.unique_key_violations(Snapshot(spark, data_dir).staging())


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw staged values that violate the warehouse's not-null and max-length constraints."""
    return keys.column_violations(Snapshot(spark, data_dir).staging())


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid contacts and flagged transactions under the cleaning rules, before deduplication."""
    return counts.quality_counts(Snapshot(spark, data_dir).staging())


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each extract after each cleaning stage."""
    return counts.stage_counts(
        map_concurrently(spark, EXTRACT_COLUMNS, Snapshot(spark, data_dir).as_staged)
    )


def unreadable_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values in each typed column that lenient casts silently coerce to null or zero."""
    return counts.unreadable_value_counts(Snapshot(spark, data_dir).staging())


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every staged row excluded from the warehouse and return its position and rejection reason."""
    snapshot = Snapshot(spark, data_dir)
    destination = snapshot.destination("rejected_rows")

    def quarantine(table_name: str) -> DataFrame:
        table = FINAL_TABLES[table_name]
        rejected_df = replace_table(
            rows.rejected_rows(table, snapshot.staged(table.extract)),
            destination,
            table.extract,
        )
        return rejected_df.select(
            F.lit(table.extract).alias("table_name"), "row_pos", "reason"
        )

    return union_all(map_concurrently(spark, FINAL_TABLES, quarantine).values())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with conflicting duplicates, where keeping the first row hides a change."""
    return rows.duplicate_conflicts(Snapshot(spark, data_dir).staged("transactions"))


def compare_fraud_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose fraud verdict differs across the three refresh jobs."""
    snapshot = Snapshot(spark, data_dir)
    return rows.compare_fraud_profiles(
        snapshot.staged("transactions"), snapshot.staged("cards")
    )


def invalid_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose email or phone number fails rule-based or warehouse validation."""
    return rows.invalid_contacts(Snapshot(spark, data_dir).staged("users"))


def reconcile_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delivered daily reports with totals recomputed from transactions."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.reconcile_daily_reports(
        snapshot.cleaned("reports"), snapshot.transactions
    )


def reconcile_user_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose stated total balance differs from the sum of their card balances."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.reconcile_user_balances(snapshot.users, snapshot.cards)


def audit_trail_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily load metrics per source file from the audit trail."""
    return reconcile.audit_trail_health(Snapshot(spark, data_dir).table("retrieveinfo"))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files redelivered with the same name and content, which the map-driven refresh double-counts."""
    return deliveries.repeated_deliveries(Snapshot(spark, data_dir).files)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered files and records missing each mapped column under each decoding rule."""
    snapshot = Snapshot(spark, data_dir)
    return deliveries.header_drift(snapshot.files, snapshot.column_map.catalog_feeds())
