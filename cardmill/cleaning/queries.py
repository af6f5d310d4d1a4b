"""Named queries that return a data folder's cleaned tables for each cleaning profile."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.cleaning import generic, recovery
from cardmill.sinks.tables import replace_table
from cardmill.snapshot import Snapshot
from cardmill.sources.decoding import by_key, inspect_feeds


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated users with email and phone validity flags."""
    return Snapshot(spark, data_dir).cleaned("users")


def clean_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed cards with all required values, deduplicated by id and then by card number."""
    return Snapshot(spark, data_dir).cleaned("cards")


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated transactions, flagged against the threshold and the sending card's limit."""
    return Snapshot(spark, data_dir).cleaned("transactions")


def clean_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated log entries."""
    return Snapshot(spark, data_dir).cleaned("logs")


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated daily reports from the upstream system."""
    return Snapshot(spark, data_dir).cleaned("reports")


def clean_scheduled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated scheduled payments that have a paying card and a due date."""
    return Snapshot(spark, data_dir).cleaned("scheduled_payments")


def final_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Users table from staging and return it."""
    snapshot = Snapshot(spark, data_dir)
    return replace_table(snapshot.users, snapshot.destination("final_tables"), "Users")


def final_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Cards table, deduplicated by both id and card number, and return it."""
    snapshot = Snapshot(spark, data_dir)
    return replace_table(snapshot.cards, snapshot.destination("final_tables"), "Cards")


def final_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Transactions table, including both fraud flags, and return it."""
    snapshot = Snapshot(spark, data_dir)
    return replace_table(
        snapshot.transactions, snapshot.destination("final_tables"), "Transactions"
    )


def final_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the Logs table from staging and return it."""
    snapshot = Snapshot(spark, data_dir)
    return replace_table(snapshot.logs, snapshot.destination("final_tables"), "Logs")


def clean_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records from the source card files, with types inferred from column names."""
    return generic.clean_generic(Snapshot(spark, data_dir).delivered("cards", by_key))


def ensure_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids to limit changes, which arrive without any, in source order across all files."""
    snapshot = Snapshot(spark, data_dir)
    file_counts_df = inspect_feeds(snapshot.files, [snapshot.feed("limit_changes")])
    return generic.clean_generic(
        snapshot.delivered("limit_changes", by_key), file_counts_df
    )


def parse_declared_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged transaction's parsed timestamp and the ISO or declared format it matched."""
    return recovery.parse_declared_times(
        Snapshot(spark, data_dir).staged("transactions"), "created_at"
    )
