"""Named queries that stream a data folder's tables until all available data is processed, and return the result."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.snapshot import Snapshot
from cardmill.streaming.cards import CardUpsert
from cardmill.streaming.failures import FailedTransactionLogs
from cardmill.streaming.files import FileIngest
from cardmill.streaming.transactions import (
    CleanTransactions,
    DailySummary,
    FraudAlerts,
    SplitPayments,
)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and decode each file exactly once as it lands, and return ingest counts per table."""
    snapshot = Snapshot(spark, data_dir)
    destination = snapshot.destination("stream_file_ingest")
    return FileIngest(
        snapshot.stream("landing_files"),
        snapshot.column_map,
        destination,
        snapshot.as_of,
    ).catch_up()


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and flag transactions as they arrive."""
    snapshot = Snapshot(spark, data_dir)
    destination = snapshot.destination("stream_clean_transactions")
    return CleanTransactions(
        snapshot.stream("stg_transactions"), snapshot.cleaned("cards"), destination
    ).catch_up()


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit exactly one alert per flagged transaction as it arrives, enriched with the card's owner."""
    snapshot = Snapshot(spark, data_dir)
    destination = snapshot.destination("stream_fraud_alerts")
    return FraudAlerts(
        snapshot.stream("stg_transactions"), snapshot.cards, snapshot.users, destination
    ).catch_up()


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily transaction summary, including late-arriving rows."""
    snapshot = Snapshot(spark, data_dir)
    return DailySummary(
        snapshot.stream("stg_transactions"),
        snapshot.destination("stream_daily_summary"),
    ).catch_up()


def stream_split_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cards that evade the amount threshold by splitting a payment within one hour."""
    snapshot = Snapshot(spark, data_dir)
    return SplitPayments(
        snapshot.stream("stg_transactions"),
        snapshot.destination("stream_split_payments"),
    ).catch_up()


def stream_failed_transaction_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join failed transactions to their error logs as both streams arrive."""
    snapshot = Snapshot(spark, data_dir)
    destination = snapshot.destination("stream_failed_transaction_logs")
    return FailedTransactionLogs(
        snapshot.stream("stg_transactions"), snapshot.stream("stg_logs"), destination
    ).catch_up()


def stream_card_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a current-state card table by upserting each newer version of a card."""
    snapshot = Snapshot(spark, data_dir)
    return CardUpsert(
        snapshot.stream("stg_cards"), snapshot.destination("stream_card_upsert")
    ).catch_up()
