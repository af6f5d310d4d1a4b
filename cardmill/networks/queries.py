"""Named queries for graph analysis of the staged extracts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.networks import cards, users
from cardmill.snapshot import Snapshot


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards connected by flagged transfers."""
    return cards.fraud_rings(Snapshot(spark, data_dir).transactions)


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user accounts linked directly or transitively by shared emails and phone numbers."""
    return users.linked_users(Snapshot(spark, data_dir).users)


def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every card reachable by funds from confirmed fraud, following transfers forward in time."""
    snapshot = Snapshot(spark, data_dir)
    return cards.fraud_money_trail(snapshot.movements, snapshot.table("fraud_reviews"))


def card_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cards by amount-weighted PageRank in the payment graph."""
    return cards.card_flow_rank(Snapshot(spark, data_dir).movements)
