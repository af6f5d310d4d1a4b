"""Aggregate analysts' fraud reviews into one label per transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.readings import strict_integer


def aggregate_fraud_labels(reviews_df: DataFrame) -> DataFrame:
    """Return `is_fraud` per labeled `TransactionID`, true if any review marks it as fraud."""
    labeled_df = reviews_df.filter(F.col("is_fraud").isNotNull())
    by_transaction = labeled_df.groupBy(
        strict_integer(F.col("transaction_id")).alias("TransactionID")
    )
    return by_transaction.agg(F.bool_or("is_fraud").alias("is_fraud"))
