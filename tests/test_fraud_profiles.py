"""Check that the fraud profile comparison keeps partition sizes bounded as transaction volume grows."""

from pyspark.sql import functions as F

from cardmill.operators import partitions
from cardmill.quality.rows import compare_fraud_profiles
from tests.support import collect_sorted_rows, staged


def test_fraud_profile_comparison_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 50)
    cards = staged(
        spark,
        "cards",
        {"id": "1", "user_id": "1", "card_number": "A", "limit_amount": "10"},
    )
    rows = [
        {"id": str(txn_id), "amount": amount}
        for amount in ("5", "20")
        for txn_id in range(1000)
    ]
    transactions = staged(
        spark, "transactions", *rows, from_card_id="1", created_at="2024-01-01"
    )
    comparison = compare_fraud_profiles(transactions, cards)
    assert sorted(collect_sorted_rows(comparison)) == [
        (txn_id, "clear", "clear", "flagged") for txn_id in range(1000)
    ]
    partition_sizes = (
        comparison.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 100
