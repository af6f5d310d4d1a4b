"""Tests that the warehouse build shuffles only keys, except for potential duplicate or orphan rows."""

import pytest
from pyspark.sql import functions as F

from cardmill.cleaning.warehouse import LOGS, TRANSACTIONS
from cardmill.operators import joins
from cardmill.plans.serving import CatalogBackend
from cardmill.plans.warehouse_refresh import serve_warehouse
from cardmill.snapshot import Snapshot
from tests.support import assert_same_rows, collect_sorted_rows, staged


def shuffled_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.fixture(params=[1, 1 << 20])
def any_sieve(request, monkeypatch):
    """Size the Bloom filter for either a very high or a near-zero false positive rate."""
    monkeypatch.setattr(joins, "SIEVE_WORDS", request.param)


def test_valid_log_rows_are_served_without_being_shuffled(spark, destination):
    key = F.col("row_pos").cast("string")
    message = F.concat(
        *(F.sha2(F.concat(key, F.lit(salt)), 512) for salt in "abcdefgh")
    )
    transaction_id = F.when(F.col("row_pos") < 10, "2").otherwise("1")
    columns = {
        "id": (F.col("row_pos") % 4990).cast("string"),
        "transaction_id": transaction_id,
        "log_message": message,
    }
    backend = CatalogBackend(spark, "long_logs", destination)
    backend.stage(
        {
            "users": staged(spark, "users", {"id": "1"}),
            "cards": staged(
                spark, "cards", {"id": "1", "user_id": "1", "card_number": "A"}
            ),
            "transactions": staged(
                spark,
                "transactions",
                {"id": "1", "amount": "1", "created_at": "2024-01-01"},
            ),
            "logs": spark.range(5000).toDF("row_pos").withColumns(columns),
        }
    )
    bytes_before = shuffled_bytes(spark)
    assert ("Logs", 4980, 10) in collect_sorted_rows(
        serve_warehouse(backend, destination)
    )
    assert 0 < shuffled_bytes(spark) - bytes_before < 5000 * 1024 / 10


@pytest.mark.parametrize("table", [TRANSACTIONS, LOGS], ids=lambda table: table.extract)
def test_keys_first_deduplication_keeps_the_same_rows(
    spark, awkward_dir, any_sieve, table
):
    staged_df = Snapshot(spark, awkward_dir).staged(table.extract)
    staged_df = staged_df.union(staged_df.filter("row_pos % 7 = 0"))
    assert_same_rows(
        table.unique_rows(staged_df, keys_first=True), table.first_rows(staged_df)
    )
