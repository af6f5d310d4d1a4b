"""Tests that sliding-window payment totals match Spark's built-in windows and keep task sizes bounded."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cardmill.operators import partitions
from cardmill.streaming.transactions import SplitPayments, window_totals
from tests.support import assert_same_rows, make_df, staged


@pytest.fixture
def payments(spark):
    """Return payments spanning the Unix epoch and a daylight saving transition in the session time zone."""
    start_times = datetime(1969, 12, 31, 22), datetime(2024, 3, 10)
    rows = [
        (n % 40, float(n), start + timedelta(seconds=30 * n))
        for start in start_times
        for n in range(600)
    ]
    return make_df(
        spark,
        "FromCardID bigint, TransactionAmount double, TransactionTimestamp timestamp_ntz",
        rows,
    )


@pytest.mark.parametrize("window, slide", [(60, 15), (50, 15), (20, 20)])
def test_pane_based_totals_match_builtin_sliding_windows(payments, window, slide):
    start = F.col("window.start")
    expected_df = (
        payments.withColumn(
            "window",
            F.window("TransactionTimestamp", f"{window} minutes", f"{slide} minutes"),
        )
        .groupBy(
            start.cast("date").alias("day"),
            F.col("FromCardID").alias("card_id"),
            start.alias("window_start"),
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum("TransactionAmount").alias("total_amount"),
        )
    )
    totals_df = window_totals(
        payments, timedelta(minutes=window), timedelta(minutes=slide)
    )
    assert totals_df.dtypes == expected_df.dtypes
    assert_same_rows(totals_df, expected_df)


def test_large_batch_is_aggregated_with_bounded_task_size(
    spark, payments, destination, monkeypatch
):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 100)
    job = SplitPayments(staged(spark, "transactions"), destination)
    job.apply(payments, 0)
    rows_per_task_df = (
        job.windows.read()
        .withColumn("file", F.input_file_name())
        .groupBy("file")
        .count()
    )
    max_rows, total_rows = rows_per_task_df.agg(F.max("count"), F.sum("count")).first()
    assert max_rows < 300 and total_rows > 1500
