"""Streaming jobs over staged transactions. Input rows must arrive in source position order."""

from collections.abc import Sequence
from datetime import timedelta
from math import ceil, gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.analytics.views import daily_transaction_summary, fraudulent_transactions
from cardmill.cleaning import rules
from cardmill.cleaning.warehouse import TRANSACTIONS, flag_reason, has_status
from cardmill.operators.partitions import repartition_for_memory
from cardmill.policy import COMPLETED, DEFAULT_POLICY, MONEY_TOLERANCE, Policy
from cardmill.sinks.tables import (
    BATCH_COLUMN,
    AppendTable,
    UpsertTable,
    build_date_filter,
)
from cardmill.sources.tables import get_position_columns
from cardmill.streaming.state import DeduplicatingStreamJob
from cardmill.workspace import checkpoint, checkpoint_with_metrics


def accumulate(table: UpsertTable, increments: DataFrame, batch_id: int) -> None:
    """Add a batch's sums and counts to the stored totals and upsert them. The table's first key must be a date."""
    if table.exists():
        increments = checkpoint(increments)
        existing_df = (
            table.read()
            .filter(build_date_filter(increments, table.keys[0]))
            .drop(BATCH_COLUMN)
        )
        combined_df = increments.unionByName(
            existing_df.join(increments, table.keys, "left_semi")
        )
        measure_columns = (
            name for name in increments.columns if name not in table.keys
        )
        increments = combined_df.groupBy(*table.keys).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )
    table.upsert(increments, batch_id)


def window_totals(
    payments: DataFrame, window: timedelta, slide: timedelta
) -> DataFrame:
    """Compute sliding-window `transaction_count` and `total_amount` by `day`, `card_id` and `window_start`.

    Payments are pre-aggregated into panes: intervals that never cross a window boundary. A card's pane count is
    bounded by the time range regardless of its transaction volume, so its panes fit in one task. They are exploded
    into overlapping windows only after repartitioning by card.
    """
    resolution = timedelta.resolution
    windows_per_pane = ceil(window / slide)

    def floor_timestamp(column: str, interval: timedelta) -> Column:
        return F.window(column, f"{interval.total_seconds():f} seconds")["start"]

    pane = floor_timestamp(
        "TransactionTimestamp",
        resolution * gcd(window // resolution, slide // resolution),
    )
    panes, metrics = checkpoint_with_metrics(
        payments.select(
            F.col("FromCardID").alias("card_id"),
            pane.alias("pane"),
            "TransactionAmount",
        )
        .groupBy("card_id", "pane")
        .agg(
            F.count("*").alias("payments"), F.sum("TransactionAmount").alias("amount")
        ),
        rows=F.count("*"),
    )
    window_start = F.col("window_start")
    offsets = F.sequence(F.lit(0), F.lit(windows_per_pane - 1))
    return (
        repartition_for_memory(
            panes.withColumn("last_start", floor_timestamp("pane", slide)),
            ["card_id"],
            metrics["rows"] * windows_per_pane,
        )
        .withColumn("slides_back", F.explode(offsets))
        .withColumn(
            "window_start", F.col("last_start") - F.col("slides_back") * F.lit(slide)
        )
        .filter(F.col("pane") < window_start + F.lit(window))
        .groupBy(window_start.cast("date").alias("day"), "card_id", "window_start")
        .agg(
            F.sum("payments").alias("transaction_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


class TransactionStreamJob(DeduplicatingStreamJob):
    """Base job that incrementally processes the rows accepted by the warehouse's Transactions table."""

    def __init__(
        self,
        staged: DataFrame,
        columns: Sequence[str],
        destination: str,
        keep: Column | None = None,
    ):
        super().__init__(
            TRANSACTIONS.candidates(staged),
            [TRANSACTIONS.key],
            columns,
            destination,
            keep,
        )


class CleanTransactions(DeduplicatingStreamJob):
    """Clean, deduplicate and flag transactions using the rules profile. `cards` must be cleaned and static."""

    name = "clean_transactions"

    def __init__(
        self,
        staged: DataFrame,
        cards: DataFrame,
        destination: str,
        policy: Policy = DEFAULT_POLICY,
    ):
        complete_df = rules.RULES["transactions"].complete(staged)
        columns = [
            name
            for name in complete_df.columns
            if name not in ("id", *get_position_columns(staged))
        ]
        super().__init__(complete_df, ["id"], columns, destination)
        self.limits = checkpoint(cards.select("id", "limit_amount"))
        self.policy = policy
        self.table = AppendTable(self.spark, destination, self.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            rules.with_fraud_flags(batch_df, self.limits, self.policy), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


class FraudAlerts(TransactionStreamJob):
    """Emit one alert per flagged transaction, with the card's owner. `cards` and `users` are static final tables."""

    name = "fraud_alerts"

    def __init__(
        self,
        staged: DataFrame,
        cards: DataFrame,
        users: DataFrame,
        destination: str,
        policy: Policy = DEFAULT_POLICY,
    ):
        super().__init__(staged, list(TRANSACTIONS.columns())[1:], destination)
        self.cards = checkpoint(
            cards.select("CardID", "UserID", "CardNumber", "CreditLimit")
        )
        self.users = checkpoint(users.select("UserID", "FullName"))
        self.policy = policy
        self.table = AppendTable(self.spark, destination, self.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = fraudulent_transactions(
            batch_df, self.cards, self.users, self.policy
        ).select(
            F.col("TransactionID").alias("transaction_id"),
            F.col("FromCardID").alias("from_card_id"),
            F.col("FromUserID").alias("user_id"),
            F.col("TransactionAmount").alias("amount"),
            F.col("TransactionTimestamp").alias("created_at"),
            flag_reason().alias("reason"),
        )
        self.table.append(alerts, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class DailySummary(TransactionStreamJob):
    """Maintain the daily summary incrementally. There is no watermark, so late rows always update their day."""

    name = "daily_summary"

    def __init__(self, staged: DataFrame, destination: str):
        columns = ["TransactionAmount", "TransactionStatus", "TransactionTimestamp"]
        super().__init__(staged, columns, destination)
        self.table = UpsertTable(
            self.spark, destination, self.name, ["TransactionDate"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        accumulate(self.table, daily_transaction_summary(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop(BATCH_COLUMN)


class SplitPayments(TransactionStreamJob):
    """Alert when a card's payments are each within the threshold but their sliding-window total exceeds it."""

    name = "split_payments"

    def __init__(
        self,
        staged: DataFrame,
        destination: str,
        policy: Policy = DEFAULT_POLICY,
        window: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
    ):
        if not timedelta(0) < slide <= window:
            raise ValueError(
                "The slide must be positive and no longer than the window."
            )
        amount = F.col("TransactionAmount")
        within_threshold = (amount > 0) & (amount <= policy.amount_threshold)
        is_eligible = (
            has_status(COMPLETED) & F.col("FromCardID").isNotNull() & within_threshold
        )
        columns = ["FromCardID", "TransactionAmount", "TransactionTimestamp"]
        super().__init__(staged, columns, destination, is_eligible)
        self.policy = policy
        self.window, self.slide = window, slide
        keys = ["card_id", "window_start"]
        self.windows = UpsertTable(
            self.spark, destination, "payment_windows", ["day", *keys], sort_by="day"
        )
        self.alerts = UpsertTable(self.spark, destination, self.name, keys)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        accumulate(
            self.windows, window_totals(batch_df, self.window, self.slide), batch_id
        )
        # Totals only increase, so alerts are updated but never retracted.
        exceeds_threshold = (
            F.col("total_amount") - self.policy.amount_threshold > MONEY_TOLERANCE
        )
        self.alerts.upsert(
            self.windows.written_after(batch_id - 1)
            .filter(exceeds_threshold)
            .drop("day", BATCH_COLUMN),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop(BATCH_COLUMN)
