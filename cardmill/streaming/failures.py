"""Join failed transactions to their error logs as both streams arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning.warehouse import LOGS, TRANSACTIONS, has_status, is_error_log
from cardmill.operators.columns import union_all
from cardmill.operators.joins import lookup_join
from cardmill.policy import FAILED
from cardmill.sinks.tables import AppendTable, UpsertTable, build_date_filter
from cardmill.sources.tables import get_position_columns
from cardmill.streaming.state import DeduplicatingStreamJob


class FailedTransactionLogs(DeduplicatingStreamJob):
    """Append a row for each error log timestamped within [`failed_at - before`, `failed_at + after`] of its failure.

    Either side can arrive arbitrarily late, so no watermark can bound a stream-stream join, and Spark does not
    allow such a join after the deduplication. Both sides are therefore stored in a table, and a match is emitted by
    the batch in which its second side arrives. An index of the days in each batch is used to prune old batches.
    """

    name = "failed_transaction_logs"

    def __init__(
        self,
        transactions: DataFrame,
        logs: DataFrame,
        destination: str,
        before: timedelta = timedelta(minutes=5),
        after: timedelta = timedelta(hours=1),
    ):
        transaction_events = TRANSACTIONS.candidates(transactions).select(
            *get_position_columns(transactions),
            F.lit(False).alias("is_log"),
            F.col("TransactionID").alias("id"),
            F.col("TransactionID").alias("transaction_id"),
            F.col("TransactionTimestamp").alias("at"),
            F.lit(None).cast("string").alias("message"),
            has_status(FAILED).alias("wanted"),
        )
        log_events = LOGS.candidates(logs).select(
            *get_position_columns(logs),
            F.lit(True).alias("is_log"),
            F.col("LogEntryID").alias("id"),
            F.col("RelatedTransactionID").alias("transaction_id"),
            F.col("LogTimestamp").alias("at"),
            F.col("Message").alias("message"),
            is_error_log().alias("wanted"),
        )
        is_joinable = (
            F.col("wanted")
            & F.col("transaction_id").isNotNull()
            & F.col("at").isNotNull()
        )
        columns = ["transaction_id", "at", "message"]
        super().__init__(
            transaction_events.unionByName(log_events),
            ["is_log", "id"],
            columns,
            destination,
            is_joinable,
        )
        self.before, self.after = before, after
        self.events = AppendTable(self.spark, destination, "failure_events")
        self.event_days = UpsertTable(
            self.spark,
            destination,
            "failure_event_days",
            ["day", "batch"],
            sort_by="day",
        )
        self.table = AppendTable(self.spark, destination, self.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        dated_events = batch_df.withColumns(
            {"day": F.col("at").cast("date"), "batch": F.lit(batch_id)}
        )
        new_events = self.events.append(
            dated_events.sortWithinPartitions("day"), batch_id
        )
        self.event_days.upsert(new_events.select("day", "batch").distinct(), batch_id)
        matches = self._pairs(new_events, new_events)
        if batch_id > 0:
            history_filter = (F.col("batch") < batch_id) & self._near_in_time_to(
                new_events
            )
            batch_ids = (
                self.event_days.read()
                .filter(history_filter)
                .select(F.collect_set("batch"))
                .first()[0]
            )
            prior_events = self.events.read_as(new_events.schema, batch_ids).filter(
                history_filter
            )
            matches = union_all(
                [
                    matches,
                    self._pairs(new_events, prior_events),
                    self._pairs(prior_events, new_events),
                ]
            )
        self.table.append(matches, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _near_in_time_to(self, events: DataFrame) -> Column:
        """Build a filter that prunes the history to the days on which these events can have matches."""
        max_gap = F.lit(max(self.before, self.after))
        days = F.sequence(
            (F.col("at") - max_gap).cast("date"), (F.col("at") + max_gap).cast("date")
        )
        return build_date_filter(events.select(F.explode(days).alias("day")), "day")

    def _pairs(self, log_side: DataFrame, failure_side: DataFrame) -> DataFrame:
        is_log = F.col("is_log")
        failed_at = F.col("failed_at")
        failures = failure_side.filter(~is_log).select(
            "transaction_id", F.col("at").alias("failed_at")
        )
        return (
            lookup_join(log_side.filter(is_log), failures, "transaction_id", "inner")
            .filter(
                F.col("at").between(
                    failed_at - F.lit(self.before), failed_at + F.lit(self.after)
                )
            )
            .withColumnsRenamed({"id": "log_id", "at": "logged_at"})
            .select("log_id", "transaction_id", "failed_at", "logged_at", "message")
        )
