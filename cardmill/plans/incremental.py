"""Incrementally update the stored transactions and their daily summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.analytics.views import daily_transaction_summary
from cardmill.cleaning.warehouse import TRANSACTIONS, transaction_day
from cardmill.operators.dedup import last_per_key
from cardmill.sinks.tables import BATCH_COLUMN, UpsertTable, build_date_filter
from cardmill.sources.tables import get_position_columns
from cardmill.workspace import checkpoint, temporary_table

KEY, DAY = "TransactionID", "TransactionDate"


class TransactionLedger:
    """The transactions table and its daily summary for one destination.

    A merge writes only inserted and updated rows, each with its previous transaction date. The summary
    tracks the last merge batch it processed as a high-water mark, so after an interruption the dates that
    still need recomputing can be derived from the changed rows alone.
    """

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self._columns = list(TRANSACTIONS.columns())
        self._rows = UpsertTable(spark, destination, "Transactions", [KEY], sort_by=DAY)
        self._summary = UpsertTable(
            spark, destination, "DailyTransactionSummary", [DAY]
        )

    def start(self, transactions: DataFrame, summarize: bool = False) -> None:
        """Initialize the table from final transactions and optionally its summary, skipping either if it exists."""
        self._rows.upsert(
            self._for_storage(transactions, F.lit(None).cast("date")), batch=0
        )
        if summarize and not self._summary.exists():
            self.refresh_summary()

    def merge(self, records: DataFrame) -> None:
        """Upsert decoded records: the last valid record per id replaces the entire stored row or is inserted.

        A no-op merge writes no batch, so retrying after an interruption preserves the original merge actions.
        """
        values = F.struct(*self._columns[1:])
        latest = last_per_key(
            TRANSACTIONS.candidates(records), [KEY], get_position_columns(records)
        )
        with temporary_table(self.spark, latest.select(*self._columns)) as incoming:
            # A semi-join avoids shuffling the stored table when there are few incoming ids.
            existing = (
                self._rows.read()
                .join(incoming, KEY, "left_semi")
                .select(KEY, values.alias("stored"))
            )
            changed = incoming.join(existing, KEY, "left").filter(
                ~values.eqNullSafe(F.col("stored"))
            )
            upserts = self._for_storage(
                changed, F.col("stored.TransactionTimestamp").cast("date")
            )
            self._rows.upsert(upserts, skip_empty=True)

    def transactions(self) -> DataFrame:
        """Return the merged table, with each row's outcome in the last merge as `merge_action`."""
        last_merge_batch = max(self._rows.last_batch(), 1)
        action = (
            F.when(F.col(BATCH_COLUMN) != last_merge_batch, "unchanged")
            .when(F.col("PreviousDate").isNull(), "inserted")
            .otherwise("updated")
        )
        return self._rows.read().select(*self._columns, action.alias("merge_action"))

    def refresh_summary(self) -> None:
        """Recompute the dates affected by merges since the last refresh, or all dates on the first refresh."""
        summary_batch = self._summary.last_batch()
        latest_batch = self._rows.last_batch()
        if summary_batch < 0:
            self._summary.upsert(
                daily_transaction_summary(self._rows.read()), latest_batch
            )
        elif summary_batch < latest_batch:
            old_and_new_dates = F.explode(F.array(DAY, "PreviousDate")).alias(DAY)
            affected_dates = checkpoint(
                self._rows.written_after(summary_batch)
                .select(old_and_new_dates)
                .dropna()
                .distinct()
            )
            recomputed = daily_transaction_summary(
                self._rows.read().filter(build_date_filter(affected_dates, DAY))
            )
            # A date with no remaining transactions is stored as a zero-filled tombstone, which `summary` filters out.
            self._summary.upsert(
                affected_dates.join(recomputed, DAY, "left").fillna(0), latest_batch
            )

    def summary(self) -> DataFrame:
        """Return the stored daily summary; `rewritten` flags the dates replaced by the last refresh."""
        summary_df = self._summary.read().filter(F.col("TotalTransactions") > 0)
        return summary_df.withColumn(
            "rewritten", F.col(BATCH_COLUMN) == self._summary.last_batch()
        ).drop(BATCH_COLUMN)

    def _for_storage(self, transactions: DataFrame, previous_date: Column) -> DataFrame:
        return transactions.select(
            *self._columns,
            transaction_day().alias(DAY),
            previous_date.alias("PreviousDate")
        )
