"""Ingest delivered files as they land."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.readings import lenient_integer
from cardmill.operators.columns import union_all, add_missing_string_columns
from cardmill.plans.ingest import OUTCOMES, rules_outcomes
from cardmill.sinks.audit import FileAuditSink, is_failure
from cardmill.sinks.tables import AppendTable
from cardmill.sources.column_map import ColumnMap, Feed
from cardmill.sources.decoding import Delivery, by_suffix
from cardmill.sources.landing import EMPTY, READABLE
from cardmill.streaming.base import StreamJob
from cardmill.workspace import run_concurrently


class FileIngest(StreamJob):
    """Append each known file's decoded records to its table, and its outcome to the audit trail, exactly once.

    Audit rows are timestamped with `as_of`, which defaults to the processing time of their batch.
    """

    name = "file_ingest"

    def __init__(
        self,
        files: DataFrame,
        column_map: ColumnMap,
        destination: str,
        as_of: datetime | None = None,
    ):
        super().__init__(files, destination)
        self.feeds = column_map.known_feeds()
        self.as_of = as_of
        self.audit = FileAuditSink(self.spark, destination)

    def table(self, name: str) -> AppendTable:
        """Return the table that stores an extract's decoded records."""
        return AppendTable(self.spark, f"{self.destination}/decoded", name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        delivery = Delivery(batch_df, self.feeds, by_suffix)

        def append_feed(feed: Feed) -> None:
            self.table(feed.table_name).append(delivery.table(feed), batch_id)

        outcomes = rules_outcomes(delivery.files, self.as_of or datetime.now())
        run_concurrently(
            self.spark,
            partial(self.audit.record, outcomes, f"{self.name}_{batch_id}"),
            *(
                partial(append_feed, feed)
                for feed in self.feeds
                if delivery.has_records_for(feed)
            ),
        )

    def result(self) -> DataFrame:
        """Count files by outcome, stored rows and distinct ids for each table that received a file."""
        source_file = F.col("source_file")
        notes = F.col("notes")
        table_name = F.coalesce(
            *(
                F.when(source_file == feed.file_name, feed.table_name)
                for feed in self.feeds
            )
        )
        file_counts = (
            self.audit.read()
            .groupBy(table_name.alias("table_name"))
            .agg(
                F.count_if(notes.startswith(OUTCOMES[READABLE])).alias("loaded_files"),
                F.count_if(notes.startswith(OUTCOMES[EMPTY])).alias("empty_files"),
                F.count_if(is_failure()).alias("failed_files"),
            )
        )
        empty_df = self.spark.range(0).select(F.lit("").alias("table_name"), "id")
        existing_tables = [
            feed.table_name
            for feed in self.feeds
            if self.table(feed.table_name).exists()
        ]
        row_counts = (
            union_all([empty_df, *map(self._stored_ids, existing_tables)])
            .groupBy("table_name")
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_distinct("id").alias("distinct_ids"),
            )
        )
        return file_counts.join(row_counts, "table_name", "left").fillna(0)

    def _stored_ids(self, name: str) -> DataFrame:
        df = add_missing_string_columns(self.table(name).read(), ["id"])
        return df.select(
            F.lit(name).alias("table_name"), lenient_integer(F.col("id")).alias("id")
        )
