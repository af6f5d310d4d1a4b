"""Audit trail with one row per file per run, retained indefinitely in a file-based table or a database."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.functions.times import format_seconds
from cardmill.operators.ordered import with_row_numbers
from cardmill.sinks.commits import encode_folder_name, get_commit_label
from cardmill.sinks.csv import read_csv, write_csv
from cardmill.sinks.jdbc import Database, sql_text
from cardmill.sinks.tables import AppendTable, write_parquet
from cardmill.sources.tables import SCHEMAS
from cardmill.workspace import create_marker_file, list_folder

logger = logging.getLogger(__name__)

AUDIT_TABLE = "retrieveinfo"
AUDIT_LOG = "retrieveinfo_log"
AUDIT_KEY = "retrieve_id"
AUDIT_COLUMNS = (
    "source_file",
    "retrieved_at",
    "total_rows",
    "processed_rows",
    "errors",
    "notes",
)


def is_failure() -> Column:
    """Return a predicate matching audit rows for failed files. A null `errors` value counts as zero."""
    return F.zeroifnull("errors") > 0


class AuditSink(ABC):
    """Append-only audit table with atomic writes, created on the first write."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all audit rows."""

    @abstractmethod
    def highest_id(self) -> int | None:
        """Return the maximum id without a full table scan, or None if there are no rows."""

    @abstractmethod
    def has_run(self, run_id: str) -> bool:
        """Return whether the given run has been recorded."""

    @abstractmethod
    def _append(self, df: DataFrame, run_id: str | None) -> None:
        """Atomically append rows and mark their run as recorded. Their ids must exceed all existing ids."""

    def adopt(self, history_df: DataFrame) -> None:
        """Seed the table from an external audit table, preserving ids. Do nothing if it already has rows."""
        if self.highest_id() is None:
            self._append(history_df.select(AUDIT_KEY, *AUDIT_COLUMNS), None)

    def record(
        self,
        outcomes_df: DataFrame,
        run_id: str | None = None,
        order: Sequence[str] = ("file_id",),
    ) -> None:
        """Append a run's file outcomes, assigning the next sequential ids sorted by `order`.

        The write is idempotent when `run_id` is given, so a restarted run is recorded only once.
        """
        if run_id is None or not self.has_run(run_id):
            numbered_df = with_row_numbers(
                outcomes_df.select(*order, *AUDIT_COLUMNS), order, "place"
            )
            audit_id = (F.col("place") + (self.highest_id() or 0)).alias(AUDIT_KEY)
            self._append(numbered_df.select(audit_id, *AUDIT_COLUMNS), run_id)

    def try_to_record(
        self,
        outcomes_df: DataFrame,
        run_id: str | None = None,
        order: Sequence[str] = ("file_id",),
    ) -> None:
        """Call `record` and log errors instead of raising, for jobs that must continue if the table is unavailable."""
        try:
            self.record(outcomes_df, run_id, order)
        except Exception:
            logger.exception(
                "The audit table could not be written; this run's files are missing from it."
            )


class FileAuditSink(AuditSink):
    """Audit table stored as Parquet files under a destination path."""

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self._table = AppendTable(spark, destination, AUDIT_TABLE)
        self._commits = self._table.commits

    def read(self) -> DataFrame:
        return self._table.read_as(SCHEMAS[AUDIT_TABLE])

    def highest_id(self) -> int | None:
        for commit_number in reversed(range(self._commits.next_number())):
            commit_df = self.spark.read.schema(SCHEMAS[AUDIT_TABLE]).parquet(
                self._commits.find(commit_number)
            )
            if (max_id := commit_df.select(F.max(AUDIT_KEY)).first()[0]) is not None:
                return max_id
        return None

    def has_run(self, run_id: str) -> bool:
        attempts = list_folder(self.spark, self._attempts(run_id))
        return any(
            self._commits.find(get_commit_label(name)) == f"{self._commits.root}/{name}"
            for name in attempts
        )

    def _append(self, df: DataFrame, run_id: str | None) -> None:
        folder = self._commits.begin(self._commits.next_number())
        write_parquet(df, folder)
        if run_id is not None:
            create_marker_file(
                self.spark, f"{self._attempts(run_id)}/{folder.rpartition('/')[2]}"
            )
        self._commits.commit(folder)

    def _attempts(self, run_id: str) -> str:
        """Return the path where a run writes a marker for each folder before committing it."""
        return f"{self._commits.root}/_runs/{encode_folder_name(run_id)}"


class DatabaseAuditSink(AuditSink):
    """Audit table stored in a database and keyed by audit id. A second table tracks the recorded run ids."""

    _RUNS = f"{AUDIT_TABLE}_runs"

    def __init__(self, database: Database):
        self.database = database

    def read(self) -> DataFrame:
        return self.database.read(AUDIT_TABLE, AUDIT_KEY)

    def highest_id(self) -> int | None:
        return (
            self.database.value(f'MAX("{AUDIT_KEY}")', AUDIT_TABLE)
            if self.database.has(AUDIT_TABLE)
            else None
        )

    def has_run(self, run_id: str) -> bool:
        run_exists_sql = f'MAX(CASE WHEN "run" = {sql_text(run_id)} THEN 1 END)'
        return self.database.has(self._RUNS) and bool(
            self.database.value(run_exists_sql, self._RUNS)
        )

    def _append(self, df: DataFrame, run_id: str | None) -> None:
        with self.database.incoming(
            {AUDIT_TABLE: df}, {AUDIT_TABLE: [AUDIT_KEY]}
        ) as statements:
            if not self.database.has(self._RUNS):
                statements.append(
                    f'CREATE TABLE "{self._RUNS}" ("run" VARCHAR(255) NOT NULL PRIMARY KEY)'
                )
            if run_id is not None:
                statements.append(
                    f'INSERT INTO "{self._RUNS}" VALUES ({sql_text(run_id)})'
                )
            self.database.execute(statements)


def get_audit_sink(
    spark: SparkSession, destination: str, database: Database | None
) -> AuditSink:
    """Return a database audit sink if `database` is given, otherwise a file sink under `destination`."""
    return (
        DatabaseAuditSink(database) if database else FileAuditSink(spark, destination)
    )


def export_audit(audit_df: DataFrame, destination: str) -> DataFrame:
    """Overwrite the CSV audit log, omitting ids and error details, and read it back."""

    def replace_on_failure(value: object, failure_value: object) -> Column:
        return F.when(is_failure(), failure_value).otherwise(value)

    log_df = audit_df.select(
        "source_file",
        format_seconds(F.col("retrieved_at")).alias("retrieved_at"),
        replace_on_failure(F.col("total_rows"), 0).alias("total_rows"),
        replace_on_failure(F.col("processed_rows"), 0).alias("processed_rows"),
        is_failure().cast("bigint").alias("errors"),
        replace_on_failure("loaded", "error download").alias("notes"),
    )
    write_csv(log_df, destination, AUDIT_LOG)
    return read_csv(audit_df.sparkSession, destination, AUDIT_LOG, log_df.schema)
