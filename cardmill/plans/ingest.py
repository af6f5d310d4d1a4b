"""Ingest delivered files into decoded tables and record an outcome per file. Bad files do not block other files."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.functions.times import timestamp_ntz_literal
from cardmill.operators.columns import typed_literal
from cardmill.sinks.audit import AuditSink
from cardmill.sinks.tables import replace_table
from cardmill.sources.column_map import ColumnMap, Feed
from cardmill.sources.decoding import Delivery, by_key, by_suffix
from cardmill.sources.landing import (
    EMPTY,
    MALFORMED,
    MISSING,
    READABLE,
    describe_file_error,
)
from cardmill.workspace import map_concurrently

# Maps each file state to the outcome label used by the rule-based jobs.
OUTCOMES = {
    READABLE: "Success",
    MISSING: "Download Error",
    MALFORMED: "CSV Parsing Error",
    EMPTY: "File is empty",
}
UNEXPECTED = "Unexpected Error"

# Maximum length of the `notes` column for the rule-based and map-driven jobs.
RULES_NOTES_WIDTH = 4000
GENERIC_NOTES_WIDTH = 500


@dataclass(frozen=True)
class IngestResult:
    """The persisted decoded tables by name (string-typed, in file order) and one outcome row per file."""

    tables: dict[str, DataFrame]
    outcomes: DataFrame


class IngestFailed(RuntimeError):
    """Raised when some table writes fail. The other tables are still written, and every file has an audit row."""


def rules_outcomes(
    inspected_df: DataFrame,
    as_of: datetime,
    failures: Mapping[str, Exception] | None = None,
) -> DataFrame:
    """Build file outcomes for the rule-based jobs. Empty files are not errors, and bad files have null counts.

    A readable file whose table is in `failures` keeps its counts and is reported as an unexpected error with that cause.
    """
    state = F.col("state")
    errors_by_table = typed_literal(
        {name: _format_error(error) for name, error in (failures or {}).items()},
        "map<string,string>",
    )
    write_error = F.when(
        state == READABLE, F.try_element_at(errors_by_table, "table_name")
    )
    outcome = F.when(write_error.isNotNull(), UNEXPECTED).otherwise(
        typed_literal(OUTCOMES, "map<string,string>")[state]
    )
    row_count = F.when(state == EMPTY, 0).otherwise(F.col("record_count"))
    return inspected_df.select(
        "file_id",
        "table_name",
        F.col("file_name").alias("source_file"),
        timestamp_ntz_literal(as_of).alias("retrieved_at"),
        row_count.alias("total_rows"),
        row_count.alias("processed_rows"),
        (state.isin(MISSING, MALFORMED) | write_error.isNotNull())
        .cast("bigint")
        .alias("errors"),
        outcome.alias("outcome"),
        F.substring(
            F.concat_ws(": ", outcome, describe_file_error(), write_error),
            1,
            RULES_NOTES_WIDTH,
        ).alias("notes"),
    )


def generic_outcomes(inspected_df: DataFrame, as_of: datetime) -> DataFrame:
    """Build file outcomes for the map-driven job. Any file that is not readable counts as an error."""
    return inspected_df.select(
        "file_id",
        "table_id",
        "table_name",
        F.col("file_name").alias("source_file"),
        timestamp_ntz_literal(as_of).alias("retrieved_at"),
        F.zeroifnull("record_count").alias("total_rows"),
        F.zeroifnull("record_count").alias("processed_rows"),
        (F.col("state") != READABLE).cast("bigint").alias("errors"),
        F.substring(
            F.coalesce(describe_file_error(), F.lit("loaded")), 1, GENERIC_NOTES_WIDTH
        ).alias("notes"),
    )


def ingest_tables(
    files_df: DataFrame,
    column_map: ColumnMap,
    destination: str,
    as_of: datetime,
    audit_sink: AuditSink | None = None,
    run_id: str | None = None,
) -> IngestResult:
    """Decode the six known extracts by suffix, write them, and record each file in `audit_sink` if provided.

    A table whose write fails keeps its existing rows and does not block the others. Its files are recorded as
    unexpected errors before `IngestFailed` is raised. With a `run_id`, the audit write is idempotent across
    interruptions and restarts; failed attempts are recorded separately, without the run ID.
    """
    feeds = {feed.table_name: feed for feed in column_map.known_feeds()}
    delivery = Delivery(files_df, list(feeds.values()), by_suffix)
    failures = {}

    def try_write_table(name: str) -> DataFrame | None:
        try:
            return replace_table(delivery.table(feeds[name]), destination, name)
        except InterruptedError:
            raise
        except Exception as error:
            failures[name] = error
            return None

    tables = map_concurrently(files_df.sparkSession, feeds, try_write_table)
    outcomes_df = rules_outcomes(delivery.files, as_of, failures)
    if audit_sink is not None:
        audit_sink.try_to_record(outcomes_df, None if failures else run_id)
    if failures:
        raise IngestFailed(f"Could not write {', '.join(sorted(failures))}.") from next(
            iter(failures.values())
        )
    return IngestResult(tables, outcomes_df)


def ingest_tables_generic(
    files_df: DataFrame, column_map: ColumnMap, destination: str, as_of: datetime
) -> IngestResult:
    """Decode every table in the column map by key and write it. Write failures propagate to the caller."""
    feeds = _feeds_by_storage_name(column_map.catalog_feeds())
    delivery = Delivery(files_df, list(feeds.values()), by_key)
    tables = map_concurrently(
        files_df.sparkSession,
        feeds,
        lambda name: replace_table(delivery.table(feeds[name]), destination, name),
    )
    return IngestResult(tables, generic_outcomes(delivery.files, as_of))


def _feeds_by_storage_name(feeds: Sequence[Feed]) -> dict[str, Feed]:
    """Key each feed by its table name, appending the table ID when the name is missing or not unique."""
    name_counts = Counter(feed.table_name for feed in feeds)

    def get_storage_name(feed: Feed) -> str:
        if feed.table_name and name_counts[feed.table_name] == 1:
            return feed.table_name
        return f"{feed.table_name or 'table'}_{feed.table_id}"

    return {get_storage_name(feed): feed for feed in feeds}


def _format_error(error: Exception) -> str:
    """Return the error's type and message, without the JVM stack trace."""
    return str(getattr(error, "java_exception", None) or repr(error))
