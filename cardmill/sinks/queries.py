"""Named queries that read from a data directory, write to a sink and return the written output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.sinks import archive, audit
from cardmill.sinks.csv import read_csv, write_csv
from cardmill.snapshot import Snapshot
from cardmill.workspace import checkpoint


def archive_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw bytes of every landing file and return the manifest."""
    snapshot = Snapshot(spark, data_dir)
    return archive.archive_raw(snapshot.files, snapshot.destination("archive_raw"))


def quarantine_malformed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV files and report the location of the first error in each."""
    snapshot = Snapshot(spark, data_dir)
    return archive.quarantine_malformed_files(
        snapshot.files, snapshot.destination("quarantine_malformed_files")
    )


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit trail as a plain CSV log and return the log."""
    snapshot = Snapshot(spark, data_dir)
    return audit.export_audit(
        snapshot.table("retrieveinfo"), snapshot.destination("export_audit")
    )


def write_cleaned_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned logs as CSV and read them back, with `created_at` as both a timestamp and raw text."""
    snapshot = Snapshot(spark, data_dir)
    logs_df = checkpoint(snapshot.cleaned("logs"))
    destination = snapshot.destination("write_cleaned_csv")
    write_csv(logs_df, destination, "logs", skip_empty=True)
    read_schema = logs_df.withColumn(
        "created_at", F.col("created_at").cast("string")
    ).schema
    return read_csv(spark, destination, "logs", read_schema).select(
        "id",
        "transaction_id",
        "log_message",
        F.col("created_at").cast("timestamp_ntz"),
        F.col("created_at").alias("created_at_text"),
        "log_level",
    )
