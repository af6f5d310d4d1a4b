"""Named queries that read the column map and the delivered files in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.snapshot import Snapshot
from cardmill.sources import decoding
from cardmill.sources.tables import EXTRACT_COLUMNS


def scan_column_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every code in the validated column map with its column name."""
    return Snapshot(spark, data_dir).column_map.codes()


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and files that the map-driven refresh ingests."""
    return Snapshot(spark, data_dir).column_map.catalog()


def decode_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivered header field with both decoding rules, to detect header drift before a load."""
    snapshot = Snapshot(spark, data_dir)
    return decoding.decode_headers(snapshot.files, snapshot.column_map.catalog_feeds())


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered log records as strings, preserving embedded quotes and line breaks."""
    return Snapshot(spark, data_dir).delivered("logs")


def scan_csv_any_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read names and emails from the delivered user files, decoding each as UTF-8 with a Latin-1 fallback."""
    snapshot = Snapshot(spark, data_dir)
    return decoding.scan_feed(
        snapshot.files,
        snapshot.feed("users"),
        decoding.by_suffix,
        ["id", "name", "email"],
        ["encoding"],
    )


def scan_large_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from log files that are stored as blocks of bytes because they are too large for one task."""
    snapshot = Snapshot(spark, data_dir)
    blocks = snapshot.table("log_file_blocks").withColumnRenamed("file_name", "file_id")
    records = decoding.scan_blocks(
        blocks, snapshot.feed("logs"), decoding.by_suffix, EXTRACT_COLUMNS["logs"]
    )
    return records.withColumnRenamed("file_id", "file_name")
