"""Raw archive that preserves delivered files byte for byte.

Files are stored as rows of a Parquet table to avoid file name collisions and the small files problem.
A file too large for one row is stored as blocks in a second table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators.joins import materialize_and_broadcast_if_small
from cardmill.sinks.tables import AppendTable, replace_table
from cardmill.sources.folder import read_large_file_blocks, filter_whole_files
from cardmill.sources.landing import MALFORMED, inspect_files

MANIFEST_COLUMNS = ["file_id", "file_name", "byte_count", "sha256"]

_BLOCKS = "archive_blocks"


def archive_raw(files_df: DataFrame, destination: str) -> DataFrame:
    """Archive any fetched files not yet archived, then write and return the full archive manifest.

    Files stored as blocks have no `sha256`, because a single task would have to hash the whole file.
    """
    manifest_df = _archive_new_files(
        filter_whole_files(files_df).filter(F.col("content").isNotNull()),
        destination,
        "archive",
    )
    manifest_df = manifest_df.select(*MANIFEST_COLUMNS)
    blocks_table = AppendTable(files_df.sparkSession, destination, _BLOCKS)
    new_files_df = (
        files_df.join(
            blocks_table.read().select("file_id").distinct(), "file_id", "left_anti"
        )
        if blocks_table.exists()
        else files_df
    )
    if (new_blocks_df := read_large_file_blocks(new_files_df)) is not None:
        file_names_df = materialize_and_broadcast_if_small(
            new_files_df.dropna(subset="location").select("file_id", "file_name"),
            F.octet_length("file_name"),
        )
        blocks_table.append(
            new_blocks_df.join(file_names_df, "file_id").withColumn(
                "byte_count", F.octet_length("content")
            )
        )
    if blocks_table.exists():
        file_sizes_df = (
            blocks_table.read()
            .groupBy("file_id", "file_name")
            .agg(F.sum("byte_count").alias("byte_count"))
        )
        manifest_df = manifest_df.unionByName(file_sizes_df, allowMissingColumns=True)
    return replace_table(manifest_df, destination, "archive_manifest")


def read_archived_blocks(spark: SparkSession, destination: str) -> DataFrame:
    """Read archived large files as input for `scan_blocks`. Each file is its `content` ordered by `block_id`."""
    return AppendTable(spark, destination, _BLOCKS).read()


def read_archived_files(spark: SparkSession, destination: str) -> DataFrame:
    """Read archived files in the ingest jobs' input schema, for recovery or replay."""
    return (
        AppendTable(spark, destination, "archive")
        .read()
        .select("file_id", "file_name", "content")
    )


def quarantine_malformed_files(files_df: DataFrame, destination: str) -> DataFrame:
    """Quarantine malformed CSV files and return each quarantined file's first bad record number and reason."""
    malformed_df = inspect_files(files_df).filter(F.col("state") == MALFORMED)
    error_columns = (
        F.col("fault_record").alias("record_no"),
        F.col("fault").alias("reason"),
    )
    quarantine_df = _archive_new_files(
        malformed_df.select("file_id", "file_name", "content", *error_columns),
        destination,
        "quarantine",
    )
    return quarantine_df.select(
        "file_id", "file_name", "record_no", "reason", "byte_count"
    )


def _archive_new_files(
    files_df: DataFrame, destination: str, table_name: str
) -> DataFrame:
    """Append files not already in the table, with their size and checksum, and return the full table."""
    table = AppendTable(files_df.sparkSession, destination, table_name)
    hashed_df = files_df.withColumns(
        {
            "byte_count": F.octet_length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
    )
    if not table.exists():
        return table.append(hashed_df)
    existing_df = (
        table.read()
        .select(*MANIFEST_COLUMNS)
        .join(files_df.select("file_id"), "file_id", "left_semi")
    )
    existing_df = materialize_and_broadcast_if_small(
        existing_df, F.octet_length("file_name") + F.octet_length("sha256")
    )
    table.append(hashed_df.join(existing_df, MANIFEST_COLUMNS, "left_anti"))
    return table.read()
