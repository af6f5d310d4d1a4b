"""Detect delivery issues that leave every file readable and therefore never appear in the audit trail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.operators.joins import lookup_join
from cardmill.sources.column_map import Feed
from cardmill.sources.decoding import by_key, by_suffix, inspect_feeds
from cardmill.sources.landing import READABLE, inspect_files
from cardmill.workspace import checkpoint


def repeated_deliveries(files_df: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's name and content, with their `state` and reloaded record count."""
    digests_df = checkpoint(
        inspect_files(files_df.filter(F.octet_length("content") > 0)).select(
            "file_id",
            "file_name",
            "state",
            F.zeroifnull("record_count").alias("record_count"),
            F.octet_length("content").cast("bigint").alias("byte_count"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    first_seen_df = digests_df.groupBy("file_name", "digest").agg(
        F.min("file_id").alias("first_file_id")
    )
    joined_df = lookup_join(digests_df, first_seen_df, ["file_name", "digest"], "inner")
    return joined_df.filter(F.col("file_id") > F.col("first_file_id")).drop("digest")


def header_drift(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """For each mapped column and decoding rule, count the readable files and records where no header matches."""
    decoding_rules = {"by_suffix": by_suffix, "by_key": by_key}
    mapped_columns_df = (
        inspect_feeds(files_df, feeds)
        .filter(F.col("state") == READABLE)
        .withColumns(
            {name: F.transform("header", rule) for name, rule in decoding_rules.items()}
        )
        .withColumn("column_name", F.explode(F.array_distinct(F.map_values("codes"))))
    )
    aggregations = [F.count("*").alias("files"), F.sum("record_count").alias("records")]
    for name in decoding_rules:
        is_missing = ~F.array_contains(name, F.col("column_name"))
        aggregations += [
            F.count_if(is_missing).alias(f"files_lost_{name}"),
            F.sum(F.when(is_missing, F.col("record_count")).otherwise(0)).alias(
                f"records_lost_{name}"
            ),
        ]
    return mapped_columns_df.groupBy("table_id", "table_name", "column_name").agg(
        *aggregations
    )
