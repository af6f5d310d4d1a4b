"""Load extracts delivered as one large CSV file each into the staging tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.sinks.tables import write_parquet
from cardmill.sources.column_map import ColumnMap, Feed
from cardmill.sources.decoding import scan_large_csv
from cardmill.sources.tables import FILE_POSITION
from cardmill.workspace import map_concurrently, list_folder


def stage_extracts(
    spark: SparkSession, source_dir: str, column_map: ColumnMap, data_dir: str
) -> dict[str, DataFrame]:
    """Write `stg_<table>.parquet` for each known extract found in `source_dir`; return the tables.

    The tables must not exist yet. If a file is unreadable, the others are staged before its error is raised.
    """

    def stage_feed(feed: Feed) -> DataFrame:
        extract_df = scan_large_csv(spark, f"{source_dir}/{feed.file_name}", feed)
        staging_df = extract_df.withColumnRenamed("record_no", "row_pos").drop(
            *FILE_POSITION
        )
        return write_parquet(staging_df, f"{data_dir}/stg_{feed.table_name}.parquet")

    delivered_files = list_folder(spark, source_dir)
    feeds = [
        feed for feed in column_map.known_feeds() if feed.file_name in delivered_files
    ]
    return {
        feed.table_name: df
        for feed, df in map_concurrently(spark, feeds, stage_feed).items()
    }
