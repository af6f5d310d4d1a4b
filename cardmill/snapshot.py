"""Access to a data directory and the cleaned tables that the named queries use as input."""

import logging
import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cardmill.cleaning import rules, warehouse
from cardmill.sources.column_map import TABLE_IDS, ColumnMap, Feed
from cardmill.sources.decoding import DecodingRule, by_suffix, scan_feed
from cardmill.sources.tables import (
    DELIVERED_COLUMNS,
    EXTRACT_COLUMNS,
    read_as_stored,
    read_table,
    stream_table,
    table_exists,
)
from cardmill.workspace import new_temp_path

logger = logging.getLogger(__name__)

AS_OF_SETTING = "spark.cardmill.asOf"
DESTINATION_SETTING = "spark.cardmill.destination"
FILES_PER_BATCH_SETTING = "spark.cardmill.filesPerBatch"
NAMESPACE_SETTING = "spark.cardmill.namespace"
TRAINING_CUTOFF_SETTING = "spark.cardmill.trainingCutoff"
FORECAST_FROM_SETTING = "spark.cardmill.forecastFrom"
FORECAST_THROUGH_SETTING = "spark.cardmill.forecastThrough"

_application_defaults: dict[str, str] = {}


def use_defaults(settings: Mapping[str, str]) -> None:
    """Register fallback settings for named queries, for callers that do not create the Spark session themselves."""
    _application_defaults.update(settings)


class Snapshot:
    """The tables in a data directory. Derived tables are planned lazily and no data is cached."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def setting(self, key: str) -> str | None:
        """Return a session config value, falling back to the application default."""
        return self.spark.conf.get(key, None) or _application_defaults.get(key)

    def time_setting(self, key: str, default: datetime) -> datetime:
        """Parse a setting as an ISO date or timestamp, or return `default` if it is unset."""
        value = self.setting(key)
        return datetime.fromisoformat(value) if value else default

    @cached_property
    def as_of(self) -> datetime:
        """The run timestamp from `spark.cardmill.asOf`, defaulting to the current time."""
        return self.time_setting(AS_OF_SETTING, datetime.now())

    def destination(self, job_name: str) -> str:
        """Return a job's output path under `spark.cardmill.destination`, or a new shared temp path if it is unset."""
        if root := self.setting(DESTINATION_SETTING):
            return f"{root.rstrip('/')}/{job_name}"
        temp_path = new_temp_path(self.spark, job_name)
        logger.warning(
            "%s is not set, so this run replaces nothing and stores to %s.",
            DESTINATION_SETTING,
            temp_path,
        )
        return temp_path

    def namespace(self, destination: str) -> str:
        """Return the catalog namespace from `spark.cardmill.namespace`, or derive one from `destination`."""
        return (
            self.setting(NAMESPACE_SETTING)
            or f"warehouse_{uuid.uuid5(uuid.NAMESPACE_URL, destination).hex}"
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Stream an input table, reading up to `spark.cardmill.filesPerBatch` files per micro-batch if set."""
        files_per_batch = self.setting(FILES_PER_BATCH_SETTING)
        return stream_table(
            self.spark,
            self.data_dir,
            name,
            int(files_per_batch) if files_per_batch else None,
        )

    def has_staged(self, extract: str) -> bool:
        """Return whether the staged extract exists in the data directory."""
        return table_exists(self.spark, self.data_dir, f"stg_{extract}")

    def staged(self, extract: str) -> DataFrame:
        """Read a staged extract with its declared schema."""
        return self.table(f"stg_{extract}")

    def staging(self) -> dict[str, DataFrame]:
        """Read all staged extracts with their declared schemas."""
        return {extract: self.staged(extract) for extract in EXTRACT_COLUMNS}

    def as_staged(self, extract: str) -> DataFrame:
        """Read a staged extract with exactly its stored columns."""
        return read_as_stored(self.spark, self.data_dir, f"stg_{extract}")

    def cleaned(self, extract: str) -> DataFrame:
        """Clean an extract using the rules profile. If cards are not staged, transactions have no card limit."""
        cards_df = (
            self.cleaned("cards")
            if extract == "transactions" and self.has_staged("cards")
            else None
        )
        return rules.clean_table(extract, self.as_staged(extract), cards_df)

    def feed(self, table_name: str) -> Feed:
        """Return the feed for a known extract or for `limit_changes`."""
        return self.column_map.feed(TABLE_IDS[table_name], table_name)

    def delivered(self, table_name: str, rule: DecodingRule = by_suffix) -> DataFrame:
        """Parse a table's landing files into its declared columns, with all values as strings."""
        return scan_feed(
            self.files, self.feed(table_name), rule, DELIVERED_COLUMNS[table_name]
        )

    @cached_property
    def files(self) -> DataFrame:
        """The landing files."""
        return self.table("landing_files")

    @cached_property
    def column_map(self) -> ColumnMap:
        """The current column map."""
        return ColumnMap.from_table(self.spark, self.data_dir)

    @cached_property
    def users(self) -> DataFrame:
        """The warehouse's Users table."""
        return warehouse.final_users(self.staged("users"))

    @cached_property
    def cards(self) -> DataFrame:
        """The warehouse's Cards table."""
        return warehouse.final_cards(self.staged("cards"))

    @cached_property
    def movements(self) -> DataFrame:
        """The warehouse's Transactions table without fraud flags, which avoids the join to cards."""
        return warehouse.unique_transactions(self.staged("transactions"))

    @cached_property
    def transactions(self) -> DataFrame:
        """The warehouse's Transactions table."""
        return warehouse.with_fraud_flags(self.movements, self.cards)

    @cached_property
    def logs(self) -> DataFrame:
        """The warehouse's Logs table."""
        return warehouse.final_logs(self.staged("logs"))
