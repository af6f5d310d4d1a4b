"""The column map: a JSON document that defines each table's name, source file and header-code-to-column mapping.

{"05": {"table": "reports", "file": "t05.csv", "columns": {"00": "id", "01": "report_type"}}}
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.sources.tables import read_table

# Extracts supported by the rule-based jobs, keyed by table id. Table `01` arrives as `t01.csv`.
KNOWN_TABLES = {
    "01": "users",
    "02": "cards",
    "03": "transactions",
    "04": "logs",
    "05": "reports",
    "07": "scheduled_payments",
}
TABLE_IDS = {name: table_id for table_id, name in KNOWN_TABLES.items()} | {
    "limit_changes": "08"
}


class InvalidColumnMap(ValueError):
    """Raised when the column map is invalid, before any data is read or written."""


@dataclass(frozen=True)
class Feed:
    """A table to ingest, with its source file name and its mapping from header codes to column names."""

    table_id: str
    table_name: str | None
    file_name: str | None
    codes: Mapping[str, str] = field(hash=False)

    @property
    def mapped_columns(self) -> list[str]:
        """The distinct column names, ordered by header code."""
        return list(
            dict.fromkeys(
                name for _, name in sorted(self.codes.items()) if name is not None
            )
        )


class ColumnMap:
    """A validated column map backed by DataFrames. Only the entries that a job needs are collected to the driver."""

    def __init__(self, json_df: DataFrame):
        """Parse and validate `json_df`, a single row with the JSON text in its `body` column."""
        entries_by_id = F.try_parse_json("body").try_cast("map<string,variant>")
        self._order = json_df.select(
            F.posexplode(F.json_object_keys("body")).alias("place", "table_id")
        )
        self._entries = json_df.select(
            F.explode(entries_by_id).alias("table_id", "entry")
        ).select(
            "table_id",
            F.try_variant_get("entry", "$.table", "string").alias("table_name"),
            F.try_variant_get("entry", "$.file", "string").alias("file_name"),
            F.try_variant_get("entry", "$.columns", "map<string,string>").alias(
                "codes"
            ),
        )
        self._listed = self._entries.filter(
            F.col("table_id").rlike(r"\A[0-9]+\z") & F.col("codes").isNotNull()
        )
        self._known_codes = self._codes_of(TABLE_IDS.values())
        if not self._known_codes and self._entries.isEmpty():
            raise InvalidColumnMap(
                "The column map must be a non-empty JSON object without repeated keys."
            )

    @classmethod
    def from_text(cls, spark: SparkSession, json_text: str) -> "ColumnMap":
        """Parse a column map from a JSON string."""
        return cls(
            spark.range(1, numPartitions=1).select(F.lit(json_text).alias("body"))
        )

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "ColumnMap":
        """Load a column map from a JSON file."""
        return cls(spark.read.text(path, wholetext=True).toDF("body"))

    @classmethod
    def from_table(
        cls, spark: SparkSession, data_dir: str, map_name: str = "current"
    ) -> "ColumnMap":
        """Load the named column map from a data directory's `column_map` table."""
        return cls(
            read_table(spark, data_dir, "column_map").filter(
                F.col("map_name") == map_name
            )
        )

    def codes(self) -> DataFrame:
        """Return every `table_id`, `code` and `column_name`, including entries excluded from the catalog."""
        return self._entries.select(
            "table_id", F.explode("codes").alias("code", "column_name")
        )

    def catalog(self) -> DataFrame:
        """Return the entries that define a table: those with an all-digit key and a `columns` object."""
        return self._listed.drop("codes")

    def catalog_feeds(self) -> list[Feed]:
        """Return one feed per catalog entry, in JSON key order."""
        entries = sorted(
            self._listed.join(self._order, "table_id").collect(),
            key=lambda entry: entry.place,
        )
        return [
            Feed(entry.table_id, entry.table_name, entry.file_name, entry.codes)
            for entry in entries
        ]

    def known_feeds(self) -> list[Feed]:
        """Return one feed per known extract, ignoring the table and file names in the map."""
        return [self.feed(table_id, name) for table_id, name in KNOWN_TABLES.items()]

    def feed(self, table_id: str, table_name: str) -> Feed:
        """Return the feed for `t<table_id>.csv`. If the map has no entry for it, its headers are left unmapped."""
        codes_by_table = (
            self._known_codes
            if table_id in TABLE_IDS.values()
            else self._codes_of([table_id])
        )
        return Feed(
            table_id, table_name, f"t{table_id}.csv", codes_by_table.get(table_id) or {}
        )

    def _codes_of(
        self, table_ids: Iterable[str]
    ) -> dict[str, Mapping[str, str] | None]:
        return dict(
            self._entries.filter(F.col("table_id").isin(*table_ids))
            .select("table_id", "codes")
            .collect()
        )
