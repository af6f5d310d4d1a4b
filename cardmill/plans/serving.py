"""Serve the warehouse from a catalog or database so other sessions can query its tables and views by name.

The views are not materialized, so they reflect every publish. The VIP view's lookback window is relative to query
time unless a fixed clock is set. Publishing is atomic across all tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardmill.analytics.views import BLOCKED_REASON, VIEW_NAMES
from cardmill.cleaning.warehouse import FINAL_TABLES
from cardmill.functions.text import quoted
from cardmill.operators.constraints import ForeignKey
from cardmill.policy import COMPLETED, FAILED, Policy
from cardmill.quality.keys import WAREHOUSE_KEYS, WAREHOUSE_ROW_RULES
from cardmill.sinks.jdbc import Database, foreign_key_declaration, sql_text
from cardmill.sinks.tables import COMPACT_CODEC, OverwriteTable
from cardmill.sources.tables import as_staging
from cardmill.workspace import checkpoint, map_concurrently

CLOCK_TABLE = "warehouse_clock"

# Per-dialect SQL for boolean true, the current local time, a timestamp literal and subtracting days.
_STANDARD_SQL = {
    "true": "TRUE",
    "now": "LOCALTIMESTAMP",
    "time": "CAST('{}' AS TIMESTAMP)",
    "earlier": "{time} - INTERVAL '{days}' DAY",
}
_SQL_DIALECTS = {
    "spark": _STANDARD_SQL
    | {"now": "localtimestamp()", "time": "CAST('{}' AS TIMESTAMP_NTZ)"},
    "derby": _STANDARD_SQL
    | {
        "now": "CURRENT_TIMESTAMP",
        "earlier": "{{fn TIMESTAMPADD(SQL_TSI_DAY, -{days}, {time})}}",
    },
    "sqlserver": {
        "true": "1",
        "now": "SYSDATETIME()",
        "time": "CAST('{}' AS DATETIME2)",
        "earlier": "DATEADD(day, -{days}, {time})",
    },
}


class ServingBackend(ABC):
    """Base class for backends that expose staging tables, final tables and views by name."""

    @abstractmethod
    def stage(self, extracts: Mapping[str, DataFrame]) -> None:
        """Write each extract to `stg_<name>`, replacing any existing table."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read a table or view by name."""

    @abstractmethod
    def publish(self, release_dir: str, policy: Policy) -> None:
        """Publish the final tables in `release_dir` and define the views over them."""

    @abstractmethod
    def set_clock(self, as_of: datetime | None) -> None:
        """Evaluate the views as of a fixed time, or at query time if `as_of` is None."""

    def staging(self) -> dict[str, DataFrame]:
        """Read the four staging tables, which may be typed. Without the optional `row_pos`, deduplication is nondeterministic."""
        return {
            table.extract: as_staging(self.read(f"stg_{table.extract}"))
            for table in FINAL_TABLES.values()
        }


class CatalogBackend(ServingBackend):
    """Backend for a session catalog namespace, created if missing. Staging data is stored under `destination`.

    One view unions the four tables of the current release, and each table is exposed as a filtered view over it.
    Altering that single view publishes all tables atomically, and Spark prunes the other three from each query plan.
    """

    _RELEASE = "current_release"

    def __init__(self, spark: SparkSession, name: str, destination: str):
        self.spark = spark
        self.name = name
        self.destination = destination
        self._prefix = "".join(f"{quoted(part)}." for part in name.split("."))
        location = f"{destination}/catalog".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._prefix[:-1]} LOCATION '{location}'"
        )

    def stage(self, extracts: Mapping[str, DataFrame]) -> None:
        def stage_extract(extract_name: str) -> None:
            table = OverwriteTable(
                self.spark, f"{self.destination}/staging", extract_name
            )
            table.replace(extracts[extract_name], COMPACT_CODEC)
            self._define(
                f"stg_{extract_name}",
                f"SELECT * FROM parquet.{quoted(table.commits.latest())}",
            )

        map_concurrently(self.spark, extracts, stage_extract)

    def qualified(self, name: str) -> str:
        """Return the fully qualified name of a table or view, usable from any session."""
        return self._prefix + quoted(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def publish(self, release_dir: str, policy: Policy) -> None:
        def build_union_branch(name: str) -> str:
            columns = ", ".join(
                f"{'struct(*)' if other == name else 'NULL'} AS {other}"
                for other in FINAL_TABLES
            )
            return f"SELECT '{name}' AS table_name, {columns} FROM parquet.{quoted(f'{release_dir}/{name}')}"

        self._define(
            self._RELEASE, " UNION ALL ".join(map(build_union_branch, FINAL_TABLES))
        )
        for name in FINAL_TABLES:
            self._define(
                name,
                f"SELECT {name}.* FROM {self.qualified(self._RELEASE)} WHERE table_name = '{name}'",
            )
        if not self.spark.catalog.tableExists(self.qualified(CLOCK_TABLE)):
            self.set_clock(None)
        for name, query in view_definitions("spark", policy, self._prefix).items():
            self._define(name, query.replace('"', "`"))

    def set_clock(self, as_of: datetime | None) -> None:
        self._define(
            CLOCK_TABLE,
            f"SELECT CAST({_time_literal('spark', as_of)} AS TIMESTAMP_NTZ) AS set_to",
        )

    def _define(self, name: str, query: str) -> None:
        """Create or alter a view. ALTER keeps the view available, whereas CREATE OR REPLACE drops it first."""
        view_name = self.qualified(name)
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(view_name) else 'CREATE'} VIEW {view_name} AS {query}"
        )


class DatabaseBackend(ServingBackend):
    """Backend for a relational database. The final tables have key constraints and are reloaded in one transaction."""

    def __init__(self, database: Database):
        self.database = database

    def stage(self, extracts: Mapping[str, DataFrame]) -> None:
        self.database.replace_tables(
            {f"stg_{extract_name}": df for extract_name, df in extracts.items()}
        )

    def read(self, name: str) -> DataFrame:
        integer_columns = [
            column
            for column, dtype in self.database.read(name).dtypes
            if dtype in ("int", "bigint")
        ]
        return self.database.read(name, split_on=next(iter(integer_columns), None))

    def staging(self) -> dict[str, DataFrame]:
        """Read and checkpoint the staging tables, since a cleaner may scan one twice and the source could change."""
        tables = super().staging()
        return map_concurrently(
            self.database.spark, tables, lambda name: checkpoint(tables[name])
        )

    def publish(self, release_dir: str, policy: Policy) -> None:
        database = self.database
        tables = {
            name: database.spark.read.parquet(f"{release_dir}/{name}")
            for name in FINAL_TABLES
        }
        key_columns = {
            name: [key.column for key in WAREHOUSE_KEYS if key.table == name]
            for name in tables
        }
        existing_tables = [name for name in tables if database.has(name)]
        new_foreign_keys = [
            rule
            for rule in WAREHOUSE_ROW_RULES
            if isinstance(rule, ForeignKey) and rule.table not in existing_tables
        ]
        views = view_definitions(database.product, policy)
        with database.incoming(tables, key_columns) as load_statements:
            database.execute(
                [
                    *(f'DROP VIEW "{name}"' for name in views if database.has(name)),
                    *(f'DELETE FROM "{name}"' for name in reversed(existing_tables)),
                    *load_statements,
                    *map(foreign_key_declaration, new_foreign_keys),
                    *self._clock_creation(),
                    *(
                        f'CREATE VIEW "{name}" AS {query}'
                        for name, query in views.items()
                    ),
                ]
            )

    def set_clock(self, as_of: datetime | None) -> None:
        update_sql = f'UPDATE "{CLOCK_TABLE}" SET "set_to" = {_time_literal(self.database.product, as_of)}'
        self.database.execute([*self._clock_creation(), update_sql])

    def _clock_creation(self) -> list[str]:
        if self.database.has(CLOCK_TABLE):
            return []
        column_ddl = f'"set_to" {self.database.type_name("DATETIME2")}'
        return [
            f'CREATE TABLE "{CLOCK_TABLE}" ({column_ddl})',
            f'INSERT INTO "{CLOCK_TABLE}" VALUES (NULL)',
        ]


def view_definitions(engine: str, policy: Policy, prefix: str = "") -> dict[str, str]:
    """Render the four views as standard SQL for `spark` or a JDBC subprotocol, prepending `prefix` to table names."""
    dialect = _SQL_DIALECTS.get(engine, _STANDARD_SQL)
    as_of_sql = f'COALESCE((SELECT MAX("set_to") FROM {prefix}"{CLOCK_TABLE}"), {dialect["now"]})'
    template_params = {
        "policy": policy,
        "prefix": prefix,
        "true": dialect["true"],
        "lookback_start": dialect["earlier"].format(
            time=as_of_sql, days=policy.lookback_days
        ),
        "completed": sql_text(COMPLETED),
        "failed": sql_text(FAILED),
        "blocked_statuses": ", ".join(map(sql_text, policy.blocked_statuses)),
        "blocked_reason": sql_text(BLOCKED_REASON),
    }
    template_dir = Path(__file__).parent / "served_views"
    return {
        name: (template_dir / f"{name}.sql")
        .read_text(encoding="utf-8")
        .format(**template_params)
        for name in VIEW_NAMES
    }


def _time_literal(engine: str, timestamp: datetime | None) -> str:
    template = _SQL_DIALECTS.get(engine, _STANDARD_SQL)["time"]
    return (
        "NULL"
        if timestamp is None
        else template.format(timestamp.replace(tzinfo=None).isoformat(sep=" "))
    )
