"""JDBC sink that overwrites database tables with explicit column types and key constraints.

Executors insert the rows in parallel; only the DDL runs on a single connection. JDBC converts timestamps
using the JVM's default time zone, so run the JVMs in UTC.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmill.operators.columns import explode_records
from cardmill.operators.constraints import ForeignKey
from cardmill.workspace import checkpoint, map_concurrently, resolve_hadoop_path

logger = logging.getLogger(__name__)

URL_SETTING = "spark.cardmill.jdbcUrl"
CONNECTIONS_SETTING = "spark.cardmill.jdbcConnections"
PROPERTY_SETTINGS = {
    "driver": "spark.cardmill.jdbcDriver",
    "user": "spark.cardmill.jdbcUser",
    "password": "spark.cardmill.jdbcPassword",
}

# SQL types by Spark type, the fallback type, and the widths of text columns used as keys or in comparisons.
DECLARED_TYPES = {
    "bigint": "BIGINT",
    "double": "FLOAT",
    "timestamp_ntz": "DATETIME2",
    "boolean": "BIT",
}
UNBOUNDED_TEXT = "NVARCHAR(MAX)"
TEXT_WIDTHS = {"card_number": 50, "CardNumber": 50}
COMPARED_TEXT_WIDTHS = {"CardStatus": 50, "TransactionStatus": 50}

# Dialect-specific type names, keyed by JDBC sub-protocol. Derby measures length in UTF-16 code units.
DIALECTS = {
    "derby": {
        "FLOAT": "DOUBLE",
        "DATETIME2": "TIMESTAMP",
        "BIT": "BOOLEAN",
        "NVARCHAR(50)": "VARCHAR(100)",
        "NVARCHAR(MAX)": "CLOB",
    },
    "postgresql": {
        "FLOAT": "DOUBLE PRECISION",
        "DATETIME2": "TIMESTAMP(6)",
        "BIT": "BOOLEAN",
        "NVARCHAR(50)": "VARCHAR(50)",
        "NVARCHAR(MAX)": "TEXT",
    },
}

# Maximum number of attempts to reload duplicated rows before the load fails.
MAX_REPAIRS = 2

# Summed in place of COUNT, which some databases limit to 32 bits.
_ONE = "CAST(1 AS BIGINT)"

# SQLSTATE prefixes for constraint violations: the standard class and Derby's code for orphaned rows.
_INTEGRITY_VIOLATION = ("23", "X0Y45")


def declared_types(df: DataFrame, keys: Sequence[str]) -> dict[str, str]:
    """Return each column's SQL type before dialect translation. Text is bounded only where it must be indexed."""
    bounded_types = {
        key: f"NVARCHAR({TEXT_WIDTHS[key]})" for key in keys if key in TEXT_WIDTHS
    }
    return {
        name: DECLARED_TYPES.get(dtype, UNBOUNDED_TEXT) for name, dtype in df.dtypes
    } | bounded_types


def sql_text(value: str) -> str:
    """Quote and escape a string as a standard SQL literal."""
    return "'" + value.replace("'", "''") + "'"


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


@dataclass(frozen=True)
class Database:
    """A JDBC database. `connections` limits the number of tasks that write to a table concurrently."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    rows_per_batch: int = 10_000

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Build a `Database` from the session config, or return None if `spark.cardmill.jdbcUrl` is unset."""
        url = spark.conf.get(URL_SETTING, None)
        properties = {
            name: value
            for name, key in PROPERTY_SETTINGS.items()
            if (value := spark.conf.get(key, None))
        }
        connections = int(spark.conf.get(CONNECTIONS_SETTING, None) or cls.connections)
        return cls(spark, url, properties, connections) if url else None

    @property
    def product(self) -> str:
        """The JDBC sub-protocol, such as `postgresql`."""
        return self.url.split(":")[1]

    @classmethod
    def embedded(cls, spark: SparkSession, db_dir: str) -> "Database":
        """Return an in-process Derby database. Requires local mode, as remote executors cannot access it."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"An embedded database needs a local session; on a cluster, set {URL_SETTING}."
            )
        file_system, path = resolve_hadoop_path(spark, db_dir)
        file_system.mkdirs(path)
        derby_home = urlparse(db_dir).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{derby_home}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{derby_home}/bank;create=true")

    def replace_tables(
        self,
        tables: Mapping[str, DataFrame],
        keys: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Drop, recreate and load each table. The first of its `keys` is the primary key; the rest are unique keys.

        If one table fails, the others are still loaded before its error is raised. Tables are loaded
        concurrently, but DDL runs one table at a time, because concurrent DDL deadlocks on the database catalog.
        """
        keys, failures = keys or {}, {}

        def try_step(
            step: Callable[[str, DataFrame, Sequence[str]], None], name: str
        ) -> None:
            try:
                if name not in failures:
                    step(name, tables[name], keys.get(name, ()))
            except Exception as error:
                logger.exception("Could not load table %s.", name)
                failures[name] = error

        for name in tables:
            try_step(self._recreate, name)
        map_concurrently(
            self.spark,
            tables,
            partial(try_step, lambda name, df, _: self.insert(name, df)),
        )
        for name in tables:
            try_step(
                self._declare_keys if keys.get(name) else self._confirm_count, name
            )
        if failures:
            raise next(iter(failures.values()))

    @contextmanager
    def incoming(
        self, tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]
    ) -> Iterator[list[str]]:
        """Load temporary staging tables and yield the SQL that appends them to their targets, creating any missing.

        Tasks commit independently, but readers see nothing until the caller runs the statements in one transaction.
        """
        staging = {name: f"{name}_{uuid.uuid4().hex[:12]}" for name in tables}
        try:
            self.replace_tables(
                {staging[n]: df for n, df in tables.items()},
                {staging[n]: keys[n] for n in tables},
            )
            yield [
                sql
                for name in tables
                for sql in self._addition(name, staging[name], tables[name], keys[name])
            ]
        finally:
            self.execute(
                [
                    f"DROP TABLE {_quote_identifier(table)}"
                    for table in staging.values()
                    if self.has(table)
                ]
            )

    def declare_foreign_keys(self, foreign_keys: Iterable[ForeignKey]) -> bool:
        """Add the foreign keys atomically. Return False, adding none, if an orphaned row violates any of them."""
        return self._try_constraints(map(foreign_key_declaration, foreign_keys))

    def type_name(self, sql_type: str) -> str:
        """Translate a SQL type to this database's dialect."""
        return DIALECTS.get(self.product, {}).get(sql_type, sql_type)

    def has(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        with self._transaction() as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            return (name,) in _fetch_distinct(result_set, "TABLE_NAME")

    def value(self, agg_expr: str, name: str) -> Any:
        """Evaluate an aggregate over a table in the database and return the scalar result."""
        return self._select(f"{agg_expr} AS answer", name).first()[0]

    def insert(self, name: str, df: DataFrame) -> None:
        """Append rows to a table. Each task commits its partition in one transaction."""
        writer = df.write.options(
            numPartitions=self.connections, batchsize=self.rows_per_batch
        )
        writer.jdbc(self.url, _quote_identifier(name), "append", dict(self.properties))

    def read(self, name: str, split_on: str | None = None) -> DataFrame:
        """Read a table, partitioning the read by ranges of the integer column `split_on` if given."""
        reader = self.spark.read.options(
            preferTimestampNTZ=True, fetchsize=self.rows_per_batch
        )
        if split_on is not None:
            column = _quote_identifier(split_on)
            low, high = self._select(
                f"MIN({column}) AS low, MAX({column}) AS high", name
            ).first()
            bounds = {"lowerBound": low or 0, "upperBound": high or 0}
            reader = reader.options(
                partitionColumn=split_on, numPartitions=self.connections, **bounds
            )
        return reader.jdbc(
            self.url, _quote_identifier(name), properties=dict(self.properties)
        )

    def column_counts(self, name: str, types: Mapping[str, str]) -> DataFrame:
        """Return one row per column with its declared type and the row and null counts computed in the database."""
        null_exprs = (
            f"SUM(CASE WHEN {_quote_identifier(column)} IS NULL THEN {_ONE} END) AS n{i}"
            for i, column in enumerate(types)
        )
        counts_df = self._select(
            ", ".join([f"SUM({_ONE}) AS total", *null_exprs]), name
        )
        column_stats = (
            {
                "table_name": name,
                "column_name": column,
                "declared_type": sql_type,
                "row_count": F.zeroifnull("total").cast("bigint"),
                "null_count": F.zeroifnull(f"n{index}").cast("bigint"),
            }
            for index, (column, sql_type) in enumerate(types.items())
        )
        return counts_df.select(explode_records(column_stats))

    def execute(self, statements: Iterable[str]) -> None:
        """Execute SQL statements in a single transaction."""
        with self._transaction() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            for sql in statements:
                jdbc_statement.executeUpdate(sql)

    def _select(self, columns: str, name: str) -> DataFrame:
        query = f"(SELECT {columns} FROM {_quote_identifier(name)}) summary"
        return self.spark.read.jdbc(self.url, query, properties=dict(self.properties))

    def _recreate(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        self.execute(
            [
                *self._statements_to_drop(name),
                self._creation(name, declared_types(df, keys), keys),
            ]
        )

    def _creation(
        self, name: str, types: Mapping[str, str], keys: Sequence[str]
    ) -> str:
        column_defs = ", ".join(
            f"{_quote_identifier(column)} {self.type_name(sql_type)}{' NOT NULL' if column in keys else ''}"
            for column, sql_type in types.items()
        )
        return f"CREATE TABLE {_quote_identifier(name)} ({column_defs})"

    def _addition(
        self, name: str, staging_table: str, df: DataFrame, keys: Sequence[str]
    ) -> list[str]:
        """Build the statements that copy a staging table into its target, creating the target if needed.

        Text columns that views compare are cast to a bounded width, which some databases require.
        """
        bounded_types = {
            column: f"NVARCHAR({width})"
            for column, width in COMPARED_TEXT_WIDTHS.items()
            if column in df.columns
        }
        select_list = ", ".join(
            (
                f"CAST({_quote_identifier(column)} AS {self.type_name(bounded_types[column])})"
                if column in bounded_types
                else _quote_identifier(column)
            )
            for column in df.columns
        )
        columns = ", ".join(map(_quote_identifier, df.columns))
        insert_sql = f"INSERT INTO {_quote_identifier(name)} ({columns}) SELECT {select_list} FROM {_quote_identifier(staging_table)}"
        if self.has(name):
            return [insert_sql]
        return [
            self._creation(name, declared_types(df, keys) | bounded_types, keys),
            *_key_declarations(name, keys),
            insert_sql,
        ]

    def _declare_keys(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Add key constraints after the load, so that each index is built with a single sort.

        Adding them last also lets a task succeed if it is retried after committing because its executor was lost.
        The duplicates it inserted then violate the primary key here, and are deleted and reloaded.
        """
        constraints = _key_declarations(name, keys)
        for _ in range(MAX_REPAIRS):
            if self._try_constraints(constraints):
                return
            self._reload_repeated(name, df, keys[0])
        self.execute(constraints)

    def _confirm_count(self, name: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Validate the row count and reload the table on a mismatch.

        Without a key, the count is the only way to detect duplicates from retried tasks.
        """
        expected_count, retries = df.count(), 0
        while (self.value(f"SUM({_ONE})", name) or 0) != expected_count:
            retries += 1
            if retries > MAX_REPAIRS:
                raise RuntimeError(
                    f"Table {name} does not hold the {expected_count} rows that were loaded."
                )
            self._recreate(name, df, keys)
            self.insert(name, df)

    def _try_constraints(self, statements: Iterable[str]) -> bool:
        try:
            self.execute(statements)
        except Py4JJavaError as error:
            cause = error.java_exception
            if "getSQLState" in dir(cause) and (cause.getSQLState() or "").startswith(
                _INTEGRITY_VIOLATION
            ):
                return False
            raise
        return True

    def _reload_repeated(self, name: str, df: DataFrame, key: str) -> None:
        table = _quote_identifier(name)
        column = _quote_identifier(key)
        duplicate_keys_sql = (
            f"SELECT {column} FROM {table} GROUP BY {column} HAVING COUNT(*) > 1"
        )
        self.execute([f"DELETE FROM {table} WHERE {column} IN ({duplicate_keys_sql})"])
        self.insert(
            name,
            checkpoint(df.join(self.read(name, key).select(key), key, "left_anti")),
        )

    def _statements_to_drop(self, name: str) -> list[str]:
        """Build the statements that drop the foreign keys referencing a table, then the table, if it exists."""
        if not self.has(name):
            return []
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            foreign_keys = _fetch_distinct(
                metadata.getExportedKeys(None, schema, name), "FKTABLE_NAME", "FK_NAME"
            )
        drop_constraints = (
            f"ALTER TABLE {_quote_identifier(child)} DROP CONSTRAINT {_quote_identifier(key)}"
            for child, key in foreign_keys
        )
        return [*drop_constraints, f"DROP TABLE {_quote_identifier(name)}"]

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        if driver := self.properties.get("driver"):
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver
            )
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


def foreign_key_declaration(key: ForeignKey) -> str:
    """Build the ALTER TABLE statement that adds a foreign key."""
    return (
        f"ALTER TABLE {_quote_identifier(key.table)} ADD CONSTRAINT {_quote_identifier(key.name)} "
        f"FOREIGN KEY ({_quote_identifier(key.column)}) REFERENCES {_quote_identifier(key.parent)} ({_quote_identifier(key.parent_column)})"
    )


def _key_declarations(name: str, keys: Sequence[str]) -> list[str]:
    constraints = [
        (f"PK_{name}", "PRIMARY KEY"),
        *((f"UQ_{name}_{key}", "UNIQUE") for key in keys[1:]),
    ]
    return [
        f"ALTER TABLE {_quote_identifier(name)} ADD CONSTRAINT {_quote_identifier(constraint_name)} {constraint_type} ({_quote_identifier(key)})"
        for key, (constraint_name, constraint_type) in zip(keys, constraints)
    ]


def _fetch_distinct(result_set: Any, *columns: str) -> list[tuple[str, ...]]:
    """Return the sorted, distinct values of the given string columns in a JDBC metadata result set."""
    distinct_rows = set()
    with closing(result_set):
        while result_set.next():
            distinct_rows.add(tuple(result_set.getString(column) for column in columns))
    return sorted(distinct_rows)
