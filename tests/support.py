"""Helpers for building small test inputs and comparing results regardless of row order."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardmill.catalog import discover_queries
from cardmill.definitions import build_definition_sql
from cardmill.sources.tables import EXTRACT_COLUMNS, SCHEMAS

AS_OF = datetime(2024, 4, 10, 12)
TRAINING_CUTOFF = datetime(2024, 3, 1)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def staged(spark, extract, *rows, **defaults):
    """Create a staging DataFrame from partial row dicts and defaults, numbering rows in input order."""
    records = [{**defaults, **row} for row in rows]
    values = [
        (position, *map(row.get, EXTRACT_COLUMNS[extract]))
        for position, row in enumerate(records)
    ]
    return make_df(spark, SCHEMAS[f"stg_{extract}"], values)


def make_landed_files(spark, *files):
    """Create a `landing_files` DataFrame from (name, bytes) pairs, numbered from 1."""
    return make_df(
        spark,
        SCHEMAS["landing_files"],
        [(file_id, *file) for file_id, file in enumerate(files, 1)],
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


@contextmanager
def started_queries(request, spark, data_dir):
    """Run the queries for a module's selected tests concurrently and yield (columns, rows) futures keyed by name.

    Planning dominates the runtime of small queries, so this is much faster than running them sequentially.
    """

    def run(query):
        df = query(spark, data_dir)
        return df.columns, df.collect()

    queries = discover_queries()
    names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    )
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run, queries[name]) for name in names}


def run_sql(data_dir, sql):
    """Run SQL in DuckDB against the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in (*SCHEMAS, "documents"):
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def run_sql_definition(data_dir, name):
    """Run a SQL definition and return its rows as dicts."""
    columns, rows = run_sql(data_dir, build_definition_sql(name))
    return [dict(zip(columns, row)) for row in rows]


def assert_matches_definition(df, data_dir, name):
    columns, rows = run_sql(data_dir, build_definition_sql(name))
    assert df.columns == columns
    assert_same_rows(df, rows)


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, allowing for floating-point error due to summation order."""
    actual, expected = (
        _sort_rows(r.collect() if isinstance(r, DataFrame) else r)
        for r in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_rows(rows):
    def sort_key(row):
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [
            (not_null, type(value).__name__, value if not_null else 0)
            for not_null, value in non_floats
        ], [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)
