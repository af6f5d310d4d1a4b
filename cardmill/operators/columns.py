"""Projection helpers for tables whose schema varies between deliveries."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.text import named

ColumnParser = Callable[[Column], Column]


def cast_existing_columns(
    df: DataFrame, parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    """Apply each parser to its column, skipping columns missing from the DataFrame."""
    return df.select(
        *(
            parsers[name](named(name)).alias(name) if name in parsers else named(name)
            for name in df.columns
        )
    )


def add_missing_string_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Add a null string column for each name missing from the DataFrame."""
    missing = [name for name in names if name not in df.columns]
    return (
        df.withColumns(dict.fromkeys(missing, F.lit(None).cast("string")))
        if missing
        else df
    )


def prevent_filter_pushdown(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Prevent downstream filters from re-evaluating these computed columns.

    Catalyst pushes a filter below a projection by inlining the projected expression, which doubles
    the cost of parsing. It cannot push the filter below a generator, even one that emits a single row.
    """
    other_columns = (named(name) for name in df.columns if name not in names)
    return df.select(
        *other_columns, F.inline(F.array(F.struct(*map(named, names))))
    ).select(*map(named, df.columns))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda inside `body` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def drop_missing_required(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any required column, ignoring columns missing from the DataFrame."""
    present = [name for name in required if name in df.columns]
    return (
        prevent_filter_pushdown(df, present).dropna(subset=present) if present else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(lambda left, right: left & right, conditions, F.lit(True))


def sort_key(names: Sequence[str]) -> Column:
    """Build a single sort key, using a struct only for multiple columns because structs are slower to aggregate."""
    return F.struct(*names) if names[1:] else F.col(names[0])


def typed_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of the given type, such as a small lookup table, sent to the JVM as one JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that emits one row per record. Values may be columns or literals.

    With aggregates as values, this produces several report rows from a single table scan.
    """
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))
