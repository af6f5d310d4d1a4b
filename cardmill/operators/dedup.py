"""Deduplication that keeps one row per key according to an explicit ordering.

Every deduplication here is a top-1 per key. Spark applies that limit in each map task before the shuffle, so
a hot key shuffles only one row per task rather than all of its duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[str | Column]


def first_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Order
) -> DataFrame:
    """Return the first row per key, sorted by `order`. Null is treated as a regular key value."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by `order`."""
    return first_per_key(df, keys, [F.desc(name) for name in order])


def key_all_null(df: DataFrame, key: str) -> Column:
    """Return a subquery that is true if `key` is null in every row. It stops at the first non-null key."""
    return ~df.filter(F.col(key).isNotNull()).exists()


def deduplicate_by_optional_key(
    df: DataFrame, key: str, position_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate like `first_per_key`, but keep all rows if `key` is null in every row.

    `position_cols` must uniquely identify a row.
    """
    fallback_key = F.when(key_all_null(df, key), F.struct(*position_cols))
    return first_per_key(
        df.withColumn("_alone", fallback_key), [key, "_alone"], position_cols
    ).drop("_alone")


def deduplicate_by_both_keys(
    df: DataFrame, key: str, other_key: str, position_cols: Sequence[str]
) -> DataFrame:
    """Keep rows that rank first both per `key` (by position) and per `other_key` (by `key`, then position).

    Both rankings cover all input rows, so computing them directly would need one window without a limit.
    Instead, the top row per `other_key` is unioned with the key and position of every row for a second
    top-1, which it survives only if no row with the same `key` has an earlier position.
    """
    candidates = first_per_key(df, [other_key], [key, *position_cols]).withColumn(
        "_rival", F.lit(False)
    )
    key_positions = df.select(key, *position_cols, F.lit(True).alias("_rival"))
    combined = candidates.unionByName(key_positions, allowMissingColumns=True)
    return (
        first_per_key(combined, [key], [*position_cols, "_rival"])
        .filter(~F.col("_rival"))
        .drop("_rival")
    )
