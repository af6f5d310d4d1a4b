"""Skew-aware window functions over ordered groups of any size.

A plain window processes a whole group in one task, which suits most groups and costs one shuffle. Oversized groups
are detected by counting rows per hash bucket of the group key. Only those buckets are range-partitioned on the group
and order columns, so each group spans as many partitions (*slices*) as it needs, regardless of its distribution.
Each slice is windowed independently and then adjusted by the value carried forward from earlier slices. Only the
last group of a slice can continue into the next, so there is one carry value per slice, regardless of table size.

The order columns must uniquely identify each row within its group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardmill.operators.columns import all_of
from cardmill.workspace import checkpoint, checkpoint_with_metrics

# A group is skewed if its row count exceeds both this and twice the average rows per shuffle partition.
SMALL_GROUP = 10_000
# Maximum number of hash buckets for skew detection, which bounds the counts that are shuffled and collected.
NUM_BUCKETS = 1 << 16

_SLICE = "_slice"


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a column per entry in `totals` with the group's running sum of non-null values, including the current row."""

    def apply_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df.withColumns(
            {
                name: F.sum(value).over(_cumulative_window(partition_cols, order))
                for name, value in totals.items()
            }
        )

    def apply_carry(df: DataFrame) -> DataFrame:
        carry = F.struct(
            *(
                F.sum(name).over(_cumulative_window(keys, [_SLICE])).alias(name)
                for name in totals
            )
        )
        adjusted = {
            name: F.col(name) + F.zeroifnull(F.col("_carry")[name]) for name in totals
        }
        return (
            _with_carry_forward(df, keys, order, list(totals), carry)
            .withColumns(adjusted)
            .drop("_carry")
        )

    return _apply_skew_aware_window(rows, keys, order, apply_window, apply_carry)


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column `name` with the last non-null `value` from the group's preceding rows, or null if there is none."""

    def apply_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        preceding_window = _cumulative_window(partition_cols, order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumn(name, F.last(value, True).over(preceding_window))

    def apply_carry(df: DataFrame) -> DataFrame:
        df = df.withColumn("_latest", F.coalesce(value, name))
        df = _with_carry_forward(
            df,
            keys,
            order,
            ["_latest"],
            F.last("_latest", True).over(_cumulative_window(keys, [_SLICE])),
        )
        return df.withColumn(name, F.coalesce(name, "_carry")).drop("_latest", "_carry")

    return _apply_skew_aware_window(rows, keys, order, apply_window, apply_carry)


def with_row_numbers(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add consecutive row numbers from 1, sorted by `order`. Large inputs are numbered in parallel."""
    return with_running_totals(rows, [], order, {name: F.lit(1)})


def _cumulative_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _apply_skew_aware_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    apply_window: Callable[[DataFrame, Sequence[str]], DataFrame],
    apply_carry: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Window regular groups directly; window skewed groups per slice and adjust them with `apply_carry`."""
    rows, metrics = checkpoint_with_metrics(rows, rows=F.count("*"))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = max(
        SMALL_GROUP, 2 * metrics["rows"] // min(num_partitions, NUM_BUCKETS)
    )
    if metrics["rows"] <= skew_threshold:
        return apply_window(rows, keys)
    bucket = F.pmod(
        F.xxhash64(F.lit(0), *keys), F.lit(min(16 * num_partitions, NUM_BUCKETS))
    ).alias("lane")
    hot_buckets = [
        row.lane
        for row in rows.groupBy(bucket)
        .count()
        .filter(F.col("count") > skew_threshold)
        .collect()
    ]
    if not hot_buckets:
        return apply_window(rows, keys)
    sliced = rows.filter(bucket.isin(hot_buckets)).repartitionByRange(*keys, *order)
    # Range bounds are sampled, so the slices must be checkpointed before they are read twice.
    windowed_slices = checkpoint(
        apply_window(sliced.withColumn(_SLICE, F.spark_partition_id()), [_SLICE, *keys])
    )
    return apply_window(rows.filter(~bucket.isin(hot_buckets)), keys).unionByName(
        apply_carry(windowed_slices)
    )


def _with_carry_forward(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    carry: Column,
) -> DataFrame:
    """Evaluate `carry` over the last row of each slice and join it to the same group's rows in the next slice."""
    last_row = F.max_by(F.struct(*keys, *value_cols), F.struct(*keys, *order))
    last_per_slice = (
        df.groupBy(_SLICE).agg(last_row.alias("tail")).select(_SLICE, "tail.*")
    )
    carry_df = last_per_slice.select(
        F.lead(_SLICE).over(Window.orderBy(_SLICE)).alias(f"_to{_SLICE}"),
        *(F.col(key).alias(f"_to{key}") for key in keys),
        carry.alias("_carry"),
    )
    join_keys = {name: f"_to{name}" for name in (_SLICE, *keys)}
    join_condition = all_of(
        F.col(name).eqNullSafe(F.col(target)) for name, target in join_keys.items()
    )
    # At most one row per shuffle partition, so the broadcast does not grow with the data.
    return df.join(F.broadcast(carry_df), join_condition, "left").drop(
        _SLICE, *join_keys.values()
    )
