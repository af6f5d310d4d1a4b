"""Equi-joins that stay eligible for adaptive query execution (AQE) skew handling, and size-checked broadcasts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.workspace import checkpoint, checkpoint_with_metrics

# Broadcast threshold. Larger tables fall back to a shuffle join, with the same result.
BROADCAST_BYTES = 64 << 20
# Approximate size of a row with a few numeric columns in a broadcast hash table.
ROW_BYTES = 64
# Maximum number of 64-bit words in a Bloom filter, so it can be broadcast regardless of the key count.
SIEVE_WORDS = BROADCAST_BYTES // ROW_BYTES


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join `rows` to `table`, adding the non-key columns of `table`. Null keys never match.

    `on` names the join keys, or maps each join key in `rows` to its name in `table`.

    No broadcast hint is set: Spark broadcasts a side that is small at runtime and shuffles otherwise.
    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning, so a table just deduplicated on the join key would disable the
    split. Joining on computed copies of the keys, which are then dropped, satisfies both conditions.
    """
    left_keys = [on] if isinstance(on, str) else list(on)
    right_keys = list(on.values()) if isinstance(on, Mapping) else left_keys
    join_keys = [f"_key{index}" for index in range(len(left_keys))]

    def with_join_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return df.withColumns(
            {join_key: F.greatest(key, key) for join_key, key in zip(join_keys, keys)}
        )

    right = with_join_keys(table, right_keys).drop(*right_keys)
    return with_join_keys(rows, left_keys).join(right, join_keys, how).drop(*join_keys)


def broadcast_if_small(table: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint to `table` if `size_in_bytes` is within the broadcast threshold."""
    return F.broadcast(table) if size_in_bytes <= BROADCAST_BYTES else table


def materialize_and_broadcast_if_small(
    table: DataFrame, payload_bytes: Column | int = 0
) -> DataFrame:
    """Checkpoint `table` and add a broadcast hint if its measured size is within the threshold.

    Use this when the other side of the join is large: AQE would learn the size only after shuffling both sides.
    `payload_bytes` is the size of a row's strings and arrays.
    """
    materialized, metrics = checkpoint_with_metrics(
        table, size=F.sum(F.lit(ROW_BYTES) + payload_bytes)
    )
    return broadcast_if_small(materialized, metrics["size"] or 0)


def flag_candidate_matches(
    rows: DataFrame, key: Column, keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose `key` may be in `keys`, without shuffling `rows`.

    `keys` has one column, of the same type as `key`. The single-hash Bloom filter has no false negatives and a 1.5%
    false positive rate at a million keys. Only flagged rows then need the exact match and the shuffle it requires.
    """
    word_index = F.pmod(F.shiftright("_hash", 6), F.lit(SIEVE_WORDS))
    bit_mask = F.expr("shiftleft(1L, int(_hash & 63))")
    hashes = keys.select(F.xxhash64(*keys.columns).alias("_hash"))
    bitmap = checkpoint(
        hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed = rows.withColumn("_hash", F.xxhash64(key)).join(
        F.broadcast(bitmap), word_index == F.col("_word"), "left"
    )
    return probed.withColumn(
        flag_col, F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    ).drop("_hash", "_word", "_bits")
