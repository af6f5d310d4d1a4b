"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning.warehouse import has_status, transaction_day
from cardmill.operators.columns import explode_records
from cardmill.operators.joins import lookup_join
from cardmill.policy import COMPLETED, DEFAULT_POLICY, Policy

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error is at most 1 / accuracy. Each task shuffles a quantile summary of about this size.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_users(
    transactions: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate distinct paying users per day and over the trailing lookback period from daily HLL sketches."""
    completed = lookup_join(
        transactions.filter(has_status(COMPLETED)),
        cards,
        {"FromCardID": "CardID"},
        "inner",
    )
    daily_sketches = completed.groupBy(transaction_day().alias("day")).agg(
        F.count("*").alias("transactions"),
        F.hll_sketch_agg("UserID", SKETCH_BITS).alias("users"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(policy.lookback_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("activity_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("transactions"))).alias(
                "transaction_count"
            ),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_90_days"),
        )
        .filter(F.col("transaction_count").isNotNull())
    )


def approx_amount_quantiles(
    transactions: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate amount percentiles per transaction type. Results are observed amounts, not interpolated."""
    percentiles = F.percentile_approx(
        "TransactionAmount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    by_type = transactions.groupBy(F.lower("TransactionType").alias("transaction_type"))
    quantile_cols = (
        percentiles[index].alias(name) for index, name in enumerate(quantiles)
    )
    return by_type.agg(F.count("*").alias("transaction_count"), *quantile_cols)


def approx_heavy_cards(transactions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy-hitter senders and receivers: all cards with at least `min_share` of transactions, none below half that.

    A frequent-items sketch finds them in one pass without grouping by card. It tracks enough cards to keep
    the error below `min_share / 5`, and the cutoff is midway between `min_share / 2` and `min_share`.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(15 / min_share)
    side_aggs = (
        {
            "side": side,
            "total": F.count(card_col),
            "frequent": F.call_function(
                "approx_top_k", F.col(card_col), F.lit(top_k), F.lit(max_items_tracked)
            ),
        }
        for side, card_col in (("sender", "FromCardID"), ("receiver", "ToCardID"))
    )
    candidates = transactions.select(explode_records(side_aggs)).select(
        "side", "total", F.inline("frequent")
    )
    is_heavy_hitter = F.col("item").isNotNull() & (
        F.col("count") >= 0.75 * min_share * F.col("total")
    )
    return candidates.filter(is_heavy_hitter).select(
        "side", F.col("item").alias("card_id"), F.col("count").alias("estimated_count")
    )
