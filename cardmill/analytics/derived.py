"""Derived tables for the generic profile: over-limit transactions, high-balance users and overdrawn cards.

Inputs are decoded tables whose columns are either strings or already typed based on their names. Rows are
not deduplicated, so duplicates in the input produce duplicates in the output.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.functions.readings import instant, lenient_integer, money
from cardmill.functions.times import timestamp_ntz_literal
from cardmill.operators.columns import ColumnParser, prevent_filter_pushdown
from cardmill.operators.joins import lookup_join
from cardmill.policy import DEFAULT_POLICY, Policy

# Values of the `reason` column in the three derived tables.
FRAUD_REASON = "Amount exceeds card limit"
VIP_REASON = "High balance"
BLOCK_REASON = "Negative balance"


def _typed_column(df: DataFrame, column: str, parser: ColumnParser) -> Column:
    """Parse a string column, or return a typed column as is. A missing column is parsed as a null string."""
    dtype = dict(df.dtypes).get(column)
    if dtype is None:
        return parser(F.lit(None).cast("string"))
    return parser(F.col(column)) if dtype == "string" else F.col(column)


def select_charges(transactions: DataFrame) -> DataFrame:
    """Select typed `transaction_id`, `from_card_id`, `amount` and `created_at` columns."""
    charges = transactions.select(
        _typed_column(transactions, "id", lenient_integer).alias("transaction_id"),
        _typed_column(transactions, "from_card_id", lenient_integer).alias(
            "from_card_id"
        ),
        _typed_column(transactions, "amount", money).alias("amount"),
        _typed_column(transactions, "created_at", instant).alias("created_at"),
    )
    return prevent_filter_pushdown(charges, ["from_card_id", "amount"])


def select_card_limits(cards: DataFrame) -> DataFrame:
    """Select each card row's `limit` and `user_id`, with its id aliased to the join key `from_card_id`."""
    limits = cards.select(
        _typed_column(cards, "id", lenient_integer).alias("from_card_id"),
        _typed_column(cards, "limit_amount", money).alias("limit"),
        _typed_column(cards, "user_id", lenient_integer).alias("user_id"),
    )
    return prevent_filter_pushdown(limits, ["from_card_id", "limit"])


def fraud_detection(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per (transaction, card row) pair where the amount exceeds the limit, even a zero limit.

    Amounts are compared with each card's distinct limits before joining back to the card rows, so
    duplicate cards only cause join fan-out for rows that appear in the output.
    """
    limits = select_card_limits(cards)
    distinct_limits = limits.select("from_card_id", "limit").distinct()
    flagged = lookup_join(
        select_charges(transactions), distinct_limits, "from_card_id", "inner"
    ).filter("amount > limit")
    return lookup_join(flagged, limits, ["from_card_id", "limit"], "inner").select(
        "transaction_id",
        "from_card_id",
        "user_id",
        F.lit(FRAUD_REASON).alias("reason"),
        F.lit("flagged").alias("status"),
        "created_at",
    )


def vip_users(
    users: DataFrame, as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return users with a balance above `policy.very_high_balance`, regardless of their VIP flag."""
    return users.filter(
        _typed_column(users, "total_balance", money) > policy.very_high_balance
    ).select(
        _typed_column(users, "id", lenient_integer).alias("user_id"),
        timestamp_ntz_literal(as_of).alias("assigned_at"),
        F.lit(VIP_REASON).alias("reason"),
    )


def blocked_users(cards: DataFrame, as_of: datetime) -> DataFrame:
    """Return the blocklist of cards with a negative balance. Despite the table name, rows are cards, not users."""
    return cards.filter(_typed_column(cards, "balance", money) < 0).select(
        _typed_column(cards, "id", lenient_integer).alias("card_id"),
        F.lit(BLOCK_REASON).alias("reason"),
        timestamp_ntz_literal(as_of).alias("blocked_at"),
    )
