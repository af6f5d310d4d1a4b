"""The four warehouse views: flagged transactions, VIP users, blocked users and the daily summary.

Each is built from the final warehouse tables. Fraud flag columns are optional on input transactions.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning.warehouse import (
    has_status,
    is_flagged,
    transaction_day,
    with_sending_card,
)
from cardmill.functions.times import timestamp_ntz_literal
from cardmill.operators.columns import union_all
from cardmill.operators.joins import lookup_join
from cardmill.policy import COMPLETED, DEFAULT_POLICY, FAILED, Policy

FRAUD_VIEW = "vw_FraudulentTransactions"
VIP_VIEW = "vw_VipUsers"
BLOCKED_VIEW = "vw_BlockedEntities"
SUMMARY_VIEW = "vw_DailyTransactionSummary"
VIEW_NAMES = (FRAUD_VIEW, VIP_VIEW, BLOCKED_VIEW, SUMMARY_VIEW)
VIEW_AMOUNT_COLUMNS = {
    FRAUD_VIEW: "TransactionAmount",
    VIP_VIEW: "TotalAmountLast90Days",
    SUMMARY_VIEW: "TotalAmount",
}

REGULAR = "Regular"
BLOCKED_REASON = "User has blocked/inactive/expired cards"


def sum_amount_where(condition: Column) -> Column:
    """Sum the amounts of transactions matching `condition`, returning 0 if none match."""
    return F.zeroifnull(F.sum(F.when(condition, F.col("TransactionAmount"))))


def count_other_statuses() -> Column:
    """Count transactions with a non-null status other than completed or failed."""
    return F.count_if(~F.col("TransactionStatus").isin(COMPLETED, FAILED))


def is_blocked_card(policy: Policy = DEFAULT_POLICY) -> Column:
    """Check whether a warehouse card's status is one of `policy.blocked_statuses`."""
    return F.col("CardStatus").isin(*policy.blocked_statuses)


def is_recent_activity(as_of: datetime, policy: Policy = DEFAULT_POLICY) -> Column:
    """Match completed transactions in the lookback period. There is no upper bound, so future-dated rows match."""
    cutoff = as_of - timedelta(days=policy.lookback_days)
    return has_status(COMPLETED) & (
        F.col("TransactionTimestamp") >= timestamp_ntz_literal(cutoff)
    )


def vip_category(
    amount: Column, count: Column, policy: Policy = DEFAULT_POLICY
) -> Column:
    """Return the first matching VIP category for a warehouse user's recent `amount` and `count`, or `Regular`."""
    return (
        F.when(F.col("IsVIP"), "Flagged VIP")
        .when(F.col("TotalBalance") > policy.vip_balance, "High Balance VIP")
        .when(amount > policy.vip_volume, "High Volume VIP")
        .when(count > policy.vip_frequency, "High Frequency VIP")
        .otherwise(REGULAR)
    )


def fraudulent_transactions(
    transactions: DataFrame,
    cards: DataFrame,
    users: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return flagged transactions of any status, enriched with the sending card and its owner where known."""
    flagged = with_sending_card(transactions, cards, policy).filter(is_flagged())
    owners = users.select("UserID", F.col("UserID").alias("FromUserID"), "FullName")
    return lookup_join(flagged, owners, "UserID").select(
        "TransactionID",
        "FromCardID",
        F.col("CardNumber").alias("FromCardNumber"),
        "FromUserID",
        F.col("FullName").alias("FromUserName"),
        "ToCardID",
        "TransactionAmount",
        "TransactionStatus",
        "TransactionTimestamp",
        "TransactionType",
        "ExceedsTransactionThreshold",
        "ExceedsCardLimit",
    )


def user_transaction_stats(
    transactions: DataFrame,
    cards: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each card owner's recent volume and count. Pre-aggregating by card makes the join one-to-one."""
    by_card = transactions.filter(is_recent_activity(as_of, policy)).groupBy(
        F.col("FromCardID").alias("CardID")
    )
    per_card = by_card.agg(
        F.sum("TransactionAmount").alias("amount"), F.count("*").alias("count")
    )
    return (
        per_card.join(cards, "CardID")
        .groupBy("UserID")
        .agg(
            F.sum("amount").alias("TotalAmountLast90Days"),
            F.sum("count").alias("TxCountLast90Days"),
        )
    )


def vip_segments(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return users who qualify as VIPs by flag, balance, recent volume or recent frequency."""
    stats = user_transaction_stats(transactions, cards, as_of, policy)
    amount = F.zeroifnull("TotalAmountLast90Days")
    count = F.zeroifnull("TxCountLast90Days")
    classified_users = users.join(stats, "UserID", "left").select(
        "UserID",
        "FullName",
        "EmailAddress",
        "PhoneNumber",
        "RegistrationDate",
        "LastActivityDate",
        "IsVIP",
        "TotalBalance",
        amount.alias("TotalAmountLast90Days"),
        count.alias("TransactionCountLast90Days"),
        vip_category(amount, count, policy).alias("VipCategory"),
    )
    return classified_users.filter(F.col("VipCategory") != REGULAR)


def blocked_entities(
    users: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per user who holds at least one card with a blocked status."""
    blocked_user_ids = cards.filter(is_blocked_card(policy)).select("UserID").distinct()
    return users.join(blocked_user_ids, "UserID").select(
        "UserID",
        "FullName",
        "EmailAddress",
        "PhoneNumber",
        F.lit(BLOCKED_REASON).alias("Reason"),
    )


def daily_transaction_summary(transactions: DataFrame) -> DataFrame:
    """Aggregate daily transaction counts and amounts, overall and by status. Null statuses count only in the totals."""
    return transactions.groupBy(transaction_day().alias("TransactionDate")).agg(
        F.count("*").alias("TotalTransactions"),
        F.sum("TransactionAmount").alias("TotalAmount"),
        F.count_if(has_status(COMPLETED)).alias("SuccessfulTransactions"),
        sum_amount_where(has_status(COMPLETED)).alias("SuccessfulAmount"),
        F.count_if(has_status(FAILED)).alias("FailedTransactions"),
        sum_amount_where(has_status(FAILED)).alias("FailedAmount"),
        count_other_statuses().alias("OtherStatusTransactions"),
    )


def view_totals(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return each view's `row_count` and `money_total` (the sum of its amount column, defaulting to 0)."""
    return union_all(
        df.select(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.sum(VIEW_AMOUNT_COLUMNS.get(name, F.lit(0.0)))).alias(
                "money_total"
            ),
        )
        for name, df in views.items()
    )


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view for SQL access and return the DataFrame."""
    df.createOrReplaceTempView(name)
    return df


def register_views(
    tables: Mapping[str, DataFrame], as_of: datetime, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Create or replace all four temporary views over the final warehouse tables."""
    users = tables["Users"]
    cards = tables["Cards"]
    transactions = tables["Transactions"]
    views = {
        FRAUD_VIEW: fraudulent_transactions(transactions, cards, users, policy),
        VIP_VIEW: vip_segments(users, cards, transactions, as_of, policy),
        BLOCKED_VIEW: blocked_entities(users, cards, policy),
        SUMMARY_VIEW: daily_transaction_summary(transactions),
    }
    return {name: publish_view(df, name) for name, df in views.items()}
