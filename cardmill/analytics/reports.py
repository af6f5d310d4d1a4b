"""Reports for risk and operations teams, built on the final warehouse tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.analytics.views import (
    sum_amount_where,
    count_other_statuses,
    is_blocked_card,
    is_recent_activity,
    vip_category,
)
from cardmill.cleaning.warehouse import (
    has_status,
    is_error_log,
    is_flagged,
    with_sending_card,
)
from cardmill.functions.times import month_start
from cardmill.operators.columns import explode_records
from cardmill.policy import COMPLETED, DEFAULT_POLICY, FAILED, Policy

CANDIDATE_THRESHOLDS = (1_000, 5_000, 10_000, 15_000, 25_000, 50_000, 100_000)


def status_breakdown(
    transactions: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate completed, failed and flagged transactions by month, sending card type and transaction type."""
    grouped = with_sending_card(transactions, cards, policy).groupBy(
        month_start(F.col("TransactionTimestamp")).alias("month_start"),
        F.lower("CardType").alias("card_type"),
        F.lower("TransactionType").alias("transaction_type"),
    )
    return grouped.agg(
        F.count("*").alias("total_count"),
        F.count_if(has_status(COMPLETED)).alias("completed_count"),
        sum_amount_where(has_status(COMPLETED)).alias("completed_amount"),
        F.count_if(has_status(FAILED)).alias("failed_count"),
        sum_amount_where(has_status(FAILED)).alias("failed_amount"),
        count_other_statuses().alias("other_count"),
        F.count_if(is_flagged()).alias("flagged_count"),
    )


def user_risk_overview(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute per-user metrics matching the VIP, blocked and fraud views in one pass over the transactions."""
    is_recent = is_recent_activity(as_of, policy)
    recent_or_flagged = with_sending_card(transactions, cards, policy).filter(
        is_recent | is_flagged()
    )
    per_card = recent_or_flagged.groupBy(F.col("FromCardID").alias("CardID")).agg(
        sum_amount_where(is_recent).alias("recent_amount"),
        F.count_if(is_recent).alias("recent_count"),
        F.count_if(is_flagged()).alias("flagged_count"),
        sum_amount_where(is_flagged()).alias("flagged_amount"),
        F.max(F.when(is_flagged(), F.col("TransactionTimestamp"))).alias(
            "last_flagged_at"
        ),
    )
    sum_cols = ("recent_amount", "recent_count", "flagged_count", "flagged_amount")
    per_user = (
        cards.join(per_card, "CardID", "left")
        .groupBy("UserID")
        .agg(
            F.count("*").alias("card_count"),
            F.count_if(F.col("CurrentBalance") < 0).alias("negative_cards"),
            F.bool_or(is_blocked_card(policy)).alias("has_blocked_card"),
            F.max("last_flagged_at").alias("last_flagged_at"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    return users.join(per_user, "UserID", "left").select(
        F.col("UserID").alias("user_id"),
        F.zeroifnull("card_count").alias("card_count"),
        F.zeroifnull("negative_cards").alias("negative_cards"),
        vip_category(
            F.zeroifnull("recent_amount"), F.zeroifnull("recent_count"), policy
        ).alias("vip_category"),
        F.col("has_blocked_card").eqNullSafe(True).alias("has_blocked_card"),
        F.zeroifnull("flagged_count").alias("flagged_count"),
        F.zeroifnull("flagged_amount").alias("flagged_amount"),
        "last_flagged_at",
    )


def blocked_card_activity(
    cards: DataFrame, transactions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise the completed transactions sent and received by cards that currently have a blocked status."""
    sides = explode_records(
        [
            {"CardID": F.col("FromCardID"), "sent": True},
            {"CardID": F.col("ToCardID"), "sent": False},
        ]
    )
    is_sender = F.col("sent")
    activity = (
        transactions.filter(has_status(COMPLETED))
        .select("TransactionAmount", "TransactionTimestamp", sides)
        .groupBy("CardID")
        .agg(
            F.count_if(is_sender).alias("sent_count"),
            sum_amount_where(is_sender).alias("sent_amount"),
            F.count_if(~is_sender).alias("received_count"),
            sum_amount_where(~is_sender).alias("received_amount"),
            F.max("TransactionTimestamp").alias("last_activity_at"),
        )
    )
    blocked_cards = cards.filter(is_blocked_card(policy)).select(
        "CardID", "UserID", "CardStatus"
    )
    column_mapping = {
        "CardID": "card_id",
        "UserID": "user_id",
        "CardStatus": "card_status",
    }
    return blocked_cards.join(activity, "CardID").withColumnsRenamed(column_mapping)


def transaction_log_trail(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Summarise the log entries of each failed or flagged transaction."""
    log_summary = logs.groupBy(
        F.col("RelatedTransactionID").alias("TransactionID")
    ).agg(
        F.count("*").alias("log_count"),
        F.count_if(is_error_log()).alias("error_count"),
        F.min("LogTimestamp").alias("first_log_at"),
        F.max("LogTimestamp").alias("last_log_at"),
        F.max_by("Message", F.struct("LogTimestamp", "LogEntryID")).alias(
            "last_message"
        ),
    )
    failed_or_flagged = transactions.filter(has_status(FAILED) | is_flagged())
    return failed_or_flagged.join(log_summary, "TransactionID", "left").select(
        F.col("TransactionID").alias("transaction_id"),
        F.col("TransactionStatus").alias("status"),
        F.zeroifnull("log_count").alias("log_count"),
        F.zeroifnull("error_count").alias("error_count"),
        "first_log_at",
        "last_log_at",
        "last_message",
    )


def top_flagged_senders(fraud_view: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's `top_n` users by row count in the fraud view, breaking ties by lowest user id."""
    month = month_start(F.col("TransactionTimestamp")).alias("month_start")
    senders = (
        fraud_view.filter(F.col("FromUserID").isNotNull())
        .groupBy(
            month,
            F.col("FromUserID").alias("user_id"),
            F.col("FromUserName").alias("user_name"),
        )
        .agg(
            F.count("*").alias("flagged_count"),
            F.sum("TransactionAmount").alias("flagged_amount"),
            F.count_distinct("FromCardID").alias("card_count"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(F.desc("flagged_count"), "user_id")
    )
    return senders.select(
        "month_start", rank.alias("place"), *senders.columns[1:]
    ).filter(F.col("place") <= top_n)


def threshold_sensitivity(
    transactions: DataFrame, thresholds: Sequence[int] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Compute the fraud alert volume for each candidate amount threshold, with the card-limit rule unchanged.

    Pre-aggregating by card replaces the distinct count of cards with a plain count for all thresholds at once.
    """
    agg_exprs = []
    for index, threshold in enumerate(thresholds):
        exceeds_threshold = F.col("TransactionAmount") > threshold
        flag_condition = exceeds_threshold | F.col("ExceedsCardLimit")
        agg_exprs += [
            F.count_if(exceeds_threshold).alias(f"above{index}"),
            F.count_if(flag_condition).alias(f"flagged{index}"),
            sum_amount_where(flag_condition).alias(f"amount{index}"),
        ]
    report_rows = (
        {
            "threshold": F.lit(threshold).cast("bigint"),
            "above_threshold": F.zeroifnull(F.sum(f"above{index}")),
            "flagged_count": F.zeroifnull(F.sum(f"flagged{index}")),
            "flagged_amount": F.zeroifnull(F.sum(f"amount{index}")),
            "flagged_cards": F.count(
                F.when(F.col(f"flagged{index}") > 0, F.col("FromCardID"))
            ),
        }
        for index, threshold in enumerate(thresholds)
    )
    return (
        transactions.groupBy("FromCardID")
        .agg(*agg_exprs)
        .select(explode_records(report_rows))
    )
