"""Sequence analysis of each card's payments. High-volume cards are spread across tasks to avoid data skew."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.cleaning.flags import over_limit
from cardmill.cleaning.warehouse import has_status, transaction_day
from cardmill.functions.readings import instant, lenient_integer, number
from cardmill.functions.times import month_start, timestamp_ntz_literal, periods_since
from cardmill.operators.columns import explode_records, drop_missing_required
from cardmill.operators.joins import lookup_join
from cardmill.operators.ordered import with_previous, with_running_totals
from cardmill.policy import (
    COMPLETED,
    DEFAULT_POLICY,
    FAILED,
    MONEY_TOLERANCE,
    PENDING,
    Policy,
)
from cardmill.sources.tables import get_position_columns
from cardmill.workspace import checkpoint


def card_running_spend(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Compare each known card's month-to-date spend with its limit after every completed transaction."""
    charges = lookup_join(
        transactions.filter(has_status(COMPLETED)),
        cards,
        {"FromCardID": "CardID"},
        "inner",
    ).select(
        F.col("TransactionID").alias("transaction_id"),
        F.col("FromCardID").alias("card_id"),
        F.col("TransactionTimestamp").alias("created_at"),
        F.col("TransactionAmount").alias("amount"),
        month_start(F.col("TransactionTimestamp")).alias("month"),
        "CreditLimit",
    )
    totals = {"month_to_date": F.col("amount")}
    running_spend = with_running_totals(
        charges, ["card_id", "month"], ["created_at", "transaction_id"], totals
    )
    limit = F.col("CreditLimit")
    exceeds_limit = (limit > 0) & (F.col("month_to_date") - limit > MONEY_TOLERANCE)
    return running_spend.withColumn("over_limit", exceeds_limit).drop(
        "month", "CreditLimit"
    )


def card_velocity_alerts(
    transactions: DataFrame,
    window_duration: timedelta = timedelta(minutes=10),
    min_count: int = 5,
) -> DataFrame:
    """Return transactions whose card sent at least `min_count` in the trailing `window_duration`, bounds inclusive.

    The sliding window count is a running total over events: +1 at a transaction's timestamp and -1 after
    `window_duration`. Events with the same timestamp are ordered as entries, then evaluations, then exits.
    """
    outgoing = checkpoint(
        transactions.filter(F.col("FromCardID").isNotNull()).select(
            F.col("TransactionID").alias("transaction_id"),
            F.col("FromCardID").alias("card_id"),
            F.col("TransactionTimestamp").alias("created_at"),
            has_status(FAILED).alias("failed"),
        )
    )
    event_time = F.col("created_at")
    entry_step, eval_step, exit_step = range(3)
    steps = [
        {"at": event_time, "step": entry_step},
        {"at": event_time, "step": eval_step},
        {"at": event_time + F.lit(window_duration), "step": exit_step},
    ]
    events = _filter_burst_candidates(outgoing, window_duration, min_count).select(
        "*", explode_records(steps)
    )
    delta = (
        F.when(F.col("step") == entry_step, 1)
        .when(F.col("step") == exit_step, -1)
        .otherwise(0)
    )
    totals = {
        "window_count": delta,
        "failed_count": F.when(F.col("failed"), delta).otherwise(0),
    }
    window_counts = with_running_totals(
        events, ["card_id"], ["at", "step", "transaction_id"], totals
    )
    alerts = window_counts.filter(
        (F.col("step") == eval_step) & (F.col("window_count") >= min_count)
    )
    return alerts.select("transaction_id", "card_id", "created_at", *totals)


def _filter_burst_candidates(
    transactions: DataFrame, window_duration: timedelta, min_count: int
) -> DataFrame:
    """Keep only transactions that could be part of a burst, to avoid sorting the rest.

    With time buckets of length `window_duration`, any sliding window falls within two adjacent buckets.
    """
    period = F.col("period")
    bucketed = transactions.withColumn(
        "period", periods_since(F.col("created_at"), window_duration)
    )
    pair_counts = (
        bucketed.withColumn("period", F.explode(F.array(period, period + 1)))
        .groupBy("card_id", "period")
        .count()
    )
    candidate_buckets = pair_counts.filter(F.col("count") >= min_count).withColumn(
        "period", F.explode(F.array(period - 1, period))
    )
    return lookup_join(
        bucketed, candidate_buckets, ["card_id", "period"], "left_semi"
    ).drop("period")


def double_charges(
    transactions: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find completed charges made within `max_gap` of the previous one with the same cards and amount."""
    charges = (
        transactions.filter(has_status(COMPLETED) & (F.col("TransactionAmount") > 0))
        .dropna(subset=["FromCardID", "ToCardID"])
        .select(
            F.col("TransactionID").alias("transaction_id"),
            F.col("FromCardID").alias("from_card_id"),
            F.col("ToCardID").alias("to_card_id"),
            F.col("TransactionAmount").alias("amount"),
            F.col("TransactionTimestamp").alias("created_at"),
        )
    )
    key_cols = ["from_card_id", "to_card_id", "amount"]
    order_cols = ["created_at", "transaction_id"]
    lagged = with_previous(
        charges, key_cols, order_cols, F.struct(*order_cols), "previous"
    )
    return lagged.filter(
        F.col("created_at") - F.col("previous.created_at") <= F.lit(max_gap)
    ).select(
        "transaction_id",
        F.col("previous.transaction_id").alias("previous_id"),
        *key_cols,
        "created_at",
    )


def dormant_card_reactivations(
    transactions: DataFrame, cards: DataFrame, min_idle_days: int = 60
) -> DataFrame:
    """Return the days on which a known card pays again after at least `min_idle_days` without a completed payment.

    Payments are pre-aggregated by day, so each card's window partition has at most one row per day.
    """
    completed = transactions.filter(has_status(COMPLETED))
    daily_totals = completed.groupBy(
        F.col("FromCardID").alias("card_id"), transaction_day().alias("active_day")
    ).agg(
        F.count("*").alias("transaction_count"),
        F.sum("TransactionAmount").alias("total_amount"),
    )
    prev_active_day = F.lag("active_day").over(
        Window.partitionBy("card_id").orderBy("active_day")
    )
    gaps = daily_totals.withColumn(
        "idle_days", F.date_diff("active_day", prev_active_day).cast("bigint") - 1
    )
    owners = cards.select(
        F.col("CardID").alias("card_id"), F.col("UserID").alias("user_id")
    )
    reactivations = gaps.filter(F.col("idle_days") >= min_idle_days).join(
        owners, "card_id"
    )
    return reactivations.select(
        "card_id",
        "user_id",
        "active_day",
        "idle_days",
        "transaction_count",
        "total_amount",
    )


def limits_in_force(transactions: DataFrame, limit_changes: DataFrame) -> DataFrame:
    """Check each transaction, cleaned with the rules profile, against its card's point-in-time limit.

    `limit_changes` is a decoded table. A change applies from `effective_date`, falling back to `changed_at`;
    ties are resolved in favour of the last delivered. Every transaction is returned, and `limit_source` gives the
    source of `limit_then`: `change`, `card` if the limit never changed, or `unknown` before the card's first change,
    where `limit_then` and `over_limit_then` are null. The as-of join is a single time-ordered pass over both inputs.
    """
    position_cols = get_position_columns(limit_changes)
    limit_history = limit_changes.select(
        lenient_integer(F.col("card_id")).alias("card_id"),
        F.coalesce(
            instant(F.col("effective_date")), instant(F.col("changed_at"))
        ).alias("created_at"),
        number(F.col("limit_amount")).alias("new_limit"),
        *position_cols,
    )
    charges = transactions.select(
        F.col("id").alias("transaction_id"),
        F.col("from_card_id").alias("card_id"),
        "created_at",
        "amount",
        F.col("exceeds_card_limit").alias("over_limit_now"),
        "card_limit",
    )
    limit_history = checkpoint(
        drop_missing_required(limit_history, limit_history.columns)
    )
    events = charges.unionByName(limit_history, allowMissingColumns=True)
    # Limit changes have a null transaction id, so they sort before transactions with the same timestamp.
    order_cols = ["created_at", "transaction_id", *position_cols]
    asof_joined = with_previous(
        events, ["card_id"], order_cols, F.col("new_limit"), "changed_to"
    ).dropna(subset="transaction_id")
    changed_cards = limit_history.select(
        "card_id", F.lit(True).alias("has_changes")
    ).distinct()
    never_changed = F.col("has_changes").isNull()
    changed_to = F.col("changed_to")
    limit = F.when(never_changed, F.col("card_limit")).otherwise(changed_to)
    return lookup_join(asof_joined, changed_cards, "card_id").select(
        *charges.drop("card_limit").columns,
        limit.alias("limit_then"),
        F.when(limit.isNotNull(), over_limit(F.col("amount"), limit)).alias(
            "over_limit_then"
        ),
        F.when(never_changed, "card")
        .when(changed_to.isNull(), "unknown")
        .otherwise("change")
        .alias("limit_source"),
    )


def scheduled_payment_outlook(
    payments: DataFrame,
    cards: DataFrame,
    as_of: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast each upcoming payment's outcome, given those due earlier. Expects inputs cleaned by the rules profile."""
    upcoming = payments.filter(
        (F.col("status") == PENDING)
        & (F.col("scheduled_date") >= timestamp_ntz_literal(as_of))
    ).select(
        F.col("id").alias("payment_id"), "from_card_id", "scheduled_date", "amount"
    )
    totals = {"due_so_far": F.col("amount")}
    cumulative_due = with_running_totals(
        upcoming, ["from_card_id"], ["scheduled_date", "payment_id"], totals
    )
    outlook = (
        F.when(F.col("balance").isNull(), "unknown_card")
        .when(F.col("status").isin(*policy.blocked_statuses), "card_blocked")
        .when(over_limit(F.col("amount"), F.col("limit_amount")), "over_limit")
        .when(
            F.col("due_so_far") - F.col("balance") > MONEY_TOLERANCE, "short_of_funds"
        )
        .otherwise("ok")
    )
    card_lookup = cards.select("id", "status", "balance", "limit_amount")
    return lookup_join(cumulative_due, card_lookup, {"from_card_id": "id"}).select(
        *cumulative_due.columns, outlook.alias("outlook")
    )
