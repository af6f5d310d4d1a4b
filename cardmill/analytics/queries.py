"""Named queries: views, derived tables and reports over the staged extracts in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmill.analytics import (
    derived,
    estimates,
    history,
    reports,
    sequences,
    statements,
    views,
)
from cardmill.cleaning.rules import clean_cards, clean_transactions
from cardmill.sinks.csv import store_and_export
from cardmill.snapshot import Snapshot


def fraudulent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the view of flagged transactions with their sending cards and owners."""
    snapshot = Snapshot(spark, data_dir)
    flagged = views.fraudulent_transactions(
        snapshot.movements, snapshot.cards, snapshot.users
    )
    return views.publish_view(flagged, views.FRAUD_VIEW)


def vip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the view of users who are VIPs by flag, balance, recent volume or recent frequency."""
    snapshot = Snapshot(spark, data_dir)
    vips = views.vip_segments(
        snapshot.users, snapshot.cards, snapshot.movements, snapshot.as_of
    )
    return views.publish_view(vips, views.VIP_VIEW)


def blocked_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the view of users who hold a blocked, inactive or expired card."""
    snapshot = Snapshot(spark, data_dir)
    return views.publish_view(
        views.blocked_entities(snapshot.users, snapshot.cards), views.BLOCKED_VIEW
    )


def daily_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the view of daily total, successful and failed transaction counts and amounts."""
    summary = views.daily_transaction_summary(Snapshot(spark, data_dir).movements)
    return views.publish_view(summary, views.SUMMARY_VIEW)


def user_transaction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card owner's completed transaction volume and count over the last 90 days."""
    snapshot = Snapshot(spark, data_dir)
    return views.user_transaction_stats(
        snapshot.movements, snapshot.cards, snapshot.as_of
    )


def fraud_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export every transaction above its card's limit, even a zero limit."""
    snapshot = Snapshot(spark, data_dir)
    over_limit = derived.fraud_detection(
        snapshot.staged("transactions"), snapshot.staged("cards")
    )
    return store_and_export(
        over_limit, snapshot.destination("derived_tables"), "fraud_detection"
    )


def vip_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export the users with a very high balance."""
    snapshot = Snapshot(spark, data_dir)
    high_balance_users = derived.vip_users(snapshot.staged("users"), snapshot.as_of)
    return store_and_export(
        high_balance_users, snapshot.destination("derived_tables"), "vip_users"
    )


def blocked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export the blocklist of cards with a negative balance."""
    snapshot = Snapshot(spark, data_dir)
    overdrawn_cards = derived.blocked_users(snapshot.staged("cards"), snapshot.as_of)
    return store_and_export(
        overdrawn_cards, snapshot.destination("derived_tables"), "blocked_users"
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed, failed and flagged transactions by month, card type and transaction type."""
    snapshot = Snapshot(spark, data_dir)
    return reports.status_breakdown(snapshot.movements, snapshot.cards)


def user_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's cards, VIP category, blocked cards and flagged transactions."""
    snapshot = Snapshot(spark, data_dir)
    return reports.user_risk_overview(
        snapshot.users, snapshot.cards, snapshot.movements, snapshot.as_of
    )


def blocked_card_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise completed transactions on cards that are currently blocked, inactive or expired."""
    snapshot = Snapshot(spark, data_dir)
    return reports.blocked_card_activity(snapshot.cards, snapshot.movements)


def transaction_log_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the log entries of each failed or flagged transaction for investigation."""
    snapshot = Snapshot(spark, data_dir)
    return reports.transaction_log_trail(snapshot.transactions, snapshot.logs)


def top_flagged_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most flagged transactions in each month."""
    snapshot = Snapshot(spark, data_dir)
    return reports.top_flagged_senders(
        views.fraudulent_transactions(
            snapshot.movements, snapshot.cards, snapshot.users
        )
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions and cards that each of seven amount thresholds would flag."""
    return reports.threshold_sensitivity(Snapshot(spark, data_dir).transactions)


def vip_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily size of each VIP segment for the year to date, using a rolling 90-day window."""
    snapshot = Snapshot(spark, data_dir)
    year_start = snapshot.as_of.replace(month=1, day=1)
    return history.vip_daily_history(
        snapshot.users, snapshot.cards, snapshot.movements, year_start, snapshot.as_of
    )


def monthly_card_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's opening balance, activity and closing balance for this month and the previous six."""
    snapshot = Snapshot(spark, data_dir)
    return statements.monthly_card_statements(
        snapshot.movements, snapshot.cards, snapshot.as_of
    )


def card_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card's month-to-date spend with its limit after every completed transaction."""
    snapshot = Snapshot(spark, data_dir)
    return sequences.card_running_spend(snapshot.movements, snapshot.cards)


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose card sent five or more transactions in the trailing ten minutes."""
    return sequences.card_velocity_alerts(Snapshot(spark, data_dir).movements)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges: a different id but the same cards and amount, within one minute."""
    return sequences.double_charges(Snapshot(spark, data_dir).movements)


def dormant_card_reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards that make a payment after 60 or more idle days, a common sign of a stolen card."""
    snapshot = Snapshot(spark, data_dir)
    return sequences.dormant_card_reactivations(snapshot.movements, snapshot.cards)


def limits_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check delivered transactions against both the point-in-time and the current card limit."""
    snapshot = Snapshot(spark, data_dir)
    transactions = clean_transactions(
        snapshot.delivered("transactions"), clean_cards(snapshot.delivered("cards"))
    )
    return sequences.limits_in_force(transactions, snapshot.delivered("limit_changes"))


def scheduled_payment_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upcoming scheduled payment with its expected failure reason, if any."""
    snapshot = Snapshot(spark, data_dir)
    payments = snapshot.cleaned("scheduled_payments")
    cards = snapshot.cleaned("cards")
    return sequences.scheduled_payment_outlook(payments, cards, snapshot.as_of)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying users per day and over the trailing 90 days."""
    snapshot = Snapshot(spark, data_dir)
    return estimates.approx_active_users(snapshot.movements, snapshot.cards)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per transaction type, as a basis for setting thresholds."""
    return estimates.approx_amount_quantiles(Snapshot(spark, data_dir).movements)


def approx_heavy_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which cards send or receive at least 1% of all transactions."""
    return estimates.approx_heavy_cards(Snapshot(spark, data_dir).movements)
