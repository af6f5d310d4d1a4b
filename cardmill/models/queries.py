"""Named queries for models trained on the staged extracts in a data directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from cardmill.analytics.views import daily_transaction_summary
from cardmill.models import anomalies, forecast, risk, segments, templates
from cardmill.snapshot import (
    FORECAST_FROM_SETTING,
    FORECAST_THROUGH_SETTING,
    TRAINING_CUTOFF_SETTING,
    Snapshot,
)

# Unless overridden in settings, the scorecards score the last 30 days and the forecast trains on 26 weeks.
SCORED_PERIOD = timedelta(days=30)
FORECAST_HISTORY = timedelta(weeks=26)


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a fraud probability for each new transaction, training on analysts' labels for earlier ones."""
    snapshot = Snapshot(spark, data_dir)
    return risk.fraud_scores(
        snapshot.movements,
        snapshot.cards,
        snapshot.table("fraud_reviews"),
        _training_cutoff(snapshot),
    )


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a failure probability for each new transaction from features known before it is attempted."""
    snapshot = Snapshot(spark, data_dir)
    return risk.failure_risks(
        snapshot.movements, snapshot.cards, _training_cutoff(snapshot)
    )


def user_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by balance, recent volume and recent frequency."""
    snapshot = Snapshot(spark, data_dir)
    return segments.user_behaviour_clusters(
        snapshot.users, snapshot.cards, snapshot.movements, snapshot.as_of
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily transaction counts for two weeks."""
    snapshot = Snapshot(spark, data_dir)
    last_day = snapshot.time_setting(
        FORECAST_THROUGH_SETTING, snapshot.as_of - timedelta(days=1)
    )
    first_day = snapshot.time_setting(
        FORECAST_FROM_SETTING, last_day - FORECAST_HISTORY
    )
    return forecast.daily_volume_forecast(
        daily_transaction_summary(snapshot.movements), first_day.date(), last_day.date()
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each transaction deviates from its card's usual amounts, hours and payees."""
    snapshot = Snapshot(spark, data_dir)
    return anomalies.transaction_anomaly_scores(snapshot.movements, snapshot.cards)


def log_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring log message templates and count the failed transactions for each."""
    snapshot = Snapshot(spark, data_dir)
    return templates.log_message_templates(snapshot.logs, snapshot.movements)


def _training_cutoff(snapshot: Snapshot) -> datetime:
    """Return the cutoff time. Scorecards train on transactions before it and score those at or after it."""
    return snapshot.time_setting(
        TRAINING_CUTOFF_SETTING, snapshot.as_of - SCORED_PERIOD
    )
