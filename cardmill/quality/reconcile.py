"""Reconciliation of totals reported by other systems against recomputed values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.cleaning.warehouse import is_flagged, transaction_day
from cardmill.policy import MONEY_TOLERANCE
from cardmill.sinks.audit import is_failure


def reconcile_daily_reports(
    reports_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Compare reported and actual daily totals, using each day's cleaned report with the highest id."""
    daily_reports_df = reports_df.filter(
        (F.lower("report_type") == "daily") & F.col("created_at").isNotNull()
    )
    latest_report = F.max(
        F.struct("id", "total_transactions", "flagged_transactions", "total_amount")
    )
    reported_df = daily_reports_df.groupBy(
        F.col("created_at").cast("date").alias("report_day")
    ).agg(
        F.count("*").alias("report_count"),
        latest_report["total_transactions"].alias("reported_transactions"),
        latest_report["flagged_transactions"].alias("reported_flagged"),
        latest_report["total_amount"].alias("reported_amount"),
    )
    actual_df = transactions_df.groupBy(transaction_day().alias("report_day")).agg(
        F.count("*").alias("actual_transactions"),
        F.count_if(is_flagged()).alias("actual_flagged"),
        F.sum("TransactionAmount").alias("actual_amount"),
    )
    return reported_df.join(actual_df, "report_day", "full").fillna(
        0, ["report_count", *actual_df.columns[1:]]
    )


def reconcile_user_balances(users_df: DataFrame, cards_df: DataFrame) -> DataFrame:
    """Return warehouse users whose stated total differs from their summed card balances beyond the tolerance."""
    card_totals_df = cards_df.groupBy("UserID").agg(
        F.count("*").alias("cards"), F.sum("CurrentBalance").alias("balance")
    )
    balances_df = users_df.join(card_totals_df, "UserID", "left").select(
        F.col("UserID").alias("user_id"),
        F.col("TotalBalance").alias("stated_balance"),
        F.zeroifnull("cards").alias("card_count"),
        F.zeroifnull("balance").alias("card_balance"),
    )
    return balances_df.filter(
        F.abs(F.col("stated_balance") - F.col("card_balance")) > MONEY_TOLERANCE
    )


def audit_trail_health(audit_df: DataFrame) -> DataFrame:
    """Return daily load metrics per source file, with the previous run day's row count and last success time.

    The windows run over daily aggregates, so each window partition has at most one row per day.
    """
    daily_metrics_df = (
        audit_df.filter(F.col("retrieved_at").isNotNull())
        .groupBy("source_file", F.col("retrieved_at").cast("date").alias("run_day"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_failure()).alias("failures"),
            F.zeroifnull(F.sum(F.when(~is_failure(), F.col("processed_rows")))).alias(
                "loaded_rows"
            ),
            F.max(F.when(~is_failure(), F.col("retrieved_at"))).alias("success_at"),
        )
    )
    source_window = Window.partitionBy("source_file").orderBy("run_day")
    trend_columns = {
        "previous_loaded_rows": F.lag("loaded_rows").over(source_window),
        "last_success_at": F.max("success_at").over(source_window),
    }
    return daily_metrics_df.withColumns(trend_columns).drop("success_at")
