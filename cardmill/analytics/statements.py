"""Monthly card statements, reconstructed from current balances."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.cleaning.warehouse import has_status
from cardmill.functions.times import timestamp_ntz_literal, month_start
from cardmill.operators.columns import explode_records
from cardmill.policy import COMPLETED


def monthly_card_statements(
    transactions: DataFrame, cards: DataFrame, as_of: datetime, months: int = 7
) -> DataFrame:
    """Build each warehouse card's statements for the last `months` months, including the `as_of` month and idle months.

    Each completed transaction up to `as_of` debits its sending card and credits its receiving card. Only the
    balance at `as_of` is known, so a month's closing balance is that balance minus all later postings. Postings are
    pre-aggregated by card and month before the shuffle, so high-volume cards do not cause data skew.
    """
    month_starts = [
        F.add_months(month_start(timestamp_ntz_literal(as_of)), -offset)
        for offset in range(months)
    ]
    sides = explode_records(
        [
            {"CardID": F.col("FromCardID"), "sends": True},
            {"CardID": F.col("ToCardID"), "sends": False},
        ]
    )
    event_time = F.col("TransactionTimestamp")
    amount = F.col("TransactionAmount")
    is_sender = F.col("sends")
    agg_exprs = {
        "sent_count": F.count_if(is_sender),
        "sent_amount": F.sum(F.when(is_sender, amount)),
        "received_count": F.count_if(~is_sender),
        "received_amount": F.sum(F.when(~is_sender, amount)),
    }
    activity = (
        transactions.filter(
            has_status(COMPLETED)
            & event_time.between(
                month_starts[-1].cast("timestamp_ntz"), timestamp_ntz_literal(as_of)
            )
        )
        .select(sides, amount, month_start(event_time).alias("month_start"))
        .groupBy("CardID", "month_start")
        .agg(
            F.struct(*(expr.alias(name) for name, expr in agg_exprs.items())).alias(
                "moved"
            )
        )
        .groupBy("CardID")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month_start", "moved"))).alias(
                "by_month"
            )
        )
    )
    monthly_totals = F.try_element_at("by_month", "month_start")
    statements = (
        cards.join(activity, "CardID", "left")
        .withColumn("month_start", F.explode(F.array(*month_starts)))
        .withColumns({name: F.zeroifnull(monthly_totals[name]) for name in agg_exprs})
    )

    def reconstruct_balance(frame_end: int) -> Column:
        card_window = Window.partitionBy("CardID").orderBy(F.desc("month_start"))
        net_amount = F.sum(F.col("received_amount") - F.col("sent_amount"))
        subsequent_net = net_amount.over(
            card_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return F.round(F.col("CurrentBalance") - F.zeroifnull(subsequent_net), 2)

    return statements.select(
        F.col("CardID").alias("card_id"),
        F.col("UserID").alias("user_id"),
        "month_start",
        reconstruct_balance(frame_end=Window.currentRow).alias("opening_balance"),
        *(F.round(name, 2).alias(name) for name in agg_exprs),
        reconstruct_balance(frame_end=Window.currentRow - 1).alias("closing_balance"),
    )
