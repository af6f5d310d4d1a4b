"""Daily history of VIP segments, reconstructed from past transactions."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.analytics.views import vip_category
from cardmill.cleaning.warehouse import has_status
from cardmill.functions.times import timestamp_ntz_literal, periods_since
from cardmill.operators.columns import explode_records
from cardmill.operators.joins import lookup_join
from cardmill.policy import COMPLETED, DEFAULT_POLICY, Policy

DAY = timedelta(days=1)


def vip_daily_history(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    first_run: datetime,
    last_run: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the user count and lookback volume per VIP category for each daily run from `first_run` to `last_run`.

    A user is reclassified only on days when a transaction enters or leaves the window, and the category is
    valid for the interval until the next such day. Users are aggregated by interval before the intervals are
    exploded into days, which avoids producing a row per user per day.
    """
    origin = first_run - timedelta(days=policy.lookback_days)
    first_day = policy.lookback_days
    last_day = (last_run - origin).days
    activity = _activity_changes(cards, transactions, origin, first_day, last_day)
    user_intervals = users.join(activity, "UserID", "left").fillna(
        {"start": first_day, "end": last_day}
    )
    amount = F.zeroifnull("amount")
    count = F.zeroifnull("count")
    interval_totals = user_intervals.groupBy(
        "start", "end", vip_category(amount, count, policy).alias("vip_category")
    ).agg(F.count("*").alias("users"), F.sum(amount).alias("amount"))
    return (
        interval_totals.withColumn("day", F.explode(F.sequence("start", "end")))
        .groupBy(
            F.date_add(F.lit(origin.date()), F.col("day").cast("int")).alias("run_day"),
            "vip_category",
        )
        .agg(F.sum("users").alias("user_count"), F.sum("amount").alias("window_amount"))
    )


def _activity_changes(
    cards: DataFrame,
    transactions: DataFrame,
    origin: datetime,
    first_day: int,
    last_day: int,
) -> DataFrame:
    """Return each active user's rolling `amount` and `count`, valid from run `start` to `end` (days since `origin`).

    Timestamps are bucketed into ticks: tick 2d is the exact time of day d's run, and tick 2d + 1 covers the time
    until the next run. This keeps both window bounds exact and bounds the rows per user by the date range.
    """
    lookback_days = first_day
    event_time = F.col("TransactionTimestamp")
    is_in_scope = has_status(COMPLETED) & event_time.between(
        timestamp_ntz_literal(origin), timestamp_ntz_literal(origin + last_day * DAY)
    )
    floor_day = periods_since(event_time, DAY, origin)
    ceil_day = periods_since(event_time, DAY, origin - DAY + timedelta.resolution)

    def make_evaluation_event(day: Column | int) -> dict[str, object]:
        return {
            "tick": 2 * F.greatest(F.lit(day), F.lit(first_day)).cast("bigint"),
            "amount": 0.0,
            "count": 0,
        }

    events = [
        {
            "tick": floor_day + ceil_day,
            "amount": F.col("TransactionAmount"),
            "count": 1,
        },
        make_evaluation_event(first_day),
        make_evaluation_event(ceil_day),
        make_evaluation_event(floor_day + lookback_days + 1),
    ]
    tick_totals = (
        lookup_join(
            transactions.filter(is_in_scope), cards, {"FromCardID": "CardID"}, "inner"
        )
        .select("UserID", explode_records(events))
        .filter(F.col("tick") <= 2 * last_day)
        .groupBy("UserID", "tick")
        .agg(F.sum("amount").alias("amount"), F.sum("count").alias("count"))
    )
    user_window = Window.partitionBy("UserID").orderBy("tick")
    lookback_window = user_window.rangeBetween(-2 * lookback_days, 0)
    return (
        tick_totals.withColumns(
            {name: F.sum(name).over(lookback_window) for name in ("amount", "count")}
        )
        .withColumn("start", F.shiftright("tick", 1))
        .filter((F.col("tick") == 2 * F.col("start")) & (F.col("start") >= first_day))
        .withColumn("end", F.lead("start", default=last_day + 1).over(user_window) - 1)
    )
