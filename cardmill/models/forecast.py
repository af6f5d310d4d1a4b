"""Daily transaction count forecasting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_volume_forecast(
    summary: DataFrame, first_day: date, last_day: date, horizon: int = 14
) -> DataFrame:
    """Forecast the `horizon` days after `last_day` from the daily summary for `first_day` through `last_day`.

    Volume has weekly seasonality and a trend, so a separate least-squares line is fitted for each weekday.
    Days without transactions count as 0, and dates outside the training range are ignored.
    """
    history_days = (last_day - first_day).days + 1
    day = F.date_add(F.lit(first_day), F.col("id").cast("int"))
    calendar = summary.sparkSession.range(
        history_days + horizon, numPartitions=1
    ).select(
        F.col("id").alias("index"),
        day.alias("TransactionDate"),
        F.dayofweek(day).alias("weekday"),
    )
    observed = summary.filter(F.col("TransactionDate").between(first_day, last_day))
    history = calendar.filter(F.col("index") < history_days).join(
        observed, "TransactionDate", "left"
    )
    volume = F.zeroifnull("TotalTransactions")
    trends = history.groupBy("weekday").agg(
        F.avg(volume).alias("level"),
        F.avg("index").alias("centre"),
        F.regr_slope(volume, "index").alias("slope"),
    )
    estimate = F.col("level") + F.zeroifnull("slope") * (
        F.col("index") - F.col("centre")
    )
    future_days = calendar.filter(F.col("index") >= history_days).join(
        trends, "weekday", "left"
    )
    return future_days.select(
        F.col("TransactionDate").alias("forecast_day"),
        F.greatest(estimate, F.lit(0.0)).alias("predicted_transactions"),
    )
