"""Unsupervised anomaly scoring of each transaction against its card's usual behaviour.

Each surprisal is the negative log probability that the card does something at least this rare, so the
three share a scale and can be summed into a score (Fisher's method). For example, a new payee is not
anomalous for a card that always pays new ones. A card's amount and hour baselines are leave-one-out, so an
outlier cannot mask itself, and are shrunk towards the global mean, which is the only baseline available for
a new card or a transaction without a sender.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.operators.joins import lookup_join
from cardmill.workspace import checkpoint_with_metrics

# Weight of the prior, as a pseudo-count of the card's own transactions.
PRIOR_WEIGHT = 5.0
HOURS_PER_BAND = 3
BANDS = range(24 // HOURS_PER_BAND)
# Variance floor for log amounts. Prevents infinite scores for cards that always pay the same amount.
MIN_VARIANCE = 0.01


def transaction_anomaly_scores(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each transaction's card and owner, its amount, hour and payee surprisals, and their sum."""
    amount = F.col("TransactionAmount")
    log_amount = F.col("size")
    features = {
        "size": log_amount,
        "square": log_amount * log_amount,
        **{f"band{n}": (F.col("band") == n).cast("int") for n in BANDS},
    }
    df, global_means = checkpoint_with_metrics(
        transactions.select(
            F.col("TransactionID").alias("transaction_id"),
            F.col("FromCardID").alias("card_id"),
            # Wrap in a struct to make the join null-safe when there is no payee, e.g. for withdrawals.
            F.struct("ToCardID").alias("payee"),
            (F.signum(amount) * F.log1p(F.abs(amount))).alias("size"),
            (F.hour("TransactionTimestamp") / HOURS_PER_BAND).cast("int").alias("band"),
        ),
        **{name: F.zeroifnull(F.avg(value)) for name, value in features.items()},
    )
    totals = (F.sum(value).alias(f"total_{name}") for name, value in features.items())
    owners = cards.select(
        F.col("CardID").alias("card_id"), F.col("UserID").alias("user_id")
    )
    card_stats = (
        df.groupBy("card_id")
        .agg(F.count("*").alias("sent"), *totals)
        .join(owners, "card_id", "left")
    )
    baselines = {
        f"usual_{name}": _smoothed_leave_one_out_mean(
            F.col(f"total_{name}"), value, global_means[name]
        )
        for name, value in features.items()
    }
    surprisals = {
        "amount_surprise": _amount_surprisal(),
        "hour_surprise": _hour_surprisal(),
        "payee_surprise": F.zeroifnull("payee_surprise"),
    }
    with_payees = lookup_join(df, _payee_surprisals(df), ["card_id", "payee"])
    with_baselines = lookup_join(with_payees, card_stats, "card_id").withColumns(
        baselines
    )
    return with_baselines.withColumns(surprisals).select(
        "transaction_id",
        "card_id",
        "user_id",
        *surprisals,
        sum(map(F.col, surprisals)).alias("anomaly_score"),
    )


def _smoothed_leave_one_out_mean(
    card_total: Column, row_value: Column, global_mean: float
) -> Column:
    """Return the mean over the card's other transactions, shrunk towards the global mean."""
    n_others = F.zeroifnull(F.col("sent") - 1)
    return (F.zeroifnull(card_total - row_value) + PRIOR_WEIGHT * global_mean) / (
        n_others + PRIOR_WEIGHT
    )


def _amount_surprisal() -> Column:
    """Return half the squared z-score of the log amount, which approximates the surprisal of a normal tail."""
    variance = F.greatest(
        F.col("usual_square") - F.pow("usual_size", 2), F.lit(MIN_VARIANCE)
    )
    return F.pow(F.col("size") - F.col("usual_size"), 2) / (2 * variance)


def _hour_surprisal() -> Column:
    """Return the negative log of the total share of hour bands that are no more frequent than this row's band."""
    shares = [F.col(f"usual_band{n}") for n in BANDS]
    current_share = F.get(F.array(*shares), "band")
    return F.abs(
        F.log(sum(share * (share <= current_share).cast("int") for share in shares))
    )


def _payee_surprisals(df: DataFrame) -> DataFrame:
    """Compute surprisal per card and payee from the card's share of transactions to equally or less frequent payees.

    A card with n transactions has fewer than sqrt(2n) distinct counts, so window partitions stay small.
    """
    pair_counts = df.groupBy("card_id", "payee").agg(F.count("*").alias("paid"))
    histogram = pair_counts.groupBy("card_id", "paid").agg(F.sum("paid").alias("sent"))
    card_window = Window.partitionBy("card_id")
    total, cumulative = (
        F.sum("sent").over(w) + PRIOR_WEIGHT
        for w in (card_window, card_window.orderBy("paid"))
    )
    surprisals = histogram.select(
        "card_id", "paid", F.log(total / cumulative).alias("payee_surprise")
    )
    return lookup_join(pair_counts, surprisals, ["card_id", "paid"], "inner").drop(
        "paid"
    )
