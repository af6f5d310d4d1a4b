"""Scorecards trained on earlier transactions to predict fraud and failure for later ones.

Both are logistic regressions over a few bucketed features. Training rows are first aggregated into counts per
distinct feature combination, so the solver's input stays small as the data grows.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning.verdicts import aggregate_fraud_labels
from cardmill.cleaning.warehouse import has_status, with_sending_card
from cardmill.functions.text import normalize
from cardmill.functions.times import timestamp_ntz_literal
from cardmill.operators.columns import typed_literal
from cardmill.policy import COMPLETED, FAILED
from cardmill.workspace import checkpoint, checkpoint_with_metrics

# Feature hashing handles unseen values without a vocabulary. This many buckets keeps collisions rare.
NUM_HASH_FEATURES = 2**14
# L2 penalty weight in units of training rows, so regularisation weakens as labels accumulate.
PRIOR_WEIGHT = 2.0


def fraud_scores(
    transactions: DataFrame, cards: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict fraud probability for transactions at or after `cutoff`, training on review labels for earlier ones."""
    with_labels = transactions.join(
        aggregate_fraud_labels(reviews), "TransactionID", "left"
    )
    return _train_and_score(
        with_sending_card(with_labels, cards), F.col("is_fraud"), cutoff, "fraud_score"
    )


def failure_risks(
    transactions: DataFrame, cards: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict failure probability for transactions at or after `cutoff`, training on earlier outcomes."""
    is_failed = F.when(has_status(FAILED), True).when(has_status(COMPLETED), False)
    return _train_and_score(
        with_sending_card(transactions, cards), is_failed, cutoff, "failure_risk"
    )


def _feature_columns() -> dict[str, Column]:
    """Return the features known before a transaction is attempted, which excludes its status."""
    amount = F.col("TransactionAmount")
    return {
        "amount_band": F.signum(amount) * F.ceil(F.log2(F.abs(amount) + 1)),
        "hour_band": F.floor(F.hour("TransactionTimestamp") / 6),
        "transaction_type": normalize(F.col("TransactionType")),
        "card_type": normalize(F.col("CardType")),
        "card_status": normalize(F.col("CardStatus")),
        "over_threshold": F.col("ExceedsTransactionThreshold"),
        "over_limit": F.col("ExceedsCardLimit"),
        "over_balance": amount > F.col("CurrentBalance"),
    }


def _train_and_score(
    df: DataFrame, label: Column, cutoff: datetime, score_name: str
) -> DataFrame:
    """Train on labelled rows before `cutoff` and score rows at or after it, whose labels are discarded."""
    features = _feature_columns()
    in_scoring_period = F.col("TransactionTimestamp") >= timestamp_ntz_literal(cutoff)
    features_df, label_counts = checkpoint_with_metrics(
        df.filter(in_scoring_period | label.isNotNull()).select(
            F.col("TransactionID").alias("transaction_id"),
            F.when(~in_scoring_period, label.cast("double")).alias("label"),
            *(
                F.coalesce(value.cast("string"), F.lit("unknown")).alias(name)
                for name, value in features.items()
            ),
        ),
        total=F.count("label"),
        positive=F.count_if(F.col("label") == 1),
    )
    scoring_df = features_df.filter(F.col("label").isNull())
    if label_counts["positive"] in (0, label_counts["total"]):
        base_rate = (label_counts["positive"] + 1) / (label_counts["total"] + 2)
        return scoring_df.select("transaction_id", F.lit(base_rate).alias(score_name))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    feature_counts = (
        features_df.dropna(subset="label").groupBy("label", *features).count()
    )
    # Sort so that the solver's floating-point sums do not depend on shuffle output order.
    training_df = checkpoint(feature_counts.sortWithinPartitions("label", *features))
    penalty = PRIOR_WEIGHT / label_counts["total"]
    estimator = LogisticRegression(
        weightCol="count", regParam=penalty, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(hasher.transform(training_df))
    return hasher.transform(scoring_df).select(
        "transaction_id", _predict_probability(model).alias(score_name)
    )


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Build a probability expression over sparse `features`, so only the model's weights are sent to executors."""
    weights = {
        index: weight
        for index, weight in enumerate(model.coefficients.toArray())
        if weight
    }
    weight_map = typed_literal(weights, "map<string,double>").cast("map<int,double>")
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"],
        features["values"],
        lambda index, x: x * F.zeroifnull(weight_map[index]),
    )
    return 1 / (
        1
        + F.exp(
            -F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
        )
    )
