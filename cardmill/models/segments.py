"""User segmentation by clustering on the metrics that the VIP rules threshold manually."""

from datetime import datetime

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.analytics.views import user_transaction_stats
from cardmill.workspace import checkpoint, checkpoint_with_metrics, map_concurrently

# Maps each log-transformed feature to its source column.
FEATURES = {
    "log_balance": "TotalBalance",
    "log_amount": "TotalAmountLast90Days",
    "log_count": "TxCountLast90Days",
}


def user_behaviour_clusters(
    users: DataFrame,
    cards: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    n_clusters: int = 5,
    n_init: int = 4,
) -> DataFrame:
    """Return each user's features and k-means `segment`, using the lowest-cost model of `n_init` runs.

    Features are scaled to unit variance. Users with identical features become one weighted point, which
    shrinks the input and prevents the many inactive accounts from being sampled as duplicate initial centroids.
    """
    user_stats = users.join(
        user_transaction_stats(transactions, cards, as_of), "UserID", "left"
    )
    features_df, stddevs = checkpoint_with_metrics(
        user_stats.select(
            F.col("UserID").alias("user_id"),
            *(
                F.log1p(F.greatest(source_col, F.lit(0))).alias(name)
                for name, source_col in FEATURES.items()
            ),
        ),
        **{name: F.stddev_pop(name) for name in FEATURES},
    )
    if not any(stddevs.values()):
        return features_df.withColumn("segment", F.lit(0))
    scaled = array_to_vector(
        F.array(*(F.col(name) / (stddevs[name] or 1.0) for name in FEATURES))
    )
    points = checkpoint(
        features_df.groupBy(*FEATURES).count().withColumn("features", scaled)
    )

    def fit(seed: int) -> KMeansModel:
        # An initialisation step may find only one new centroid, so fewer steps could leave clusters unused.
        kmeans = KMeans(k=n_clusters, initSteps=n_clusters - 1, seed=seed, tol=0.01)
        return kmeans.setWeightCol("count").setPredictionCol("segment").fit(points)

    models = map_concurrently(users.sparkSession, range(n_init), fit).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df.withColumn("features", scaled)).drop(
        "features"
    )
