"""Check that multi-pass jobs return the same rows when shuffle output and cached blocks are lost between passes."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cardmill.catalog import discover_queries
from tests.support import assert_same_rows, settings


def lose_executor_state(spark):
    """Simulate executor loss by removing shuffle output and cached RDD blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "card_running_spend",
        "ensure_id",
        "fraud_rings",
        "fraud_money_trail",
        "card_flow_rank",
    ],
)
def test_results_are_unchanged_by_executor_loss_after_each_checkpoint(
    spark, awkward_dir, monkeypatch, name
):
    query = discover_queries()[name]
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        lose_executor_state(spark)
        return checkpointed_df

    expected = query(spark, awkward_dir).collect()
    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(query(spark, awkward_dir), expected)
