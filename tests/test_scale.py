"""Tests for query plans and storage behavior that matter at scale but do not affect results on small data."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardmill.catalog import discover_queries
from cardmill.cleaning.warehouse import final_cards, with_fraud_flags
from cardmill.operators.dedup import first_per_key, deduplicate_by_optional_key
from cardmill.operators.ordered import with_running_totals
from cardmill.sinks import commits
from cardmill.sinks.audit import FileAuditSink
from cardmill.sinks.jdbc import Database
from cardmill.sinks.tables import UpsertTable
from cardmill.snapshot import Snapshot
from cardmill.streaming.transactions import DailySummary
from cardmill.workspace import CHECKPOINT_SETTING, shared_folder, temporary_table
from tests.support import settings

NUM_ROWS = 60_000

# Scale Spark's skew thresholds down to the test data and disable automatic broadcast joins.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def hot(spark):
    """Yield skewed transactions in which one sender card accounts for a third of the rows."""
    from_card_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield spark.range(NUM_ROWS, numPartitions=8).withColumns(
            {"FromCardID": from_card_id, "TransactionAmount": F.sqrt("id")}
        )


def test_join_to_deduplicated_cards_uses_skew_join(spark, hot, awkward_dir):
    flagged_df = with_fraud_flags(
        hot, final_cards(Snapshot(spark, awkward_dir).staged("cards"))
    )
    card_counts_df = flagged_df.groupBy("FromCardID").agg(
        F.count_if("ExceedsCardLimit")
    )
    card_counts_df.collect()
    assert "skew=true" in get_physical_plan(card_counts_df)


def test_duplicate_keys_are_dropped_before_shuffle(hot):
    for deduplicated_df in (
        first_per_key(hot, ["FromCardID"], ["id"]),
        deduplicate_by_optional_key(hot, "FromCardID", ["id"]),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
            get_physical_plan(deduplicated_df),
        )


def test_running_total_for_skewed_key_is_distributed_across_partitions(hot):
    totals_df = with_running_totals(hot, ["FromCardID"], ["id"], {"sent": F.lit(1)})
    partition_counts_df = (
        totals_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 6
    assert totals_df.agg(F.max("sent")).first()[0] == NUM_ROWS / 3


def test_running_totals_without_skew_use_single_shuffle(hot, monkeypatch):
    monkeypatch.setattr(type(hot), "repartitionByRange", None)
    totals_df = with_running_totals(
        hot.filter("FromCardID > 0"), ["FromCardID"], ["id"], {"sent": F.lit(1)}
    )
    assert get_physical_plan(totals_df).count("Exchange") == 1


def test_commit_marker_listing_is_bounded_with_many_batches(
    spark, destination, monkeypatch
):
    table = UpsertTable(spark, destination, "t", ["id"])
    for batch_id in range(10_000):
        shard_dir = Path(
            table.commits.root, "_commits", str(batch_id // commits.MARKERS_PER_SHARD)
        )
        shard_dir.mkdir(parents=True, exist_ok=True)
        (shard_dir / f"{batch_id}-old").touch()
    listings = []
    original_list_folder = commits.list_folder
    monkeypatch.setattr(
        commits,
        "list_folder",
        lambda *args: listings.append(original_list_folder(*args)) or listings[-1],
    )
    assert (table.exists(), table.has(17), table.has(10_000), table.last_batch()) == (
        True,
        True,
        False,
        9_999,
    )
    assert list(table.commits.numbered(since=9_998)) == [9_998, 9_999]
    assert sum(map(len, listings)) < 1000


def test_highest_audit_id_reads_only_latest_rows(spark, awkward_dir, destination):
    audit_sink = FileAuditSink(spark, destination)
    history_df = Snapshot(spark, awkward_dir).table("retrieveinfo")
    audit_sink.adopt(history_df)
    for outcomes_df in (history_df, history_df.limit(0)):
        audit_sink.record(outcomes_df.withColumnRenamed("retrieve_id", "file_id"))
    for file in Path(destination).glob("retrieveinfo/0-*/*.parquet"):
        file.write_text("deliberately corrupted")
    assert (
        audit_sink.highest_id()
        == history_df.agg(F.max("retrieve_id") + F.count("*")).first()[0]
    )


def test_streaming_state_stores_positions_instead_of_full_rows(
    spark, awkward_dir, destination
):
    job = DailySummary(
        Snapshot(spark, awkward_dir).stream("stg_transactions"), destination
    )
    [aggregate_node] = re.findall(
        r"Aggregate .*", job.changes._jdf.queryExecution().analyzed().toString()
    )
    assert (
        re.sub(r"#\d+L", "", aggregate_node)
        == "Aggregate [TransactionID], [TransactionID, min(_position) AS _lowest]"
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_transactions",
        "fraudulent_transactions",
        "vip_segments",
        "user_risk_overview",
        "vip_daily_history",
        "threshold_sensitivity",
        "compare_fraud_profiles",
        "approx_active_users",
        "scan_csv",
    ],
)
def test_plans_avoid_python_udfs_forced_broadcasts_and_cartesian_products(
    spark, awkward_dir, name
):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_physical_plan(discover_queries()[name](spark, awkward_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|Broadcast", plan)


def test_daily_summary_prunes_columns_and_parses_each_once(spark, awkward_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            discover_queries()["daily_transaction_summary"](spark, awkward_dir)
        )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "row_pos:bigint,id:string,amount:string,status:string,created_at:string"
    ]
    assert plan.count("regexp_extract_all(") == 3


def test_temporary_table_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    with temporary_table(spark, spark.range(3)) as temp_df:
        assert (
            temp_df.count() == 3
            and len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_cluster_does_not_fall_back_to_local_directory_or_embedded_database():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(cluster_session)
    with pytest.raises(RuntimeError, match="jdbcUrl"):
        Database.embedded(cluster_session, "anywhere")
