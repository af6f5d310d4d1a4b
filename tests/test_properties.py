"""Invariants that hold for any input, checked against the edge-case dataset."""

import pytest
from pyspark.sql import functions as F

from cardmill.catalog import discover_queries
from cardmill.cleaning import rules
from cardmill.cleaning.warehouse import FINAL_TABLES
from cardmill.plans.warehouse_refresh import build_final_tables
from cardmill.quality.rows import rejected_rows
from cardmill.snapshot import AS_OF_SETTING, Snapshot
from cardmill.sources.tables import EXTRACT_COLUMNS, with_arbitrary_order
from cardmill.workspace import checkpoint
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
    settings,
)

SESSION_CONFIG_VARIANTS = {
    "no adaptive execution": {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "13",
    },
    "no ANSI mode, far zone": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
    },
}


@pytest.mark.parametrize("extract", EXTRACT_COLUMNS)
def test_cleaning_is_idempotent(spark, awkward_dir, extract):
    cleaned_df = checkpoint(
        rules.clean_table(extract, Snapshot(spark, awkward_dir).staged(extract))
    )
    assert_same_rows(
        rules.clean_table(extract, with_arbitrary_order(cleaned_df)), cleaned_df
    )


def test_every_staged_row_is_accepted_or_rejected_with_original_values(
    spark, awkward_dir
):
    staging_tables = Snapshot(spark, awkward_dir).staging()
    for name, accepted_df in build_final_tables(
        staging_tables, lambda _, df: df
    ).items():
        staged_df = staging_tables[FINAL_TABLES[name].extract]
        rejected = collect_sorted_rows(
            rejected_rows(FINAL_TABLES[name], staged_df).drop("reason")
        )
        assert accepted_df.count() + len(rejected) == staged_df.count()
        assert set(rejected) <= set(collect_sorted_rows(staged_df))


@pytest.mark.parametrize("session", SESSION_CONFIG_VARIANTS)
@pytest.mark.parametrize(
    "name",
    [
        "card_running_spend",
        "card_velocity_alerts",
        "vip_daily_history",
        "stage_counts",
        "write_cleaned_csv",
    ],
)
def test_results_do_not_depend_on_session_config(spark, awkward_dir, name, session):
    with settings(spark, SESSION_CONFIG_VARIANTS[session]):
        assert_matches_definition(
            discover_queries()[name](spark, awkward_dir), awkward_dir, name
        )


def test_session_config_overrides_as_of(spark, awkward_dir):
    with settings(spark, {AS_OF_SETTING: "2030-01-02 03:04:05"}):
        blocked_df = discover_queries()["blocked_users"](spark, awkward_dir)
    assert collect_sorted_rows(
        blocked_df.select(F.col("blocked_at").cast("string")).distinct()
    ) == [("2030-01-02 03:04:05",)]
