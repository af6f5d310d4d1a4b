"""Tests that streaming results match batch results after incremental input, mid-batch failures and restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from cardmill.definitions import build_definition_sql, expand_parser_macros
from cardmill.sinks.audit import FileAuditSink
from cardmill.snapshot import DESTINATION_SETTING, FILES_PER_BATCH_SETTING, Snapshot
from cardmill.sources.column_map import KNOWN_TABLES
from cardmill.streaming import queries
from cardmill.streaming.base import STATE_SETTINGS, StreamJob
from cardmill.streaming.cards import CardUpsert
from tests.brute_force import Landing
from tests.made_up import generate_edge_case_tables, write_table
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    settings,
)

STREAMED_TABLES = {
    "stream_clean_transactions": ["stg_transactions"],
    "stream_fraud_alerts": ["stg_transactions"],
    "stream_daily_summary": ["stg_transactions"],
    "stream_split_payments": ["stg_transactions"],
    "stream_failed_transaction_logs": ["stg_transactions", "stg_logs"],
    "stream_card_upsert": ["stg_cards"],
}


@pytest.fixture
def feed(spark, tmp_path, destination, monkeypatch):
    """Run a query after each input batch. The second run fails once after writing its batch and is restarted."""
    input_dir = tmp_path / "in"
    original_handle = StreamJob.handle

    def handle_then_fail(self, batch_df, batch_id):
        original_handle(self, batch_df, batch_id)
        raise InterruptedError("made-up stop")

    def run_batches(query, batches):
        for batch_index, tables in enumerate(batches):
            for name, rows in tables.items():
                write_table(
                    input_dir / f"{name}.parquet" / f"part-{batch_index}.parquet",
                    name,
                    rows[::-1],
                )
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made-up stop"
                ):
                    patch.setattr(StreamJob, "handle", handle_then_fail)
                    query(spark, str(input_dir))
            result_df = query(spark, str(input_dir))
        return result_df, str(input_dir)

    with settings(
        spark, {DESTINATION_SETTING: destination, "spark.sql.shuffle.partitions": "2"}
    ):
        yield run_batches


def split_into_three_batches(streamed_tables):
    """Split the streamed edge-case tables into three batches. The first also includes all static tables."""
    tables = generate_edge_case_tables()
    offsets = {
        name: [len(tables[name]) * i // 3 for i in range(4)] for name in streamed_tables
    }
    batches = [
        {
            name: tables[name][bounds[n] : bounds[n + 1]]
            for name, bounds in offsets.items()
        }
        for n in range(3)
    ]
    return [tables | batches[0], *batches[1:]]


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_batches_and_restarts_do_not_change_the_result(feed, name):
    result_df, input_dir = feed(
        getattr(queries, name), split_into_three_batches(STREAMED_TABLES[name])
    )
    assert_matches_definition(result_df, input_dir, name)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_handles_min_and_max_timestamps_in_later_batch(feed, name):
    def make_batch(start_pos, *timestamps):
        events = [
            (row_pos, str(row_pos), ts)
            for row_pos, ts in enumerate(timestamps * 3, start_pos)
        ]
        transactions = [
            (n, key, "1", None, "9000", "completed" if n % 3 else "failed", ts, None)
            for n, key, ts in events
        ]
        return {
            "stg_transactions": transactions,
            "stg_logs": [
                (n, key, key, "no answer", ts, "ERROR") for n, key, ts in events
            ],
            "stg_cards": [
                (n, key, "1", key, "0", ts, None, "5", None, None)
                for n, key, ts in events
            ],
            "stg_users": [],
        }

    batches = [
        make_batch(0, "2024-01-01"),
        make_batch(3, "0001-01-01", "9999-12-31 23:59:59"),
    ]
    result_df, input_dir = feed(getattr(queries, name), batches)
    assert (
        result_df.count()
        == run_sql(input_dir, f"SELECT count(*) FROM ({build_definition_sql(name)})")[
            1
        ][0][0]
        >= 3
    )


def test_each_file_is_ingested_exactly_once(spark, feed, destination, tmp_path):
    result_df, input_dir = feed(
        queries.stream_file_ingest, split_into_three_batches(["landing_files"])
    )
    reference, expected = Landing(input_dir), []
    staging_dir = reference.as_staging(tmp_path / "decoded")
    for table_id, name in KNOWN_TABLES.items():
        states = [file.state for _, file in reference.files_of(table_id)]
        file_counts = (
            states.count("readable"),
            states.count("empty"),
            states.count("missing") + states.count("malformed"),
        )
        count_sql = f"SELECT count(*), count(DISTINCT $lenient(id)) FROM stg_{name}"
        _, [record_counts] = run_sql(staging_dir, expand_parser_macros(count_sql))
        expected.append((name, *file_counts, *record_counts))
    assert_same_rows(result_df, expected)
    audit_ids = collect_sorted_rows(
        FileAuditSink(spark, f"{destination}/stream_file_ingest").read(), "retrieve_id"
    )
    assert audit_ids == [
        (i + 1,) for i in range(sum(sum(row[1:4]) for row in expected))
    ]


def test_either_side_of_stream_join_may_arrive_first(feed):
    def make_transaction(row_pos, transaction_id, status):
        return (
            row_pos,
            transaction_id,
            None,
            None,
            "1",
            status,
            "2024-01-02 00:01:00",
            None,
        )

    def make_log(row_pos, log_id, transaction_id, created_at="2024-01-02"):
        return row_pos, log_id, transaction_id, "no answer", created_at, " Error\t"

    batches = [
        {
            "stg_transactions": [
                make_transaction(1, "1", "failed"),
                make_transaction(2, "3", "pending"),
            ],
            "stg_logs": [
                make_log(1, "1", "2", "2024-01-01 23:56:00"),
                make_log(2, "2", "2", "2024-01-01 23:55:59.999999"),
            ],
        },
        {
            "stg_logs": [
                make_log(3, "3", "1", "2024-01-02 01:01:00"),
                make_log(4, "4", "1", "2024-01-02 01:01:00.000001"),
            ]
        },
        {
            "stg_transactions": [
                make_transaction(3, "2", "failed"),
                make_transaction(4, "3", "failed"),
                make_transaction(5, "1", "failed"),
            ],
            "stg_logs": [
                make_log(5, "5", "3"),
                make_log(6, "2", "2"),
                make_log(7, "7", "2"),
            ],
        },
    ]
    result_df, _ = feed(queries.stream_failed_transaction_logs, batches)
    assert collect_sorted_rows(result_df, "log_id", "transaction_id", "logged_at") == [
        (1, 2, datetime(2024, 1, 1, 23, 56)),
        (3, 1, datetime(2024, 1, 2, 1, 1)),
        (7, 2, datetime(2024, 1, 2)),
    ]


def test_card_upsert_handles_out_of_order_versions(spark, awkward_dir, destination):
    with settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        job = CardUpsert(Snapshot(spark, awkward_dir).stream("stg_cards"), destination)
    assert_matches_definition(job.catch_up(), awkward_dir, "stream_card_upsert")
    assert job.table.last_batch() == 2
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)
