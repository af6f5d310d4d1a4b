"""Tests for the table, export, archive, audit and database sinks. Edge-case strings are synthetic."""

import hashlib
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cardmill.sinks import archive, queries
from cardmill.sinks.audit import FileAuditSink
from cardmill.sinks.csv import read_csv, write_csv
from cardmill.sinks.tables import (
    BATCH_COLUMN,
    AppendTable,
    OverwriteTable,
    UpsertTable,
    replace_table,
)
from tests.brute_force import Landing
from tests.support import (
    AS_OF,
    assert_same_rows,
    make_df,
    make_landed_files,
    collect_sorted_rows,
)

OUTCOMES_SCHEMA = (
    "file_id bigint, source_file string, retrieved_at timestamp_ntz, total_rows bigint, processed_rows bigint, "
    "errors bigint, notes string"
)


def make_failing_df(spark):
    """Return a DataFrame whose last partition fails, to simulate a partially completed write."""
    id_or_error = F.when(F.col("id") < 7, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    return spark.range(8, numPartitions=8).select(id_or_error.alias("id"))


def test_failed_overwrite_preserves_existing_table(spark, destination):
    table = OverwriteTable(spark, destination, "t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_df(spark))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(table.read().filter("id = 1"))
    assert collect_sorted_rows(table.read()) == [(1,)]
    assert table.commits.numbered()[0] in table.unused_folders()
    assert table.commits.latest() not in table.unused_folders()


def test_labelled_append_is_idempotent(spark, destination):
    table = AppendTable(spark, destination, "t")
    with pytest.raises(Exception, match="made-up failure"):
        table.append(make_failing_df(spark), "run-1/a")
    for label in ("run-1/a", "run-1/a", None):
        table.append(spark.range(1), label)
    assert collect_sorted_rows(table.read()) == [(0,), (0,)]


def test_upserts_match_dict_merge_across_compactions_and_replays(spark, destination):
    table = UpsertTable(
        spark, destination, "t", ["key"], sort_by="value", batches_per_copy=3
    )
    rng, expected = random.Random(2), {}
    for batch_id in (0, 1, 2, 4, 5):
        changes = {rng.randint(0, 9): rng.choice([None, batch_id]) for _ in range(4)}
        expected |= changes
        table.upsert(make_df(spark, "key int, value int", changes.items()), batch_id)
        table.upsert(make_df(spark, "key int, value int", [(0, 99)]), batch_id)
        assert dict(table.read().drop(BATCH_COLUMN).collect()) == expected
        assert (
            dict(table.written_after(batch_id - 1).drop(BATCH_COLUMN).collect())
            == changes
        )


@pytest.mark.parametrize("name", ["..", "../up", "/top", "_commits", "a*{b}", "名前"])
def test_table_name_cannot_cause_path_traversal(spark, tmp_path, name):
    destination = tmp_path / "inner"
    stored_df = replace_table(spark.range(1), str(destination), name)
    write_csv(stored_df, str(destination), name)
    assert collect_sorted_rows(
        read_csv(spark, str(destination), name, stored_df.schema)
    ) == [(0,)]
    assert (
        list(tmp_path.iterdir()) == [destination]
        and len(list(destination.iterdir())) == 2
    )


def test_csv_export_round_trips_arbitrary_text(spark, destination):
    rng = random.Random(4)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "NULL",
        "é😀",
        "\0",
        "\ufeff",
        "'",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3000)] + [
        "x" * 3_000_000,
        None,
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    schema = "a string, n bigint, at timestamp_ntz, x double, `b,c` string"
    df = make_df(
        spark, schema, [(text, 2**53 + 1, timestamp, 0.1, text) for text in texts]
    )
    for _ in range(2):
        write_csv(df, destination, "t")
    expected = [
        (text or None, 2**53 + 1, timestamp, 0.1, text or None) for text in texts
    ]
    assert_same_rows(read_csv(spark, destination, "t", df.schema), expected)


def test_empty_table_skips_export_and_clears_stale_output(spark, destination):
    df = spark.range(3)
    write_csv(df.limit(0), destination, "t", skip_empty=True)
    assert not Path(destination).exists()
    assert read_csv(spark, destination, "t", df.schema).count() == 0
    write_csv(df, destination, "t", skip_empty=True)
    write_csv(df.limit(0), destination, "t", skip_empty=True)
    assert read_csv(spark, destination, "t", df.schema).count() == 0


def test_archive_appends_without_duplicates_and_preserves_raw_bytes(spark, destination):
    files = [
        ("a.csv", b"\xef\xbb\xbf\xe9\r\n"),
        ("a.csv", b""),
        ("b.csv", None),
        ("a.csv", b""),
    ]
    archive.archive_raw(make_landed_files(spark, *files[:2]), destination)
    manifest_df = archive.archive_raw(make_landed_files(spark, *files), destination)
    expected = [
        (file_id, *file) for file_id, file in enumerate(files, 1) if file[1] is not None
    ]
    assert collect_sorted_rows(manifest_df) == [
        (file_id, name, len(data), hashlib.sha256(data).hexdigest())
        for file_id, name, data in expected
    ]
    assert (
        collect_sorted_rows(archive.read_archived_files(spark, destination)) == expected
    )


def test_quarantine_matches_brute_force_reader(spark, data_dir):
    landing = Landing(data_dir)
    expected = [
        (file_id, name, file.fault_record, file.fault, len(landing.contents[file_id]))
        for file_id, name, file in landing.files
        if file.state == "malformed"
    ]
    assert expected
    assert_same_rows(queries.quarantine_malformed_files(spark, data_dir), expected)


def test_quarantine_stores_raw_bytes_and_failure_reason(spark, destination):
    archive.quarantine_malformed_files(
        make_landed_files(spark, ("a", b'x\n\n1,"\xe9'), ("b", b"x,y\n1")), destination
    )
    quarantined_df = AppendTable(spark, destination, "quarantine").read()
    assert collect_sorted_rows(quarantined_df, "content", "record_no", "reason") == [
        (b'x\n\n1,"\xe9', 1, "open quote")
    ]


def test_audit_ids_are_consecutive_and_named_runs_are_idempotent(spark, destination):
    outcomes_df = make_df(
        spark,
        OUTCOMES_SCHEMA,
        [(n, f"f{n}", AS_OF, 1, 1, 0, "Success") for n in (9, 2)],
    )
    audit_sink = FileAuditSink(spark, destination)
    for run_id in ("monday", "monday", None):
        audit_sink.record(outcomes_df, run_id)
    assert collect_sorted_rows(audit_sink.read(), "retrieve_id", "source_file") == [
        (1, "f2"),
        (2, "f9"),
        (3, "f2"),
        (4, "f9"),
    ]
