"""Tests for landing folders, files too large for one task, and the CLI. All data is synthetic."""

import csv
import io
import random
import re

import pytest

from cardmill.cleaning.rules import clean_logs
from cardmill.cli import main
from cardmill.sinks.archive import archive_raw, read_archived_blocks
from cardmill.sinks.audit import FileAuditSink
from cardmill.sources import folder as landing_folder
from cardmill.sources.column_map import Feed
from cardmill.sources.decoding import UnreadableFile, scan_large_csv
from cardmill.sources.folder import read_landing_folder
from cardmill.sources.landing import NULL_TOKENS
from tests import brute_force
from tests.made_up import COLUMN_MAP
from tests.support import collect_sorted_rows, settings

LOGS_FEED = Feed("04", "logs", "t04.csv", {"00": "id", "02": "log_message"})


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture
def scan(spark, tmp_path, monkeypatch):
    """Yield a function that scans bytes as a large CSV, using tiny splits and blocks so records span boundaries."""
    monkeypatch.setattr(landing_folder, "WHOLE_FILE_BYTES", 1)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_split_conf):
        yield lambda content: scan_large_csv(
            spark, write_files(tmp_path, {"t04.csv": content}) + "/t04.csv", LOGS_FEED
        )


def test_landing_folder_lists_files_in_path_order_and_reports_missing_files(
    spark, tmp_path
):
    files = {
        "day 2/t01.csv": b"b",
        "day 1/t01.csv": b"a",
        "day 1/50% +.csv": b"c",
        "t02.csv": b"",
    }
    landed_files = read_landing_folder(
        spark, write_files(tmp_path, files), ["t01.csv", "t03.csv"]
    )
    assert collect_sorted_rows(landed_files.drop("location")) == [
        (-2, "t03.csv", None),
        (1, "50% +.csv", b"c"),
        (2, "t01.csv", b"a"),
        (3, "t01.csv", b"b"),
        (4, "t02.csv", b""),
    ]


def test_file_content_is_not_shuffled_when_listing_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing_folder, "BROADCAST_BYTES", 500)
    files = {f"{i}.csv": b"%d" % i for i in range(1, 10)}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        landed_files = read_landing_folder(spark, write_files(tmp_path, files)).filter(
            "content IS NOT NULL"
        )
        assert dict(landed_files.select("file_name", "content").collect()) == files
        plan = landed_files._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") > 1 and set(
        re.findall(r"hashpartitioning\((\w+)", plan)
    ) <= {"file_name"}


def test_incremental_archive_does_not_duplicate_files_or_ids(
    spark, tmp_path, destination, monkeypatch
):
    monkeypatch.setattr(landing_folder, "WHOLE_FILE_BYTES", 5)
    large_files = {"t03 [a].csv": b"\xef\xbb\xbfa\r\n\n\xe9\n", "t00.csv": b"\nno end"}
    for small_name, large_name in zip(("t02.csv", "t01.csv"), large_files):
        landing_dir = write_files(
            tmp_path / "in", {small_name: b"a", large_name: large_files[large_name]}
        )
        manifest = archive_raw(
            read_landing_folder(spark, landing_dir, destination=destination),
            destination,
        )
    assert collect_sorted_rows(manifest.drop("sha256")) == [
        (1, "t02.csv", 1),
        (2, "t03 [a].csv", 9),
        (3, "t00.csv", 7),
        (4, "t01.csv", 1),
    ]
    blocks = collect_sorted_rows(
        read_archived_blocks(spark, destination), "file_name", "block_id", "content"
    )
    assert {
        name: b"".join(block[2] for block in blocks if block[0] == name)
        for name in large_files
    } == large_files


@pytest.mark.parametrize("command", ["daily-run", "refresh-rules", "refresh-generic"])
def test_ingestion_jobs_read_and_audit_large_files(
    spark, tmp_path, destination, monkeypatch, capsys, command
):
    monkeypatch.setattr(landing_folder, "WHOLE_FILE_BYTES", 20)
    records = b"".join(b'%d,"two\nlines"\n' % i for i in range(777))
    files = {
        "in/1/t04.csv": b"04-00,04-02\n" + records,
        "in/2/t04.csv": b"id\n" + records,
        "in/3/t04.csv": b"id\n900",
    }
    write_files(tmp_path, files | {"map.json": COLUMN_MAP.encode()})
    cli_args = [
        "--landing",
        f"{tmp_path}/in",
        "--map",
        f"{tmp_path}/map.json",
        "--destination",
        destination,
    ]
    assert main([command, *cli_args]) == 0
    assert "|778 " in capsys.readouterr().out
    audit_rows = (
        FileAuditSink(spark, destination)
        .read()
        .filter("source_file = 't04.csv'")
        .orderBy("retrieve_id")
        .collect()
    )
    assert [(row.total_rows or 0, row.errors) for row in audit_rows] == [
        (777, 0),
        (0, 1),
        (1, 0),
    ]
    assert audit_rows[1].notes.endswith("surplus fields in record 1")


@pytest.mark.parametrize(
    ("breaks", "encoding"),
    [([], "utf-8"), (["\n", "\r\n", "\n\n"], "utf-8-sig"), (["\n", "\r"], "latin-1")],
)
def test_split_csv_scan_matches_brute_force_parser(scan, breaks, encoding):
    rng, buffer = random.Random(6), io.StringIO()
    buffer.write('"04-00",04-02,note\n')
    for i in range(250):
        values = [
            "".join(rng.choices(["é", ",", '"', "NA", *breaks], k=rng.randint(0, 5)))
            for _ in range(2)
        ]
        csv.writer(buffer).writerow([i % 100, *values][: rng.randint(2, 3)])
        buffer.write(rng.choice(["", "", "\n", '7,5" nail\r']))
    content = buffer.getvalue().encode(encoding)
    padded_records = (
        record + [""] * (3 - len(record))
        for record in brute_force.parse_csv_bytes(content).records
    )
    expected = [
        tuple(None if value in NULL_TOKENS else value for value in record)
        for record in padded_records
    ]

    extract = scan(content)
    assert extract.columns == ["file_id", "record_no", "id", "log_message", "note"]
    assert [row[2:] for row in extract.orderBy("record_no").collect()] == expected
    first_message_by_id = {
        int(log_id): message and message.strip()
        for log_id, message, _ in reversed(expected)
    }
    assert (
        dict(clean_logs(extract).select("id", "log_message").collect())
        == first_message_by_id
    )


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (b"", "no header"),
        (b"\r\n\n", "no header"),
        (b"a\n1\n2,", "surplus fields"),
        (b'a\n"1\n""\n2', "open quote"),
    ],
)
def test_malformed_large_file_is_rejected(scan, content, fault):
    with pytest.raises(UnreadableFile, match=fault):
        scan(content)


def test_cli_runs_daily_etl_and_sql_and_rejects_invalid_column_map(
    spark, tmp_path, destination, capsys
):
    files = {"map.json": COLUMN_MAP.encode(), "in/t01.csv": b"01-00,01-06\n7,yes"}
    write_files(tmp_path, files)
    cli_args = [
        "--landing",
        f"{tmp_path}/in",
        "--map",
        f"{tmp_path}/map.json",
        "--destination",
        destination,
    ]
    assert main(["daily-run", *cli_args, "--as-of", "2024-04-10"]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT UserID, VipCategory FROM vw_VipUsers",
                "--destination",
                destination,
            ]
        )
        == 0
    )
    assert "Flagged VIP" in capsys.readouterr().out

    write_files(tmp_path, {"map.json": b"[]"})
    with pytest.raises(SystemExit):
        main(["refresh-rules", *cli_args])
    assert "non-empty JSON object" in capsys.readouterr().err


def test_cli_returns_error_code_for_rejected_refresh(spark, awkward_dir, destination):
    assert (
        main(["refresh-warehouse", "--data", awkward_dir, "--destination", destination])
        == 1
    )


def test_cli_stages_files_as_parquet_for_named_queries(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "map.json": COLUMN_MAP.encode(),
            "in/t04.csv": b'04-00,04-02,a.b\n2,"x\ny"\n1,z\n2,late',
        },
    )
    data_args = ["--data", f"{tmp_path}/data"]
    assert (
        main(
            [
                "stage",
                "--landing",
                f"{tmp_path}/in",
                "--map",
                f"{tmp_path}/map.json",
                *data_args,
            ]
        )
        == 0
    )
    staged_logs = spark.read.parquet(f"{tmp_path}/data/stg_logs.parquet")
    assert collect_sorted_rows(staged_logs) == [
        (1, "2", "x\ny", None),
        (2, "1", "z", None),
        (3, "2", "late", None),
    ]
    assert (
        main(["query", "final_logs", *data_args, "--output", f"{tmp_path}/logs"]) == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/logs"), "LogEntryID", "Message"
    ) == [(1, "z"), (2, "x\ny")]
