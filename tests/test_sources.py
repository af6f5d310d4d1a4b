"""Tests for reading the column map and landing files. All file contents, including malformed ones, are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from cardmill.quality.queries import header_drift
from cardmill.sources import decoding, landing, queries
from cardmill.sources.column_map import ColumnMap, Feed, InvalidColumnMap
from cardmill.sources.decoding import Delivery, by_suffix, decode_headers, scan_feed
from cardmill.sources.landing import NULL_TOKENS, inspect_files, split_records
from cardmill.sources.large_csv import inspect_blocks
from tests import brute_force
from tests.brute_force import Landing
from tests.made_up import split_into_blocks
from tests.support import (
    assert_same_rows,
    make_df,
    make_landed_files,
    collect_sorted_rows,
    run_sql,
    settings,
)

REPORTS_FEED = Feed("05", "reports", "t05.csv", {"00": "id", "01": "report_type"})


def decoded(spark, *contents):
    files_df = make_landed_files(spark, *(("t05.csv", content) for content in contents))
    decoded_df = Delivery(files_df, [REPORTS_FEED], by_suffix).table(REPORTS_FEED)
    return decoded_df.columns[2:], [row[2:] for row in collect_sorted_rows(decoded_df)]


@pytest.mark.parametrize(
    "body", ["{}", "[]", '[{"01": {}}]', '"text"', "null", "", '{"01": ']
)
def test_column_map_must_be_a_non_empty_object(spark, body):
    with pytest.raises(InvalidColumnMap, match="non-empty JSON object"):
        ColumnMap.from_text(spark, body)


def test_column_map_skips_malformed_entries(spark, tmp_path):
    entries = {
        "007": {"columns": {}},
        "1": {"table": "a", "file": "a.csv", "columns": {"00": "id"}},
        "2": {"columns": ["id"]},
        "3": {"columns": '{"00": "id"}'},
        "4": None,
        "5": 5,
        "6\n": {"columns": {}},
        "٧": {"columns": {"01": "x"}},
    }
    (tmp_path / "map.json").write_text(json.dumps(entries, indent=2))
    column_map = ColumnMap.from_file(spark, str(tmp_path / "map.json"))
    assert collect_sorted_rows(column_map.catalog()) == [
        ("007", None, None),
        ("1", "a", "a.csv"),
    ]
    assert collect_sorted_rows(column_map.codes()) == [
        ("1", "00", "id"),
        ("٧", "01", "x"),
    ]


def test_loads_multi_megabyte_column_map(spark, tmp_path):
    entries = {f"x{i}": {"columns": {"00": "c" * 900}} for i in range(11_000)}
    (tmp_path / "map.json").write_text(
        json.dumps(entries | {"05": {"columns": {"00": "id"}}})
    )
    column_map = ColumnMap.from_file(spark, str(tmp_path / "map.json"))
    assert (
        column_map.feed("05", "reports").codes == {"00": "id"}
        and column_map.codes().count() == 11_001
    )


@pytest.mark.parametrize("longest_block", [None, 3, 30])
def test_parsing_random_bytes_matches_reference_parser(spark, longest_block):
    rng = random.Random(1)
    tokens = [
        b",",
        b",",
        b'"',
        b'""',
        b"\n",
        b"\r",
        b"\r\n",
        b"a",
        b" ",
        b"\\",
        b"NA",
        b"\0",
        "😀\u2028".encode(),
    ]
    prefixes = [
        b"",
        b"h,i,j,k\n",
        b"h,i,j,k\n",
        b"\xef\xbb\xbf",
        b"\xef\xbb\xbf\xe9,",
        b"\xed\xa0\x80,\x85,",
    ]
    contents = [
        rng.choice(prefixes) + b"".join(rng.choices(tokens, k=rng.randint(0, 14)))
        for _ in range(4000)
    ]
    expected = {
        file_id: brute_force.parse_csv_bytes(content)
        for file_id, content in enumerate(contents, 1)
    }
    if longest_block:
        blocks = split_into_blocks(dict(enumerate(contents, 1)), rng, longest_block)
        inspected_df, readable_df = inspect_blocks(
            make_df(spark, "block_id bigint, file_id bigint, content binary", blocks)
        )
    else:
        inspected_df = inspect_files(
            make_landed_files(spark, *(("f", content) for content in contents))
        )
        readable_df = inspected_df.filter("state = 'readable'")

    assert inspected_df.count() == len(contents)
    for row in inspected_df.collect():
        file = expected[row.file_id]
        count = len(file.records) if file.state == "readable" else None
        actual = (
            row.state,
            row.encoding,
            row.header,
            row.record_count,
            row.fault,
            row.fault_record,
        )
        assert actual == (
            file.state,
            file.encoding,
            file.header,
            count,
            file.fault,
            file.fault_record,
        ), row.file_id
    assert {
        (row.file_id, row.record_no): row.fields
        for row in split_records(readable_df).collect()
    } == {
        (file_id, record_no): [
            None if value in NULL_TOKENS else value for value in record
        ]
        for file_id, file in expected.items()
        for record_no, record in enumerate(file.records, 1)
    }


def test_large_fields_and_wide_records_are_not_truncated(spark):
    value = 'say ""hi"",\n' * 200_000
    files_df = make_landed_files(
        spark,
        ("long", f'a\n"{value}"'.encode()),
        ("wide", b"\n".join([b'"x",' * 20_000] * 2)),
    )
    sizes_df = split_records(inspect_files(files_df)).select(
        F.size("fields"), F.length(F.col("fields")[0])
    )
    assert collect_sorted_rows(sizes_df) == [
        (1, len(value.replace('""', '"'))),
        (20_001, 1),
    ]


def test_by_suffix_and_by_key_differ_on_drifted_headers(spark):
    headers_df = decode_headers(
        make_landed_files(spark, ("t05.csv", b"05-01,99-01, 05-01,05-01 ,01")),
        [REPORTS_FEED],
    )
    assert collect_sorted_rows(headers_df, "field_no", "by_suffix", "by_key") == [
        (1, "report_type", "report_type"),
        (2, "report_type", "99-01"),
        (3, "report_type", "05-01"),
        (4, "05-01 ", "05-01"),
        (5, "report_type", "01"),
    ]


def test_files_are_unioned_by_name_and_unknown_columns_pass_through(spark):
    columns, rows = decoded(spark, b"05-01,05-00,05-00\ndaily,1,2", b"id,a.b`c\n3,x\n4")
    assert columns == ["id", "report_type", "a.b`c"]
    assert rows == [("1", "daily", None), ("3", None, "x"), ("4", None, None)]


def test_colliding_headers_get_unique_column_names(spark):
    columns, rows = decoded(spark, b"ID,05-00,file_id,,_place,Report_Type\n1,2,3,4,5,6")
    assert dict(zip(columns, rows[0])) == {
        "ID_2": "1",
        "id": "2",
        "file_id_2": "3",
        "column": "4",
        "column_place": "5",
        "Report_Type_2": "6",
    }


@pytest.mark.parametrize(
    "read",
    [
        lambda files_df: Delivery(files_df, [REPORTS_FEED], by_suffix).table(
            REPORTS_FEED
        ),
        lambda files_df: scan_feed(files_df, REPORTS_FEED, by_suffix, ["id"]),
    ],
)
def test_skewed_file_is_decoded_across_multiple_tasks(spark, monkeypatch, read):
    monkeypatch.setattr(decoding, "BYTES_PER_TASK", 200)
    monkeypatch.setattr(landing, "RECORDS_PER_CHUNK", 50)
    files_df = make_landed_files(
        spark,
        ("t05.csv", "\n".join(["id", *map(str, range(1, 1001))]).encode()),
        ("t05.csv", b"id\n1"),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = collect_sorted_rows(
            read(files_df).withColumn("task", F.spark_partition_id())
        )
    assert [row[:3] for row in rows] == [
        (1, record_no, str(record_no)) for record_no in range(1, 1001)
    ] + [(2, 1, "1")]
    assert len({row[3] for row in rows}) > 4


def test_feed_without_readable_files_returns_empty_table(spark):
    assert (
        decoded(spark, None, b"", b'"') == decoded(spark) == (["id", "report_type"], [])
    )


@pytest.mark.parametrize(
    ("query", "table_id"),
    [(queries.scan_csv, "04"), (queries.scan_csv_any_encoding, "01")],
)
def test_csv_scans_match_reference_parser(spark, data_dir, query, table_id):
    result_df = query(spark, data_dir)
    assert_same_rows(
        result_df,
        Landing(data_dir).rows(table_id, brute_force.by_suffix, result_df.columns),
    )


def test_scan_large_csv_matches_reference_parser(spark, data_dir):
    contents, reference = {}, Landing(data_dir)
    for name, content in run_sql(
        data_dir, "SELECT file_name, content FROM log_file_blocks ORDER BY block_id"
    )[1]:
        contents[name] = contents.get(name, b"") + content
    reference.files = [
        (name, "t04.csv", brute_force.parse_csv_bytes(content))
        for name, content in contents.items()
    ]
    result_df = queries.scan_large_csv(spark, data_dir)
    assert_same_rows(
        result_df,
        reference.rows(
            "04", brute_force.by_suffix, ["file_id", *result_df.columns[1:]]
        ),
    )


def test_decoded_headers_match_reference_parser(spark, data_dir):
    reference = Landing(data_dir)
    rules = (brute_force.by_suffix, brute_force.by_key)
    expected = [
        (
            file_id,
            field_no,
            header,
            *(rule(header, table_id, entry["columns"]) for rule in rules),
        )
        for table_id, entry in reference.catalog.items()
        for file_id, file in reference.files_of(table_id)
        for field_no, header in enumerate(file.header or [], 1)
    ]
    assert_same_rows(queries.decode_headers(spark, data_dir), expected)


def test_header_drift_matches_reference_parser(spark, data_dir):
    reference, expected = Landing(data_dir), []
    for table_id, entry in reference.catalog.items():
        codes = entry["columns"]
        readable_files = [
            file for _, file in reference.files_of(table_id) if file.state == "readable"
        ]
        for column in codes.values():
            groups = [readable_files] + [
                [
                    file
                    for file in readable_files
                    if column
                    not in (rule(text, table_id, codes) for text in file.header)
                ]
                for rule in (brute_force.by_suffix, brute_force.by_key)
            ]
            counts = (
                count
                for files in groups
                for count in (len(files), sum(len(file.records) for file in files))
            )
            expected.append((table_id, entry["table"], column, *counts))
    assert_same_rows(header_drift(spark, data_dir), expected)
