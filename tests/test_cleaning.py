"""Hand-computed cases for the three cleaning profiles, focusing on where their results differ."""

from datetime import datetime

import pytest

from cardmill.cleaning import generic, queries, rules, warehouse
from cardmill.definitions import expand_parser_macros
from cardmill.policy import Policy
from cardmill.quality.queries import foreign_key_violations
from cardmill.sources.tables import DELIVERED_COLUMNS, with_arbitrary_order
from tests import brute_force
from tests.brute_force import Landing, parse_with_sql
from tests.made_up import write_table
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    staged,
)


def make_staged_cards(spark, *pairs):
    return staged(
        spark,
        "cards",
        *({"id": card_id, "card_number": number} for card_id, number in pairs),
        user_id="1",
    )


@pytest.mark.parametrize(
    ("pairs", "by_rules", "by_warehouse"),
    [
        ([("1", "A"), ("1", "B"), ("2", "B")], [(1, "A"), (2, "B")], [(1, "A")]),
        ([("9", "A"), ("3", "A")], [(9, "A")], [(3, "A")]),
        (
            [("1", None), ("1", " "), ("2", ""), ("3.0", "C")],
            [(1, ""), (3, "C")],
            [(1, "")],
        ),
    ],
)
def test_profiles_deduplicate_card_keys_differently(
    spark, pairs, by_rules, by_warehouse
):
    cards = make_staged_cards(spark, *pairs)
    assert (
        collect_sorted_rows(rules.clean_cards(cards), "id", "card_number") == by_rules
    )
    assert (
        collect_sorted_rows(warehouse.final_cards(cards), "CardID", "CardNumber")
        == by_warehouse
    )


def test_profiles_drop_different_transactions(spark):
    bad_amount = {"id": "1", "from_card_id": "1", "amount": "oops"}
    no_sender = {"id": "2", "amount": "5"}
    transactions = staged(
        spark, "transactions", bad_amount, no_sender, created_at="2024-01-01"
    )
    assert collect_sorted_rows(
        rules.clean_transactions(transactions), "id", "amount", "card_limit"
    ) == [(1, 0.0, 0.0)]
    assert collect_sorted_rows(
        warehouse.unique_transactions(transactions), "TransactionID", "FromCardID"
    ) == [(2, None)]


def test_flags_use_exclusive_thresholds_and_sender_card_limit(spark):
    limits = {"1": "9", "2": "10", "3": "0", "4": "-1"}
    card_rows = (
        {"id": card_id, "card_number": card_id, "limit_amount": limit}
        for card_id, limit in limits.items()
    )
    cards = staged(spark, "cards", *card_rows, user_id="1")
    rows = [{"id": "0", "from_card_id": "1", "created_at": "never"}]
    rows += [{"id": card_id, "from_card_id": card_id} for card_id in "12345"]
    rows += [{"id": "6", "from_card_id": "5", "amount": "11"}]
    transactions = staged(
        spark, "transactions", *rows, amount="10", created_at="2024-01-01"
    )
    policy = Policy(amount_threshold=10)
    expected = [
        (1, False, True, 9.0),
        (2, False, False, 10.0),
        (3, False, False, 0.0),
        (4, False, False, -1.0),
        (5, False, False, 0.0),
        (6, True, False, 0.0),
    ]
    for flagged in (
        rules.clean_transactions(transactions, rules.clean_cards(cards), policy),
        warehouse.final_transactions(
            transactions, warehouse.final_cards(cards), policy
        ),
    ):
        assert (
            collect_sorted_rows(flagged, flagged.columns[0], *flagged.columns[-3:])
            == expected
        )


@pytest.mark.parametrize("name", rules.RULES)
def test_missing_columns_are_skipped_and_unknown_columns_pass_through(spark, name):
    cleaned = rules.clean_table(
        name,
        make_df(
            spark, "row_pos bigint, `a.b` string, n int", [(1, " x ", 1), (2, "x", 1)]
        ),
    )
    assert cleaned.columns == ["a.b", "n", *rules.added_columns(name, ["a.b", "n"])]
    assert [row[:2] for row in collect_sorted_rows(cleaned)] == [("x", 1), ("x", 1)]


def test_missing_cards_table_defaults_limits_to_zero_and_skips_card_foreign_keys(
    spark, tmp_path
):
    write_table(
        tmp_path / "stg_transactions.parquet",
        "stg_transactions",
        [(1, "1", "7", "8", "5", "", "2024-01-01")],
    )
    write_table(tmp_path / "stg_logs.parquet", "stg_logs", [(1, "1", "404")])
    assert collect_sorted_rows(
        queries.clean_transactions(spark, str(tmp_path)), "id", "card_limit"
    ) == [(1, 0.0)]
    assert collect_sorted_rows(foreign_key_violations(spark, str(tmp_path))) == [
        ("FK_Logs_Transactions", 404, 1)
    ]


def test_optional_report_columns_are_cast_when_present(spark):
    reports = make_df(
        spark,
        "row_pos bigint, report_date string, metric_value string",
        [(1, "2024-01-02", "?")],
    )
    assert collect_sorted_rows(rules.clean_reports(reports)) == [
        (datetime(2024, 1, 2), 0.0)
    ]


def test_extract_without_ordering_column_is_rejected(spark):
    with pytest.raises(ValueError, match="row_pos"):
        rules.clean_logs(make_df(spark, "id string", [("1",)]))


def test_arbitrary_order_makes_deduplication_independent_of_input_order(spark):
    rows = [(1, f"message {i}") for i in range(20)]
    results = [
        collect_sorted_rows(
            warehouse.final_logs(
                with_arbitrary_order(
                    make_df(spark, "id int, log_message string", input_rows)
                )
            )
        )
        for input_rows in (rows, rows[::-1])
    ]
    assert len(results[0]) == 1 and results[0] == results[1]


def test_generic_types_are_inferred_from_column_names_only(spark):
    schema = "id string, is_vip string, balance string, updated_by string, note string"
    cleaned = generic.clean_generic(
        make_df(spark, schema, [(" 7 ", None, "x", "ops", " a ")])
    )
    assert collect_sorted_rows(cleaned) == [(" 7 ", True, 0.0, None, " a ")]


def test_staged_rows_without_ids_get_sequential_ids(spark):
    df = make_df(spark, "row_pos bigint, note string", [(30, "c"), (4, "a"), (9, "b")])
    assert collect_sorted_rows(generic.ensure_id(df), "id", "note") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_generic_card_files_match_brute_force_reader(spark, data_dir, tmp_path):
    landing = Landing(data_dir)
    parse_sql = """
        SELECT id, user_id, card_number, $money(balance), $time(created_at), card_type, $money(limit_amount),
               status, ($number(is_blocked) = 0 OR lower($strip(is_blocked)) = 'false') IS NOT TRUE
        FROM stg_cards ORDER BY row_pos
    """
    _, parsed_rows = run_sql(
        landing.as_staging(tmp_path, brute_force.by_key),
        expand_parser_macros(parse_sql),
    )
    positions = landing.rows("02", brute_force.by_key, ["file_id", "record_no"])
    assert_same_rows(
        queries.clean_generic(spark, data_dir),
        [pos + row for pos, row in zip(positions, parsed_rows)],
    )


def test_limit_changes_are_numbered_in_file_order(spark, data_dir, tmp_path):
    columns = DELIVERED_COLUMNS["limit_changes"]
    records = Landing(data_dir).rows(
        "08", brute_force.by_key, ["file_id", "record_no", *columns]
    )
    parsed_rows = parse_with_sql(
        tmp_path,
        [record[2:] for record in records],
        "a, $money(b), $time(c), $time(d), $time(e)",
    )
    expected = [
        (row_id, *record[:2], *row)
        for row_id, (record, row) in enumerate(zip(records, parsed_rows), 1)
    ]
    assert_same_rows(queries.ensure_id(spark, data_dir), expected)
