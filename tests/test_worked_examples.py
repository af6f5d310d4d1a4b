"""Tests for report queries on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

import pytest

from cardmill.catalog import discover_queries
from cardmill.sources.tables import EXTRACT_COLUMNS
from tests.made_up import write_empty_folder, write_table
from tests.support import collect_sorted_rows

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
DEFAULT_VALUES = {
    "cards": {"user_id": 1},
    "transactions": {"amount": 10, "status": "completed", "created_at": "2024-01-01"},
    "reports": {"report_type": "daily"},
    "scheduled_payments": {
        "status": "pending",
        "scheduled_date": "2024-04-10 12:00:00",
    },
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query by name. Extract rows are dicts of column overrides; IDs default to a sequence starting at 1."""

    def make_staging_row(extract, row_pos, overrides):
        values = {
            "id": row_pos,
            "card_number": row_pos,
            **DEFAULT_VALUES.get(extract, {}),
            **overrides,
        }
        return row_pos, *(
            None if values.get(name) is None else str(values[name])
            for name in EXTRACT_COLUMNS[extract]
        )

    def run_query(query_name, **tables):
        write_empty_folder(tmp_path)
        for name, rows in tables.items():
            if name in EXTRACT_COLUMNS:
                name, rows = f"stg_{name}", [
                    make_staging_row(name, *row) for row in enumerate(rows, 1)
                ]
            write_table(tmp_path / f"{name}.parquet", name, rows)
        return collect_sorted_rows(discover_queries()[query_name](spark, str(tmp_path)))

    return run_query


def test_status_breakdown(run):
    base_payment = {"from_card_id": 1, "transaction_type": "Payment"}
    transactions = [
        base_payment | {"amount": 100},
        base_payment
        | {"amount": 101, "status": "FAILED", "transaction_type": "PAYMENT"},
        base_payment
        | {"status": "pending", "created_at": "2024-01-31 23:59:59.999999"},
        base_payment | {"status": None},
        {"amount": 15000, "created_at": "2024-02-01"},
        {"amount": 15001, "created_at": "2024-02-01", "from_card_id": 9},
    ]
    assert run(
        "status_breakdown",
        transactions=transactions,
        cards=[{"card_type": "Debit", "limit_amount": 100}],
    ) == [
        (JANUARY, "debit", "payment", 4, 1, 100.0, 1, 101.0, 1, 1),
        (FEBRUARY, None, None, 2, 2, 30001.0, 0, 0.0, 0, 1),
    ]


def test_blocked_card_activity(run):
    cards = [
        {"status": status} for status in ("Blocked", "expired", "active", "inactive")
    ]
    transactions = [
        {"from_card_id": 1, "to_card_id": 1},
        {"from_card_id": 1, "to_card_id": 3, "amount": -4, "created_at": "2024-02-01"},
        {"to_card_id": 2},
        {
            "from_card_id": 4,
            "to_card_id": 2,
            "status": "failed",
            "created_at": "2024-03-01",
        },
    ]
    assert run("blocked_card_activity", cards=cards, transactions=transactions) == [
        (1, 1, "blocked", 2, 6.0, 1, 10.0, datetime(2024, 2, 1)),
        (2, 1, "expired", 0, 0.0, 1, 10.0, datetime(2024, 1, 1)),
    ]


def test_transaction_log_trail(run):
    transactions = [{"status": "failed"}, {"amount": 15001}, {}, {"status": "failed"}]
    logs = [
        {
            "transaction_id": 1,
            "created_at": "2024-01-02",
            "log_message": "early",
            "log_level": "\tError",
        },
        {
            "transaction_id": 1,
            "created_at": "2024-01-03",
            "log_message": "loses the tie",
        },
        {"transaction_id": 1, "created_at": "2024-01-03", "log_message": None},
        {"transaction_id": 1, "log_message": "untimed", "log_level": "errors"},
        {"transaction_id": 3, "log_message": "of an ordinary transaction"},
        {"transaction_id": 4, "log_message": " only "},
    ]
    assert run("transaction_log_trail", transactions=transactions, logs=logs) == [
        (1, "failed", 4, 1, datetime(2024, 1, 2), datetime(2024, 1, 3), None),
        (2, "completed", 0, 0, None, None, None),
        (4, "failed", 1, 0, None, None, " only "),
    ]


def test_top_flagged_senders(run):
    cards = [{"user_id": user} for user in (*range(1, 12), 11, 99)]
    transactions = [
        {"from_card_id": card, "amount": 20000} for card in (*range(1, 13), 13, 13, 13)
    ]
    transactions += [
        {"from_card_id": 10},
        {"from_card_id": 10, "amount": 20000, "created_at": "2024-02-01"},
    ]
    users = [{"name": f"u{user}"} for user in range(1, 12)]
    assert run(
        "top_flagged_senders", users=users, cards=cards, transactions=transactions
    ) == [
        (JANUARY, 1, 11, "u11", 2, 40000.0, 2),
        *(
            (JANUARY, user + 1, user, f"u{user}", 1, 20000.0, 1)
            for user in range(1, 10)
        ),
        (FEBRUARY, 1, 10, "u10", 1, 20000.0, 1),
    ]


def test_dormant_card_reactivations(run):
    payments = [
        (1, "01-01"),
        (1, "03-02"),
        (1, "03-02"),
        (2, "01-01"),
        (2, "03-01"),
        (9, "01-01"),
        (9, "04-01"),
    ]
    transactions = [
        {"from_card_id": card, "created_at": f"2024-{day}"} for card, day in payments
    ]
    transactions.append(
        {"from_card_id": 1, "created_at": "2024-02-01", "status": "failed"}
    )
    assert run(
        "dormant_card_reactivations", cards=[{}, {}], transactions=transactions
    ) == [(1, 1, date(2024, 3, 2), 60, 2, 20.0)]


def test_scheduled_payment_outlook(run):
    cards = [
        {"balance": 100, "limit_amount": 60},
        {"balance": 100, "status": "expired"},
    ]
    amounts_due = [(1, 60), (1, 40), (1, 0.5), (1, 61), (2, 500), (9, 1)]
    payments = [
        {"from_card_id": card, "amount": amount} for card, amount in amounts_due
    ]
    payments += [
        {"from_card_id": 1, "scheduled_date": "2024-04-10 11:59:59"},
        {"from_card_id": 1, "status": "failed"},
    ]
    actual = run("scheduled_payment_outlook", cards=cards, scheduled_payments=payments)
    assert [(row[0], *row[4:]) for row in actual] == [
        (1, 60.0, "ok"),
        (2, 100.0, "ok"),
        (3, 100.5, "short_of_funds"),
        (4, 161.5, "over_limit"),
        (5, 500.0, "card_blocked"),
        (6, 1.0, "unknown_card"),
    ]


def test_export_audit(run):
    ts = datetime(2024, 4, 10, 6, 5, 9, 999_999)
    audit_rows = [
        (1, "a", ts, 5, 4, 2, "detail"),
        (2, "", None, None, 3, None, None),
        (3, "a", ts, 5, 4, 2, "detail"),
    ]
    failure_row = ("a", "2024-04-10 06:05:09", 0, 0, 1, "error download")
    assert run("export_audit", retrieveinfo=audit_rows) == [
        (None, None, None, 3, 0, "loaded"),
        failure_row,
        failure_row,
    ]


def test_unique_key_violations(run):
    users = [{"id": key} for key in ("007", "7.0", "8", "abc")]
    cards = [{"card_number": number} for number in ("", "\t", "01", "1")]
    assert run("unique_key_violations", users=users, cards=cards) == [
        ("PK_Users", None, 1),
        ("PK_Users", "7", 2),
        ("UQ_Cards_CardNumber", "", 2),
    ]


def test_duplicate_conflicts(run):
    transactions = [
        {"id": 1, "amount": "5", "status": "Failed"},
        {"id": "01", "amount": "5.00", "status": "failed"},
    ]
    transactions += [
        {"id": 2},
        {"id": 2},
        {"id": 2, "amount": 11, "status": None},
        {"id": 2, "amount": "unreadable"},
    ]
    assert run("duplicate_conflicts", transactions=transactions) == [
        (2, 3, 2, "completed", None, 10.0, 11.0)
    ]


def test_reconcile_daily_reports(run):
    totals = {"total_transactions": 7, "flagged_transactions": 1, "total_amount": 70}
    reports = [
        {"created_at": "2024-01-01", "total_transactions": 6},
        totals | {"created_at": "2024-01-01 23:00", "report_type": "DAILY"},
        {"id": None, "created_at": "2024-01-01", "total_transactions": 9},
        totals | {"created_at": "2024-01-02"},
        totals | {"created_at": "2024-01-03", "report_type": "weekly"},
    ]
    transactions = [
        {},
        {"amount": 20000, "status": "failed"},
        {"created_at": "2024-02-01"},
    ]
    assert run(
        "reconcile_daily_reports", reports=reports, transactions=transactions
    ) == [
        (JANUARY, 3, 7, 1, 70.0, 2, 1, 20010.0),
        (date(2024, 1, 2), 1, 7, 1, 70.0, 0, 0, 0.0),
        (FEBRUARY, 0, None, None, None, 1, 0, 10.0),
    ]


def test_reconcile_user_balances(run):
    users = [{"total_balance": balance} for balance in (10.004, 9.994, 5, "unreadable")]
    cards = [
        {"user_id": user, "balance": balance}
        for user, balance in ((1, 10), (2, 15), (2, -5), (9, 1))
    ]
    assert run("reconcile_user_balances", users=users, cards=cards) == [
        (2, 9.994, 2, 10.0),
        (3, 5.0, 0, 0.0),
    ]


def test_audit_trail_health(run):
    jan_1, jan_2, jan_5 = (datetime(2024, 1, day, 8) for day in (1, 2, 5))
    runs = [
        ("a", jan_1, 1),
        ("a", jan_2, None),
        ("a", jan_2, 0),
        ("a", jan_5, 1),
        ("a", None, 0),
        (None, jan_1, 0),
    ]
    audit_rows = [
        (audit_id, source, ts, 9, 4, errors, None)
        for audit_id, (source, ts, errors) in enumerate(runs)
    ]
    assert run("audit_trail_health", retrieveinfo=audit_rows) == [
        (None, jan_1.date(), 1, 0, 4, None, jan_1),
        ("a", jan_1.date(), 1, 1, 0, None, None),
        ("a", jan_2.date(), 2, 0, 8, 0, jan_2),
        ("a", jan_5.date(), 1, 1, 0, 8, jan_2),
    ]


def test_repeated_deliveries(run):
    files = (
        [("a", b"h\n1\n2")] * 3
        + [("b", b"h\n1\n2")]
        + [("a", b"\n"), ("a", b'"'), ("a", b""), ("a", None)] * 2
    )
    assert run(
        "repeated_deliveries",
        landing_files=[(file_id, *file) for file_id, file in enumerate(files, 1)],
    ) == [
        (2, "a", "readable", 2, 5, 1),
        (3, "a", "readable", 2, 5, 1),
        (9, "a", "empty", 0, 1, 5),
        (10, "a", "malformed", 0, 1, 6),
    ]


def test_limits_in_force(run):
    files = {
        "t02.csv": "id,user_id,card_number,limit_amount\n1,1,A,500\n2,1,B,50",
        "t03.csv": "id,from_card_id,amount,created_at\n1,1,90,2024-01-31\n2,1,90,2024-02-01\n3,2,90,2024-01-01",
        "t08.csv": "card_id,limit_amount,effective_date\n1,95,2024-02-01\n1,80,2024-02-01\n2,unreadable,2024-01-01",
    }
    landing_files = [
        (file_id, name, text.encode())
        for file_id, (name, text) in enumerate(files.items())
    ]
    assert [
        (row[0], *row[4:])
        for row in run("limits_in_force", landing_files=landing_files)
    ] == [
        (1, False, None, None, "unknown"),
        (2, False, 80.0, True, "change"),
        (3, True, 50.0, True, "card"),
    ]


def test_monthly_card_statements(run):
    transactions = [
        {"from_card_id": 1, "amount": 999, "created_at": "2023-09-30 23:59:59"},
        {"to_card_id": 1, "amount": 30, "created_at": "2023-10-01"},
        {"from_card_id": 1, "to_card_id": 1, "amount": 7, "created_at": "2024-02-29"},
        {"from_card_id": 1, "amount": -5, "created_at": "2024-04-10 12:00:00"},
        {"from_card_id": 1, "amount": 999, "created_at": "2024-04-10 12:00:01"},
        {"from_card_id": 1, "amount": 999, "status": "failed"},
    ]
    inactive_month = (95.0, 0, 0.0, 0, 0.0, 95.0)
    actual = run(
        "monthly_card_statements", cards=[{"balance": 100}], transactions=transactions
    )
    assert [row[2].month for row in actual] == [10, 11, 12, 1, 2, 3, 4]
    assert [row[3:] for row in actual] == [
        (65.0, 0, 0.0, 1, 30.0, 95.0),
        *[inactive_month] * 3,
        (95.0, 1, 7.0, 1, 7.0, 95.0),
        inactive_month,
        (95.0, 1, -5.0, 0, 0.0, 100.0),
    ]


def test_watchlist_changes(run):
    files = {
        "t01.csv": "id,is_vip,total_balance\n1,no,60000\n2,no,0\n2,yes,0",
        "t02.csv": "id,user_id,card_number,limit_amount,status\n1,1,1,5,blocked",
        "t03.csv": "id,amount,created_at\n3,15000,2024-01-01\n5,15001,2024-01-01",
    }
    transactions = [
        {"from_card_id": 1},
        {"from_card_id": 1, "amount": 20000},
        {"amount": 20000},
        {"amount": 20000},
    ]
    actual = run(
        "watchlist_changes",
        users=[{"is_vip": "yes"}] * 3,
        cards=[{}],
        transactions=transactions,
        landing_files=[
            (file_id, name, text.encode())
            for file_id, (name, text) in enumerate(files.items())
        ],
    )
    assert actual == [
        ("blocked", 1, "entered", None, "User has blocked/inactive/expired cards"),
        ("fraud", 1, "entered", None, "card_limit"),
        ("fraud", 2, "changed", "threshold", "both"),
        ("fraud", 3, "left", "threshold", None),
        ("fraud", 5, "entered", None, "threshold"),
        ("vip", 1, "changed", "Flagged VIP", "High Balance VIP"),
        ("vip", 2, "left", "Flagged VIP", None),
    ]
