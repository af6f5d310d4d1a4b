"""Hand-computed boundary cases for analytics queries, and error bounds for approximate aggregations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from cardmill.analytics import derived, history, queries, sequences, views
from cardmill.cleaning.warehouse import final_cards, final_users, unique_transactions
from cardmill.policy import Policy
from cardmill.sources.tables import DELIVERED_COLUMNS
from tests.brute_force import Landing, by_suffix, parse_with_sql
from tests.support import (
    AS_OF,
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    staged,
)


def payments(spark, *rows):
    defaults = {
        "from_card_id": "1",
        "to_card_id": "2",
        "amount": "1",
        "status": "completed",
        "created_at": "2024-04-01",
    }
    rows_with_ids = (
        {"id": str(transaction_id), **row} for transaction_id, row in enumerate(rows, 1)
    )
    return unique_transactions(
        staged(spark, "transactions", *rows_with_ids, **defaults)
    )


def make_payments_at(spark, *timestamps):
    return payments(spark, *({"created_at": timestamp} for timestamp in timestamps))


@pytest.fixture(scope="module")
def one_card(spark):
    return final_cards(
        staged(spark, "cards", {"id": "1", "user_id": "1", "card_number": "A"})
    )


@pytest.fixture(scope="module")
def one_user(spark):
    return final_users(staged(spark, "users", {"id": "1", "total_balance": "50000"}))


def test_lookback_includes_cutoff_and_future_timestamps(spark, one_card):
    transactions = make_payments_at(
        spark, "2024-01-11 12:00:00", "2024-01-11 11:59:59.999999", "2030-01-01"
    )
    assert collect_sorted_rows(
        views.user_transaction_stats(transactions, one_card, AS_OF)
    ) == [(1, 2.0, 2)]


def test_vip_thresholds_are_exclusive(spark, one_user, one_card):
    transactions = payments(spark, *[{"amount": "2000"}] * 50)
    assert views.vip_segments(one_user, one_card, transactions, AS_OF).isEmpty()
    vip_users = views.vip_segments(
        one_user, one_card, transactions, AS_OF, Policy(vip_frequency=49)
    )
    assert collect_sorted_rows(vip_users, "VipCategory") == [("High Frequency VIP",)]


def test_null_status_counts_only_toward_totals(spark):
    transactions = payments(
        spark,
        *({"status": status} for status in ("completed", "failed", "pending", None)),
    )
    assert collect_sorted_rows(views.daily_transaction_summary(transactions)) == [
        (date(2024, 4, 1), 4, 4.0, 1, 1.0, 1, 1.0, 1)
    ]


def test_sql_views_are_recreated_on_each_query(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        blocked = queries.blocked_entities(spark, data_dir)
        assert collect_sorted_rows(
            spark.sql("SELECT * FROM vw_BlockedEntities")
        ) == collect_sorted_rows(blocked)


def test_generic_fraud_enforces_zero_limits_and_fans_out_on_duplicate_cards(spark):
    limits = [("1", "9"), ("1", "9"), ("2", "10"), ("3", "0"), (None, "0")]
    cards = staged(
        spark,
        "cards",
        *({"id": card_id, "limit_amount": limit} for card_id, limit in limits),
    )
    charges = staged(
        spark,
        "transactions",
        *({"from_card_id": card_id} for card_id in [*"1234", None]),
        amount="10",
    )
    assert collect_sorted_rows(
        derived.fraud_detection(charges, cards), "from_card_id"
    ) == [(1,), (1,), (3,)]


def test_history_window_bounds_are_inclusive(spark, one_user, one_card):
    transactions = payments(
        spark,
        {"created_at": "2024-01-02 12:00:00", "amount": "1"},
        {"created_at": "2024-01-02 12:00:00.000001", "amount": "10"},
        {"created_at": "2023-12-31", "amount": "1e300"},
    )
    start = datetime(2024, 1, 1, 12)
    end = datetime(2024, 1, 5, 12)
    daily_history = history.vip_daily_history(
        one_user, one_card, transactions, start, end, Policy(lookback_days=2)
    )
    assert [
        row[1] for row in collect_sorted_rows(daily_history, "run_day", "window_amount")
    ] == [1e300, 1.0, 11.0, 11.0, 0.0]


def test_velocity_windows_include_bounds_and_tied_timestamps(spark):
    times = [
        "10:05:00",
        "10:09:00",
        "10:14:00",
        "10:15:00",
        "10:15:00",
        "10:19:00.000001",
    ]
    alerts = sequences.card_velocity_alerts(
        make_payments_at(spark, *(f"2024-01-01 {time}" for time in times))
    )
    assert collect_sorted_rows(alerts, "transaction_id", "window_count") == [
        (4, 5),
        (5, 5),
    ]


def test_double_charges_pair_with_previous_transaction(spark):
    times = ["10:00:00", "10:00:00", "10:01:00", "10:02:00.000001"]
    double_charges = sequences.double_charges(
        make_payments_at(spark, *(f"2024-01-01 {time}" for time in times))
    )
    assert collect_sorted_rows(double_charges, "transaction_id", "previous_id") == [
        (2, 1),
        (3, 2),
    ]


def test_limits_in_force_match_brute_force_as_of_join(spark, data_dir, tmp_path):
    landing = Landing(data_dir)
    records = landing.rows("08", by_suffix, DELIVERED_COLUMNS["limit_changes"])
    parse_exprs = "$lenient(a), coalesce($time(d), $time(c)), $number(b)"
    changes_by_card = defaultdict(list)
    for position, (card_id, effective_at, limit) in enumerate(
        parse_with_sql(tmp_path / "changes", records, parse_exprs)
    ):
        if effective_at is not None and limit is not None:
            changes_by_card[card_id].append((effective_at, position, limit))
    expected = []
    for row in run_sql_definition(landing.as_staging(tmp_path), "clean_transactions"):
        card_changes = changes_by_card[row["from_card_id"]]
        limit, source = (
            (None, "unknown") if card_changes else (row["card_limit"], "card")
        )
        if prior_changes := [
            change for change in card_changes if change[0] <= row["created_at"]
        ]:
            limit, source = max(prior_changes)[2], "change"
        base_values = (
            row[name]
            for name in (
                "id",
                "from_card_id",
                "created_at",
                "amount",
                "exceeds_card_limit",
            )
        )
        expected.append(
            (
                *base_values,
                limit,
                None if limit is None else row["amount"] > limit > 0,
                source,
            )
        )
    assert expected
    assert_same_rows(queries.limits_in_force(spark, data_dir), expected)


def test_active_user_estimates_are_within_five_percent(spark, data_dir):
    exact_by_day = {
        row["activity_day"]: row
        for row in run_sql_definition(data_dir, "exact_active_users")
    }
    estimates = queries.approx_active_users(spark, data_dir).collect()
    assert sorted(row.activity_day for row in estimates) == sorted(exact_by_day)
    for row in estimates:
        expected = exact_by_day[row.activity_day]
        assert row.transaction_count == expected["transaction_count"]
        for metric in ("daily_users", "users_90_days"):
            assert abs(row[metric] - expected[metric]) <= max(
                2, 0.05 * expected[metric]
            )


def test_quantile_estimates_are_within_rank_error_bound(spark, data_dir):
    amounts_by_type = defaultdict(list)
    for row in run_sql_definition(data_dir, "unique_transactions"):
        amounts_by_type[
            row["TransactionType"] and row["TransactionType"].lower()
        ].append(row["TransactionAmount"])
    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.transaction_type: row.transaction_count for row in estimates} == {
        k: len(v) for k, v in amounts_by_type.items()
    }
    for row in estimates:
        amounts, count = (
            sorted(amounts_by_type[row.transaction_type]),
            row.transaction_count,
        )
        for value, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            ranks = range(
                bisect_left(amounts, value) + 1, bisect_right(amounts, value) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_heavy_hitters_include_frequent_cards_and_exclude_rare_cards(spark, data_dir):
    transactions = run_sql_definition(data_dir, "unique_transactions")
    estimates = queries.approx_heavy_cards(spark, data_dir).collect()
    for side, column in (("sender", "FromCardID"), ("receiver", "ToCardID")):
        counts = Counter(row[column] for row in transactions if row[column] is not None)
        margin = 0.005 * counts.total()
        heavy_hitters = {
            row.card_id: row.estimated_count for row in estimates if row.side == side
        }
        assert (
            heavy_hitters.keys()
            >= {card_id for card_id, count in counts.items() if count >= 2 * margin}
            != set()
        )
        assert all(
            counts[card_id] >= margin >= abs(counts[card_id] - estimate)
            for card_id, estimate in heavy_hitters.items()
        )
