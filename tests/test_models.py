"""Model tests covering held-out accuracy, label leakage and degenerate input."""

import math
import os
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmill.cleaning.warehouse import (
    final_cards,
    final_logs,
    final_users,
    unique_transactions,
)
from cardmill.definitions import expand_parser_macros
from cardmill.functions.readings import strict_integer
from cardmill.functions.times import timestamp_ntz_literal
from cardmill.models import anomalies, forecast, queries, risk, segments, templates
from cardmill.snapshot import Snapshot
from tests.brute_force import area_under_curve
from tests.support import (
    AS_OF,
    TRAINING_CUTOFF,
    assert_same_rows,
    run_sql_definition,
    make_df,
    collect_sorted_rows,
    run_sql,
    staged,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sizeable_dir(request):
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.param)


def held_out_statuses(data_dir):
    transactions = run_sql_definition(data_dir, "unique_transactions")
    held_out_rows = (
        row for row in transactions if row["TransactionTimestamp"] >= TRAINING_CUTOFF
    )
    return {row["TransactionID"]: row["TransactionStatus"] for row in held_out_rows}


def reference_labels(data_dir):
    sql = "SELECT $strict(transaction_id), bool_or(is_fraud) FROM fraud_reviews WHERE is_fraud IS NOT NULL GROUP BY 1"
    return dict(run_sql(data_dir, expand_parser_macros(sql))[1])


def test_fraud_scores_rank_held_out_fraud_higher(spark, sizeable_dir):
    scores = dict(queries.fraud_score_model(spark, sizeable_dir).collect())
    labels = reference_labels(sizeable_dir)
    assert scores.keys() == held_out_statuses(sizeable_dir).keys()
    assert all(0 <= score <= 1 for score in scores.values())
    assert (
        area_under_curve(
            [
                (score, labels[txn_id])
                for txn_id, score in scores.items()
                if txn_id in labels
            ]
        )
        >= 0.70
    )


def test_failure_risks_meet_auc_and_calibration_thresholds(spark, sample_dir):
    risks = dict(queries.failure_risk_model(spark, sample_dir).collect())
    statuses = held_out_statuses(sample_dir)
    assert risks.keys() == statuses.keys()
    labelled_scores = [
        (risks[txn_id], statuses[txn_id] == "failed")
        for txn_id in risks
        if statuses[txn_id] in ("failed", "completed")
    ]
    assert area_under_curve(labelled_scores) >= 0.70
    assert (
        abs(np.mean([probability - failed for probability, failed in labelled_scores]))
        <= 0.03
    )


def test_held_out_statuses_do_not_leak_into_failure_risks(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    is_held_out = F.col("TransactionTimestamp") >= timestamp_ntz_literal(
        TRAINING_CUTOFF
    )
    modified_status = F.when(is_held_out, "failed").otherwise(
        F.col("TransactionStatus")
    )
    before, after = (
        dict(
            risk.failure_risks(transactions, snapshot.cards, TRAINING_CUTOFF).collect()
        )
        for transactions in (
            snapshot.movements,
            snapshot.movements.withColumn("TransactionStatus", modified_status),
        )
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_held_out_labels_do_not_leak_into_fraud_scores(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    reviews = snapshot.table("fraud_reviews")
    is_held_out = strict_integer(F.col("transaction_id")).isin(
        list(held_out_statuses(awkward_dir))
    )
    flipped = reviews.withColumn(
        "is_fraud", F.when(is_held_out, ~F.col("is_fraud")).otherwise(F.col("is_fraud"))
    )
    before, after = (
        dict(
            risk.fraud_scores(
                snapshot.movements, snapshot.cards, labels, TRAINING_CUTOFF
            ).collect()
        )
        for labels in (reviews, flipped)
    )
    assert not flipped.exceptAll(reviews).isEmpty() and after == pytest.approx(
        before, abs=1e-6
    )


def test_fraud_scores_default_to_one_half_without_labels(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    scores = risk.fraud_scores(
        snapshot.movements,
        snapshot.cards,
        snapshot.table("fraud_reviews").limit(0),
        TRAINING_CUTOFF,
    )
    assert collect_sorted_rows(scores.select("fraud_score").distinct()) == [(0.5,)]


def test_segments_explain_most_of_the_variance(spark, sizeable_dir):
    result = queries.user_behaviour_clusters(spark, sizeable_dir)
    feature_columns = (
        "TotalBalance",
        "TotalAmountLast90Days",
        "TransactionCountLast90Days",
    )
    users = run_sql_definition(sizeable_dir, "rated_users")
    expected = [
        (user["UserID"], *(math.log1p(max(user[name], 0)) for name in feature_columns))
        for user in users
    ]
    assert_same_rows(result.drop("segment"), expected)
    matrix = np.array(result.drop("user_id").collect())
    features = matrix[:, :3] / matrix[:, :3].std(axis=0)
    labels = matrix[:, 3]
    assert set(labels) == set(range(5))
    within_variance = sum(
        features[labels == label].var(axis=0).sum() * (labels == label).mean()
        for label in range(5)
    )
    assert within_variance / features.var(axis=0).sum() <= 0.30


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_input_gets_one_segment_per_feature_vector(spark, distinct):
    balances = [0] * 200 + [10**power for power in range(1, distinct)]
    rows = (
        {"id": f"{user_id}", "total_balance": f"{balance}"}
        for user_id, balance in enumerate(balances)
    )
    users = final_users(staged(spark, "users", *rows))
    cards = final_cards(staged(spark, "cards"))
    transactions = unique_transactions(staged(spark, "transactions"))
    clusters = (
        segments.user_behaviour_clusters(users, cards, transactions, AS_OF)
        .select("segment", "log_balance")
        .distinct()
    )
    assert [row[0] for row in collect_sorted_rows(clusters)] == list(range(distinct))


def test_forecast_error_on_held_out_days_is_within_tolerance(spark, sample_dir):
    summary = run_sql_definition(sample_dir, "daily_transaction_summary")
    actuals = {row["TransactionDate"]: row["TotalTransactions"] for row in summary}
    predicted = dict(queries.daily_volume_forecast(spark, sample_dir).collect())
    assert sorted(predicted) == [
        date(2024, 3, 27) + timedelta(days=n) for n in range(14)
    ]
    assert sum(
        abs(value - actuals[day]) for day, value in predicted.items()
    ) <= 0.12 * sum(map(actuals.get, predicted))


def test_forecast_uses_only_training_window_and_is_non_negative(spark):
    start_date = date(2024, 1, 1)
    declining_counts = [(start_date + timedelta(days=n), 30 - n) for n in range(28)]
    out_of_window_counts = [
        (start_date - timedelta(days=1), 999),
        (start_date + timedelta(days=28), 999),
    ]
    summary = make_df(
        spark,
        "TransactionDate date, TotalTransactions bigint",
        declining_counts + out_of_window_counts,
    )
    predicted = forecast.daily_volume_forecast(
        summary, start_date, declining_counts[-1][0], horizon=4
    )
    assert [row[1] for row in collect_sorted_rows(predicted)] == pytest.approx(
        [2, 1, 0, 0], abs=1e-9
    )


def test_per_card_amount_hour_and_payee_outliers_score_highest(spark):
    baseline_rows = [{"amount": f"{20 + n % 5}"} for n in range(40)]
    other_card_rows = [
        {
            "from_card_id": "2",
            "to_card_id": "8",
            "amount": "9000",
            "created_at": "2024-01-01 03:00",
        }
    ] * 40
    outliers = [
        {"amount": "9000"},
        {"created_at": "2024-01-01 03:00"},
        {"to_card_id": "8"},
    ]
    null_card_rows = [{"from_card_id": None, "to_card_id": None, "amount": "-5"}]
    rows = (
        {"id": f"{n}", **row}
        for n, row in enumerate(
            outliers + baseline_rows + other_card_rows + null_card_rows
        )
    )
    defaults = {
        "from_card_id": "1",
        "to_card_id": "7",
        "amount": "22",
        "created_at": "2024-01-01 13:00",
    }
    transactions = unique_transactions(staged(spark, "transactions", *rows, **defaults))
    scores = anomalies.transaction_anomaly_scores(
        transactions, final_cards(staged(spark, "cards"))
    ).collect()
    assert len(scores) == 84 and all(
        0 <= row.anomaly_score < math.inf for row in scores
    )
    scores_with_card = [row for row in scores if row.card_id is not None]
    for txn_id, feature in enumerate(("amount", "hour", "payee")):
        assert (
            max(
                scores_with_card, key=lambda row: row[f"{feature}_surprise"]
            ).transaction_id
            == txn_id
        )
    assert {
        row.transaction_id
        for row in sorted(scores_with_card, key=lambda row: row.anomaly_score)[-3:]
    } == {0, 1, 2}


def test_unsupervised_anomaly_scores_rank_fraud_higher(spark, sample_dir):
    result = queries.transaction_anomaly_scores(spark, sample_dir)
    scores = dict(result.select("transaction_id", "anomaly_score").collect())
    assert len(scores) == len(run_sql_definition(sample_dir, "unique_transactions"))
    labelled_scores = [
        (scores[txn_id], is_fraud)
        for txn_id, is_fraud in reference_labels(sample_dir).items()
        if txn_id in scores
    ]
    assert area_under_curve(labelled_scores) >= 0.60


def test_templates_keep_common_tokens_and_mask_variable_tokens(spark):
    # Log messages are synthetic.
    names = ["Ann", "Bo Li", "Cy", "Di"]
    entries = [
        (f"Declined for {name} with code D{n}", "1") for n, name in enumerate(names)
    ]
    entries += [
        (f" Paid {n}.50\n" + f"  at step{n}\n" * n, f"{n + 1}") for n in range(1, 4)
    ] + [(None, None)]
    log_rows = (
        {"id": f"{n}", "log_message": text, "transaction_id": txn_id}
        for n, (text, txn_id) in enumerate(entries)
    )
    transaction_rows = [{"id": "1", "status": "failed"}, {"id": "2"}]
    transactions = staged(
        spark, "transactions", *transaction_rows, amount="1", created_at="2024-01-01"
    )
    result = templates.log_message_templates(
        final_logs(staged(spark, "logs", *log_rows)), unique_transactions(transactions)
    )
    assert collect_sorted_rows(
        result,
        "template",
        "log_count",
        "transaction_count",
        "failed_transactions",
        "failure_rate",
    ) == [
        (None, 1, 0, 0, None),
        ("Declined for <*> with code D<n>", 4, 1, 1, 1.0),
        ("Paid <n> at step<n>", 3, 1, 0, 0.0),
    ]


def test_top_templates_cover_most_sample_logs(spark, sample_dir):
    template_rows = sorted(
        queries.log_message_templates(spark, sample_dir).collect(),
        key=lambda row: -row.log_count,
    )
    total_logs = len(run_sql_definition(sample_dir, "final_logs"))
    assert sum(row.log_count for row in template_rows) == total_logs
    assert sum(row.log_count for row in template_rows[:15]) >= 0.95 * total_logs
    assert (
        max(template_rows, key=lambda row: row.failed_transactions).failure_rate > 0.5
    )
