import re
from collections import Counter

from cardmill.definitions import expand_parser_macros
from cardmill.networks import queries
from tests import brute_force
from tests.support import assert_same_rows, run_sql_definition, run_sql


def is_transfer(row):
    return (row["TransactionType"] or "").lower() == "transfer"


def has_two_cards(row):
    return len({row["FromCardID"], row["ToCardID"]} - {None}) == 2


def completed_money_movements(data_dir):
    transactions = run_sql_definition(data_dir, "unique_transactions")
    return [
        row
        for row in transactions
        if row["TransactionStatus"] == "completed" and row["TransactionAmount"] > 0
    ]


def test_fraud_rings(spark, data_dir):
    flagged_rows = run_sql_definition(data_dir, "fraudulent_transactions")
    edges = [
        (row["FromCardID"], row["ToCardID"])
        for row in flagged_rows
        if is_transfer(row) and has_two_cards(row)
    ]
    rings = brute_force.components(edges)
    transfer_counts = Counter(min(rings[sender]) for sender, _ in edges)
    expected = [
        (card_id, min(ring), len(ring), transfer_counts[min(ring)])
        for card_id, ring in rings.items()
    ]
    assert_same_rows(queries.fraud_rings(spark, data_dir), expected)


def test_linked_users(spark, data_dir):
    first_user_by_contact, edges = {}, []
    for user in run_sql_definition(data_dir, "final_users"):
        contacts = [("self", user["UserID"])]
        if user["IsEmailValid"]:
            contacts.append(("email", user["EmailAddress"]))
        if user["IsPhoneValid"]:
            contacts.append(("phone", re.sub("[^0-9]", "", user["PhoneNumber"])))
        edges += [
            (user["UserID"], first_user_by_contact.setdefault(contact, user["UserID"]))
            for contact in contacts
        ]
    expected = [
        (user_id, min(component), len(component))
        for user_id, component in brute_force.components(edges).items()
    ]
    assert_same_rows(queries.linked_users(spark, data_dir), expected)


def test_fraud_money_trail(spark, data_dir):
    _, fraud_rows = run_sql(
        data_dir,
        expand_parser_macros(
            "SELECT $strict(transaction_id) FROM fraud_reviews WHERE is_fraud"
        ),
    )
    confirmed_fraud_ids = {row[0] for row in fraud_rows}
    temporal_edges = [
        (
            row["TransactionTimestamp"],
            row["TransactionID"],
            row["FromCardID"] if is_transfer(row) else None,
            row["ToCardID"],
            row["TransactionID"] in confirmed_fraud_ids,
        )
        for row in completed_money_movements(data_dir)
        if row["ToCardID"] is not None
    ]
    assert_same_rows(
        queries.fraud_money_trail(spark, data_dir),
        brute_force.earliest_arrivals(temporal_edges),
    )


def test_card_flow_rank(spark, data_dir):
    transactions = filter(has_two_cards, completed_money_movements(data_dir))
    edges = [
        (row["FromCardID"], row["ToCardID"], row["TransactionAmount"])
        for row in transactions
    ]
    assert_same_rows(
        queries.card_flow_rank(spark, data_dir), brute_force.page_rank(edges).items()
    )
