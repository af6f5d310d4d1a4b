"""Payment graph analysis. Nodes are cards, including unknown ones, and edges are final transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardmill.cleaning.verdicts import aggregate_fraud_labels
from cardmill.cleaning.warehouse import has_status, is_flagged, is_transfer
from cardmill.operators.components import connected_components
from cardmill.operators.joins import lookup_join
from cardmill.operators.pagerank import page_rank
from cardmill.operators.reachability import earliest_arrivals
from cardmill.policy import COMPLETED
from cardmill.workspace import checkpoint


def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Return each card linked to another by a flagged transfer, with its ring (connected component)."""
    is_edge = is_flagged() & is_transfer() & (F.col("FromCardID") != F.col("ToCardID"))
    edges = checkpoint(
        transactions.filter(is_edge).groupBy("FromCardID", "ToCardID").count()
    )
    members = connected_components(edges.drop("count")).toDF(
        "card_id", "ring_id", "ring_size"
    )
    sent_counts = edges.groupBy(F.col("FromCardID").alias("card_id")).agg(
        F.sum("count").alias("sent")
    )
    ring_totals = (
        members.join(sent_counts, "card_id")
        .groupBy("ring_id")
        .agg(F.sum("sent").alias("ring_transfers"))
    )
    return lookup_join(members, ring_totals, "ring_id")


def fraud_money_trail(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each card reachable by funds from confirmed fraud, with the earliest arrival time and transaction.

    Funds propagate through completed transfers sent strictly after they arrived.
    """
    confirmed_fraud = aggregate_fraud_labels(reviews).filter("is_fraud")
    edges = checkpoint(
        transactions.filter(
            _is_completed_with_positive_amount() & F.col("ToCardID").isNotNull()
        )
        .join(confirmed_fraud, "TransactionID", "left")
        .select(
            F.when(is_transfer(), F.col("FromCardID")).alias("source"),
            F.col("ToCardID").alias("node"),
            F.col("TransactionTimestamp").alias("at"),
            F.col("TransactionID").alias("move"),
            "is_fraud",
        )
        .dropna("all", subset=["source", "is_fraud"])
    )
    seeds = edges.filter("is_fraud").select("node", "at", "move")
    arrivals = earliest_arrivals(seeds, edges.dropna(subset="source").drop("is_fraud"))
    return arrivals.toDF("card_id", "reached_at", "via_transaction_id")


def card_flow_rank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute amount-weighted PageRank over completed payments. Cards where funds concentrate rank highest."""
    edges = transactions.filter(
        _is_completed_with_positive_amount()
        & (F.col("FromCardID") != F.col("ToCardID"))
    ).select(
        F.col("FromCardID").alias("source"),
        F.col("ToCardID").alias("target"),
        F.col("TransactionAmount").alias("weight"),
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "card_id")


def _is_completed_with_positive_amount() -> Column:
    return has_status(COMPLETED) & (F.col("TransactionAmount") > 0)
