"""Weighted PageRank for a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.operators.columns import explode_records
from cardmill.operators.joins import lookup_join
from cardmill.workspace import checkpoint_with_metrics

# A node's outgoing edges are salted into buckets of about this size to spread them across tasks.
EDGES_PER_SALT_BUCKET = 100_000


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_lane: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from (`source`, `target`, `weight`) edges. Scores sum to 1.

    Weights must be positive and are summed across duplicate edges. A dangling node (no outgoing edges) distributes
    its score evenly across all nodes. Edges are partitioned once; each iteration shuffles only the scores.
    """
    pair_weights = edges.groupBy("source", "target").agg(
        F.sum("weight").alias("weight")
    )
    weighted_edges, metrics = checkpoint_with_metrics(pair_weights, edges=F.count("*"))
    # Spark does not coalesce the small partitions of a cached table, so derive the count from the graph size.
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(metrics["edges"] // edges_per_lane + 1, max_partitions)
    nodes, metrics = checkpoint_with_metrics(
        _compute_node_stats(weighted_edges, edges_per_lane), nodes=F.count("*")
    )
    node_count = max(metrics["nodes"], 1)
    scores = nodes.select("node", "lanes", F.lit(1 / node_count).alias("score"))
    transitions = (
        _build_transitions(weighted_edges, nodes)
        .repartition(num_partitions, "node", "lane")
        .sortWithinPartitions("node", "lane")
        .persist()
    )
    try:
        for _ in range(iterations):
            salted_scores = scores.select(
                "node", "score", F.explode(F.sequence(F.lit(1), "lanes")).alias("lane")
            )
            by_target = transitions.join(
                salted_scores.hint("merge"), ["node", "lane"]
            ).groupBy(F.col("target").alias("node"))
            contributions, metrics = checkpoint_with_metrics(
                by_target.agg(
                    F.max("lanes").alias("lanes"),
                    F.sum(F.col("score") * F.col("share")).alias("received"),
                ),
                passed_on=F.zeroifnull(F.sum("received")),
            )
            # The score mass not propagated along edges comes from teleportation and dangling nodes.
            base_score = (1 - damping * metrics["passed_on"]) / node_count
            scores = contributions.select(
                "node",
                "lanes",
                (base_score + damping * F.col("received")).alias("score"),
            )
    finally:
        transitions.unpersist()
    return scores.drop("lanes")


def _compute_node_stats(edges: DataFrame, edges_per_lane: int) -> DataFrame:
    """Return each `node` with its total outgoing weight (`sent`) and number of salt buckets (`lanes`)."""
    endpoints = explode_records(
        [
            {"node": F.col("source"), "weight": F.col("weight")},
            {"node": F.col("target"), "weight": None},
        ]
    )
    num_buckets = (F.count("weight") / edges_per_lane).cast("int") + 1
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.sum("weight").alias("sent"), num_buckets.alias("lanes"))
    )


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each edge with its transition probability (`share`), plus a zero-weight self-loop per node.

    The self-loops keep nodes without incoming edges in the scores and propagate each node's salt bucket count.
    """
    transitions = lookup_join(edges, nodes, {"source": "node"}).select(
        F.col("source").alias("node"),
        (F.pmod(F.hash("target"), "lanes") + 1).alias("lane"),
        "target",
        (F.col("weight") / F.col("sent")).alias("share"),
    )
    self_loops = nodes.drop("sent").withColumns(
        {"lane": F.lit(1), "target": F.col("node"), "share": F.lit(0.0)}
    )
    return self_loops.unionByName(transitions, allowMissingColumns=True)
