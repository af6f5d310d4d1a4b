"""Earliest-arrival search in a temporal graph, where edge times must strictly increase along a path."""

from collections.abc import Iterator
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.operators.columns import explode_records
from cardmill.operators.joins import ROW_BYTES, broadcast_if_small, lookup_join
from cardmill.operators.ordered import with_previous
from cardmill.workspace import checkpoint_with_metrics, temporary_table

# Shortcuts cost a join over all edges per iteration, so they are enabled only after this many iterations and
# are rebuilt at increasing intervals.
PASSES_BEFORE_SHORTCUTS = 20


def earliest_arrivals(
    seeds: DataFrame,
    temporal_edges: DataFrame,
    passes_before_shortcuts: int = PASSES_BEFORE_SHORTCUTS,
) -> DataFrame:
    """Return each reachable `node` with its earliest arrival time (`at`) and edge id (`move`, lowest on ties).

    `seeds` holds the initial arrivals: `node`, `at`, `move`. `temporal_edges` has the same columns, with a unique
    `move` id, plus `source`. An edge is traversable if its source was reached strictly earlier. Each iteration expands
    only the nodes whose arrival time just improved. Long searches also prune edges that can no longer improve a result
    and traverse chains with path-doubling shortcuts, which speed up convergence but are not needed for correctness.
    """
    reached, num_improved = _settle(seeds.withColumn("known", F.lit(False)))
    edges = temporal_edges.withColumn("departs", F.col("at"))
    shortcuts = iter(())
    iteration = 0
    rebuild_after = passes_before_shortcuts
    with ExitStack() as stack:
        while num_improved:
            if (iteration := iteration + 1) > rebuild_after:
                # A checkpoint would retain Spark's size estimate, which each path-doubling step squares.
                edges = stack.enter_context(
                    temporary_table(edges.sparkSession, _prune_edges(edges, reached))
                )
                shortcuts, rebuild_after = (
                    _generate_shortcuts(edges),
                    2 * iteration + PASSES_BEFORE_SHORTCUTS,
                )
            candidates = _extend_arrivals(
                edges,
                broadcast_if_small(
                    reached.filter("improved"), num_improved * ROW_BYTES
                ),
            )
            if (paths := next(shortcuts, None)) is not None:
                candidates = candidates.unionByName(_extend_arrivals(paths, reached))
            reached, num_improved = _settle(
                candidates.unionByName(
                    reached.drop("improved").withColumn("known", F.lit(True))
                )
            )
    return reached.drop("improved")


def _extend_arrivals(paths: DataFrame, reached: DataFrame) -> DataFrame:
    """Return candidate arrivals for the paths that depart strictly after their source was reached."""
    source_arrivals = reached.select(
        F.col("node").alias("source"), F.col("at").alias("since")
    )
    traversable = lookup_join(paths, source_arrivals, "source", "inner").filter(
        F.col("departs") > F.col("since")
    )
    return traversable.select("node", "at", "move", F.lit(False).alias("known"))


def _settle(arrivals: DataFrame) -> tuple[DataFrame, int]:
    """Return each node's earliest arrival, flagged `improved` if new or earlier than before, and the flagged count."""
    earliest = F.min(F.struct("at", "move"))
    known_at = F.min(F.when(F.col("known"), F.col("at")))
    earliest_per_node = arrivals.groupBy("node").agg(
        earliest["at"].alias("at"),
        earliest["move"].alias("move"),
        (~earliest["at"].eqNullSafe(known_at)).alias("improved"),
    )
    materialized, metrics = checkpoint_with_metrics(
        earliest_per_node, improved=F.count_if("improved")
    )
    return materialized, metrics["improved"]


def _prune_edges(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Keep edges that depart after a possible arrival at the source and arrive by the target's known time, if any."""
    arrivals = reached.select("node", "at")
    lower_bounds = (
        edges.select("node", "at")
        .union(arrivals)
        .groupBy("node")
        .agg(F.min("at").alias("since"))
    )
    feasible = lookup_join(edges, lower_bounds, {"source": "node"}, "inner").filter(
        F.col("departs") > F.col("since")
    )
    joined = lookup_join(feasible, arrivals.withColumnRenamed("at", "known_at"), "node")
    return joined.filter(F.col("at") <= F.coalesce("known_at", "at")).select(
        *edges.columns
    )


def _generate_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield valid paths of 2, 4, 8... edges until none can be extended. Each edge is the `anchor` of at most two.

    The forward path is extended by the first edge to leave its end after it arrives, and the backward path by the last
    edge to reach its start before it departs. Unrelated arrivals cannot affect the former, nor departures the latter.
    """
    is_forward = F.col("forward")
    paths = _with_neighbours(edges)
    num_extendable = True
    while num_extendable:
        extensions = paths.select(
            "forward", "anchor", F.struct(*paths.columns).alias("other")
        )
        pairs = lookup_join(
            paths, extensions, {"forward": "forward", "neighbour": "anchor"}, "inner"
        )
        doubled = pairs.withColumns(
            {
                name: F.when(is_forward, F.col(f"other.{name}")).otherwise(F.col(name))
                for name in ("node", "at", "move")
            }
            | {
                name: F.when(is_forward, F.col(name)).otherwise(F.col(f"other.{name}"))
                for name in ("source", "departs")
            }
            | {"neighbour": F.col("other.neighbour")}
        )
        finished = paths.filter(F.col("neighbour").isNull())
        paths, metrics = checkpoint_with_metrics(
            doubled.drop("other").unionByName(finished), open=F.count("neighbour")
        )
        num_extendable = metrics["open"]
        yield paths


def _with_neighbours(edges: DataFrame) -> DataFrame:
    """Return one row per edge and direction, with the `neighbour` edge that extends a path in that direction."""
    # Offsets from a fixed origin can be negated to reverse the sort order, for both numeric and timestamp times.
    with_origin = edges.withColumn("origin", edges.select(F.min("at")).scalar())
    origin = F.col("origin")
    event_records = (
        {
            "forward": is_forward,
            "asks": is_probe,
            "place": F.col("node" if is_forward == is_probe else "source"),
            "when": origin - F.col("at") if is_forward else F.col("at") - origin,
        }
        for is_forward in (False, True)
        for is_probe in (False, True)
    )
    # As-of lookup: probes sort before candidates at equal times, so a neighbour is always strictly earlier or later.
    events = with_origin.select("*", explode_records(event_records)).withColumns(
        {"answers": ~F.col("asks"), "anchor": F.col("move")}
    )
    candidate_id = F.when(F.col("answers"), F.col("move"))
    events = with_previous(
        events,
        ["forward", "place"],
        ["when", "answers", "move"],
        candidate_id,
        "neighbour",
    )
    return events.filter("asks").select(
        *edges.columns, "forward", "anchor", "neighbour"
    )
