"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hash node that it is known to be connected to. Using only
direct neighbours already removes a constant fraction of the nodes for any graph shape, so even a long chain
converges in a logarithmic number of iterations, each with fewer edges than the last. Tasks contract further
by computing local components within bounded chunks of edges. A node's edges never have to be in the same
task, so high-degree nodes do not cause skew.
"""

import sys
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmill.operators.joins import lookup_join
from cardmill.workspace import checkpoint, temporary_table

# Arrow batches that a task holds in memory at once: a million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return each connected `node` with its `component` (the lowest node id in it) and the component's `size`.

    `edges` has two bigint columns. Edge direction, duplicates, self-loops and edges with a null are ignored.
    """
    edges, merge_maps = edges.toDF("a", "b"), []
    with ExitStack() as stack:
        for seed in count():
            # A checkpoint would retain Spark's size estimate, which the two joins below cube on every iteration.
            distinct_edges = stack.enter_context(
                temporary_table(edges.sparkSession, _distinct_edges(edges))
            )
            if merge_maps and distinct_edges.isEmpty():
                break
            merge_maps.append(
                checkpoint(_find_merge_targets(distinct_edges, seed, batches_per_chunk))
            )
            edges = _relabel_nodes(
                _relabel_nodes(distinct_edges, "a", merge_maps[-1]), "b", merge_maps[-1]
            )
    # Compose the mappings from the smallest graph to the largest so the full node set is processed only once.
    labels = merge_maps.pop()
    while merge_maps:
        labels = checkpoint(_relabel_nodes(merge_maps.pop(), "target", labels))
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "target").drop("target")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(
    edges: DataFrame, seed: int, batches_per_chunk: int
) -> DataFrame:
    """Map each `node` to its merge `target`: the lowest-ranked node connected to it within any chunk."""
    ranked = edges.select(
        "a",
        "b",
        *(
            F.xxhash64(endpoint, F.lit(seed)).alias(f"{endpoint}_rank")
            for endpoint in "ab"
        ),
    )
    candidates = ranked.mapInArrow(
        partial(_find_chunk_components, batches_per_chunk),
        "node long, option long, rank long",
    )
    return candidates.groupBy("node").agg(F.min_by("option", "rank").alias("target"))


def _find_chunk_components(
    batches_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per chunk that maps each node to the lowest-ranked node of its local component."""
    while chunk := list(islice(batches, batches_per_chunk)):
        a, b, a_rank, b_rank = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        ranks = np.concatenate([a_rank, b_rank])[first_indices]
        rank_order = np.argsort(ranks)
        roots = rank_order[
            find_component_roots(
                np.argsort(rank_order)[endpoints].reshape(2, -1), len(nodes)
            )
        ]
        yield pa.record_batch(
            {"node": nodes[rank_order], "option": nodes[roots], "rank": ranks[roots]}
        )


def find_component_roots(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest connected node for each node in `range(num_nodes)`. Each column of `edges` is one edge."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
        edges = roots[edges]
    return roots


def _relabel_nodes(df: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, if it has one."""
    joined = lookup_join(
        df, merge_map.select("node", F.col("target").alias("_target")), {column: "node"}
    )
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
