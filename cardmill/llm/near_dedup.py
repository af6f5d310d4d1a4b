"""Exact Jaccard similarity join over word shingles, returning connected components of near-duplicate documents.

PartEnum signatures guarantee that every similar pair shares a candidate group. Candidate groups are verified in
tiles of bounded size, and each tile emits only a spanning forest rather than all matching pairs. Most groups fit in
one tile. A large group is first verified in overlapping blocks, which takes linear time and connects large clusters
of near duplicates; only the members outside its largest component are then compared with all other members.
Shingles are compared by their 64-bit hashes.

Computing each document's degree requires comparing every pair of distinct sets in a candidate group. In that mode
all pairs of blocks are compared, each pair of sets is counted in the first group that contains both, and tiles emit
only aggregated counts.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.arrays import first_occurrence_mask, duplicate_mask
from cardmill.llm.partenum import (
    SimilarityConfig,
    build_candidate_groups,
    find_shared_signatures,
)
from cardmill.llm.selection import split_by_id
from cardmill.llm.texts import map_batches, map_texts, iter_text_slices, encode_utf8
from cardmill.operators.components import connected_components, find_component_roots
from cardmill.operators.joins import lookup_join
from cardmill.workspace import checkpoint, checkpoint_with_metrics, temporary_table

# A document's weight is its shingle count plus this overhead, so block weight bounds both shingles and documents.
DOCUMENT_OVERHEAD = 1000
BLOCK_WEIGHT = 500_000
SHINGLES_PER_PRODUCT = 4096
EDGES_PER_BATCH = 10_000

_TILE_KEYS = ("anchor", "down", "across")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum id in its connected component.

    Texts are split on ASCII whitespace, ASCII-lowercased and never truncated. The similarity threshold is inclusive.
    A text that is null or has no words has no shingles and matches nothing. A row with a null id also matches nothing
    and gets a null component. Duplicate rows each get a result; texts that share an id act as a single graph node.
    `block_weight` controls task size and does not affect the result.

    `count_links` adds `n_links`, the number of other documents similar to this one, including exact duplicates.
    An id is counted once for each of its distinct shingle sets. Counting takes time quadratic in the size of a
    cluster of distinct near duplicates.
    """
    docs = docs.select(F.col("doc_id").cast("long"), encode_utf8())
    sets = checkpoint(
        map_texts(
            docs,
            partial(_compute_set_sizes_and_digests, similarity),
            "n_shingles long, digest binary",
        )
    )
    # Join only one representative (the leader) per distinct set, so exact duplicates add no further work.
    leaders = sets.groupBy("digest").agg(F.min("doc_id").alias("leader"))
    is_leader = (
        F.col("doc_id").eqNullSafe(F.col("leader")) & F.col("leader").isNotNull()
    )
    sets, metrics = checkpoint_with_metrics(
        lookup_join(sets, leaders, "digest"),
        shingles=F.sum(F.when(is_leader, F.col("n_shingles"))),
    )
    non_leaders = (
        sets.groupBy("doc_id")
        .agg(F.some(is_leader).alias("leads"))
        .filter(~F.col("leads"))
    )
    _, leader_docs = split_by_id(docs, non_leaders)

    with temporary_table(
        docs.sparkSession,
        find_shared_signatures(leader_docs, similarity, metrics["shingles"] or 0),
    ) as signatures:
        members = checkpoint(build_candidate_groups(signatures))
    component = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "leader", "doc_id")
    )
    columns = ["doc_id", "n_shingles", component.alias("component_id")]
    if count_links:
        components, degrees = _find_components_and_degrees(
            members, sets, leader_docs, similarity, block_weight
        )
        sets = lookup_join(sets, degrees, "digest")
        columns.append(
            F.coalesce(
                F.when(F.col("doc_id").isNotNull(), F.col("links")), F.lit(0)
            ).alias("n_links")
        )
    else:
        components = _find_components(members, leader_docs, similarity, block_weight)
    return lookup_join(sets, components, {"leader": "node"}).select(columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full rows of the minimum id in each component. Rows that share an id are kept or dropped together."""
    components = near_duplicate_groups(docs, similarity)
    _, deduplicated = split_by_id(
        docs, components.filter(F.col("doc_id") != F.col("component_id"))
    )
    return deduplicated


def _compute_set_sizes_and_digests(
    similarity: SimilarityConfig, texts: list[bytes]
) -> tuple[list[int], list[bytes | None]]:
    sets = similarity.shingle_sets(texts)
    return list(map(len, sets)), [
        hashlib.sha256(shingles).digest() if len(shingles) else None
        for shingles in sets
    ]


def _block_count(block_weight: int) -> Column:
    return F.least(
        F.ceil(F.sum(F.col("size") + DOCUMENT_OVERHEAD) / block_weight), F.count("*")
    )


def _with_block_count(members: DataFrame, block_count: Column) -> DataFrame:
    """Add each candidate group's block count as `blocks` and drop singleton groups."""
    group_sizes = members.groupBy("anchor").agg(
        F.count("*").alias("n"), block_count.alias("blocks")
    )
    return lookup_join(
        members, group_sizes.filter(F.col("n") > 1).drop("n"), "anchor", "inner"
    )


def _find_components_and_degrees(
    members: DataFrame,
    sets: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> tuple[DataFrame, DataFrame]:
    """Compare all candidate pairs; return the `component` per matched `node` and the degree (`links`) per `digest`."""
    distinct_sets = checkpoint(
        sets.filter(F.col("leader").isNotNull())
        .groupBy("digest", "leader", F.col("n_shingles").alias("size"))
        .agg(F.count_distinct("doc_id").alias("copies"))
    )
    members = lookup_join(
        members.select("anchor", "doc_id").distinct(),
        distinct_sets,
        {"doc_id": "leader"},
        "inner",
    )
    members = checkpoint(_with_block_count(members, _block_count(block_weight)))
    texts = checkpoint(split_by_id(docs, members)[0])
    cumulative_window = Window.partitionBy("digest").orderBy("anchor")
    tiles = (
        members.withColumn(
            "anchors_so_far", F.collect_list("anchor").over(cumulative_window)
        )
        .withColumn("own", _block_id("blocks", 0))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"down": F.least("own", "other"), "across": F.greatest("own", "other")}
        )
        .select(*_TILE_KEYS, "doc_id", "digest", "copies", "own", "anchors_so_far")
    )
    tile_results = checkpoint(
        _map_tiles(
            tiles,
            texts,
            similarity,
            _emit_tile_edges_and_degrees,
            "a long, b long, digest binary, links long",
        )
    )
    components = connected_components(
        tile_results.filter(F.col("a") != F.col("b")).select("a", "b")
    ).drop("size")
    partial_degrees = tile_results.select("digest", "links").union(
        distinct_sets.select("digest", F.col("copies") - 1)
    )
    return components, partial_degrees.groupBy("digest").agg(
        F.sum("links").alias("links")
    )


def _find_components(
    members: DataFrame, docs: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return the `component` of each `node` that is similar to another member of one of its candidate groups."""
    block_count = _block_count(block_weight)
    members, metrics = checkpoint_with_metrics(
        _with_block_count(members, block_count), blocks=F.max("blocks")
    )
    texts = checkpoint(split_by_id(docs, members)[0])

    # Hash each member into two independently chosen blocks, so the overlap connects a candidate group's blocks.
    block_ids = F.array_distinct(
        F.array(_block_id("blocks", 0), _block_id("blocks", 1))
    )
    tiles = members.select(
        "anchor", F.explode(block_ids).alias("down"), F.lit(0).alias("across"), "doc_id"
    )
    components = connected_components(
        _verify_candidates(tiles, texts, similarity)
    ).drop("size")
    if (metrics["blocks"] or 0) <= 1:
        return components
    tiles = _build_residual_tiles(
        members.filter(F.col("blocks") > 1), components, block_count
    )
    residual_edges = checkpoint(_verify_candidates(tiles, texts, similarity))
    return (
        components
        if residual_edges.isEmpty()
        else connected_components(components.union(residual_edges)).drop("size")
    )


def _build_residual_tiles(
    members: DataFrame, components: DataFrame, block_count: Column
) -> DataFrame:
    """Build tiles that pair each member outside its candidate group's largest component with all other members."""
    members = lookup_join(members, components, {"doc_id": "node"}).withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    members = checkpoint(members)
    counts = members.groupBy("anchor", "component").count()
    largest = counts.groupBy("anchor").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    residual_members = checkpoint(
        lookup_join(members, largest, ["anchor", "component"], "left_anti")
    )
    residual_block_counts = residual_members.groupBy("anchor").agg(
        block_count.alias("stray_blocks")
    )

    def explode_block_ids(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def assign_tiles(df: DataFrame, row_block: Column, col_block: Column) -> DataFrame:
        return (
            lookup_join(df, residual_block_counts, "anchor", "inner")
            .select("anchor", row_block, col_block, "doc_id")
            .toDF(*_TILE_KEYS, "doc_id")
        )

    residual_rows = assign_tiles(
        residual_members, _block_id("stray_blocks", 0), explode_block_ids("blocks")
    )
    return residual_rows.union(
        assign_tiles(members, explode_block_ids("stray_blocks"), _block_id("blocks", 1))
    )


def _block_id(count_col: str, seed: int) -> Column:
    return F.pmod(F.xxhash64("anchor", "doc_id", F.lit(seed)), F.col(count_col))


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the similar documents in each tile. The output is deterministic across task retries."""
    return _map_tiles(tiles, texts, similarity, _emit_tile_edges, "a long, b long")


def _map_tiles(
    tiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply `tile_fn` to each tile's members, shingle sets and adjacency matrix, and return the rows it emits."""
    tile_docs = (
        lookup_join(tiles, texts, "doc_id", "inner")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "doc_id")
    )
    return map_batches(
        tile_docs, partial(_process_tile_batches, similarity, tile_fn), schema
    )


def _process_tile_batches(
    similarity: SimilarityConfig, tile_fn: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_members() -> Iterator[tuple]:
        for rows, texts in iter_text_slices(batches):
            columns = rows.to_pydict()
            records = [dict(zip(columns, values)) for values in zip(*columns.values())]
            yield from zip(
                map(itemgetter(*_TILE_KEYS), records),
                records,
                similarity.shingle_sets(texts),
            )

    def iter_results() -> Iterator[dict]:
        for _, tile in groupby(iter_members(), itemgetter(0)):
            _, records, sets = zip(*tile)
            sizes = np.array([len(shingles) for shingles in sets])
            yield from tile_fn(
                records,
                sets,
                similarity.holds(
                    _pairwise_intersection_sizes(sets), sizes[:, None] + sizes
                ),
            )

    results = iter_results()
    while batch := list(islice(results, EDGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch)


def _edges_to_roots(members: Sequence[dict], adjacency: np.ndarray) -> list[dict]:
    """Return an edge from each tile member to the first member of its component, which may be itself."""
    roots = find_component_roots(np.array(np.nonzero(adjacency)), len(members)).tolist()
    return [
        {"a": member["doc_id"], "b": members[root]["doc_id"]}
        for member, root in zip(members, roots)
    ]


def _emit_tile_edges(
    members: Sequence[dict], _: Sequence[np.ndarray], adjacency: np.ndarray
) -> Iterator[dict]:
    return (
        edge for edge in _edges_to_roots(members, adjacency) if edge["a"] != edge["b"]
    )


def _emit_tile_edges_and_degrees(
    members: Sequence[dict], sets: Sequence[np.ndarray], adjacency: np.ndarray
) -> Iterator[dict]:
    """Yield each member's edge to its root and its partial degree (`links`) from pairs counted in no other tile."""
    # The join on doc_id returns every row with that id, so pick one representative row per set that the id leads.
    index_by_digest = {
        member["digest"]: i
        for i, (member, shingles) in enumerate(zip(members, sets))
        if hashlib.sha256(shingles).digest() == member["digest"]
    }
    copies = np.array(
        [
            member["copies"] * (index_by_digest.get(member["digest"]) == i)
            for i, member in enumerate(members)
        ]
    )
    is_diagonal = members[0]["down"] == members[0]["across"]
    side = (
        np.arange(len(members))
        if is_diagonal
        else np.array([member["own"] for member in members])
    )
    is_first_shared_group = (
        _pairwise_intersection_sizes(
            [np.array(member["anchors_so_far"]) for member in members]
        )
        == 1
    )
    degrees = (
        (adjacency & is_first_shared_group & (side[:, None] != side)) @ copies
    ) * (copies > 0)
    for member, edge, degree in zip(
        members, _edges_to_roots(members, adjacency), degrees.tolist()
    ):
        if degree or edge["a"] != edge["b"]:
            yield edge | {"digest": member["digest"], "links": degree}


def _pairwise_intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices. Only off-diagonal entries are valid."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    order = order[duplicate_mask(shingles[order])]
    row_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    col_idx = np.cumsum(first_occurrence_mask(shingles[order])) - 1
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for first_col in range(0, col_idx.max(initial=-1) + 1, SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(
            col_idx, [first_col, first_col + SHINGLES_PER_PRODUCT]
        )
        incidence = np.zeros((len(sets), col_idx[end - 1] - first_col + 1), np.float32)
        incidence[row_idx[start:end], col_idx[start:end] - first_col] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
