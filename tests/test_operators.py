import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cardmill.operators import ordered, reachability
from cardmill.operators.components import connected_components
from cardmill.operators.dedup import deduplicate_by_optional_key
from cardmill.operators.joins import lookup_join
from cardmill.operators.ordered import (
    with_previous,
    with_row_numbers,
    with_running_totals,
)
from cardmill.operators.pagerank import page_rank
from cardmill.operators.reachability import earliest_arrivals
from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings

MOVES_SCHEMA = "at bigint, move bigint, source bigint, node bigint, is_seed boolean"


@pytest.fixture(params=["1", "7", "40"])
def slices(spark, request, monkeypatch):
    """Disable partition coalescing so that groups span multiple partitions."""
    monkeypatch.setattr(ordered, "SMALL_GROUP", 20)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        spark, {**no_coalesce_conf, "spark.sql.shuffle.partitions": request.param}
    ):
        yield


@pytest.fixture(scope="module")
def lopsided(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([5, 5, None, rng.randint(1, 9)]), step, rng.randint(-9, 9))
        for step in range(300)
    ]
    return make_df(spark, "key int, step int, value int", rng.sample(rows, len(rows)))


def test_running_totals_match_window_sum(lopsided, slices):
    expected = lopsided.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key").orderBy("step"))
    )
    assert_same_rows(
        with_running_totals(lopsided, ["key"], ["step"], {"total": F.col("value")}),
        expected,
    )


def test_previous_value_carries_across_all_null_partitions(lopsided, slices):
    sparse_col = F.when(F.col("value") == 9, F.col("step"))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = lopsided.withColumn(
        "previous", F.last(sparse_col, True).over(preceding_window)
    )
    assert_same_rows(
        with_previous(lopsided, ["key"], ["step"], sparse_col, "previous"), expected
    )


def test_row_numbers_have_no_gaps(lopsided, slices):
    assert collect_sorted_rows(
        with_row_numbers(lopsided, ["step"], "n"), "step", "n"
    ) == [(n, n + 1) for n in range(300)]


def test_null_keys_are_deduplicated_unless_all_keys_are_null(spark):
    def get_retained_positions(ids):
        df = make_df(spark, "place int, id int", enumerate(ids))
        return collect_sorted_rows(
            deduplicate_by_optional_key(df, "id", ["place"]), "place"
        )

    assert get_retained_positions([None, None, 1]) == [(0,), (2,)]
    assert get_retained_positions([None, None]) == [(0,), (1,)]


def test_lookup_keeps_unmatched_rows_and_never_matches_nulls(spark):
    df = make_df(spark, "card int", [(1,), (2,), (None,)])
    lookup_df = make_df(spark, "id int, name string", [(1, "a"), (None, "b")])
    assert collect_sorted_rows(lookup_join(df, lookup_df, {"card": "id"})) == [
        (None, None),
        (1, "a"),
        (2, None),
    ]


@pytest.mark.parametrize("edges_per_chunk", ["20", "10000"])
def test_connected_components_with_long_chain_hub_and_random_edges(
    spark, edges_per_chunk
):
    rng = random.Random(5)
    edges = [*pairwise(range(400)), *((-(2**63), leaf) for leaf in range(1000, 1300))]
    edges += [
        (rng.randint(2000, 2300), rng.randint(2301, 2600)) for _ in range(250)
    ] * 2
    edges_df = make_df(
        spark, "x bigint, y bigint", [*edges, (7000, 7000), (7001, None)]
    )
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_chunk}
    ):
        result_df = connected_components(edges_df, batches_per_chunk=1)
    assert_same_rows(
        result_df,
        [
            (node, min(members), len(members))
            for node, members in brute_force.components(edges).items()
        ],
    )


def test_page_rank_is_unchanged_when_hub_edges_are_split(spark):
    rng = random.Random(7)
    edges = [
        (rng.choice([0, rng.randint(1, 30)]), rng.randint(0, 60), rng.uniform(1, 9))
        for _ in range(200)
    ]
    scores_df = page_rank(
        make_df(spark, "source bigint, target bigint, weight double", edges),
        4,
        0.85,
        edges_per_lane=5,
    )
    assert_same_rows(scores_df, brute_force.page_rank(edges, 4).items())


def search(spark, edges, **options):
    edges_df = make_df(spark, MOVES_SCHEMA, edges)
    return earliest_arrivals(
        edges_df.filter("is_seed").select("node", "at", "move"),
        edges_df.drop("is_seed"),
        **options
    )


@pytest.mark.parametrize("passes_before_shortcuts", [0, 99])
def test_earliest_arrivals_in_random_graph_with_tied_timestamps(
    spark, passes_before_shortcuts
):
    rng = random.Random(11)
    edges = [
        (
            rng.randint(0, 25),
            edge_id,
            rng.randint(0, 90),
            rng.randint(0, 90),
            edge_id < 4,
        )
        for edge_id in range(500)
    ]
    result_df = search(spark, edges, passes_before_shortcuts=passes_before_shortcuts)
    assert_same_rows(result_df, brute_force.earliest_arrivals(edges))


def test_shortcuts_traverse_long_chain_in_few_iterations(spark, monkeypatch):
    calls = Counter()
    original_settle = reachability._settle
    monkeypatch.setattr(
        reachability,
        "_settle",
        lambda df: calls.update(["pass"]) or original_settle(df),
    )
    # The chain is seeded at edge 5 and broken near its end by two edges with the same timestamp.
    edges = [
        (step - (step > 480), step, step, step + 1, step == 5) for step in range(500)
    ]
    assert_same_rows(
        search(spark, edges, passes_before_shortcuts=1),
        brute_force.earliest_arrivals(edges),
    )
    assert calls["pass"] <= 12


def test_interleaved_unrelated_edges_do_not_slow_convergence_on_long_chains(
    spark, monkeypatch
):
    calls = Counter()
    original_settle = reachability._settle
    monkeypatch.setattr(
        reachability,
        "_settle",
        lambda df: calls.update(["pass"]) or original_settle(df),
    )
    edges = []
    for first_card, noise_types in (
        (0, ["funding", "arrival"]),
        (5000, ["arrival", "departure"]),
    ):
        for card in range(first_card, first_card + 500):
            noise_edges = {
                "funding": (-1, 1000 + card),
                "arrival": (1000 + card, card),
                "departure": (card, 2000 + card),
            }
            for source, target in (
                *map(noise_edges.get, noise_types),
                (card, card + 1),
            ):
                edges.append(
                    (
                        len(edges),
                        len(edges),
                        source,
                        target,
                        (source, target) == (first_card, first_card + 1),
                    )
                )
    assert_same_rows(search(spark, edges), brute_force.earliest_arrivals(edges))
    assert calls["pass"] < 40
