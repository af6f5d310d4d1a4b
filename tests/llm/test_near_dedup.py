import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from cardmill.llm import partenum, queries
from cardmill.llm.definitions import NEAR_DUPLICATE_GROUPS
from cardmill.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from cardmill.llm.partenum import SimilarityConfig, compute_signatures
from tests.llm.corpus import query_documents, documents, edge_case_rows, random_text
from tests.support import assert_same_rows, collect_sorted_rows, settings


def brute_force_near_dedup(samples, width=5, percent=80):
    tokenized = [text.encode().lower().split() for text in samples]
    shingle_sets = [
        {tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    groups = list(range(len(shingle_sets)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and groups[a] != groups[b]
            and 100 * len(left & right) >= percent * len(left | right)
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return list(zip(range(len(shingle_sets)), map(len, shingle_sets), groups))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"e{rng.randrange(4)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@hypothesis_settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 700),
    st.floats(0, 1),
    st.sampled_from([30, 50, 80, 95, 100]),
    st.integers(0, 999),
    st.booleans(),
)
def test_shared_signatures_exceed_slack_at_similarity_threshold(
    num_shared, split_ratio, percent, seed, evenly_spaced
):
    num_diffs = num_shared * 100 // percent - num_shared
    features = np.random.default_rng(seed).integers(
        1, 2**64, num_shared + num_diffs, np.uint64
    )
    if evenly_spaced:
        # Worst case: differences spread evenly over the hash space change the most signatures.
        features[num_shared:] = [
            (2 * i + 1) * 2**63 // num_diffs for i in range(num_diffs)
        ]
    split_index = num_shared + round(split_ratio * num_diffs)
    hashes, set_ids, slack = compute_signatures(
        [
            features[:split_index],
            np.concatenate([features[:num_shared], features[split_index:]]),
        ],
        percent,
    )
    left, right = (
        dict(zip(hashes[set_ids == side], slack[set_ids == side])) for side in (0, 1)
    )
    # Slack (how many signatures a set can drop) varies by set and band; a pair only needs to match in one band.
    matches_by_band = Counter(
        (left[signature], right[signature]) for signature in left.keys() & right.keys()
    )
    assert any(count > max(slack_pair) for slack_pair, count in matches_by_band.items())


@pytest.mark.parametrize(
    "similarity, block_weight",
    [(SimilarityConfig(), 8_000), (SimilarityConfig(2, 50), 500_000)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity, block_weight):
    rng = random.Random(1)
    passage = random_text("passage", 70)
    samples = [
        apply_random_edits(rng, random_text(size, size), rng.randint(0, size // 25 + 1))
        for size in [*range(1, 150, 4)] * 4
    ]
    samples += [
        apply_random_edits(rng, random_text("loose", 120), rng.randint(0, 5))
        for _ in range(150)
    ]
    samples += [f"{passage} {random_text(1000 + i, i % 30)}" for i in range(90)]
    samples += [
        " ".join(random_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    rng.shuffle(samples)
    monkeypatch.setattr(partenum, "SHINGLES_PER_TASK", 3000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = near_duplicate_groups(
            documents(spark, enumerate(samples)), similarity, block_weight
        )
        assert_same_rows(
            actual,
            brute_force_near_dedup(samples, similarity.width, similarity.percent),
        )


def test_links_are_counted_once_across_blocks_neighborhoods_and_duplicates(spark):
    rng = random.Random(2)
    samples = [
        apply_random_edits(rng, random_text(size, size), rng.randint(0, 3))
        for size in [66, 130] * 50
    ]
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(5)))) for text in samples
    ]
    degrees = [
        sum(5 * len(left & right) >= 4 * len(left | right) for right in shingle_sets)
        - 1
        for left in shingle_sets
    ]
    expected = [
        (*row, degree) for row, degree in zip(brute_force_near_dedup(samples), degrees)
    ]
    rows = [
        *enumerate(samples),
        (9004, f"{random_text(1, 59)} x"),
        (9005, random_text(1, 60)),
        *edge_case_rows(random_text(1, 60)),
    ]
    expected += [
        *((n, 0, n, 0) for n in (9001, 9002, 9003)),
        *[(9004, 56, 9004, 2)] * 3,
        (9005, 56, 9004, 2),
    ]
    actual = near_duplicate_groups(
        documents(spark, rows), block_weight=8_000, count_links=True
    )
    assert_same_rows(actual, [*expected, (None, 56, None, 0)])
    assert near_duplicate_groups(documents(spark, []), count_links=True).collect() == []


def test_handles_threshold_boundaries_edge_cases_and_long_texts(spark):
    long_text = random_text(1, 300_000)
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A b\tc d e f g h"),
        (3, "k l m n o p q r"),
        (4, "k l m n o p q"),
    ]
    rows += [
        (5, "É x"),
        (6, "é x"),
        (7, "é\xa0x"),
        (8, long_text),
        (9, f"new {long_text}"),
        *edge_case_rows("é X"),
    ]
    expected = [
        (1, 5, 1),
        (2, 4, 1),
        (3, 4, 3),
        (4, 3, 4),
        (5, 1, 5),
        (6, 1, 6),
        (7, 1, 7),
    ]
    expected += [
        (8, 299_996, 8),
        (9, 299_997, 8),
        *((n, 0, n) for n in (9001, 9002, 9003)),
    ]
    actual = near_duplicate_groups(documents(spark, rows))
    assert_same_rows(actual, [*expected, (9004, 1, 6), (9004, 1, 6), (None, 1, None)])


def test_drop_near_duplicates_keeps_lowest_id_and_handles_empty_input(spark):
    docs = documents(
        spark,
        [(7, random_text(1, 60)), (3, random_text(1, 59)), (5, random_text(2, 60))],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(3,), (5,)]
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        queries.jaccard_join(spark, sample_dir),
        query_documents(sample_dir, NEAR_DUPLICATE_GROUPS),
    )
