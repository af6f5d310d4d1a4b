import random
from collections import Counter

from cardmill.llm import decontamination, queries
from cardmill.llm.decontamination import (
    FINGERPRINT_BITS,
    HAMMING_RADIUS,
    drop_contaminated,
    find_leaks,
)
from cardmill.operators import joins
from tests.llm.corpus import documents, edge_case_rows, random_text, stored, table
from tests.support import assert_same_rows, make_df, collect_sorted_rows


def benchmark(spark, rows):
    return table(spark, "item_id long, text string", rows)


def brute_force_contamination(docs, items):
    def get_shingles(text):
        words = text.split()
        return [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]

    item_frequency = Counter(
        shingle for _, text in items for shingle in set(get_shingles(text))
    )

    def sum_weights(shingles):
        return sum(
            max(5 - item_frequency[shingle].bit_length(), 1) for shingle in shingles
        )

    def get_max_similarity(doc_shingles, item_shingles):
        windows = (
            doc_shingles[pos : pos + len(item_shingles)]
            for pos in range(len(doc_shingles))
        )
        item_set = set(item_shingles)
        similarities = (
            sum_weights(item_set.intersection(window))
            / (
                sum_weights(item_set)
                + 4 * sum(shingle not in item_set for shingle in window)
            )
            for window in windows
            if sum_weights(item_set.intersection(window)) / sum_weights(item_set) >= 0.8
        )
        return max(similarities, default=None)

    pairs = [
        (
            doc[0],
            item[0],
            get_max_similarity(get_shingles(doc[1]), get_shingles(item[1])),
        )
        for doc in docs
        for item in items
    ]
    return [pair for pair in pairs if pair[2] is not None]


def test_find_leaks_matches_brute_force(spark, monkeypatch, without_python_tasks):
    rng = random.Random(4)
    template = random_text("template", 25)
    items = [(size, random_text(size, size)) for size in (5, 8, 20, 45, 46, 90, 150)]
    items += [
        (item_id, f"{template} {random_text(item_id, 10)}")
        for item_id in range(200, 209)
    ]
    docs = [(0, f"{template} {random_text('own', 10)}")]
    for doc_id in range(1, 90):
        words = rng.choice(items)[1].split()
        pos = rng.choice([0, len(words) - 2, rng.randrange(len(words))])
        words[pos : pos + rng.randint(0, 2)] = ["edit"] * rng.randint(0, 1)
        docs.append(
            (
                doc_id,
                f"{random_text(1000 + doc_id, 6)} {' '.join(words)} {random_text(2000 + doc_id, doc_id % 3 * 9)}",
            )
        )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    actual = find_leaks(documents(spark, docs), benchmark(spark, items)).select(
        "doc_id", "item_id", "similarity"
    )
    expected = brute_force_contamination(docs, items)
    assert_same_rows(actual, expected)
    assert 20 < len(expected) < 80 and any(
        similarity < 0.85 for *_, similarity in expected
    )


def test_detects_leaked_passage_regardless_of_surrounding_text(spark):
    items = [(item_id, random_text(item_id, 59)) for item_id in range(30)]

    def get_prefix(item_id, n_words):
        return " ".join(items[item_id][1].split()[:n_words])

    docs = [
        (doc_id, f"{get_prefix(doc_id, 48)} {get_prefix(doc_id - 1, 20)}")
        for doc_id in range(30)
    ]
    docs += [
        (
            n_words,
            f"{random_text('before', 30)} {get_prefix(0, n_words)} {random_text('after', 30)}",
        )
        for n_words in (47, 48, 50)
    ]
    actual = find_leaks(documents(spark, docs), benchmark(spark, items)).collect()
    assert sorted(row[:2] for row in actual) == [
        *zip(range(30), range(30)),
        (48, 0),
        (50, 0),
    ]
    assert any(row.distance > HAMMING_RADIUS for row in actual)


def test_short_items_require_full_match(spark, without_python_tasks):
    items = benchmark(
        spark, [(1, "Alpha"), (2, "beta gamma"), (3, "one two three four"), (4, "?!")]
    )
    rows = [
        (1, "alpha"),
        (2, "x y z Beta, gamma: alpha alpha"),
        (3, "gamma beta"),
        (4, "alphabet one two three"),
    ]
    rows += [(5, f"{random_text(1, 9)} one two three four")]
    actual = find_leaks(documents(spark, rows), items).drop("distance")
    assert_same_rows(
        actual, [(1, 1, 1.0, 0), (2, 1, 1.0, 5), (2, 2, 1.0, 3), (5, 3, 1.0, 9)]
    )


def test_index_returns_exactly_the_fingerprints_within_hamming_radius(spark):
    rng = random.Random(6)
    targets = [rng.getrandbits(FINGERPRINT_BITS) for _ in range(20)]
    fingerprints = [
        target ^ sum(1 << bit for bit in rng.sample(range(FINGERPRINT_BITS), n))
        for target in targets
        for n in range(20)
    ]
    items = make_df(
        spark,
        "item long, size int, target long",
        [(n, 9, target) for n, target in enumerate(targets)],
    )
    windows = make_df(
        spark,
        "size int, fingerprint long",
        [(9, fingerprint) for fingerprint in fingerprints],
    )
    expected = [
        (fingerprint, n)
        for fingerprint in fingerprints
        for n, target in enumerate(targets)
        if (fingerprint ^ target).bit_count() <= HAMMING_RADIUS
    ]
    assert_same_rows(
        decontamination._match_within_radius(windows, items).select(
            "fingerprint", "item"
        ),
        expected,
    )


def test_handles_reformatted_text_ties_edge_case_rows_and_long_texts(spark):
    item = "Wie groß ist die Straße, die 12 Häuser hat?"
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "too few words"),
            (None, random_text(4, 9)),
        ],
    )
    rows = [
        (1, f"x {item.upper().replace(' ', '!! | ')}"),
        (2, f"{item}\n{item}"),
        (3, "too few words"),
    ]
    rows += [
        (4, f"{random_text(1, 300_000)} {item}"),
        (5, random_text(4, 9)),
        *edge_case_rows(item),
    ]
    actual = find_leaks(documents(spark, rows), items).select(
        "doc_id", "item_id", "first_word"
    )
    assert_same_rows(
        actual,
        [
            (1, 1, 1),
            (2, 1, 0),
            (3, 4, 0),
            (4, 1, 300_000),
            (5, None, 0),
            (9004, 1, 0),
            (None, 1, 0),
        ],
    )


def test_handles_empty_input(spark):
    docs = documents(spark, [(1, random_text(1, 20))])
    items = benchmark(spark, [(1, random_text(1, 20))])
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark(spark, []))
    ) == collect_sorted_rows(docs)
    assert find_leaks(documents(spark, []), items).collect() == []


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [item["text"].casefold() for item in stored(sample_dir, "benchmark")]
    docs = {
        doc["doc_id"]: doc["text"].casefold() for doc in stored(sample_dir, "documents")
    }
    actual = queries.decontamination(spark, sample_dir).select("doc_id", "contaminated")
    assert_same_rows(
        actual,
        [
            (doc_id, any(item in text for item in items))
            for doc_id, text in docs.items()
        ],
    )
