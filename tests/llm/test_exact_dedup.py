from collections import defaultdict

from cardmill.llm import queries
from cardmill.llm.definitions import EXACT_COPY_GROUPS
from cardmill.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from tests.llm.corpus import query_documents, documents, edge_case_rows, random_text
from tests.support import assert_same_rows, collect_sorted_rows


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    ranked_groups = [
        sorted(ids, key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for ids in groups.values()
    ]
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in ranked_groups
        for rank, doc_id in enumerate(ids)
    ]


def select_dedup_results(marked_df):
    return marked_df.select("document.doc_id", "keep_id", "group_size", "kept")


def test_handles_texts_ending_or_differing_at_radix_digit_boundaries(spark):
    prefixes = ["x" * length for length in (0, 1, 15, 16, 17, 271, 272, 273)]
    rows = list(
        enumerate(
            prefix + suffix
            for prefix in prefixes
            for suffix in ("", "", "a", "A", "é", "É", "\0", " ")
        )
    )
    assert_same_rows(
        select_dedup_results(mark_exact_copies(documents(spark, rows), first_digit=1)),
        reference_exact_dedup(rows),
    )


def test_handles_edge_case_rows_long_texts_and_large_duplicate_group(spark):
    long_text = random_text(1, 300_000)
    rows = [
        (1, long_text),
        (2, long_text.upper()),
        (3, f"{long_text}."),
        (3, "under a shared id"),
        *edge_case_rows("twice"),
    ]
    rows += [(doc_id, "the same notice") for doc_id in range(10, 2000)]
    assert_same_rows(
        select_dedup_results(mark_exact_copies(documents(spark, rows))),
        reference_exact_dedup(rows),
    )


def test_dedup_keeps_one_full_row_per_group_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "a"), (2, "A"), (2, "A"), (None, "b")])
    deduplicated_df = drop_exact_copies(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df, "doc_id", "text"
    ) == [(None, "b"), (2, "A")]
    assert drop_exact_copies(documents(spark, [])).collect() == []


def test_query_matches_sql_definition(spark, sample_dir):
    assert_same_rows(
        queries.exact_dedup(spark, sample_dir),
        query_documents(sample_dir, EXACT_COPY_GROUPS),
    )
