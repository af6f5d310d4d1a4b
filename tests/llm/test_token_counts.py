import random

import pytest
from sentencepiece import SentencePieceProcessor

from cardmill.llm import queries
from cardmill.llm.queries import PIECE_VOCABULARY, get_tokenizer_path
from cardmill.llm.token_counts import count_tokens
from tests.llm.corpus import documents, edge_case_rows, random_text, stored
from tests.support import assert_same_rows


def reference_token_counts(rows):
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_VOCABULARY))
    return [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]


def counted(spark, rows, **chunk_options):
    return count_tokens(
        documents(spark, rows), get_tokenizer_path(PIECE_VOCABULARY), **chunk_options
    ).collect()


@pytest.mark.parametrize("chunk_size, overlap", [(7, 3), (40, 24)])
def test_chunked_token_counts_match_full_text_counts(spark, chunk_size, overlap):
    rng = random.Random(chunk_size)
    parts = [
        "the",
        "tion",
        "inter",
        " ",
        "     ",
        "▁",
        "\n",
        "<s>",
        "12",
        "é",
        "🧪",
        "漢字",
        "\0",
        "....",
        "aaaa",
    ]
    rows = [(i, "".join(rng.choices(parts, k=i))) for i in range(150)]
    actual = counted(spark, rows, chunk_size=chunk_size, overlap=overlap)
    assert_same_rows([row[:3] for row in actual], reference_token_counts(rows))
    assert max(row.n_chunks for row in actual) > 5


def test_overlap_grows_until_it_contains_a_safe_token_boundary(spark):
    rows = [
        (1, "a b " * 500),
        (2, f"{'a b ' * 225}{'a' * 200}{' b a' * 225}"),
        (3, "a" * 2000),
    ]
    actual = sorted(counted(spark, rows, chunk_size=100, overlap=20))
    assert [row[:3] for row in actual] == reference_token_counts(rows)
    assert [row.n_chunks for row in actual] == [20, 6, 1]


def test_handles_edge_cases_long_texts_and_empty_input(spark):
    rows = [*edge_case_rows(random_text(1, 8000)), (1, random_text(2, 200_000))]
    assert_same_rows(
        [row[:3] for row in counted(spark, rows)], reference_token_counts(rows)
    )
    assert counted(spark, []) == []


def test_query_counts_tokens_in_sample_data(spark, sample_dir):
    expected = reference_token_counts(
        (doc["doc_id"], doc["text"]) for doc in stored(sample_dir, "documents")
    )
    actual = queries.token_counts(spark, sample_dir).drop("n_chunks")
    assert_same_rows(actual, [(*row, row[2] > 4096) for row in expected])
