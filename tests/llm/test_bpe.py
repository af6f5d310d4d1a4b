import hashlib
import struct
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardmill.llm import queries
from cardmill.llm.bpe import BytePairCodec, decode_documents, encode_documents
from cardmill.llm.queries import WORD_VOCABULARY, get_tokenizer_path
from tests.llm.corpus import documents, edge_case_rows, random_text, stored
from tests.support import assert_same_rows, make_df, collect_sorted_rows

FRAGMENTS = [
    *"aA1.' \n\t\x0b\x1c\x85\xa0́ İΣßé🙂",
    "'S",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_tokenize(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return (
        len(ids),
        pack_token_ids(ids),
        tokenizer.decode(ids, skip_special_tokens=False),
    )


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, "byte_bpe_50k.json"])
def agrees(request):
    codec = BytePairCodec(get_tokenizer_path(request.param))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))

    def matches_reference(text):
        ids = codec.encode(text.encode())
        return (ids, *codec.decode([ids])) == reference_tokenize(tokenizer, text)[1:]

    return matches_reference


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)
def test_codec_matches_reference_on_arbitrary_text(agrees, text):
    assert agrees(text)


def test_codec_matches_reference_on_unicode_and_long_words(agrees):
    code_points = [
        *range(0x300),
        *range(0x300, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 997),
    ]
    assert [
        code
        for code in code_points
        if not agrees(f"a{chr(code)}1 {chr(code)}. {chr(code) * 2}")
    ] == []
    assert agrees("a" * 50_001) and agrees(random_text(1, 5000).replace(" ", ""))


def test_encodes_edge_case_rows_long_texts_and_empty_input(spark):
    path = get_tokenizer_path(WORD_VOCABULARY)
    rows = [*edge_case_rows("It's twice"), (1, random_text(1, 300) * 400)]
    tokenizer = Tokenizer.from_file(path)
    actual = encode_documents(documents(spark, rows), path, decode=True)
    assert_same_rows(
        actual,
        [(doc_id, *reference_tokenize(tokenizer, text)) for doc_id, text in rows],
    )
    assert encode_documents(documents(spark, []), path).collect() == []


def test_byte_level_bpe_round_trips_and_skips_unknown_ids(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [(1, "".join(FRAGMENTS)), (2, "  Two\r\n lines ")]
    assert (
        collect_sorted_rows(
            decode_documents(encode_documents(documents(spark, rows), path), path)
        )
        == rows
    )
    corrupt_df = make_df(
        spark,
        "doc_id long, ids binary",
        [(1, None), (2, pack_token_ids([64, 10**6, 65])), (3, pack_token_ids([66]))],
    )
    assert collect_sorted_rows(decode_documents(corrupt_df.coalesce(1), path)) == [
        (1, ""),
        (2, "ab"),
        (3, "c"),
    ]


def test_query_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_VOCABULARY))

    def build_expected_row(doc):
        n_tokens, ids, decoded = reference_tokenize(tokenizer, doc["text"])
        return (
            doc["doc_id"],
            n_tokens,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir),
        list(map(build_expected_row, stored(sample_dir, "documents"))),
    )
