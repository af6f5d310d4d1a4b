import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardmill.llm import selection, texts
from cardmill.operators import joins
from tests.llm.corpus import documents
from tests.support import make_df, collect_sorted_rows


@settings(deadline=None)
@given(st.lists(st.text("aAbé\0 \t\x0b\x1c\xa0", max_size=40), min_size=1, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(samples):
    tokenized = [text.encode().lower().split() for text in samples]
    hashes, counts = texts.hash_words([text.encode() for text in samples])
    all_words = [word for words in tokenized for word in words]
    assert counts.tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(all_words, hashes.tolist(), strict=True)))
        == len(set(all_words))
        == len(set(hashes.tolist()))
    )


def test_slices_are_bounded_and_never_split_texts(monkeypatch):
    monkeypatch.setattr(texts, "SLICE_BYTES", 10)
    values = [b"abcd", b"", b"efghijk", b"x" * 35, b"yz"]
    batch = pa.record_batch({"doc_id": range(5), "text": values})
    assert [
        text_slice
        for _, text_slice in texts.iter_text_slices([batch, batch.slice(0, 0)])
    ] == [values[:3], values[3:4], values[4:]]


def test_arrow_batches_do_not_exceed_slice_size(spark):
    large_texts_df = spark.range(12, numPartitions=1).selectExpr(
        "repeat('x', 1000000) AS text"
    )
    batch_sizes = texts.map_batches(
        large_texts_df,
        lambda batches: (pa.record_batch({"n": [len(b)]}) for b in batches),
        "n long",
    )
    assert max(batch_sizes.collect()) <= (3,)


def test_word_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(texts, "CACHED_WORDS", 2)
    cache = texts.WordCache(bytes.upper)
    assert [cache[word] for word in (b"a", b"b", b"c", b"x" * 99)] == [
        b"A",
        b"B",
        b"C",
        b"X" * 99,
    ]
    assert list(cache) == [b"c"]


def test_split_by_id_handles_ids_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    docs = documents(spark, [(1, "a"), (2, "b"), (None, "c")])
    matched_df, unmatched_df = selection.split_by_id(
        docs, make_df(spark, "doc_id long", [(2,), (2,), (None,)])
    )
    assert "ResolvedHint" not in matched_df._jdf.queryExecution().analyzed().toString()
    assert (
        collect_sorted_rows(matched_df, "text"),
        collect_sorted_rows(unmatched_df, "text"),
    ) == ([("b",), ("c",)], [("a",)])
