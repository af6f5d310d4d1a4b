import math
import random
import tracemalloc
import zlib
from base64 import b64decode
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmill.llm import attention, queries
from cardmill.llm.attention import CLASSES, OVERLAP, STRIDE, WINDOW_SIZE
from cardmill.llm.lm_scoring import SubwordModel, score_documents
from cardmill.llm.queries import MULTILINGUAL_VOCABULARY, get_tokenizer_path
from cardmill.llm.subwords import SubwordTokenizer
from cardmill.llm.unigram import unigram_scores
from tests.llm.corpus import documents, edge_case_rows, random_text, stored
from tests.support import assert_same_rows


def reference_lm_scores(rows, is_training):
    tokenized = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(rows, tokenized)
        if is_training(doc_id)
        for token in tokens
    )
    total = counts.total()

    def score(tokens):
        return math.fsum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )

    return [
        (
            row[0],
            len(tokens),
            sum(map(counts.__contains__, tokens)),
            total,
            score(tokens),
        )
        for row, tokens in zip(rows, tokenized)
    ]


def subwords(count):
    return np.random.default_rng(count).integers(3, 32_000, count).astype("<u2")


@pytest.fixture(scope="module")
def model():
    """Return a model with random double-precision weights."""
    tokenizer = SubwordTokenizer(get_tokenizer_path(MULTILINGUAL_VOCABULARY))
    rng = np.random.default_rng(1)
    untrained = SubwordModel.untrained(tokenizer, rng.zipf(1.8, len(tokenizer)) - 1.0)
    return replace(untrained, weights=rng.normal(0, 0.4, len(untrained.weights)))


def test_subwords_decode_to_normalized_text():
    path = get_tokenizer_path(MULTILINGUAL_VOCABULARY)
    id_to_token = {
        int(rank): b64decode(token)
        for token, rank in map(str.split, Path(path).read_text().splitlines())
    }
    text = f"{random_text(1, 500, 'abAÉ🧪1.')}\n\t{'é' * 3000}\xa0\0".encode()
    ids = np.frombuffer(SubwordTokenizer(path).encode(text), "<u2")
    assert b"".join(map(id_to_token.get, ids)) == b" " + b" ".join(text.lower().split())


def test_batch_encoding_matches_individual_encoding():
    tokenizer = SubwordTokenizer(get_tokenizer_path(MULTILINGUAL_VOCABULARY))
    rng = random.Random(2)
    # The invalid UTF-8 bytes are synthetic test data.
    parts = [
        *map(
            str.encode,
            ["The", "'s", " ", " ", "\n", "\v", "\xa0", "\x1c", "\0", "É", "🧪", "12"],
        ),
        b"\xe2\x82",
    ]
    mixed_texts = [b"".join(rng.choices(parts, k=i % 40)) for i in range(400)]
    for texts in (
        mixed_texts,
        [b"", b" "],
        [b""],
        [b"a " + b"xy" * 3000 + b" b", b"\0", b"A"],
    ):
        assert tokenizer.encode_all(texts).to_pylist() == list(
            map(tokenizer.encode, texts)
        )


def test_backpropagation_matches_finite_differences(model):
    batch = model.batch(model.windows([subwords(40).tobytes(), b""])[0])

    def loss(weights):
        return (
            -math.log(10)
            * attention.log10_probabilities(weights, batch)[batch.counted].mean()
        )

    grad = attention.gradient(model.weights, batch)
    for i in np.flatnonzero(grad)[::7]:
        step = np.where(np.arange(len(grad)) == i, 1e-6, 0)
        numerical_grad = (
            loss(model.weights + step) - loss(model.weights - step)
        ) / 2e-6
        assert grad[i] == pytest.approx(numerical_grad, abs=1e-6)


def test_batch_gradient_is_weighted_mean_of_window_gradients(model):
    windows = model.windows([subwords(2000).tobytes(), b"", subwords(7).tobytes()])[0]
    batches = [model.batch(window[None]) for window in windows]
    grads = [attention.gradient(model.weights, b) for b in batches]
    target_counts = [b.counted.sum() for b in batches]
    batch_grad = attention.gradient(model.weights, model.batch(windows))
    np.testing.assert_allclose(
        batch_grad, np.average(grads, axis=0, weights=target_counts), atol=1e-12
    )


def test_batch_activations_fit_in_cpu_cache(model):
    weights = model.weights.astype(np.float32)
    batch = model.batch(model.windows([subwords(3000).tobytes()])[0])
    tracemalloc.start()
    try:
        attention.log10_probabilities(weights, batch)
        assert tracemalloc.get_traced_memory()[1] < 1 << 20
    finally:
        tracemalloc.stop()


def test_attention_is_causal(model):
    batch = attention.Batch(
        np.arange(WINDOW_SIZE)[None],
        np.zeros((1, STRIDE), int),
        np.ones((1, STRIDE), bool),
    )
    perturbed = batch._replace(
        inputs=np.where(batch.inputs == OVERLAP + 5, 99, batch.inputs)
    )
    before, after = (
        attention.log10_probabilities(model.weights, b)[0] for b in (batch, perturbed)
    )
    assert (before != after).tolist() == [position >= 5 for position in range(STRIDE)]


def test_next_subword_probabilities_sum_to_one(model):
    targets = np.repeat(np.arange(CLASSES), STRIDE).reshape(CLASSES, STRIDE)
    batch = attention.Batch(
        np.tile(np.arange(WINDOW_SIZE), (CLASSES, 1)), targets, targets >= 0
    )
    class_log_probs = attention.log10_probabilities(model.weights, batch)[:, -1]
    assert np.delete(
        10 ** (class_log_probs[model.classes] + model.log_shares), model.begin
    ).sum() == pytest.approx(1)


def test_windows_predict_each_subword_once_and_respect_document_boundaries(model):
    samples = [
        subwords(count) for count in (0, 1, STRIDE - 1, STRIDE, STRIDE + 1, 5000)
    ]
    targets = model.windows([ids.tobytes() for ids in samples])[0][:, -STRIDE:]
    assert targets[targets != model.begin].tolist() == [
        token for ids in samples for token in (*ids, model.end)
    ]
    individual_scores = [model.score([ids.tobytes()])[0] for ids in samples]
    assert model.score([ids.tobytes() for ids in samples]).tolist() == pytest.approx(
        individual_scores
    )


@pytest.mark.parametrize("common_words", [0, 30])
def test_unigram_scores_match_reference_via_lookup_table_and_join(spark, common_words):
    rows = [(i, random_text(i, 5 * i, "abAé")) for i in range(40)] + edge_case_rows(
        "aa ab\xa0 zz"
    )
    actual = unigram_scores(
        documents(spark, rows), F.col("doc_id") % 2 == 0, common_words=common_words
    )
    assert_same_rows(
        actual,
        reference_lm_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
        ),
    )


def test_model_learns_long_range_context_from_training_rows_only(spark):
    rng = random.Random(3)
    path = get_tokenizer_path(MULTILINGUAL_VOCABULARY)
    correct = ["cats like to eat fish", "cows like to eat grass"]
    swapped = ["cats like to eat grass", "cows like to eat fish"]
    train_rows = [
        (doc_id, " ".join(rng.choices(correct, k=20))) for doc_id in range(10, 110)
    ]
    eval_rows = [(1, " ".join(correct * 5)), (2, " ".join(swapped * 5))]

    def score_rows(rows):
        scores_df = score_documents(
            documents(spark, rows), F.col("doc_id") >= 10, path, tokens_per_shard=4000
        )
        return {row.doc_id: row for row in scores_df.collect()}

    first = score_rows(train_rows + eval_rows)
    assert (
        first[1].base_score == pytest.approx(first[2].base_score)
        and first[1].score > first[2].score + 10
    )
    second = score_rows(
        [(3, " ".join(swapped * 500)), *eval_rows, *reversed(train_rows)]
    )
    assert [second[doc_id].score for doc_id in first] == pytest.approx(
        [row.score for row in first.values()], abs=1e-4
    )


def test_handles_edge_cases_long_texts_and_empty_input_without_training_rows(spark):
    rows = [*edge_case_rows("a b"), (1, "a " * 300_000)]
    path = get_tokenizer_path(MULTILINGUAL_VOCABULARY)
    actual = score_documents(documents(spark, rows), F.lit(False), path).collect()
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in actual],
        reference_lm_scores(rows, lambda _: False),
    )
    assert [row.score for row in actual] == pytest.approx(
        [-row.n_tokens * math.log10(50_257) for row in actual]
    )
    assert score_documents(documents(spark, []), F.lit(True), path).collect() == []


def test_query_scores_sample_data(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in stored(sample_dir, "documents")]
    actual = queries.lm_scoring(spark, sample_dir).collect()
    expected = reference_lm_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1
    )
    assert_same_rows([(row.doc_id, *row[2:6]) for row in actual], expected)
    held_out = [row for row in actual if row.held_out]
    assert (
        10
        ** (
            -sum(row.score for row in held_out)
            / sum(row.n_subwords for row in held_out)
        )
        < 200
    )
