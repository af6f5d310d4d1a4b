import zlib

import numpy as np
import pytest

from cardmill.llm import language, queries
from cardmill.llm.language import (
    LanguageFilters,
    fit_language_filters,
    identify_languages,
    keep_known_languages,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, stored, table
from tests.support import assert_same_rows, collect_sorted_rows

# Ten synthetic languages, so the bitmask needs more than one byte. Adjacent languages share most of their letters.
LETTERS = {
    f"l{index}": "abcdefghijklmnopqrstuvwxyz"[2 * index : 2 * index + 7]
    for index in range(10)
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (None, random_text(seed, 200, letters), lang)
        for lang, letters in LETTERS.items()
        for seed in range(20)
    ]
    noisy_rows = [
        (1, random_text(99, 100, LETTERS["l9"]), "l0"),
        (2, None, "l1"),
        (3, "ωωω", None),
        (4, "", "silent"),
    ]
    return fit_language_filters(
        table(spark, LABELLED_SCHEMA, rows + noisy_rows + noisy_rows)
    )


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(sample_dir, "documents")}
    actual = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in actual)


def test_handles_unseen_texts_edge_case_rows_and_empty_input(spark, filters):
    rows = [
        (doc_id, random_text(77, 30, letters).upper())
        for doc_id, letters in enumerate(LETTERS.values())
    ]
    mostly_l9_text = f"{random_text(1, 50_000, LETTERS['l0'])} {random_text(2, 400_000, LETTERS['l9'])}"
    rows += [
        (10, mostly_l9_text),
        (11, "12 + 3 = ½"),
        *edge_case_rows(random_text(78, 30, LETTERS["l3"])),
    ]
    expected = [*LETTERS, "l9", *["und"] * 4, *["l3"] * 3]
    actual = identify_languages(documents(spark, rows), filters).select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(
        actual,
        [(doc_id, lang) for (doc_id, _), lang in zip(rows, expected, strict=True)],
    )
    assert identify_languages(documents(spark, []), filters).collect() == []


def test_prediction_is_independent_of_chunk_size(filters, monkeypatch):
    text = f"{random_text(3, 40, LETTERS['l2'])} ......... {random_text(4, 10, LETTERS['l7'])}"
    single_chunk_prediction = filters.predict(text)
    monkeypatch.setattr(language, "CHARACTERS_PER_STEP", 3)
    assert filters.predict(text) == single_chunk_prediction


def test_prediction_corrects_for_saturated_bloom_filter_false_positives(filters):
    planes = filters.planes.copy()
    planes[0] |= np.random.default_rng(0).random(planes.shape[1]) < 0.9
    saturated_filters = LanguageFilters(filters.languages, planes, filters.in_word)
    text = f"{random_text(5, 600, LETTERS['l5'])} {random_text(6, 400, 'абвгдежзийклмнопрстуфхцчшщыэюя')}"
    assert saturated_filters.false_positive_rates[0] > 0.8
    assert saturated_filters.predict(text) == ("l5", pytest.approx(0.6, abs=0.05))


def test_ties_resolve_to_first_language_and_training_sample_is_capped(spark):
    samples = [
        random_text(seed, 50, letters)
        for seed, letters in enumerate(("abc", "klm", "xyz"))
    ]
    rows = [(None, text, lang) for lang in "ba" for text in samples]
    identical_filters = fit_language_filters(
        table(spark, LABELLED_SCHEMA, rows), texts_per_language=2
    )
    predicted_langs, scores = zip(*map(identical_filters.predict, samples))
    assert set(predicted_langs) == {"a"} and sum(score > 0.9 for score in scores) == 2


def test_filtering_drops_unknown_scripts_and_keeps_all_columns(spark, filters):
    docs = documents(
        spark,
        [
            (1, random_text(7, 5, LETTERS["l1"])),
            (2, random_text(8, 50, "αβγδεζ")),
            (3, "1234"),
            (4, None),
        ],
    )
    filtered_df = keep_known_languages(docs, filters)
    assert filtered_df.columns == docs.columns and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(1,)]
    empty_filters = fit_language_filters(table(spark, LABELLED_SCHEMA, []))
    assert empty_filters.predict("word") == ("und", 0.0)
    assert collect_sorted_rows(keep_known_languages(docs, empty_filters), "doc_id") == [
        (1,),
        (2,),
    ]
