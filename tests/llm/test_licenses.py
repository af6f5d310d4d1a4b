import random
import re
from itertools import pairwise

import pytest

from cardmill.llm import queries
from cardmill.llm.license_templates import TEMPLATES
from cardmill.llm.licenses import scan_licenses
from tests.llm.corpus import documents, edge_case_rows, random_text, stored
from tests.support import assert_same_rows

LONGEST_TEMPLATES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))


def test_identifies_each_template_embedded_in_text(spark):
    rows = [
        (i, f"{random_text(1, 30)} {text}\n{random_text(2, 30)}")
        for i, (_, text) in enumerate(TEMPLATES)
    ]
    actual = scan_licenses(documents(spark, rows)).select("doc_id", "license", "dice")
    assert_same_rows(actual, [(i, name, 1.0) for i, (name, _) in enumerate(TEMPLATES)])


def test_matches_reworded_licenses_and_ignores_mentions(spark):
    reworded = " * " + LONGEST_TEMPLATES["MIT"].replace(
        "any person", "anyone"
    ).upper().replace("\n", "\n * ")
    two_notices = "İ🙂 Released under the MIT Licence. Photos: all rights reserved!"
    samples = [
        reworded,
        two_notices,
        "The MIT License is popular.",
        "Licensed under the Apache License, Version 1.1.",
    ]
    actual = (
        scan_licenses(documents(spark, enumerate(samples))).orderBy("doc_id").collect()
    )
    assert [row.license for row in actual] == ["MIT", "MIT", None, None]
    assert 0.9 < actual[0].dice < 1
    spans = [two_notices[match.start : match.end] for match in actual[1].matches]
    assert spans == ["under the MIT Licence", "all rights reserved"]


def test_pruned_search_matches_brute_force(spark):
    rng, threshold = random.Random(5), 0.7
    templates = [(str(size), random_text(size, size)) for size in (4, 9, 14, 22)]
    samples = []
    for i in range(80):
        words = [
            word for word in rng.choice(templates)[1].split() if rng.random() > 0.08
        ]
        words.insert(rng.randrange(len(words)), "zz")
        samples.append(
            f"{random_text(100 + i, 3)} {' '.join(words)} {random_text(200 + i, 3)}"
        )

    def compute_best_dice_score(text):
        words = text.split()
        template_bigrams = [
            set(pairwise(template.split())) for _, template in templates
        ]
        passage_bigrams = [
            set(pairwise(words[start:end]))
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        best_score = max(
            2 * len(a & b) / (len(a) + len(b))
            for a in passage_bigrams
            for b in template_bigrams
        )
        return best_score if best_score >= threshold else 0.0

    actual = scan_licenses(documents(spark, enumerate(samples)), templates, threshold)
    assert_same_rows(
        actual.select("doc_id", "dice"),
        list(enumerate(map(compute_best_dice_score, samples))),
    )


def test_handles_edge_cases_long_texts_and_empty_input(spark):
    rows = [
        *edge_case_rows("under the ISC License"),
        (1, f"{random_text(1, 400_000)} under the ISC License"),
    ]
    expected = [
        (doc_id, "ISC" if text and text.strip() else None) for doc_id, text in rows
    ]
    assert_same_rows(
        scan_licenses(documents(spark, rows)).select("doc_id", "license"), expected
    )
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), threshold=0)


def test_query_finds_documents_with_license_notices(spark, sample_dir):
    docs = stored(sample_dir, "documents")
    notice_ids = {
        doc["doc_id"]
        for doc in docs
        if re.search(r"(?i)licensed?\b|rights\W+reserved", doc["text"])
    }
    detected_ids = {
        row.doc_id
        for row in queries.license_scan(spark, sample_dir).collect()
        if row.license
    }
    assert detected_ids <= notice_ids and len(detected_ids) >= 0.9 * len(notice_ids) > 0
