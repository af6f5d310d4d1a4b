"""Tests for secret scanning. All keys and passwords in this module are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from cardmill.llm import queries
from cardmill.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    normal_tail,
    randomness_p_value,
)
from cardmill.llm.secret_scan import find_secrets
from tests.llm.corpus import documents, edge_case_rows, random_text, stored
from tests.support import assert_same_rows, make_df

PATTERNS = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
NON_RANDOM_STRINGS = [
    "AbstractSingletonProxyFactoryBean",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "annual_report_for_the_year_2024_final",
    "home/user1/documents/projects/readme",
]


def reference_secret_scan(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def random_keys(length, keys_per_encoding):
    rng = random.Random(length)
    return [
        "".join(rng.choices("".join(classes), k=length))
        for classes in ENCODINGS.values()
        for _ in range(keys_per_encoding)
    ]


def test_pattern_spans_match_reference_regex_scan(spark, without_python_tasks):
    rng = random.Random(2)
    parts = [
        "token",
        "API_KEY",
        "paſſword",
        "secret=",
        ": ",
        " = '",
        '"',
        "AKIA",
        "Q7" * 7,
        "0a1b2c3d",
        "f",
        "🙂",
        "\n",
    ]
    rows = [(i, "".join(rng.choices(parts, k=40))) for i in range(200)]
    rows += [
        (200, "token=token ='abcdefghijkl"),
        (201, f"passwd:{'x' * 11} passwd:{'x' * 12} AKIA{'Z' * 13}"),
    ]
    rows += [
        (202, f"{random_text(1, 200_000)} {' é 1234567890123456' * 5000}"),
        *edge_case_rows("apikey=0123456789abcdef"),
    ]
    actual = [
        (
            row.doc_id,
            ",".join(
                f"{kind}:{start}:{end}"
                for kind, start, end in row.spans
                if kind != "random"
            ),
        )
        for row in find_secrets(documents(spark, rows)).collect()
    ]
    assert_same_rows(
        actual,
        [(doc_id, ",".join(reference_secret_scan(text))) for doc_id, text in rows],
    )


def test_detects_random_keys_and_ignores_non_random_strings(spark):
    keys = random_keys(24, 10) + random_keys(64, 10) + random_keys(3000, 1)
    rows = [
        (i, f"é {value}, and so on")
        for i, value in enumerate(keys + NON_RANDOM_STRINGS * 40)
    ]
    spans = {
        row.doc_id: row.spans for row in find_secrets(documents(spark, rows)).collect()
    }
    assert sum(
        ("random", 2, 2 + len(key)) in spans[i] for i, key in enumerate(keys)
    ) >= 0.93 * len(keys)
    assert not any(spans[i] for i in range(len(keys), len(rows)))


def test_detects_keys_in_strings_mixing_base64_and_base64url_separators(spark):
    # These keys are synthetic test data.
    keys = random_keys(43, 50)
    cases = [
        ("é https://host.example/reset/", key, "/done")
        for key in keys
        if re.search("[_-]", key)
    ]
    cases += [
        ("backup_key-", f"{key}=", " x") for key in keys if re.search("[+/]", key)
    ]
    texts = [
        *map("".join, cases),
        *["files/annual_report_for_the_year_2024_final"] * 40,
    ]
    spans = dict(find_secrets(documents(spark, enumerate(texts))).collect())

    def has_single_covering_span(doc_id, prefix, key, _):
        return [
            start <= len(prefix) and len(prefix + key) <= end
            for _, start, end in spans[doc_id]
        ] == [True]

    assert sum(
        has_single_covering_span(i, *case) for i, case in enumerate(cases)
    ) >= 0.93 * len(cases)
    assert any(
        spans[i] == [("random", len(prefix), len(prefix + key))]
        for i, (prefix, key, _) in enumerate(cases)
    )
    assert not any(spans[i] for i in range(len(cases), len(texts)))


def test_p_values_are_calibrated_for_random_strings(spark):
    df = make_df(spark, "value string", [(key,) for key in random_keys(40, 100)])
    p_value = randomness_p_value(F.col("value"), infer_encoding(F.col("value")))
    p_values = df.select(p_value.alias("p")).dropna().collect()
    assert (
        len(p_values) > 790
        and 0.01 < sum(p < 0.05 for p, in p_values) / len(p_values) < 0.08
    )


def test_encoding_inference_and_normal_tail_probabilities(spark):
    expected = {
        "0f": "hex",
        "0F": "upper_hex",
        "Z2": "base32",
        "Z1": "upper_base36",
        "z1": "base36",
        "aZ": "base62",
    }
    expected |= {
        "a+1": "base64",
        "a-1": "base64url",
        "a+-1": None,
        "123": None,
        "Word": None,
        "NAME_TWO": None,
    }
    df = make_df(spark, "value string", [(value,) for value in expected])
    assert (
        dict(df.select("value", infer_encoding(F.col("value"))).collect()) == expected
    )
    for z, tail in spark.range(-4, 12).select("id", normal_tail(F.col("id"))).collect():
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=0.003, abs=0)


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).collect() == []


def test_query_counts_and_hashes_pattern_spans(spark, sample_dir):
    def build_expected_row(doc):
        spans = reference_secret_scan(doc["text"])
        counts = (sum(span.startswith(kind) for span in spans) for kind in PATTERNS)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )

    actual = queries.secret_scan(spark, sample_dir).drop("spans", "n_random")
    assert_same_rows(
        actual, list(map(build_expected_row, stored(sample_dir, "documents")))
    )
