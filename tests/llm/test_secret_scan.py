"""Tests for pattern-based and randomness-based secret detection. All keys and passwords are synthetic."""

import re
import string
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpus import DOC_TEXT_SCHEMA, generate_text
from tests.results import collect_rows
from tidemark.llm.randomness import (
    ENCODINGS,
    compute_key_p_value,
    infer_encoding,
    run_randomness_tests,
)
from tidemark.llm.secret_scan import (
    SECRET_PATTERNS,
    find_secrets,
    benjamini_hochberg_threshold,
    mask_secrets,
)
from tidemark.llm.spans import format_spans, filter_by_kind

BASE62 = string.ascii_letters + string.digits
WORDS = "get set user account default session config value index read write table stream handler factory max".split()


def make_random_key(seed: int, length: int, alphabet: str = BASE62) -> str:
    return "".join(Random(seed).choices(alphabet, k=length))


def make_identifier(seed: int) -> str:
    rng = Random(seed)
    parts = rng.choices(WORDS, k=rng.randint(5, 9))
    return rng.choice(
        [
            "_".join(parts),
            "/".join(parts),
            "".join(map(str.title, parts)),
            "_".join(parts).upper(),
        ]
    )


def plain_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]


FRAGMENTS = [
    *" =:\"'\né",
    "token",
    "API_Key",
    "ToKen=",
    "ſecret=",
    "AKIA",
    "0123456",
    "ABCDEFG",
    "abcdef012",
    "x.y/z",
]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_secret_patterns_match_reference_regexes(text):
    assert [
        span[:3] for pattern in SECRET_PATTERNS for span in pattern.find(text)
    ] == plain_spans(text)


@pytest.mark.parametrize(
    ("token", "name"),
    [
        ("0192", "decimal"),
        ("0a", "hex"),
        ("Z7", "base32"),
        ("Z9", "base36"),
        ("Zz", "base62"),
        ("a-", "base64url"),
    ],
)
def test_infers_encoding_with_smallest_alphabet(token, name):
    assert infer_encoding(token).name == name


@pytest.mark.parametrize("encoding", ENCODINGS[1:], ids=lambda encoding: encoding.name)
def test_each_randomness_test_rejects_about_five_percent_of_random_keys(encoding):
    alphabet = "".join(sorted(encoding.characters))
    rejections = (
        np.array(
            [
                run_randomness_tests(make_random_key(seed, 200, alphabet), encoding)
                for seed in range(1000)
            ]
        )
        < 0.05
    )
    assert np.all(np.abs(rejections.mean(axis=0) - 0.05) < 0.03)


@pytest.mark.parametrize(
    ("token", "test"),
    [
        (make_random_key(1, 60, "0f3c"), "symbol_uniformity"),
        ("thequickbrownfoxjumpsoverlazydogs" + "Z", "class_uniformity"),
        ("DEFAULTSESSIONHANDLERFACTORYCONFIGURATION", "class_uniformity"),
        ("08192a3b4c5d6e7f" * 3, "runs"),
        (
            string.digits + string.ascii_uppercase + string.ascii_lowercase,
            "serial_correlation",
        ),
    ],
)
def test_structured_tokens_fail_corresponding_randomness_test(token, test):
    assert getattr(run_randomness_tests(token, infer_encoding(token)), test) < 1e-4
    assert compute_key_p_value(token, infer_encoding(token)) > 0.05


def test_p_value_decreases_with_key_length():
    medians = [
        np.median(
            [
                compute_key_p_value(make_random_key(seed, length), ENCODINGS[6])
                for seed in range(50)
            ]
        )
        for length in (20, 40, 80)
    ]
    assert medians[0] > 100 * medians[1] > 10_000 * medians[2]


@settings(max_examples=200)
@given(st.dictionaries(st.integers(0, 60), st.integers(1, 30), min_size=1))
def test_benjamini_hochberg_on_histogram_matches_sorted_reference(histogram):
    p_values = sorted(
        10 ** (-level / 10)
        for level, token_count in histogram.items()
        for _ in range(token_count)
    )
    significant_ranks = [
        rank
        for rank, p_value in enumerate(p_values, start=1)
        if p_value <= 0.01 * rank / len(p_values)
    ]
    threshold = benjamini_hochberg_threshold(histogram, 0.01)
    assert sum(
        token_count for level, token_count in histogram.items() if level >= threshold
    ) == max(significant_ranks, default=0)


def test_detects_keys_among_identifiers_with_few_false_positives(spark):
    alphabets = [
        BASE62,
        BASE62 + "+/",
        string.digits + "ABCDEF",
        string.ascii_uppercase + "234567",
    ]
    key_rows = [
        (n, f"use {make_random_key(n, 36 + n % 30, alphabets[n % 4])} here")
        for n in range(200)
    ]
    identifier_rows = [(n, f"call {make_identifier(n)} here") for n in range(200, 5200)]
    flagged_df = find_secrets(
        make_df(key_rows + identifier_rows, DOC_TEXT_SCHEMA).repartition(3)
    ).filter(F.size(filter_by_kind("spans", "random")) > 0)
    flagged_ids = [row.doc_id for row in flagged_df.collect()]
    assert sum(doc_id < 200 for doc_id in flagged_ids) >= 190
    assert sum(doc_id >= 200 for doc_id in flagged_ids) <= 0.01 * len(flagged_ids)


def test_preserves_edge_case_rows_and_breaks_span_ties_by_kind(spark):
    long_text = generate_text(1, 200_000)
    hex_key = make_random_key(3, 40, "0123456789abcdef")
    rows = [
        (1, None),
        (2, ""),
        *[(None, f'😀 token = "{hex_key}"')] * 2,
        (3, f"{long_text} AKIA{'A' * 14}"),
    ]
    docs_df = (
        make_df(rows, DOC_TEXT_SCHEMA)
        .withColumn("spans", F.lit("replaced"))
        .withColumn("level", F.lit("kept"))
    )
    expected_spans = "assign:2:51,hex:11:51,random:11:51"
    expected = [
        (1, ""),
        (2, ""),
        (None, expected_spans),
        (None, expected_spans),
        (3, f"access:{len(long_text) + 1}:{len(long_text) + 19}"),
    ]
    result_df = find_secrets(docs_df).select("doc_id", format_spans("spans"), "level")
    assert collect_rows(result_df) == [(*row, "kept") for row in expected]
    assert [row.text for row in mask_secrets(docs_df).collect()] == [
        None,
        "",
        *['😀 [ASSIGN]"'] * 2,
        f"{long_text} [ACCESS]",
    ]
    assert find_secrets(docs_df.limit(0)).isEmpty()
