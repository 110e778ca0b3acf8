"""Tests for PII detection, validation and scoring. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpus import DOC_TEXT_SCHEMA, generate_text
from tests.results import collect_rows
from tidemark.llm import pii
from tidemark.llm.spans import Span, format_spans, mask_spans


def find_spans(text: str, recognizers=pii.RECOGNIZERS) -> list[Span]:
    candidate_recognizers = [
        recognizer for recognizer in recognizers if re.search(recognizer.hint, text)
    ]
    return [
        span for recognizer in candidate_recognizers for span in recognizer.find(text)
    ]


def plain_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character in "0123456789"]

    def is_luhn_valid(value: str) -> bool:
        reversed_digits = extract_digits(value)[::-1]
        return (
            sum(reversed_digits[::2])
            + sum(2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2])
        ) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = [*"@@..--  +_%(a0é٣😀", "a@b.c", "0.1", "255.", "256", "007."]
FRAGMENTS += ["4111 1111", "0000000", "+1 555", "1111 1111"]


@settings(max_examples=3000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text, pii.HIGH_CONFIDENCE_RECOGNIZERS)
    ] == plain_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pay 4111 1111 1111 1111 now", "pay [CARD] now"),
        ("pay 4111 1111 1111 1112 now", None),
        ("4111 1111 1111 1111 12/29", "[EMBEDDED_CARD] 12/29"),
        ("to GB82 WEST 1234 5698 7654 32.", "to [IBAN]."),
        ("to GB82 WEST 1234 5698 7654 33.", None),
        ("BE68 5390 0754 7034 BIC", "[IBAN] BIC"),
        ("from 10.0.0.255 and 10.0.0.256", "from [IP] and 10.0.0.256"),
        ("at 2001:db8::8a2e:370 since 12:30:45", "at [IPV6] since 12:30:45"),
        ("078-05-1120 but not 666-05-1120", "[SSN] but not 666-05-1120"),
        ("part 078-05-1120", None),
        ("routing 123456780", "routing [ROUTING_NUMBER]"),
        ("routing 123456781", None),
        ("just 123456780", None),
        ("Call (030) 555-0143.", "Call [LOCAL_PHONE]."),
        ("Sum (030) 555-0143.", None),
        ("call +1 (030) 555-0143", "call [PHONE]"),
        ("root@10.0.0.1", "[EMAIL]"),
    ],
)
def test_masking_depends_on_validators_and_context(text, expected):
    assert mask_spans(text, find_spans(text)) == (expected or text)


def test_context_words_adjust_score_without_dropping_high_confidence_spans():
    contexts = ["version", "at", "server", "server" + " " * 60]
    assert [find_spans(f"{context} 1.2.3.4")[0].score for context in contexts] == [
        0.5,
        0.7,
        1.0,
        0.7,
    ]
    assert all(
        round(recognizer.score - pii.DOUBT, 2) >= pii.MIN_SCORE
        for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS
    )


@pytest.mark.parametrize(
    "unit", ["a", "7", "7 ", "0.", "+1", "@a", "a@", "AB12 ", "ab:"]
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    text = unit * 200_000 + " a@b.c"
    start_time = time.process_time()
    spans = [span for recognizer in pii.RECOGNIZERS for span in recognizer.find(text)]
    assert ("email", len(text) - 5, len(text)) in [span[:3] for span in spans]
    assert time.process_time() - start_time < 10


def test_preserves_edge_case_rows_and_reports_code_point_offsets(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "😀é a@b.c"),
        (None, "😀é a@b.c"),
        (3, f"{long_text} 1.2.3.4"),
    ]
    docs_df = (
        make_df(rows, DOC_TEXT_SCHEMA)
        .withColumn("spans", F.lit("replaced"))
        .withColumn("kind", F.lit("kept"))
    )
    result_df = pii.find_pii(docs_df).select("doc_id", format_spans("spans"), "kind")
    trailing_span = f"ip:{len(long_text) + 1}:{len(long_text) + 8}"
    expected = [(1, ""), (2, ""), *[(None, "email:3:8")] * 2, (3, trailing_span)]
    assert collect_rows(result_df) == [(*row, "kept") for row in expected]
    masked_texts = [
        text for (text,) in collect_rows(pii.mask_pii(docs_df).select("text"))
    ]
    assert masked_texts == [None, "", "😀é [EMAIL]", "😀é [EMAIL]", f"{long_text} [IP]"]
    assert (
        pii.find_pii(docs_df.limit(0)).isEmpty()
        and pii.mask_pii(docs_df.limit(0)).isEmpty()
    )


def test_find_pii_respects_min_score_and_handles_invalid_utf8(spark):
    docs_df = spark.sql("SELECT string(X'FF') || ' a@b.c 1.2.3.4' AS `body.text`")
    assert collect_rows(
        pii.find_pii(docs_df, "body.text", min_score=0.8).select(format_spans("spans"))
    ) == [("email:2:7",)]
