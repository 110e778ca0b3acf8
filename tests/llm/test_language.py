"""Tests for training per-language Bloom filters and identifying the language of held-out texts."""

from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpus import DOC_TEXT_SCHEMA, SYLLABLES, generate_text
from tests.results import collect_rows
from tidemark.llm.language import identify_languages, train_language_filters

LABELLED_SCHEMA = "text string, lang string"
TRAINING_ROWS = [
    (generate_text(seed, 60, language), language)
    for language in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(
        make_df(
            [*TRAINING_ROWS, (None, "zz"), ("unlabelled", None), ("", "bb")],
            LABELLED_SCHEMA,
        )
    )


def reference_ngrams(text: str) -> list[str]:
    words = [
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    ngrams = [
        word[start : start + n]
        for word in words
        for n in (1, 2, 3, 4)
        for start in range(len(word) - n + 1)
    ]
    return [ngram for ngram in ngrams if ngram != " "]


def test_short_held_out_texts_are_identified(filters):
    held_out = [
        (generate_text(seed, 4, language), language)
        for language in SYLLABLES
        for seed in range(100, 200)
    ]
    predictions_df = identify_languages(make_df(held_out, LABELLED_SCHEMA), filters)
    assert predictions_df.filter("lang != lang_pred OR score < 0.7").isEmpty()


def test_coverage_matches_exact_set_membership(spark):
    filters = train_language_filters(
        make_df(TRAINING_ROWS, LABELLED_SCHEMA),
        min_frequency=0,
        min_relative_frequency=0,
    )
    ngram_sets = [
        {
            n
            for text, label in TRAINING_ROWS
            if label == language
            for n in reference_ngrams(text)
        }
        for language in filters.languages
    ]
    texts = [
        "Ta, SCHUNG-x!",
        generate_text(77, 9000) + generate_text(78, 3000, "cc"),
        "q",
    ]
    expected = [
        [
            np.mean([ngram in ngrams for ngram in reference_ngrams(text)])
            for ngrams in ngram_sets
        ]
        for text in texts
    ]
    assert filters.coverage(texts) == pytest.approx(np.array(expected), abs=1e-5)


def test_coverage_corrects_for_false_positives_in_saturated_filter(filters):
    saturated_bit = filters.languages.index("cc")
    masks = (
        filters.masks
        | (np.random.default_rng(0).random(filters.masks.shape) < 0.9).astype(np.uint8)
        << saturated_bit
    )
    rates = np.where(
        np.arange(3) == saturated_bit, 0.9**3, filters.false_positive_rates
    )
    noise = " ".join(
        "".join(Random(seed).choices("αβγδεζηθικλμνξοπρστυφχψω", k=9))
        for seed in range(400)
    )
    texts = [f"{generate_text(1, 600)} {noise}"]
    assert replace(filters, masks=masks).coverage(texts).argmax() == saturated_bit
    corrected = replace(filters, masks=masks, false_positive_rates=rates)
    assert corrected.coverage(texts).argmax() == filters.languages.index("aa")


def test_training_is_robust_to_mislabelled_duplicates(spark):
    mislabelled_duplicates = [(generate_text(999, 60, "bb"), "aa")] * 500
    filters = train_language_filters(
        make_df(TRAINING_ROWS + mislabelled_duplicates, LABELLED_SCHEMA)
    )
    coverage = dict(
        zip(
            filters.languages,
            filters.coverage([generate_text(5000, 200, "bb")])[0],
            strict=True,
        )
    )
    assert coverage["bb"] > 0.9 and coverage["aa"] < 0.5


def test_sampled_training_supports_more_than_eight_languages(spark):
    def make_text(language: int, seed: int) -> str:
        return "".join(
            Random(seed).choices(
                [" ", *(chr(0x4E00 + 6 * language + n) for n in range(6))], k=200
            )
        )

    rows = [
        (make_text(language, seed), f"l{language}")
        for language in range(19)
        for seed in range(40)
    ]
    filters = train_language_filters(
        make_df(rows, LABELLED_SCHEMA), texts_per_language=15
    )
    held_out_df = make_df(
        [(make_text(language, 99), f"l{language}") for language in range(19)],
        LABELLED_SCHEMA,
    )
    assert (
        identify_languages(held_out_df, filters).filter("lang != lang_pred").isEmpty()
    )


def test_edge_case_rows_get_well_defined_predictions(filters):
    mostly_cc_text = generate_text(1, 50_000) + generate_text(2, 150_000, "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        (None, "中文"),
        (None, "中文"),
        (4, mostly_cc_text),
    ]
    docs = (
        make_df(rows, DOC_TEXT_SCHEMA)
        .withColumn("score", F.lit("replaced"))
        .withColumn("lang", F.lit("aa"))
    )
    predictions_df = identify_languages(docs, filters)
    *edge_case_rows, (_, long_text_language, long_text_score) = collect_rows(
        predictions_df.select("doc_id", "lang_pred", "score")
    )
    assert edge_case_rows == [
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        (None, "bb", 0),
        (None, "bb", 0),
    ]
    assert long_text_language == "cc" and 0.7 < long_text_score < 0.8
    assert identify_languages(docs.limit(0), filters).isEmpty()


@pytest.mark.parametrize(("training", "answer"), [([], "und"), ([("123", "aa")], "aa")])
def test_score_is_zero_without_usable_training_data(spark, training, answer):
    predictions_df = identify_languages(
        make_df([(1, "word")], DOC_TEXT_SCHEMA),
        train_language_filters(make_df(training, LABELLED_SCHEMA)),
    )
    assert collect_rows(predictions_df) == [(1, "word", answer, 0)]
