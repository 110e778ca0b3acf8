"""Tests for tokenization, best-fit packing, bin count lower bounds and cross-partition exchanges."""

import json
from collections import Counter
from functools import cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.building import make_df
from tests.llm.corpus import (
    DOC_TEXT_SCHEMA,
    checksum,
    generate_text,
    encode_document,
    tokenizer,
    tokenizer_file,
)
from tests.results import collect_multiset
from tidemark.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from tidemark.llm.packing import pack_documents, pack_pieces
from tidemark.llm.tokens import Encoder, read_tokenizer

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 ́'.,İΣé😀1",
    "it",
    "'s",
    "LL",
    "e",
    "<|endoftext|>",
    "  ",
    "word",
    "~",
]


@cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(read_tokenizer(tokenizer_file(name)), remembered_words=20)


def brute_force_min_bins(
    lengths: list[int], free_space: tuple[int, ...], capacity: int
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    placements = {
        (*free_space[:i], space - first, *free_space[i + 1 :])
        for i, space in enumerate(free_space)
        if space >= first
    }
    return min(
        brute_force_min_bins(rest, placement, capacity)
        for placement in {*placements, (*free_space, capacity - first)}
    )


def assert_gapless(plan, capacity: int) -> None:
    plan = plan.sort_values(["sequence_id", "offset"])
    end_offsets = plan.groupby("sequence_id").length.cumsum()
    assert (end_offsets - plan.length == plan.offset).all() and (
        end_offsets <= capacity
    ).all()
    assert (
        plan.groupby("partition").sequence_id.transform("nunique")
        == plan.partition_sequences
    ).all()
    assert (plan.partition_lower_bound <= plan.partition_sequences).all()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_with_word_cache_matches_reference_tokenizer(name, by_word, texts):
    encoder = forgetful_encoder(name)
    ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [
        tokenizer(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected
    assert encoder.by_word == by_word


def test_alphabetic_words_bypass_full_tokenizer_pipeline(monkeypatch):
    encoder = Encoder(read_tokenizer())
    texts = [
        generate_text(1, 500, language) + " Wow!!" for language in ("aa", "bb", "cc")
    ]
    original_encode_each = encoder._encode_each
    slow_path_texts = []
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda batch: slow_path_texts.extend(batch) or original_encode_each(batch),
    )
    assert encoder.encode(pa.array(texts))[0].tolist() == [
        token_id for text in texts for token_id in encode_document(text)[:-1]
    ]
    assert sum(len(text.as_py().split()) for text in slow_path_texts) < 10


def test_letters_and_punctuation_match_reference_tokenizer():
    letter_text = " ".join(
        f"{c} {c}x J{c} {c}{c}! a{c}'s" for c in map(chr, range(0x600))
    )
    punctuation_text = " ".join(
        f"it{c}s IT{c}{c} it{c}'s it{c}\u0338 it{c}<|endoftext|>{c}"
        for c in punctuation
    )
    for text in (letter_text, punctuation_text):
        assert (
            Encoder(read_tokenizer()).encode(pa.array([text]))[0].tolist()
            == encode_document(text)[:-1]
        )


@pytest.mark.parametrize(
    ("steps", "added"),
    [
        (
            {
                "normalizer": {
                    "type": "Replace",
                    "pattern": {"String": "ss"},
                    "content": "z",
                }
            },
            [],
        ),
        ({"normalizer": None, "pre_tokenizer": {"type": "Whitespace"}}, []),
        ({}, ["ssi"]),
        ({}, ["[MASK]"]),
    ],
)
def test_encoder_matches_tokenizer_with_custom_pipeline_or_added_tokens(steps, added):
    custom_tokenizer = Tokenizer.from_str(
        json.dumps(json.loads(read_tokenizer()) | steps)
    )
    custom_tokenizer.add_tokens(added)
    text = "Passing a[MASK] snake_case classes, so soon!"
    assert (
        Encoder(custom_tokenizer.to_str()).encode(pa.array([text]))[0].tolist()
        == custom_tokenizer.encode(text).ids
    )


@settings(max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_segment_tree_best_fit_matches_linear_scan(case):
    capacity, lengths = case
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - length)
    bins, _ = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    assert sorted(capacity - np.bincount(bins, lengths)) == sorted(free_space)


@settings(max_examples=500)
@given(
    st.integers(1, 30).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=8)
        )
    )
)
def test_lower_bound_is_between_trivial_bound_and_optimum(case):
    capacity, lengths = case
    lower_bound = bin_count_lower_bound(np.array(lengths, np.int64), capacity)
    assert (
        -(-sum(lengths) // capacity)
        <= lower_bound
        <= brute_force_min_bins(lengths, (), capacity)
    )


@pytest.mark.parametrize(
    ("lengths", "bins"),
    [([51] * 10, 10), ([34] * 10, 5), ([26] * 12, 4), ([80] * 6 + [21] * 8, 8)],
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bins):
    assert bin_count_lower_bound(np.array(lengths), 100) == bins


def test_exchanges_reduce_sequence_count_and_preserve_all_pieces(spark):
    pieces_df = spark.range(6000).selectExpr(
        "id", "200 + pmod(hash(id), 300L) AS length", "xxhash64(id) AS spread"
    )
    before, after = (
        pack_pieces(pieces_df, 1000, 150, max_exchanges=rounds).toPandas()
        for rounds in (0, 4)
    )
    for plan in (before, after):
        assert sorted(plan.id) == list(range(6000))
        assert_gapless(plan, 1000)
    assert after.sequence_id.nunique() < before.sequence_id.nunique()
    assert after.groupby("partition").size().max() < 250


def test_exchanges_skip_partitions_at_lower_bound(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id", "1 + pmod(hash(id), 700L) AS length", "xxhash64(id) AS spread"
    )
    before, after = (
        pack_pieces(pieces_df, 1000, 60, max_exchanges=rounds) for rounds in (0, 2)
    )
    optimal_rows = collect_multiset(
        before.where("partition_sequences = partition_lower_bound")
    )
    assert 0 < optimal_rows.total() < 3000 and optimal_rows <= collect_multiset(after)


def test_packs_edge_case_rows_and_splits_only_oversized_documents(spark):
    at_limit_text = "a " * 63
    over_limit_text = "a " * 64
    rows = [
        (1, None),
        (2, ""),
        (None, "same"),
        (None, "same"),
        (3, at_limit_text),
        (4, over_limit_text),
        (5, generate_text(1, 30_000)),
    ]
    docs_df = make_df(rows, DOC_TEXT_SCHEMA).withColumns(
        {name: F.lit("ignored") for name in ("length", "piece", "spread", "offset")}
    )
    plan = pack_documents(docs_df, sequence_length=64, partition_pieces=500)
    expected = Counter(
        (
            doc_id,
            start // 64,
            start,
            len(ids[start : start + 64]),
            checksum(ids[start : start + 64]),
        )
        for doc_id, ids in ((doc_id, encode_document(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    )
    assert (
        collect_multiset(plan.select("doc_id", "piece", "start", "length", "ids_crc32"))
        == expected
    )
    assert_gapless(plan.toPandas(), 64)
    assert pack_documents(docs_df.limit(0)).isEmpty()


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    docs_df = spark.range(4000, numPartitions=4).selectExpr(
        "'key' AS doc_id", "'the same text' AS text"
    )
    partition_sizes = collect_multiset(
        pack_documents(docs_df, partition_pieces=500).select("partition")
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 600


def test_packing_plan_is_independent_of_input_partitioning(spark):
    docs_df = make_df(
        [(n, generate_text(n, 5 + n % 7)) for n in range(300)], DOC_TEXT_SCHEMA
    )
    plans = [
        collect_multiset(
            pack_documents(
                docs_df.repartition(n), sequence_length=64, partition_pieces=80
            )
        )
        for n in (1, 5)
    ]
    assert plans[0] == plans[1]
