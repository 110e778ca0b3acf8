"""Tests for SimHash fingerprints and near-duplicate edges, checked against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.building import make_df
from tests.llm.corpus import DOC_TEXT_SCHEMA, generate_text, reference_component_ids
from tests.results import collect_multiset, collect_rows
from tidemark.llm import simhash


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_random_walk_fingerprints(count: int, seed: int) -> list[int]:
    """Generate fingerprint chains and dense clusters, with steps above and below the default Hamming threshold."""
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 3))]
    while len(fingerprints) < count:
        origin = fingerprints[2] if rng.random() < 0.5 else rng.choice(fingerprints)
        fingerprints.append(
            origin ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    return np.array(sorted(set(fingerprints)), np.uint64).view(np.int64).tolist()


def brute_force_hamming_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@settings(max_examples=500)
@given(st.text("aAÉé \t\n\x0b\x1c\xa0😀", max_size=30))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


@pytest.mark.parametrize(
    "text",
    [
        generate_text(1, 40_000),
        "a " * 100_000,
        "b" * 200_000 + " c",
        " " * 70_000 + "d e",
    ],
    ids=len,
)
def test_chunked_fingerprint_of_long_text_matches_reference(text):
    assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


def test_prunes_tile_pairs_with_distant_popcounts():
    fingerprints = np.array(
        sorted(((1 << n % 65) - 1 for n in range(6500)), key=int.bit_count), np.uint64
    )
    tile_pairs = simhash.candidate_tile_pairs(fingerprints, fingerprints, 4)
    comparison_count = sum(
        len(fingerprints[rows]) * len(fingerprints[columns])
        for rows, columns in tile_pairs
    )
    assert comparison_count < 0.12 * len(fingerprints) ** 2


@pytest.mark.parametrize("count", [10, 10**9, 10**12])
def test_near_duplicate_fingerprints_share_bucket_at_any_corpus_size(count):
    masks = simhash.segment_masks(count, 4, 4096)
    rng = Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 4 * 4096


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(4, 4096), (4, 10), (1, 50), (7, 300)]
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, distance, cell_rows
):
    fingerprints = make_random_walk_fingerprints(900, seed=distance)
    edges = collect_rows(
        simhash.build_fingerprint_edges(
            make_df([(value,) for value in fingerprints], "node long"),
            distance,
            cell_rows,
        )
    )
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        generate_text(n % 12, 400) + " extra" * (n % 5) + f" word{n % 7}"
        for n in range(120)
    ]
    rows = list(enumerate([None, "", " \n", "Two Words", "two\twords", *texts]))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_component_ids(range(len(rows)), edges)
    result_df = simhash.find_near_duplicates(
        make_df(rows, DOC_TEXT_SCHEMA).withColumn("node", F.lit("ignored"))
    )
    assert sorted(collect_rows(result_df)) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in range(len(rows))
    ]
    assert len(set(component_ids.values())) < len(set(fingerprints))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplication_keeps_one_row_per_group_with_all_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(simhash, "BROADCAST_KEY_BYTES", broadcast_bytes)
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [
        (2, text_a),
        (1, text_a.upper()),
        (None, text_c),
        (3, text_b),
        (3, text_b),
        (5, None),
        (4, ""),
    ]
    docs_df = make_df(rows, DOC_TEXT_SCHEMA).withColumn("component_id", F.lit("kept"))
    expected = [(1, text_a.upper()), (None, text_c), (3, text_b), (4, "")]
    assert collect_multiset(simhash.drop_near_duplicates(docs_df)) == {
        (*row, "kept"): 1 for row in expected
    }


def test_empty_input_returns_empty_result(spark):
    assert simhash.find_near_duplicates(make_df([], DOC_TEXT_SCHEMA)).isEmpty()
    assert simhash.drop_near_duplicates(make_df([], DOC_TEXT_SCHEMA)).isEmpty()
