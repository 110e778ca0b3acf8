"""Tests that multi-index hashing returns exactly the same results as a brute-force scan."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import make_df
from tests.results import collect_rows
from tidemark.llm.hamming_search import MultiIndex, find_nearest_codes
from tidemark.llm.vectors import binary_quantize

CODE_SCHEMA = "vec_id bigint, code binary"


def make_clustered_codes(count: int, code_bytes: int, seed: int = 0) -> np.ndarray:
    """Generate binary codes: about a third identical, a third near duplicates of those, and the rest random."""
    rng = np.random.default_rng(seed)
    flip_rate = rng.choice([0, 0.05, 0.5], (count, 1))
    return np.packbits(rng.random((count, 8 * code_bytes)) < flip_rate, axis=1)


def brute_force_knn(
    queries: np.ndarray, codes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    indices = np.argsort(distances, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(distances, indices, axis=1)


@pytest.mark.parametrize("size", [1, 3, 8, 17])
@pytest.mark.parametrize(("count", "k"), [(1, 1), (4, 10), (2000, 1), (2000, 25)])
def test_index_search_matches_brute_force_including_ties(size, count, k):
    codes = make_clustered_codes(count, size)
    queries = np.concatenate(
        [make_clustered_codes(40, size, 1), ~make_clustered_codes(5, size)]
    )
    for actual, expected in zip(
        MultiIndex(codes, k).search(queries),
        brute_force_knn(queries, codes, k),
        strict=True,
    ):
        assert np.array_equal(actual, expected)


def test_search_terminates_early_once_result_is_exact():
    codes = np.random.default_rng(0).integers(256, size=(100_000, 8), dtype=np.uint8)
    index = MultiIndex(codes, k=1)
    indices, distances = index.search(
        codes[:100] ^ np.array([1, 0, 1, 0, 1, 0, 1, 1], np.uint8)
    )
    assert indices.ravel().tolist() == list(range(100)) and set(distances.ravel()) == {
        5
    }
    assert index.verified < 100 * 200


def test_sharding_and_query_blocking_do_not_change_results(spark):
    codes = make_clustered_codes(1500, 8)
    df = make_df([(n, code.tobytes()) for n, code in enumerate(codes)], CODE_SCHEMA)
    result_df = find_nearest_codes(
        df.filter("vec_id % 50 = 0"), df, 7, shard_bytes=4000, block_queries=8
    )
    indices, distances = brute_force_knn(codes[::50], codes, 7)
    assert sorted(collect_rows(result_df)) == [
        (50 * q, n + 1, indices[q, n], distances[q, n])
        for q in range(30)
        for n in range(7)
    ]


def test_invalid_rows_are_excluded_from_queries_and_candidates(spark):
    rows = [
        (1, b"\x00"),
        (1, b"\x00"),
        (2, b"\x03"),
        (3, b"\x00\x00"),
        (4, None),
        (5, b""),
        (None, b"\x00"),
    ]
    df = make_df(rows, CODE_SCHEMA).withColumns(
        {name: F.lit("ignored") for name in ("id", "rank", "shard")}
    )
    expected = [(1, 1, 1, 0), (1, 2, 2, 2), (2, 1, 2, 0), (2, 2, 1, 2), (3, 1, 3, 0)]
    assert sorted(collect_rows(find_nearest_codes(df, df, 5))) == expected
    assert (
        find_nearest_codes(df.limit(0), df, 5).isEmpty()
        and find_nearest_codes(df, df.limit(0), 5).isEmpty()
    )


def test_binary_quantize_sets_bit_for_each_positive_component(spark):
    vectors = [
        [1.0, -1.0, 0.0, 2.0, 0.0, 0.0, 0.0, 0.0, 3.0],
        [-1.0],
        [0.0],
        [1.0, None],
        [float("nan")],
        [],
        None,
    ]
    codes_df = make_df([(vector,) for vector in vectors], "vector array<float>").select(
        binary_quantize(F.col("vector"))
    )
    assert [code for (code,) in collect_rows(codes_df)] == [
        b"\x90\x80",
        b"\x00",
        *[None] * 5,
    ]
