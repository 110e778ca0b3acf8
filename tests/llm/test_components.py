"""Tests for connected components and pairwise block comparison."""

from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
from pyspark.sql import functions as F

from tests.building import make_df
from tests.llm.corpus import reference_component_ids
from tests.results import collect_multiset, collect_rows
from tidemark.llm.blocks import compare_blocks, split_into_blocks
from tidemark.llm.components import with_component_id


def test_component_id_is_min_id_with_long_paths_self_loops_and_duplicate_edges(spark):
    rng = Random(0)
    edges = [*pairwise(rng.sample(range(300), 300)), (5, 5)]
    edges += [
        (rng.randrange(300, 700), rng.randrange(300, 700)) for _ in range(250)
    ] * 2
    nodes_df = spark.range(720).selectExpr("-id AS node", "id AS first_id")
    result_df = with_component_id(
        nodes_df, make_df([(-src, -dst) for src, dst in edges], "node long, other long")
    )
    assert dict(
        collect_rows(result_df.select("first_id", "component_id"))
    ) == reference_component_ids(range(720), edges)


def test_giant_component_does_not_cause_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    nodes_df = session.range(60_000).selectExpr("id AS node", "id AS first_id")
    result_df = with_component_id(
        nodes_df, session.range(40_000).selectExpr("id AS node", "39999L AS other")
    )
    partition_sizes = collect_multiset(
        result_df.filter("component_id = 0").select(F.spark_partition_id())
    )
    assert partition_sizes.total() == 40_000 and max(partition_sizes.values()) < 10_000


def test_each_pair_in_group_is_compared_once_in_bounded_blocks(spark):
    def list_pairs(left: pa.Table, right: pa.Table | None) -> dict:
        left_ids = left["id"].to_pylist()
        pairs = (
            [(a, b) for a in left_ids for b in right["id"].to_pylist()]
            if right
            else list(combinations(left_ids, 2))
        )
        assert len(left_ids) < 15
        return {"pair": pa.array(map(sorted, pairs), pa.list_(pa.int64()))}

    df = spark.range(70).selectExpr("id", "greatest(id div 3, 19) AS group")
    pairs_df = compare_blocks(
        split_into_blocks(df, "id", block_rows=3), list_pairs, "pair array<long>"
    )
    expected = [
        [a, b]
        for a, b in combinations(range(70), 2)
        if max(a // 3, 19) == max(b // 3, 19)
    ]
    assert sorted(row.pair for row in pairs_df.collect()) == expected
