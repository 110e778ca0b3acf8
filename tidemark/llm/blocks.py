"""Pairwise row comparison within groups of any size. A task holds at most two size-limited blocks at a time."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.joins import skew_aware_join
from tidemark.llm.batches import prepare_workers


def split_into_blocks(df: DataFrame, hash_column: str, block_rows: int) -> DataFrame:
    """Hash-partition each group on ``hash_column`` into blocks of up to roughly ``block_rows`` rows.

    The ``group`` column is replaced by a ``block`` struct.
    """
    large_groups_df = (
        df.groupBy("group")
        .agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
        .filter("blocks > 1")
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    # Use a single struct so that grouping by block cannot reuse the join's partitioning by group.
    block = F.struct(
        "group",
        F.pmod(F.xxhash64(hash_column), num_blocks).alias("number"),
        num_blocks.alias("blocks"),
    )
    return (
        skew_aware_join(df, large_groups_df, ["group"], "left")
        .withColumn("block", block)
        .drop("group", "blocks")
    )


def compare_blocks(
    df: DataFrame, compare: Callable[[pa.Table, pa.Table | None], dict], schema: str
) -> DataFrame:
    """Call ``compare(block, None)`` for each block, and ``compare(first, second)`` for each block pair in a group."""
    prepare_workers(df.sparkSession)

    def compare_block_pair(pair: pa.Table) -> pa.Table:
        first = pair.filter(pair["is_first"])
        second = pair.filter(pc.invert(pair["is_first"]))
        if pair["is_alone"][0].as_py():
            return pa.table(compare(first, None))
        return (
            pa.table(compare(first, second))
            if len(first) and len(second)
            else pa.table({})
        )

    block_id = F.col("block.number")
    other_id = F.col("partner")
    return (
        df.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("block.blocks") - 1))
        )
        .withColumns(
            {
                "group": F.col("block.group"),
                "meeting": F.least(block_id, other_id) * F.col("block.blocks")
                + F.greatest(block_id, other_id),
                "is_first": block_id <= other_id,
                "is_alone": block_id == other_id,
            }
        )
        .drop("block", "partner")
        .groupBy("group", "meeting")
        .applyInArrow(compare_block_pair, schema)
    )
