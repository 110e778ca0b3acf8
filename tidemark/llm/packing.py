"""Plan how to pack document pieces into training sequences, and report a lower bound on the sequence count.

Pieces are hash-partitioned evenly, and each partition is packed with best-fit decreasing. A partition whose sequence
count equals its lower bound is provably optimal and needs no further work. The rest are grouped roughly in pairs,
exchange documents to colocate their underfilled sequences, and are repacked. Only lengths are shuffled.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import prepare_workers
from tidemark.llm.best_fit import best_fit_decreasing, bin_count_lower_bound
from tidemark.llm.tokens import tokenize_and_chunk, read_tokenizer
from tidemark.session import materialize

_PLACEMENT_COLUMNS = (
    "partition",
    "sequence",
    "offset",
    "partition_sequences",
    "partition_lower_bound",
)


def pack_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    tokenizer_file: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 0,
    **options,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and bin-pack the results to minimise the sequence count.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``, followed by the columns
    added by :func:`pack_pieces`, which receives ``options``. Only documents longer than a sequence are split. Null
    text is treated as empty and still gets an end token. All rows are packed, including those with null or duplicate
    keys, and other columns are ignored. Empty input produces an empty result.
    """
    pieces = tokenize_and_chunk(
        docs, key, text, read_tokenizer(tokenizer_file), sequence_length, end_id
    )
    return pack_pieces(pieces, sequence_length, **options)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 16_384,
    max_exchanges: int = 4,
) -> DataFrame:
    """Pack pieces into sequences by ``length``, using the ``spread`` hash to partition them and break ties.

    Adds ``sequence_id`` and ``offset``, plus an optimality certificate: ``partition``, ``partition_sequences`` and
    ``partition_lower_bound``. Exchange rounds never increase the sequence count, and stop once it no longer decreases.
    """
    prepare_workers(pieces.sparkSession)
    pieces = materialize(pieces)
    schema = ", ".join(
        [
            pieces.schema.toNullable().toDDL(),
            *(f"`{name}` long" for name in _PLACEMENT_COLUMNS),
        ]
    )
    num_partitions = max(1, -(-pieces.count() // partition_pieces))
    grouped = pieces.groupBy(F.pmod("spread", num_partitions))
    packed_df = materialize(
        grouped.applyInArrow(
            lambda key, table: _pack_partition(table, key[0].as_py(), capacity), schema
        )
    )

    has_gap = F.col("partition_sequences") > F.col("partition_lower_bound")
    optimal_dfs, previous_num_sequences = [], None
    for round_index in range(max_exchanges):
        partition_stats_df = packed_df.select(
            "partition", "partition_sequences", has_gap.alias("gap")
        ).distinct()
        num_sequences, num_pending, num_pending_sequences = (
            partition_stats_df.selectExpr(
                "sum(partition_sequences)",
                "count_if(gap)",
                "sum(partition_sequences) FILTER (WHERE gap)",
            ).first()
        )
        if num_pending < 2 or num_sequences == previous_num_sequences:
            break
        optimal_dfs.append(packed_df.filter(~has_gap))
        group_key = F.expr(
            f"(partition + {round_index} * (partition div {num_pending // 2})) % {num_pending // 2}"
        )
        groups = packed_df.filter(has_gap).groupBy(group_key)
        packed_df = materialize(
            groups.applyInArrow(
                lambda group: _redistribute_sequences(group, capacity), schema
            )
        )
        previous_num_sequences = num_pending_sequences

    return reduce(DataFrame.union, optimal_dfs, packed_df).select(
        *(name for name in pieces.columns if name != "spread"),
        (F.shiftleft("partition", 32) + F.col("sequence")).alias("sequence_id"),
        "offset",
        "partition",
        "partition_sequences",
        "partition_lower_bound",
    )


def _pack_partition(
    pieces: pa.Table,
    partition: int,
    capacity: int,
    baseline: tuple[np.ndarray, np.ndarray] | None = None,
) -> pa.Table:
    """Pack one partition and add its lower bound, keeping the ``baseline`` placement if it uses fewer sequences."""
    order = np.argsort(pieces["spread"].to_numpy(), kind="stable")
    pieces = pieces.take(order)
    lengths = pieces["length"].to_numpy()
    sequences, offsets = best_fit_decreasing(lengths, capacity)
    if baseline and baseline[0].max() < sequences.max():
        sequences, offsets = (array[order] for array in baseline)
    values = (
        partition,
        sequences,
        offsets,
        sequences.max() + 1,
        bin_count_lower_bound(lengths, capacity),
    )
    for name, value in zip(_PLACEMENT_COLUMNS, values, strict=True):
        pieces = pieces.append_column(
            name, pa.array(np.full(len(lengths), value, np.int64))
        )
    return pieces


def _redistribute_sequences(group: pa.Table, capacity: int) -> pa.Table:
    """Reassign whole sequences, from emptiest to fullest, to partitions with balanced piece counts, then repack."""
    partitions = np.unique(group["partition"].to_numpy())
    _, sequences = np.unique(
        (group["partition"].to_numpy() << 32) + group["sequence"].to_numpy(),
        return_inverse=True,
    )
    fill_order = np.argsort(
        np.bincount(sequences, group["length"].to_numpy()), kind="stable"
    )
    piece_counts = np.bincount(sequences)[fill_order]
    target_partitions = np.empty(len(fill_order), np.int64)
    target_partitions[fill_order] = partitions[
        (np.cumsum(piece_counts) - piece_counts) * len(partitions) // len(group)
    ]
    pieces = group.drop_columns(list(_PLACEMENT_COLUMNS))
    offsets = group["offset"].to_numpy()
    packed_tables = []
    for partition in np.unique(target_partitions):
        row_indices = np.flatnonzero(target_partitions[sequences] == partition)
        baseline = (
            np.unique(sequences[row_indices], return_inverse=True)[1],
            offsets[row_indices],
        )
        packed_tables.append(
            _pack_partition(pieces.take(row_indices), partition, capacity, baseline)
        )
    return pa.concat_tables(packed_tables)
