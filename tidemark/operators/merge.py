"""Upserts and change data capture (CDC) merges for mutable sources.

Both deduplicate a batch to the latest row per key, look up those keys in the candidate key buckets, and
rewrite only the partitions that contain a match. Rows with new keys are appended.

The ordering value of each key's last change is stored separately from the data, so reloads and repairs do not affect
it, and is committed atomically with the data. Stale changes that arrive late are therefore ignored, even after a
delete, and the result does not depend on how a feed is batched or how often a batch is replayed.
Rows with the same key and ordering value are treated as duplicates.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.errors import UnsafeOperationError
from tidemark.functions.frames import conform_to_schema
from tidemark.functions.joins import find_hot_keys, skew_aware_join
from tidemark.lake import LakeTable, Snapshot, StagedWrite, Step
from tidemark.lake.layout import TableLayout
from tidemark.operators.keyed import (
    STORED_AT,
    KeyFilter,
    KeyRanges,
    has_binary_equality,
    prune_snapshot,
)
from tidemark.session import cached

# Change feed operations that modify a row. Others, such as heartbeats, are skipped.
INSERT, UPDATE, DELETE = "I", "U", "D"

# Table section to which each merge appends its changed keys, with their ordering value and merge action.
LAST_CHANGES = "last_changes"
ORDER, ACTION = "_order", "_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

# Helper columns: a changed key's stored row count (null if it has none) and the replacement for those rows.
_COPIES, _NEW_ROW = "_copies", "_new_row"

# Callback invoked with the new and old rows of the changed keys before the merge is committed.
OnChange = Callable[[DataFrame, DataFrame], None]


def upsert(
    table: LakeTable,
    versions: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Step | None = None,
    on_change: OnChange | None = None,
) -> None:
    """Upsert row versions into a table, keeping the latest version per key according to ``order``.

    That version overwrites every matching row, preserving the number of duplicates, or is inserted once
    if there is no match. Null keys never match, and versions with a null key are skipped.
    """
    table.commit(stage_merge(table, versions, keys, order, on_change=on_change), step)


def apply_changes(
    table: LakeTable,
    feed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    op_column: str = "op",
    step: Step | None = None,
    on_change: OnChange | None = None,
) -> None:
    """Apply a change feed to a table, using the latest change per key according to ``order``.

    A delete removes every row with that key; an insert or update leaves exactly one.
    """
    table.commit(stage_merge(table, feed, keys, order, op_column, on_change), step)


def stage_merge(
    table: LakeTable,
    delivery: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    op_column: str | None = None,
    on_change: OnChange | None = None,
) -> StagedWrite:
    """Stage an :func:`upsert`, or :func:`apply_changes` if ``op_column`` is given, without committing it."""
    keys, snapshot = list(keys), table.snapshot()
    layout = snapshot.layout
    valid_rows = (
        filter_row_changes(delivery, keys, op_column)
        if op_column
        else delivery.filter(_has_key(keys))
    )
    is_delete = F.col(op_column) == DELETE if op_column else F.lit(False)
    incoming = valid_rows.withColumns(
        {ORDER: F.struct(*order), ACTION: F.when(is_delete, DELETED)}
    )
    with cached(_get_latest_per_key(incoming, layout.schema, keys)) as latest:
        key_ranges = KeyRanges(latest, keys, layout)
        state_schema = latest.select(*keys, ORDER, ACTION).schema.toNullable()
        last_changes = _get_last_changes(
            table,
            TableLayout(
                state_schema, None, key_ranges.key_column, layout.keys_per_range
            ),
        )
        if not key_ranges:
            return replace(
                table.stage(None), along_with=table.stage(None, last_changes.nothing())
            )
        key_ranges.filter.build()
        changes = (
            latest.join(
                key_ranges.look_up(
                    last_changes, F.max(ORDER).alias("_last"), exact=False
                ),
                keys,
                "left",
            )
            .filter(F.isnull("_last") | (F.col(ORDER) > F.col("_last")))
            .join(
                key_ranges.locate(snapshot, F.count("*").alias(_COPIES), exact=False),
                keys,
                "left",
            )
            .withColumn(
                ACTION,
                F.coalesce(
                    ACTION, F.when(F.isnull(STORED_AT), INSERTED), F.lit(UPDATED)
                ),
            )
        )
        with cached(changes):
            pruned_snapshot = prune_snapshot(snapshot, changes)
            with _apply_changes(
                pruned_snapshot.read(),
                changes,
                keys,
                key_ranges.filter,
                op_column is None,
                on_change,
            ) as merged:
                staged = table.stage(merged, pruned_snapshot)
            return replace(
                staged, along_with=table.stage(changes, last_changes.nothing())
            )


def filter_row_changes(
    feed: DataFrame, keys: Sequence[str], op_column: str = "op"
) -> DataFrame:
    """Return the feed's insert, update and delete events that have non-null keys."""
    return feed.filter(_has_key(keys) & F.col(op_column).isin(INSERT, UPDATE, DELETE))


def read_with_actions(table: LakeTable) -> DataFrame:
    """Read a merged table with a ``merge_action`` column: each key's latest action, or 'kept' if it has none."""
    df = table.read()
    changes = table.snapshot(LAST_CHANGES).read()
    keys = changes.drop(ORDER, ACTION).columns
    joined = skew_aware_join(
        df,
        changes.groupBy(*keys).agg(F.max_by(ACTION, ORDER).alias(ACTION)),
        keys,
        "left",
    )
    return joined.select(
        *df.columns, F.coalesce(ACTION, F.lit("kept")).alias("merge_action")
    )


def _has_key(keys: Sequence[str]) -> Column:
    return reduce(and_, map(F.isnotnull, keys))


def _get_last_changes(table: LakeTable, layout: TableLayout) -> Snapshot:
    stored = table.snapshot(LAST_CHANGES, if_absent=layout)
    old_schema, new_schema = (
        table_layout.schema[:-1].simpleString()
        for table_layout in (stored.layout, layout)
    )
    if old_schema != new_schema:
        raise UnsafeOperationError(
            f"changes to {table.name} have had the key and order {old_schema}, which cannot become {new_schema}"
        )
    return stored


def _get_latest_per_key(
    df: DataFrame, table_schema: StructType, keys: list[str]
) -> DataFrame:
    """Deduplicate with an aggregate instead of a window, so hot keys reduce to one row per task before the shuffle."""
    schema = StructType([*table_schema, *df.select(ORDER, ACTION).schema]).toNullable()
    payload = F.struct(*(name for name in schema.names if name not in keys))
    return (
        conform_to_schema(df, schema)
        .groupBy(*keys)
        .agg(F.max_by(payload, ORDER).alias("_rest"))
        .select(*keys, "_rest.*")
    )


@contextmanager
def _apply_changes(
    stored: DataFrame,
    changes: DataFrame,
    keys: list[str],
    key_filter: KeyFilter,
    keeps_repeats: bool,
    on_change: OnChange | None,
) -> Iterator[DataFrame]:
    """Yield the rows that replace ``stored`` in the affected partitions. The key filter lets most skip the exact join.

    One join decides which remaining rows to retain. It carries new values only for keys that are updated in place.
    If ``on_change`` is given, the joined rows are cached for reuse until the context exits.
    """
    columns = stored.columns
    candidates = key_filter.passing(stored)
    update_in_place = (
        _needs_stored_rows(stored, keys) if keeps_repeats else F.lit(False)
    )
    new_row = F.when(update_in_place, F.struct(*columns)).alias(_NEW_ROW)
    matched_changes = changes.filter(F.isnotnull(_COPIES)).select(
        *keys, _COPIES, new_row
    )
    joined = skew_aware_join(
        candidates, matched_changes, keys, "left", find_hot_keys(candidates, keys)
    )
    is_changed = F.isnotnull(_COPIES)
    is_overwritten = F.isnotnull(_NEW_ROW)
    merged_columns = [
        (
            name
            if name in keys
            else F.when(is_overwritten, F.col(_NEW_ROW)[name])
            .otherwise(F.col(name))
            .alias(name)
        )
        for name in columns
    ]
    rows_to_insert = changes.filter(
        (F.col(ACTION) != DELETED) & ~update_in_place
    ).select(*columns)
    with cached(joined) if on_change else nullcontext():
        if on_change:
            overwritten_rows = joined.filter(is_overwritten).select(*merged_columns)
            upserted_rows = (
                rows_to_insert.unionByName(overwritten_rows)
                if keeps_repeats
                else rows_to_insert
            )
            on_change(upserted_rows, joined.filter(is_changed).select(*columns))
        retained_rows = joined.filter(~is_changed | is_overwritten).select(
            *merged_columns
        )
        yield rows_to_insert.unionByName(retained_rows).unionByName(
            key_filter.ruled_out(stored)
        )


def _needs_stored_rows(stored: DataFrame, keys: list[str]) -> Column:
    """Return whether an upsert must update in place, to preserve duplicates or a collated key's stored value."""
    has_binary_keys = all(
        has_binary_equality(field.dataType) for field in stored.select(*keys).schema
    )
    return F.zeroifnull(_COPIES) > 1 if has_binary_keys else F.isnotnull(_COPIES)
