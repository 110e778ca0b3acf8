"""Resync a lake table with its source by reloading dates, appending missing rows or propagating deletes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.frames import conform_to_schema
from tidemark.functions.joins import skew_aware_join
from tidemark.functions.times import DAY, Day, filter_by_dates
from tidemark.lake import LakeTable
from tidemark.operators.drift import find_drifted_days
from tidemark.operators.keyed import KeyRanges, prune_snapshot
from tidemark.operators.reconcile import IN_SOURCE, union_sides
from tidemark.session import cached


def reload_recent_days(
    table: LakeTable, source: DataFrame, days: int, today: date
) -> None:
    """Overwrite the last ``days`` UTC dates, including ``today``, with the source's rows.

    This captures recent inserts, updates and deletes without requiring a key. Older dates are unchanged.
    """
    recent_days = [today - offset * DAY for offset in range(days)]
    table.replace_days(
        filter_by_dates(source, _time_column(table), recent_days), recent_days
    )


def repair_drift(table: LakeTable, source: DataFrame) -> set[Day]:
    """Make the table match ``source`` by rewriting only the dates that differ, and return those dates."""
    time_column = _time_column(table)
    drifted_days = find_drifted_days(source, table.read(), time_column)
    if drifted_days:
        table.replace_days(
            filter_by_dates(source, time_column, drifted_days), drifted_days
        )
    return drifted_days


def append_missing(table: LakeTable, source: DataFrame, key: str) -> None:
    """Append all source rows whose ``key`` is missing from the table, without rewriting existing data.

    Only the key column is read to find missing keys. If there are few, Spark broadcasts them and avoids shuffling
    full rows. Source rows with a null key are skipped because later runs could not match them.
    """
    with cached(_keys_only_in(source, table.read(), key)) as missing_keys:
        if missing_keys.count():
            table.append(skew_aware_join(source, missing_keys, [key], "left_semi"))


def delete_missing_from_source(table: LakeTable, source: DataFrame, key: str) -> None:
    """Delete all rows whose ``key`` is missing from the source, propagating hard deletes that syncs cannot detect.

    Only keys are compared, and only partitions containing a deleted key are rewritten. Rows with a null key are kept.
    ``source`` must be the full table, and at least as recent as the lake's newest row.
    """
    snapshot = table.snapshot()
    deleted_keys = conform_to_schema(
        _keys_only_in(snapshot.read(), source, key),
        StructType([snapshot.layout.schema[key]]),
    )
    with cached(deleted_keys):
        if key_ranges := KeyRanges(deleted_keys, [key], snapshot.layout):
            pruned_snapshot = prune_snapshot(snapshot, key_ranges.locate(snapshot))
            table.commit(
                table.stage(
                    skew_aware_join(
                        pruned_snapshot.read(), deleted_keys, [key], "left_anti"
                    ),
                    replacing=pruned_snapshot,
                )
            )


def _keys_only_in(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    all_keys = union_sides(left, right, key).filter(F.isnotnull(key))
    return (
        all_keys.groupBy(key)
        .agg(F.bool_and(IN_SOURCE).alias("_only"))
        .filter("_only")
        .select(key)
    )


def _time_column(table: LakeTable) -> str:
    time_column = table.snapshot().layout.time_column
    if time_column is None:
        raise ValueError(f"{table.name} has no time column")
    return time_column
