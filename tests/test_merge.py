"""Tests for upserts, change feeds, reloads and incremental summary updates."""

from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import utc_time, make_df, ids, txn
from tests.results import collect_multiset
from tidemark import Lake, LakeTable
from tidemark.errors import UnsafeOperationError
from tidemark.lake import Snapshot, Step
from tidemark.lake.upkeep import compact
from tidemark.operators.history import HistoryTable
from tidemark.operators.keyed import FILTER_WORDS, KeyRanges
from tidemark.operators.merge import (
    apply_changes,
    read_with_actions,
    stage_merge,
    upsert,
)
from tidemark.operators.reload import (
    append_missing,
    reload_recent_days,
    delete_missing_from_source,
    repair_drift,
)
from tidemark.operators.totals import CUSTOMER_SPEND, DAILY_VOLUME, StoredSummary
from tidemark.schemas import TRANSACTION_SCHEMA

ROW_SCHEMA = "id bigint, ts timestamp, note string"
CHANGE_SCHEMA = f"seq int, op string, {ROW_SCHEMA}"

keys = st.sampled_from([1, 2, 3, None])
times = st.sampled_from([utc_time(day=9), utc_time(day=10), utc_time(month=4), None])
stored_rows = st.lists(
    st.tuples(keys, times, st.just("stored")), min_size=3, max_size=8
)


@st.composite
def deliveries(draw) -> list[list[tuple]]:
    """Generate a change feed as two overlapping batches with out-of-order and duplicate changes."""
    events = draw(
        st.lists(
            st.tuples(st.sampled_from("UDIM"), keys, times), min_size=5, max_size=10
        )
    )
    changes = [
        (seq, op, key, ts, f"change {seq}") for seq, (op, key, ts) in enumerate(events)
    ]
    shuffled = draw(st.permutations(changes))
    return [shuffled[2:], shuffled[:3]]


def create_keyed_table(
    lake: Lake, rows: list[tuple], keys_per_range: int = 100
) -> LakeTable:
    return lake.store(
        "shop.rows",
        make_df(rows, ROW_SCHEMA),
        "ts",
        key_column="id",
        keys_per_range=keys_per_range,
    )


def apply_change(
    table: LakeTable, seq: int, op: str, note: str | None = None, merge=apply_changes
) -> list[str]:
    """Apply a single change to id 1 and return the table's resulting ``note`` values."""
    merge(
        table, make_df([(seq, op, 1, utc_time(), note)], CHANGE_SCHEMA), ["id"], ["seq"]
    )
    return ids(table.read().select("note"))


def get_latest_change_per_key(batches: list[list[tuple]], ops: str) -> dict:
    changes = sorted(
        (change for batch in batches for change in batch), key=lambda change: change[0]
    )
    return {
        row[0]: (op, tuple(row))
        for _, op, *row in changes
        if op in ops and row[0] is not None
    }


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator counting the rows produced by ``Snapshot.read``, including recomputations."""
    accumulator = spark.sparkContext.accumulator(0)
    original_read = Snapshot.read
    count_row = F.udf(lambda _: accumulator.add(1) or True, "boolean")
    monkeypatch.setattr(
        Snapshot,
        "read",
        lambda snapshot: original_read(snapshot).filter(count_row("note")),
    )
    return accumulator


@given(stored=stored_rows, parts=deliveries(), keys_per_range=st.sampled_from([1, 100]))
def test_upsert_matches_row_by_row_merge(
    spark, tmp_path_factory, stored, parts, keys_per_range
):
    table = create_keyed_table(
        Lake(spark, str(tmp_path_factory.mktemp("lake"))), stored, keys_per_range
    )
    for batch in parts:
        upsert(table, make_df(batch, CHANGE_SCHEMA), ["id"], ["seq"])
    latest_rows = {
        key: row for key, (_, row) in get_latest_change_per_key(parts, "IUDM").items()
    }
    inserted = [
        latest_rows[key] for key in latest_rows.keys() - {row[0] for row in stored}
    ]
    assert collect_multiset(table.read()) == Counter(
        [latest_rows.get(row[0], row) for row in stored] + inserted
    )


@given(stored=stored_rows, parts=deliveries(), keys_per_range=st.sampled_from([1, 100]))
def test_apply_changes_matches_in_order_replay(
    spark, tmp_path_factory, stored, parts, keys_per_range
):
    table = create_keyed_table(
        Lake(spark, str(tmp_path_factory.mktemp("lake"))), stored, keys_per_range
    )
    for batch in parts:
        apply_changes(table, make_df(batch, CHANGE_SCHEMA), ["id"], ["seq"])
    latest_changes = get_latest_change_per_key(parts, "IUD")
    unchanged = [row for row in stored if row[0] not in latest_changes]
    assert collect_multiset(table.read()) == Counter(
        unchanged + [row for op, row in latest_changes.values() if op != "D"]
    )


def test_merge_rewrites_only_partitions_with_matched_keys(lake):
    stored = [
        (1, utc_time(day=8), "moves"),
        (2, utc_time(day=8), "stays"),
        (3, utc_time(day=9), "stays"),
    ]
    table = lake.store("shop.rows", make_df(stored, ROW_SCHEMA), "ts")
    before = table.snapshot()
    changes_df = make_df(
        [(1, "U", 1, utc_time(day=9), "moved"), (2, "I", 4, utc_time(day=9), "new")],
        CHANGE_SCHEMA,
    )
    for _ in range(2):
        upsert(table, changes_df, ["id"], ["seq"])
    after = table.snapshot()
    assert before.without(after).days == {date(2025, 3, 8)}
    actions_df = read_with_actions(table).select("id", "merge_action")
    assert collect_multiset(actions_df) == Counter(
        [(1, "updated"), (2, "kept"), (3, "kept"), (4, "inserted")]
    )


def test_tombstone_survives_compaction_until_superseded_by_newer_change(lake):
    non_null_schema = "id bigint NOT NULL, ts timestamp NOT NULL, note string NOT NULL"
    table = lake.create_table(
        "shop.rows",
        non_null_schema,
        "ts",
        rows=make_df([(1, utc_time(), "a")], ROW_SCHEMA),
    )

    def apply(*change) -> list[int]:
        apply_changes(table, make_df([change], CHANGE_SCHEMA), ["id"], ["seq"])
        return ids(table.read())

    assert apply(5, "D", 1, None, None) == apply(6, "D", 2, None, None) == []
    assert [apply(key, "I", key, utc_time(), "other") for key in (3, 4)] == [
        [3],
        [3, 4],
    ]
    compact(table)
    assert len(table.snapshot().batches) == 1
    assert apply(4, "U", 1, utc_time(), "older") == [3, 4]
    assert apply(7, "I", 1, utc_time(), "newer") == [1, 3, 4]
    with pytest.raises(PySparkException, match="required column note"):
        apply(8, "U", 1, utc_time(), None)


def test_tombstone_survives_drift_repair(lake):
    table = create_keyed_table(lake, [(1, utc_time(), "deleted"), (2, None, "undated")])
    apply_change(table, 5, "D")
    assert repair_drift(table, make_df([(2, None, "repaired")], ROW_SCHEMA)) == {None}
    assert apply_change(table, 4, "U", "older") == ["repaired"]


def test_stale_update_is_ignored_after_reload(lake):
    table = create_keyed_table(lake, [(1, utc_time(), "first")])
    apply_change(table, 5, "U", "newer")
    reload_recent_days(
        table,
        make_df([(1, utc_time(), "newer")], ROW_SCHEMA),
        days=1,
        today=utc_time().date(),
    )
    assert apply_change(table, 4, "U", "older") == ["newer"]


def test_upsert_after_delete_and_reinsert_does_not_duplicate_row(lake):
    table = create_keyed_table(lake, [(1, utc_time(), "deleted")])
    apply_change(table, 5, "D")
    append_missing(table, make_df([(1, utc_time(), "again")], ROW_SCHEMA), "id")
    assert apply_change(table, 6, "U", "updated", merge=upsert) == ["updated"]


@settings(max_examples=4)
@given(
    stored=stored_rows,
    source=st.lists(st.tuples(keys, times, st.just("source")), min_size=2, max_size=5),
    steps=st.permutations(
        [
            "apply",
            "apply",
            "apply",
            "upsert",
            "reload",
            "repair",
            "catch up",
            "sweep",
            "compact",
        ]
    ),
    changes=st.lists(
        st.tuples(st.sampled_from("DU"), st.sampled_from([1, 2]), times),
        min_size=8,
        max_size=8,
    ),
    order=st.permutations(range(8, 0, -1)),
)
def test_interleaved_write_operations_match_row_by_row_model(
    spark, tmp_path_factory, stored, source, steps, changes, order
):
    table = create_keyed_table(
        Lake(spark, str(tmp_path_factory.mktemp("lake"))), stored, 2
    )
    source_df = make_df(source, ROW_SCHEMA)
    pending_changes = [
        (seq, *change, f"change {seq}")
        for seq, change in zip(order, changes, strict=True)
    ]
    expected, last_seq = list(stored), Counter()
    for step in steps:
        target_keys, source_keys = (
            {row[0] for row in rows} | {None} for rows in (expected, source)
        )
        if step in ("apply", "upsert"):
            batch = pending_changes[:2]
            pending_changes = pending_changes[2:]
            (apply_changes if step == "apply" else upsert)(
                table, make_df(batch, CHANGE_SCHEMA), ["id"], ["seq"]
            )
            for seq, op, *row in sorted(batch, key=lambda change: change[0]):
                if seq > last_seq[row[0]]:
                    other_rows = [other for other in expected if other[0] != row[0]]
                    copies = (
                        int(op != "D")
                        if step == "apply"
                        else max(len(expected) - len(other_rows), 1)
                    )
                    expected, last_seq[row[0]] = other_rows + [tuple(row)] * copies, seq
        elif step == "reload":
            reload_recent_days(table, source_df, days=1, today=utc_time().date())
            expected = [row for row in expected if row[1] != utc_time()] + [
                row for row in source if row[1] == utc_time()
            ]
        elif step == "repair":
            repair_drift(table, source_df)
            expected = list(source)
        elif step == "catch up":
            append_missing(table, source_df, "id")
            expected += [row for row in source if row[0] not in target_keys]
        elif step == "sweep":
            delete_missing_from_source(table, source_df, "id")
            expected = [row for row in expected if row[0] in source_keys]
        else:
            compact(table)
        assert collect_multiset(table.read()) == Counter(expected), step


def test_merging_existing_and_new_key_reads_and_rewrites_one_key_range(
    spark, lake, monkeypatch
):
    initial_df = spark.range(10_000).selectExpr(
        "id", "timestamp_seconds(id div 5000 * 86400) AS ts", "'old' AS note"
    )
    table = lake.store(
        "shop.rows", initial_df, "ts", key_column="id", keys_per_range=500
    )
    scanned_snapshots = []
    read_stored = Snapshot.read_stored
    monkeypatch.setattr(
        Snapshot,
        "read_stored",
        lambda snapshot: scanned_snapshots.append(snapshot) or read_stored(snapshot),
    )
    changes_df = make_df(
        [(1, "U", 7, utc_time(), "new"), (2, "I", 10_000, utc_time(), "new")],
        CHANGE_SCHEMA,
    )
    callback_ids = []
    staged = stage_merge(
        table,
        changes_df,
        ["id"],
        ["seq"],
        on_change=lambda *dfs: callback_ids.extend(map(ids, dfs)),
    )
    assert (
        staged.row_count == 501
        and max(read_stored(snapshot).count() for snapshot in scanned_snapshots) == 500
    )
    assert callback_ids == [[7, 10_000], [7]]


def test_lookup_aggregates_only_requested_keys_without_broadcast(spark, tmp_path):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    snapshot = (
        Lake(spark, str(tmp_path))
        .store("shop.rows", spark.range(1000), key_column="id")
        .snapshot()
    )
    key_ranges = KeyRanges(spark.range(0, 1000, 100), ["id"], snapshot.layout)
    checked_id = F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(
        F.raise_error("another key was aggregated")
    )
    result_df = key_ranges.look_up(snapshot, F.collect_list(checked_id))
    assert sorted(map(tuple, result_df.collect())) == [
        (key, [key]) for key in range(0, 1000, 100)
    ]


@pytest.mark.parametrize("merge", [upsert, apply_changes])
def test_merge_distinguishes_keys_that_collide_in_key_filter(lake, merge):
    changed_keys = [-(2**63), -1, 63]
    other_keys = [
        None,
        2**63 - 1,
        *(key + offset for key in changed_keys for offset in (1, 64 * FILTER_WORDS)),
    ]
    table = lake.store(
        "shop.rows",
        make_df(
            [(key, utc_time(), "old") for key in changed_keys + other_keys], ROW_SCHEMA
        ),
        "ts",
    )
    merge(
        table,
        make_df(
            [(1, "U", key, utc_time(), "new") for key in changed_keys], CHANGE_SCHEMA
        ),
        ["id"],
        ["seq"],
    )
    expected = [(key, "new") for key in changed_keys] + [
        (key, "old") for key in other_keys
    ]
    assert collect_multiset(table.read().select("id", "note")) == Counter(expected)


def test_apply_changes_scans_affected_partitions_for_hot_keys_once(lake, rows_read):
    table = create_keyed_table(lake, [(key, utc_time(), "old") for key in range(10)])
    apply_changes(
        table, make_df([(1, "U", 1, utc_time(), "new")], CHANGE_SCHEMA), ["id"], ["seq"]
    )
    # One scan to detect hot keys, plus one for each branch of the key filter.
    assert rows_read.value == 3 * 10


@pytest.mark.parametrize(("merge", "copies"), [(upsert, 2), (apply_changes, 1)])
def test_key_filter_false_positive_does_not_rewrite_partition_or_affect_ordering(
    lake, merge, copies
):
    colliding_key = 1 + 64 * FILTER_WORDS
    new_key = 2 + 128 * FILTER_WORDS
    stored = [(1, utc_time(), "old"), (1, utc_time(), None), (None, utc_time(), None)]
    table = lake.store("shop.rows", make_df(stored, ROW_SCHEMA), "ts")
    merge(
        table,
        make_df([(9, "I", colliding_key, None, "twin")], CHANGE_SCHEMA),
        ["id"],
        ["seq"],
    )
    before = table.snapshot()
    for batch in (
        [],
        [(1, "U", key, utc_time(), "new") for key in (1, 1, None, new_key)],
    ):
        merge(table, make_df(batch, CHANGE_SCHEMA), ["id"], ["seq"])
    assert before.without(table.snapshot()).days == {utc_time().date()}
    expected = {
        (1, "new"): copies,
        (new_key, "new"): 1,
        (colliding_key, "twin"): 1,
        (None, None): 1,
    }
    assert collect_multiset(table.read().select("id", "note")) == expected


def test_upsert_handles_matched_and_unmatched_rows_in_one_join(lake, rows_read):
    table = create_keyed_table(
        lake, [(key, utc_time(), "old") for key in (1, 2, 2, 3, 3, None)]
    )
    changes = [
        (1, "U", 1, utc_time(), "new"),
        (2, "U", 2, None, None),
        (3, "U", None, utc_time(), "new"),
        (4, "I", 4, None, ""),
    ]
    upsert(table, make_df(changes, CHANGE_SCHEMA), ["id"], ["seq"])
    # The null-key row is in a separate partition, which is not scanned.
    assert rows_read.value == 3 * 5
    unchanged = {(3, utc_time(), "old"): 2, (None, utc_time(), "old"): 1}
    assert (
        collect_multiset(table.read())
        == {(1, utc_time(), "new"): 1, (2, None, None): 2, (4, None, ""): 1} | unchanged
    )


def test_upsert_preserves_stored_case_of_collated_key(spark, lake):
    table = lake.store(
        "shop.names", spark.sql("SELECT 'Shop' COLLATE UTF8_LCASE AS name, 1 AS seq")
    )
    upsert(
        table,
        spark.sql("SELECT 'SHOP' COLLATE UTF8_LCASE AS name, 2 AS seq"),
        ["name"],
        ["seq"],
    )
    assert list(map(tuple, table.read().collect())) == [("Shop", 2)]


@pytest.mark.parametrize(
    ("merge", "added"), [(upsert, [1, 2, 2, 4]), (apply_changes, [2, 4])]
)
def test_on_change_callback_does_not_trigger_extra_scan(lake, rows_read, merge, added):
    table = create_keyed_table(
        lake, [(key, utc_time(), None) for key in (1, 2, 2, 3, None)]
    )
    callback_ids = []
    changes = [
        (1, "D", 1, None, None),
        *[(2, "U", key, utc_time(), "new") for key in (2, 2, 4, None)],
    ]
    merge(
        table,
        make_df(changes, CHANGE_SCHEMA),
        ["id"],
        ["seq"],
        on_change=lambda *dfs: callback_ids.extend(map(ids, dfs)),
    )
    assert rows_read.value == 3 * 4
    assert callback_ids == [added, [1, 2, 2]]
    assert collect_multiset(table.read().select("id")) == Counter(
        (key,) for key in (*added, 3, None)
    )


@settings(max_examples=3)
@given(parts=deliveries())
def test_history_is_independent_of_batch_order(spark, tmp_path_factory, parts):
    schema = HistoryTable.schema(
        make_df([], CHANGE_SCHEMA).select("seq", "id", "note").schema
    )
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    table = lake.create_table(
        "shop.states", schema, "valid_from", key_column="id", keys_per_range=2
    )
    for batch in parts:
        HistoryTable(table, ["id"], "seq", "ts").apply(make_df(batch, CHANGE_SCHEMA))
    changes = sorted(
        {
            change
            for batch in parts
            for change in batch
            if change[1] != "M" and change[2] is not None
        }
    )
    expected, next_change_by_key = [], {}
    for seq, op, key, ts, note in reversed(changes):
        if op != "D":
            expected.append(
                (seq, key, note, ts, *next_change_by_key.get(key, (None, None)))
            )
        next_change_by_key[key] = ts, op
    assert collect_multiset(table.read()) == Counter(expected)


def test_upsert_supports_composite_keys_of_mixed_types(lake):
    table = lake.store(
        "shop.rows",
        make_df([(1, None, "a"), (1, None, "b"), (1, None, None)], ROW_SCHEMA),
    )
    upsert(
        table,
        make_df(
            [(1, "U", 1, utc_time(), "a"), (2, "U", 1, utc_time(), None)], CHANGE_SCHEMA
        ),
        ["note", "id"],
        ["seq"],
    )
    assert collect_multiset(table.read()) == Counter(
        [(1, utc_time(), "a"), (1, None, "b"), (1, None, None)]
    )


def test_upsert_rejects_incompatible_ordering_columns(lake):
    table = lake.create_table("shop.rows", ROW_SCHEMA, "ts")
    changes_df = make_df([(1, "U", 1, utc_time(), "a")], CHANGE_SCHEMA)
    upsert(table, changes_df, ["id"], ["seq"])
    with pytest.raises(UnsafeOperationError):
        upsert(table, changes_df, ["id"], ["ts"])


@pytest.mark.parametrize(
    ("merge", "copies_of_hot_key"), [(upsert, 40_000), (apply_changes, 1)]
)
@pytest.mark.parametrize("broadcast_limit", ["100m", "100k"])
def test_hot_key_merge_yields_same_rows_and_file_count_with_or_without_broadcast(
    spark, tmp_path, merge, copies_of_hot_key, broadcast_limit
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    lake = Lake(spark, str(tmp_path))
    # A third of the rows have key 0, a third have a null key, and the rest have keys 2, 5, 8 and so on.
    skewed_key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 2 THEN id END").alias("id")
    initial_df = spark.range(120_000).select(
        skewed_key, F.lit(utc_time()).alias("ts"), F.lit("old").alias("note")
    )
    table = lake.store("shop.rows", initial_df, "ts")
    change_columns = {
        "seq": F.lit(1),
        "op": F.lit("U"),
        "ts": F.lit(utc_time(day=11)),
        "note": F.lit("new"),
    }
    merge(table, spark.range(60_000).withColumns(change_columns), ["id"], ["seq"])
    counts_df = table.read().groupBy("note", F.col("id") == 0).count()
    expected = [
        ("new", True, copies_of_hot_key),
        ("new", False, 59_999),
        ("old", False, 20_000),
        ("old", None, 40_000),
    ]
    assert collect_multiset(counts_df) == Counter(expected)
    assert len(table.read().inputFiles()) == 2


def test_reload_replaces_only_partitions_in_lookback_window(lake):
    stored = [
        (1, utc_time("23:59:59.999999", day=8)),
        (2, utc_time("00:00", day=9)),
        (3, utc_time()),
        (4, utc_time(day=11)),
        (5, None),
    ]
    table = lake.store("shop.readings", make_df(stored), "ts")
    source_df = make_df(
        [
            (10, utc_time(day=8)),
            (30, utc_time("23:59:59.999999")),
            (30, utc_time()),
            (40, utc_time("00:00", day=11)),
        ]
    )
    for _ in range(2):
        reload_recent_days(table, source_df, days=2, today=date(2025, 3, 10))
        assert ids(table.read()) == [1, 4, 5, 30, 30]


def test_repair_detects_drift_missed_by_counts_and_sums(lake):
    schema = "id bigint, ts timestamp, a string, b string"
    matching_row = (1, utc_time(day=7), "x", "y")
    source = [
        matching_row,
        (2, utc_time(day=8), "x", None),
        *[(3, utc_time(day=9), "x", "y")] * 2,
        (4, utc_time(), "xy", ""),
    ]
    stored = [
        matching_row,
        (2, utc_time(day=8), None, "x"),
        *[(3, utc_time(day=9), "y", "x")] * 2,
        (4, utc_time(), "x", "y"),
        (5, None, "", ""),
    ]
    table = lake.store("shop.rows", make_df(stored, schema), "ts")
    assert repair_drift(table, make_df(source, schema)) == {
        None,
        *(date(2025, 3, day) for day in (8, 9, 10)),
    }
    assert collect_multiset(table.read()) == Counter(source)
    assert repair_drift(table, make_df(source, schema)) == set()


def test_reload_and_repair_support_date_typed_time_column(lake):
    schema = "id bigint, day date"
    days = [date(2025, 3, day) for day in (8, 9, 10)]
    table = lake.store(
        "shop.orders", make_df(list(zip((1, 2, 3), days, strict=True)), schema), "day"
    )
    source_df = make_df(list(zip((10, 2, 30), days, strict=True)), schema)
    reload_recent_days(table, source_df, days=1, today=days[-1])
    assert ids(table.read()) == [1, 2, 30]
    assert repair_drift(table, source_df) == {days[0]}
    assert ids(table.read()) == [2, 10, 30]


def test_append_missing_is_idempotent(lake):
    table = lake.store(
        "shop.readings", make_df([(1, utc_time(day=1)), (None, utc_time())]), "ts"
    )
    source_df = make_df(
        [
            (1, utc_time()),
            (2, utc_time()),
            (2, utc_time()),
            (3, None),
            (None, utc_time()),
        ]
    )
    for _ in range(2):
        append_missing(table, source_df, "id")
        assert collect_multiset(table.read().select("id")) == {
            (1,): 1,
            (2,): 2,
            (3,): 1,
            (None,): 1,
        }


def test_merge_updates_only_affected_summary_groups(lake):
    stored = [
        txn(1, "5.00", txn_ts=utc_time(day=8), customer_id=8),
        txn(2, "2.00"),
        txn(3, None),
        txn(4, customer_id=4),
    ]
    table = lake.store("shop.txns", make_df(stored, TRANSACTION_SCHEMA), "txn_ts")
    by_day = StoredSummary.of(lake, "shop.by_day", DAILY_VOLUME, table.read())
    by_customer = StoredSummary.of(
        lake, "shop.by_customer", CUSTOMER_SPEND, table.read()
    )
    before = by_customer.table.snapshot()
    step = Step("merge", 1)

    updated_txns = [
        txn(txn_id, usd, txn_ts=utc_time(day=11), customer_id=2)
        for txn_id, usd in ((1, "3.00"), (2, "-3.00"))
    ]
    merge_args = (
        table,
        make_df(updated_txns, TRANSACTION_SCHEMA),
        ["txn_id"],
        ["txn_ts"],
    )
    # Simulate earlier attempts that stage the merge but never commit it.
    for summary in (by_day, by_customer):
        stage_merge(*merge_args, on_change=partial(summary.update, step=step))
    upsert(*merge_args, step, on_change=partial(by_customer.update, step=step))

    assert set(collect_multiset(by_day.read())) == {
        (date(2025, 3, 10), 2, Decimal(1)),
        (date(2025, 3, 11), 2, Decimal(0)),
    }
    assert set(collect_multiset(by_customer.read())) == {
        (1, 1, None),
        (2, 2, Decimal(0)),
        (4, 1, Decimal(1)),
    }
    assert ids(by_customer.table.snapshot().without(before).read()) == [1, 2, 8]


def test_summary_compaction_preserves_totals_and_last_committed_step(lake, monkeypatch):
    monkeypatch.setattr("tidemark.operators.totals.FOLD_AFTER_UPDATES", 2)
    for step_number in (1, 2, 3, 3, 4):
        summary = StoredSummary.open(
            lake, "shop.by_day", DAILY_VOLUME, TRANSACTION_SCHEMA
        )
        summary.update(
            make_df([txn()], TRANSACTION_SCHEMA), step=Step("appends", step_number)
        )
    assert set(collect_multiset(summary.read())) == {(date(2025, 3, 10), 4, Decimal(4))}
    assert summary.table.read().count() == 2
