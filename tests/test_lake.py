"""Test lake tables: schema enforcement, atomic writes, partition overwrites and maintenance."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.building import READING_SCHEMA, utc_time, make_df, ids
from tests.results import collect_multiset, collect_rows
from tidemark import Lake
from tidemark.errors import ConflictError, NotFoundError, UnsafeOperationError
from tidemark.lake import Step
from tidemark.lake.layout import KEY_BUCKETS, TablePartition, TableLayout
from tidemark.lake.upkeep import compact, get_disk_usage, count_files_per_day

MARCH_9, MARCH_10, MARCH_11 = (date(2025, 3, day) for day in (9, 10, 11))
MULTI_DATE_ROWS = [
    (1, utc_time(day=9)),
    (2, utc_time("00:00")),
    (3, utc_time("23:59:59.999999")),
    (4, utc_time(day=11)),
    (5, utc_time(month=4)),
    (6, None),
]


def test_empty_table_is_readable_after_reopening_lake(spark, lake):
    lake.create_table("Shop.Readings", READING_SCHEMA, "ts")
    (table,) = Lake(spark, lake.location).tables()
    assert table.name == "shop.readings"
    assert table.read().dtypes == [("id", "bigint"), ("ts", "timestamp")]
    assert table.read().isEmpty()


def test_append_resolves_columns_by_name_and_keeps_duplicates(lake):
    table = lake.store("shop.readings", make_df([(1, utc_time())]), "ts")
    table.append(
        make_df([("spare", utc_time(), 1)], "note string, ts timestamp, id int")
    )
    assert collect_multiset(table.read()) == {(1, utc_time()): 2}
    with pytest.raises(AnalysisException):
        table.append(make_df([(1,)], "id bigint"))


def test_append_values_casts_literals_into_specified_columns(lake):
    table = lake.create_table(
        "shop.people", "id bigint, `full name` string, joined date, seen timestamp"
    )
    table.append_values([("2025-03-09", 1)], ["joined", "id"])
    table.append_values([(2, " a ", None, F.current_timestamp())])
    first, second = collect_rows(table.read().orderBy("id"))
    assert first == (1, None, MARCH_9, None)
    assert second[:3] == (2, " a ", None) and second[3] > utc_time()


def test_not_null_violation_leaves_table_unchanged(lake):
    schema = "id bigint NOT NULL, ts timestamp"
    table = lake.create_table("shop.readings", schema, "ts", rows=make_df([(1, None)]))
    invalid_df = make_df([(2, utc_time()), (None, utc_time())])
    with pytest.raises(PySparkException, match="required column id"):
        table.append(invalid_df)
    with pytest.raises(PySparkException, match="required column id"):
        lake.create_table(table.name, schema, "ts", rows=invalid_df, replace=True)
    assert ids(table.read()) == [1]


def test_shadow_table_has_no_constraints(spark, lake):
    shadow_table = lake.create_shadow("shop.numbers", spark.range(3))
    shadow_table.append(make_df([(None,)], "id bigint"))
    assert collect_rows(shadow_table.read()) == [(None,)]


@pytest.mark.parametrize(
    "name",
    ["readings", "shop.a.b", "shop.../other", "shop._commits", "shop.a__b", "shop."],
)
def test_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ValueError):
        lake.table(name)


@pytest.mark.parametrize(
    ("schema", "time_column"),
    [("lake_day date", None), (READING_SCHEMA, "id"), (READING_SCHEMA, "other")],
)
def test_rejects_invalid_layouts(lake, schema, time_column):
    with pytest.raises(ValueError):
        lake.create_table("shop.readings", schema, time_column)
    assert lake.tables() == []


def test_readers_are_isolated_from_staged_writes_and_later_commits(lake):
    table = lake.store("shop.readings", make_df([(1, utc_time())]), "ts")
    pre_commit_df = table.read()
    staged_write = table.stage(make_df([(2, utc_time())]), replacing=table.snapshot())
    assert ids(table.read()) == [1]
    table.commit(staged_write)
    assert (ids(pre_commit_df), ids(table.read())) == ([1], [2])


def test_step_is_committed_once_per_writer(lake):
    table = lake.create_table("shop.readings", READING_SCHEMA, "ts")
    for row_id, step in enumerate(
        [Step("a", 0), Step("a", 0), Step("b", 0), Step("a", 2), Step("a", 1)]
    ):
        table.append(make_df([(row_id, utc_time())]), step)
    assert ids(table.read()) == [0, 2, 3]
    assert table.snapshot().steps == {"a": (2, 1), "b": (0, 1)}


def test_task_retry_after_partial_write_creates_no_duplicates(spark, lake, monkeypatch):
    # Disable the pre-write shuffle so the failure occurs in the task that has the output file open.
    monkeypatch.setattr(
        TableLayout, "_rebalanced", lambda layout, df, partition_cols: df
    )

    @F.udf("bigint")
    def fail_on_first_attempt(row_id):
        if row_id == 19_000 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return row_id

    table = lake.create_table("shop.numbers", "id bigint")
    df = spark.range(40_000, numPartitions=2).select(
        fail_on_first_attempt("id").alias("id")
    )
    staged_write = table.stage(df)
    table.commit(staged_write)
    assert staged_write.row_count == 40_000
    assert ids(table.read()) == list(range(40_000))


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path, adaptive):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    df = session.range(200_000, numPartitions=8).withColumn(
        "ts", F.timestamp_seconds(F.lit(0))
    )
    table = Lake(session, str(tmp_path)).store("shop.readings", df, "ts")
    assert len(table.read().inputFiles()) == 8


def test_rows_per_file_limit_applies_to_duplicate_rows(spark, lake, monkeypatch):
    monkeypatch.setattr("tidemark.lake.layout.ROWS_PER_FILE", 1000)
    stored_df = lake.store(
        "shop.readings", spark.range(3000).select(F.lit(utc_time()).alias("ts")), "ts"
    ).read()
    assert (len(stored_df.inputFiles()), stored_df.count()) == (3, 3000)


def test_replace_days_clears_partitions_without_new_rows(lake):
    table = lake.store("shop.readings", make_df(MULTI_DATE_ROWS), "ts")
    before = table.snapshot()
    table.replace_days(make_df([(7, utc_time(day=11))]), [MARCH_10, MARCH_11, None])
    after = table.snapshot()
    assert ids(after.read()) == [1, 5, 7]
    assert (ids(before.without(after).read()), ids(after.without(before).read())) == (
        [2, 3, 4, 6],
        [7],
    )


def test_replace_days_rejects_rows_outside_target_partitions(lake):
    table = lake.store("shop.readings", make_df([(1, utc_time())]), "ts")
    with pytest.raises(UnsafeOperationError):
        table.replace_days(make_df([(2, utc_time(day=11))]), [MARCH_10])
    assert ids(table.read()) == [1]


def test_read_range_is_half_open_and_prunes_partitions(lake):
    snapshot = lake.store("shop.readings", make_df(MULTI_DATE_ROWS), "ts").snapshot()
    march_10_df = snapshot.read_range(utc_time("00:00"), utc_time("00:00", day=11))
    assert ids(march_10_df) == [2, 3]
    assert len(march_10_df.inputFiles()) == 1
    assert ids(snapshot.read_range(utc_time(day=9), utc_time("00:00"))) == [1]


def test_parquet_files_are_sorted_by_timestamp_and_have_column_statistics(lake):
    timestamps = [utc_time("15:00"), utc_time("09:00"), utc_time("12:00")]
    (path,) = (
        lake.store("shop.readings", make_df(list(enumerate(timestamps))), "ts")
        .read()
        .inputFiles()
    )
    parquet_file = pq.ParquetFile(urlparse(path).path)
    assert parquet_file.read()["ts"].to_pylist() == sorted(timestamps)
    assert parquet_file.metadata.row_group(0).column(1).statistics.min == utc_time(
        "09:00"
    )


def test_concurrent_appends_all_commit(lake):
    table = lake.create_table("shop.readings", READING_SCHEMA, "ts")
    staged_writes = [
        table.stage(make_df([(row_id, utc_time())])) for row_id in range(6)
    ]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(table.commit, staged_writes))
    assert ids(table.read()) == list(range(6))


def test_rewrite_preserves_concurrent_append_but_conflicts_with_concurrent_rewrite(
    lake,
):
    table = lake.store("shop.readings", make_df([(1, utc_time())]), "ts")
    first_rewrite, second_rewrite = (
        table.stage(make_df([(row_id, utc_time())]), replacing=table.snapshot())
        for row_id in (2, 3)
    )
    table.append(make_df([(4, utc_time())]))
    table.commit(first_rewrite)
    with pytest.raises(ConflictError):
        table.commit(second_rewrite)
    assert ids(table.read()) == [2, 4]


def test_commit_fails_if_table_was_replaced_after_staging(lake):
    staged_write = lake.create_table("shop.readings", READING_SCHEMA).stage(
        make_df([(1, utc_time())])
    )
    new_table = lake.create_table("shop.readings", "other string", replace=True)
    with pytest.raises(ConflictError):
        new_table.commit(staged_write)


def test_compaction_rewrites_only_partitions_with_multiple_small_writes(lake):
    table = lake.store(
        "shop.readings", make_df([(1, utc_time(month=1)), (2, utc_time())]), "ts"
    )
    for _ in range(2):
        table.append(make_df([(3, utc_time())]))
    before = table.snapshot()
    compact(table, small_file_bytes=1)
    assert table.snapshot().version == before.version
    compact(table)
    after = table.snapshot()
    assert (ids(after.read()), ids(after.without(before).read())) == (
        [1, 2, 3, 3],
        [2, 3, 3],
    )
    assert [
        dict(collect_rows(count_files_per_day(snapshot)))[MARCH_10]
        for snapshot in (before, after)
    ] == [3, 1]
    assert get_disk_usage(after).first().file_count == 2
    compact(table)
    assert table.snapshot().version == after.version


def test_repeated_appends_do_not_grow_manifest_or_view_sql(lake, monkeypatch):
    table = lake.create_table("shop.readings", READING_SCHEMA, "ts")
    df = make_df([(1, utc_time())])
    monkeypatch.setattr(
        TableLayout, "write", lambda *_: (1, frozenset([TablePartition(MARCH_10, 0)]))
    )

    def append_and_get_normalized_metadata(step_numbers: range) -> list[str]:
        for step_number in step_numbers:
            table.append(df, Step("sync", step_number))
        manifest = table.storage.read_text(f"{table.location}/_published.json")
        return [
            re.sub("[0-9]+", "0", text)
            for text in (manifest, table.snapshot().view_sql())
        ]

    assert append_and_get_normalized_metadata(
        range(10)
    ) == append_and_get_normalized_metadata(range(10, 1000))


def test_uncommitted_append_stays_invisible_after_later_commits(lake):
    table = lake.store("shop.readings", make_df([(1, utc_time())]), "ts")
    table.stage(make_df([(2, utc_time())]))
    table.append(make_df([(3, utc_time())]))
    earlier_snapshot = table.snapshot()
    table.append(make_df([]))
    table.append(make_df([(4, utc_time(day=11))]))
    assert (ids(table.read()), ids(earlier_snapshot.read())) == ([1, 3, 4], [1, 3])
    assert ids(table.snapshot().without(earlier_snapshot).read()) == [4]


@pytest.mark.parametrize("key", ["xxhash64(id)", "string(id)"])
def test_bucket_count_is_bounded_regardless_of_key_distribution(spark, key):
    keys_df = spark.range(10_000).selectExpr(f"{key} AS key")
    assert (
        keys_df.select(TableLayout(keys_df.schema, key_column="key").bucket())
        .distinct()
        .count()
        == KEY_BUCKETS
    )


def test_drop_schema_is_idempotent_and_keeps_data_files(lake):
    table = lake.store("shop.readings", make_df([(1, utc_time())]), "ts")
    (file_uri,) = table.read().inputFiles()
    with pytest.raises(UnsafeOperationError):
        lake.create_table(table.name, READING_SCHEMA)
    with pytest.raises(UnsafeOperationError):
        lake.drop_schema("shop")
    for _ in range(2):
        lake.drop_schema("shop", cascade=True)
    assert lake.schemas() == [] and not table.exists()
    with pytest.raises(NotFoundError):
        table.read()
    assert Path(urlparse(file_uri).path).exists()
    assert lake.create_table(table.name, READING_SCHEMA).read().isEmpty()
