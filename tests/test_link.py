"""Tests for read-only links: table discovery, write rejection and refresh."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.building import utc_time, make_df, ids
from tests.results import collect_rows
from tidemark import Lake, Link
from tidemark.errors import UnsafeOperationError
from tidemark.functions.times import format_utc_timestamp
from tidemark.operators.merge import apply_changes


def make_link(lake: Lake, **options) -> Link:
    return Link(
        lake.spark, lake.location, "live", **({"refresh_seconds": None} | options)
    )


def test_refresh_detects_new_replaced_and_dropped_tables(spark, lake):
    lake.store("shop.kept", make_df([(1, utc_time())]), "ts")
    dropped_table = lake.store("shop.dropped", make_df([(2, utc_time())]))
    with make_link(lake) as link:
        dropped_table.drop()
        lake.store("shop.kept", make_df([("new columns",)], "note string"))
        lake.store("back_office.later", make_df([(3, None)]), "ts")
        assert link.tables() == ["shop.dropped", "shop.kept"]
        link.refresh()
        assert link.tables() == ["back_office.later", "shop.kept"]
        assert collect_rows(spark.sql("SELECT * FROM live_shop.kept")) == [
            ("new columns",)
        ]
        assert collect_rows(link.table("back_office.later")) == [(3, None)]


def test_link_excludes_replaced_partitions_and_deleted_rows(lake):
    table = lake.store(
        "shop.readings",
        make_df([(1, utc_time(day=9)), (2, utc_time()), (3, utc_time(day=11))]),
        "ts",
    )
    with make_link(lake) as link:
        table.replace_days(make_df([(4, utc_time())]), [date(2025, 3, 10)])
        link.refresh(table.name)
        assert ids(link.table(table.name)) == [1, 3, 4]
        changes_df = make_df(
            [(1, "D", 3, None)], "seq int, op string, id bigint, ts timestamp"
        )
        apply_changes(table, changes_df, ["id"], ["seq"])
        link.refresh(table.name)
        assert ids(link.table(table.name)) == [1, 4]
        assert link.table(table.name).columns == ["id", "ts"]


def test_min_max_and_gregorian_cutover_timestamps_round_trip(spark, lake):
    timestamps = [
        "0001-01-01 00:00:00.000000",
        "1582-10-10 12:00:00.000000",
        "9999-12-31 23:59:59.999999",
    ]
    input_df = make_df([(ts,) for ts in timestamps], "text string").withColumn(
        "ts", F.expr("timestamp(text || 'Z')")
    )
    table = lake.store("shop.readings", input_df, "ts")
    with make_link(lake) as link:
        for df in (table.read(), link.table(table.name)):
            assert sorted(collect_rows(df.select(format_utc_timestamp("ts")))) == [
                (ts,) for ts in timestamps
            ]


def test_corrupt_parquet_page_fails_table_and_link_reads(lake):
    table = lake.store("shop.notes", make_df([("abcdefghijklmnop",)], "note string"))
    (parquet_file,) = Path(table.location.removeprefix("file:")).rglob("*.parquet")
    # Simulate corruption by changing one character of the stored value; the page still decodes.
    parquet_file.write_bytes(parquet_file.read_bytes().replace(b"ghij", b"ghXj", 1))
    with make_link(lake) as link:
        for df in (table.read(), link.table(table.name)):
            with pytest.raises(Exception, match="CRC checksum verification failed"):
                df.collect()


def test_link_allows_only_read_queries(lake):
    table = lake.store(
        "shop.readings", make_df([(1, utc_time()), (2, utc_time())]), "ts"
    )
    statements = [
        "INSERT INTO live_shop.readings VALUES (3, NULL)",
        "WITH t AS (SELECT 3, NULL) INSERT OVERWRITE live_shop.readings SELECT * FROM t",
        "UPDATE live_shop.readings SET id = 0",
        "DELETE FROM live_shop.readings",
        "TRUNCATE TABLE live_shop.readings",
        "DROP VIEW live_shop.readings",
    ]
    with make_link(lake) as link:
        for statement in statements:
            with pytest.raises(UnsafeOperationError):
                link.sql(statement)
        with pytest.raises(AnalysisException, match="is a view"):
            make_df([(3, utc_time())]).write.insertInto("live_shop.readings")
        query = "WITH t AS (FROM live_shop.readings) SELECT id FROM t WHERE id >= :lowest ORDER BY id DESC; "
        assert collect_rows(link.sql(query, {"lowest": 1})) == [(2,), (1,)]
    assert ids(table.read()) == [1, 2]


def test_all_linked_relations_reject_writes(spark, lake, tmp_path):
    def list_relations() -> set[str]:
        tables_per_database = (
            spark.catalog.listTables(database.name)
            for database in spark.catalog.listDatabases()
        )
        return {
            ".".join([*table.namespace, table.name])
            for tables in tables_per_database
            for table in tables
        }

    def read_files() -> dict[Path, bytes]:
        return {
            path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
        }

    lake.store("shop.timed", make_df([(1, utc_time())]), "ts", key_column="id")
    lake.store("shop.plain", make_df([(1, utc_time())]))
    lake.store("shop.empty", make_df([]))
    relations_before = list_relations()
    files_before = read_files()
    with make_link(lake):
        new_relations = list_relations() - relations_before
        assert new_relations == {
            "live_shop.timed",
            "live_shop.plain",
            "live_shop.empty",
        }
        for name in new_relations:
            for overwrite in (False, True):
                with pytest.raises(AnalysisException):
                    make_df([(2, utc_time())]).write.insertInto(name, overwrite)
                with pytest.raises(AnalysisException):
                    make_df([(2, utc_time())]).write.saveAsTable(name, mode="append")
    assert read_files() == files_before


@pytest.mark.parametrize(
    ("query", "days_read"),
    [
        ("SELECT id FROM {t} WHERE ts >= :lo AND ts < :hi", 2),
        ("SELECT id FROM {t} r WHERE :hi <= r.TS AND id > 0", 5),
        (
            "SELECT id FROM {t} WHERE ts BETWEEN '2025-03-03 05:00:00Z' AND '2025-03-03 19:00:00Z'",
            1,
        ),
        (
            "SELECT id FROM {t} WHERE ts < :lo UNION ALL SELECT id FROM {t} WHERE ts >= :hi",
            7,
        ),
        ("SELECT id FROM {t} WHERE ts > :hi AND ts < :lo", 0),
        ("SELECT id FROM {t} WHERE ts < :lo OR id = 9", 10),
        (
            "SELECT id FROM {t} WHERE ts >= :hi AND id = (SELECT count(*) - 1 FROM {t})",
            10,
        ),
        (
            "SELECT n FROM (SELECT count(*) OVER () AS n, ts FROM {t}) WHERE ts < :lo",
            10,
        ),
        ("SELECT readings.id FROM {t} WHERE ts < :lo", 10),
        ("SELECT length('{t} :lo') AS n FROM {t} WHERE ts < :lo", 2),
    ],
)
def test_time_predicate_prunes_partitions(spark, lake, query, days_read):
    lake.store(
        "shop.readings",
        make_df([(0, None), *((day, utc_time(day=day)) for day in range(1, 10))]),
        "ts",
    )
    sql = query.format(t="live_shop.readings")
    bounds = {"lo": utc_time("00:00", day=3), "hi": utc_time("00:00", day=5)}
    with make_link(lake) as link:
        result_df = link.sql(sql, bounds)
        assert ids(result_df) == ids(spark.sql(sql, bounds))
        assert len(result_df.inputFiles()) == days_read


def test_newest_days_reads_latest_partitions_or_full_table_if_too_few(lake):
    lake.store(
        "shop.readings",
        make_df(
            [
                (0, None),
                (1, utc_time(day=1)),
                (5, utc_time("00:00", day=5)),
                (9, utc_time(day=9)),
            ]
        ),
        "ts",
    )
    lake.store(
        "shop.orders",
        make_df([(day, date(2025, 3, day)) for day in (1, 5, 9)], "id int, day date"),
        "day",
    )
    with make_link(lake) as link:
        for name in link.tables():
            latest_df = link.newest_days(name, 2)
            assert ids(latest_df) == [5, 9] and len(latest_df.inputFiles()) == 2
        assert ids(link.newest_days("shop.readings", 4)) == [0, 1, 5, 9]


def test_link_auto_refreshes_only_after_interval_elapses(lake):
    table, now = lake.store("shop.readings", make_df([(1, utc_time())]), "ts"), 0
    with make_link(lake, refresh_seconds=60, clock=lambda: now) as link:
        table.append(make_df([(2, utc_time())]))
        now = 59.9
        assert ids(link.table(table.name)) == [1]
        now = 60
        assert ids(link.sql("SELECT id FROM live_shop.readings")) == [1, 2]


def test_reads_see_consistent_snapshot_during_concurrent_overwrites(spark, lake):
    days_df = spark.range(20).select(
        F.timestamp_seconds(F.col("id") * 86400).alias("ts")
    )
    table = lake.store("shop.readings", days_df.withColumn("edition", F.lit(0)), "ts")

    def write_versions() -> None:
        for version in range(1, 4):
            table.overwrite(days_df.withColumn("edition", F.lit(version)))

    def count_rows_by_version() -> list[tuple]:
        return collect_rows(link.table(table.name).groupBy("edition").count())

    with make_link(lake, refresh_seconds=0) as link, ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(write_versions)
        while not write_future.done():
            assert [count for _, count in count_rows_by_version()] == [20]
        write_future.result()
        assert count_rows_by_version() == [(3, 20)]


def test_drop_from_any_instance_removes_link_and_preserves_data(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "the shop's {lake}, [old]"))
    table = lake.store("shop.readings", make_df([(1, utc_time())]), "ts")
    assert ids(make_link(lake).attach().table(table.name)) == [1]
    for _ in range(2):
        make_link(lake).drop()
    assert not make_link(lake).exists() and not spark.catalog.databaseExists(
        "live_shop"
    )
    assert ids(table.read()) == [1]


def test_link_does_not_use_or_drop_unowned_database(spark, lake):
    lake.store("mine.readings", make_df([(1, utc_time())]))
    spark.sql("CREATE DATABASE live_mine")
    with pytest.raises(UnsafeOperationError):
        make_link(lake).attach()
    make_link(lake).drop()
    assert spark.catalog.databaseExists("live_mine")
    spark.sql("DROP DATABASE live_mine")
