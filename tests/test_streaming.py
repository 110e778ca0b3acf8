"""Tests for exactly-once stream processing across restarts and out-of-order arrival."""

import time
from collections import Counter
from contextlib import ExitStack
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import READING_SCHEMA, ParquetLandingFolder, utc_time, ids, txn
from tests.results import collect_multiset, collect_rows
from tidemark import Lake, LakeTable, Link, Sync, TimeWindows
from tidemark.functions.times import MINUTE
from tidemark.operators.totals import StoredSummary
from tidemark.schemas import (
    INSERT_REQUEST_SCHEMA,
    RECORDED_TRANSACTION_SCHEMA,
    NON_NULL_TRANSACTION_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tidemark.streaming import reports, tables
from tidemark.streaming.landing import ingest_folder
from tidemark.streaming.runner import Schedule, read_file_stream
from tidemark.streaming.ticks import schedule_link_refresh, schedule_syncs

CHANGE_SCHEMA = f"seq int, op string, {READING_SCHEMA}"


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for functions that write input rows, then run a job from its checkpoint to completion."""

    def make_runner(schema, job, *args, checkpoint="checkpoint", **options):
        folder = ParquetLandingFolder(tmp_path / f"landing_{checkpoint}", schema)

        def run_stream(*rows) -> None:
            if rows:
                folder.add(*rows)
            stream_df = read_file_stream(spark, folder.path, folder.schema)
            job(
                stream_df, *args, Schedule(str(tmp_path / checkpoint)), **options
            ).awaitTermination()

        return run_stream

    return make_runner


@pytest.fixture
def fail_after_next_commit(monkeypatch):
    original_commit = LakeTable.commit

    def commit_and_fail(table, staged, step=None):
        monkeypatch.undo()
        original_commit(table, staged, step)
        raise OSError("lost the connection")

    return lambda: monkeypatch.setattr(LakeTable, "commit", commit_and_fail)


def wait_until(condition) -> None:
    deadline = time.monotonic() + 60
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_new_checkpoint_is_treated_as_new_writer(lake, feed):
    table = lake.create_table("shop.readings", READING_SCHEMA, "ts")
    feed(READING_SCHEMA, tables.append_stream, table)((1, utc_time()))
    feed(READING_SCHEMA, tables.append_stream, table, checkpoint="another")(
        (2, utc_time())
    )
    assert ids(table.read()) == [1, 2]


def test_ingest_folder_appends_only_new_files_until_table_is_recreated(
    spark, lake, tmp_path, fail_after_next_commit
):
    landing = ParquetLandingFolder(tmp_path / "landing")

    def ingest() -> list[tuple]:
        reopened_lake = Lake(spark, lake.location)
        table = ingest_folder(
            reopened_lake,
            landing.path,
            "shop.readings",
            READING_SCHEMA,
            "ts",
            call_column="call",
        )
        return sorted(collect_rows(table.read().drop("ts")))

    landing.add((1, utc_time()), (1, utc_time()))
    assert ingest() == ingest() == [(1, 1), (1, 1)]
    landing.add((2, None))
    fail_after_next_commit()
    with pytest.raises(StreamingQueryException):
        ingest()
    assert ingest() == [(1, 1), (1, 1), (2, 3)]
    lake.table("shop.readings").drop()
    assert ingest() == [(1, 1), (1, 1), (2, 1)]


def test_failure_between_table_and_quarantine_commits_does_not_duplicate_rows(
    lake, feed, fail_after_next_commit
):
    table = lake.create_table("shop.txns", NON_NULL_TRANSACTION_SCHEMA, "txn_ts")
    quarantine = lake.create_table("shop.quarantine", tables.QUARANTINED_ROW_SCHEMA)
    valid_row = (
        1,
        10,
        1,
        "shop",
        "",
        "1.005",
        "USD",
        "here",
        "now",
        "POSTED",
        utc_time(),
    )
    # Synthetic row with a deliberately malformed amount.
    invalid_row = (1, 11, 1, "shop", "", "$1", "USD", "here", "now", None, utc_time())
    run_stream = feed(INSERT_REQUEST_SCHEMA, tables.validate_stream, table, quarantine)
    fail_after_next_commit()
    with pytest.raises(StreamingQueryException):
        run_stream(valid_row, valid_row, invalid_row)
    run_stream()
    assert collect_multiset(table.read()) == {txn(10, "1.01", category=""): 2}
    assert collect_multiset(quarantine.read()) == {(*invalid_row, "amount_text"): 1}


def test_stale_changes_in_later_batch_are_ignored(lake, feed):
    table = lake.create_table("shop.readings", READING_SCHEMA, "ts")
    run_stream = feed(CHANGE_SCHEMA, tables.apply_change_stream, table, ["id"], ["seq"])
    run_stream((3, "D", 1, None), (4, "U", 2, utc_time(day=4)))
    run_stream((1, "I", 1, utc_time()), (2, "I", 2, utc_time(day=2)))
    assert collect_multiset(table.read()) == {(2, utc_time(day=4)): 1}


def test_archive_deduplicates_changes_across_restarts(lake, feed):
    archive = lake.create_table("shop.changes", CHANGE_SCHEMA, "ts")
    run_stream = feed(
        CHANGE_SCHEMA, tables.archive_change_stream, archive, ["id"], "seq"
    )
    first_change = (5, "I", 1, utc_time())
    null_ts_change = (6, "D", 1, None)
    late_change = (1, "U", 1, utc_time(month=1))
    run_stream(first_change, first_change, null_ts_change, (7, "M", None, utc_time()))
    run_stream(first_change, null_ts_change, late_change)
    assert collect_multiset(archive.read()) == Counter(
        [first_change, null_ts_change, late_change]
    )


def test_replayed_batch_is_counted_once_in_stream_state(
    lake, feed, fail_after_next_commit
):
    report = lake.create_table("reports.daily", reports.DAILY_VOLUME_SCHEMA)
    run_stream = feed(TRANSACTION_SCHEMA, reports.publish_daily_volume, report)
    fail_after_next_commit()
    with pytest.raises(StreamingQueryException):
        run_stream(txn(txn_ts=utc_time(month=1)), txn())
    run_stream(txn(txn_ts=utc_time(month=1)))
    assert set(collect_multiset(report.read())) == {
        (date(2025, 1, 10), 2, Decimal(2)),
        (date(2025, 3, 10), 1, Decimal(1)),
    }


def test_merchant_reenters_top_n_with_cumulative_totals(lake, feed):
    ranking = lake.create_table("reports.top", reports.MERCHANT_RANKING_SCHEMA)
    totals = StoredSummary.open(
        lake, "reports.totals", reports.MERCHANT_TOTALS, TRANSACTION_SCHEMA
    )
    run_stream = feed(
        TRANSACTION_SCHEMA, reports.publish_top_merchants, totals, ranking, count=1
    )
    run_stream(txn(usd="5.00", merchant="a"), txn(usd="9.00", merchant="b"))
    assert set(collect_multiset(ranking.read())) == {("b", 1, 1, Decimal(9))}
    run_stream(txn(usd="-4.00", merchant="b"))
    assert set(collect_multiset(ranking.read())) == {("a", 1, 1, Decimal(5))}


def test_window_closes_by_commit_time_regardless_of_arrival_order(lake, feed):
    summary = reports.closed_windows(MINUTE, lateness=2 * MINUTE)
    totals = StoredSummary.open(
        lake, "reports.minutes", summary, RECORDED_TRANSACTION_SCHEMA
    )
    run_stream = feed(RECORDED_TRANSACTION_SCHEMA, reports.summarize_stream, totals)
    run_stream((*txn(), utc_time(), utc_time("12:02:59.999999")))
    assert totals.read().isEmpty()
    run_stream(
        (*txn(), utc_time(), utc_time("12:03:00.000001")),
        (*txn(txn_ts=utc_time("12:01")), utc_time(), utc_time("12:01")),
    )
    run_stream((*txn(), utc_time(), utc_time("12:03")))
    assert set(collect_multiset(totals.read())) == {(utc_time(), 2, Decimal(2), 1)}


def test_processing_time_trigger_keeps_ingesting_new_files(spark, lake, tmp_path):
    table = lake.create_table("shop.readings", READING_SCHEMA, "ts")
    folder = ParquetLandingFolder(tmp_path / "landing")
    schedule = Schedule(str(tmp_path / "checkpoint"), every="200 milliseconds")
    query = tables.append_stream(
        read_file_stream(spark, folder.path, folder.schema), table, schedule
    )
    try:
        folder.add((1, utc_time()))
        wait_until(lambda: ids(table.read()) == [1])
        folder.add((2, utc_time()))
        wait_until(lambda: ids(table.read()) == [1, 2])
    finally:
        query.stop()


def test_sync_declared_after_scheduler_starts_propagates_to_another_session(
    spark, syncs, tmp_path
):
    folder = ParquetLandingFolder(tmp_path / "source")
    reader_session = spark.newSession()
    folder.add((1, utc_time()))
    with Link(spark, syncs.lake.location, "live") as link, ExitStack() as stack:
        stack.callback(schedule_syncs(syncs, every="300 milliseconds").stop)
        stack.callback(schedule_link_refresh(link, every="300 milliseconds").stop)
        syncs.declare(
            Sync("copy", folder.source, "shop.copy", TimeWindows("ts")), backfill=False
        )
        wait_until(lambda: reader_session.catalog.tableExists("live_shop.copy"))
        wait_until(lambda: ids(reader_session.table("live_shop.copy")) == [1])
