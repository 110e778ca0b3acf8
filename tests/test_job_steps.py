"""Test job side effects on the lake and results that cannot be expressed in SQL."""

import logging
from datetime import UTC

import pytest
from pyspark.errors import PySparkException

from tests.building import ParquetLandingFolder, utc_time, make_df, ids, txn
from tests.results import collect_multiset, read_input_as_pandas, collect_rows
from tidemark import Lake, Syncs
from tidemark.functions.times import DAY
from tidemark.operators.drift import find_drifted_days
from tidemark.operators.forecast import SpendModel, customer_history
from tidemark.operators.monitoring import find_gaps_and_overlaps
from tidemark.operators.statistics import read_statistics
from tidemark.plans import audits, changes, reports, store, streams, syncs
from tidemark.plans.streams.feeding import LandingZone
from tidemark.plans.workspace import TXN_TABLE, Workspace
from tidemark.schemas import (
    RECORDED_TRANSACTION_SCHEMA,
    ROW_CHANGE_SCHEMA,
    TRANSACTION_SCHEMA,
)
from tidemark.session import brief_setting


def test_seed_store_is_idempotent(spark, small_tables, tmp_path):
    first, second = (
        store.seed_store(spark, small_tables, str(tmp_path)).first() for _ in range(2)
    )
    timestamps = read_input_as_pandas(small_tables, "shop_txns").txn_ts
    customer_count = len(read_input_as_pandas(small_tables, "shop_customers"))
    assert (
        first[:4]
        == second[:4]
        == (
            len(timestamps),
            timestamps.min().date(),
            timestamps.max().date(),
            customer_count,
        )
    )
    assert first.size_on_disk.endswith(" kB")
    stats_df = read_statistics(Lake(spark, str(tmp_path)).table("shop.transactions"))
    assert {(row.row_count, row.null_count) for row in stats_df.collect()} == {
        (len(timestamps), 0)
    }
    assert [table.name for table in Lake(spark, str(tmp_path)).tables()] == [
        "shop.customers",
        "shop.transactions",
    ]


def test_seed_store_rejects_null_in_required_column(spark, tmp_path):
    make_df([txn(), txn(merchant=None)], TRANSACTION_SCHEMA).write.parquet(
        str(tmp_path / "shop_txns.parquet")
    )
    with pytest.raises(PySparkException, match="required column merchant is null"):
        store.seed_store(spark, str(tmp_path))


def test_source_to_customer_ltv_is_idempotent(spark, small_tables, tmp_path):
    first, second = (
        collect_rows(reports.source_to_customer_ltv(spark, small_tables, str(tmp_path)))
        for _ in range(2)
    )
    assert set(first) == set(second)
    totals = [row[-1] for row in first]
    assert totals == sorted(totals, reverse=True)
    assert not spark.sql("SHOW DATABASES LIKE 'link_*'").collect()


def test_sync_restart_logs_failed_run_and_retry(spark, small_tables, tmp_path):
    syncs.sync_restart_exactly_once(spark, small_tables, str(tmp_path))
    runs_df = Syncs(Lake(spark, str(tmp_path))).control.runs()
    run_statuses = collect_rows(runs_df.orderBy("run_id").select("run_no", "status"))
    assert run_statuses == [
        (1, "succeeded"),
        (2, "failed"),
        (2, "succeeded"),
        (3, "succeeded"),
        (4, "succeeded"),
    ]
    assert find_gaps_and_overlaps(runs_df).isEmpty()


def test_stream_replay_logs_each_batch_and_is_idempotent(
    spark, awkward_tables, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "tidemark.lake.table")
    first_count, second_count = (
        streams.stream_append_sync(spark, awkward_tables, str(tmp_path)).count()
        for _ in range(2)
    )
    _, batch_sizes, steps = zip(
        *(
            record.args
            for record in caplog.records
            if record.name == "tidemark.lake.table"
        ),
        strict=True,
    )
    assert [step.number for step in steps] == [0, 1, 2]
    assert len({step.writer for step in steps}) == 1
    assert sum(batch_sizes) == first_count == second_count


def test_streaming_job_resumes_from_landing_zone(spark, tmp_path):
    make_df([txn(1), txn(2)], TRANSACTION_SCHEMA).write.parquet(
        str(tmp_path / "lake_txns.parquet")
    )
    landing = ParquetLandingFolder(tmp_path / "landing", ROW_CHANGE_SCHEMA)
    for change_batch, expected_ids in [
        ([(5, "D", 1)], [2]),
        ([(4, "U", 1), (6, "I", 3)], [2, 3]),
    ]:
        landing.add(
            *(
                (seq, op, *txn(txn_id), utc_time(), utc_time())
                for seq, op, txn_id in change_batch
            )
        )
        assert (
            ids(
                streams.stream_change_apply(
                    spark, tmp_path, str(tmp_path / "lake"), LandingZone(landing.path)
                )
            )
            == expected_ids
        )


def test_sync_logs_watermark_and_reconciled_counts(spark, tmp_path, caplog):
    rows = [
        (*txn(txn_ts=ts), ts, ts) for ts in (utc_time("11:00"), utc_time("12:00:30"))
    ]
    ParquetLandingFolder(
        tmp_path / "shop_txns.parquet", RECORDED_TRANSACTION_SCHEMA
    ).add(*rows)
    caplog.set_level(logging.INFO, "tidemark.plans")
    syncs.backfill_then_sync(spark, str(tmp_path))
    status, counts = caplog.records[-1].args
    assert status["last_processed_time"].astimezone(UTC) == utc_time()
    assert (counts["source_rows"], counts["target_rows"], counts["closed_match"]) == (
        2,
        1,
        True,
    )


def test_validated_append_stores_rejected_requests_and_is_idempotent(
    spark, awkward_tables, tmp_path
):
    first, second = (
        collect_multiset(store.validated_append(spark, awkward_tables, str(tmp_path)))
        for _ in range(2)
    )
    rejected_rows = collect_multiset(
        Lake(spark, str(tmp_path)).table("shop.rejected_requests").read()
    )
    assert (
        first == second
        and rejected_rows
        and rejected_rows
        == collect_multiset(store.rejected_requests(spark, awkward_tables))
    )


def test_saved_spend_model_reproduces_forecast(spark, small_tables, tmp_path):
    forecast_df = reports.customer_value_forecast(spark, small_tables, str(tmp_path))
    workspace = Workspace(spark, small_tables, str(tmp_path))
    horizon = 90 * DAY
    model = SpendModel(*workspace.lake.table("shop.spend_model").read().first())
    history_df = customer_history(
        workspace.read("shop_txns"), workspace.now - horizon, horizon
    )
    predictions_df = history_df.select("customer_id", model.predict(horizon))
    assert collect_multiset(predictions_df) == collect_multiset(
        forecast_df.select("customer_id", "predicted_usd")
    )


def test_planner_statistics_are_refreshed_after_each_load(
    spark, awkward_tables, capsys
):
    database = Workspace(spark, awkward_tables).new_database()
    txns_pdf = read_input_as_pandas(awkward_tables, "shop_txns")
    column_stats = store.planner_statistics(spark, awkward_tables, database).collect()
    in_first_load = txns_pdf.txn_ts < txns_pdf.committed_at.max() - 30 * DAY
    expected_by_load = {(1, "txns"): txns_pdf[in_first_load], (2, "txns"): txns_pdf}
    assert len(column_stats) == 28
    for row in column_stats:
        values = expected_by_load.get(
            row[:2], read_input_as_pandas(awkward_tables, "shop_customers")
        )[row.column_name]
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.2, abs=2)
    with brief_setting(spark, "spark.sql.cbo.enabled", "true"):
        spark.table(f"{database}.txns").explain("cost")
    assert f"rowCount={len(txns_pdf)}" in capsys.readouterr().out
    table_names = [
        table.name
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]
    assert table_names == ["customers", "txns"]


def test_jobs_release_caches_and_streams_and_only_change_timestamp_config(
    spark, small_tables
):
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for job in (
        streams.stream_daily_volume,
        store.validated_append,
        syncs.chunked_backfill,
    ):
        job(session, small_tables)
    assert dict(session.conf.getAll.items() ^ initial_conf.items()).keys() == {
        "spark.sql.parquet.outputTimestampType"
    }
    assert session._jsparkSession.sharedState().cacheManager().isEmpty()
    assert session.streams.active == []


def test_repaired_table_matches_source(spark, small_tables, tmp_path):
    assert not changes.drift_repair(spark, small_tables, str(tmp_path)).isEmpty()
    workspace = Workspace(spark, small_tables, str(tmp_path))
    source_df = workspace.source_txns(before=workspace.stored_mark)
    repaired_df = workspace.lake.table(TXN_TABLE).read()
    assert collect_multiset(repaired_df) == collect_multiset(source_df)
    assert find_drifted_days(source_df, repaired_df, "txn_ts") == set()


def test_compaction_preserves_totals_and_reduces_file_count(spark, medium_tables):
    daily_stats = store.compact_synced_table(spark, medium_tables).collect()
    txns_pdf = read_input_as_pandas(medium_tables, "shop_txns")
    synced_pdf = txns_pdf[txns_pdf.txn_ts < txns_pdf.committed_at.max().floor("min")]
    expected_pdf = synced_pdf.groupby(
        synced_pdf.txn_ts.dt.tz_convert(UTC).dt.date
    ).amount_usd.agg(["size", "sum"])
    assert {row[:3] for row in daily_stats} == set(expected_pdf.itertuples(name=None))
    assert all(row.files_after == 1 <= row.files_before for row in daily_stats)
    assert max(row.files_before for row in daily_stats) == 4


def test_table_sizes_match_files_on_disk(spark, small_tables, tmp_path):
    sizes = store.table_sizes(spark, small_tables, str(tmp_path)).collect()
    assert len(sizes) == 3
    for row in sizes:
        files = list((tmp_path / "shop" / row.table_name).rglob("part-*.parquet"))
        assert row.row_count == len(read_input_as_pandas(small_tables, row.table_name))
        assert (row.file_count, row.size_bytes) == (
            len(files),
            sum(file.stat().st_size for file in files),
        )
    dates = (
        read_input_as_pandas(small_tables, "lake_txns")
        .txn_ts.dt.tz_convert(UTC)
        .dt.date
    )
    assert len(
        list(tmp_path.glob("shop/lake_txns/data/*/*/lake_day=*"))
    ) == dates.nunique(dropna=False)


def test_anomaly_detection_stores_hourly_baseline(spark, small_tables, tmp_path):
    audits.window_volume_anomalies(spark, small_tables, str(tmp_path))
    assert (
        Lake(spark, str(tmp_path)).table("shop.hourly_baseline").read().count()
        == 7 * 24
    )
