"""End-to-end CLI tests covering the sync lifecycle, batch jobs and streaming."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import READING_SCHEMA, ParquetLandingFolder, utc_time, ids, txn
from tests.test_streaming import wait_until
from tidemark.cli import main
from tidemark.plans import JOBS
from tidemark.schemas import TRANSACTION_SCHEMA


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr("tidemark.cli.build_session", lambda: spark)

    def run_command(*args, exit_code: int = 0) -> str:
        assert main([str(arg) for arg in args]) == exit_code
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_sync_lifecycle_from_declare_to_drop(run, tmp_path):
    readings = ParquetLandingFolder(tmp_path / "readings")
    lake_path = tmp_path / "lake"
    definition_path = tmp_path / "sync.json"
    readings.add((1001, utc_time("10:00")), (2002, utc_time("10:06")))
    source = {"@type": "ParquetSource", "path": readings.path}
    cursor = {"@type": "TimeWindows", "column": "ts", "interval": "5 minutes"}
    definition_path.write_text(
        json.dumps(
            {
                "@type": "Sync",
                "name": "copy",
                "source": source,
                "target": "shop.copy",
                "cursor": cursor,
            }
        )
    )
    sum_query = "SELECT sum(id) FROM lake_shop.copy"

    run("declare", lake_path, definition_path, "--as-of", "2025-03-10T10:09")
    assert "1001|" in run("query", lake_path, sum_query)
    run("run", lake_path, "copy")
    run("compact", lake_path, "shop.copy")
    assert "3003|" in run("query", lake_path, sum_query)
    assert "300|" in run("status", lake_path)
    assert run("runs", lake_path, "--containing", "shop.copy").count("succeeded") == 2
    readings.add((4004, utc_time("10:01")))
    assert "false|" in run("check", lake_path, "copy")
    assert "2025-03-10" in run("repair", lake_path, "copy")
    assert "4004" not in run("check", lake_path, "copy", "--rows")
    run("drop", lake_path, "copy")
    assert "no sync named copy" in run("run", lake_path, "copy", exit_code=1)


def test_job_command_writes_output(spark, run, small_tables, tmp_path):
    assert len(run("jobs").splitlines()) == len(JOBS)
    run("job", "top_merchants", small_tables, "--output", tmp_path / "report")
    assert spark.read.parquet(str(tmp_path / "report")).count() == 10
    assert "keeps nothing" in run(
        "job", "top_merchants", small_tables, "--lake", tmp_path, exit_code=1
    )


def test_follow_command_ingests_landing_folder_incrementally(run, lake, tmp_path):
    landing = ParquetLandingFolder(tmp_path / "landing")
    for reading_id in (1, 2):
        landing.add((reading_id, utc_time()))
        run(
            "follow",
            lake.location,
            landing.path,
            "shop.readings",
            READING_SCHEMA,
            "--time-column",
            "ts",
        )
    assert ids(lake.table("shop.readings").read()) == [1, 2]


def test_streaming_job_runs_with_trigger_interval(spark, run, lake, tmp_path):
    landing = ParquetLandingFolder(tmp_path / "landing", TRANSACTION_SCHEMA)
    table = lake.table("shop.txns")
    job_args = (
        "job",
        "stream_append_sync",
        tmp_path,
        "--lake",
        lake.location,
        "--every",
        "200 milliseconds",
    )
    assert "needs --landing" in run(*job_args, exit_code=1)
    with ThreadPoolExecutor(1) as executor:
        future = executor.submit(run, *job_args, "--landing", landing.path)
        try:
            for count in (1, 2):
                landing.add(txn(count))
                wait_until(
                    lambda count=count: table.exists() and table.read().count() == count
                )
        finally:
            for query in spark.streams.active:
                query.stop()
        future.result()
