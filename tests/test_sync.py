"""Tests that syncs deliver each closed range exactly once, regardless of where a run is interrupted."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import count

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.building import READING_SCHEMA, ParquetLandingFolder, utc_time, make_df, ids
from tests.results import collect_multiset, collect_rows
from tidemark import (
    CatalogSource,
    FunctionCommand,
    InCatalog,
    Lake,
    LakeSource,
    Link,
    MergeOn,
    ParquetSource,
    RecentDays,
    RecordedSource,
    RisingSequence,
    SqlCommand,
    Sync,
    Syncs,
    TimeWindows,
)
from tidemark.errors import ConflictError, NotFoundError, UnsafeOperationError
from tidemark.functions.times import to_micros
from tidemark.operators.monitoring import (
    find_gaps_and_overlaps,
    find_runs,
    sync_health,
    sync_status,
)
from tidemark.plans.syncs.commands import POSTED_WITH_CUSTOMER_SQL
from tidemark.storage import JsonRecord, Storage, unique_name
from tidemark.sync.audit import SyncAudit
from tidemark.sync.chunks import run_in_chunks
from tidemark.sync.teardown import tear_down


@pytest.fixture
def readings(spark, tmp_path) -> ParquetLandingFolder:
    return ParquetLandingFolder(tmp_path / "readings")


def make_sync(source, name: str = "copy", **overrides) -> Sync:
    return Sync(
        name,
        source,
        **({"target": f"shop.{name}", "cursor": TimeWindows("ts")} | overrides),
    )


def count_per_range(rows, lo, hi):
    return rows.agg(
        F.lit(lo).alias("lo"), F.lit(hi).alias("hi"), F.count("*").alias("rows")
    )


def test_boundary_row_belongs_to_next_window(syncs, readings):
    readings.add(
        (1, utc_time("10:00:10")),
        (2, utc_time("10:00:59.999999")),
        (3, utc_time("10:01")),
        (3, utc_time("10:01")),
        (4, None),
    )
    target = syncs.declare(make_sync(readings.source), utc_time("10:01:59"))
    assert ids(target.read()) == [1, 2]
    assert syncs.run("copy", utc_time("10:02")).rows_written == 2
    assert ids(target.read()) == [1, 2, 3, 3]


def test_closed_windows_are_not_reread_and_watermark_never_decreases(syncs, readings):
    readings.add((1, utc_time("10:00")))
    target = syncs.declare(make_sync(readings.source), utc_time("10:05"))
    readings.add((2, utc_time("10:03")), (3, utc_time("10:05")))
    assert syncs.run("copy", utc_time("10:02")).hi == to_micros(utc_time("10:05"))
    syncs.run("copy", utc_time("10:06"))
    assert ids(target.read()) == [1, 3]


def test_empty_source_is_backfilled_once_it_has_rows(syncs, readings):
    target = syncs.declare(make_sync(readings.source), utc_time("10:05"))
    assert syncs.control.load("copy").mark is None
    readings.add((1, utc_time("09:00")))
    syncs.run("copy")
    assert ids(target.read()) == [1]


def test_explicit_start_excludes_earlier_rows(syncs, readings):
    readings.add((1, utc_time("09:59")), (2, utc_time("10:00")))
    windows = TimeWindows("ts", start="2025-03-10T11:00:00+01:00")
    assert ids(syncs.declare(make_sync(readings.source, cursor=windows)).read()) == [2]


@pytest.mark.parametrize(
    ("data_type", "earlier", "later"),
    [
        ("date", date(2025, 3, 9), date(2025, 3, 10)),
        # The first timestamp falls in a DST gap in the session time zone.
        ("timestamp_ntz", datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 9, 3, 0)),
    ],
)
def test_dates_and_ntz_timestamps_are_read_as_utc(
    syncs, tmp_path, data_type, earlier, later
):
    folder = ParquetLandingFolder(tmp_path / "source", f"id bigint, ts {data_type}")
    folder.add((1, earlier), (2, later))
    target = syncs.declare(make_sync(folder.source), utc_time("03:00", day=9))
    assert ids(target.read()) == [1]
    syncs.run("copy", utc_time("00:01"))
    assert ids(target.read()) == [1, 2]


@pytest.mark.parametrize(
    ("open_writes", "lateness", "copied"),
    [
        ("ignore", "0 seconds", [1]),
        ("ignore", "2 minutes", [1, 2, 3]),
        ("wait", "0 seconds", [1, 2]),
        ("hold", "0 seconds", [1, 2, 3]),
    ],
)
def test_late_commits_are_copied_according_to_open_write_policy_and_lateness(
    syncs, tmp_path, open_writes, lateness, copied
):
    folder = ParquetLandingFolder(
        tmp_path / "source",
        f"{READING_SCHEMA}, began_at timestamp, committed_at timestamp",
    )
    on_time = (1, utc_time("09:00"), utc_time("09:00"), utc_time("09:00"))
    late_commit = (2, utc_time("10:00:30"), utc_time("10:00:30"), utc_time("10:02"))
    slightly_backdated = (
        3,
        utc_time("10:00:40"),
        utc_time("10:01:30"),
        utc_time("10:01:30"),
    )
    far_backdated = (4, utc_time("09:30"), utc_time("10:01:30"), utc_time("10:01:30"))
    folder.add(on_time, late_commit, slightly_backdated, far_backdated)
    sync = make_sync(
        RecordedSource(folder.source, open_writes),
        cursor=TimeWindows("ts", lateness=lateness),
    )
    target = syncs.declare(sync, utc_time("10:01"))
    syncs.run("copy", utc_time("10:05"))
    assert ids(target.read()) == copied


class SimulatedCrash(BaseException):
    """Aborts a run without letting it log the failure."""


@pytest.mark.parametrize("records_written", [0, 1, 2])
@pytest.mark.parametrize("failure", [SimulatedCrash, OSError])
def test_restart_after_failed_metadata_write_delivers_rows_exactly_once(
    spark, syncs, readings, monkeypatch, records_written, failure
):
    readings.add((1, utc_time("10:00")), (2, utc_time("10:01")), (3, utc_time("10:02")))
    target = syncs.declare(make_sync(readings.source), utc_time("10:01"))
    original_write = JsonRecord.write
    call_counter = count()

    def failing_write(record, content):
        if next(call_counter) == records_written:
            raise failure
        original_write(record, content)

    monkeypatch.setattr(JsonRecord, "write", failing_write)
    with pytest.raises(failure):
        syncs.run("copy", utc_time("10:02"))
    assert ids(target.read()) == ([1, 2] if records_written == 2 else [1])

    restarted = Syncs(Lake(spark, syncs.lake.location))
    restarted.run("copy", utc_time("10:03"))
    assert ids(target.read()) == [1, 2, 3]
    assert restarted.control.runs().agg(F.sum("rows_written")).first()[0] == 3


def test_only_one_of_two_concurrent_runs_commits(syncs, readings):
    readings.add((1, utc_time("10:00")))
    target = syncs.declare(make_sync(readings.source), backfill=False)
    stale_run = syncs.stage("copy", utc_time("10:01"))
    syncs.run("copy", utc_time("10:01"))
    with pytest.raises(ConflictError):
        syncs.commit(stale_run)
    assert ids(target.read()) == [1]


@given(
    seconds=st.lists(st.sampled_from(range(0, 600, 30)), min_size=3, max_size=12),
    ticks=st.lists(
        st.tuples(st.integers(0, 600), st.booleans()), min_size=2, max_size=5
    ),
)
def test_any_schedule_with_interruptions_matches_single_backfill(
    spark, tmp_path_factory, seconds, ticks
):
    folder = tmp_path_factory.mktemp("schedule")
    readings = ParquetLandingFolder(folder / "readings")
    syncs = Syncs(Lake(spark, str(folder / "lake")))
    readings.add(
        *((second, utc_time("23:55") + timedelta(seconds=second)) for second in seconds)
    )
    target = syncs.declare(make_sync(readings.source), backfill=False)
    for second, should_commit in [*ticks, (660, True)]:
        staged = syncs.stage("copy", utc_time("23:55") + timedelta(seconds=second))
        if should_commit:
            syncs.commit(staged)
    assert ids(target.read()) == sorted(seconds)
    assert find_gaps_and_overlaps(syncs.control.runs()).isEmpty()


def test_sequence_cursor_includes_max_value(syncs, readings):
    readings.add((-3, None), (10, None))
    target = syncs.declare(make_sync(readings.source, cursor=RisingSequence("id")))
    assert syncs.run("copy").rows_written == 0
    readings.add((11, None), (2**63 - 1, None))
    for _ in range(2):
        syncs.run("copy")
    assert ids(target.read()) == [-3, 10, 11, 2**63 - 1]


def test_merge_sync_upserts_updated_rows(syncs, readings):
    readings.add((1, utc_time(day=8)), (2, utc_time(day=8)))
    target = syncs.declare(
        make_sync(
            readings.source,
            cursor=RisingSequence("ts"),
            merge=MergeOn(("id",), ("ts",)),
        )
    )
    readings.add((1, utc_time(day=9)))
    syncs.stage("copy")
    syncs.run("copy")
    assert collect_multiset(target.read()) == {
        (1, utc_time(day=9)): 1,
        (2, utc_time(day=8)): 1,
    }


@pytest.mark.parametrize(("lateness", "caught"), [(0, []), ("1 minute", [(3, 4)])])
def test_merge_sync_includes_rows_at_watermark_or_within_allowed_lateness(
    syncs, tmp_path, lateness, caught
):
    versions = ParquetLandingFolder(tmp_path / "versions", f"{READING_SCHEMA}, seq int")
    versions.add((1, utc_time("10:00"), 1))
    cursor = RisingSequence("ts", lateness=lateness)
    merge = MergeOn(("id",), ("ts", "seq"))
    target = syncs.declare(make_sync(versions.source, cursor=cursor, merge=merge))
    versions.add(
        (1, utc_time("10:00"), 2),
        (2, utc_time("10:00"), 3),
        (3, utc_time("09:59"), 4),
        (4, utc_time("09:58:59.999999"), 5),
    )
    syncs.run("copy")
    assert sorted(collect_rows(target.read().drop("ts"))) == [(1, 2), (2, 3), *caught]
    assert syncs.run("copy").rows_written == 0


def test_reload_sync_clears_emptied_partitions_and_catches_up_after_pause(
    syncs, readings
):
    target = syncs.lake.store(
        "shop.copy", make_df([(day, utc_time(day=day)) for day in (1, 2, 3)]), "ts"
    )
    syncs.declare(
        make_sync(readings.source, cursor=RecentDays("ts", days=2)), utc_time(day=3)
    )
    assert ids(target.read()) == [1]
    readings.add(*((10 * day, utc_time(day=day)) for day in (2, 3, 5, 9)))
    for _ in range(2):
        syncs.run_all(utc_time(day=9))
    assert ids(target.read()) == [1, 30, 50, 90]
    assert find_runs(syncs.control.runs(), "reload").count() == 3


@pytest.mark.parametrize(
    ("definition", "moves"),
    [
        (None, 0),
        (None, 1),
        (None, 2),
        ("USING parquet", 0),
        ("USING parquet PARTITIONED BY (id)", 1),
    ],
)
def test_catalog_target_receives_rows_exactly_once_after_crash(
    spark, syncs, readings, monkeypatch, definition, moves
):
    name = unique_name("readings")
    rows = [
        (1, utc_time("10:00")),
        *[(None, utc_time("10:01"))] * 2,
        (3, utc_time(day=11)),
        (4, utc_time(day=12)),
    ]
    readings.add(*rows)
    if definition:
        spark.sql(f"CREATE TABLE {name} ({READING_SCHEMA}) {definition}")
    target = syncs.declare(
        make_sync(readings.source, target=InCatalog(name)), utc_time("10:01")
    )
    staged = syncs.stage("copy", utc_time("23:00", day=11))
    original_move = Storage.move
    call_counter = count()

    def failing_move(storage, *paths):
        if next(call_counter) == moves:
            raise SimulatedCrash
        original_move(storage, *paths)

    with monkeypatch.context() as patch, suppress(SimulatedCrash):
        patch.setattr(Storage, "move", failing_move)
        target.commit(staged.write, staged.state.step)
    Syncs(Lake(spark, syncs.lake.location)).run("copy")

    parquet_df = spark.read.parquet(
        f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}"
    )
    for stored_df in (spark.table(name), spark.newSession().table(name), parquet_df):
        assert collect_multiset(stored_df.select("id", "ts")) == collect_multiset(
            make_df(rows)
        )
    assert syncs.control.runs().agg(F.sum("rows_written")).first()[0] == len(rows)


def test_full_run_log_is_read_from_few_files(syncs, readings, tmp_path):
    syncs.declare(make_sync(readings.source), backfill=False)
    state = syncs.control.load("copy")
    for _ in range(650):
        started = state.starting(0, 0)
        state = syncs.control.save(
            replace(
                started, run=replace(started.run, status="succeeded", rows_written=2)
            )
        )
    assert ids(syncs.control.runs().select("run_no")) == list(range(1, 651))
    health = sync_health(
        syncs.control.registry(), syncs.control.progress(), syncs.control.runs()
    ).first()
    assert (health.runs, health.rows_written) == (650, 1300)
    assert len(list((tmp_path / "lake/_syncs/copy").iterdir())) == 7


def test_runs_periodically_compact_target(syncs, readings, monkeypatch):
    monkeypatch.setattr("tidemark.lake.upkeep.COMMITS_PER_COMPACTION", 5)
    readings.add(*((minute, utc_time(f"10:0{minute}")) for minute in range(5)))
    target = syncs.declare(make_sync(readings.source), backfill=False)
    for minute, file_count in enumerate([1, 2, 3, 1, 2], start=1):
        syncs.run("copy", utc_time(f"10:0{minute}"))
        assert (ids(target.read()), len(target.read().inputFiles())) == (
            list(range(minute)),
            file_count,
        )


def test_sql_command_preserves_non_placeholder_braces(spark):
    command = SqlCommand(
        "SELECT '{source} :lo' AS text, 'abc' RLIKE '^[a-z]{3}$' AS matches, :hi FROM {source}"
    )
    assert collect_rows(command.apply(make_df([(1, utc_time())]), 5, 6)) == [
        ("{source} :lo", True, 6)
    ]


def test_commands_receive_each_range_with_its_bounds(syncs, readings):
    # These timestamps fall in the hour that repeats when DST ends in the session time zone.
    first, second, third = (
        utc_time(time_str, day=2, month=11) for time_str in ("03:45", "04:45", "05:15")
    )
    readings.add((1, first), (2, first), (3, second))
    sql = SqlCommand("SELECT :lo AS lo, :hi AS hi, count(*) AS rows FROM {source}")
    for name, command in {
        "by_sql": sql,
        "by_function": FunctionCommand.of(count_per_range),
    }.items():
        target = syncs.declare(
            make_sync(readings.source, name, command=command), second
        )
        syncs.run(name, third)
        assert collect_multiset(target.read()) == {
            (first, second, 2): 1,
            (second, third, 1): 1,
        }


def test_enrichment_command_supports_aqe_skew_join(spark, tmp_path, capsys):
    # Scale the thresholds down so this small dataset gets the same plan as a large table.
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    customers_df = session.range(5000).selectExpr(
        "id AS customer_id", "'' AS name", "'' AS country"
    )
    customers_df.write.parquet(str(tmp_path / "customers"))
    txns_df = session.range(60_000, numPartitions=4).selectExpr(
        "id AS txn_id",
        "if(id % 3 = 0, 1, id % 5000) AS customer_id",
        "1.00 AS amount_usd",
        "'POSTED' AS status",
    )
    command = SqlCommand(
        POSTED_WITH_CUSTOMER_SQL,
        {"customers": ParquetSource(str(tmp_path / "customers"))},
    )
    enriched_df = command.apply(
        txns_df.withColumn("txn_ts", F.lit(utc_time())), utc_time(), utc_time("12:01")
    )
    assert len(enriched_df.collect()) == 60_000
    enriched_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_sync_definition_round_trips_through_storage(syncs, readings):
    command = SqlCommand(
        "SELECT * FROM {source} UNION ALL SELECT * FROM {more}",
        {"more": readings.source},
    )
    sync = make_sync(
        readings.source,
        command=command,
        columns=("id",),
        merge=MergeOn(("id",), ("ts",)),
    )
    syncs.declare(sync, backfill=False)
    assert syncs.control.load("copy").sync == sync


@pytest.mark.parametrize(
    "make",
    [
        lambda: TimeWindows("ts", "0 minutes"),
        lambda: TimeWindows("ts", "1 month"),
        lambda: TimeWindows("ts", lateness="-1 minute"),
        lambda: TimeWindows("ts", start="yesterday"),
        lambda: FunctionCommand.of(lambda rows, lo, hi: rows),
        lambda: RecordedSource(ParquetSource("somewhere"), "guess"),
        lambda: make_sync(ParquetSource("somewhere"), "../elsewhere"),
        lambda: make_sync(
            ParquetSource("somewhere"), cursor=RisingSequence("ts", lateness="1 second")
        ),
        lambda: make_sync(
            ParquetSource("somewhere"),
            cursor=RecentDays("ts"),
            target=InCatalog("readings"),
        ),
        lambda: make_sync(
            ParquetSource("somewhere"),
            cursor=RecentDays("ts"),
            merge=MergeOn(("id",), ("ts",)),
        ),
        lambda: RecentDays("ts", days=0),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()


def test_sync_with_incompatible_target_schema_is_not_declared(syncs, readings):
    syncs.lake.create_table("shop.copy", "id bigint, absent string")
    with pytest.raises(AnalysisException):
        syncs.declare(make_sync(readings.source))
    assert syncs.control.names() == []


def test_drop_keeps_target_and_run_log_but_resets_watermark(syncs, readings):
    readings.add((1, utc_time("10:00")))
    sync = make_sync(readings.source)
    target = syncs.declare(sync, utc_time("10:05"))
    with pytest.raises(UnsafeOperationError):
        syncs.adopt(sync, utc_time("10:05"))
    for _ in range(2):
        syncs.drop("copy")
    with pytest.raises(NotFoundError):
        syncs.run("copy")
    with pytest.raises(UnsafeOperationError):
        syncs.declare(sync)
    assert ids(target.read()) == [1] and syncs.control.registry().isEmpty()
    target.overwrite(make_df([]))
    syncs.declare(sync, utc_time("10:01"))
    assert ids(target.read()) == [1] and syncs.control.runs().count() == 2


def test_run_fails_if_target_was_replaced(syncs, readings):
    readings.add((1, utc_time("10:00")), (2, utc_time("10:01")))
    syncs.declare(make_sync(readings.source), utc_time("10:01"))
    new_target = syncs.lake.create_table(
        "shop.copy", READING_SCHEMA, "ts", replace=True
    )
    with pytest.raises(UnsafeOperationError, match="was replaced"):
        syncs.run("copy", utc_time("10:02"))
    assert new_target.read().isEmpty()
    assert collect_rows(syncs.control.runs().orderBy("run_id").select("status")) == [
        ("succeeded",),
        ("failed",),
    ]


def test_failing_sync_does_not_block_other_syncs(spark, syncs, readings):
    readings.add((1, utc_time("10:00")))
    make_df([(2, utc_time("10:00"))]).withColumn(
        "ratio", F.raise_error("no ratio").cast("int")
    ).createOrReplaceTempView("faulty")
    syncs.declare(make_sync(CatalogSource("faulty"), "broken"), backfill=False)
    target = syncs.declare(
        make_sync(readings.source, cursor=TimeWindows("ts", "5 minutes")),
        backfill=False,
    )
    for _ in range(2):
        with pytest.raises(ExceptionGroup, match="broken"):
            syncs.run_all(utc_time("10:07"))
    assert ids(target.read()) == [1]

    registry = syncs.control.registry()
    progress = syncs.control.progress()
    runs = syncs.control.runs()
    assert collect_rows(sync_status(registry, progress, "copy")) == [
        ("copy", readings.path, 300, utc_time("10:05"))
    ]
    health = sync_health(registry, progress, runs).select(
        "sync_name", "rows_written", "failures_since_success"
    )
    assert set(collect_rows(health)) == {("copy", 1, 0), ("broken", 0, 2)}
    assert [
        "no ratio" in run.message for run in find_runs(runs, "faulty").collect()
    ] == [True, True]


def test_catalog_source_reads_externally_added_files(spark, syncs, readings):
    readings.add((1, utc_time("10:00")))
    spark.sql(
        f"CREATE TABLE outside_readings ({READING_SCHEMA}) USING parquet LOCATION '{readings.path}'"
    )
    target = syncs.declare(
        make_sync(CatalogSource("outside_readings")), utc_time("10:01")
    )
    readings.add((2, utc_time("10:01")))
    syncs.run("copy", utc_time("10:02"))
    spark.sql("DROP TABLE outside_readings")
    assert ids(target.read()) == [1, 2]


def test_lake_source_prunes_partitions_outside_range(spark, lake):
    table = lake.store(
        "store.readings",
        make_df([(day, utc_time(day=day)) for day in (8, 9, 10)]),
        "ts",
    )
    df = LakeSource(lake.location, table.name).read_range(
        spark, "ts", to_micros(utc_time(day=9)), to_micros(utc_time("00:00"))
    )
    assert ids(df) == [9] and len(df.inputFiles()) == 1


def test_chunks_contain_one_or_more_whole_windows(syncs, readings):
    rows_per_minute = {0: 1, 1: 2, 2: 1, 5: 7, 6: 2, 9: 1}
    readings.add(
        *(
            (minute, utc_time(f"10:0{minute}:30"))
            for minute, row_count in rows_per_minute.items()
            for _ in range(row_count)
        )
    )
    syncs.declare(make_sync(readings.source), backfill=False)
    chunks = [next(run_in_chunks(syncs, "copy", 3, utc_time("10:30")))]
    chunks += run_in_chunks(syncs, "copy", 3, utc_time("10:30"))
    assert [chunk.rows_written for chunk in chunks] == [3, 1, 7, 3]
    assert [chunk.hi for chunk in chunks] == [
        to_micros(utc_time(end)) for end in ("10:02", "10:05", "10:06", "10:30")
    ]
    assert list(run_in_chunks(syncs, "copy", 3, utc_time("10:30"))) == []


def test_repair_fixes_drift_before_watermark_and_preserves_rows_from_later_runs(
    syncs, readings
):
    readings.add(
        (1, utc_time(day=9)),
        (2, utc_time("10:00")),
        (3, utc_time("10:01")),
        (4, utc_time("10:02")),
        (5, utc_time("10:03")),
    )
    target = syncs.declare(
        make_sync(readings.source, run_column="run_no"), utc_time("10:01")
    )
    readings.add((6, utc_time("09:00")))
    target.append_values([(7, None, None)])
    # One run has committed its rows but not yet advanced the watermark, and another runs during the audit.
    staged = syncs.stage("copy", utc_time("10:02"))
    target.commit(staged.write, staged.state.step)
    audit = SyncAudit(syncs, "copy")
    syncs.run("copy", utc_time("10:03"))

    assert audit.counts().first() == (3, 2, False)
    assert set(collect_rows(audit.differing_rows())) == {
        (6, utc_time("09:00"), 1, 0),
        (7, None, 0, 1),
    }
    assert audit.repair() == {date(2025, 3, 10), None}
    assert sorted(collect_rows(target.read().select("id", "run_no"))) == [
        (1, 1),
        (2, None),
        (3, 2),
        (4, 3),
        (6, None),
    ]
    assert SyncAudit(syncs, "copy").repair() == set()


def test_repair_preserves_history_no_longer_in_source(syncs, readings):
    readings.add((3, utc_time("10:00")), (4, utc_time("10:01")))
    target = syncs.lake.store(
        "shop.copy",
        make_df([(1, utc_time(day=1)), (2, utc_time("09:00")), (3, utc_time("10:00"))]),
        "ts",
    )
    syncs.adopt(make_sync(readings.source), mark=utc_time("11:00"))
    assert SyncAudit(syncs, "copy", since=utc_time("10:00")).repair() == {
        date(2025, 3, 10)
    }
    assert ids(target.read()) == [1, 2, 3, 4]


def test_audit_requires_plain_copy_sync(syncs, readings):
    readings.add((1, utc_time("10:00")))
    syncs.declare(
        make_sync(
            readings.source, command=SqlCommand("SELECT * FROM {source} WHERE id > 1")
        )
    )
    with pytest.raises(UnsafeOperationError, match="not a plain copy"):
        SyncAudit(syncs, "copy")


def test_teardown_preserves_other_schemas_and_their_syncs(spark, syncs, readings):
    syncs.declare(make_sync(readings.source))
    syncs.declare(make_sync(readings.source, "other", target="shop_two.copy"))
    link = Link(spark, syncs.lake.location, "live").attach()
    for _ in range(2):
        tear_down(syncs.lake, "shop", [link])
    assert syncs.control.names() == ["other"] and not link.exists()
    assert [table.name for table in syncs.lake.tables()] == ["shop_two.copy"]
