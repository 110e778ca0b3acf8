"""Test column expressions and helpers against plain Python and built-in Spark equivalents."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import utc_time, make_df, ids
from tests.results import collect_multiset, collect_rows
from tidemark.functions import times
from tidemark.functions.joins import find_hot_keys, skew_aware_join
from tidemark.functions.numbers import to_money, format_size
from tidemark.functions.running import with_preceding_max, with_preceding_sum
from tidemark.functions.sketches import approx_quantiles_by_group
from tidemark.session import get_shared_folder
from tidemark.storage import JsonRecord, Storage


@pytest.mark.parametrize(
    ("text", "seconds"),
    [
        ("1 minute", 60),
        (" 5 Minutes ", 300),
        ("1 hour 30 minutes", 5400),
        ("2 weeks", 1209600),
    ],
)
def test_parses_interval_strings(text, seconds):
    assert times.parse_interval(text) == timedelta(seconds=seconds)


def test_time_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        times.EPOCH,
        utc_time("05:30", day=9),
        utc_time("23:59:59.999999"),
        datetime(9999, 12, 31, 23, 59, 59, 999999, UTC),
    ]
    window_duration = 5 * times.MINUTE
    result_df = make_df([(ts,) for ts in timestamps], "ts timestamp").select(
        times.utc_date("ts").alias("day"),
        times.window_start("ts", window_duration).alias("start"),
        times.format_utc_timestamp("ts"),
    )
    assert collect_rows(result_df) == [
        (ts.date(), times.floor_time(ts, window_duration), f"{ts:%Y-%m-%d %H:%M:%S.%f}")
        for ts in timestamps
    ]


@settings(max_examples=100)
@given(
    st.frozensets(
        st.none() | st.dates(date(2024, 12, 20), date(2025, 1, 10)) | st.just(date.max)
    )
)
def test_days_round_trip_through_spans(days):
    assert times.spans_to_days(times.days_to_spans(days)) == days


def test_filter_by_dates_returns_matching_rows(spark):
    df = make_df(
        [(8, utc_time(day=8)), (9, utc_time(day=9)), (10, utc_time()), (0, None)]
    )
    assert ids(
        times.filter_by_dates(df, "ts", {date(2025, 3, 8), date(2025, 3, 10)})
    ) == [8, 10]
    assert ids(times.filter_by_dates(df, "ts", {None})) == [0]
    assert ids(times.filter_by_dates(df, "ts", set())) == []


def test_filter_by_dates_pushes_down_each_contiguous_range(spark, tmp_path, capsys):
    make_df([(8, utc_time(day=8))]).write.parquet(str(tmp_path / "rows"))
    days = {date(2025, 1, 1), date(2025, 1, 2), date(2025, 9, 9)}
    times.filter_by_dates(
        spark.read.parquet(str(tmp_path / "rows")), "ts", days
    ).explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "Or(" in pushed_filters and pushed_filters.count("GreaterThanOrEqual(ts") == 2
    )


def test_format_size_changes_unit_at_10240_after_rounding(spark):
    expected = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10240 * 1024 - 513: "10239 kB",
        10240 * 1024 - 512: "10 MB",
        20000 * 1024**4: "20000 TB",
    }
    sizes_df = make_df([(size,) for size in expected], "size bigint")
    assert (
        dict(collect_rows(sizes_df.select("size", format_size(F.col("size")))))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_money_raises_on_decimal_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    max_amount = Decimal("999999999999.99")
    assert session.range(1).select(to_money(F.lit(max_amount))).first()[0] == max_amount
    with pytest.raises(PySparkException, match="does not fit"):
        session.range(1).select(
            to_money(F.col("id") - F.lit(max_amount + Decimal("0.01")))
        ).first()


def test_running_aggregates_match_window_functions_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).selectExpr(
        "id", "least(id % 7, 2) AS grp", "hash(id) % 100 + id AS value"
    )
    preceding_window = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    running_max_df = with_preceding_max(df, "running", "value", ["id"], ["grp"]).select(
        "id", "running"
    )
    assert collect_multiset(running_max_df) == collect_multiset(
        df.select("id", F.max("value").over(preceding_window.partitionBy("grp")))
    )
    running_sum_df = with_preceding_sum(df, "running", "value", ["id"]).select(
        "id", "running"
    )
    assert collect_multiset(running_sum_df) == collect_multiset(
        df.select("id", F.zeroifnull(F.sum("value").over(preceding_window)))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_distributes_hot_keys_and_matches_plain_join(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 2 THEN id END AS key"
    )
    lookup_df = session.range(0, 60_000, 2).selectExpr("int(id) AS key", "-id AS value")
    assert len(find_hot_keys(skewed_df, ["key"])) == 2
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    assert (
        max(collect_multiset(joined_df.select(F.spark_partition_id())).values()) < 6000
    )


def test_json_record_updates_are_atomic(spark, tmp_path):
    record = JsonRecord(Storage(spark, str(tmp_path)), str(tmp_path / "state.json"))
    for number in range(3):
        with record.changing() as content:
            content[f"é {number}"] = number
    with pytest.raises(KeyError), record.changing() as content:
        content["half"] = content.pop("é 0") + content["absent"]
    assert record.read() == {"é 0": 0, "é 1": 1, "é 2": 2}
    assert [file.name for file in tmp_path.iterdir()] == ["state.json"]


def test_shared_folder_uses_checkpoint_dir_or_falls_back_to_warehouse(spark, tmp_path):
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    mock_spark = Mock(_jvm=spark._jvm, _jsc=spark._jsc, conf=conf)
    mock_spark.sparkContext.configure_mock(
        _gateway=spark.sparkContext._gateway, **{"getCheckpointDir.return_value": None}
    )
    assert get_shared_folder(mock_spark).startswith(f"file:{tmp_path}/")
    conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"


def test_approx_quantiles_rejects_unsupported_rank_error(spark):
    with pytest.raises(ValueError, match="rank error"):
        approx_quantiles_by_group(spark.range(1), "id", "id", [0.5], rank_error=1e-5)
