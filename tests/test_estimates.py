"""Check that estimates are within their error bounds of exact values computed in pandas."""

from datetime import timedelta
from math import sqrt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import ParquetLandingFolder, utc_time, make_df, txn
from tests.results import collect_multiset, read_input_as_pandas, query_inputs
from tidemark.functions.sketches import find_frequent_values, approx_quantiles_by_group
from tidemark.functions.times import DAY
from tidemark.operators.drift import estimate_drift
from tidemark.operators.forecast import fit_spend_model
from tidemark.operators.statistics import common_values, estimate_distinct_counts
from tidemark.plans import audits, reports, store
from tidemark.plans.expected import expected_sql
from tidemark.plans.workspace import Workspace
from tidemark.schemas import RECORDED_TRANSACTION_SCHEMA
from tidemark.sources.generator import random_transactions


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, estimate, probability, tolerance):
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + tolerance) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - tolerance) * len(values) - 1


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    lake_pdf = read_input_as_pandas(tables, "lake_txns")
    estimates = audits.approx_column_distincts(spark, tables).collect()
    assert [row.column_name for row in estimates] == list(lake_pdf.columns)
    for column_name, non_null_count, estimate in estimates:
        assert estimate <= non_null_count == lake_pdf[column_name].count()
        assert estimate == pytest.approx(lake_pdf[column_name].nunique(), rel=0.03)


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    df = make_df([("", None), ("", None)], "blank string, absent string")
    assert collect_multiset(estimate_distinct_counts(df)) == {
        ("blank", 2, 1): 1,
        ("absent", 0, 0): 1,
    }


def test_histogram_bounds_are_within_rank_error(spark, tables):
    txns_pdf = read_input_as_pandas(tables, "lake_txns").dropna(subset="amount_usd")
    bounds = audits.approx_amount_histogram(spark, tables).collect()
    assert len(bounds) == 19 * txns_pdf.category.nunique(dropna=False)
    for category, pct, row_count, bound in bounds:
        amounts = txns_pdf.amount_usd[txns_pdf.category.isin([category])]
        assert row_count == len(amounts)
        assert_near_quantile(amounts, bound, pct / 100, tolerance=0.002)


def test_quantiles_are_accurate_beyond_sketch_capacity(spark):
    count = 2_000_000
    probabilities = [0.05, 0.5, 0.95, 0.99]
    df = spark.range(count, numPartitions=40).selectExpr(
        "0 AS grp", f"id * 7919 % {count} AS value"
    )
    ((_, row_count, quantiles, max_value),) = approx_quantiles_by_group(
        df, "grp", "value", probabilities, rank_error=0.001
    ).collect()
    assert (row_count, max_value) == (count, count - 1)
    assert [quantile / count for quantile in quantiles] == pytest.approx(
        probabilities, abs=0.001
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("count", [0, 1])
def test_sketches_handle_empty_partitions(spark, adaptive, count):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    df = (
        session.range(8, numPartitions=8)
        .where(f"id < {count}")
        .withColumn("grp", F.lit("all"))
    )
    assert find_frequent_values(df, F.col("grp"), 0.1).collect() == [("all", 1)] * count
    assert (
        approx_quantiles_by_group(df, "grp", "id", [0.5], 0.01).collect()
        == [("all", 1, [0], 0)] * count
    )
    assert estimate_distinct_counts(df).collect() == [
        ("id", count, count),
        ("grp", count, count),
    ]


def test_approx_common_values_are_within_tolerance(spark, tables):
    lake_pdf = read_input_as_pandas(tables, "lake_txns")
    estimates = audits.approx_common_values(spark, tables).collect()
    for name in ("customer_id", "merchant"):
        exact_counts = lake_pdf[name].dropna().astype(str).value_counts()
        approx_counts = {
            value: count for column, value, count in estimates if column == name
        }
        assert set(
            exact_counts.index[exact_counts >= 0.01 * exact_counts.sum()]
        ) <= set(approx_counts)
        assert set(approx_counts) <= set(
            exact_counts.index[exact_counts >= 0.005 * exact_counts.sum()]
        )
        assert all(
            abs(count - exact_counts[value]) <= 0.001 * exact_counts.sum()
            for value, count in approx_counts.items()
        )


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).select(
        F.when(F.col("id") % 100 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    ((_, value, count),) = common_values(df, ["key"]).collect()
    assert value == "-1"
    assert count == pytest.approx(3000, abs=150)


def test_arrival_delay_quantiles_are_within_rank_error(spark, tables):
    txns_pdf = read_input_as_pandas(tables, "shop_txns")
    delays = (txns_pdf.committed_at - txns_pdf.txn_ts) // timedelta(microseconds=1)
    months = txns_pdf.committed_at.map(lambda ts: ts.date().replace(day=1))
    estimates = audits.approx_arrival_delays(spark, tables).collect()
    assert {row.month_start for row in estimates} == set(months)
    for month, row_count, *quantiles, max_delay in estimates:
        month_delays = delays[months == month]
        assert (row_count, max_delay) == (len(month_delays), month_delays.max())
        for probability, delay in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert_near_quantile(month_delays, delay, probability, tolerance=0.001)


def test_approx_active_customers_are_within_tolerance(spark, tables):
    txns_pdf = read_input_as_pandas(tables, "lake_txns").dropna(subset="txn_ts")
    days = txns_pdf.txn_ts.dt.date
    estimates = reports.approx_active_customers(spark, tables).collect()
    assert sorted(row.txn_date for row in estimates) == sorted(set(days))
    for day, row_count, daily_active, trailing_active in estimates:
        assert row_count == (days == day).sum()
        assert daily_active == pytest.approx(
            txns_pdf.customer_id[days == day].nunique(), rel=0.03
        )
        in_window = days.between(day - timedelta(days=29), day)
        assert trailing_active == pytest.approx(
            txns_pdf.customer_id[in_window].nunique(), rel=0.03
        )


def test_sampled_drift_is_accurate_and_deterministic(spark, medium_tables):
    keys_by_table = [
        read_input_as_pandas(medium_tables, name).txn_id.dropna()
        for name in ("shop_txns", "lake_txns")
    ]
    population_size = len(set(keys_by_table[0]) | set(keys_by_table[1]))
    exact_rate = (
        len(query_inputs(medium_tables, expected_sql(audits.drift_by_key)))
        / population_size
    )
    sample_size, drift_count, drift_rate = estimate = audits.sampled_drift_estimate(
        spark, medium_tables
    ).first()
    assert sample_size == pytest.approx(
        0.1 * population_size, abs=1.5 * sqrt(population_size)
    )
    assert (
        drift_rate
        == drift_count / sample_size
        == pytest.approx(exact_rate, abs=4 * sqrt(exact_rate / sample_size))
    )
    assert audits.sampled_drift_estimate(spark, medium_tables).first() == estimate


def test_equal_tables_have_no_sampled_drift(spark, awkward_tables):
    lake_df = Workspace(spark, awkward_tables).read("lake_txns")
    sample_size, drift_count, drift_rate = estimate_drift(
        lake_df, lake_df.repartition(3), "txn_id", 0.5
    ).first()
    assert sample_size > 0 and (drift_count, drift_rate) == (0, 0.0)
    assert estimate_drift(lake_df, lake_df, "txn_id", 0.0).first() == (0, 0, None)


def test_forecast_ranks_holdout_spend_better_than_past_spend_baseline(
    spark, medium_tables
):
    forecast_pdf = (
        reports.customer_value_forecast(spark, medium_tables).toPandas().astype(float)
    )
    rank_correlation = forecast_pdf.rank().corr().actual_usd
    assert rank_correlation.predicted_usd > rank_correlation.past_usd
    assert forecast_pdf.predicted_usd.sum() == pytest.approx(
        forecast_pdf.actual_usd.sum(), rel=0.25
    )


def test_forecast_handles_history_shorter_than_horizon(spark, tmp_path):
    # Customers have similar purchase frequencies, but each has their own fixed transaction amount.
    rng = np.random.default_rng(0)
    customer_amounts = rng.lognormal(3, 1.5, 1000)
    purchases = zip(
        rng.integers(1000, size=4000),
        utc_time() - rng.uniform(0, 130, 4000) * DAY,
        strict=True,
    )
    rows = [
        (
            *txn(
                1,
                f"{customer_amounts[customer_id]:.2f}",
                customer_id=customer_id,
                txn_ts=ts,
            ),
            ts,
            ts,
        )
        for customer_id, ts in purchases
    ]
    ParquetLandingFolder(
        tmp_path / "shop_txns.parquet", RECORDED_TRANSACTION_SCHEMA
    ).add(*rows)
    forecast_pdf = (
        reports.customer_value_forecast(spark, str(tmp_path)).toPandas().astype(float)
    )
    rank_correlation = forecast_pdf.rank().corr().actual_usd
    assert rank_correlation.predicted_usd > rank_correlation.past_usd - 0.05


def test_forecast_splits_spend_at_cutoff(spark, awkward_tables):
    txns_pdf = read_input_as_pandas(awkward_tables, "shop_txns")
    end_ts = txns_pdf.committed_at.max()
    posted_pdf = txns_pdf[(txns_pdf.status == "POSTED") & (txns_pdf.txn_ts < end_ts)]
    is_past = posted_pdf.txn_ts < end_ts - timedelta(days=90)
    past_spend, actual_spend = (
        pdf.groupby("customer_id").amount_usd.sum()
        for pdf in (posted_pdf[is_past], posted_pdf[~is_past])
    )
    forecast_rows = reports.customer_value_forecast(spark, awkward_tables).collect()
    assert {row[:3] for row in forecast_rows} == {
        (customer_id, usd, actual_spend.get(customer_id, 0))
        for customer_id, usd in past_spend.items()
    }
    assert np.isfinite([row.predicted_usd for row in forecast_rows]).all()


def test_spend_model_ignores_row_order_and_rows_after_cutoff(spark, small_tables):
    workspace = Workspace(spark, small_tables)
    horizon = timedelta(days=90)
    txns_df = workspace.read("shop_txns")
    cutoff = workspace.now - horizon
    pre_cutoff_df = workspace.source_txns(before=cutoff).repartition(5)
    assert fit_spend_model(pre_cutoff_df, cutoff, horizon) == fit_spend_model(
        txns_df, cutoff, horizon
    )


def test_generated_transactions_match_expected_distributions(spark, medium_tables):
    source_pdf = read_input_as_pandas(medium_tables, "shop_txns")
    txns_pdf = store.generate_transactions(spark, medium_tables).toArrow().to_pandas()
    assert sorted(txns_pdf.txn_id) == list(range(1, len(source_pdf) + 1))

    def assert_distribution(values, probabilities: dict):
        counts = values.value_counts(dropna=False)
        assert set(counts.index) <= set(probabilities)
        for value, probability in probabilities.items():
            assert counts.get(value, 0) == pytest.approx(
                probability * len(txns_pdf),
                abs=5 * sqrt(probability * len(txns_pdf)) + 5,
            )

    def build_rounded_uniform_pmf(values, total=1.0) -> dict:
        return {
            value: total / (len(values) - 1) / (1 + (value in (values[0], values[-1])))
            for value in values
        }

    assert_distribution(txns_pdf.customer_id, build_rounded_uniform_pmf(range(1, 11)))
    for column, cardinality in {"merchant": 20, "category": 8, "country": 8}.items():
        assert_distribution(
            txns_pdf[column],
            build_rounded_uniform_pmf(
                [f"{column}_{n}" for n in range(1, cardinality + 1)]
            ),
        )
    assert_distribution(
        txns_pdf.currency,
        {"USD": 0.95, **build_rounded_uniform_pmf(["EUR", "GBP", "JPY", "CAD"], 0.05)},
    )
    assert_distribution(
        txns_pdf.status, {"POSTED": 0.97, "PENDING": 0.0297, "REVERSED": 0.0003}
    )
    scaled_amounts = (txns_pdf.amount_usd.astype(float) - 10) / 490
    scaled_ages = (source_pdf.committed_at.max() - txns_pdf.txn_ts) / timedelta(
        days=365
    )
    for scaled_values in (scaled_amounts, scaled_ages):
        assert scaled_values.between(0, 1).all()
        assert_distribution(
            (scaled_values * 10).astype(int).clip(upper=9),
            dict.fromkeys(range(10), 0.1),
        )
    assert (
        np.abs(
            np.corrcoef(
                [scaled_amounts, scaled_ages, txns_pdf.customer_id, txns_pdf.txn_id]
            )
            - np.eye(4)
        ).max()
        < 0.04
    )


def test_generated_rows_depend_on_seed_not_partitioning(spark):
    # A larger row count changes the partition boundaries of the range.
    small_df = random_transactions(spark, 100, 7, utc_time())
    large_df = random_transactions(spark, 1000, 7, utc_time())
    assert collect_multiset(small_df) == collect_multiset(
        large_df.where("txn_id <= 100")
    )
    assert not collect_multiset(small_df) & collect_multiset(
        random_transactions(spark, 100, 8, utc_time())
    )
