"""Tests for report edge cases and the query plan optimizations that reports need to scale."""

import re
from decimal import Decimal

import pytest

from tests.building import utc_time, make_df, txn
from tests.results import collect_rows
from tidemark.operators import reports
from tidemark.operators.validation import validate_rows
from tidemark.plans import JOBS
from tidemark.schemas import INSERT_REQUEST_SCHEMA, TRANSACTION_SCHEMA


@pytest.fixture
def plan_of(spark, small_tables, capsys):
    def explain_job(job: str) -> str:
        JOBS[job](spark, small_tables).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def test_customer_ltv_groups_same_name_customers_and_fans_out_on_duplicates(spark):
    customers = [
        (1, "Kim", "A"),
        (1, "Kim", "A"),
        (2, "Kim", "A"),
        (3, None, None),
        (4, "Idle", "A"),
        (None, "X", "A"),
    ]
    txns = [
        txn(1, "10.00"),
        txn(None, "1.00", customer_id=2),
        txn(3, None, customer_id=3),
        txn(4, customer_id=4, status="posted"),
        txn(5, customer_id=None),
    ]
    report_df = reports.customer_ltv(
        make_df(txns, TRANSACTION_SCHEMA),
        make_df(customers, "customer_id bigint, name string, country string"),
    )
    assert collect_rows(report_df) == [
        ("A", "Kim", 2, Decimal("21.00")),
        (None, None, 1, None),
    ]


def test_top_merchants_breaks_ties_by_name_with_nulls_last(spark):
    txns_df = make_df(
        [txn(merchant=name) for name in (None, "b", "B", "")]
        + [txn(usd=None, merchant="a")],
        TRANSACTION_SCHEMA,
    )
    assert [
        row[0] for row in collect_rows(reports.top_merchants(txns_df, count=4))
    ] == ["", "B", "b", None]


def test_amounts_round_half_away_from_zero_and_are_not_trimmed(spark):
    # The malformed amounts are synthetic test data.
    expected = {
        "2.345": Decimal("2.35"),
        "-2.345": Decimal("-2.35"),
        "2.344" + "9" * 60: Decimal("2.34"),
        "0" * 60 + "7": Decimal("7.00"),
        "99999999.994": Decimal("99999999.99"),
        **dict.fromkeys(
            ["99999999.995", "9" * 60, " 1", "1\n", "1.", "+1", "1e2", "１"]
        ),
    }
    requests_df = make_df(
        [(1, 1, 1, "", "", text, "", "", "now", "", utc_time()) for text in expected],
        INSERT_REQUEST_SCHEMA,
    )
    actual = collect_rows(
        validate_rows(requests_df).select("amount_text", "amount_usd", "bad_column")
    )
    assert actual == [
        (text, usd, "amount_text" if usd is None else None)
        for text, usd in expected.items()
    ]


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("daily_volume", {"amount_usd", "txn_ts"}),
        ("top_merchants", {"amount_usd", "merchant"}),
        ("reconcile_counts", {"txn_ts"}),
        ("reconcile_by_day", {"amount_usd", "txn_ts"}),
        ("interval_choice", {"began_at", "txn_ts"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, job, columns):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(job))
    assert {
        name for schema in schemas for name in re.findall(r"(\w+):", schema)
    } == columns


@pytest.mark.parametrize(
    "job", ["daily_volume", "top_merchants", "latest_transactions"]
)
def test_top_n_queries_avoid_full_sort(plan_of, job):
    assert "TakeOrderedAndProject" in plan_of(job)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("customer_ltv", "EqualTo(status,POSTED)"),
        ("sync_status", "EqualTo(sync_name,shop_txns_to_lake)"),
        ("run_history", "StringContains(command,txns_to_lake)"),
        ("time_clustered_range_scan", "GreaterThanOrEqual(txn_ts,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, job, pushed):
    assert pushed in plan_of(job)
