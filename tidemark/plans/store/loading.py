"""Jobs that create and load the store's tables."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import DAY, timestamp_literal
from tidemark.lake import Step
from tidemark.operators import reports, validation
from tidemark.operators.planner import read_catalog_statistics, load_and_analyze
from tidemark.operators.statistics import analyze, describe_columns
from tidemark.plans.workspace import (
    CUSTOMER_TABLE,
    STORE_TXN_TABLE,
    TXN_TABLE,
    Workspace,
)
from tidemark.schemas import CUSTOMER_SCHEMA, NON_NULL_TRANSACTION_SCHEMA, TXN_COLUMNS
from tidemark.sources.generator import random_transactions


def seed_store(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Create or replace the store's customer and transaction tables, and return a load summary.

    All transaction columns are non-nullable: any null fails the load and leaves the existing table in place.
    The summary is computed from the stored tables, so it reflects what was actually written.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    lake, source_df = ws.lake, ws.source_txns()
    txn_table = lake.create_table(
        STORE_TXN_TABLE,
        NON_NULL_TRANSACTION_SCHEMA,
        "txn_ts",
        rows=source_df,
        replace=True,
    )
    customer_table = lake.create_table(
        CUSTOMER_TABLE, CUSTOMER_SCHEMA, rows=ws.read("shop_customers"), replace=True
    )
    analyze(txn_table)
    summary_df = reports.summarize_load(txn_table.snapshot())
    customer_count = (
        reports.row_count(customer_table.read()).scalar().alias("customer_rows")
    )
    return summary_df.select(
        "total_rows", "earliest", "latest", customer_count, "size_on_disk"
    )


def planner_statistics(
    spark: SparkSession, input_dir: str, database: str | None = None
) -> DataFrame:
    """Load and analyze two catalog tables in two batches, and return the planner statistics after each batch.

    The tables are ``customers`` and ``txns`` in ``database``, which defaults to a scratch database.
    """
    ws = Workspace(spark, input_dir)
    database = database or ws.new_database()
    txns_df = ws.source_txns()
    is_old = F.col("txn_ts") < timestamp_literal(ws.now - 30 * DAY)
    loads = [
        {"customers": ws.read("shop_customers"), "txns": txns_df.filter(is_old)},
        {"txns": txns_df.filter(~is_old)},
    ]
    stats_dfs = []
    for load_no, load in enumerate(loads, start=1):
        for name, df in load.items():
            load_and_analyze(df, f"{database}.{name}")
        for name in loads[0]:
            labels = F.lit(load_no).alias("load_no"), F.lit(name).alias("table_name")
            stats_dfs.append(
                read_catalog_statistics(spark, f"{database}.{name}").select(
                    *labels, "*"
                )
            )
    return reduce(DataFrame.unionByName, stats_dfs)


def generate_transactions(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    count: int | None = None,
    seed: int = 42,
    end: datetime | None = None,
) -> DataFrame:
    """Populate a load-test table with ``count`` random transactions over the year up to ``end``.

    ``count`` defaults to the source's row count, and ``end`` to its latest commit time.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    count = ws.read("shop_txns").count() if count is None else count
    txns_df = random_transactions(spark, count, seed, end or ws.now)
    table = ws.lake.create_table(
        "load_test.txns",
        NON_NULL_TRANSACTION_SCHEMA,
        "txn_ts",
        rows=txns_df,
        replace=True,
    )
    return table.read()


def shadow_table_create(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Create a shadow table with the source's schema but no constraints, append to it, and describe its columns.

    Appends resolve columns by name, so they tolerate the source's two extra columns and the existing
    lake copy's different column order.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    shadow_table = ws.lake.create_shadow(
        TXN_TABLE, ws.source_txns(), "txn_ts", replace=True
    )
    shadow_table.append(ws.read("shop_txns"))
    shadow_table.append(ws.read("lake_txns").select(*reversed(TXN_COLUMNS)))
    return describe_columns(shadow_table.snapshot())


def validated_append(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Validate the inbox's insert requests, append each atomically to a typed table, and return the table.

    Rejected requests are recorded with their invalid column in ``shop.rejected_requests``. The inbox path and its
    latest request time form an idempotency key, so the job is safe to retry after a failure.
    """
    ws = Workspace(spark, input_dir, lake_dir)
    table = ws.lake.open_table(STORE_TXN_TABLE, NON_NULL_TRANSACTION_SCHEMA, "txn_ts")
    rejected_table = ws.lake.open_table(
        "shop.rejected_requests", validation.REJECTED_REQUEST_SCHEMA
    )
    idempotency_key = (
        f"{ws.source('txn_inbox').path} until {ws.latest('txn_inbox', 'received_at')}"
    )
    validation.append_requests(
        table, ws.read("txn_inbox"), rejected_table, Step(idempotency_key, 1)
    )
    return table.read()


def rejected_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the inbox requests that would fail validation, with the first invalid column in each."""
    return validation.rejected_requests(Workspace(spark, input_dir).read("txn_inbox"))


def time_clustered_range_scan(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Store the source clustered by time, then read its last ``days`` days, pruning older partitions."""
    ws = Workspace(spark, input_dir, lake_dir)
    table = ws.lake.store(TXN_TABLE, ws.source_txns(), "txn_ts")
    return table.snapshot().read_range(ws.closed_until - days * DAY, ws.closed_until)
