"""Exact and sketch-based approximate column statistics."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tidemark.functions.frames import quote_identifier
from tidemark.functions.sketches import (
    as_integer_key,
    merge_bucket_id,
    estimate_distinct_count,
    distinct_sketch,
    find_frequent_values,
    approx_quantiles_by_group,
)
from tidemark.functions.times import format_utc_timestamp
from tidemark.lake import LakeTable, Snapshot
from tidemark.lake.layout import TableLayout

_STATISTICS = "statistics"


def exact_statistics(rows: DataFrame) -> DataFrame:
    """Compute each column's row, null and distinct counts, and its min and max as strings.

    Each column is scanned and grouped by value separately. With a columnar format this reads the
    same bytes as a single scan, and only values and their counts are shuffled.
    """

    def compute_column_stats(field: StructField) -> DataFrame:
        value_counts = rows.groupBy(_column(field).alias("value")).agg(
            F.count("*").alias("copies")
        )
        return value_counts.agg(
            F.lit(field.name).alias("column_name"),
            F.zeroifnull(F.sum("copies")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("copies")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            _as_text(F.min("value"), field).alias("min_value"),
            _as_text(F.max("value"), field).alias("max_value"),
        )

    return reduce(DataFrame.unionByName, map(compute_column_stats, rows.schema))


def estimated_statistics(rows: DataFrame) -> DataFrame:
    """Approximate :func:`exact_statistics` in a single scan, without shuffling raw values.

    Distinct counts have a relative error of about 1%.
    """

    def build_partial_aggs(field: StructField) -> list[Column]:
        key = quote_identifier(f"key {field.name}")
        return [
            F.count(key).alias(f"filled {field.name}"),
            distinct_sketch(key).alias(f"sketch {field.name}"),
            F.min(_column(field)).alias(f"smallest {field.name}"),
            F.max(_column(field)).alias(f"largest {field.name}"),
        ]

    def build_final_aggs(field: StructField) -> list[Column]:
        def get_partial_column(prefix: str) -> str:
            return quote_identifier(f"{prefix} {field.name}")

        row_count = F.zeroifnull(F.sum("rows"))
        non_null_count = F.zeroifnull(F.sum(get_partial_column("filled")))
        return [
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
            F.least(
                estimate_distinct_count(get_partial_column("sketch")), non_null_count
            ).alias("distinct_count"),
            _as_text(F.min(get_partial_column("smallest")), field).alias("min_value"),
            _as_text(F.max(get_partial_column("largest")), field).alias("max_value"),
        ]

    sketch_keys = (
        as_integer_key(_column(field)).alias(f"key {field.name}")
        for field in rows.schema
    )
    partial_stats = (
        rows.select("*", *sketch_keys, merge_bucket_id())
        .groupBy("_branch")
        .agg(
            F.count("*").alias("rows"),
            *chain.from_iterable(map(build_partial_aggs, rows.schema)),
        )
    )
    return _aggregate_per_column(partial_stats, rows.schema, build_final_aggs)


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count."""
    return estimated_statistics(rows).selectExpr(
        "column_name",
        "row_count - null_count AS filled_rows",
        "distinct_count AS approx_distinct",
    )


def analyze(table: LakeTable, *, exact: bool = False) -> None:
    """Compute a lake table's column statistics and store them with the table for :func:`read_statistics`.

    Spark's planner estimates a lake table's size from its files. For catalog tables, see
    :mod:`tidemark.operators.planner`.
    """
    statistics = (exact_statistics if exact else estimated_statistics)(table.read())
    table.commit(
        table.stage(
            statistics,
            table.snapshot(_STATISTICS, TableLayout(statistics.schema.toNullable())),
        )
    )


def read_statistics(table: LakeTable) -> DataFrame:
    return table.snapshot(_STATISTICS).read()


def describe_columns(snapshot: Snapshot) -> DataFrame:
    """Describe each column in a lake table's schema, including its non-null and null counts."""
    schema = snapshot.layout.schema

    def describe_field(field: StructField) -> list[Column]:
        return [
            F.lit(schema.names.index(field.name) + 1).alias("column_no"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.nullable).alias("is_nullable"),
            F.count(_column(field)).alias("filled_rows"),
            F.count_if(_column(field).isNull()).alias("null_rows"),
        ]

    return _aggregate_per_column(snapshot.read(), schema, describe_field)


def histogram_bounds(
    rows: DataFrame, column: str, by: str, step_pct: int = 5, rank_error: float = 0.002
) -> DataFrame:
    """Return approximate percentiles of ``column`` for each group, in steps of ``step_pct`` percent."""
    probabilities = [pct / 100 for pct in range(step_pct, 100, step_pct)]
    return (
        approx_quantiles_by_group(rows, by, column, probabilities, rank_error)
        .select(
            by,
            F.col("row_count").alias("group_rows"),
            F.posexplode("quantiles").alias("step", "bound"),
        )
        .select(
            by, ((F.col("step") + 1) * step_pct).alias("pct"), "group_rows", "bound"
        )
    )


def common_values(
    rows: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find the frequent values that account for at least ``min_support`` of each column's non-null rows.

    The result may include false positives, but none with a frequency below half of ``min_support``.
    """

    def find_in_column(name: str) -> DataFrame:
        return find_frequent_values(rows, F.col(name), 0.75 * min_support).select(
            F.lit(name).alias("column_name"),
            F.col("value").cast("string").alias("common_value"),
            F.col("count").alias("approx_rows"),
        )

    return reduce(DataFrame.unionByName, map(find_in_column, columns))


def _aggregate_per_column(
    rows: DataFrame,
    schema: StructType,
    build_aggs: Callable[[StructField], list[Column]],
) -> DataFrame:
    """Return one row of aggregates for each column of ``schema``, using a single aggregation."""
    column_structs = (
        F.struct(F.lit(field.name).alias("column_name"), *build_aggs(field))
        for field in schema
    )
    return rows.agg(F.array(*column_structs).alias("columns")).select(
        F.inline("columns")
    )


def _column(field: StructField) -> Column:
    return F.col(quote_identifier(field.name))


def _as_text(value: Column, field: StructField) -> Column:
    return (
        format_utc_timestamp(value)
        if field.dataType == TimestampType()
        else value.cast("string")
    )
