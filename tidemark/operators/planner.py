"""Compute and read the catalog statistics used by Spark's query planner.

Table sizes always affect join selection. Row counts and column statistics only do so with ``spark.sql.cbo.enabled``.
"""

import json

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import NotFoundError
from tidemark.functions.frames import create_literal_df, quote_identifier


def load_and_analyze(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table, creating it if needed, and refresh its statistics."""
    df.write.saveAsTable(table, mode="append")
    analyze_catalog_table(df.sparkSession, table)


def analyze_catalog_table(spark: SparkSession, table: str) -> None:
    """Scan a catalog table once and store its statistics in the catalog. Spark invalidates them on the next write."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")


def read_catalog_statistics(spark: SparkSession, table: str) -> DataFrame:
    """Return the catalog's ``row_count``, ``null_count`` and ``approx_distinct`` per column, without a table scan."""
    description = json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0])
    if (row_count := description.get("statistics", {}).get("num_rows")) is None:
        raise NotFoundError(f"{table} has not been analysed since it was last written")

    def get_column_stats(column: str) -> tuple:
        stats = dict(
            spark.sql(f"DESCRIBE EXTENDED {table} {quote_identifier(column)}").collect()
        )
        counts = (stats["num_nulls"], stats["distinct_count"])
        return (
            column,
            row_count,
            *(int(count) if count.isdigit() else None for count in counts),
        )

    rows = [get_column_stats(column["name"]) for column in description["columns"]]
    return create_literal_df(
        spark,
        rows,
        "column_name string, row_count bigint, null_count bigint, approx_distinct bigint",
    )
