"""Helpers for creating DataFrames from literals and conforming DataFrames to a schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(as_schema(schema)).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, casting each value to its column's type as in SQL ``VALUES``.

    Values may be date or numeric strings, or column expressions such as
    ``F.current_timestamp()``.
    """
    schema = as_schema(schema).toNullable()
    if not rows:
        return create_empty_df(spark, schema)
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.range(0, 1, numPartitions=1).select(F.inline(F.array(*structs)))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them. A null in a non-nullable column fails the job."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        if field.nullable and source_types.get(field.name) == field.dataType:
            return quote_identifier(field.name)
        value = F.col(quote_identifier(field.name)).cast(field.dataType)
        if not field.nullable:
            null_error = F.raise_error(f"required column {field.name} is null")
            value = F.when(value.isNull(), null_error).otherwise(value)
        return value.alias(field.name)

    return df.select(*map(conform_column, schema))
