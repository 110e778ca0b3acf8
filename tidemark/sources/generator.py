"""Distributed generation of synthetic transactions for load tests of any size."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import deterministic_uniform
from tidemark.functions.times import MICROSECOND, to_micros
from tidemark.schemas import AMOUNT_TYPE, POSTED

# Possible values and their probabilities in the generated transactions.
MERCHANTS = tuple(f"merchant_{number}" for number in range(1, 21))
CATEGORIES = tuple(f"category_{number}" for number in range(1, 9))
COUNTRIES = tuple(f"country_{number}" for number in range(1, 9))
FOREIGN_CURRENCIES = ("EUR", "GBP", "JPY", "CAD")
USD_SHARE = 0.95
POSTED_SHARE, REVERSED_SHARE = 0.97, 0.0003
LOWEST_CENTS, HIGHEST_CENTS = 10_00, 500_00

_ROWS_PER_TASK = 5_000_000


def random_transactions(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    end: datetime,
    *,
    span: timedelta = timedelta(days=365),
    customers: int = 10,
    merchants: Sequence[str] = MERCHANTS,
    categories: Sequence[str] = CATEGORIES,
    countries: Sequence[str] = COUNTRIES,
) -> DataFrame:
    """Generate ``num_rows`` transactions with IDs from 1, uniformly distributed over the ``span`` ending at ``end``.

    Values are derived deterministically from the seed and row ID, so the same seed produces the same
    rows on any cluster and across task retries. List values are sampled by rounding a uniform value
    to the nearest index, so the first and last entries have half the weight of the others.
    """

    def uniform(salt: str) -> Column:
        return deterministic_uniform("id", seed, salt)

    def random_int(salt: str, min_value: int, max_value: int) -> Column:
        return F.rint(uniform(salt) * (max_value - min_value)).cast("long") + min_value

    def random_choice(salt: str, values: Sequence[str]) -> Column:
        return F.element_at(
            F.lit(list(values)), random_int(salt, 1, len(values)).cast("int")
        )

    currency = F.when(uniform("domestic") < USD_SHARE, "USD").otherwise(
        random_choice("currency", FOREIGN_CURRENCIES)
    )
    status_rand = uniform("status")
    status = (
        F.when(status_rand < POSTED_SHARE, POSTED)
        .when(status_rand < 1 - REVERSED_SHARE, "PENDING")
        .otherwise("REVERSED")
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).select(
        F.col("id").alias("txn_id"),
        random_int("customer", 1, customers).alias("customer_id"),
        random_choice("merchant", merchants).alias("merchant"),
        random_choice("category", categories).alias("category"),
        (random_int("amount", LOWEST_CENTS, HIGHEST_CENTS) / 100)
        .cast(AMOUNT_TYPE)
        .alias("amount_usd"),
        currency.alias("currency"),
        random_choice("country", countries).alias("country"),
        F.timestamp_micros(
            to_micros(end) - random_int("age", 0, span // MICROSECOND)
        ).alias("txn_ts"),
        status.alias("status"),
    )
