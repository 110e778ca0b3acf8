"""Materialized aggregates that are maintained incrementally."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.frames import create_empty_df
from tidemark.functions.numbers import to_money
from tidemark.functions.times import utc_date
from tidemark.lake import Lake, LakeTable, Step
from tidemark.operators.reports import filter_posted

# After this many updates, the stored deltas are compacted into one row per group.
FOLD_AFTER_UPDATES = 24


@dataclass(frozen=True)
class Summary:
    """An aggregation that can be computed by merging partial aggregates.

    Attributes:
        keys: the grouping columns in the output of ``tally``.
        tally: computes partial aggregates (counts and sums) from input rows.
        present: converts the merged aggregates into the final report.
        maxima: aggregate columns that are merged with max instead of sum. A summary with any such
            columns does not support retracting rows.
    """

    keys: Sequence[str]
    tally: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame]
    maxima: Sequence[str] = ()


@dataclass(frozen=True)
class StoredSummary:
    """A :class:`Summary` materialized in a lake table.

    An update appends a delta row for each affected group only, so its cost scales with the size
    of the input batch rather than the size of the summary.
    """

    table: LakeTable
    summary: Summary

    @classmethod
    def open(
        cls, lake: Lake, name: str, summary: Summary, row_schema: StructType
    ) -> Self:
        """Open the named summary table for input rows with ``row_schema``, creating an empty one if needed."""
        return cls(
            lake.open_table(
                name,
                summary.tally(
                    create_empty_df(lake.spark, row_schema)
                ).schema.toNullable(),
            ),
            summary,
        )

    @classmethod
    def of(cls, lake: Lake, name: str, summary: Summary, df: DataFrame) -> Self:
        """Aggregate ``df`` and store the result, overwriting any existing table with this name."""
        return cls(lake.store(name, summary.tally(df)), summary)

    def read(self) -> DataFrame:
        """Return the final report, excluding groups whose rows have all been retracted."""
        return self.summary.present(self._combined(self.table.read()))

    def update(
        self,
        added: DataFrame,
        removed: DataFrame | None = None,
        step: Step | None = None,
    ) -> None:
        """Update the aggregates by accumulating ``added`` rows and retracting ``removed`` rows.

        Pass this method as a merge's ``on_change`` callback to track its changes. Using the same
        ``step`` for both makes retries idempotent.
        """
        deltas = self.summary.tally(added)
        if removed is not None:
            if self.summary.maxima:
                raise ValueError("a summary with maxima cannot take rows back")
            removed_totals = self.summary.tally(removed)
            negated = removed_totals.withColumns(
                {name: -removed_totals[name] for name in self._sums(removed_totals)}
            )
            deltas = self._combined(deltas.unionByName(negated))
        self.table.append(deltas, step)
        snapshot = self.table.snapshot()
        if sum(len(batch.writes) for batch in snapshot.batches) > FOLD_AFTER_UPDATES:
            self.table.commit(
                self.table.stage(self._combined(snapshot.read()), replacing=snapshot)
            )

    def _sums(self, partial_aggs: DataFrame) -> list[str]:
        return [
            name
            for name in partial_aggs.columns
            if name not in (*self.summary.keys, *self.summary.maxima)
        ]

    def _combined(self, partial_aggs: DataFrame) -> DataFrame:
        sum_columns = self._sums(partial_aggs)
        combined = partial_aggs.groupBy(*self.summary.keys).agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            *(F.max(name).alias(name) for name in self.summary.maxima),
        )
        return combined.filter(reduce(or_, (F.col(name) != 0 for name in sum_columns)))


def _aggregate_spend(txns: DataFrame, group_key: Column | str) -> DataFrame:
    """Aggregate transaction counts and spend by ``group_key``.

    Non-null amounts are also counted, to distinguish a zero total from a group with no remaining amounts.
    """
    return txns.groupBy(group_key).agg(
        F.count("*").alias("txns"),
        F.count("txn_id").alias("num_txns"),
        F.count("amount_usd").alias("amounts"),
        F.sum("amount_usd").alias("usd"),
    )


def _total(name: str) -> Column:
    return to_money(F.when(F.col("amounts") > 0, F.zeroifnull("usd"))).alias(name)


DAILY_VOLUME = Summary(
    keys=["txn_date"],
    tally=lambda txns: _aggregate_spend(
        txns, utc_date("txn_ts").alias("txn_date")
    ).drop("num_txns"),
    present=lambda totals: totals.select("txn_date", "txns", _total("gross_usd")),
)

CUSTOMER_SPEND = Summary(
    keys=["customer_id"],
    tally=lambda txns: _aggregate_spend(
        filter_posted(txns).filter(F.isnotnull("customer_id")), "customer_id"
    ),
    present=lambda totals: totals.select(
        "customer_id", "num_txns", _total("lifetime_txn_usd")
    ),
)
