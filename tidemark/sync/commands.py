"""User-defined transformations, applied to each range instead of a plain copy.

A command returns the rows to write and must have no side effects, since a retry runs it again.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from pkgutil import resolve_name
from typing import Self

from pyspark.sql import DataFrame

from tidemark.functions.sql import run_sql
from tidemark.settings import Setting
from tidemark.sources import Source

# A range bound: a timestamp, or an integer if the sync has an integer cursor column.
Bound = datetime | int


@dataclass(frozen=True)
class SqlCommand(Setting):
    """A SQL query in which ``{source}`` refers to the range's rows and ``:lo`` and ``:hi`` to its bounds.

    Each entry in ``tables`` adds a ``{name}`` placeholder that the query can join. Other braces are not
    substituted. Time bounds are passed as timestamps.
    """

    text: str
    tables: dict[str, Source] = field(default_factory=dict)

    def __str__(self) -> str:
        return self.text

    def apply(self, df: DataFrame, lo: Bound, hi: Bound) -> DataFrame:
        spark = df.sparkSession
        tables = {
            f"{{{name}}}": table.read(spark) for name, table in self.tables.items()
        }
        return run_sql(
            spark, self.text, {"lo": lo, "hi": hi}, {"{source}": df} | tables
        )


@dataclass(frozen=True)
class FunctionCommand(Setting):
    """A function ``(df, lo, hi) -> DataFrame``, referenced as ``package.module:function``.

    Every run imports it by that name, so anyone with write access to the lake's sync definitions can
    execute code with the sync's privileges.
    """

    function: str

    @classmethod
    def of(cls, function: Callable[[DataFrame, Bound, Bound], DataFrame]) -> Self:
        if "<" in function.__qualname__:
            raise ValueError(
                "a command must be a module-level function, so that a later run can import it"
            )
        return cls(f"{function.__module__}:{function.__qualname__}")

    def __str__(self) -> str:
        return self.function

    def apply(self, df: DataFrame, lo: Bound, hi: Bound) -> DataFrame:
        return df.transform(resolve_name(self.function), lo, hi)
