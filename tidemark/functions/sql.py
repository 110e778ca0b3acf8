"""Run user-supplied SQL with bound parameters and DataFrame placeholders."""

import re
from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.times import to_micros
from tidemark.storage import unique_name

# Matches string literals, quoted identifiers and comments, where placeholders must not be substituted.
_QUOTED_OR_COMMENT_PATTERN = (
    r"""\br'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
)


def to_sql_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal, or NULL for None."""
    return (
        "NULL"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def run_sql(
    spark: SparkSession,
    text: str,
    args: Mapping[str, object],
    relations: Mapping[str, DataFrame],
) -> DataFrame:
    """Run ``text`` with ``:name`` parameters, resolving each key of ``relations`` to its DataFrame.

    ``datetime`` arguments are bound as epoch microseconds, with naive values treated as UTC. Spark would otherwise
    bind them as session-local time, which can be an hour off when daylight saving time ends.
    """
    timestamp_args = {
        name: to_micros(value)
        for name, value in args.items()
        if isinstance(value, datetime)
    }
    replacements = {
        f":{name.lower()}": f"timestamp_micros(:{name})" for name in timestamp_args
    }
    with ExitStack() as stack:
        for placeholder, df in relations.items():
            replacements[placeholder.lower()] = view_name = unique_name("relation")
            df.createTempView(view_name)
            stack.callback(spark.catalog.dropTempView, view_name)
        if replacements:
            pattern = rf"(?is){_QUOTED_OR_COMMENT_PATTERN}|(?<![\w:.])(?P<name>{'|'.join(map(re.escape, replacements))})(?!\w)"
            text = re.sub(
                pattern,
                lambda match: (
                    replacements[match[0].lower()] if match["name"] else match[0]
                ),
                text,
            )
        return spark.sql(text, {**args, **timestamp_args})
