"""Predefined jobs for the shop tables, built on the rest of the library.

A job is a function that takes a SparkSession and the input table directory, and returns a DataFrame.
Jobs that persist their output also accept ``lake_dir``; if it is omitted, they write to a temporary lake.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tidemark.plans import audits, changes, reports, store, streams, syncs

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (reports, syncs, changes, store, audits, streams)
    for name in package.__all__
}
