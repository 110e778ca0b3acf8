"""Sync operational tables to a data lake and report on them with PySpark."""

from tidemark.lake import Lake, LakeTable, Link
from tidemark.session import build_session
from tidemark.sources import CatalogSource, LakeSource, ParquetSource, RecordedSource
from tidemark.sync import (
    FunctionCommand,
    InCatalog,
    MergeOn,
    RecentDays,
    RisingSequence,
    SqlCommand,
    Sync,
    Syncs,
    TimeWindows,
)

__all__ = [
    "CatalogSource",
    "FunctionCommand",
    "InCatalog",
    "Lake",
    "LakeSource",
    "LakeTable",
    "Link",
    "MergeOn",
    "ParquetSource",
    "RecentDays",
    "RecordedSource",
    "RisingSequence",
    "SqlCommand",
    "Sync",
    "Syncs",
    "TimeWindows",
    "build_session",
]
