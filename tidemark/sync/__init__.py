"""Declarative incremental syncs that backfill history and then process each new range exactly once."""

from tidemark.sync.catalog_table import InCatalog
from tidemark.sync.commands import FunctionCommand, SqlCommand
from tidemark.sync.control import Run
from tidemark.sync.cursors import RecentDays, RisingSequence, TimeWindows
from tidemark.sync.definition import MergeOn, Sync
from tidemark.sync.runner import StagedRun, Syncs

__all__ = [
    "FunctionCommand",
    "InCatalog",
    "MergeOn",
    "RecentDays",
    "RisingSequence",
    "Run",
    "SqlCommand",
    "StagedRun",
    "Sync",
    "Syncs",
    "TimeWindows",
]
