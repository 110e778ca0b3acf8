"""Parquet tables with atomic writes, and read-only links to them."""

from tidemark.lake.catalog import Lake
from tidemark.lake.link import Link
from tidemark.lake.snapshot import Snapshot
from tidemark.lake.table import LakeTable, StagedWrite, Step

__all__ = ["Lake", "LakeTable", "Link", "Snapshot", "StagedWrite", "Step"]
