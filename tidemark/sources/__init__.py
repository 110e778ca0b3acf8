"""Data sources for syncs."""

from tidemark.sources.base import Source
from tidemark.sources.recorded import RecordedSource, SequencedSource
from tidemark.sources.tables import CatalogSource, LakeSource, ParquetSource

__all__ = [
    "CatalogSource",
    "LakeSource",
    "ParquetSource",
    "RecordedSource",
    "SequencedSource",
    "Source",
]
