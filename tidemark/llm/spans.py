"""Utilities for detecting, masking and formatting text spans."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import column, apply_text_udf

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, score: double>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A code point range ``[start, end)`` in a text, with a confidence score from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


class Finder(Protocol):
    """Detector for one kind of span.

    ``hint`` is an RE2 pattern that must match somewhere in every text containing such a span. It is used as a
    vectorized prefilter on each batch, and only matching texts are passed to ``find``.
    """

    hint: str

    def find(self, text: str) -> Iterable[Span]: ...


def spans_column(docs: DataFrame, text: str, finders: Sequence[Finder]) -> Column:
    """Return a column of the spans detected in each text, ordered by finder and then by position."""
    return apply_text_udf(
        docs,
        text,
        lambda texts: pa.array(_find_all(texts, finders), _ARROW_SPANS_TYPE),
        _SPANS_TYPE,
    )


def masked_column(docs: DataFrame, text: str, finders: Sequence[Finder]) -> Column:
    """Return the text column with detected spans masked. Only modified texts are sent back to the JVM."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, _find_all(texts, finders), strict=True)
        return pa.array(
            [
                mask_spans(value.as_py(), spans) if spans else None
                for value, spans in pairs
            ],
            pa.string(),
        )

    return F.coalesce(apply_text_udf(docs, text, mask_batch, "string"), column(text))


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace spans with ``[KIND]``. Overlapping spans are merged and labeled by the earliest, then longest, span."""
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def filter_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over the row index and value of each text that matches an RE2 pattern."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist(), strict=True)


def _find_all(texts: pa.Array, finders: Sequence[Finder]) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for finder in finders:
        for row_idx, text in iter_matching_texts(texts, finder.hint):
            spans_by_row[row_idx].extend(finder.find(text))
    return spans_by_row
