"""Detect secrets in text using known patterns and statistical randomness tests.

A large corpus contains so many long words and identifiers that some pass any fixed test by chance. Thresholds are
therefore fitted on the whole corpus with the Benjamini-Hochberg procedure, which controls the false discovery rate.
Each encoding and length class gets its own threshold, so that large numbers of short identifiers neither hide long
keys nor become false positives under a threshold that those keys have relaxed.

The texts are scanned twice, and only a histogram of a few thousand bins is shuffled.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, text_or_empty, slice_by_text_bytes
from tidemark.llm.randomness import compute_key_p_value, infer_encoding
from tidemark.llm.spans import (
    Finder,
    Span,
    masked_column,
    spans_column,
    iter_matching_texts,
)

FALSE_DISCOVERY_RATE = 0.01

# The tests cannot distinguish keys from words below 20 characters.
_TOKEN = r"[A-Za-z0-9+/_-]{20,}"

# P-values are rounded up to 10 ** (-level / 10), which keeps the histogram small and preserves FDR control.
_LEVELS_PER_DECADE = 10
_MAX_LEVEL = 200


@dataclass(frozen=True)
class SecretPattern:
    """Detects a known secret format: leftmost, non-overlapping matches whose ``value`` group meets ``min_length``."""

    kind: str
    pattern: str
    hint: str
    min_length: int

    def find(self, text: str) -> Iterator[Span]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match["value"]) >= self.min_length:
                yield Span(self.kind, *match.span(), 1.0)


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT, hint=_ASSIGNMENT, min_length=12),
    SecretPattern("access", r"(?P<value>AKIA[A-Z0-9]+)", hint="AKIA", min_length=18),
    SecretPattern(
        "hex", r"(?P<value>[0-9a-f]{16,})", hint="[0-9a-f]{16}", min_length=16
    ),
)


class Stratum(NamedTuple):
    """A group of tokens that share a threshold. Length classes are logarithmic, with two per doubling of length."""

    encoding: str
    length_class: int


@dataclass(frozen=True)
class RandomTokenDetector:
    """Detects tokens whose p-value level meets the threshold for their stratum."""

    levels_needed: Mapping[Stratum, int]
    hint: str = _TOKEN

    def find(self, text: str) -> Iterator[Span]:
        for span, stratum, level in _score_tokens(text):
            if level >= self.levels_needed.get(stratum, math.inf):
                yield span


def find_secrets(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Add a ``spans`` column with the kind, start, end and score of each secret.

    Spans are sorted by start and then in ``SECRET_PATTERNS`` order. Tokens flagged by the randomness tests have kind
    ``random`` and score ``1 - p_value``; the tests cannot distinguish keys from checksums. Offsets are in code points,
    and spans of different kinds may overlap. Texts are scanned in full; null and empty texts have no spans. All rows
    are kept and counted, including duplicates, and an existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans",
        _sort_by_start(
            spans_column(docs, text, _build_finders(docs, text, false_discovery_rate))
        ),
    )


def mask_secrets(
    docs: DataFrame,
    text: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with masks such as ``[RANDOM]``. Null text stays null."""
    return docs.withColumn(
        text,
        masked_column(docs, text, _build_finders(docs, text, false_discovery_rate)),
    )


def fit_thresholds(
    docs: DataFrame, text: str, false_discovery_rate: float
) -> RandomTokenDetector:
    """Score every token in the corpus and fit a threshold for each stratum from its p-values."""
    if not 0 < false_discovery_rate < 1:
        raise ValueError("false_discovery_rate must lie between 0 and 1")
    counts_df = map_batches(
        docs.select(text_or_empty(text).alias("text")),
        _count_levels,
        "encoding string, length_class long, level long, tokens long",
    )
    histograms = defaultdict(dict)
    for *stratum, level, token_count in (
        counts_df.groupBy(*Stratum._fields, "level").sum("tokens").collect()
    ):
        histograms[Stratum(*stratum)][level] = token_count
    return RandomTokenDetector(
        {
            key: benjamini_hochberg_threshold(counts, false_discovery_rate)
            for key, counts in histograms.items()
        }
    )


def benjamini_hochberg_threshold(
    counts_by_level: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the level of the largest p-value satisfying ``p <= false_discovery_rate * rank / total``."""
    levels = sorted(counts_by_level, reverse=True)
    ranks = list(accumulate(counts_by_level[level] for level in levels))
    significant_levels = (
        level
        for level, rank in zip(levels, ranks, strict=True)
        if 10 ** (-level / _LEVELS_PER_DECADE)
        <= false_discovery_rate * rank / ranks[-1]
    )
    return min(significant_levels, default=_MAX_LEVEL + 1)


def _build_finders(
    docs: DataFrame, text: str, false_discovery_rate: float
) -> list[Finder]:
    return [*SECRET_PATTERNS, fit_thresholds(docs, text, false_discovery_rate)]


def _score_tokens(text: str) -> Iterator[tuple[Span, Stratum, int]]:
    for match in re.finditer(_TOKEN, text):
        if encoding := infer_encoding(match[0]):
            p_value = compute_key_p_value(match[0], encoding)
            level = (
                min(int(-_LEVELS_PER_DECADE * math.log10(p_value)), _MAX_LEVEL)
                if p_value
                else _MAX_LEVEL
            )
            stratum = Stratum(encoding.name, int(2 * math.log2(len(match[0]))))
            yield Span("random", *match.span(), 1 - p_value), stratum, level


def _count_levels(batch: pa.RecordBatch) -> Iterator[dict]:
    counts = Counter(
        (*stratum, level)
        for batch_slice in slice_by_text_bytes(batch["text"])
        for _, text in iter_matching_texts(batch["text"][batch_slice], _TOKEN)
        for _, stratum, level in _score_tokens(text)
    )
    if counts:
        encodings, length_classes, levels = map(list, zip(*counts, strict=True))
        yield {
            "encoding": encodings,
            "length_class": length_classes,
            "level": levels,
            "tokens": list(counts.values()),
        }


def _sort_by_start(spans: Column) -> Column:
    keyed = F.transform(
        spans,
        lambda span, i: F.struct(
            span["start"].alias("start"), i.alias("n"), span.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]
