"""Language identification with one Bloom filter of character n-grams per language.

The filters are bit-sliced: they share their hash functions, and each slot holds one bit per language. An n-gram lookup
therefore costs three reads per eight languages and returns a bitmask of the languages that contain it.
Each text is assigned the language with the most hits, after correcting for each filter's false positive rate.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import deterministic_uniform
from tidemark.llm.batches import (
    column,
    map_batches,
    lengths_to_offsets,
    apply_text_udf,
    text_or_empty,
    slice_by_text_bytes,
    with_struct_fields,
)
from tidemark.session import cached

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# The filters use 1 MB per eight languages, so this caps the broadcast at 32 MB.
MAX_LANGUAGES = 256
_SLOT_BITS = 20
_SLOTS = 1 << _SLOT_BITS

# Bit offsets of the three slot indices within an n-gram's 64-bit hash.
_SLOT_SHIFTS = (44, 24, 4)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WINDOW_CHARACTERS = 1 << 15
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``n % 8`` of ``masks[n // 8, slot]`` stores that slot for ``languages[n]``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def coverage(self, texts: list[str]) -> np.ndarray:
        """Estimate the fraction of each text's n-grams in each language's profile, corrected for false positives."""
        mask_counts = np.zeros((len(texts), len(self.masks), 256))
        for row_indices, ngrams in _hash_ngrams(texts):
            slots = [(ngrams >> shift) & (_SLOTS - 1) for shift in _SLOT_SHIFTS]
            first_row = row_indices[0]
            num_rows = row_indices[-1] - row_indices[0] + 1
            bin_offsets = (row_indices - first_row) << 8
            for group, masks in enumerate(self.masks):
                hit_masks = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                counts = np.bincount(bin_offsets + hit_masks, minlength=256 * num_rows)
                mask_counts[first_row : first_row + num_rows, group] += counts.reshape(
                    num_rows, 256
                )
        hit_counts = (mask_counts @ _BITS_OF_BYTE).reshape(len(texts), -1)[
            :, : len(self.languages)
        ]
        hit_rates = hit_counts / np.maximum(
            mask_counts[:, 0].sum(axis=1, keepdims=True), 1
        )
        return np.clip(
            (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates),
            0,
            1,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        values = texts.to_pylist()
        valid_rows = [
            row for row, text in enumerate(values) if any(map(str.isalpha, text))
        ]
        if valid_rows and self.languages:
            coverage = self.coverage([values[row] for row in valid_rows])
            predictions[valid_rows] = np.array(self.languages, object)[
                coverage.argmax(axis=1)
            ]
            scores[valid_rows] = coverage.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )


def train_language_filters(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    texts_per_language: int = 5_000,
    min_frequency: float = 2e-6,
    min_relative_frequency: float = 0.25,
) -> LanguageFilters:
    """Build the filters from a deterministic sample of about ``texts_per_language`` distinct texts per language.

    An n-gram is included in a language's profile if its frequency there is at least ``min_frequency`` and at least
    ``min_relative_frequency`` times its highest frequency in any language. The first threshold bounds the filter's
    fill ratio. The second excludes n-grams from quotations and mislabelled texts, which would otherwise eventually
    put every n-gram in every profile. Rows with a null text or language are ignored.
    """
    examples = labelled.filter(
        column(text).isNotNull() & column(language).isNotNull()
    ).select(
        column(language).cast("string").alias("name"), text_or_empty(text).alias("text")
    )
    language_counts = (
        examples.groupBy("name")
        .count()
        .orderBy(F.desc("count"), "name")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"column {language} names more than {MAX_LANGUAGES} languages")
    languages = tuple(name for name, _ in language_counts)
    filters = np.zeros((len(languages), _SLOTS // 64), "<i8")
    if languages:
        language_index = (
            F.array_position(F.lit(list(languages)), F.col("name")).cast("int") - 1
        )
        sampling_rate = F.lit(
            [texts_per_language / count for _, count in language_counts]
        )[language_index]
        sample = examples.filter(
            deterministic_uniform("text", 0, "language sample") < sampling_rate
        )
        sample = sample.select(language_index.alias("language"), "text").distinct()
        counts = map_batches(
            sample, _count_ngrams, "language long, ngram long, uses long"
        )
        with cached(
            counts.groupBy("language", "ngram").agg(F.sum("uses").alias("uses"))
        ) as counts:
            filter_words = _build_bloom_filter_words(
                _build_language_profiles(
                    counts, len(languages), min_frequency, min_relative_frequency
                )
            ).toArrow()
        filters[
            filter_words["language"].to_numpy(), filter_words["word"].to_numpy()
        ] = filter_words["bits"].to_numpy()
    return _bit_slice_filters(languages, filters)


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams in the predicted language's profile.

    Prose in a trained language scores near 1; mixed-language text, gibberish and unseen languages score lower. Texts
    that are null or have no letters get ``und`` with score 0, as do all texts if no languages were trained. Ties are
    broken by most training rows, then by language name. All rows are preserved, including duplicates, and existing
    columns with these names are overwritten. Does not shuffle.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    prediction = apply_text_udf(
        docs,
        text,
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, prediction, "lang_pred", "score")


def _build_language_profiles(
    counts: DataFrame,
    num_languages: int,
    min_frequency: float,
    min_relative_frequency: float,
) -> DataFrame:
    """Return the n-grams that meet both frequency thresholds for each language."""
    totals = dict(counts.groupBy("language").sum("uses").collect())
    frequency = (
        F.col("uses")
        / F.lit([float(totals.get(i, 1)) for i in range(num_languages)])[
            F.col("language")
        ]
    )
    max_frequency = F.max(frequency).over(Window.partitionBy("ngram"))
    threshold = F.greatest(F.lit(min_frequency), min_relative_frequency * max_frequency)
    return counts.withColumn("contained", frequency >= threshold).filter("contained")


def _build_bloom_filter_words(profiles: DataFrame) -> DataFrame:
    """Return the non-zero 64-bit words of each language's Bloom filter."""
    slots = F.array(
        *(F.shiftright("ngram", shift).bitwiseAND(_SLOTS - 1) for shift in _SLOT_SHIFTS)
    )
    return (
        profiles.select("language", F.explode(slots).alias("slot"))
        .groupBy("language", F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(slot % 64))")).alias("bits"))
    )


def _bit_slice_filters(
    languages: tuple[str, ...], filters: np.ndarray
) -> LanguageFilters:
    masks = np.zeros((-(-len(languages) // 8), _SLOTS), np.uint8)
    for language_index, words in enumerate(filters):
        masks[language_index // 8] |= (
            np.unpackbits(words.view(np.uint8), bitorder="little") << language_index % 8
        )
    fill_ratios = np.bitwise_count(filters.view(np.uint64)).sum(axis=1) / (_SLOTS + 1)
    return LanguageFilters(languages, masks, fill_ratios ** len(_SLOT_SHIFTS))


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[dict]:
    for language in pc.unique(batch["language"]).to_pylist():
        texts = batch["text"].filter(pc.equal(batch["language"], language))
        for chunk in slice_by_text_bytes(texts):
            partial_counts = [
                np.unique(ngrams, return_counts=True)
                for _, ngrams in _hash_ngrams(texts[chunk].to_pylist())
            ]
            if partial_counts:
                ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
                ngrams, inverse = np.unique(ngrams, return_inverse=True)
                counts = np.bincount(inverse, counts).astype(np.int64)
                yield {
                    "language": np.full(len(ngrams), language),
                    "ngram": ngrams,
                    "uses": counts,
                }


def _hash_ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the source row indices and hashes of each word's character n-grams, one window at a time.

    Words are lowercased and padded with a space on each side so that n-grams distinguish prefixes and suffixes.
    """
    joined = "".join(f" {text} " for text in texts)
    text_offsets = lengths_to_offsets([len(text) + 2 for text in texts])
    for start in range(0, len(joined), _WINDOW_CHARACTERS):
        size = min(_WINDOW_CHARACTERS, len(joined) - start)
        window = joined[start : start + size + MAX_NGRAM_LENGTH].ljust(
            size + MAX_NGRAM_LENGTH
        )
        letters = _build_lowercase_table().take(
            np.frombuffer(window.encode("utf-32-le"), "<u4")
        )
        is_letter = letters != 0
        row_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.clip(text_offsets, start, start + size))
        )
        hashes = np.ones(size, np.uint64)
        inside_word = np.ones(size, bool)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ (hashes >> np.uint64(29))) + letters[offset : offset + size]
            ) * _MULTIPLIER
            if offset >= 2:
                inside_word &= is_letter[offset - 1 : offset - 1 + size]
            valid_starts = np.flatnonzero(
                inside_word
                if offset >= 2
                else is_letter[:size] | is_letter[offset : offset + size]
            )
            if len(valid_starts):
                yield row_indices.take(valid_starts), hashes.take(valid_starts).view(
                    np.int64
                )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and combining marks to lowercase and everything else to 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ),
        np.uint32,
    )
