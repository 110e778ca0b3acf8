"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path
from string import ascii_letters, punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import (
    column,
    concatenated_ranges,
    lengths_to_offsets,
    prepare_workers,
    text_or_empty,
    slice_by_text_bytes,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Each slice requires a scan of the word cache, so slices are larger here than elsewhere.
_SLICE_BYTES = 6 << 20
_CALL_BYTES = 32 << 10
_JOINED_BYTES = 8 << 10
_SEPARATOR = "~"
_GATHER_WORDS = 1 << 16
_HASH_BITS = 22
_PROBE_TEXT = " It's.  12,5 é\n\nand\tso,\r\x0b\x0c'll (on)!! U.S. e.g., x... "

# Tokenizer steps that transform each Latin, Greek or Cyrillic letter independently and never split a run of letters.
_CHARWISE_STEPS = ("NFC", "Lowercase", "Whitespace", "WhitespaceSplit", "ByteLevel")
_CHARWISE_PATTERNS = (
    r"\s+",
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
)
_LETTERS = list(filter(str.isalpha, map(chr, range(0x530))))


class Encoder:
    """Caching encoder that produces the exact ids of a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer drops whitespace and splits words from punctuation, a word's ids are context-independent.
    Each distinct word is then encoded only once, and up to ``remembered_words`` words are cached for later texts.
    If it also normalizes letters independently, alphabetic words are passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str, remembered_words: int = 1_000_000):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._hashes = np.empty(0, np.uint32)
        self._idle = np.empty(0, np.int32)
        self._separator_ids, _ = self._encode_each(pa.array([_SEPARATOR]))
        self._spellings = _build_normalization_map(
            self._tokenizer, json.loads(definition)
        )
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        split_chars = (
            char for char in punctuation if self._spellings and char not in added_chars
        )
        self._marks = ".," + "".join(
            char
            for char in split_chars
            if self._can_split(f"so{char}s IT{char * 2}", char)
        )
        self.by_word = self._can_split(_PROBE_TEXT, self._marks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        if not self.by_word:
            return self._encode_each(texts)
        word_lists = _split_words(texts, self._marks)
        dict_array = word_lists.flatten().dictionary_encode()
        indices = dict_array.indices
        word_tokens = self._look_up(dict_array.dictionary)
        parts = (
            indices[start : start + _GATHER_WORDS]
            for start in range(0, len(indices), _GATHER_WORDS)
        )
        ids = np.concatenate(
            [
                np.empty(0, "<u4"),
                *(word_tokens.take(part).flatten().to_numpy() for part in parts),
            ]
        )
        lengths = word_tokens.value_lengths().take(indices).to_numpy()
        self._forget_idle_words()
        return ids, np.diff(lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()])

    def _can_split(self, text: str, chars: str) -> bool:
        texts = pa.array([text])
        return np.array_equal(
            self._encode_each(texts)[0],
            self._encode_each(_split_words(texts, chars).flatten())[0],
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, "<u4")], []
        for part in slice_by_text_bytes(texts, _CALL_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[part].to_pylist(), add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(ids), np.array(lengths, np.int64)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as one delimited string for speed, or individually if the separator is ambiguous."""
        ids, _ = self._encode_each(
            pc.binary_join(
                pa.ListArray.from_arrays([0, len(words)], words), f" {_SEPARATOR} "
            )
        )
        separator_idx = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(self._separator_ids) != 1 or len(separator_idx) != len(words) - 1:
            return self._encode_each(words)
        return (
            np.delete(ids, separator_idx),
            np.diff(separator_idx, prepend=-1, append=len(ids)) - 1,
        )

    def _encode_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words directly with the model, which is 3x faster than the full tokenizer pipeline."""
        normalized = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spellings)
            .split(" ")
        )
        tokens = list(map(self._tokenizer.model.tokenize, normalized))
        ids = np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), "<u4")
        return ids, np.fromiter(map(len, tokens), np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding and caching any cache misses."""
        hashes = _short_hashes(words)
        hash_filter = np.zeros(1 << _HASH_BITS, bool)
        hash_filter[hashes] = True
        candidates = np.flatnonzero(hash_filter[self._hashes])
        # Build the hash table on the input words (the smaller side) and probe it with the cached words.
        matches = pc.index_in(self._words.take(candidates), value_set=words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = candidates[
            matches.is_valid().to_numpy(zero_copy_only=False)
        ]
        misses = np.flatnonzero(cache_idx < 0)
        is_alpha = self._are_letters(words.take(misses))
        ids = [self._ids]
        for mask, encode in (
            (is_alpha, self._encode_letters),
            (~is_alpha, self._encode_words),
        ):
            new_words = words.take(misses[mask])
            encoded = (
                encode(new_words[part])
                for part in slice_by_text_bytes(new_words, _JOINED_BYTES)
            )
            ids += [
                pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)
                for values, lengths in encoded
            ]
        misses = np.concatenate([misses[is_alpha], misses[~is_alpha]])
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words.take(misses)]
        ), pa.concat_arrays(ids)
        self._hashes, self._idle = np.append(self._hashes, hashes[misses]), np.pad(
            self._idle + 1, (0, len(misses))
        )
        self._idle[cache_idx] = 0
        return self._ids.take(cache_idx)

    def _are_letters(self, words: pa.Array) -> np.ndarray:
        if not self._spellings:
            return np.zeros(len(words), bool)
        letters = "".join(map(chr, self._spellings))
        return pc.match_substring_regex(words, f"^[{letters}]+$").to_numpy(
            zero_copy_only=False
        )

    def _forget_idle_words(self) -> None:
        if len(self._words) > self._remembered_words:
            keep_mask = np.zeros(len(self._words), bool)
            keep_mask[
                np.argsort(self._idle, kind="stable")[: self._remembered_words * 3 // 4]
            ] = True
            self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
                keep_mask
            )
            self._hashes, self._idle = self._hashes[keep_mask], self._idle[keep_mask]


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from a local file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")


def narrowest_id_type(definition: str, *extra_ids: int) -> str:
    """Return the little-endian NumPy dtype (16 or 32 bits) that fits all vocabulary ids and ``extra_ids``."""
    max_id = max([*Tokenizer.from_str(definition).get_vocab().values(), *extra_ids])
    return "<u2" if max_id < 1 << 16 else "<u4"


def tokenize_and_chunk(
    docs: DataFrame,
    key: str,
    text: str,
    definition: str,
    max_length: int,
    end_id: int,
    id_type: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split rows longer than ``max_length`` into chunks without truncation.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (over little-endian 32-bit ids) and
    ``spread``, a hash that distributes chunks evenly even when a row is heavily duplicated. If ``id_type`` is set,
    ``ids`` is also returned as bytes. Null text is treated as empty and produces one chunk of length 1.
    """
    if max_length < 1:
        raise ValueError("a sequence must hold at least one token")
    prepare_workers(docs.sparkSession)
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _get_cached_encoder(definition_bc.value)
        key_counts = Counter()
        for batch in batches:
            for part in slice_by_text_bytes(batch["text"], _SLICE_BYTES):
                rows = batch[part]
                row_idx, chunks = _chunk_token_ids(
                    *encoder.encode(rows["text"]), max_length, end_id, id_type
                )
                salts = _assign_salts(rows["key_hash"].to_pylist(), key_counts)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(row_idx),
                        "salt": salts[row_idx],
                        **chunks,
                    }
                )

    texts_df = docs.select(
        column(key).alias("doc_id"),
        F.xxhash64(column(key)).alias("key_hash"),
        text_or_empty(text).alias("text"),
    )
    schema = f"doc_id {texts_df.dtypes[0][1]}, salt long, piece int, start long, length long, ids_crc32 long"
    chunks_df = texts_df.mapInArrow(
        tokenize_partition, schema + (", ids binary" if id_type else "")
    )
    return chunks_df.withColumn(
        "spread", F.xxhash64("doc_id", "piece", "ids_crc32", "salt")
    ).drop("salt")


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process so that its word cache is reused across tasks."""
    return Encoder(definition)


def _build_normalization_map(tokenizer: Tokenizer, definition: dict) -> dict[int, str]:
    """Map each letter's code point to its normalized model input. Empty if normalization may depend on context."""

    def is_charwise(step: dict) -> bool:
        if step["type"] == "Sequence":
            return all(
                map(is_charwise, step.get("normalizers", step.get("pretokenizers")))
            )
        return (
            step["type"] in _CHARWISE_STEPS
            or step.get("pattern", {}).get("Regex") in _CHARWISE_PATTERNS
        )

    def pre_tokenize(word: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(word)
            if definition.get("normalizer")
            else word
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    steps = filter(None, map(definition.get, ("normalizer", "pre_tokenizer")))
    boundary_chars = {
        token.content[i]
        for token in tokenizer.get_added_tokens_decoder().values()
        for i in (0, -1)
    }
    if not (
        definition.get("pre_tokenizer")
        and all(map(is_charwise, steps))
        and boundary_chars <= set(punctuation)
    ):
        return {}
    char_map = {ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS}
    probes = {
        code: f"a{chr(code) * 2}a"
        for code, mapped in char_map.items()
        if mapped and " " not in mapped
    }
    return {
        code: char_map[code]
        for code, word in probes.items()
        if pre_tokenize(word) == [word.translate(char_map)]
    }


def _get_offsets_and_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and UTF-8 data buffers of an Arrow string array."""
    _, offsets, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def _short_hashes(words: pa.Array) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes, as a prefilter for exact comparison."""
    offsets, data = _get_offsets_and_bytes(words)
    windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=1)
    lengths = np.diff(offsets).astype(np.uint64)
    unused_bits = 8 * (8 - np.minimum(lengths, 8))
    prefix = windows[8:][offsets[:-1]] << unused_bits
    suffix = windows[offsets[1:]] >> unused_bits
    mixed = (prefix * 0x9E3779B97F4A7C15 + suffix + lengths) * 0xC2B2AE3D27D4EB4F
    return (mixed >> (64 - _HASH_BITS)).astype(np.uint32)


def _split_words(texts: pa.Array, split_chars: str) -> pa.ListArray:
    """Split on whitespace and before any of ``split_chars`` that follows an ASCII letter, to reduce cardinality."""

    def match_chars(data: np.ndarray, chars: str) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(bytes(chr(code) in chars for code in range(256))),
            bool,
        )

    offsets, data = _get_offsets_and_bytes(texts)
    candidates = 1 + np.flatnonzero(match_chars(data[1:], split_chars))
    split_idx = candidates[match_chars(data[candidates - 1], ascii_letters)]
    buffers = (offsets + np.searchsorted(split_idx, offsets)).astype(
        np.int32
    ), np.insert(data, split_idx, ord(" "))
    return pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))
    )


def _chunk_token_ids(
    ids: np.ndarray,
    token_counts: np.ndarray,
    max_length: int,
    end_id: int,
    id_type: str | None,
) -> tuple[np.ndarray, dict]:
    """Split token ids into chunks, returning each chunk's source row index and the chunk columns."""
    ids, token_counts = (
        np.insert(ids, np.cumsum(token_counts), end_id),
        token_counts + 1,
    )
    chunk_counts = -(-token_counts // max_length)
    row_idx = np.repeat(np.arange(len(token_counts)), chunk_counts)
    chunk_idx = concatenated_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = chunk_idx * max_length
    lengths = np.minimum(token_counts[row_idx] - starts, max_length)
    chunks = [
        ids[start:end] for start, end in pairwise(lengths_to_offsets(lengths).tolist())
    ]
    checksums = np.fromiter(map(crc32, chunks), np.int64)
    columns = {
        "piece": chunk_idx.astype(np.int32),
        "start": starts,
        "length": lengths,
        "ids_crc32": checksums,
    }
    if id_type:
        columns["ids"] = pa.array(
            [chunk.astype(id_type).tobytes() for chunk in chunks], pa.binary()
        )
    return row_idx, columns


def _assign_salts(keys: list[int], key_counts: Counter) -> np.ndarray:
    """Assign salt 0 to a key's first occurrence in this task, and each duplicate a salt no other task uses."""
    partition_offset = TaskContext.get().partitionId() << 32
    salts = np.zeros(len(keys), np.int64)
    for row_idx, key in enumerate(keys):
        if key_counts[key]:
            salts[row_idx] = partition_offset + key_counts[key]
        key_counts[key] += 1
    return salts
