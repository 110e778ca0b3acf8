"""Synthetic test documents and reference implementations of the operators."""

import os
from collections import defaultdict
from collections.abc import Hashable, Iterable
from functools import cache
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

DOC_TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{DOC_TEXT_SCHEMA}, lang string, source string, n_chars bigint"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ro mi tu sen la no pa ki ta".split(),
    "bb": "sch ung ber ein äu zt gel den hof ta".split(),
    "cc": "до ми ра ска ло не ть ки ва ст".split(),
}


def generate_text(seed: int, num_words: int = 80, language: str = "aa") -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


def make_document(
    doc_id: int | None,
    text: str | None,
    language: str | None = "aa",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, language, source, None if text is None else len(text)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def encode_document(text: str | None) -> list[int]:
    """Return a document's token IDs followed by the EOS token ID."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def checksum(token_ids: Iterable[int]) -> int:
    return crc32(np.array(list(token_ids), "<u4").tobytes())


def reference_component_ids(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    neighbours, component_ids = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
