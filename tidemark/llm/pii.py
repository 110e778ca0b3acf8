"""Detect PII in text: regexes find candidate spans, validators check them, and context words adjust the score.

Detection runs row by row, with no shuffle. Every pattern runs in time linear in the text length.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tidemark.llm import validators
from tidemark.llm.spans import Span, masked_column, spans_column

MIN_SCORE = 0.5

# Context window around a span, in characters, and the score boost and penalty for context words.
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT, DOUBT = 0.35, 0.2

_WORD = re.compile(r"\b[^\W\d_]+\b")


@dataclass(frozen=True)
class Recognizer:
    """Detects one type of PII.

    Candidates are the leftmost, non-overlapping matches of ``pattern``; those that fail ``validator`` are dropped.
    The rest start at ``score``, which is raised by a ``supporting`` context word and lowered by a ``doubting`` one.
    ``hint`` is an RE2 prefilter that must match wherever ``pattern`` does.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    validator: Callable[[str], bool] = bool
    supporting: str = ""
    doubting: str = ""
    min_score: float = MIN_SCORE

    def find(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if (
                self.validator(text[start:end])
                and (score := self._score(text, start, end)) >= self.min_score
            ):
                yield Span(self.kind, start, end, score)

    def propose(self, text: str) -> Iterator[tuple[int, int]]:
        return (match.span() for match in re.finditer(self.pattern, text, re.ASCII))

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
        words = set(_WORD.findall(context.lower()))
        has_boost, has_penalty = (
            not words.isdisjoint(cues.split())
            for cues in (self.supporting, self.doubting)
        )
        return round(
            min(1.0, max(0.0, self.score + SUPPORT * has_boost - DOUBT * has_penalty)),
            2,
        )


class _EmailRecognizer(Recognizer):
    """Matches from the ``@`` and then extends left, since searching from the left is quadratic on long words."""

    _LOCAL_PART = string.ascii_letters + string.digits + "._%+-"

    def propose(self, text: str) -> Iterator[tuple[int, int]]:
        min_start = 0
        for at_index, end in super().propose(text):
            start = min_start + len(text[min_start:at_index].rstrip(self._LOCAL_PART))
            min_start = end if start < at_index else at_index
            if start < at_index:
                yield start, end


class _GroupedRecognizer(Recognizer):
    """Matches variable-length numbers in space-separated groups, trimming trailing groups until validation passes."""

    def propose(self, text: str) -> Iterator[tuple[int, int]]:
        for start, end in super().propose(text):
            while end > start and not self.validator(text[start:end]):
                end = text.rfind(" ", start, end)
            if end > start:
                yield start, end


# Context words, in English, German, French and Spanish.
_CARD_WORDS = (
    "card credit debit visa mastercard amex cvv expiry karte kreditkarte carte tarjeta"
)
_PHONE_WORDS = "phone telephone tel call mobile cell fax telefon handy téléphone portable teléfono móvil"
_NETWORK_WORDS = "ip address host client server login adresse dirección"
_BANK_WORDS = "iban account bank transfer wire konto überweisung compte virement cuenta transferencia"
_PRODUCT_WORDS = "order invoice isbn sku serial tracking part bestellung rechnung commande facture pedido factura"

# The pattern and validator are sufficient: context never lowers these scores below the default threshold.
HIGH_CONFIDENCE_RECOGNIZERS = (
    _EmailRecognizer(
        "email",
        pattern=r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
        hint="@",
        score=0.9,
        supporting="email mail contact kontakt courriel correo",
        doubting="example sample placeholder",
    ),
    Recognizer(
        "ip",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"[0-9](\.[0-9]+){3}",
        score=0.7,
        validator=validators.is_ipv4,
        supporting=_NETWORK_WORDS,
        doubting="version release build section chapter",
    ),
    Recognizer(
        "card",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}",
        hint=r"[0-9]([ -]?[0-9]){12}",
        score=0.8,
        validator=validators.is_card_number,
        supporting=_CARD_WORDS,
        doubting=_PRODUCT_WORDS,
    ),
    Recognizer(
        "phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        score=0.75,
        validator=validators.is_international_phone,
        supporting=_PHONE_WORDS,
        doubting=_PRODUCT_WORDS,
    ),
)

# Context can determine whether these are reported. Base scores below the default threshold need a supporting word.
CONTEXTUAL_RECOGNIZERS = (
    _GroupedRecognizer(
        "iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        hint=r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        score=0.85,
        validator=validators.is_iban,
        supporting=_BANK_WORDS,
    ),
    # A card number followed by other digits, such as an expiry date, that make the full match fail its checksum.
    Recognizer(
        "embedded_card",
        pattern=r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?= [0-9])",
        hint=r"[0-9]([ -]?[0-9]){15} [0-9]",
        score=0.55,
        validator=validators.is_card_number,
        supporting=_CARD_WORDS,
        doubting=_PRODUCT_WORDS,
    ),
    Recognizer(
        "ipv6",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        hint=r"[0-9A-Fa-f](::?[0-9A-Fa-f]{1,4}){2}",
        score=0.65,
        validator=validators.is_ipv6,
        supporting=_NETWORK_WORDS,
    ),
    Recognizer(
        "ssn",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        hint=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        score=0.5,
        validator=validators.is_social_security_number,
        supporting="ssn social security taxpayer",
        doubting=_PRODUCT_WORDS,
    ),
    Recognizer(
        "routing_number",
        pattern=r"\b[0-9]{9}\b",
        hint=r"[0-9]{9}",
        score=0.25,
        validator=validators.is_routing_number,
        supporting=f"routing aba {_BANK_WORDS}",
        doubting=_PRODUCT_WORDS,
    ),
    Recognizer(
        "local_phone",
        pattern=(
            r"(?<![\w+().-])(?<![0-9)] )"
            r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b(?![ .-][0-9])"
        ),
        hint=r"[0-9][ ).-]+[0-9]{3,4}[ .-]?[0-9]{3}",
        score=0.3,
        supporting=_PHONE_WORDS,
        doubting=_PRODUCT_WORDS,
    ),
)

RECOGNIZERS = HIGH_CONFIDENCE_RECOGNIZERS + CONTEXTUAL_RECOGNIZERS


def find_pii(
    docs: DataFrame,
    text: str = "text",
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``spans`` column with the kind, start, end and score of each match scoring at least ``min_score``.

    Offsets are in code points. Spans are ordered by recognizer and then by start, and spans of different kinds
    may overlap. Texts are scanned in full; null and empty texts have no spans. All rows are kept, including
    duplicates, and an existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans", spans_column(docs, text, _with_min_score(recognizers, min_score))
    )


def mask_pii(
    docs: DataFrame,
    text: str = "text",
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace the spans detected by :func:`find_pii` with masks such as ``[EMAIL]``. Null text stays null."""
    return docs.withColumn(
        text, masked_column(docs, text, _with_min_score(recognizers, min_score))
    )


def _with_min_score(
    recognizers: Sequence[Recognizer], min_score: float
) -> list[Recognizer]:
    return [replace(recognizer, min_score=min_score) for recognizer in recognizers]
