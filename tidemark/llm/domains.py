"""A lightweight text classifier that predicts a probability for each domain in a labelled table.

The model is a softmax regression on the most discriminative words and on character distribution features,
which capture markup, all-caps text and repetition.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    column,
    apply_text_udf,
    text_or_empty,
    with_struct_fields,
)
from tidemark.session import materialize

MAX_DOMAINS = 64

_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
    "|/\\_-",
    "!?",
    "#$%&*+<=>@^~{}[]",
)
_IN_BYTE_CLASS = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], np.float64
)
_ROWS_PER_STEP = 1024
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class DomainClassifier:
    """A trained softmax regression model. ``weights`` has one row per feature and one column per domain."""

    domains: tuple[str, ...]
    vocabulary: tuple[str, ...] = ()
    weights: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        posteriors = np.empty((len(texts), len(self.domains)))
        word_counts = np.empty(len(texts), np.int64)
        for start in range(0, len(texts), _ROWS_PER_STEP):
            row_slice = slice(start, start + _ROWS_PER_STEP)
            features, word_counts[row_slice] = _extract_features(
                texts[row_slice], self.vocabulary
            )
            if self.domains:
                posteriors[row_slice] = _softmax(features @ self.weights)
        return pa.StructArray.from_arrays(
            [_to_list_array(posteriors), pa.array(word_counts)],
            ["posteriors", "n_words"],
        )


def train_domain_classifier(
    labelled_df: DataFrame,
    text: str = "text",
    domain: str = "domain",
    max_examples: int = 5_000,
    max_words: int = 512,
) -> DomainClassifier:
    """Train on a deterministic sample of about ``max_examples`` distinct rows, ignoring rows with a null domain.

    Null text is treated as empty. If there are no examples, the classifier has no domains.
    """
    examples_df = labelled_df.select(
        column(domain).cast("string").alias("domain"), text_or_empty(text).alias("text")
    )
    examples_df = examples_df.filter("domain IS NOT NULL").withColumn(
        "order", F.xxhash64("domain", "text")
    )
    sample_df = materialize(
        examples_df.filter(
            F.pmod("order", max(examples_df.count(), 1)) < max_examples
        ).distinct()
    )
    domain_counts = dict(
        sample_df.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(domain_counts) > MAX_DOMAINS:
        raise ValueError(f"column {domain} names more than {MAX_DOMAINS} domains")
    if not domain_counts:
        return DomainClassifier(())
    vocabulary = _select_vocabulary(sample_df, domain_counts, max_words)
    features = apply_text_udf(
        sample_df,
        "text",
        lambda texts: _to_list_array(_extract_features(texts, vocabulary)[0]),
        "array<double>",
    )
    table = (
        sample_df.select("order", "domain", features.alias("features"))
        .toArrow()
        .sort_by("order")
    )
    feature_matrix = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    one_hot_labels = table["domain"].to_numpy()[:, None] == np.array(
        list(domain_counts), object
    )
    return DomainClassifier(
        tuple(domain_counts),
        vocabulary,
        _fit_softmax_regression(feature_matrix, one_hot_labels),
    )


def with_posteriors(
    df: DataFrame, classifier: DomainClassifier, text: str = "text"
) -> DataFrame:
    """Add ``posteriors`` (in ``classifier.domains`` order) and ``n_words``, both computed from the full text.

    Null text is treated as empty. Existing columns with these names are replaced.
    """
    prediction = apply_text_udf(
        df, text, classifier.predict, "posteriors array<double>, n_words long"
    )
    return with_struct_fields(df, prediction, "posteriors", "n_words")


def _select_vocabulary(
    sample_df: DataFrame, domain_counts: dict[str, int], max_words: int
) -> tuple[str, ...]:
    """Select the words most strongly associated with the domain label, using a chi-squared test."""
    words = apply_text_udf(sample_df, "text", _words, "array<string>")
    counts_df = (
        sample_df.select("domain", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word", "domain")
        .count()
    )
    priors = F.map_from_arrays(
        F.lit(list(domain_counts)),
        F.lit(
            [count / sum(domain_counts.values()) for count in domain_counts.values()]
        ),
    )
    chi_squared = F.sum(F.col("count") ** 2 / priors[F.col("domain")]) / F.sum(
        "count"
    ) - F.sum("count")
    scored_df = counts_df.groupBy("word").agg(
        F.round(chi_squared, 6).alias("chi_squared")
    )
    # Approximates the chi-squared critical value at p = 0.0001.
    significant_df = scored_df.filter(
        F.col("chi_squared") >= 12 + 2 * len(domain_counts)
    )
    return tuple(
        row.word
        for row in significant_df.orderBy(F.desc("chi_squared"), "word").take(max_words)
    )


def _words(texts: pa.Array) -> pa.ListArray:
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts.cast(pa.string())))
    )
    return pa.ListArray.from_arrays(
        tokens.offsets, pc.ascii_trim(tokens.values, string.punctuation)
    )


def _extract_features(
    texts: pa.Array, vocabulary: tuple[str, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and the word count of each text."""
    words = _words(texts)
    word_ids = pc.index_in(words.values, value_set=pa.array(vocabulary, pa.string()))
    row_indices = (
        np.searchsorted(
            words.offsets,
            pc.indices_nonzero(word_ids.is_valid()).cast(pa.int32()),
            side="right",
        )
        - 1
    )
    term_counts = np.bincount(
        row_indices * len(vocabulary) + word_ids.drop_null().to_numpy(),
        minlength=len(texts) * len(vocabulary),
    )
    count_bytes = partial(np.bincount, minlength=256)
    byte_counts = np.array(
        [count_bytes(np.frombuffer(text.as_buffer(), np.uint8)) for text in texts]
    )
    is_blank = byte_counts[:, list(string.whitespace.encode())].sum(
        axis=1
    ) == byte_counts.sum(axis=1)
    word_counts = np.where(is_blank, 0, np.diff(words.offsets))
    byte_freqs = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    entropy = -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1)
    # Scale byte frequencies to the range of the other features, since all weights share the same L2 penalty.
    base_features = [
        np.full(len(texts), 10.0),
        10 * np.sqrt(byte_freqs @ _IN_BYTE_CLASS),
        3 * entropy,
        np.log1p(word_counts),
    ]
    return (
        np.column_stack(
            [
                *base_features,
                np.log1p(term_counts.reshape(len(texts), len(vocabulary))) * 3,
            ]
        ),
        word_counts,
    )


def _fit_softmax_regression(
    features: np.ndarray, one_hot_labels: np.ndarray
) -> np.ndarray:
    """Minimise L2-regularised log loss, using Nesterov momentum and Bohning's fixed bound in place of the Hessian."""
    preconditioner = np.linalg.inv(
        features.T @ features / 2 + np.eye(features.shape[1])
    )
    weights = lookahead = np.zeros((features.shape[1], one_hot_labels.shape[1]))
    for step in range(_TRAINING_STEPS):
        updated = lookahead - preconditioner @ (
            features.T @ (_softmax(features @ lookahead) - one_hot_labels) + lookahead
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
