"""Statistical randomness tests that distinguish generated keys from words, identifiers and paths.

A generated key's characters are drawn uniformly and independently from an encoding's alphabet. Each test measures one
kind of deviation from that, and Fisher's method combines the p-values. For a key, the combined statistic stays near
its degrees of freedom at any length, whereas for a non-random string it grows with length.
"""

import math
import string
from typing import NamedTuple

import numpy as np

# Lower bound on what each character of a non-random string adds to the combined statistic. Identifiers, paths and
# compound words typically add about twice as much, so p-values based on this figure are conservative.
STRUCTURE_PER_CHARACTER = 1.0

# Words are skewed towards some of these character classes, while keys use each in proportion to its size.
_CHARACTER_CLASSES = (
    "aeiou",
    "AEIOU",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/-_",
)

_MIN_P_VALUE = 1e-300


class Encoding:
    """An encoding alphabet, with lookup tables for each character's value and class."""

    def __init__(self, name: str, alphabet: str):
        self.name = name
        self.size = len(alphabet)
        self.characters = frozenset(alphabet)
        self._values = np.zeros(128, np.int64)
        self._values[list(alphabet.encode())] = range(self.size)
        classes = [
            next(i for i, members in enumerate(_CHARACTER_CLASSES) if c in members)
            for c in alphabet
        ]
        _, self.class_of_value, self.class_sizes = np.unique(
            classes, return_inverse=True, return_counts=True
        )

    def decode(self, token: str) -> np.ndarray:
        return self._values[np.frombuffer(token.encode(), np.uint8)]


# Common key encodings, in ascending order of alphabet size.
ENCODINGS = (
    Encoding("decimal", string.digits),
    Encoding("hex", string.digits + "abcdef"),
    Encoding("hex", string.digits + "ABCDEF"),
    Encoding("base32", string.ascii_uppercase + "234567"),
    Encoding("base36", string.digits + string.ascii_lowercase),
    Encoding("base36", string.digits + string.ascii_uppercase),
    Encoding("base62", string.digits + string.ascii_uppercase + string.ascii_lowercase),
    Encoding(
        "base64", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
    ),
    Encoding(
        "base64url",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
    ),
)


class RandomnessTestResults(NamedTuple):
    """The p-value of each test, under the null hypothesis that the token is a randomly generated key."""

    symbol_uniformity: float
    class_uniformity: float
    runs: float
    serial_correlation: float


def infer_encoding(token: str) -> Encoding | None:
    """Return the encoding with the smallest alphabet that contains all of the token's characters, or ``None``.

    Base32 is skipped for tokens without digits: its alphabet has so few that an uppercase word would be misclassified.
    """
    characters = set(token)
    candidates = (
        encoding for encoding in ENCODINGS if characters <= encoding.characters
    )
    return next(
        (
            encoding
            for encoding in candidates
            if encoding.name != "base32" or not token.isalpha()
        ),
        None,
    )


def run_randomness_tests(token: str, encoding: Encoding) -> RandomnessTestResults:
    values = encoding.decode(token)
    return RandomnessTestResults(
        _uniformity_test(values, np.ones(encoding.size)),
        _uniformity_test(encoding.class_of_value[values], encoding.class_sizes),
        _runs_test(values >= encoding.size / 2),
        _serial_correlation_test(values),
    )


def compute_key_p_value(token: str, encoding: Encoding) -> float:
    """Return the probability that a non-random string of this length would look at least as random as the token.

    This is the p-value for classifying the token as a key. It can only be small if the token is long enough
    for non-random structure to be detectable.
    """
    p_values = run_randomness_tests(token, encoding)
    if min(p_values) < _MIN_P_VALUE:
        return 1.0
    fisher_statistic = -2 * sum(map(math.log, p_values))
    return _normal_tail(
        -_chi_squared_z(
            fisher_statistic, 2 * len(p_values), STRUCTURE_PER_CHARACTER * len(token)
        )
    )


def _uniformity_test(bin_indices: np.ndarray, bin_sizes: np.ndarray) -> float:
    """Run Pearson's chi-squared test that the observed bin counts are proportional to ``bin_sizes``."""
    if len(bin_sizes) == 1:
        return 0.5
    expected = len(bin_indices) * bin_sizes / bin_sizes.sum()
    statistic = (
        (np.bincount(bin_indices, minlength=len(bin_sizes)) - expected) ** 2 / expected
    ).sum()
    return _normal_tail(_chi_squared_z(statistic, len(bin_sizes) - 1))


def _runs_test(is_upper_half: np.ndarray) -> float:
    """Test that consecutive characters switch between the alphabet's upper and lower halves with probability 0.5."""
    num_pairs = len(is_upper_half) - 1
    num_transitions = np.count_nonzero(is_upper_half[1:] != is_upper_half[:-1])
    return 2 * _normal_tail(abs(2 * num_transitions - num_pairs) / math.sqrt(num_pairs))


def _serial_correlation_test(values: np.ndarray) -> float:
    """Test for lag-1 autocorrelation in character values, which a random key should not have."""
    centred = values - values.mean()
    sum_of_squares = centred @ centred
    if not sum_of_squares:
        return 0.0
    correlation = centred[1:] @ centred[:-1] / sum_of_squares
    return 2 * _normal_tail(abs(correlation + 1 / len(values)) * math.sqrt(len(values)))


def _chi_squared_z(
    statistic: float, degrees_of_freedom: int, noncentrality: float = 0.0
) -> float:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty cube-root approximation."""
    mean = degrees_of_freedom + noncentrality
    variance = 2 * (mean + noncentrality) / (9 * mean**2)
    return (math.cbrt(statistic / mean) - 1 + variance) / math.sqrt(variance)


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2
