"""Statistical tests for whether short strings were drawn uniformly at random from an alphabet."""

import math
import string
from collections.abc import Sequence

import numpy as np

from postlytics.llm.arrays import lengths_to_offsets

# Alphabets used to encode keys, smallest first. Each has an even number of symbols.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.digits + string.ascii_uppercase + string.ascii_lowercase + "+/",
    "base64url": string.digits + string.ascii_uppercase + string.ascii_lowercase + "-_",
}

# Character classes whose frequencies distinguish words and identifiers from random strings.
_CHARACTER_CLASSES = (
    string.digits + "+/-_",
    string.ascii_uppercase,
    "aeinorst",
    string.ascii_lowercase,
)


def infer_encoding(candidate: str) -> str | None:
    """Return the smallest encoding that covers the string, if any. Numbers and plain words return None."""
    if (
        candidate.isdigit()
        or candidate.isalpha()
        and (candidate[1:].islower() or candidate.isupper())
    ):
        return None
    return next(
        (name for name, alphabet in ENCODINGS.items() if not candidate.strip(alphabet)),
        None,
    )


def combined_p_values(candidates: Sequence[str], alphabet: str) -> np.ndarray:
    """Return each string's Bonferroni-corrected minimum p-value across the randomness tests."""
    p_values = run_randomness_tests(candidates, alphabet)
    return np.minimum(len(p_values) * np.min(list(p_values.values()), axis=0), 1.0)


def run_randomness_tests(
    candidates: Sequence[str], alphabet: str
) -> dict[str, np.ndarray]:
    """Return per-string p-values by test name. Each string must have at least three alphabet symbols."""
    n_symbols = len(alphabet)
    n_strings = len(candidates)
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(n_symbols)))
    symbols = np.frombuffer(
        "".join(candidates).encode().translate(translation_table), np.uint8
    )
    lengths = np.array([len(candidate) for candidate in candidates])
    offsets = lengths_to_offsets(lengths)
    flat_indices = np.repeat(np.arange(n_strings) * n_symbols, lengths) + symbols
    counts = np.bincount(flat_indices, minlength=n_strings * n_symbols).reshape(
        n_strings, n_symbols
    )

    def sum_lag_products(values: np.ndarray) -> np.ndarray:
        products = values * np.roll(values, -1)
        products[offsets[1:] - 1] = 0
        return np.add.reduceat(products, offsets[:-1], dtype=np.float64)

    standardized = (symbols.astype(np.float32) - (n_symbols - 1) / 2) / math.sqrt(
        (n_symbols**2 - 1) / 12
    )
    # A run ends when adjacent symbols are in different halves of the alphabet (probability 0.5 if random).
    runs_deviation = np.maximum(np.abs(sum_lag_products(np.sign(standardized))) - 1, 0)
    return {
        "symbol_uniformity": _symbol_uniformity(counts, lengths.astype(np.float64)),
        "class_uniformity": _class_uniformity(counts, lengths, alphabet),
        "runs": 2 * _normal_tail(runs_deviation / np.sqrt(lengths - 1)),
        "serial_correlation": 2
        * _normal_tail(np.abs(sum_lag_products(standardized)) / np.sqrt(lengths - 1)),
    }


def _symbol_uniformity(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Run Pearson's chi-squared test on symbol frequencies.

    The usual asymptotic distribution does not hold for strings shorter than the alphabet. However, the
    statistic is linear in the number of equal symbol pairs, whose first three moments are known exactly,
    so a chi-squared distribution is fitted by moment matching.
    """
    match_prob = 1 / counts.shape[1]
    n_pairs = lengths * (lengths - 1) / 2
    excess_pairs = (counts * (counts - 1) / 2).sum(axis=1) - 0.5 - n_pairs * match_prob
    variance = n_pairs * match_prob * (1 - match_prob)
    third_moment = variance * (1 - 2 * match_prob + 2 * (lengths - 2) * match_prob)
    dof = 8 * variance**3 / third_moment**2
    return _chi_squared_tail(dof + excess_pairs * np.sqrt(2 * dof / variance), dof)


def _class_uniformity(
    counts: np.ndarray, lengths: np.ndarray, alphabet: str
) -> np.ndarray:
    """Run Pearson's chi-squared test on character classes, which has power even on short strings."""
    classes = [
        next(index for index, chars in enumerate(_CHARACTER_CLASSES) if symbol in chars)
        for symbol in alphabet
    ]
    membership = np.equal.outer(classes, np.unique(classes))
    expected = np.outer(lengths, membership.mean(axis=0))
    statistic = ((counts @ membership - expected) ** 2 / expected).sum(axis=1)
    return _chi_squared_tail(statistic, membership.shape[1] - 1)


def _chi_squared_tail(statistic: np.ndarray, dof: np.ndarray | int) -> np.ndarray:
    """Approximate the chi-squared survival function with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((np.cbrt(statistic / dof) - 1 + variance) / np.sqrt(variance))


def _normal_tail(z: np.ndarray) -> np.ndarray:
    return np.vectorize(math.erfc, otypes=[float])(z / math.sqrt(2)) / 2
