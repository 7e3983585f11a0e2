"""Statistical tests for whether a token was drawn uniformly at random from its encoding's alphabet."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
# Alphabets commonly used to encode keys, smallest first.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}


def infer_encoding(token: str) -> str | None:
    """Return the name of the smallest alphabet covering the token, if any. Numbers and normally cased words give None."""
    is_mixed_case = token[1:] not in (token[1:].lower(), token[1:].upper())
    if not is_mixed_case and not (
        any(map(str.isdigit, token)) and any(map(str.isalpha, token))
    ):
        return None
    return next(
        (name for name, alphabet in ALPHABETS.items() if set(token).issubset(alphabet)),
        None,
    )


def _char_class(symbol: str) -> str:
    return (
        "digit"
        if symbol.isdigit()
        else "upper" if symbol.isupper() else "lower" if symbol.islower() else "mark"
    )


def _phonetic_class(symbol: str) -> str:
    return "vowel" if symbol in "aeiouAEIOU" else _char_class(symbol)


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def chi_squared_test(observed: Sequence[str], alphabet: Sequence[str]) -> float:
    """Return the goodness-of-fit p-value against the frequencies in ``alphabet`` (Wilson-Hilferty approximation)."""
    counts = Counter(observed)
    weights = Counter(alphabet)
    scale = len(observed) / len(alphabet)
    statistic = sum(
        (counts[symbol] - weight * scale) ** 2 / (weight * scale)
        for symbol, weight in weights.items()
    )
    dof = len(weights) - 1
    variance = 2 / (9 * dof)
    return (
        math.erfc((math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(2 * variance))
        / 2
    )


def runs_test(token: str, alphabet: str) -> float:
    """Return the p-value for the number of transitions between digits, uppercase, lowercase and punctuation."""
    class_probs = [
        count / len(alphabet) for count in Counter(map(_char_class, alphabet)).values()
    ]
    p_same_pair, p_same_triple = (
        sum(prob**power for prob in class_probs) for power in (2, 3)
    )
    n_pairs = len(token) - 1
    n_transitions = sum(
        left != right for left, right in pairwise(map(_char_class, token))
    )
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return _two_sided_p_value(
        (n_transitions - n_pairs * (1 - p_same_pair)) / math.sqrt(variance)
    )


def serial_correlation_test(token: str, alphabet: str) -> float:
    """Return the p-value for the lag-1 autocorrelation of the symbols' indices in the alphabet."""
    indices = [alphabet.index(symbol) for symbol in token]
    mean = sum(indices) / len(indices)
    deviations = [index - mean for index in indices]
    sum_squares = sum(deviation**2 for deviation in deviations)
    correlation = (
        sum(left * right for left, right in pairwise(deviations)) / sum_squares
        if sum_squares
        else 1.0
    )
    return _two_sided_p_value((correlation + 1 / len(token)) * math.sqrt(len(token)))


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the tests' p-values using Fisher's method.

    The result is roughly uniform on (0, 1) for random tokens and near 0 for others. Per-symbol
    counts are sparse for short tokens, so uniformity is also tested on pooled character classes.
    """
    alphabet = ALPHABETS[encoding]
    p_values = [
        chi_squared_test(token, alphabet),
        chi_squared_test(
            [*map(_phonetic_class, token)], [*map(_phonetic_class, alphabet)]
        ),
        runs_test(token, alphabet),
        serial_correlation_test(token, alphabet),
    ]
    neg_log_sum = -sum(math.log(max(p, 1e-300)) for p in p_values)
    return min(
        1.0,
        math.exp(-neg_log_sum)
        * sum(neg_log_sum**k / math.factorial(k) for k in range(len(p_values))),
    )
