"""Statistical tests of whether a token could have come from a random generator."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

# Common key encodings mapped to their character classes, smallest alphabet first.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (digits, ascii_uppercase, ascii_lowercase, "+/"),
    "base64url": (digits, ascii_uppercase, ascii_lowercase, "-_"),
}

# Words, names and paths deviate from randomness by roughly this many standard deviations or more,
# times sqrt(length). The length is capped at _FULL_LENGTH, so the assumed deviation is bounded.
_ORDINARY_TEXT_DEVIATION = 0.7
_FULL_LENGTH = 100
_STANDARD_NORMAL = NormalDist()
_MIN_P_VALUE = 1e-300


def infer_encoding(token: str) -> str | None:
    """Return the narrowest encoding containing all of the token's characters, or None."""
    token_chars = set(token)
    return next(
        (
            name
            for name, classes in ENCODINGS.items()
            if token_chars <= set("".join(classes))
        ),
        None,
    )


def uniformity_p(token: str, classes: Sequence[str]) -> float:
    """Return the p-value of a chi-squared test that characters are uniform over the alphabet.

    Tokens are often shorter than their alphabet, so the statistic is compared against a
    chi-squared distribution fitted to its exact mean, variance and skewness.
    """
    n, k = len(token), sum(map(len, classes))
    statistic = k * sum(count * count for count in Counter(token).values()) / n - n
    variance = 2 * (k - 1) * (n - 1) / n
    third_moment = 4 * (k - 1) * (n - 1) * (k + 2 * n - 6) / n**2
    dof = 8 * variance**3 / third_moment**2
    reduced_chi2 = 1 + (statistic - (k - 1)) * math.sqrt(2 / (dof * variance))
    cbrt_variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (math.cbrt(reduced_chi2) - 1 + cbrt_variance) / math.sqrt(cbrt_variance)
    )


def runs_p(token: str, classes: Sequence[str]) -> float:
    """Return the p-value of a runs test on character classes (e.g. digit, upper, lower case)."""
    char_to_class = {
        char: index for index, chars in enumerate(classes) for char in chars
    }
    transitions = sum(
        char_to_class[left] != char_to_class[right] for left, right in pairwise(token)
    )
    p_same_pair, p_same_triple = (
        sum((len(chars) / len(char_to_class)) ** power for chars in classes)
        for power in (2, 3)
    )
    n_pairs = len(token) - 1
    variance = n_pairs * p_same_pair * (1 - p_same_pair) + 2 * (n_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return 2 * _normal_upper_tail(
        abs(transitions - n_pairs * (1 - p_same_pair)) / math.sqrt(variance)
    )


def serial_correlation_p(token: str, classes: Sequence[str]) -> float:
    """Return the p-value of a lag-1 autocorrelation test on the characters' alphabet indices."""
    indices = list(map("".join(classes).index, token))
    n = len(indices)
    mean = sum(indices) / n
    sum_squares = sum((index - mean) ** 2 for index in indices)
    if not sum_squares:
        return 0.0
    correlation = (
        sum((left - mean) * (right - mean) for left, right in pairwise(indices))
        / sum_squares
    )
    return 2 * _normal_upper_tail(
        abs(correlation + 1 / n) * n * math.sqrt(n - 1) / (n - 2)
    )


def randomness_p_value(token: str) -> float:
    """Run the three tests under the token's encoding and combine them with Fisher's method.

    The p-value is approximately uniform for random tokens of three or more characters. Returns 0
    if no encoding matches.
    """
    encoding = infer_encoding(token)
    if encoding is None:
        return 0.0
    tests = (uniformity_p, runs_p, serial_correlation_p)
    half_chi2 = -sum(
        math.log(max(test(token, ENCODINGS[encoding]), _MIN_P_VALUE)) for test in tests
    )
    return math.exp(-half_chi2) * (1 + half_chi2 + half_chi2 * half_chi2 / 2)


def ordinary_text_p_value(token: str) -> float:
    """Return the probability that ordinary text of this length looks as random as the token.

    The tests have little power on short strings, so passing is strong evidence only for long ones.
    """
    z_score = -_STANDARD_NORMAL.inv_cdf(
        min(max(randomness_p_value(token), _MIN_P_VALUE), 1 - 1e-9)
    )
    return _normal_upper_tail(
        _ORDINARY_TEXT_DEVIATION * math.sqrt(min(len(token), _FULL_LENGTH)) - z_score
    )


def benjamini_hochberg(
    p_values: Sequence[float], false_discovery_rate: float
) -> list[bool]:
    """Return whether each p-value is significant under the Benjamini-Hochberg procedure."""
    ranked = enumerate(sorted(p_values), start=1)
    below_threshold = [
        p for rank, p in ranked if p * len(p_values) <= false_discovery_rate * rank
    ]
    return [bool(below_threshold) and p <= below_threshold[-1] for p in p_values]


def _normal_upper_tail(z_score: float) -> float:
    return math.erfc(z_score / math.sqrt(2)) / 2
