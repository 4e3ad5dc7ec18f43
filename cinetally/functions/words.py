"""Tokenization and word normalization.

Text is split into tokens on whitespace. Each token is lowercased and stripped of everything except
ASCII letters and digits, so ``Moth-Man`` becomes ``mothman`` and accented letters are dropped.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
)

# Shorter words are excluded from all reports.
MIN_WORD_LENGTH = 4
# Space, tab, LF, CR and form feed. Vertical tabs and non-breaking spaces are not delimiters.
SEPARATORS = r" \t\n\r\f"
# Listed explicitly because the JVM matches a character list about three times faster than ranges.
WORD_CHARACTERS = string.ascii_lowercase + string.digits


def tokenize(text: Column) -> Column:
    """Split ``text`` into raw tokens, preserving order."""
    return regexp_extract_all(text, lit(f"[^{SEPARATORS}]+"), 0)


def normalize_token(token: Column) -> Column:
    """Lowercase a token and keep only ASCII letters and digits. The result may be empty."""
    return regexp_replace(lower(token), f"[^{WORD_CHARACTERS}]", "")


def words(text: Column, min_length: int = MIN_WORD_LENGTH) -> Column:
    """Extract the non-empty words of ``text`` with at least ``min_length`` characters, in order.

    The text is normalized as a whole rather than token by token. This produces the same words
    without a higher-order function, which would prevent code generation for the expression.
    """
    cleaned = regexp_replace(lower(text), f"[^{WORD_CHARACTERS}{SEPARATORS}]", "")
    return regexp_extract_all(cleaned, lit(rf"\w{{{max(min_length, 1)},}}"), 0)


def distinct_words(text: Column) -> Column:
    """Return the sorted, distinct words of ``text``, or an empty array if it is null."""
    return sort_array(array_distinct(words(coalesce(text, lit("")))))
