"""Detect and redact credentials using regex patterns and randomness tests.

Three patterns match assignments to sensitive names, cloud access keys and long hexadecimal numbers.
In addition, every long token is tested for randomness. Tokens that look more random than ordinary
text of the same length are also reported, at a fixed false discovery rate per document.

Each text is scanned whole and independently, so a row's result does not depend on other rows. Null
and empty texts have no findings and are returned unchanged, as is an empty table.
"""

import re
from functools import partial
from itertools import compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length

from cinetally.llm.randomness import benjamini_hochberg, ordinary_text_p_value
from cinetally.llm.spans import find_gaps, merge_spans
from cinetally.llm.tasks import map_text

PATTERN_KINDS = ("assign", "access", "hex")
FALSE_DISCOVERY_RATE = 0.02
REDACTION_MASK = "[REDACTED]"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_NUMBER_PATTERN = re.compile("[0-9a-f]{24,}")
_LONG_TOKEN_PATTERN = re.compile("[A-Za-z0-9+/_-]{20,}")
_LONG_WORD_PATTERN = re.compile("[A-Za-z0-9]{20,}")
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
)


class Finding(NamedTuple):
    """A secret's span in code points, end exclusive. Assignment spans start at the key name."""

    kind: str
    start: int
    end: int
    value_start: int


def find_secret_spans(
    text: Column, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return an array column with the :func:`scan_text` findings for each text."""
    return map_text(
        text,
        partial(scan_text, false_discovery_rate=false_discovery_rate),
        _FINDINGS_SCHEMA,
    )


def redact_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Redact secrets in ``text`` and update ``n_chars`` if present. Keeps all rows and columns."""
    redacted_text = map_text(
        col("text"), partial(_redact_text, rate=false_discovery_rate), "string"
    )
    updates = {"text": coalesce(redacted_text, "text")}
    if "n_chars" in docs.columns:
        redacted_length = length(redacted_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = coalesce(redacted_length, "n_chars")
    return docs.withColumns(updates)


def scan_text(
    text: str, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> list[Finding]:
    """Return findings sorted by start, then by kind: ``assign``, ``access``, ``hex``, ``random``.

    Findings of different kinds may overlap.
    """
    findings = [
        Finding("assign", *match.span(), match.start(1))
        for match in (
            _ASSIGNMENT_PATTERN.finditer(text) if ":" in text or "=" in text else ()
        )
        if len(match[1]) >= _MIN_ASSIGNED_CHARS
    ]
    tokens = list(_LONG_TOKEN_PATTERN.finditer(text))
    for kind, pattern in (
        ("access", _ACCESS_KEY_PATTERN),
        ("hex", _HEX_NUMBER_PATTERN),
    ):
        matches = (
            match for token in tokens for match in pattern.finditer(text, *token.span())
        )
        findings += [Finding(kind, *match.span(), match.start()) for match in matches]

    # Keys often follow a readable prefix or appear inside a path, so also test long subtokens.
    subtokens = [
        match
        for token in tokens
        for match in _LONG_WORD_PATTERN.finditer(text, *token.span())
    ]
    candidate_spans = sorted({match.span() for match in tokens + subtokens})
    p_values = [
        ordinary_text_p_value(text[start:end]) for start, end in candidate_spans
    ]
    random_spans = compress(
        candidate_spans, benjamini_hochberg(p_values, false_discovery_rate)
    )
    findings += [
        Finding("random", start, end, start) for start, end in merge_spans(random_spans)
    ]
    return sorted(findings, key=lambda finding: finding.start)


def _redact_text(text: str, rate: float) -> str | None:
    """Return the text with its secrets redacted, or None if it has none."""
    secret_spans = merge_spans(
        (finding.value_start, finding.end) for finding in scan_text(text, rate)
    )
    if not secret_spans:
        return None
    return REDACTION_MASK.join(
        text[start:end] for start, end in find_gaps(secret_spans, len(text))
    )
