r"""Render and parse the chat template.

A turn is serialized as ``<turn>role``, a newline, the text, ``</turn>`` and a newline. In roles
and texts, backslashes are doubled and markers are escaped with a backslash after the ``<``. A
marker therefore never appears inside a turn, even as a substring that a tokenizer could match.
"""

import re
from collections.abc import Iterator

TURN_START, TURN_END = "<turn>", "</turn>\n"

_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape backslashes and turn markers; :func:`unescape` is the inverse."""
    return (
        text.replace("\\", r"\\")
        .replace("<turn>", r"<\turn>")
        .replace("</turn>", r"<\/turn>")
    )


def unescape(text: str) -> str:
    """Restore an escaped text or role."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's prefix, escaped text and suffix."""
    escaped_role = escape(role).replace("\n", r"\n")
    return f"{TURN_START}{escaped_role}\n", escape(text), TURN_END


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn. Raises ``ValueError`` for text outside a turn."""
    *turns, trailing = formatted.split(TURN_END)
    if trailing or not all(
        turn.startswith(TURN_START) and "\n" in turn for turn in turns
    ):
        raise ValueError(f"Not a formatted conversation: {formatted[:80]!r}")
    for turn in turns:
        role, text = turn.removeprefix(TURN_START).split("\n", 1)
        yield unescape(role), unescape(text)
