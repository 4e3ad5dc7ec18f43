"""Utilities for half-open ranges of word or character offsets."""

from collections.abc import Iterable

Span = tuple[int, int]


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans into a sorted list of disjoint spans."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def find_gaps(spans: Iterable[Span], length: int) -> list[Span]:
    """Return the gaps before, between and after sorted, disjoint spans. Gaps may be empty."""
    boundaries = [0, *(offset for span in spans for offset in span), length]
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))
