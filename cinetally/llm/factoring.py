"""Word-level relative Lempel-Ziv factorization of a text against its reference blocks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count

import numpy as np
import xxhash

from cinetally.llm.spans import Span

# Words never contain a space, so this separator stops factors from crossing reference blocks.
_BLOCK_END = b" "


class RollingHasher:
    """Hashes every sliding window of ``length`` values in an array of unsigned integers."""

    def __init__(self, length: int) -> None:
        self.length = length
        odd_multipliers = [
            xxhash.xxh64_intdigest(b"", seed) | 1 for seed in range(length)
        ]
        self._multipliers = np.array(odd_multipliers, np.uint64)

    def __call__(self, values: np.ndarray) -> np.ndarray:
        if len(values) < self.length:
            return values[:0]
        return np.correlate(values, self._multipliers, "valid")


def find_long_factors(
    words: Sequence[bytes], references: Iterable[Sequence[bytes]], hasher: RollingHasher
) -> Iterator[Span]:
    """Greedily parse ``words`` and yield, in order, the factors at least one window long.

    The dictionary consists of the references and the text itself at other positions. Each factor
    is the longest match at its start, and parsing resumes from its end. A window that straddles
    that boundary might be covered by neither factor, so unless a long factor starts exactly at
    the end, the parser backtracks to the last one that crosses the boundary.
    """
    if len(words) < hasher.length:
        return
    dictionary = list(words)
    for reference in references:
        dictionary += [_BLOCK_END, *reference]
    symbols = np.fromiter(
        map({}.setdefault, dictionary, count()), np.uint64, len(dictionary)
    )
    hashes = hasher(symbols)
    positions = np.argsort(hashes)
    sorted_hashes = hashes[positions]
    duplicate_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[positions[duplicate_idx]] = is_repeated[
        positions[duplicate_idx + 1]
    ] = True
    starts = np.flatnonzero(is_repeated[: len(words) - hasher.length + 1])

    cursor = 0
    while cursor < len(starts):
        start = int(starts[cursor])
        window_hash = hashes[start]
        candidates = np.sort(
            positions[
                sorted_hashes.searchsorted(window_hash) : sorted_hashes.searchsorted(
                    window_hash, "right"
                )
            ]
        )
        suffix = symbols[start : len(words)]
        end = start + _longest_match_length(
            suffix, symbols, candidates[candidates != start]
        )
        if end - start < hasher.length:
            cursor += 1
            continue
        yield start, end
        first_crossing = starts.searchsorted(end - hasher.length, "right")
        cursor = max(first_crossing, starts.searchsorted(end, "right") - 1)


def _longest_match_length(
    suffix: np.ndarray, symbols: np.ndarray, candidates: np.ndarray
) -> int:
    """Return the length of the longest prefix of ``suffix`` found at any candidate position."""
    best = 0
    while len(candidates):
        best = max(best, _common_prefix_length(suffix, symbols[candidates[0] :]))
        if best == len(suffix):
            break
        # Only candidates that also match the next word can give a longer match.
        candidates = candidates[1:][candidates[1:] + best < len(symbols)]
        candidates = candidates[symbols[candidates + best] == suffix[best]]
    return best


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length. Exponential search keeps the cost linear in that length."""
    length, limit = 0, min(len(left), len(right))
    while length < limit:
        stop = min(2 * length + 1024, limit)
        mismatches = np.flatnonzero(left[length:stop] != right[length:stop])
        if len(mismatches):
            return length + int(mismatches[0])
        length = stop
    return length
