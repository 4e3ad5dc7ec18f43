"""Document fingerprints that tolerate insertions and deletions, using content-defined chunking.

A rolling gear hash determines chunk boundaries, so an edit affects only nearby chunks. A
fingerprint is the set of chunk digests, each packed with its chunk's length. These are column
expressions, so each row's result is independent of other rows. Null text is treated as empty, and
empty text has an empty fingerprint. Fingerprint size grows with the text and is not capped. An
empty table produces no rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    coalesce,
    lit,
    lower,
    lpad,
    size,
    transform,
    try_divide,
)

from cinetally.llm.tasks import map_text

CHUNK_BYTES = 48

# Each fingerprint element stores the chunk length in its low bits and the digest in the rest.
_LENGTH_MASK = 0xFFFF
# Chunk sizes range from a quarter of the target size to four times the target size.
_SIZE_RANGE = 4
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32
)


def chunk_fingerprint(text: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Hash a text's distinct chunks of about ``chunk_bytes`` into a sorted ``array<bigint>``."""
    if not _SIZE_RANGE <= chunk_bytes <= _LENGTH_MASK // _SIZE_RANGE:
        raise ValueError(
            f"Chunks must have {_SIZE_RANGE} to {_LENGTH_MASK // _SIZE_RANGE} bytes"
        )
    return map_text(
        text, partial(_hash_distinct_chunks, chunk_bytes=chunk_bytes), "array<bigint>"
    )


def containment(fingerprint: Column, other: Column) -> Column:
    """Return the length-weighted fraction of a fingerprint's chunks that are also in ``other``.

    For an empty fingerprint, returns 1 if ``other`` is also empty and 0 otherwise.
    """

    def total_bytes(chunks: Column) -> Column:
        zero = lit(0).cast("bigint")
        return aggregate(
            chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
        )

    ratio = try_divide(
        total_bytes(array_intersect(fingerprint, other)), total_bytes(fingerprint)
    )
    return coalesce(ratio, (size(other) == 0).cast("double"))


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a hex string with 16 digits per chunk."""
    hex_chunks = transform(fingerprint, lambda chunk: lpad(F.hex(chunk), 16, "0"))
    return lower(array_join(hex_chunks, ""))


def split_chunks(data: bytes, chunk_bytes: int = CHUNK_BYTES) -> Iterator[bytes]:
    """Split ``data`` where the gear hash of the last 32 bytes falls below a threshold.

    Uses normalized chunking: a boundary is half as likely before the target size and twice as
    likely after it, which narrows the chunk size distribution.
    """
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    strict_boundaries = (hashes < 2**31 // chunk_bytes).tobytes()
    lenient_boundaries = (hashes < 2**33 // chunk_bytes).tobytes()
    min_size = chunk_bytes // _SIZE_RANGE
    max_size = chunk_bytes * _SIZE_RANGE
    start = 0
    while start < len(data):
        boundary = strict_boundaries.find(1, start + min_size - 1, start + chunk_bytes)
        if boundary < 0:
            boundary = lenient_boundaries.find(1, start + chunk_bytes, start + max_size)
        end = start + max_size if boundary < 0 else boundary + 1
        yield data[start:end]
        start = end


def _hash_distinct_chunks(text: str, chunk_bytes: int) -> np.ndarray:
    chunks = split_chunks(text.encode(), chunk_bytes)
    digests = {
        xxhash.xxh3_64_intdigest(chunk) & ~_LENGTH_MASK | len(chunk) for chunk in chunks
    }
    return np.sort(np.fromiter(digests, np.uint64, len(digests)).view(np.int64))
