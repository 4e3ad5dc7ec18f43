"""Link 64-bit fingerprints within a Hamming radius using bit-sliced comparison.

Spark buckets fingerprints that match on enough blocks of bits, so every close pair shares a bucket.
Each task transposes its fingerprints into bit planes: one machine word holds the same bit of 64
fingerprints. A query is compared with all 64 at once, plane by plane. Distances are accumulated in
carry-save counters, also stored as planes, and a block exits early once all its distances exceed
the radius.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, from_json, lit, xxhash64

from cinetally.llm.tasks import Batches, map_partitions
from cinetally.operators.counts import count_by
from cinetally.operators.joins import lookup_join
from cinetally.sources.scratch import checkpoint

# Larger buckets are split using longer keys, without losing any close pairs.
MAX_BUCKET_SIZE = 4096

_LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
# Keys are sized so that a bucket holds at most about 2**8 unrelated fingerprints.
_BUCKET_BITS = 8
_COMPARISON_BATCH_SIZE = 16_384
_EARLY_EXIT_INTERVAL = 8


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each bucket
    yields a spanning forest, so the edge count scales with fingerprints rather than close pairs.
    """
    if not 0 <= radius < max_bucket_size.bit_length():
        raise ValueError(
            f"The radius must be from 0 to {max_bucket_size.bit_length() - 1}"
        )
    buckets = _assign_bounded_buckets(fingerprints, radius, max_bucket_size).select(
        "bucket", "fingerprint"
    )
    sorted_buckets = buckets.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return map_partitions(
        sorted_buckets, _build_spanning_forests, "src bigint, dst bigint", radius=radius
    ).distinct()


def build_key_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return signed masks such that any two fingerprints within ``radius`` match under at least one.

    The differing bits span at most ``radius`` blocks, so each mask excludes that many. Larger
    inputs use more blocks, which gives longer keys at the cost of more masks.
    """
    num_blocks = radius + 1
    while (
        num_blocks < radius + 3
        and 64 - 64 * radius / num_blocks < num_fingerprints.bit_length() - _BUCKET_BITS
    ):
        num_blocks += 1
    # Interleave the blocks to spread the unmasked bits across planes, which helps early exit.
    masks = [
        sum(1 << bit for bit in range(64) if bit % num_blocks not in excluded_blocks)
        for excluded_blocks in combinations(range(num_blocks), radius)
    ]
    return _to_signed(masks)


def extend_mask(mask: int, radius: int) -> list[int]:
    """Return longer masks that together cover every pair within ``radius`` matched by ``mask``."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return _to_signed(
        [
            mask % 2**64 | sum(free_bits[block :: radius + 1])
            for block in range(radius + 1)
        ]
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into a matrix where ``[bit, block]`` holds that bit of the block's 64 fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def match_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return, for each query, a bitmask of the given ``lanes`` of its block within ``radius``."""
    # Bias the counters so that they overflow as soon as the distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(queries), -(bias >> d & 1)).view(np.uint64)
        for d in range(counter_bits)
    ]
    result = np.zeros_like(lanes)
    active = np.arange(len(queries))
    for bit in range(0, 64, 2):
        a, b = (
            planes[i][blocks] ^ ((queries >> i & 1) * _ALL_LANES_MASK)
            for i in (bit, bit + 1)
        )
        partial_sum = a ^ b
        counters[0], carry = counters[0] ^ partial_sum, (a & b) | (
            counters[0] & partial_sum
        )
        for digit in range(1, counter_bits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % _EARLY_EXIT_INTERVAL == 0:
            remaining = np.flatnonzero(lanes)
            state = (active, queries, blocks, lanes, *counters)
            active, queries, blocks, lanes, *counters = (
                values[remaining] for values in state
            )
            if not len(remaining):
                break
    result[active] = lanes
    return result


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < ends[i]`` of fingerprints within ``radius``."""
    planes = to_bit_planes(fingerprints)
    query_indices = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_blocks = (query_indices + 1) // _LANES
    block_counts = (ends[query_indices] - 1) // _LANES - first_blocks + 1
    offsets = np.cumsum(block_counts) - block_counts
    num_comparisons = int(block_counts.sum())
    for batch_start in range(0, num_comparisons, _COMPARISON_BATCH_SIZE):
        comparison_ids = np.arange(
            batch_start, min(batch_start + _COMPARISON_BATCH_SIZE, num_comparisons)
        )
        query_ids = np.searchsorted(offsets, comparison_ids, "right") - 1
        indices = query_indices[query_ids]
        blocks = first_blocks[query_ids] + comparison_ids - offsets[query_ids]
        skip_low = np.maximum(indices + 1 - blocks * _LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * _LANES - ends[indices], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        lanes = match_lanes_within_radius(
            planes, fingerprints[indices], blocks, lanes, radius
        )
        matches = np.flatnonzero(lanes)
        rows, columns = np.nonzero(_unpack_bits(lanes[matches]))
        yield indices[matches[rows]], blocks[matches[rows]] * _LANES + columns


def _assign_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Assign every close pair to a shared ``bucket`` of at most ``max_bucket_size`` fingerprints.

    Oversized buckets are re-keyed on more bits. This terminates after a few passes, because a key
    with few free bits can only match a limited number of distinct fingerprints.
    """
    masks = lit(build_key_masks(radius, fingerprints.count())).cast("array<bigint>")
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    bounded_dfs = []
    while True:
        keyed = fingerprints.select("fingerprint", explode(masks).alias("mask"))
        keyed = keyed.withColumn("bucket", bucket)
        oversized = checkpoint(
            count_by(keyed, "bucket", "mask").filter(col("n") > max_bucket_size)
        )
        masks_to_extend = [
            row.mask for row in oversized.select("mask").distinct().collect()
        ]
        if not masks_to_extend:
            return reduce(DataFrame.unionByName, bounded_dfs, keyed)
        bounded_dfs.append(
            lookup_join(keyed, oversized, ["bucket", "mask"], "n", "left_anti")
        )
        fingerprints = checkpoint(
            lookup_join(keyed, oversized, ["bucket", "mask"], "n", "left_semi")
        )
        extended_masks_json = json.dumps(
            {mask: extend_mask(mask, radius) for mask in masks_to_extend}
        )
        masks = from_json(lit(extended_masks_json), "map<string, array<bigint>>")[
            expr("string(mask)")
        ]


def _to_signed(values: list[int]) -> list[int]:
    return np.array(values, np.uint64).view(np.int64).tolist()


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    as_bytes = words.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def _build_spanning_forests(batches: Batches, radius: int) -> Batches:
    """Run union-find per bucket and link each fingerprint to the first one in its component."""
    for buckets, fingerprints in _rebatch_by_bucket(batches):
        root = np.arange(len(buckets))
        ends = np.searchsorted(buckets, buckets, "right")
        for left, right in find_close_pairs(fingerprints.view(np.uint64), ends, radius):
            while len(unmerged := np.flatnonzero(root[left] != root[right])):
                left = root[left[unmerged]]
                right = root[right[unmerged]]
                np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(root, grandparent := root[root]):
                    root = grandparent
        non_roots = np.flatnonzero(root != np.arange(len(root)))
        yield pa.record_batch(
            {"src": fingerprints[non_roots], "dst": fingerprints[root[non_roots]]}
        )


def _rebatch_by_bucket(batches: Batches) -> Iterator[np.ndarray]:
    """Regroup sorted batches into arrays of buckets and fingerprints, split on bucket boundaries."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.hstack(
            [pending, np.stack([batch["bucket"], batch["fingerprint"]])]
        )
        last_bucket_start = np.searchsorted(pending[0], pending[0, -1])
        yield pending[:, :last_bucket_start]
        pending = pending[:, last_bucket_start:]
    yield pending
