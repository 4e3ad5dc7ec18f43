"""Vectorized byte-level BPE merging over an Arrow array of pre-tokens."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = "".join(
    chr(0x100 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# Merging is quadratic in pre-token length, so longer pre-tokens fall back to the tokenizer.
_MAX_BYTES = 48
_HASH_TABLE_SIZE = 1_000_003
_NO_MERGE_RANK = np.iinfo(np.int32).max


class BpeMerger:
    """Encodes pre-tokens as token ids, packed as little-endian unsigned 32-bit integers.

    Like the tokenizer, it always merges the lowest-ranked pair first, taking the leftmost on ties.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model
        model_config = json.loads(tokenizer.to_str())["model"]
        vocab = model_config["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model_config["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], "<u4"
        ).reshape(-1, 3)
        self._merged_ids = merges[:, 2].copy()
        keys, ranks = np.unique(
            _pack_pair_keys(merges[:, 0], merges[:, 1]), return_index=True
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._key_ranks = np.append(ranks, _NO_MERGE_RANK).astype(np.int32)
        # Each hash table slot holds the index of its key, or -1 on a collision.
        slots = keys % _HASH_TABLE_SIZE
        self._places = np.zeros(_HASH_TABLE_SIZE, np.int32)
        self._places[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(keys))
        )
        self._byte_ids = np.array(
            [vocab[character] for character in BYTE_TO_UNICODE], "<u4"
        )
        self._byte_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids)

    def __call__(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids of each pre-token. Inputs must be non-empty binary values."""
        lengths = np.asarray(pc.binary_length(pre_tokens))
        done_rows = [np.flatnonzero(lengths > _MAX_BYTES)]
        long_pre_tokens = pre_tokens.take(done_rows[0]).to_pylist()
        done_ids = [pa.array(map(self._merge_one, long_pre_tokens), pa.binary())]
        rows = np.empty(0, int)
        ids = np.empty(0, "<u4")
        ranks = np.empty(0, np.int32)
        # Active rows share one width: each merge removes a symbol, then rows of the new width are added.
        for width in range(lengths[lengths <= _MAX_BYTES].max(initial=0), 0, -1):
            if len(new_rows := np.flatnonzero(lengths == width)):
                data = pre_tokens.take(new_rows).buffers()[2]
                byte_values = np.frombuffer(data, np.uint8, len(new_rows) * width)
                new_ranks = self._byte_ranks[byte_values, np.roll(byte_values, -1)]
                new_ranks[width - 1 :: width] = _NO_MERGE_RANK
                rows = np.append(rows, new_rows)
                ranks = np.append(ranks, new_ranks)
                ids = np.append(ids, self._byte_ids.take(byte_values))
            merge_positions = ranks.reshape(-1, width).argmin(axis=1) + np.arange(
                0, len(ids), width
            )
            is_done = ranks[merge_positions] == _NO_MERGE_RANK
            final_ids = ids.reshape(-1, width)[is_done].ravel()
            done_rows.append(rows[is_done])
            done_ids.append(
                slice_bytes(
                    final_ids,
                    np.arange(0, len(final_ids) + 1, width) * final_ids.itemsize,
                )
            )
            merge_positions = merge_positions[~is_done]
            self._merge_at(merge_positions, ids, ranks, width)
            keep_mask = np.repeat(~is_done, width)
            keep_mask[merge_positions + 1] = False
            rows = rows[~is_done]
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
        return pa.concat_arrays(done_ids).take(np.concatenate(done_rows).argsort())

    def _merge_at(
        self, positions: np.ndarray, ids: np.ndarray, ranks: np.ndarray, width: int
    ) -> None:
        """Write each merged id to its pair's left position and update the adjacent pair ranks."""
        merged_ids = self._merged_ids.take(ranks[positions])
        column = positions % width
        left_ranks = self._ranks(ids[positions - 1], merged_ids)
        right_ranks = self._ranks(merged_ids, ids.take(positions + 2, mode="clip"))
        ids[positions] = merged_ids
        ranks[positions - 1] = np.where(column > 0, left_ranks, _NO_MERGE_RANK)
        ranks[positions] = np.where(column + 2 < width, right_ranks, _NO_MERGE_RANK)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = _pack_pair_keys(left, right)
        indices = self._places.take(keys % _HASH_TABLE_SIZE)
        is_collision = indices < 0
        indices[is_collision] = self._keys.searchsorted(keys[is_collision])
        return np.where(
            self._keys.take(indices) == keys,
            self._key_ranks.take(indices),
            _NO_MERGE_RANK,
        )

    def _merge_one(self, pre_token: bytes) -> bytes:
        tokens = self._model.tokenize(
            pre_token.decode("latin-1").translate(BYTE_TO_UNICODE)
        )
        return np.array([token.id for token in tokens], "<u4").tobytes()


def slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the bytes of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
