"""Encode texts as token ids using a ``tokenizers`` file."""

import os
import re
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from cinetally.llm.merges import BYTE_TO_UNICODE, BpeMerger, slice_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BYTES_PER_ID = 4

# The pre-tokenization pattern that byte-level BPE applies before merging.
_PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ONLY_LETTERS_PATTERN = r"^ ?\pL+$"
# Libraries disagree on the Unicode category of recently assigned code points.
_UNASSIGNED_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"
# Lookup tables for the UTF-8 lead bytes of whitespace and for ASCII letters.
_IS_SPACE_LEAD_BYTE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER_BYTE = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Cached words are rehashed with every batch, so a larger cache would cost more than it saves.
_MAX_KNOWN_WORDS = 100_000


def default_tokenizer_path() -> str:
    """Return the path of the default byte-level BPE file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Name a tokenizer file, or set TOKENIZER_DIR for {DEFAULT_TOKENIZER}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encode texts in :func:`pack_token_ids` format, without special tokens, truncation or padding.

    A plain byte-level BPE encodes each word independently. In that case, the ids of the most
    frequent words are cached and BPE merges run on a batch's remaining words all at once, which
    produces the same ids much faster.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        self._uses = np.empty(0, int)
        self._merge = (
            BpeMerger(self._tokenizer)
            if _is_plain_byte_level_bpe(self._tokenizer)
            else None
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        fallback_patterns = [_UNASSIGNED_PATTERN, *map(re.escape, added_tokens)]
        self._needs_whole_text = "|".join(fallback_patterns) if self._merge else ""

    def __call__(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, treating null as an empty string."""
        texts = texts.fill_null("")
        fallback_mask = pc.match_substring_regex(texts, self._needs_whole_text)
        fast_path_ids = iter(
            self._encode_by_word(texts.filter(pc.invert(fallback_mask)))
        )
        for text, use_fallback in zip(texts, fallback_mask.to_pylist(), strict=True):
            yield (
                self._encode_whole(text.as_py())
                if use_fallback
                else next(fast_path_ids).as_py()
            )

    def _encode_whole(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.binary())
        words = _split_words([text.as_buffer() for text in texts])
        dict_encoded = pa.concat_arrays(
            [self._known_words, words.values]
        ).dictionary_encode()
        n_cached = len(self._known_words)
        ids = pa.concat_arrays(
            [self._known_ids, self._word_ids(dict_encoded.dictionary.slice(n_cached))]
        )
        word_indices = dict_encoded.indices.slice(n_cached)
        self._remember(
            dict_encoded.dictionary, ids, np.bincount(word_indices, minlength=len(ids))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(word_indices)), b""
        )

    def _remember(self, words: pa.Array, ids: pa.Array, counts: np.ndarray) -> None:
        """Cache the most frequent of ``words``, which must start with the already cached words."""
        counts[: len(self._uses)] += self._uses
        top_indices = np.sort(np.argsort(-counts)[:_MAX_KNOWN_WORDS])
        self._known_words, self._known_ids = words.take(top_indices), ids.take(
            top_indices
        )
        self._uses = counts[top_indices]

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Most words are a single pre-token; the rest are split."""
        is_single = np.asarray(
            pc.match_substring_regex(words.cast(pa.string()), _ONLY_LETTERS_PATTERN)
        )
        single_indices = np.flatnonzero(is_single)
        split_indices = np.flatnonzero(~is_single)
        split_words = [
            _PRE_TOKEN_PATTERN.findall(word.decode())
            for word in words.take(split_indices).to_pylist()
        ]
        pre_tokens = pa.array(split_words, pa.list_(pa.binary()))
        ids = self._merge(
            pa.concat_arrays([pre_tokens.values, words.take(single_indices)])
        )
        joined_ids = pc.binary_join(
            pa.ListArray.from_arrays(pre_tokens.offsets, ids), b""
        )
        original_order = np.append(split_indices, single_indices).argsort()
        return pa.concat_arrays([joined_ids, ids.slice(len(pre_tokens.values))]).take(
            original_order
        )


def _split_words(texts: Sequence[pa.Buffer]) -> pa.ListArray:
    """Split at guaranteed pre-token boundaries: after ASCII letters and before a leading space."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~_IS_SPACE_LEAD_BYTE[data[1:]]
    is_boundary[text_starts - 1] = False
    is_letter = _IS_LETTER_BYTE[data]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        boundaries.searchsorted(text_starts), slice_bytes(data, boundaries)
    )


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.ignore_merges
            or model.end_of_word_suffix
            or model.continuing_subword_prefix
        )
        and not model.dropout
        and None not in map(model.token_to_id, BYTE_TO_UNICODE)
    )
