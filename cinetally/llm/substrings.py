"""Remove passages that occur more than once in a corpus, using relative Lempel-Ziv parsing.

Each document is split into reference blocks and indexed. It is then parsed against itself and
against the candidate blocks found in the index, and its long factors are the duplicate spans.

The index only prunes blocks that cannot contribute a long factor. Each window of words uses its
minimizer (the shorter n-gram with the smallest hash) as a seed, so identical windows select
identical seeds and only about one word in twelve is indexed. If exactly two blocks share a seed,
each becomes the other's reference. Pairing all blocks of a more frequent seed would be quadratic,
so those blocks are reindexed by full window, and for each window a document gets only the block of
an adjacent posting as a reference.

Words are split on ASCII whitespace and compared without normalization; a null text has no words.
Rows with a null or duplicate id are separate documents, except that rows with the same id and text
count as one document and all receive its result. Texts are parsed in full regardless of length,
other columns are ignored, and empty input returns no rows.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    collect_set,
    count,
    lag,
    lead,
    struct,
    when,
    xxhash64,
)

from cinetally.llm.factoring import RollingHasher, find_long_factors
from cinetally.llm.spans import Span, find_gaps, merge_spans
from cinetally.llm.tasks import Batches, map_partitions, map_tuples, iter_tuples
from cinetally.sources.scratch import checkpoint

WINDOW_WORDS = 35
BLOCK_WORDS = 32

_POSTINGS_BATCH_SIZE = 500_000
_POSTINGS_SCHEMA = "key bigint, doc_key bigint, block int, source_key bigint, source_block int, met boolean"
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "spans array<struct<start_word: bigint, end_word: bigint>>"
)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def remove_duplicate_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` words that occurs more than once.

    All occurrences are removed, including repeats within one document. Returns, per row,
    ``doc_id``, the remaining ``text`` with its original whitespace (null stays null), ``n_words``
    before removal, ``n_removed`` and the removed word ``spans``.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    # All joins below read the same columns, so Spark shuffles texts once and reuses the exchange.
    texts_df = docs.select(
        xxhash64("doc_id", "text").alias("doc_key"), "doc_id", "text"
    )

    def find_candidates(rows: DataFrame) -> DataFrame:
        return _find_candidate_pairs(
            map_partitions(
                rows, _build_postings, _POSTINGS_SCHEMA, window_words=window_words
            )
        )

    # Pairing within a task depends on row order, so sort to keep task retries deterministic.
    seed_pairs_df = checkpoint(
        find_candidates(texts_df.sortWithinPartitions("doc_key")).distinct()
    )
    hot_blocks_df = (
        seed_pairs_df.filter("crowded").groupBy("doc_key").agg(collect_set("block"))
    )
    window_pairs_df = find_candidates(
        texts_df.join(hot_blocks_df.hint("merge"), "doc_key")
    )
    # Each posting is paired with at most a few others, so these lists grow only with document size.
    requests_df = (
        seed_pairs_df.filter(~F.col("crowded"))
        .unionByName(window_pairs_df)
        .filter(F.col("source_key").isNotNull())
        .select("source_key", "doc_key", "source_block")
        .distinct()
        .groupBy("source_key")
        .agg(collect_list(array("doc_key", "source_block")).alias("requests"))
        .withColumnRenamed("source_key", "doc_key")
    )
    blocks_df = map_tuples(
        texts_df.join(requests_df.hint("merge"), "doc_key"),
        _extract_reference_blocks,
        "doc_key bigint, words binary",
        window_words=window_words,
    )
    references_df = (
        blocks_df.repartition("doc_key").groupBy("doc_key").agg(collect_list("words"))
    )
    with_references_df = texts_df.join(references_df.hint("merge"), "doc_key", "left")
    return map_tuples(
        with_references_df,
        _deduplicate_partition,
        _RESULT_SCHEMA,
        window_words=window_words,
    )


def _find_candidate_pairs(postings_df: DataFrame) -> DataFrame:
    """Pair each block with an adjacent posting of its key; flag keys that may occur over twice."""
    key_window = Window.partitionBy("key").orderBy("doc_key", "block")
    location = struct(
        F.col("doc_key").alias("source_key"), F.col("block").alias("source_block")
    )
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_neighbors_df = postings_df.withColumns(
        {
            "in_batch": struct("source_key", "source_block"),
            "before": lag(location).over(key_window),
            "after": lead(location).over(key_window),
            "crowded": F.max("met").over(unbounded_window)
            | (count("*").over(unbounded_window) > 2),
        }
    )
    candidates = map(F.col, ("in_batch", "before", "after"))
    source = coalesce(
        *(when(col["source_key"] != F.col("doc_key"), col) for col in candidates)
    )
    return (
        with_neighbors_df.withColumn("source", source)
        .filter(F.col("crowded") | F.col("source").isNotNull())
        .select("doc_key", "block", "source.*", "crowded")
    )


def _build_postings(batches: Batches, window_words: int) -> Batches:
    """Index each text by its seeds or, if the row has a block list, by those blocks' windows."""
    seed_hasher = RollingHasher(window_words // 3 + 1)
    window_hasher = RollingHasher(window_words)
    buffer, n_buffered = [], 0
    for doc_key, _, text, *block_filter in iter_tuples(batches):
        words = (text or "").encode().split()
        if len(words) < window_words:
            continue
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        seed_hashes = seed_hasher(word_hashes)
        window_seeds = sliding_window_view(
            seed_hashes, window_words - seed_hasher.length + 1
        )
        seed_offsets = window_seeds.argmin(axis=1) + np.arange(len(window_seeds))
        if block_filter:
            is_indexed = np.isin(seed_offsets // BLOCK_WORDS, block_filter[0])
            keys = window_hasher(word_hashes)[is_indexed]
        else:
            is_indexed = np.diff(seed_offsets, prepend=-1) > 0
            keys = seed_hashes[seed_offsets[is_indexed]]
        blocks = seed_offsets[is_indexed] // BLOCK_WORDS
        buffer.append(
            np.stack([keys.view(np.int64), np.full(len(keys), doc_key), blocks])
        )
        n_buffered += len(keys)
        if n_buffered >= _POSTINGS_BATCH_SIZE:
            yield _combine_postings(*np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _combine_postings(*np.hstack(buffer))


def _combine_postings(
    keys: np.ndarray, doc_keys: np.ndarray, blocks: np.ndarray
) -> pa.RecordBatch:
    """Pair postings that share a key within this batch (map-side combine) and flag them ``met``.

    Only one of them keeps the key; the others are rekeyed. This avoids skew: a passage found in a
    third of the corpus would otherwise be shuffled to a single task.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    doc_keys = doc_keys[order]
    blocks = blocks[order]
    is_repeat = np.append(False, keys[1:] == keys[:-1])
    is_cross_doc_repeat = is_repeat & (doc_keys != np.roll(doc_keys, 1))
    source_idx = np.arange(len(keys)) + np.where(
        is_cross_doc_repeat, -1, np.roll(is_cross_doc_repeat, -1)
    )
    pairs = np.stack(
        [doc_keys, blocks, doc_keys[source_idx], blocks[source_idx]], axis=1
    )
    keys[is_repeat] = RollingHasher(4)(pairs[is_repeat].view(np.uint64).ravel())[
        ::4
    ].view(np.int64)
    is_unpaired = doc_keys[source_idx] == doc_keys
    postings = {
        "key": keys,
        "doc_key": doc_keys,
        "block": pa.array(blocks, pa.int32()),
        "source_key": pa.array(doc_keys[source_idx], mask=is_unpaired),
        "source_block": pa.array(blocks[source_idx], pa.int32(), mask=is_unpaired),
        "met": is_repeat | np.roll(is_repeat, -1),
    }
    return pa.record_batch(postings).take(np.unique(keys, return_index=True)[1])


def _extract_reference_blocks(
    rows: Iterable[tuple], window_words: int
) -> Iterator[tuple]:
    """Yield the blocks each document requests, padded to cover every window seeded in them.

    Duplicate rows are consecutive and processed once, so requesters do not get redundant copies.
    """
    for _, duplicate_rows in groupby(rows, itemgetter(0)):
        _, _, text, requests = next(duplicate_rows)
        words = (text or "").encode().split()
        spans_by_doc = defaultdict(list)
        for doc_key, block in requests:
            start = block * BLOCK_WORDS
            end = (block + 1) * BLOCK_WORDS
            spans_by_doc[doc_key].append(
                (max(start - window_words, 0), end + window_words)
            )
        for doc_key, spans in spans_by_doc.items():
            for start, end in merge_spans(spans):
                yield doc_key, b" ".join(words[start:end])


def _deduplicate_partition(rows: Iterable[tuple], window_words: int) -> Iterator[tuple]:
    window_hasher = RollingHasher(window_words)
    for _, doc_id, text, references in rows:
        text_bytes = (text or "").encode()
        words = text_bytes.split()
        blocks = map(bytes.split, set(references or ()))
        spans = merge_spans(find_long_factors(words, blocks, window_hasher))
        n_removed = sum(end - start for start, end in spans)
        yield doc_id, _remove_word_spans(text_bytes, spans) if spans else text, len(
            words
        ), n_removed, spans


def _remove_word_spans(text_bytes: bytes, spans: Iterable[Span]) -> str:
    """Return the text with the given word spans and their trailing whitespace removed."""
    in_word = _IS_WORD_BYTE.take(np.frombuffer(text_bytes, np.uint8))
    word_starts = np.append(
        np.flatnonzero(in_word & ~np.append(False, in_word[:-1])), len(text_bytes)
    )
    byte_spans = [
        (word_starts[start_word], word_starts[end_word])
        for start_word, end_word in spans
    ]
    return b"".join(
        text_bytes[start:end] for start, end in find_gaps(byte_spans, len(text_bytes))
    ).decode()
