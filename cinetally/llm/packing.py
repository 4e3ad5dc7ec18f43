"""Pack tokenized documents into training sequences with bounded-space online best-fit bin packing.

Each document is its token ids plus an end marker, so a null or empty text is just the marker. Only
documents longer than a sequence are split. Every row is packed, including duplicates and rows with
a null id. Columns other than ``doc_id`` and ``text`` are ignored. The result is independent of row
order, so task retries are deterministic. Input partitioning only matters when one id has more rows
than a shard. Empty input produces no sequences.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cinetally.llm.tasks import Batches, to_batch_function, map_partitions, map_tuples
from cinetally.llm.tokens import (
    BYTES_PER_ID,
    TextEncoder,
    default_tokenizer_path,
    pack_token_ids,
)
from cinetally.operators.joins import find_hot_keys, with_task_count

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
MAX_OPEN_BINS = 256
# Shards are packed independently and each leaves some bins partly filled, so avoid small shards.
DOCS_PER_SHARD = 4096

# With a larger buffer, long pieces would close bins before the short pieces could fill them.
_BUFFERED_PIECES_PER_BIN = 2
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class BestFitPacker:
    """Online bin packer that places each item in the open bin with the tightest fit.

    Bit ``f`` of a bitset is set when an open bin has exactly ``f`` free space, so one shift finds
    the best bin. If a new bin would exceed the open bin limit, the fullest is closed first. Ties
    go to the most recently used bin.
    """

    def __init__(self, capacity: int, max_open_bins: int) -> None:
        self._capacity = capacity
        self._max_open = max_open_bins
        self._free_sizes = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)
        self._open = self._started = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if fit_mask := self._free_sizes >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if size < self._capacity and self._open == self._max_open:
                self._take(_lowest_set_bit(self._free_sizes))
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if remaining := free_space - size:
            self._bins_by_free[remaining].append(bin_id)
            self._free_sizes |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_free[free_space]
        if len(bins) == 1:
            self._free_sizes ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    open_bins: int = MAX_OPEN_BINS,
    docs_per_shard: int = DOCS_PER_SHARD,
) -> DataFrame:
    """Return one row per packed piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    When a document is split, every piece except the first fills a whole sequence. ``start`` is the
    piece's token offset in its document, ``offset`` is its token offset in its sequence, and ``ids``
    holds little-endian unsigned 32-bit integers. Only the driver needs to read the tokenizer file.
    """
    if min(sequence_tokens, open_bins, docs_per_shard) < 1:
        raise ValueError(
            "The sequence length, open bins and shard size must be positive"
        )
    definition = Path(tokenizer_path or default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    split_fn = partial(
        _split_into_pieces,
        definition=definition,
        capacity=sequence_tokens,
        end_id=end_id,
    )
    pieces = map_partitions(
        docs.select("doc_id", "text"),
        to_batch_function(split_fn, _PIECE_SCHEMA),
        _PIECE_SCHEMA,
    )
    num_shards = max(1, math.ceil(docs.count() / docs_per_shard))
    hot_keys = find_hot_keys(
        docs.groupBy("doc_id").count(), ["doc_id"], "count", docs_per_shard
    )
    sharded = _with_shard(pieces, hot_keys, num_shards)
    # Assigning shards to partitions round-robin balances tasks better than hash partitioning.
    num_partitions = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = sharded.repartitionById(num_partitions, col("shard").cast("int"))
    return map_tuples(
        partitioned.sortWithinPartitions("shard", "doc_id", "piece", "start", "ids"),
        _pack_shards,
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint",
        capacity=sequence_tokens,
        open_bins=open_bins,
        shards=num_shards,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets"))
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _split_into_pieces(
    batches: Batches, definition: str, capacity: int, end_id: int
) -> Iterator[tuple]:
    encode = TextEncoder(definition)
    end_marker = pack_token_ids([end_id])
    encoded = (
        zip(b["doc_id"].to_pylist(), encode(b["text"]), strict=True) for b in batches
    )
    for doc_id, text_ids in chain.from_iterable(encoded):
        ids = text_ids + end_marker
        num_tokens = len(ids) // BYTES_PER_ID
        for piece, end in enumerate(
            range(num_tokens % capacity or capacity, num_tokens + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, ids[
                start * BYTES_PER_ID : end * BYTES_PER_ID
            ]


def _with_shard(pieces: DataFrame, hot_keys: DataFrame, shards: int) -> DataFrame:
    """Assign each piece a ``shard`` by content hash, salting hot keys with the partition id."""
    salt = when(col("tasks") > 1, spark_partition_id())
    shard = pmod(xxhash64("doc_id", "piece", "ids", salt), lit(shards)).alias("shard")
    return with_task_count(pieces, hot_keys, ["doc_id"]).select(shard, *pieces.columns)


def _pack_shards(
    rows: Iterable[tuple], capacity: int, open_bins: int, shards: int
) -> Iterator[tuple]:
    for shard, pieces in groupby(rows, itemgetter(0)):
        packer = BestFitPacker(capacity, open_bins)
        # Pack each buffer longest first, so that the short pieces fill the gaps.
        while buffer := list(islice(pieces, _BUFFERED_PIECES_PER_BIN * open_bins)):
            buffer.sort(key=lambda row: len(row[-1]), reverse=True)
            for _, doc_id, piece, start, length, ids in buffer:
                bin_id, offset = packer.place(length)
                yield doc_id, piece, start, length, ids, bin_id * shards + shard, offset
