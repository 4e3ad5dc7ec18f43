"""Join strategies for skewed keys and lookup tables that may be too large to broadcast."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, NumericType, StructField

# Approximate number of narrow rows that one task can join in a few seconds.
ROWS_PER_TASK = 1_000_000
# Caps the hot key list. Any key beyond this rank has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Caps the row data of a broadcast lookup table; its hash table takes two to three times as much.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

# Expected number of sampled rows for a key that fills one task, when estimating frequencies.
_SAMPLES_PER_TASK = 100
# Maximum number of four-word Bloom filter blocks, which keeps it within the broadcast limit.
_FILTER_BLOCKS = 1 << 19
_BLOOM_WORD_COLUMNS = ("_word_0", "_word_1", "_word_2", "_word_3")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup`` with few rows per key, at any size and skew.

    The lookup's size is measured, since Spark's estimate for a derived table can be far off. A
    small lookup is broadcast to avoid shuffling ``rows``; otherwise this uses :func:`salted_join`.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, frequency, how)


def tiered_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], frequency: str
) -> DataFrame:
    """Run an inner :func:`lookup_join` against a lookup of unique keys, most of which are rare.

    The most frequent keys are broadcast, up to the size limit, and only rows with the remaining
    keys are shuffled. If the lookup does not fit entirely, ``rows`` is scanned twice.
    """
    cutoff = broadcast_cutoff(lookup, frequency)
    if not cutoff:
        return rows.join(broadcast(lookup), list(keys))
    is_frequent = col(frequency) > cutoff
    broadcast_joined = rows.join(
        broadcast(lookup.filter(is_frequent)), list(keys), "left"
    )
    unmatched = broadcast_joined.filter(col(frequency).isNull()).select(rows.columns)
    shuffle_joined = salted_join(
        unmatched, lookup.filter(~is_frequent), keys, frequency
    )
    return broadcast_joined.filter(is_frequent).unionByName(shuffle_joined)


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, semi or anti :func:`lookup_join` for wide rows that mostly have no match.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only rows that pass it are shuffled. The false positive rate is 4% at 20 million keys. A more
    saturated filter prunes fewer rows, but the result always equals that of a plain join.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"A sparse join is inner, left_semi or left_anti, not {how!r}")
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError("The keys are hashed, so both sides need the same types")
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    candidates, unmatched = _split_by_bloom_filter(rows, lookup, keys)
    joined = salted_join(candidates, lookup, keys, frequency, how)
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def split_duplicate_candidates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split materialized ``rows`` into possible duplicates by ``key`` and definitely unique rows.

    Only the keys are shuffled, and null is treated as a regular key. Duplicate keys are broadcast
    as a bounded-size Bloom filter, whose false positives put unique rows in the first DataFrame.
    """
    duplicate_keys = (
        rows.groupBy(key).agg(F.count("*").alias("_rows")).filter(col("_rows") > 1)
    )
    return _split_by_bloom_filter(rows, duplicate_keys, [key])


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a materialized DataFrame to check whether it is small enough to broadcast."""
    return (
        df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_cutoff(df: DataFrame, frequency: str) -> int:
    """Return the lowest cutoff such that the rows with a greater ``frequency`` can be broadcast.

    ``df`` should be materialized. Frequencies are positive, so the cutoff is 0 if all rows fit.
    Only the distinct rounded-up frequencies are collected to the driver, and there are few of them.
    """
    sizes = df.groupBy(ceil(frequency)).agg(F.sum(_estimate_row_bytes(df))).collect()
    total_bytes = 0
    for count, size in sorted(sizes, reverse=True):
        total_bytes += size
        if total_bytes > MAX_BROADCAST_BYTES:
            return count
    return 0


def semi_join_movies(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep the rows whose ``movie_id`` is in the materialized ``lookup``."""
    return lookup_join(rows, lookup.select("movie_id"), ["movie_id"], how="left_semi")


def anti_join_movies(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep the rows whose ``movie_id`` is not in the materialized ``lookup``."""
    return lookup_join(rows, lookup.select("movie_id"), ["movie_id"], how="left_anti")


def find_hot_keys(
    frequencies: DataFrame,
    keys: Sequence[str],
    frequency: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Find the keys with more than ``rows_per_task`` rows, for use with :func:`with_task_count`.

    The result is broadcast. Keys are identified by their hash, so it has at most ``MAX_HOT_KEYS``
    rows of two numeric columns.
    """
    return broadcast(
        frequencies.filter(col(frequency) > rows_per_task)
        .select(xxhash64(*keys).alias("_key_hash"), frequency)
        .orderBy(desc(frequency), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .groupBy("_key_hash")
        .agg(ceil(F.max(frequency) / rows_per_task).cast("int").alias("tasks"))
    )


def with_task_count(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``tasks``, the number of tasks needed for each row's key (1 unless the key is hot)."""
    joined = rows.withColumn("_key_hash", xxhash64(*keys)).join(
        hot_keys, "_key_hash", "left"
    )
    return joined.select(*rows.columns, coalesce("tasks", lit(1)).alias("tasks"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    frequency: str | None = None,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a salted inner, left, semi or anti join against a ``lookup`` with few rows per key.

    Rows with a hot key are salted across as many tasks as needed, and the matching lookup rows are
    replicated for each salt. If the lookup is materialized and contains all hot keys, ``frequency``
    can name its column of approximate counts per key in ``rows``; otherwise the counts are
    estimated by sampling ``rows``. The result equals that of a plain join, even with wrong counts.

    The salt is a hash of the row's values and partition id. This spreads even exact duplicates
    and, unlike a random salt, is deterministic across task retries.
    """
    if frequency is None:
        hot_keys = find_hot_keys(
            _estimate_key_counts(rows, keys, rows_per_task), keys, "n", rows_per_task
        )
    else:
        hot_keys = find_hot_keys(lookup, keys, frequency, rows_per_task)
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), "tasks") + 1
    row_salt = when(col("tasks") > 1, salt).otherwise(1).alias("_salt")
    all_salts = explode(sequence(lit(1), "tasks")).alias("_salt")
    salted_rows = with_task_count(rows, hot_keys, keys).select(*rows.columns, row_salt)
    replicated_lookup = with_task_count(lookup, hot_keys, keys).select(
        *lookup.columns, all_salts
    )
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def _split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``lookup`` and those that definitely are not.

    The low bits of the key hash select a block, and the high bits select one bit in each word.
    """
    key_hash = xxhash64(*keys)
    block = pmod(key_hash, lit(_FILTER_BLOCKS)).alias("_block")
    one = lit(1).cast("bigint")
    bits = {
        word: call_function(
            "shiftleft", one, shiftright(key_hash, 32 + 6 * i).bitwiseAND(63)
        )
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    blocks = lookup.groupBy(block).agg(
        *(bit_or(bit).alias(word) for word, bit in bits.items())
    )
    probed = rows.select("*", block).join(broadcast(blocks), "_block", "left")
    all_bits_set = reduce(
        and_, (col(word).bitwiseAND(bit) != 0 for word, bit in bits.items())
    )
    may_match = coalesce(all_bits_set, lit(False))
    temp_cols = ("_block", *_BLOOM_WORD_COLUMNS)
    return probed.filter(may_match).drop(*temp_cols), probed.filter(~may_match).drop(
        *temp_cols
    )


def _estimate_key_counts(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Estimate the row count ``n`` of frequent keys from a sample. Used only to guide salting."""
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    sampled = rows.select(*keys).sample(fraction=fraction, seed=0)
    return sampled.groupBy(*keys).agg((F.count("*") / fraction).alias("n"))


def _estimate_row_bytes(df: DataFrame) -> Column:
    return sum(map(_estimate_field_bytes, df.schema), lit(16).cast("bigint"))


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the size of a column's value in each row, in bytes."""
    data_type = field.dataType
    if isinstance(data_type, NumericType):
        return lit(8)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return 24 + 8 * zeroifnull(array_size(field.name))
    return 16 + zeroifnull(octet_length(col(field.name).cast("string")))
