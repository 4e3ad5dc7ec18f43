"""Group near-duplicate documents by the SimHash of their word shingles.

Texts are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than the
shingle size forms a single shingle. A null text or one without words has fingerprint zero and is
grouped like any other. Each row is fingerprinted from its own full text, even if its id is null or
duplicated. Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns no rows.
"""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, to_json

from cinetally.llm.documents import with_row_key, row_key
from cinetally.llm.hamming import find_spanning_edges
from cinetally.llm.tasks import map_text
from cinetally.operators.graph import connected_components
from cinetally.operators.joins import lookup_join, sparse_join
from cinetally.operators.ranking import first_per_group
from cinetally.sources.scratch import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes."""
    words = text.encode().lower().split()
    shifted_words = (words[i:] for i in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority_bits).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is null only if every row in the group has a null id.
    """
    return _assign_canonical_keys(docs, shingle_words, max_distance).select(
        "row_key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns."""
    duplicate_keys_df = checkpoint(
        _assign_canonical_keys(docs, shingle_words, max_distance)
        .groupBy("row_key", (col("row_key") == col("keeper")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    keyed_df = with_row_key(docs)
    deduped_df = sparse_join(
        keyed_df, duplicate_keys_df, ["row_key"], "count", "left_anti"
    )
    tied_keys_df = duplicate_keys_df.filter("stays")
    if not tied_keys_df.isEmpty():
        tied_rows_df = sparse_join(
            keyed_df, tied_keys_df, ["row_key"], "count", "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            first_per_group(tied_rows_df, ["row_key"], [to_json("row")])
        )
    return deduped_df.select("row.*")


def _assign_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``row_key`` with its ``fingerprint`` and its group's canonical key, ``keeper``.

    Identical fingerprints are aggregated first, so the similarity search sees each one only once.
    """
    fingerprint = map_text(
        col("text"), partial(simhash, shingle_words=shingle_words), "bigint"
    )
    hashed_df = checkpoint(docs.select(row_key(), fingerprint.alias("fingerprint")))
    nulls_last_key = struct(col("row_key.doc_id").isNull().alias("no_id"), "row_key")
    fingerprints_df = checkpoint(
        hashed_df.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first"), count("*").alias("n")
        )
    )
    components_df = connected_components(
        find_spanning_edges(fingerprints_df.select("fingerprint"), max_distance)
    )
    labeled_df = fingerprints_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates_df = checkpoint(
        labeled_df.filter((col("n") > 1) | col("component").isNotNull()).withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    canonical_key = F.min("first")["row_key"].alias("keeper")
    group_size = count("*").alias("classes")
    groups_df = checkpoint(
        duplicates_df.groupBy("component").agg(canonical_key, group_size)
    )
    canonical_df = lookup_join(duplicates_df, groups_df, ["component"], "classes")
    canonical_df = checkpoint(canonical_df.select("fingerprint", "n", "keeper"))
    return lookup_join(hashed_df, canonical_df, ["fingerprint"], "n", "left").select(
        "row_key", "fingerprint", coalesce("keeper", "row_key").alias("keeper")
    )
