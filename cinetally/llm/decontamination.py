"""Detect benchmark contamination in training documents, using only built-in Spark functions.

1. Slide windows of roughly an item's length over each document, one word at a time, and compute
   a 64-bit SimHash of each window's bigrams. Items of similar length share a window size. All of
   an item's windows are indexed, plus short ones that fit between the edits in a near-duplicate.
   Documents that share no shingle with the benchmark cannot pass step 3 and are filtered out first.
2. Split each fingerprint into blocks. Two fingerprints within Hamming distance ``radius`` differ
   by at most ``radius // blocks`` bits in some block, and the index lists every such variant of
   each block. An equi-join therefore finds all fingerprints within the radius.
3. Align the full item with the document at each match. The span is a leak if the weighted Jaccard
   similarity of its shingles and the item's meets the threshold. Shingles are weighted by inverse
   item frequency, so boilerplate instructions in a benchmark do not cause a match on their own.

Words are case-insensitive runs of letters and digits, or single Chinese and Japanese characters.
Null or empty text has no words, and an item shorter than one shingle matches nothing. Items with
the same words are deduplicated, keeping the smallest id. Each document row is evaluated on its own
full text, even if its id is null or duplicated. Columns other than ``doc_id`` and ``text`` are
ignored, and no leaks are reported if either table is empty.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log1p,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from cinetally.functions.evaluation import prevent_pushdown
from cinetally.llm.documents import with_row_key, row_key, text_or_empty
from cinetally.operators.joins import fits_broadcast, lookup_join, sparse_join
from cinetally.sources.scratch import checkpoint

# Window sizes in bigrams. They are odd so that the per-bit majority vote cannot tie.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)

# An edit can push all long windows outside the radius. With equally weighted five-word shingles,
# a near-duplicate with a similarity of at least 0.8 still has an unchanged window of this size.
_MAX_SHORT_WINDOW = 15
_READS_PER_STEP = 21
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^぀-鿿]]+|[぀-鿿]"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for SimHash candidate generation and shingle-based verification.

    Fewer ``blocks`` give a larger but more selective index, which suits a very large benchmark.
    """

    radius: int = 7
    blocks: int = 4
    shingle_words: int = 5
    min_similarity: float = 0.8

    def __post_init__(self) -> None:
        if self.blocks not in (2, 4, 8) or self.radius < 0 or self.shingle_words < 2:
            raise ValueError(
                "Use 2, 4 or 8 blocks, a radius from 0, and shingles from 2 words"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per leaked passage: ``row_key, item_id, start_word, end_word, similarity``.

    ``benchmark`` has ``item_id`` and ``text``. Word offsets are zero-based and end-exclusive. A
    span shifted by one word often matches too, so only the best of overlapping neighbours is kept.
    """
    span_window = Window.partitionBy("row_key", "item_key").orderBy(
        "start_word", "end_word"
    )
    prev_span, next_span = (
        shift(struct("*")).over(span_window) for shift in (lag, lead)
    )
    return (
        _find_matching_spans(docs, benchmark, config)
        .withColumns({"before": prev_span, "after": next_span})
        .filter(
            "(before.end_word > start_word AND before.similarity >= similarity) IS NOT TRUE"
        )
        .filter(
            "(after.start_word < end_word AND after.similarity > similarity) IS NOT TRUE"
        )
        .drop("item_key", "before", "after")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id, contaminated``, leaked ``item_ids`` and max ``similarity``."""
    leaks_by_row = _find_matching_spans(docs, benchmark, config).groupBy("row_key")
    leak_summary = leaks_by_row.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    return lookup_join(
        docs.select(row_key()), checkpoint(leak_summary), ["row_key"], how="left"
    ).select(
        "row_key.doc_id",
        col("similarity").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("similarity", lit(0.0)).alias("similarity"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    contaminated_keys = checkpoint(
        _find_matching_spans(docs, benchmark, config).select("row_key").distinct()
    )
    return sparse_join(
        with_row_key(docs), contaminated_keys, ["row_key"], how="left_anti"
    ).select("row.*")


def hamming_join(
    probes: DataFrame, indexed: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join rows of equal ``size`` whose ``fingerprint`` differs by at most ``radius`` bits.

    A pair appears once per matching block. The index is broadcast only if its measured size is
    small. Block variants are expanded on the probe side instead when only that avoids a shuffle.
    """
    width = 64 // blocks
    flip_masks_sql = ", ".join(
        f"{sum(1 << bit for bit in bits)}L"
        for count in range(radius // blocks + 1)
        for bits in combinations(range(width), count)
    )
    keys_sql = ", ".join(
        f"shiftleft(bigint(size * {blocks} + {block}), {width})"
        f" | (shiftrightunsigned(fingerprint, {block * width}) & {(1 << width) - 1}L)"
        for block in range(blocks)
    )
    block_keys = expr(f"explode(array({keys_sql}))")
    index = indexed.withColumn("block_key", block_keys).drop("size")
    index = checkpoint(index.withColumnRenamed("fingerprint", "indexed_fingerprint"))
    probes = probes.withColumn("block_key", block_keys)

    def explode_variants(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("flip", expr(f"explode(array({flip_masks_sql}))"))
        return exploded.withColumn("block_key", expr("block_key ^ flip")).drop("flip")

    if not fits_broadcast(explode_variants(index)) and fits_broadcast(index):
        joined = lookup_join(explode_variants(probes), index, ["block_key"])
    else:
        joined = lookup_join(probes, explode_variants(index), ["block_key"])
    return joined.filter(expr("bit_count(fingerprint ^ indexed_fingerprint)") <= radius)


def _find_matching_spans(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items = checkpoint(_prepare_benchmark_items(benchmark, config.shingle_words))
    texts = docs.select(row_key(), "text")
    hits = _find_candidate_windows(
        _filter_by_shared_shingle(texts, items, config.shingle_words), items, config
    )
    candidate_spans = collect_set(struct("item_key", "start_word", "n_words")).alias(
        "places"
    )
    candidates = checkpoint(hits.groupBy("row_key").agg(candidate_spans))
    candidate_docs = sparse_join(texts, candidates, ["row_key"])
    return _verify_candidates(candidate_docs, items, config)


def _filter_by_shared_shingle(
    texts: DataFrame, items: DataFrame, length: int
) -> DataFrame:
    """Keep texts that share a shingle with some item; all others have zero similarity."""
    item_shingles = checkpoint(_hash_shingles(items, [], length).distinct())
    doc_shingles = _hash_shingles(
        texts.select("row_key", _words()), ["row_key"], length
    )
    matched_keys = (
        sparse_join(doc_shingles, item_shingles, ["shingle"], how="left_semi")
        .select("row_key")
        .distinct()
    )
    return sparse_join(texts, checkpoint(matched_keys), ["row_key"], how="left_semi")


def _hash_shingles(texts: DataFrame, keys: Sequence[str], length: int) -> DataFrame:
    """Hash every n-gram of ``length`` ``words`` into a ``shingle`` column.

    This runs on every word in the corpus, so it avoids lambdas, which do not support codegen.
    """
    last_start = F.size("words") - length
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    shingle = xxhash64(*(get("words", col("start") + i) for i in range(length)))
    return texts.withColumn("start", explode(starts)).select(
        *keys, shingle.alias("shingle")
    )


def _words() -> Column:
    # Uppercasing matches "Straße" with "STRASSE", which lowercasing would not.
    return regexp_extract_all(upper(text_or_empty()), lit(_WORD_PATTERN), 0).alias(
        "words"
    )


def _hash_bigrams() -> Column:
    """Hash each pair of adjacent words."""
    next_words = F.slice("words", 2, F.size("words"))
    return transform(next_words, lambda word, i: xxhash64(get("words", i), word)).alias(
        "pairs"
    )


def _distinct_shingles(length: int) -> Column:
    """Return the distinct shingles of ``length`` words."""
    last_words = F.slice("words", length, F.size("words"))
    shingles = transform(
        last_words, lambda _, i: array_join(F.slice("words", i + 1, length), " ")
    )
    return array_distinct(shingles)


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items and assign each the largest window ``size`` that fits with a 20% margin."""
    n_words = F.size("words")
    eligible_sizes = [
        when(n_words > size + max(1, size // 5), size) for size in WINDOW_SIZES
    ]
    return (
        benchmark.groupBy(_words())
        .agg(F.min("item_id").alias("item_id"))
        .filter(n_words >= shingle_words)
        .withColumns(
            {
                "item_key": xxhash64("words"),
                "n_words": n_words,
                "size": greatest(lit(1), *eligible_sizes),
            }
        )
    )


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return the item's implied start in the document for each window pair within the radius."""
    item_sizes = array_distinct(array("size", least("size", lit(_MAX_SHORT_WINDOW))))
    items = items.withColumn("size", explode(item_sizes))
    sizes = sorted(row.size for row in items.select("size").distinct().collect()) or [1]
    item_windows = _fingerprint_windows(
        items.select("item_key", "n_words", "size", _hash_bigrams()),
        ["item_key", "n_words"],
        max(sizes),
    ).withColumnRenamed("start", "offset")
    doc_windows = _fingerprint_windows(
        texts.select("row_key", _words())
        .select("row_key", _hash_bigrams())
        .select("row_key", "pairs", explode(lit(sizes)).alias("size")),
        ["row_key"],
        max(sizes),
    )
    matches = hamming_join(doc_windows, item_windows, config.radius, config.blocks)
    start_word = (col("start") - col("offset")).alias("start_word")
    return matches.select("row_key", "item_key", start_word, "n_words")


def _fingerprint_windows(
    texts: DataFrame, keys: Sequence[str], max_size: int
) -> DataFrame:
    """Compute the SimHash ``fingerprint`` of the ``size`` bigrams in ``pairs`` at each ``start``.

    All 64 bit positions are counted in parallel by a tree of bitwise full adders. With 2^k - 1
    inputs, the final carry is the majority bit. Smaller windows are padded with alternating
    all-zero and all-one values, which cancel out. Each layer is a separate projection, so that
    Spark computes every partial sum only once.
    """
    last_start = F.size("pairs") - col("size")
    starts = when(last_start >= 0, sequence(lit(0), last_start))
    key_cols = [*keys, "size", "start"]
    windows = texts.withColumn("start", explode(starts))
    windows = windows.selectExpr(*key_cols, "slice(pairs, start + 1, size) AS hashes")
    input_indices = range((1 << max_size.bit_length()) - 1)
    terms = []
    for step_start in input_indices[::_READS_PER_STEP]:
        step_indices = input_indices[step_start : step_start + _READS_PER_STEP]
        layer = terms + [
            (0, f"coalesce(get(hashes, {i}), {-(i % 2)}L)") for i in step_indices
        ]
        while layer != terms:
            sum_exprs = [f"{sql} AS sum_{i}" for i, (_, sql) in enumerate(layer)]
            windows = windows.selectExpr(*key_cols, "hashes", *sum_exprs)
            terms = sorted((weight, f"sum_{i}") for i, (weight, _) in enumerate(layer))
            layer = _apply_adder_layer(terms)
        # Force a codegen boundary: one method for all steps would be too large for the JVM to compile.
        windows = windows.select(prevent_pushdown(struct("*")).alias("step")).select(
            "step.*"
        )
    return windows.selectExpr(*key_cols, f"{terms[-1][1]} AS fingerprint")


def _apply_adder_layer(terms: Sequence[tuple[int, str]]) -> list[tuple[int, str]]:
    """Replace each group of three terms of equal weight with their sum and carry."""
    next_layer = []
    for weight in sorted({weight for weight, _ in terms}):
        names = [name for term_weight, name in terms if term_weight == weight]
        while len(names) >= 3:
            a, b, c, *names = names
            next_layer.append((weight, f"{a} ^ {b} ^ {c}"))
            next_layer.append((weight + 1, f"({a} & {b}) | ({c} & ({a} | {b}))"))
        next_layer += [(weight, name) for name in names]
    return next_layer


def _verify_candidates(
    candidate_docs: DataFrame, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Keep the candidate spans in ``places`` that meet the weighted Jaccard threshold."""
    shingle = explode(_distinct_shingles(config.shingle_words)).alias("shingle")
    item_shingles = items.select("item_key", "item_id", shingle)
    shingle_freqs = checkpoint(
        item_shingles.groupBy("shingle").agg(F.count("*").alias("holders"))
    )
    weight = log1p(items.count() / coalesce("holders", lit(1)))
    item_weights = (
        lookup_join(item_shingles, shingle_freqs, ["shingle"], "holders")
        .groupBy("item_key", "item_id")
        .agg(
            F.sum(weight).alias("item_weight"),
            collect_list("shingle").alias("shingles"),
        )
    )
    item_lookup = checkpoint(
        item_weights.withColumn("shingle", explode("shingles")).drop("shingles")
    )

    start = greatest("start_word", lit(0))
    end = least(col("start_word") + col("n_words"), F.size("words"))
    passage = F.slice("words", start + 1, end - start)
    span_keys = ["row_key", "item_key", "start_word", "end_word"]
    span_shingles = (
        candidate_docs.select("row_key", "places", _words())
        .select("row_key", "words", inline("places"))
        .withColumns({"start_word": start, "end_word": end, "words": passage})
        .select(*span_keys, "words")
        .distinct()
        .select(*span_keys, shingle)
    )
    with_freqs = lookup_join(span_shingles, shingle_freqs, ["shingle"], how="left")
    joined = lookup_join(with_freqs, item_lookup, ["item_key", "shingle"], how="left")
    is_shared = col("item_weight").isNotNull()
    union_weight = F.max("item_weight") + F.sum(when(is_shared, 0.0).otherwise(weight))
    similarity = F.round(F.sum(when(is_shared, weight)) / union_weight, 9)
    return (
        joined.groupBy(*span_keys)
        .agg(F.max("item_id").alias("item_id"), similarity.alias("similarity"))
        .filter(col("similarity") >= config.min_similarity)
        .select(
            "row_key", "item_key", "item_id", "start_word", "end_word", "similarity"
        )
    )
