"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

Hashed word n-grams of each document are joined to the matching n-grams of the templates. Each
match votes for a diagonal: the word position at which the template would start in the document.
Insertions and deletions shift later votes to a neighbouring diagonal, so neighbours are merged
around the peak. Spans with enough votes are verified by their word-level edit distance from the
template.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null or
empty text has no words. Each row is matched independently on its full text, even if its id is null
or duplicated. Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    col,
    collect_set,
    count,
    decode,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    lpad,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from cinetally.functions.evaluation import prevent_pushdown
from cinetally.llm.documents import ascii_lower, row_key, text_or_empty
from cinetally.llm.license_templates import TEMPLATES
from cinetally.operators.joins import lookup_join, sparse_join
from cinetally.sources.scratch import checkpoint

NGRAM_WORDS = 3
# Shorter templates must match exactly, since changing one word can name a different license.
MIN_WORDS_FOR_FUZZY_MATCH = 10

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Words are encoded as single characters from this code point up, for word-level edit distance.
_FIRST_SYMBOL_CODE_POINT = 0x10000


def word_count() -> Column:
    """Count the words in the ``text`` column."""
    return regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("bigint")


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return one row per occurrence of a ``(label, text)`` template.

    The columns are ``row_key, template, label, start_word, end_word, similarity``. ``template`` is
    the index into ``templates``, word positions are zero-based with an exclusive end, and similarity
    is 1 minus the edits per template word. Exact duplicate rows share the same result rows.
    """
    template_df = checkpoint(
        _build_template_table(docs.sparkSession, templates, min_similarity)
    )
    ngram_lengths = sorted(
        row.k for row in template_df.select("k").distinct().collect()
    ) or [NGRAM_WORDS]
    template_cols = ["template", "n_words", "k", "max_edits"]
    template_ngrams = (
        _hash_ngrams(template_df, template_cols, ngram_lengths)
        .filter("gram_words = k AND position + k <= n_words")
        .select(*template_cols, "gram", col("position").alias("offset"))
    )
    doc_ngrams = _hash_ngrams(
        docs.select(row_key(), _words()), ["row_key"], ngram_lengths
    )
    matches = lookup_join(
        doc_ngrams.drop("gram_words"), checkpoint(template_ngrams), ["gram"]
    )
    diagonal = (col("position") - col("offset")).alias("diagonal")
    votes = matches.groupBy("row_key", *template_cols, diagonal).agg(
        count("*").alias("votes"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    spans = collect_set(struct("template", "start_word", "end_word")).alias("spans")
    candidates = checkpoint(_merge_diagonals(votes).groupBy("row_key").agg(spans))
    return _verify_candidates(
        sparse_join(docs.select(row_key(), "text"), candidates, ["row_key"]),
        template_df,
    )


def _words() -> Column:
    return regexp_extract_all(
        ascii_lower(text_or_empty()), lit(_WORD_PATTERN), 0
    ).alias("words")


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Build a table of each template's words, n-gram length ``k`` and allowed ``max_edits``."""
    labels = lit([label for label, _ in templates]).cast("array<string>")
    texts = lit([text for _, text in templates]).cast("array<string>")
    n_words = size("words")
    max_edits = floor(F.round(n_words * (1 - min_similarity), 9)).cast("int")
    return (
        spark.range(0, 1, numPartitions=1)
        .select(posexplode(texts).alias("template", "text"))
        .select("template", get(labels, "template").alias("label"), _words())
        .filter(n_words > 0)
        .withColumns(
            {
                "n_words": n_words,
                "k": least(n_words, lit(NGRAM_WORDS)),
                "max_edits": when(
                    n_words >= MIN_WORDS_FOR_FUZZY_MATCH, max_edits
                ).otherwise(0),
            }
        )
    )


def _hash_ngrams(
    df: DataFrame, key_cols: Sequence[str], lengths: Sequence[int]
) -> DataFrame:
    """Hash the n-gram at each ``position`` into ``gram``, once per length (``gram_words``)."""
    shifted_words = [
        F.slice("words", i + 1, size("words")).alias(f"w{i}")
        for i in range(max(lengths))
    ]
    ngrams = df.select(
        *key_cols, posexplode(arrays_zip(*shifted_words)).alias("position", "run")
    )
    # Hash the length too, so an n-gram truncated by the end of the text cannot match a shorter one.
    ngram_hash = lit(0)
    for length in lengths:
        hash_for_length = xxhash64(
            lit(length), *(col("run")[f"w{i}"] for i in range(length))
        )
        ngram_hash = when(col("gram_words") == length, hash_for_length).otherwise(
            ngram_hash
        )
    ngrams_by_length = ngrams.withColumn("gram_words", explode(lit(list(lengths))))
    return ngrams_by_length.select(
        *key_cols, "position", "gram_words", ngram_hash.alias("gram")
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Return a span for each peak diagonal that has enough votes together with its neighbours.

    Neighbours are diagonals within the template's ``max_edits``; ties go to the later diagonal.
    Each edit removes at most ``k`` votes, which determines the minimum vote count for a match.
    """
    # Scale by the edit tolerance so that one window frame works for templates of any length.
    neighbour_window = (
        Window.partitionBy("row_key", "template")
        .orderBy(col("diagonal") / (col("max_edits") + 0.5))
        .rangeBetween(-1, 1)
    )

    def argmax_diagonal(*order_cols: Column | str) -> Column:
        return F.max(struct(*order_cols, "diagonal")).over(neighbour_window)["diagonal"]

    return votes.withColumns(
        {
            "peak": argmax_diagonal("votes"),
            "all_votes": F.sum("votes").over(neighbour_window),
            "start_word": argmax_diagonal(-col("first_offset"), "votes"),
            "end_word": argmax_diagonal("last_offset", "votes") + col("n_words"),
        }
    ).filter("diagonal = peak AND all_votes > n_words - k * (max_edits + 1)")


def _verify_candidates(candidates: DataFrame, template_df: DataFrame) -> DataFrame:
    """Keep the candidate ``spans`` whose edit distance is within their template's ``max_edits``."""
    start = greatest("start_word", lit(0))
    end = least("end_word", size("words"))
    passages = (
        candidates.select("row_key", "spans", _words())
        .select("row_key", "words", inline("spans"))
        .select(
            "row_key",
            "template",
            start.cast("bigint").alias("start_word"),
            end.cast("bigint").alias("end_word"),
            F.slice("words", start + 1, greatest(end - start, lit(0))).alias("passage"),
        )
    )

    def encode_word(word: Column) -> Column:
        code_point = F.hex(array_position("words", word) + _FIRST_SYMBOL_CODE_POINT)
        return decode(unhex(lpad(code_point, 8, "0")), "UTF-32")

    encoded = [
        array_join(transform(col_name, encode_word), "")
        for col_name in ("passage", "words")
    ]
    similarity = (1 - col("edits") / col("n_words")).alias("similarity")
    return (
        lookup_join(passages, template_df, ["template"])
        .withColumn("edits", prevent_pushdown(levenshtein(*encoded)))
        .filter(col("edits") <= col("max_edits"))
        .select("row_key", "template", "label", "start_word", "end_word", similarity)
        .distinct()
    )
