"""Ready-to-run corpus queries: functions of ``(spark, data_dir)`` over whole tables.

Where output columns can be reproduced exactly in SQL, the query is followed by a constant with
the equivalent DuckDB SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    format_string,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from cinetally.llm.decontamination import flag_contamination
from cinetally.llm.documents import row_key, text_or_empty
from cinetally.llm.language import train_language_model
from cinetally.llm.license_templates import BASE_PHRASES
from cinetally.llm.licenses import find_license_spans, word_count
from cinetally.llm.packing import pack_documents
from cinetally.llm.page_labels import label_pages
from cinetally.llm.secret_scan import PATTERN_KINDS, find_secret_spans
from cinetally.llm.simhash import group_near_duplicates
from cinetally.llm.substrings import remove_duplicate_spans
from cinetally.llm.tables import load_corpus_table
from cinetally.llm.url_filter import Rule, filter_urls
from cinetally.operators.joins import lookup_join
from cinetally.sources.scratch import checkpoint

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
HOLDOUT_FOLDS = 5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, similarity and matching benchmark items."""
    flagged_df = flag_contamination(
        load_corpus_table(spark, data_dir, "documents"),
        load_corpus_table(spark, data_dir, "benchmark"),
    )
    items = array_join(col("item_ids").cast("array<string>"), ",")
    return flagged_df.select(
        "doc_id", "contaminated", "similarity", items.alias("items")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation."""
    tables = (
        load_corpus_table(spark, data_dir, name)
        for name in ("pages", "documents", "labels")
    )
    return filter_urls(label_pages(*tables), URL_RULES)


URL_RULE_MATCHES_SQL = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
           ('net', '/es/'), ('net', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and its checksum."""
    pieces_df = pack_documents(load_corpus_table(spark, data_dir, "documents"))
    return build_piece_manifest(pieces_df).drop("ids")


def build_piece_manifest(pieces_df: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece, with ``ids`` as last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the regex-based findings."""
    docs = load_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return docs.select("doc_id", find_secret_spans(col("text")).alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


SECRET_COUNTS_SQL = """
WITH matches AS (
    SELECT doc_id,
           regexp_extract_all(text, '(?i:password|passwd|secret|token|api_?key)'
               || '["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1) AS assigned,
           regexp_extract_all(text, 'AKIA[A-Z0-9]+') AS keys,
           regexp_extract_all(text, '[0-9a-f]+') AS numbers
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT doc_id, len([m FOR m IN assigned IF length(m) >= 6]) AS n_assign,
       len([m FOR m IN keys IF length(m) >= 20]) AS n_access,
       len([m FOR m IN numbers IF length(m) >= 24]) AS n_hex
FROM matches
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, holding 20% out of training."""
    docs = load_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % HOLDOUT_FOLDS).eqNullSafe(0)
    model = train_language_model(docs.filter(~is_held_out))
    predictions_df = docs.select("doc_id", model.identify(col("text")).alias("found"))
    shares = transform(
        "found.mixture", lambda m: format_string("%s:%.3f", m.lang, m.share)
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("found.lang").alias("lang_pred"),
        "found.score",
        array_join(shares, ",").alias("mixture"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and best similarity score."""
    docs = load_corpus_table(spark, data_dir, "documents")
    is_base = col("template") < len(BASE_PHRASES)
    base_start = when(is_base, col("start_word"))

    def concat_distinct(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    findings_df = checkpoint(
        find_license_spans(docs)
        .groupBy("row_key")
        .agg(
            count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            concat_distinct(when(is_base, col("label"))).alias("base_labels"),
            concat_distinct(col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    word_counts_df = docs.select(row_key(), word_count().alias("n_words"))
    return (
        lookup_join(word_counts_df, findings_df, ["row_key"], how="left")
        .select("row_key.doc_id", "n_words", *findings_df.columns[1:])
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


LICENSE_PHRASES_SQL = r"""
WITH phrases(label, phrase) AS (
    VALUES ('cc-by', 'cc by '), ('gpl', 'general public license '),
           ('reserved', 'all rights reserved ')
), texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), runs AS (
    SELECT doc_id, i, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS i FROM texts)
), places AS (
    SELECT doc_id, i, label FROM runs JOIN phrases ON starts_with(run, phrase)
)
SELECT doc_id, len(words) AS n_words, count(i) AS n_base, min(i) AS first_word, max(i) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate spans and a digest of the other words."""
    deduped_df = remove_duplicate_spans(load_corpus_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS i, len(list) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT doc_id, word, i, i + 34 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = group_near_duplicates(load_corpus_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))
