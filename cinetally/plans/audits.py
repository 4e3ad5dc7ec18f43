"""Data quality audits of an export, and comparisons across exports and providers."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.analytics import audits, exports
from cinetally.plans import sql
from cinetally.sources.tables import load_table


def extra_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that pass validation but are truncated after the third field when parsed."""
    return audits.find_extra_fields(load_table(spark, data_dir, "catalog_lines"))


EXTRA_FIELD_AUDIT_SQL = f"""
SELECT file_name, line_no, raw_id, raw_title, raw_genres, rest[2:] AS ignored_text,
       3 + len(regexp_extract_all(rtrim(rest, ','), ',{sql.FIELD_PATTERN}')) AS field_count
FROM {sql.CATALOG} WHERE trim(rest, ',') <> ''
"""


def year_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose parsed year differs from the parenthesized year in the title."""
    return audits.find_year_mismatches(load_table(spark, data_dir, "catalog_lines"))


_BRACKET_YEAR = (
    r"regexp_extract_all(full_title, '\(((?:18|19|20)[0-9][0-9])[)-]', 1)[-1]"
)
YEAR_PARSE_AUDIT_SQL = f"""
SELECT * FROM (
    SELECT file_name, line_no, full_title, year, {_BRACKET_YEAR}::INTEGER AS bracket_year,
           CASE WHEN year = '0' AND bracket_year IS NOT NULL THEN 'missed'
                WHEN year <> '0' AND bracket_year IS NULL THEN 'unbracketed'
                WHEN year <> '0' AND year::INTEGER <> bracket_year THEN 'conflict' END AS finding
    FROM {sql.CATALOG})
WHERE finding IS NOT NULL
"""


def corrected_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the year report with counts based on the parenthesized years."""
    return audits.reconcile_year_counts(load_table(spark, data_dir, "catalog_lines"))


CORRECTED_YEAR_REPORT_SQL = f"""
WITH readings AS (
    SELECT year AS reported, coalesce({_BRACKET_YEAR}, '0') AS written FROM {sql.CATALOG})
SELECT year, count(*) FILTER (year = reported) AS reported_n,
       count(*) FILTER (year = written) AS corrected_n,
       count(*) FILTER (reported = written) AS confirmed_n
FROM (SELECT *, unnest(list_distinct([reported, written])) AS year FROM readings) GROUP BY year
"""


def duplicate_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie ids that the reports count more than once, and whether their records conflict."""
    return audits.find_duplicate_ids(load_table(spark, data_dir, "catalog_lines"))


DUPLICATE_ID_AUDIT_SQL = f"""
SELECT movie_id, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT (title, year, genres)) AS version_count, min(file_name) AS first_file,
       first(line_no ORDER BY file_name, line_no) AS first_line_no
FROM {sql.CATALOG} GROUP BY movie_id HAVING count(*) > 1
"""


def unknown_genre_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre labels missing from the vocabulary and suggest the closest term."""
    terms = load_table(spark, data_dir, "genre_terms")
    return audits.find_unknown_genres(load_table(spark, data_dir, "movies"), terms)


UNKNOWN_GENRE_AUDIT_SQL = f"""
WITH labels AS (
    SELECT genre, count(*) AS n FROM (SELECT unnest(genre_set) AS genre FROM {sql.MOVIE_FACTS})
    WHERE genre NOT IN (SELECT term FROM genre_terms) GROUP BY genre),
distances AS (
    SELECT genre, term, {sql.edit_distance("genre", "term")} AS distance
    FROM labels JOIN genre_terms ON abs(length(genre) - length(term)) <= 2),
nearest AS (
    SELECT * FROM distances WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY distance, term) = 1)
SELECT genre, n, term AS suggestion, distance
FROM labels LEFT JOIN nearest USING (genre)
"""


def word_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-ASCII title tokens that the word report alters, drops or merges with ASCII words."""
    return audits.audit_non_ascii_tokens(load_table(spark, data_dir, "movies"))


WORD_LOSS_AUDIT_SQL = f"""
WITH spellings AS (
    SELECT token, {sql.normalize_token("token")} AS word, strlen(token) = length(token) AS is_ascii,
           count(*) AS n
    FROM (SELECT unnest({sql.tokens("title")}) AS token FROM movies) GROUP BY token),
plain AS (
    SELECT word, sum(n) AS plain_n FROM spellings
    WHERE is_ascii AND length(word) >= 4 GROUP BY word)
SELECT token, word, length(word) >= 4 AS kept, n, coalesce(plain_n, 0)::BIGINT AS plain_n
FROM spellings LEFT JOIN plain USING (word) WHERE NOT is_ascii
"""


def export_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies added, removed or changed since the prior export."""
    return exports.diff_exports(*_load_export_snapshots(spark, data_dir))


_PER_ID_AGGREGATES = """
    movie_id, count(*) AS lines, list_sort(list(DISTINCT (title, year, genres))) AS records,
    list_sort(list(DISTINCT title)) AS titles, list_sort(list(DISTINCT year)) AS years,
    list_sort(list(DISTINCT genres)) AS genre_lists"""
EXPORT_SNAPSHOT_DIFF_SQL = f"""
WITH a AS (SELECT {_PER_ID_AGGREGATES} FROM {sql.PRIOR_CATALOG} GROUP BY movie_id),
b AS (SELECT {_PER_ID_AGGREGATES} FROM {sql.CATALOG} GROUP BY movie_id)
SELECT movie_id,
       CASE WHEN a.lines IS NULL THEN 'added' WHEN b.lines IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       coalesce(a.lines, 0) AS old_lines, coalesce(b.lines, 0) AS new_lines,
       a.titles <> b.titles AS title_changed, a.years <> b.years AS year_changed,
       a.genre_lists <> b.genre_lists AS genres_changed
FROM a FULL JOIN b USING (movie_id) WHERE a.records IS DISTINCT FROM b.records
"""


def report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the genre, year and word reports between the prior and current exports."""
    return exports.compare_reports(*_load_export_snapshots(spark, data_dir))


REPORT_DRIFT_SQL = f"""
WITH sides AS (
    SELECT title, year, genres, false AS is_new FROM {sql.PRIOR_CATALOG}
    UNION ALL SELECT title, year, genres, true FROM {sql.CATALOG}),
counts AS (
    SELECT report, report_key,
           count(*) FILTER (NOT is_new) AS old_n, count(*) FILTER (is_new) AS new_n
    FROM {sql.report_entries("sides")} GROUP BY report, report_key)
SELECT *, new_n - old_n AS delta,
       old_n / nullif(sum(old_n) OVER (PARTITION BY report), 0) AS old_share,
       new_n / nullif(sum(new_n) OVER (PARTITION BY report), 0) AS new_share
FROM counts QUALIFY report <> 'words' OR old_n > 100 OR new_n > 100
"""


def provider_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movie ids shared by each pair of providers."""
    return exports.compute_provider_overlap(
        load_table(spark, data_dir, "catalog_lines")
    )


PROVIDER_OVERLAP_SQL = f"""
WITH supplied AS (
    SELECT *, count(*) OVER (PARTITION BY provider) AS ids
    FROM (SELECT DISTINCT provider, movie_id FROM {sql.CATALOG}))
SELECT a.provider AS provider_a, b.provider AS provider_b, count(*) AS shared_ids,
       a.ids AS ids_a, b.ids AS ids_b, count(*) / (a.ids + b.ids - count(*)) AS jaccard
FROM supplied a JOIN supplied b ON a.movie_id = b.movie_id AND a.provider < b.provider
GROUP BY a.provider, b.provider, a.ids, b.ids
"""


def _load_export_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    prior_lines = load_table(spark, data_dir, "prior_catalog_lines")
    return prior_lines, load_table(spark, data_dir, "catalog_lines")
