"""Title normalization and record linkage queries over the master catalog."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs.deliveries import parse_delivered_movies
from cinetally.matching import listings
from cinetally.matching.similar import most_similar
from cinetally.matching.typos import (
    match_to_catalog,
    find_misspelled_words,
    find_unmatched_movies,
)
from cinetally.operators.ingest import flatten_genres
from cinetally.plans import sql
from cinetally.sources.tables import load_table

_KEYED_MOVIES = f"""(
    SELECT * FROM (
        SELECT movie_id, title, {sql.title_key("title")} AS title_key, {sql.KNOWN_YEAR} AS year
        FROM movies)
    WHERE title_key <> '' AND year IS NOT NULL)"""


def title_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each title into a display title, a sort title and an alternate title."""
    return listings.clean_titles(load_table(spark, data_dir, "movies"))


TITLE_CLEANUP_SQL = r"""
WITH parts AS (
    SELECT movie_id, title, trim(title, ' ') AS trimmed,
           nullif(regexp_extract(trimmed, ' \(([^()0-9][^()]*)\)$', 1), '') AS note,
           left(trimmed, length(trimmed) - coalesce(length(note) + 3, 0)) AS main
    FROM movies)
SELECT movie_id, title,
       regexp_replace(main, '(?s)^(.*), (The|A|An)$', '\2 \1') AS display_title,
       regexp_replace(display_title, '^(The|A|An) ', '') AS sort_title,
       if(starts_with(note, 'a.k.a. '), note[8:], note) AS alternate_title
FROM parts
"""


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with the same title and year under multiple ids, and pick a canonical id."""
    return listings.find_duplicate_listings(load_table(spark, data_dir, "movies"))


DUPLICATE_LISTING_GROUPS_SQL = f"""
SELECT title_key, year, min(movie_id) AS keep_id, count(DISTINCT movie_id) AS id_count,
       count(*) AS row_count, count(DISTINCT title) AS spelling_count
FROM {_KEYED_MOVIES} GROUP BY title_key, year HAVING id_count > 1
"""


def remake_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles reused in later years, with the gap since the previous release."""
    return listings.find_remakes(load_table(spark, data_dir, "movies"))


REMAKE_GAPS_SQL = f"""
WITH uses AS (SELECT title_key, year, min(movie_id) AS movie_id FROM {_KEYED_MOVIES} GROUP BY ALL)
SELECT u.title_key, u.year, u.movie_id, min(e.year) AS first_year, max(e.year) AS previous_year,
       u.year - max(e.year) AS gap_years, count(*) AS remake_no
FROM uses u JOIN uses e ON e.title_key = u.title_key AND e.year < u.year
GROUP BY u.title_key, u.year, u.movie_id
"""


def sequel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group numbered sequels into series, with the original's id and missing installment count."""
    return listings.find_sequel_series(load_table(spark, data_dir, "movies"))


SEQUEL_SERIES_SQL = f"""
WITH readings AS (
    SELECT movie_id, {sql.KNOWN_YEAR} AS known_year,
           regexp_extract(title, '(?s)^(.+?) ([2-9]|10|II|III|IV|V|VI|VII|VIII|IX|X)(?::.*)?$',
                          ['base', 'numeral']) AS r
    FROM movies),
instalments AS (
    SELECT movie_id, known_year, r.base,
           coalesce(TRY_CAST(r.numeral AS INTEGER), list_position(
               ['I', 'II', 'III', 'IV', 'V', 'VI', 'VII', 'VIII', 'IX', 'X'], r.numeral)) AS number
    FROM readings WHERE r.base <> '')
SELECT base, count(DISTINCT movie_id) AS sequel_count, max(number) AS highest_no,
       (max(number) - 1 - count(DISTINCT number))::INTEGER AS missing_count,
       min(known_year) AS first_year, max(known_year) AS last_year,
       (SELECT min(m.movie_id) FROM movies m WHERE m.title = base) AS original_id
FROM instalments GROUP BY base
"""


def alternate_title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-year listings into connected components by shared main or alternate title."""
    return listings.cluster_by_alias(load_table(spark, data_dir, "movies"))


ALTERNATE_TITLE_CLUSTERS_SQL = rf"""
WITH RECURSIVE readings AS (
    SELECT movie_id, title, {sql.KNOWN_YEAR} AS known_year,
           regexp_extract(title, '(?s)^(.*)( \(a\.k\.a\. )([^()]*)\)$', ['main', 'mark', 'other'])
               AS r
    FROM movies),
holders AS (
    SELECT DISTINCT movie_id, known_year, {sql.title_key("name")} AS name_key
    FROM (SELECT *, unnest(if(r.mark <> '', [r.main, r.other], [title])) AS name FROM readings)),
links AS MATERIALIZED (
    SELECT DISTINCT a.movie_id AS a, b.movie_id AS b
    FROM holders a JOIN holders b USING (known_year, name_key) WHERE name_key <> ''),
reach(movie_id, other_id) AS (
    SELECT DISTINCT movie_id, movie_id FROM movies
    UNION SELECT movie_id, b FROM reach JOIN links ON a = other_id)
SELECT movie_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY movie_id
"""


def merged_film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the master catalog to one record per film."""
    return flatten_genres(
        listings.merge_duplicate_films(load_table(spark, data_dir, "movies"))
    )


MERGED_FILM_CATALOG_SQL = f"""
WITH votes AS (
    SELECT cluster_id AS film_id, cluster_size AS id_count, title, year, genres,
           count(*) AS agreeing_rows, min(movie_id) AS first_id
    FROM movies JOIN ({ALTERNATE_TITLE_CLUSTERS_SQL}) USING (movie_id) GROUP BY ALL),
winners AS (
    SELECT * FROM votes QUALIFY row_number() OVER (
        PARTITION BY film_id
        ORDER BY title IS NULL, agreeing_rows DESC, first_id, title, year NULLS FIRST,
                 list_transform(genres, lambda g: coalesce('-' || g, '')) NULLS FIRST) = 1)
SELECT film_id, id_count, title, year, {sql.FLAT_GENRES}, agreeing_rows FROM winners
"""


def incoming_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match delivered lines to catalog movies by year and title, within edit distance 1."""
    delivered = parse_delivered_movies(load_table(spark, data_dir, "incoming_lines"))
    return match_to_catalog(delivered, load_table(spark, data_dir, "movies"), "line_id")


INCOMING_CATALOG_MATCH_SQL = f"""
WITH sought AS (
    SELECT line_id, {sql.title_key("title")} AS title_key, year FROM {sql.DELIVERED_MOVIES}),
known AS (SELECT movie_id, {sql.title_key("title")} AS stored_key, year FROM movies),
nearest AS (
    SELECT line_id, movie_id, levenshtein(title_key, stored_key)::INTEGER AS distance
    FROM sought JOIN known USING (year)
    WHERE year <> '0' AND title_key <> '' AND stored_key <> ''
      AND CASE WHEN abs(length(title_key) - length(stored_key)) <= 1 THEN distance <= 1 END
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY distance, movie_id) = 1)
SELECT * FROM sought LEFT JOIN nearest USING (line_id)
"""


def new_film_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films delivered by multiple providers that have no match in the master catalog."""
    delivered = parse_delivered_movies(
        load_table(spark, data_dir, "incoming_lines"), "provider"
    )
    return find_unmatched_movies(delivered, load_table(spark, data_dir, "movies"))


NEW_FILM_CANDIDATES_SQL = f"""
SELECT year, title_key, count(*) AS line_count, count(DISTINCT provider) AS provider_count,
       min(line_id) AS first_line_id
FROM ({INCOMING_CATALOG_MATCH_SQL})
JOIN (SELECT DISTINCT line_id, provider FROM incoming_lines) USING (line_id)
WHERE movie_id IS NULL AND title_key <> '' AND {sql.KNOWN_YEAR} IS NOT NULL
GROUP BY year, title_key HAVING provider_count >= 2
"""


def title_word_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare title words at edit distance 1 from a word in the word report."""
    return find_misspelled_words(load_table(spark, data_dir, "movies"))


TITLE_WORD_CORRECTIONS_SQL = f"""
WITH counts AS (
    SELECT word, count(*) AS n FROM (SELECT unnest({sql.words("title")}) AS word FROM movies)
    WHERE NOT regexp_matches(word, '[0-9]') GROUP BY word)
SELECT rare.word, rare.n, common.word AS correction, common.n AS correction_n
FROM counts rare JOIN counts common ON common.n >= 20 * rare.n
WHERE common.n > 100 AND levenshtein(rare.word, common.word) = 1
QUALIFY row_number() OVER (PARTITION BY rare.word ORDER BY common.n DESC, common.word) = 1
"""


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's three nearest neighbors by title words and genres."""
    return most_similar(load_table(spark, data_dir, "movies"))
