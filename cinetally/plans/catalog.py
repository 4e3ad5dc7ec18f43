"""Queries that ingest, update and export the typed catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cinetally.functions.genres import join_genres
from cinetally.jobs.backfill import backfill_catalog
from cinetally.jobs.catalog import export_catalog, ingest_catalog, write_movie_genres
from cinetally.jobs.upkeep import refresh_reports, upsert_catalog
from cinetally.operators.changes import (
    daily_genre_counts,
    preview_changes,
    build_version_history,
)
from cinetally.operators.ingest import flatten_genres
from cinetally.plans import sql
from cinetally.sources.scratch import new_scratch_path
from cinetally.sources.tables import load_table, write_table


def catalog_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the export into a table of id, cleaned title, year and genre list."""
    lines = load_table(spark, data_dir, "catalog_lines").drop("provider")
    return flatten_genres(
        ingest_catalog(lines, output or new_scratch_path(spark, "catalog"))
    )


CATALOG_INGEST_SQL = f"""
SELECT file_name, line_no, movie_id, title, year, {sql.FLAT_GENRES} FROM {sql.CATALOG}
"""


def catalog_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the master catalog as CSV files that the report jobs can read."""
    output = output or new_scratch_path(spark, "catalog-files")
    return export_catalog(load_table(spark, data_dir, "movies"), output)


CATALOG_CSV_EXPORT_SQL = r"""
WITH texts AS (
    SELECT movie_id, list_transform(
        [coalesce(title, '') || CASE WHEN year <> '0' THEN ' (' || year || ')' ELSE '' END,
         coalesce(nullif(array_to_string(genres, '|'), ''), '(no genres listed)')],
        lambda f: regexp_replace(f, '[\r\n]', ' ', 'g')) AS fields
    FROM movies)
SELECT movie_id, movie_id || ',' || array_to_string(list_transform(fields, lambda f:
    CASE WHEN regexp_matches(f, '[,"]') THEN '"' || replace(f, '"', '""') || '"' ELSE f END), ',')
    AS value
FROM texts
"""


def movie_genre_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Explode the genre lists and write them as a movie-to-genre bridge table."""
    output = output or new_scratch_path(spark, "movie-genres")
    return write_movie_genres(load_table(spark, data_dir, "movies"), output)


MOVIE_GENRE_TABLE_SQL = """
SELECT *, lower(label) AS genre
FROM (SELECT movie_id, year, generate_subscripts(genres, 1)::INTEGER AS genre_no,
             unnest(genres) AS label
      FROM movies)
WHERE label IS NOT NULL
"""


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the master catalog with the pending upserts and deletes applied."""
    output = output or new_scratch_path(spark, "merged-catalog")
    return flatten_genres(
        upsert_catalog(*_load_movies_and_changes(spark, data_dir), output)
    )


CATALOG_UPSERT_SQL = f"""
SELECT movie_id, title, year, {sql.FLAT_GENRES}, change_id FROM {sql.CHANGED_CATALOG}
"""


def upsert_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert and return the outcome for each movie with pending changes."""
    return preview_changes(*_load_movies_and_changes(spark, data_dir))


UPSERT_PREVIEW_SQL = f"""
SELECT movie_id, change_id,
       CASE WHEN is_delete THEN if(stored_rows > 0, 'deleted', 'ignored')
            WHEN stored_rows = 0 THEN 'inserted'
            WHEN stored_rows = 1 AND is_same THEN 'unchanged' ELSE 'updated' END AS outcome,
       stored_rows
FROM (SELECT c.movie_id, change_id, is_delete, count(m.movie_id) AS stored_rows,
             bool_and(m.title IS NOT DISTINCT FROM c.title AND m.year IS NOT DISTINCT FROM c.year
                      AND m.genres IS NOT DISTINCT FROM c.genres) AS is_same
      FROM {sql.LATEST_CHANGES} c LEFT JOIN movies m ON m.movie_id = c.movie_id GROUP BY ALL)
"""


def movie_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each changed movie's versions with their validity intervals (SCD Type 2)."""
    history = build_version_history(load_table(spark, data_dir, "movie_changes"))
    return flatten_genres(
        write_table(history, output or new_scratch_path(spark, "history"))
    )


MOVIE_VERSION_HISTORY_SQL = f"""
WITH turns AS (
    SELECT * FROM (SELECT DISTINCT * FROM movie_changes)
    WINDOW edits AS (PARTITION BY movie_id ORDER BY changed_at, change_id)
    QUALIFY is_delete OR lag(is_delete, 1, true) OVER edits
         OR title IS DISTINCT FROM lag(title) OVER edits
         OR year IS DISTINCT FROM lag(year) OVER edits
         OR genres IS DISTINCT FROM lag(genres) OVER edits),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY movie_id ORDER BY changed_at, change_id)
              AS valid_to
    FROM turns)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY changed_at, change_id) AS version_no,
       change_id, title, year, {sql.FLAT_GENRES}, changed_at AS valid_from, valid_to
FROM periods WHERE NOT is_delete
"""


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the pending changes to the stored report counts and return the counts that changed."""
    output = output or new_scratch_path(spark, "refreshed-reports")
    return refresh_reports(*_load_movies_and_changes(spark, data_dir), output)


REPORT_INCREMENTAL_REFRESH_SQL = f"""
WITH sides AS (
    SELECT title, year, genres, false AS is_new FROM movies
    UNION ALL SELECT title, year, genres, true FROM {sql.CHANGED_CATALOG})
SELECT report, report_key,
       count(*) FILTER (NOT is_new) AS old_n, count(*) FILTER (is_new) AS new_n,
       old_n > if(report = 'words', 100, 0) AS was_listed,
       new_n > if(report = 'words', 100, 0) AS is_listed
FROM {sql.report_entries("sides")} GROUP BY report, report_key HAVING old_n <> new_n
"""


def genre_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre counts as of the end of each day in the change log."""
    return daily_genre_counts(*_load_movies_and_changes(spark, data_dir))


GENRE_COUNTS_BY_DAY_SQL = """
WITH edits AS (SELECT *, make_timestamp(epoch_us(changed_at))::DATE AS day FROM movie_changes),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS report_date
    FROM edits),
first_edits AS (SELECT movie_id, min(day) AS first_day FROM edits GROUP BY movie_id),
catalogs AS (
    SELECT report_date, if(is_delete, NULL, genres) AS genres
    FROM days JOIN edits ON day <= report_date
    QUALIFY row_number() OVER (
        PARTITION BY report_date, movie_id ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL
    SELECT report_date, genres
    FROM movies LEFT JOIN first_edits USING (movie_id)
    JOIN days ON report_date < coalesce(first_day, DATE '9999-12-31'))
SELECT report_date, genre, count(*) AS n
FROM (SELECT report_date, lower(unnest(genres)) AS genre FROM catalogs)
WHERE genre IS NOT NULL GROUP BY ALL
"""


def _load_movies_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "movies"), load_table(
        spark, data_dir, "movie_changes"
    )


def catalog_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the master catalog with missing years and genres backfilled from deliveries."""
    movies, lines = (
        load_table(spark, data_dir, name) for name in ("movies", "incoming_lines")
    )
    backfilled = backfill_catalog(
        movies, lines, output or new_scratch_path(spark, "filled-catalog")
    )
    return backfilled.withColumn("genres", join_genres(col("genres")))


_HAS_GENRES = "len(list_filter(coalesce(genres, []), lambda g: g NOT IN ('', '(no genres listed)'))) > 0"
CATALOG_BACKFILL_SQL = f"""
WITH stored AS (
    SELECT *, row_number() OVER () AS row_no, {sql.title_key("title")} AS key,
           {sql.KNOWN_YEAR} AS known, {_HAS_GENRES} AS has_genres
    FROM movies),
lines AS (
    SELECT {sql.title_key("title")} AS line_key, {sql.KNOWN_YEAR} AS line_year,
           CASE WHEN {_HAS_GENRES} THEN genres END AS line_genres
    FROM {sql.DELIVERED_MOVIES}),
judged AS (
    SELECT stored.*, min(line_year)::VARCHAR AS new_year, min(line_genres) AS new_genres,
           count(DISTINCT line_year) AS years, count(DISTINCT line_genres) AS lists
    FROM stored LEFT JOIN lines
         ON key = line_key AND key <> '' AND line_year = coalesce(known, line_year)
    GROUP BY ALL),
decided AS (
    SELECT *, years = 1 AND known IS NULL AS year_filled,
           years = 1 AND lists = 1 AND NOT has_genres AS genres_filled,
           if(genres_filled, new_genres, genres) AS list
    FROM judged)
SELECT movie_id, title, if(year_filled, new_year, year) AS year,
       CASE WHEN list IS NOT NULL THEN coalesce(array_to_string(list, '|'), '') END AS genres,
       year_filled, genres_filled
FROM decided
"""
