"""DuckDB SQL fragments for the catalog rules, shared by the reference SQL next to each query."""

FIELD_PATTERN = '(?:[^",]|"[^"]*")*'


def tokens(text: str) -> str:
    """Return SQL that splits text into a list of tokens on whitespace."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def normalize_token(token: str) -> str:
    """Return SQL that lowercases a token and keeps only ASCII letters and digits."""
    return f"regexp_replace(lower({token}), '[^a-z0-9]', '', 'g')"


def words(text: str, condition: str = "length(w) >= 4") -> str:
    """Return SQL for the list of normalized words ``w`` in a text that satisfy ``condition``."""
    normalized = f"list_transform({tokens(text)}, lambda t: {normalize_token('t')})"
    return f"list_filter({normalized}, lambda w: {condition})"


def title_key(title: str) -> str:
    """Return SQL for a title's match key: lowercased, with punctuation and articles removed."""
    filtered_words = words(title, "w NOT IN ('', 'the', 'a', 'an')")
    return f"coalesce(array_to_string({filtered_words}, ' '), '')"


def edit_distance(a: str, b: str) -> str:
    """Return SQL for the Levenshtein distance between two short strings.

    DuckDB compares bytes, so each character is first mapped to a single byte.
    """
    alphabet = (
        "array_to_string(list_transform(range(1, 128), lambda i: chr(i::INTEGER)), '')"
    )
    encoded = [f"translate({text}, {a} || {b}, {alphabet})" for text in (a, b)]
    return f"levenshtein({', '.join(encoded)})::INTEGER"


def checked_lines(lines: str) -> str:
    """Return a subquery that adds the raw fields, ``is_header`` and a rejection ``reason``."""
    return f"""(
    SELECT * EXCLUDE (f), f.raw_id, f.raw_title, f.raw_genres, f.rest,
           coalesce(starts_with(value, 'movieId,'), false) AS is_header,
           CASE WHEN value IS NULL THEN 'null_line'
                WHEN starts_with(value, 'movieId,') THEN NULL
                WHEN value = '' THEN 'blank_line'
                WHEN (length(value) - length(replace(value, '"', ''))) % 2 = 1 THEN 'odd_quotes'
                WHEN trim(f.raw_genres || f.rest, ',') = '' THEN 'missing_fields'
                WHEN NOT regexp_full_match(f.raw_id, '[+-]?[0-9]+') THEN 'bad_id'
                WHEN TRY_CAST(f.raw_id AS BIGINT) IS NULL THEN 'id_overflow' END AS reason
    FROM (SELECT *, regexp_extract(value, '(?s)^({FIELD_PATTERN}),({FIELD_PATTERN}),({FIELD_PATTERN})(.*)$',
                                   ['raw_id', 'raw_title', 'raw_genres', 'rest']) AS f
          FROM {lines}))"""


def parsed_lines(lines: str) -> str:
    """Return a subquery of valid data lines, with ``full_title`` and typed movie columns added."""
    return f"""(
    SELECT *, TRY_CAST(raw_id AS BIGINT) AS movie_id,
           replace(raw_title, '"', '') AS full_title,
           CASE WHEN length(full_title) >= 5 AND regexp_full_match(full_title[-5:-2], '[+-]?[0-9]+')
                THEN TRY_CAST(full_title[-5:-2] AS INTEGER)::VARCHAR ELSE '0' END AS year,
           replace(full_title, ' (' || year || ')', '') AS title,
           CASE WHEN regexp_full_match(raw_genres, '[|]+') THEN []::VARCHAR[]
                ELSE string_split(rtrim(raw_genres, '|'), '|') END AS genres
    FROM {checked_lines(lines)} WHERE reason IS NULL AND NOT is_header)"""


def report_entries(movies: str) -> str:
    """Return a subquery that explodes each movie into its ``report`` and ``report_key`` entries."""
    return f"""(
    SELECT * FROM (
        SELECT *, 'genres' AS report, lower(unnest(genres)) AS report_key FROM {movies}
        UNION ALL SELECT *, 'years', coalesce(year, '0') FROM {movies}
        UNION ALL SELECT *, 'words', unnest({words("title")}) FROM {movies})
    WHERE report_key IS NOT NULL)"""


def reports(movies: str) -> str:
    """Return a query for the genre, year and word reports, using the default word threshold."""
    return f"""
    SELECT report, report_key, count(*) AS n FROM {report_entries(movies)}
    GROUP BY report, report_key HAVING report <> 'words' OR count(*) > 100"""


KNOWN_YEAR = (
    "CASE WHEN regexp_full_match(year, '[0-9]{4}') AND year BETWEEN '1800' AND '2099' "
    "THEN TRY_CAST(year AS INTEGER) END"
)
FLAT_GENRES = (
    "CASE WHEN genres IS NOT NULL THEN coalesce(array_to_string(genres, '|'), '') END AS genres, "
    "len(genres) AS genre_count"
)

CATALOG = parsed_lines("catalog_lines")
PRIOR_CATALOG = parsed_lines("prior_catalog_lines")
DELIVERED_LINES = checked_lines("(SELECT DISTINCT * FROM incoming_lines)")
DELIVERED_MOVIES = parsed_lines("(SELECT DISTINCT * FROM incoming_lines)")

MOVIE_FACTS = f"""(
    SELECT movie_id, title, {KNOWN_YEAR} AS known_year, known_year // 10 * 10 AS decade,
           coalesce({words("title")}, []) AS words,
           list_sort(list_distinct(list_transform(coalesce(genres, []), lambda g: lower(g))))
               AS genre_set
    FROM movies)"""

LATEST_CHANGES = """(
    SELECT * FROM movie_changes QUALIFY row_number() OVER (
        PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

CHANGED_CATALOG = f"""(
    SELECT movie_id, title, year, genres, NULL::BIGINT AS change_id FROM movies
    WHERE movie_id NOT IN (SELECT movie_id FROM movie_changes)
    UNION ALL
    SELECT movie_id, title, year, genres, change_id FROM {LATEST_CHANGES} WHERE NOT is_delete)"""
