"""Title word queries on the in-house catalog: genre keywords, trends, co-occurrence and search."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.analytics import search, words
from cinetally.plans import sql
from cinetally.sources.scratch import new_scratch_path
from cinetally.sources.tables import load_table, write_table

SAVED_SEARCHES = ("Silent Harbor", "the last night", "Dragon of the golden river")

_OCCURRENCES = f"(SELECT *, unnest(words) AS word FROM {sql.MOVIE_FACTS})"


def top_words_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent title words for each genre."""
    return words.find_top_genre_words(load_table(spark, data_dir, "movies"))


TOP_WORDS_PER_GENRE_SQL = f"""
SELECT genre, word, count(*) AS n,
       row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, word) AS word_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY genre) AS share
FROM (SELECT word, unnest(genre_set) AS genre FROM {_OCCURRENCES})
GROUP BY genre, word QUALIFY word_rank <= 10
"""


def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most distinctive title words for each genre, ranked by chi-squared score."""
    return words.find_distinctive_words(load_table(spark, data_dir, "movies"))


GENRE_KEYWORDS_SQL = f"""
WITH facts AS {sql.MOVIE_FACTS},
uses AS (SELECT genre_set, unnest(list_distinct(words)) AS word FROM facts),
by_word AS (SELECT word, count(*) AS word_n FROM uses GROUP BY word),
by_genre AS (
    SELECT genre, count(*) AS genre_n FROM (SELECT unnest(genre_set) AS genre FROM facts)
    GROUP BY genre),
cells AS (
    SELECT *, n * total - genre_n * word_n AS d
    FROM (SELECT genre, word, count(*) AS n, (SELECT count(*) FROM movies)::HUGEINT AS total
          FROM (SELECT word, unnest(genre_set) AS genre FROM uses) GROUP BY ALL)
    JOIN by_genre USING (genre) JOIN by_word USING (word))
SELECT genre, word, n, genre_n, word_n,
       total * d * d / (genre_n * word_n * (total - genre_n) * (total - word_n)) AS score,
       row_number() OVER (PARTITION BY genre ORDER BY score DESC, word) AS word_rank
FROM cells WHERE n >= 3 AND d > 0 QUALIFY word_rank <= 20
"""


def rising_words_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decade's fastest-growing title words relative to the previous decade."""
    return words.find_trending_words(load_table(spark, data_dir, "movies"))


RISING_WORDS_BY_DECADE_SQL = f"""
WITH counts AS (SELECT decade, word, count(*) AS n FROM {_OCCURRENCES} GROUP BY ALL),
totals AS (SELECT decade, sum(n) AS total FROM counts GROUP BY decade)
SELECT c.decade, c.word, c.n, coalesce(p.n, 0) AS previous_n,
       (c.n + 1) / (previous_n + 1) * earlier.total / later.total AS growth,
       row_number() OVER (PARTITION BY c.decade ORDER BY (c.n + 1) / (previous_n + 1) DESC, c.word)
           AS word_rank
FROM counts c
JOIN totals later ON later.decade = c.decade
JOIN totals earlier ON earlier.decade = c.decade - 10
LEFT JOIN counts p ON p.word = c.word AND p.decade = c.decade - 10
WHERE c.n >= 3 QUALIFY word_rank <= 10
"""


def vocabulary_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute words per title and cumulative vocabulary size by release year."""
    return words.compute_vocabulary_growth(load_table(spark, data_dir, "movies"))


VOCABULARY_GROWTH_BY_YEAR_SQL = f"""
WITH years AS (
    SELECT known_year AS year, count(*) AS movie_count, flatten(list(words)) AS used
    FROM {sql.MOVIE_FACTS} WHERE known_year IS NOT NULL GROUP BY known_year),
debuts AS (SELECT min(known_year) AS debut FROM {_OCCURRENCES} GROUP BY word)
SELECT year, movie_count, len(used) AS occurrences, len(used) / movie_count AS words_per_title,
       len(list_distinct(used)) AS distinct_words,
       (SELECT count(*) FROM debuts WHERE debut = year) AS new_words,
       (SELECT count(*) FROM debuts WHERE debut <= year) AS vocabulary
FROM years
"""


def word_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words retained and their occurrence coverage at each word report threshold."""
    return words.compute_threshold_curve(load_table(spark, data_dir, "movies"))


WORD_THRESHOLD_CURVE_SQL = f"""
WITH counts AS (SELECT count(*) AS n FROM {_OCCURRENCES} GROUP BY word),
thresholds AS (SELECT DISTINCT unnest([0, n]) AS threshold FROM counts)
SELECT threshold, count(*) FILTER (n = threshold) AS words_at,
       count(*) FILTER (n > threshold) AS words_kept,
       sum(if(n > threshold, n, 0))::BIGINT AS occurrences_kept,
       occurrences_kept / (SELECT sum(n) FROM counts) AS coverage
FROM thresholds JOIN counts ON n >= threshold GROUP BY threshold
"""


def title_phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent bigrams and trigrams in titles."""
    return words.count_phrases(load_table(spark, data_dir, "movies"))


TITLE_PHRASE_COUNTS_SQL = f"""
WITH titles AS (SELECT row_number() OVER () AS row_no, words FROM {sql.MOVIE_FACTS}),
spans AS (
    SELECT *, unnest(range(1, len(words) - word_count + 2)) AS first
    FROM (SELECT *, unnest([2, 3]) AS word_count FROM titles))
SELECT array_to_string(words[first:first + word_count - 1], ' ') AS phrase, word_count,
       count(*) AS n, count(DISTINCT row_no) AS movie_count
FROM spans GROUP BY 1, 2 HAVING count(*) > 5
"""


def title_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for word pairs at any distance within a title."""
    return words.compute_word_cooccurrence(load_table(spark, data_dir, "movies"))


TITLE_WORD_PAIRS_SQL = f"""
WITH titles AS (SELECT list_distinct(words) AS used FROM {sql.MOVIE_FACTS} WHERE len(words) > 0),
uses AS (SELECT used, unnest(used) AS word FROM titles),
singles AS (SELECT word, count(*) AS n FROM uses GROUP BY word),
pairs AS (
    SELECT word_a, word_b, count(*) AS n
    FROM (SELECT word AS word_a, unnest(used) AS word_b FROM uses)
    WHERE word_a < word_b GROUP BY ALL HAVING count(*) >= 5)
SELECT word_a, word_b, p.n, a.n AS n_a, b.n AS n_b,
       p.n * (SELECT count(*) FROM titles) / (a.n * b.n) AS lift
FROM pairs p JOIN singles a ON a.word = word_a JOIN singles b ON b.word = word_b
"""


def title_word_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score title words by PageRank on the word adjacency graph."""
    return words.compute_word_pagerank(load_table(spark, data_dir, "movies"))


TITLE_WORD_CENTRALITY_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT * FROM (SELECT unnest(words) AS a, unnest(words[2:]) AS b FROM {sql.MOVIE_FACTS})
    WHERE a <> b),
links AS MATERIALIZED (SELECT a, b FROM steps UNION SELECT b, a FROM steps),
nodes AS MATERIALIZED (
    SELECT a AS word, count(*) AS degree, count(*) OVER () AS size FROM links GROUP BY a),
scores(iteration, word, degree, score) AS (
    SELECT 0, word, degree, 1 / size FROM nodes
    UNION ALL
    SELECT iteration + 1, n.word, n.degree, 0.15 / n.size + 0.85 * sum(s.score / s.degree)
    FROM scores s JOIN links ON a = s.word JOIN nodes n ON n.word = b
    WHERE iteration < 20 GROUP BY iteration, n.word, n.degree, n.size)
SELECT word, degree, score FROM scores WHERE iteration = 20
"""


def title_inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index from title words to movies, with TF-IDF weights."""
    index = search.build_inverted_index(load_table(spark, data_dir, "movies"))
    return write_table(index, output or new_scratch_path(spark, "title-index"))


_POSTINGS = f"""
WITH titled AS (
    SELECT *, {sql.words("title")} AS words
    FROM (SELECT movie_id, min(title) AS title FROM movies WHERE title IS NOT NULL GROUP BY 1)),
postings AS (
    SELECT word, movie_id, count(*) AS tf, min(place)::INTEGER AS first_position,
           count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT movie_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM titled)
    GROUP BY word, movie_id)"""
TITLE_INVERTED_INDEX_SQL = f"""{_POSTINGS}
SELECT *, tf * ln(1 + (SELECT count(*) FROM titled) / df) AS weight FROM postings
"""


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty matches for each saved search, ranked by BM25."""
    return search.search_titles(load_table(spark, data_dir, "movies"), SAVED_SEARCHES)


_SEARCH_TERMS_CTE = f"""sought AS (
    SELECT search_text, unnest(list_distinct({sql.words("search_text")})) AS word
    FROM (SELECT unnest({list(SAVED_SEARCHES)}) AS search_text))"""
TITLE_SEARCH_SQL = f"""{_POSTINGS}, {_SEARCH_TERMS_CTE},
scores AS (
    SELECT search_text, movie_id, title,
           sum(ln(1 + ((SELECT count(*) FROM titled) - df + 0.5) / (df + 0.5)) * 2.2 * tf
               / (tf + 1.2 * (0.25 + 0.75 * len(words) / (SELECT avg(len(words)) FROM titled))))
               AS score
    FROM sought JOIN postings USING (word) JOIN titled USING (movie_id)
    GROUP BY search_text, movie_id, title)
SELECT *, row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, movie_id)
          AS hit_rank
FROM scores QUALIFY hit_rank <= 20
"""


def indexed_title_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the title index, then return the movies that match all terms of each saved search."""
    return search.query_index(
        title_inverted_index(spark, data_dir, output), SAVED_SEARCHES
    )


INDEXED_TITLE_LOOKUP_SQL = f"""
WITH {_SEARCH_TERMS_CTE}
SELECT search_text, movie_id, sum(weight) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY search_text) AS needed FROM sought)
JOIN ({TITLE_INVERTED_INDEX_SQL}) USING (word)
GROUP BY search_text, movie_id, needed HAVING count(*) = needed
"""


def title_autocomplete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an autocomplete table of the ten most common title words for each prefix."""
    completions = search.build_word_completions(load_table(spark, data_dir, "movies"))
    return write_table(completions, output or new_scratch_path(spark, "completions"))


TITLE_AUTOCOMPLETE_SQL = f"""
WITH vocabulary AS (
    SELECT word, count(DISTINCT movie_id) AS movie_count FROM {_OCCURRENCES} GROUP BY word)
SELECT *, row_number() OVER (PARTITION BY typed ORDER BY movie_count DESC, word) AS word_rank,
       count(*) OVER (PARTITION BY typed) AS completion_count
FROM (SELECT left(word, unnest(range(1, length(word) + 1))) AS typed, * FROM vocabulary)
QUALIFY word_rank <= 10
"""
