"""Genre co-occurrence, hierarchy and trend queries over the master catalog."""

from pyspark.sql import DataFrame, SparkSession

from cinetally.analytics import genres, timeline
from cinetally.plans import sql
from cinetally.sources.tables import load_table

_GENRE_ROWS = f"(SELECT *, unnest(genre_set) AS genre FROM {sql.MOVIE_FACTS})"


def genre_combination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per distinct genre set."""
    return genres.count_genre_combinations(load_table(spark, data_dir, "movies"))


GENRE_COMBINATION_COUNTS_SQL = f"""
SELECT coalesce(array_to_string(genre_set, '|'), '') AS combination, len(genre_set) AS genre_count,
       count(*) AS n, count(*) / (SELECT count(*) FROM movies) AS share
FROM {sql.MOVIE_FACTS} GROUP BY 1, 2
"""


def genre_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, Jaccard similarity and lift of each genre pair."""
    return genres.compute_genre_cooccurrence(load_table(spark, data_dir, "movies"))


GENRE_PAIR_AFFINITY_SQL = f"""
WITH listed AS {_GENRE_ROWS},
singles AS (SELECT genre, count(*) AS n FROM listed GROUP BY genre),
pairs AS (
    SELECT genre_a, genre_b, count(*) AS n
    FROM (SELECT genre AS genre_a, unnest(genre_set) AS genre_b FROM listed)
    WHERE genre_a < genre_b GROUP BY ALL)
SELECT genre_a, genre_b, p.n, a.n AS n_a, b.n AS n_b, p.n / (a.n + b.n - p.n) AS jaccard,
       p.n * (SELECT count(*) FROM listed WHERE genre = genre_set[1]) / (a.n * b.n) AS lift
FROM pairs p JOIN singles a ON a.genre = genre_a JOIN singles b ON b.genre = genre_b
"""


def genre_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that suggest a missing genre from a movie's existing genres."""
    return genres.mine_genre_rules(load_table(spark, data_dir, "movies"))


GENRE_ASSOCIATION_RULES_SQL = f"""
WITH RECURSIVE baskets AS (
    SELECT genre_set, count(*) AS weight FROM {sql.MOVIE_FACTS}
    WHERE len(genre_set) > 0 GROUP BY genre_set),
frequent(members, n) AS (
    SELECT []::VARCHAR[], sum(weight)::BIGINT FROM baskets
    UNION ALL
    SELECT list_append(members, genre), sum(weight)::BIGINT
    FROM (SELECT members, weight, unnest(genre_set) AS genre
          FROM frequent JOIN baskets ON list_has_all(genre_set, members))
    WHERE len(members) = 0 OR genre > members[-1]
    GROUP BY members, genre
    HAVING sum(weight) >= 2 AND sum(weight) * 1000 >= (SELECT sum(weight) FROM baskets)),
rules AS (
    SELECT list_filter(members, lambda g: g <> consequent) AS given, consequent, n
    FROM (SELECT *, unnest(members) AS consequent FROM frequent WHERE len(members) > 1))
SELECT array_to_string(given, '|') AS antecedent, len(given)::INTEGER AS antecedent_size,
       consequent, r.n, r.n / a.n AS confidence,
       r.n / a.n * (SELECT sum(weight) FROM baskets) / c.n AS lift
FROM rules r JOIN frequent a ON a.members = given JOIN frequent c ON c.members = [consequent]
WHERE r.n * 4 >= a.n
"""


def genre_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up genre counts through the hierarchy of subgenres and alternate spellings."""
    terms = load_table(spark, data_dir, "genre_terms")
    return genres.roll_up_genres(load_table(spark, data_dir, "movies"), terms)


_GENRE_CLOSURE_CTE = """
WITH RECURSIVE covers(term, covered) AS (
    SELECT term, term FROM genre_terms
    UNION SELECT c.term, g.term FROM covers c JOIN genre_terms g ON g.broader = c.covered)"""
GENRE_HIERARCHY_ROLLUP_SQL = f"""{_GENRE_CLOSURE_CTE},
families AS (SELECT term, list(covered) AS members FROM covers GROUP BY term)
SELECT term, len(members) AS covered_terms,
       count(*) FILTER (list_contains(genre_set, term)) AS direct_n, count(genre_set) AS total_n
FROM families LEFT JOIN {sql.MOVIE_FACTS} ON list_has_any(genre_set, members)
GROUP BY term, members
"""


def main_genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies per top-level genre after resolving padded, misspelled and subgenre labels."""
    terms = load_table(spark, data_dir, "genre_terms")
    return genres.count_main_genres(load_table(spark, data_dir, "movies"), terms)


MAIN_GENRE_REPORT_SQL = f"""{_GENRE_CLOSURE_CTE},
labels AS (SELECT DISTINCT genre, trim(genre, ' "') AS cleaned FROM {_GENRE_ROWS}),
placed AS (
    SELECT genre, term AS covered, {sql.edit_distance("cleaned", "term")} AS distance
    FROM labels JOIN genre_terms ON abs(length(cleaned) - length(term)) <= 1
    QUALIFY row_number() OVER (PARTITION BY genre ORDER BY distance, term) = 1),
families AS (
    SELECT term AS main_genre, list(genre) AS members
    FROM placed JOIN covers USING (covered) JOIN genre_terms USING (term)
    WHERE distance <= 1 AND broader IS NULL GROUP BY term)
SELECT main_genre, count(*) FILTER (list_contains(genre_set, main_genre)) AS direct_n,
       count(*) AS total_n
FROM families JOIN {sql.MOVIE_FACTS} ON list_has_any(genre_set, members) GROUP BY main_genre
"""


def genre_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count movies by genre and year, with decade and grand totals that count each movie once."""
    return timeline.count_by_genre_and_period(load_table(spark, data_dir, "movies"))


GENRE_YEAR_CUBE_SQL = f"""
SELECT genre, period_type, coalesce(period, 0) AS period, count(*) AS n
FROM (SELECT genre, unnest(['year', 'decade', 'all']) AS period_type,
             unnest([known_year, decade, 0]) AS period
      FROM (SELECT *, unnest(list_append(genre_set, NULL)) AS genre FROM {sql.MOVIE_FACTS}))
GROUP BY 1, 2, 3
"""


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's share of releases and its rank per decade."""
    return timeline.compute_genre_shares(load_table(spark, data_dir, "movies"))


GENRE_SHARE_BY_DECADE_SQL = f"""
WITH decades AS (SELECT decade, count(*) AS total FROM {sql.MOVIE_FACTS} GROUP BY decade),
shares AS (
    SELECT decade, genre, count(*) AS n, count(*) / total AS share
    FROM {_GENRE_ROWS} JOIN decades USING (decade) GROUP BY decade, genre, total)
SELECT s.*, rank() OVER (PARTITION BY s.decade ORDER BY s.n DESC) AS genre_rank,
       CASE WHEN s.decade - 10 IN (SELECT decade FROM decades) THEN coalesce(p.share, 0) END
           AS previous_share
FROM shares s LEFT JOIN shares p ON p.genre = s.genre AND p.decade = s.decade - 10
"""


def genre_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's first, last, mean, median and peak release year."""
    return timeline.build_genre_profiles(load_table(spark, data_dir, "movies"))


GENRE_YEAR_PROFILE_SQL = f"""
SELECT genre, count(*) AS n, count(known_year) AS dated_n, min(known_year) AS first_year,
       max(known_year) AS last_year, avg(known_year) AS mean_year,
       list(known_year ORDER BY known_year NULLS LAST)[(dated_n + 1) // 2] AS median_year,
       first(known_year ORDER BY year_n DESC, known_year) AS peak_year
FROM (SELECT *, count(known_year) OVER (PARTITION BY genre, known_year) AS year_n
      FROM {_GENRE_ROWS})
GROUP BY genre
"""


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled yearly release counts with delta, moving average and running total."""
    return timeline.compute_release_trend(load_table(spark, data_dir, "movies"))


RELEASE_YEAR_TREND_SQL = f"""
WITH dated AS (SELECT {sql.KNOWN_YEAR} AS known_year FROM movies),
calendar AS (
    SELECT unnest(generate_series(min(known_year), max(known_year)))::INTEGER AS year FROM dated),
series AS (
    SELECT year, count(known_year) AS n FROM calendar LEFT JOIN dated ON known_year = year
    GROUP BY year)
SELECT year, n, n - lag(n) OVER (ORDER BY year) AS delta,
       avg(n) OVER (ORDER BY year ROWS 4 PRECEDING) AS moving_avg,
       (sum(n) OVER (ORDER BY year))::BIGINT AS running_n
FROM series
"""


def genre_release_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five years of releases per genre from a linear trend fitted to 2005-2024."""
    return timeline.forecast_releases(load_table(spark, data_dir, "movies"))


GENRE_RELEASE_FORECAST_SQL = f"""
WITH recent AS (SELECT * FROM {_GENRE_ROWS} WHERE known_year BETWEEN 2005 AND 2024),
points AS (
    SELECT genre, known_year, count(movie_id) AS n
    FROM (SELECT genre, unnest(range(2005, 2025)) AS known_year FROM recent GROUP BY genre)
    LEFT JOIN recent USING (genre, known_year) GROUP BY ALL),
fits AS (
    SELECT genre, sum(n)::BIGINT AS history_n, regr_slope(n, known_year) AS rise,
           regr_intercept(n, known_year) AS intercept
    FROM points GROUP BY genre)
SELECT genre, forecast_year, history_n, round(rise, 6) AS slope,
       round(greatest(intercept + rise * forecast_year, 0), 6) AS forecast_n
FROM (SELECT *, unnest(range(2025, 2030))::INTEGER AS forecast_year FROM fits)
"""
