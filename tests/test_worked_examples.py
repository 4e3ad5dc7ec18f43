"""Test queries on small synthetic datasets against manually calculated results."""

import math
from datetime import date, timedelta

import pytest

from cinetally.plans import (
    audits,
    catalog,
    deliveries,
    genres,
    matching,
    reports,
    streams,
    summaries,
    words,
)
from tests.helpers import assert_same_rows, rows_of
from tests.samples import HEADER, START, write_tables


def timestamp_at(hours):
    return START + timedelta(hours=hours)


CATALOG_EXPORT_TABLES = {
    "catalog_lines": [
        ("a.csv", 1, "acme", HEADER),
        ("a.csv", 2, "acme", "1,Saga (2007-2013),Drama"),
        ("a.csv", 3, "acme", "2,Saga (2007-),Drama"),
        ("a.csv", 4, "acme", "3,Harbor, The (1995),Comedy"),
        ("b.csv", 1, "zenith", "+01,Depth 20000,Drama"),
        ("b.csv", 2, "zenith", "2,Saga (2007-),Drama"),
        ("b.csv", 3, None, "4,Echo (1999),Drama|Noir"),
        ("b.csv", 4, "zenith", "x,Broken on purpose,Drama"),
    ],
    "prior_catalog_lines": [
        ("old.csv", 1, "acme", "4,Echo (1999),Noir|Drama"),
        ("old.csv", 2, "acme", "5,Gone (1999),Drama"),
        ("old.csv", 3, "acme", "2,Saga (2007-),Drama"),
    ],
}
CATALOG_EXPORT_EXPECTED = {
    audits.extra_field_audit: [("a.csv", 4, "3", "Harbor", " The (1995)", "Comedy", 4)],
    audits.year_parse_audit: [
        ("a.csv", 2, "Saga (2007-2013)", "2013", 2007, "conflict"),
        ("a.csv", 3, "Saga (2007-)", "0", 2007, "missed"),
        ("b.csv", 1, "Depth 20000", "2000", None, "unbracketed"),
        ("b.csv", 2, "Saga (2007-)", "0", 2007, "missed"),
    ],
    audits.corrected_year_report: [
        ("0", 3, 2, 1),
        ("1999", 1, 1, 1),
        ("2000", 1, 0, 0),
        ("2007", 0, 3, 0),
        ("2013", 1, 0, 0),
    ],
    audits.duplicate_id_audit: [(1, 2, 2, 2, "a.csv", 2), (2, 2, 2, 1, "a.csv", 3)],
    audits.export_snapshot_diff: [
        (1, "added", 0, 2, None, None, None),
        (3, "added", 0, 1, None, None, None),
        (4, "changed", 1, 1, False, False, True),
        (5, "removed", 1, 0, None, None, None),
    ],
    audits.report_drift: [
        ("genres", " the (1995)", 0, 1, 1, 0.0, 1 / 7),
        ("genres", "drama", 3, 5, 2, 3 / 4, 5 / 7),
        ("genres", "noir", 1, 1, 0, 1 / 4, 1 / 7),
        ("years", "0", 1, 3, 2, 1 / 3, 3 / 6),
        ("years", "1999", 2, 1, -1, 2 / 3, 1 / 6),
        ("years", "2000", 0, 1, 1, 0.0, 1 / 6),
        ("years", "2013", 0, 1, 1, 0.0, 1 / 6),
    ],
    audits.provider_overlap: [("acme", "zenith", 2, 3, 2, 2 / 3)],
    reports.distinct_movie_reports: [
        ("genres", " the (1995)", 1),
        ("genres", "drama", 3),
        ("genres", "noir", 1),
        ("years", "0", 2),
        ("years", "1999", 1),
        ("years", "2013", 1),
    ],
    summaries.approx_title_length_quantiles: [
        ("acme", 3, 16, 6, 12, 16, 16),
        ("zenith", 2, 12, 11, 11, 12, 12),
        (None, 1, 4, 4, 4, 4, 4),
    ],
}

GENRE_TABLES = {
    "movies": [
        (1, None, "1990", ["Drama", "DRAMA", "Noir"]),
        (2, None, "1991", ["Noir", "Drama"]),
        (3, None, "1993", None),
        (4, None, "2005", ["Drama", "Comedy"]),
        (5, None, "2024", ["Comedy", None]),
        (6, None, "0", ["Dramma"]),
    ],
    "genre_terms": [("drama", None), ("comedy", None), ("noir", "drama")],
}
GENRE_EXPECTED = {
    audits.unknown_genre_audit: [("dramma", 1, "drama", 1)],
    genres.genre_combination_counts: [
        ("", 0, 1, 1 / 6),
        ("comedy", 1, 1, 1 / 6),
        ("comedy|drama", 2, 1, 1 / 6),
        ("drama|noir", 2, 2, 2 / 6),
        ("dramma", 1, 1, 1 / 6),
    ],
    genres.genre_pair_affinity: [
        ("comedy", "drama", 1, 2, 3, 1 / 4, 5 / 6),
        ("drama", "noir", 2, 3, 2, 2 / 3, 10 / 6),
    ],
    genres.genre_association_rules: [
        ("drama", 1, "noir", 2, 2 / 3, 5 / 3),
        ("noir", 1, "drama", 2, 1.0, 5 / 3),
    ],
    genres.main_genre_report: [("comedy", 2, 2), ("drama", 3, 4)],
    # The previous share is 0.0 when the prior decade has rows but none for the genre (comedy
    # in the 1990s), and null when it has no rows at all (the 1980s and 2010s).
    genres.genre_share_by_decade: [
        (1990, "drama", 2, 2 / 3, 1, None),
        (1990, "noir", 2, 2 / 3, 1, None),
        (2000, "comedy", 1, 1.0, 1, 0.0),
        (2000, "drama", 1, 1.0, 1, 2 / 3),
        (2020, "comedy", 1, 1.0, 1, None),
    ],
    genres.genre_year_profile: [
        ("comedy", 2, 2, 2005, 2024, 2014.5, 2005, 2005),
        ("drama", 3, 3, 1990, 2005, 5986 / 3, 1991, 1990),
        ("dramma", 1, 0, None, None, None, None, None),
        ("noir", 2, 2, 1990, 1991, 1990.5, 1990, 1990),
    ],
    # Drama's linear trend has a slope of -9.5 / 665 per year and turns negative before 2025,
    # so its forecast is clamped to zero.
    genres.genre_release_forecast: [
        *(("comedy", year, 2, 0.0, 0.1) for year in range(2025, 2030)),
        *(("drama", year, 1, -0.014286, 0.0) for year in range(2025, 2030)),
    ],
}

TITLE_WORD_TABLES = {
    "movies": [
        (1, "Night of the Harbor", "1989", ["Noir"]),
        *(
            (movie_id, "Silent Night Night", "1995", ["Drama"])
            for movie_id in range(2, 8)
        ),
        (8, "It", "1995", None),
    ]
}
# In a three-node path graph, each PageRank iteration updates the middle node's score
# from c to 0.9 - 0.85 * c.
EXPECTED_MIDDLE_PAGERANK = 0.9 / 1.85 + (1 / 3 - 0.9 / 1.85) * 0.85**20
TITLE_WORD_EXPECTED = {
    words.top_words_per_genre: [
        ("drama", "night", 12, 1, 2 / 3),
        ("drama", "silent", 6, 2, 1 / 3),
        ("noir", "harbor", 1, 1, 0.5),
        ("noir", "night", 1, 2, 0.5),
    ],
    words.genre_keywords: [
        ("drama", "silent", 6, 6, 6, 8.0, 1),
        ("drama", "night", 6, 6, 7, 24 / 7, 2),
    ],
    words.rising_words_by_decade: [
        (1990, "silent", 6, 0, 7 / 9, 1),
        (1990, "night", 12, 1, 6.5 / 9, 2),
    ],
    words.vocabulary_growth_by_year: [
        (1989, 1, 2, 2.0, 2, 2, 2),
        (1995, 7, 18, 18 / 7, 2, 1, 3),
    ],
    words.word_threshold_curve: [
        (0, 0, 3, 20, 1.0),
        (1, 1, 2, 19, 0.95),
        (6, 1, 1, 13, 0.65),
        (13, 1, 0, 0, 0.0),
    ],
    words.title_phrase_counts: [
        ("night night", 2, 6, 6),
        ("silent night", 2, 6, 6),
        ("silent night night", 3, 6, 6),
    ],
    words.title_word_pairs: [("night", "silent", 6, 7, 6, 1.0)],
    words.title_word_centrality: [
        ("harbor", 1, (1 - EXPECTED_MIDDLE_PAGERANK) / 2),
        ("night", 2, EXPECTED_MIDDLE_PAGERANK),
        ("silent", 1, (1 - EXPECTED_MIDDLE_PAGERANK) / 2),
    ],
    words.title_inverted_index: [
        ("harbor", 1, 1, 2, 1, math.log(9)),
        ("night", 1, 1, 1, 7, math.log(15 / 7)),
        *(
            ("night", movie_id, 2, 2, 7, 2 * math.log(15 / 7))
            for movie_id in range(2, 8)
        ),
        *(("silent", movie_id, 1, 1, 6, math.log(14 / 6)) for movie_id in range(2, 8)),
    ],
}

LISTING_TABLES = {
    "movies": [
        (1, "Harbor, The", "1950", None),
        (2, "THE HARBOR!", "1950", None),
        (3, "Harbor (a.k.a. Port)", "1950", None),
        (4, "Port", "1950", ["Noir", None, "NOIR"]),
        (5, "Harbor", "1990", None),
        (6, "Harbor 2: Tide 3", "1992", None),
        (7, "Harbor IV", "0", None),
        (8, None, "1950", None),
    ]
}
LISTING_EXPECTED = {
    catalog.movie_genre_table: [
        (4, "1950", 1, "Noir", "noir"),
        (4, "1950", 3, "NOIR", "noir"),
    ],
    matching.title_cleanup: [
        (1, "Harbor, The", "The Harbor", "Harbor", None),
        (3, "Harbor (a.k.a. Port)", "Harbor", "Harbor", "Port"),
        *(
            (movie_id, title, title, title, None)
            for movie_id, title, *_ in LISTING_TABLES["movies"]
            if movie_id not in (1, 3)
        ),
    ],
    matching.duplicate_listing_groups: [("harbor", 1950, 1, 2, 2, 2)],
    matching.remake_gaps: [("harbor", 1990, 5, 1950, 1950, 40, 1)],
    # The shortest base title is matched, so movie 6 is part 2 of "Harbor", not part 3 of
    # "Harbor 2: Tide".
    matching.sequel_series: [("Harbor", 2, 4, 1, 1992, 1992, 5)],
    matching.alternate_title_clusters: [
        *((movie_id, 1, 4) for movie_id in range(1, 5)),
        *((movie_id, movie_id, 1) for movie_id in range(5, 9)),
    ],
    matching.merged_film_catalog: [
        (1, 4, "Harbor, The", "1950", None, None, 1),
        *(
            (movie_id, 1, title, year, None, None, 1)
            for movie_id, title, year, _ in LISTING_TABLES["movies"][4:]
        ),
    ],
}

MOVIE_CHANGE_TABLES = {
    "movies": [(1, "Stored", "0", ["Noir"]), (2, "Other", "0", ["Drama"])],
    "movie_changes": [
        (1, 1, timestamp_at(0), timestamp_at(99), False, "First", "0", ["Drama"]),
        (2, 1, timestamp_at(0), timestamp_at(0), False, "Second", "0", ["Drama"]),
        (3, 1, timestamp_at(1), timestamp_at(1), False, "Second", "0", ["Drama"]),
        (4, 1, timestamp_at(2), timestamp_at(2), True, None, None, None),
        (5, 1, timestamp_at(49), timestamp_at(49), False, "Second", "0", ["Drama"]),
    ],
}
MOVIE_CHANGE_EXPECTED = {
    catalog.movie_version_history: [
        (1, 1, 1, "First", "0", "Drama", 1, timestamp_at(0), timestamp_at(0)),
        (1, 2, 2, "Second", "0", "Drama", 1, timestamp_at(0), timestamp_at(2)),
        (1, 3, 5, "Second", "0", "Drama", 1, timestamp_at(49), None),
    ],
    catalog.genre_counts_by_day: [
        (date(2025, 1, 1), "drama", 1),
        (date(2025, 1, 2), "drama", 1),
        (date(2025, 1, 3), "drama", 2),
    ],
}

DELIVERY_TABLES = {
    "incoming_lines": [
        (
            1,
            "a.csv",
            "acme",
            timestamp_at(12),
            timestamp_at(36),
            '1,"Echo, The (1999)",Drama|Noir',
        ),
        (
            1,
            "a.csv",
            "acme",
            timestamp_at(12),
            timestamp_at(36),
            '1,"Echo, The (1999)",Drama|Noir',
        ),
        (2, "a.csv", "acme", None, timestamp_at(0), "2,ECHO (1999),(no genres listed)"),
        (3, "b.csv", "acme", timestamp_at(0), timestamp_at(25), "broken on purpose"),
        (4, "b.csv", "acme", None, timestamp_at(0), "4,Port (1950),Drama"),
        (5, "c.csv", None, None, timestamp_at(0), "5,Port (1990),Drama"),
        (6, "c.csv", None, None, timestamp_at(0), "6,Port (1990),Comedy"),
    ],
    "movies": [
        (1, "Echo", None, ["", None]),
        (2, "Echo", "2005", None),
        (3, "Echo", "999", ["Kept"]),
        (4, "Port", "0", []),
        (5, "Port", "1950", ["(no genres listed)"]),
        (6, "Port", "1990", None),
        (7, None, None, None),
    ],
}
DELIVERY_EXPECTED = {
    deliveries.provider_scorecard: [
        ("acme", 2, 1, 4, 0.25, 0.5, 0.25),
        (None, 1, 0, 2, 0.0, 1.0, 0.0),
    ],
    streams.stream_trending_words: [
        (timestamp_at(-24 * days), "echo", 1, 1) for days in range(7)
    ],
    catalog.catalog_backfill: [
        (1, "Echo", "1999", "Drama|Noir", True, True),
        (2, "Echo", "2005", None, False, False),
        (3, "Echo", "1999", "Kept", True, False),
        (4, "Port", "0", "", False, False),
        (5, "Port", "1950", "Drama", False, True),
        (6, "Port", "1990", None, False, False),
        (7, None, None, None, False, False),
    ],
}


def build_tables_from_titles(*titles):
    return {
        "movies": [
            (movie_id, title, None, None)
            for movie_id, title in enumerate(titles, start=1)
        ]
    }


EXAMPLES = {
    query: (tables, expected)
    for tables, expected_by_query in [
        (CATALOG_EXPORT_TABLES, CATALOG_EXPORT_EXPECTED),
        (GENRE_TABLES, GENRE_EXPECTED),
        (TITLE_WORD_TABLES, TITLE_WORD_EXPECTED),
        (LISTING_TABLES, LISTING_EXPECTED),
        (MOVIE_CHANGE_TABLES, MOVIE_CHANGE_EXPECTED),
        (DELIVERY_TABLES, DELIVERY_EXPECTED),
    ]
    for query, expected in expected_by_query.items()
} | {
    audits.word_loss_audit: (
        build_tables_from_titles("Amélie Café", "Amélie AMLIE caf"),
        [("Amélie", "amlie", True, 2, 1), ("Café", "caf", False, 1, 0)],
    ),
    genres.genre_hierarchy_rollup: (
        {
            "movies": [
                (1, None, None, ["Ping", "Tail"]),
                (2, None, None, ["Tail", "Stray"]),
            ],
            "genre_terms": [
                ("ping", "pong"),
                ("pong", "ping"),
                ("tail", "ping"),
                ("stray", "x"),
            ],
        },
        [("ping", 3, 1, 2), ("pong", 3, 0, 2), ("stray", 1, 1, 1), ("tail", 1, 2, 2)],
    ),
    genres.genre_year_cube: (
        {"movies": [(1, None, "1991", ["Noir", "NOIR"]), (2, None, None, None)]},
        [
            *((genre, "year", 1991, 1) for genre in ("noir", None)),
            *((genre, "decade", 1990, 1) for genre in ("noir", None)),
            *((None, period_type, 0, 1) for period_type in ("year", "decade")),
            ("noir", "all", 0, 1),
            (None, "all", 0, 2),
        ],
    ),
    genres.release_year_trend: (
        {
            "movies": [
                (1, None, year, None) for year in ("1990", "1990", "1992", "999", None)
            ]
        },
        [(1990, 2, None, 2.0, 2), (1991, 0, -2, 1.0, 2), (1992, 1, 1, 1.0, 3)],
    ),
    words.title_search: (
        build_tables_from_titles("Silent Harbor", "Night", "It"),
        [
            ("Silent Harbor", 1, "Silent Harbor", 2 * math.log(8 / 3) * 2.2 / 3.1, 1),
            ("the last night", 2, "Night", math.log(8 / 3), 1),
        ],
    ),
    words.title_autocomplete: (
        build_tables_from_titles("Nice NICE", "Nine", "Nine"),
        [
            *((prefix, "nine", 2, 1, 2) for prefix in ("n", "ni")),
            *((prefix, "nice", 1, 2, 2) for prefix in ("n", "ni")),
            *((prefix, "nine", 2, 1, 1) for prefix in ("nin", "nine")),
            *((prefix, "nice", 1, 1, 1) for prefix in ("nic", "nice")),
        ],
    ),
}


@pytest.mark.parametrize("query", EXAMPLES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, tmp_path, query):
    tables, expected = EXAMPLES[query]
    assert_same_rows(rows_of(query(spark, write_tables(tmp_path, tables))), expected)
