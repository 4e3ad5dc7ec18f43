"""Check that every query expressible in SQL exactly matches its reference SQL run in DuckDB."""

import pytest

from cinetally.plans import (
    audits,
    catalog,
    deliveries,
    genres,
    matching,
    reports,
    steps,
    streams,
    summaries,
    words,
)
from tests.helpers import assert_matches_sql, force_shuffle_joins, rows_of

SQL_BY_QUERY = {
    reports.genre_report: reports.GENRE_REPORT_SQL,
    reports.year_report: reports.YEAR_REPORT_SQL,
    reports.title_word_report: reports.TITLE_WORD_REPORT_SQL,
    reports.title_vocabulary_export: reports.TITLE_VOCABULARY_EXPORT_SQL,
    reports.all_reports_resumable: reports.ALL_REPORTS_SQL,
    reports.distinct_movie_reports: reports.DISTINCT_MOVIE_REPORTS_SQL,
    reports.provider_report_merge: reports.PROVIDER_REPORT_MERGE_SQL,
    reports.stored_catalog_reports: reports.STORED_CATALOG_REPORTS_SQL,
    reports.document_word_counts: reports.DOCUMENT_WORD_COUNTS_SQL,
    deliveries.malformed_line_report: deliveries.MALFORMED_LINE_REPORT_SQL,
    deliveries.incoming_reports_with_quarantine: deliveries.INCOMING_REPORTS_SQL,
    deliveries.delivery_file_gate: deliveries.DELIVERY_FILE_GATE_SQL,
    deliveries.line_repair_proposals: deliveries.LINE_REPAIR_PROPOSALS_SQL,
    deliveries.provider_scorecard: deliveries.PROVIDER_SCORECARD_SQL,
    deliveries.delivery_volume_alerts: deliveries.DELIVERY_VOLUME_ALERTS_SQL,
    catalog.catalog_ingest: catalog.CATALOG_INGEST_SQL,
    catalog.catalog_csv_export: catalog.CATALOG_CSV_EXPORT_SQL,
    catalog.movie_genre_table: catalog.MOVIE_GENRE_TABLE_SQL,
    catalog.catalog_upsert: catalog.CATALOG_UPSERT_SQL,
    catalog.catalog_backfill: catalog.CATALOG_BACKFILL_SQL,
    catalog.upsert_preview: catalog.UPSERT_PREVIEW_SQL,
    catalog.movie_version_history: catalog.MOVIE_VERSION_HISTORY_SQL,
    catalog.report_incremental_refresh: catalog.REPORT_INCREMENTAL_REFRESH_SQL,
    catalog.genre_counts_by_day: catalog.GENRE_COUNTS_BY_DAY_SQL,
    audits.extra_field_audit: audits.EXTRA_FIELD_AUDIT_SQL,
    audits.year_parse_audit: audits.YEAR_PARSE_AUDIT_SQL,
    audits.corrected_year_report: audits.CORRECTED_YEAR_REPORT_SQL,
    audits.duplicate_id_audit: audits.DUPLICATE_ID_AUDIT_SQL,
    audits.unknown_genre_audit: audits.UNKNOWN_GENRE_AUDIT_SQL,
    audits.word_loss_audit: audits.WORD_LOSS_AUDIT_SQL,
    audits.export_snapshot_diff: audits.EXPORT_SNAPSHOT_DIFF_SQL,
    audits.report_drift: audits.REPORT_DRIFT_SQL,
    audits.provider_overlap: audits.PROVIDER_OVERLAP_SQL,
    genres.genre_combination_counts: genres.GENRE_COMBINATION_COUNTS_SQL,
    genres.genre_pair_affinity: genres.GENRE_PAIR_AFFINITY_SQL,
    genres.genre_association_rules: genres.GENRE_ASSOCIATION_RULES_SQL,
    genres.genre_hierarchy_rollup: genres.GENRE_HIERARCHY_ROLLUP_SQL,
    genres.main_genre_report: genres.MAIN_GENRE_REPORT_SQL,
    genres.genre_year_cube: genres.GENRE_YEAR_CUBE_SQL,
    genres.genre_share_by_decade: genres.GENRE_SHARE_BY_DECADE_SQL,
    genres.genre_year_profile: genres.GENRE_YEAR_PROFILE_SQL,
    genres.release_year_trend: genres.RELEASE_YEAR_TREND_SQL,
    genres.genre_release_forecast: genres.GENRE_RELEASE_FORECAST_SQL,
    words.top_words_per_genre: words.TOP_WORDS_PER_GENRE_SQL,
    words.genre_keywords: words.GENRE_KEYWORDS_SQL,
    words.rising_words_by_decade: words.RISING_WORDS_BY_DECADE_SQL,
    words.vocabulary_growth_by_year: words.VOCABULARY_GROWTH_BY_YEAR_SQL,
    words.word_threshold_curve: words.WORD_THRESHOLD_CURVE_SQL,
    words.title_phrase_counts: words.TITLE_PHRASE_COUNTS_SQL,
    words.title_word_pairs: words.TITLE_WORD_PAIRS_SQL,
    words.title_word_centrality: words.TITLE_WORD_CENTRALITY_SQL,
    words.title_inverted_index: words.TITLE_INVERTED_INDEX_SQL,
    words.title_autocomplete: words.TITLE_AUTOCOMPLETE_SQL,
    words.title_search: words.TITLE_SEARCH_SQL,
    words.indexed_title_lookup: words.INDEXED_TITLE_LOOKUP_SQL,
    matching.title_cleanup: matching.TITLE_CLEANUP_SQL,
    matching.duplicate_listing_groups: matching.DUPLICATE_LISTING_GROUPS_SQL,
    matching.remake_gaps: matching.REMAKE_GAPS_SQL,
    matching.sequel_series: matching.SEQUEL_SERIES_SQL,
    matching.alternate_title_clusters: matching.ALTERNATE_TITLE_CLUSTERS_SQL,
    matching.merged_film_catalog: matching.MERGED_FILM_CATALOG_SQL,
    matching.incoming_catalog_match: matching.INCOMING_CATALOG_MATCH_SQL,
    matching.new_film_candidates: matching.NEW_FILM_CANDIDATES_SQL,
    matching.title_word_corrections: matching.TITLE_WORD_CORRECTIONS_SQL,
    summaries.approx_title_length_quantiles: summaries.TITLE_LENGTH_QUANTILES_SQL,
    streams.stream_catalog_ingest: streams.STREAM_CATALOG_INGEST_SQL,
    streams.stream_catalog_reports: reports.ALL_REPORTS_SQL,
    streams.stream_daily_genre_arrivals: streams.STREAM_DAILY_GENRE_ARRIVALS_SQL,
    streams.stream_trending_words: streams.STREAM_TRENDING_WORDS_SQL,
    streams.stream_word_threshold_crossings: streams.STREAM_WORD_THRESHOLD_CROSSINGS_SQL,
    streams.stream_catalog_upsert: catalog.CATALOG_UPSERT_SQL,
    streams.stream_live_counts: streams.STREAM_LIVE_COUNTS_SQL,
    steps.text_lines: steps.TEXT_LINES_SQL,
    steps.parsed_movies: steps.PARSED_MOVIES_SQL,
    steps.written_title_totals: steps.TITLE_TOTALS_SQL,
    steps.lines_without_headers: steps.LINES_WITHOUT_HEADERS_SQL,
    steps.raw_fields: steps.RAW_FIELDS_SQL,
    steps.validated_lines: steps.VALIDATED_LINES_SQL,
    steps.movies_with_genres: steps.MOVIES_WITH_GENRES_SQL,
    steps.counted_words: steps.COUNTED_WORDS_SQL,
    steps.common_genres: steps.COMMON_GENRES_SQL,
    steps.unquoted_titles: steps.UNQUOTED_TITLES_SQL,
    steps.extracted_years: steps.EXTRACTED_YEARS_SQL,
    steps.titles_without_years: steps.TITLES_WITHOUT_YEARS_SQL,
    steps.genre_lists: steps.GENRE_LISTS_SQL,
    steps.lowercase_labels: steps.LOWERCASE_LABELS_SQL,
    steps.normalized_words: steps.NORMALIZED_WORDS_SQL,
    steps.genre_labels: steps.GENRE_LABELS_SQL,
    steps.title_tokens: steps.TITLE_TOKENS_SQL,
    steps.title_totals: steps.TITLE_TOTALS_SQL,
    steps.years_in_report_order: steps.YEARS_IN_REPORT_ORDER_SQL,
    steps.genre_totals: reports.GENRE_REPORT_SQL,
    steps.year_totals: reports.YEAR_REPORT_SQL,
    steps.word_totals: reports.TITLE_WORD_REPORT_SQL,
}


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        deliveries.delivery_file_gate,
        catalog.catalog_upsert,
        catalog.upsert_preview,
        catalog.catalog_backfill,
        catalog.report_incremental_refresh,
        catalog.genre_counts_by_day,
        audits.duplicate_id_audit,
        audits.export_snapshot_diff,
        words.genre_keywords,
        words.title_word_pairs,
        words.title_inverted_index,
        matching.merged_film_catalog,
        matching.incoming_catalog_match,
    ],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql_with_salted_joins(
    spark, awkward_tables, monkeypatch, query
):
    force_shuffle_joins(monkeypatch)
    assert_matches_sql(
        query(spark, awkward_tables), SQL_BY_QUERY[query], awkward_tables
    )
