"""Every batch job against its DuckDB statement, on the smallest scale and on the dirty tables."""

from __future__ import annotations

import pytest

from tessera.plans import clustering, clustering_sql, corpus, corpus_sql, records, records_sql, trips, trips_sql
from tests.compare import data_dir, diff, duckdb_rows

JOBS = [
    (corpus.word_count, corpus_sql.WORD_COUNT_SQL),
    (corpus.corpus_lines, corpus_sql.CORPUS_LINES_SQL),
    (corpus.doc_path_fields, corpus_sql.DOC_PATH_FIELDS_SQL),
    (corpus.term_doc_counts, corpus_sql.TERM_DOC_COUNTS_SQL),
    (corpus.term_doc_counts_case_sensitive, corpus_sql.TERM_DOC_COUNTS_CASE_SENSITIVE_SQL),
    (corpus.term_doc_counts_all_terms, corpus_sql.TERM_DOC_COUNTS_ALL_TERMS_SQL),
    (corpus.filtered_term_doc_counts, corpus_sql.FILTERED_TERM_DOC_COUNTS_SQL),
    (corpus.term_totals, corpus_sql.TERM_TOTALS_SQL),
    (corpus.top_terms, corpus_sql.TOP_TERMS_SQL),
    (corpus.matrix_text_export, corpus_sql.MATRIX_TEXT_EXPORT_SQL),
    (corpus.matrix_text_import, corpus_sql.MATRIX_TEXT_IMPORT_SQL),
    (corpus.doc_lengths, corpus_sql.DOC_LENGTHS_SQL),
    (corpus.cells_with_doc_length, corpus_sql.CELLS_WITH_DOC_LENGTH_SQL),
    (corpus.doc_frequencies, corpus_sql.DOC_FREQUENCIES_SQL),
    (corpus.cells_with_doc_frequency, corpus_sql.CELLS_WITH_DOC_FREQUENCY_SQL),
    (corpus.corpus_size, corpus_sql.CORPUS_SIZE_SQL),
    (corpus.tfidf_scores, corpus_sql.TFIDF_SCORES_SQL),
    (corpus.tfidf_scores_exact, corpus_sql.TFIDF_SCORES_EXACT_SQL),
    (corpus.category_sizes, corpus_sql.CATEGORY_SIZES_SQL),
    (corpus.category_avg_tfidf, corpus_sql.CATEGORY_AVG_TFIDF_SQL),
    (corpus.category_top_terms, corpus_sql.CATEGORY_TOP_TERMS_SQL),
    (corpus.category_top_terms_exact, corpus_sql.CATEGORY_TOP_TERMS_EXACT_SQL),
    (clustering.kmeans_seeds, clustering_sql.KMEANS_SEEDS_SQL),
    (clustering.kmeans_assign, clustering_sql.KMEANS_ASSIGN_SQL),
    (clustering.kmeans_update, clustering_sql.KMEANS_UPDATE_SQL),
    (clustering.numeric_kmeans_centers, clustering_sql.NUMERIC_KMEANS_CENTERS_SQL),
    (clustering.numeric_kmeans_untruncated_centers, clustering_sql.NUMERIC_KMEANS_UNTRUNCATED_CENTERS_SQL),
    (clustering.numeric_kmeans_members, clustering_sql.NUMERIC_KMEANS_MEMBERS_SQL),
    (clustering.kmeans_label_crosstab, clustering_sql.KMEANS_LABEL_CROSSTAB_SQL),
    (clustering.kmeans_cost, clustering_sql.KMEANS_COST_SQL),
    (clustering.cosine_assign, clustering_sql.COSINE_ASSIGN_SQL),
    (clustering.mixed_assign, clustering_sql.MIXED_ASSIGN_SQL),
    (clustering.mixed_update, clustering_sql.MIXED_UPDATE_SQL),
    (records.member_table_load, records_sql.MEMBER_TABLE_LOAD_SQL),
    (records.unique_key_violations, records_sql.UNIQUE_KEY_VIOLATIONS_SQL),
    (records.member_age_lookup, records_sql.MEMBER_AGE_LOOKUP_SQL),
    (records.partitioned_age_lookup, records_sql.PARTITIONED_AGE_LOOKUP_SQL),
    (records.ledger_increments, records_sql.LEDGER_INCREMENTS_SQL),
    (records.unknown_key_deltas, records_sql.UNKNOWN_KEY_DELTAS_SQL),
    (records.ledger_audit, records_sql.LEDGER_AUDIT_SQL),
    (trips.trip_csv_scan, trips_sql.TRIP_CSV_SCAN_SQL),
    (trips.zone_bounds, trips_sql.ZONE_BOUNDS_SQL),
    (trips.zone_tag, trips_sql.ZONE_TAG_SQL),
    (trips.previous_window_counts, trips_sql.PREVIOUS_WINDOW_COUNTS_SQL),
    (trips.surge_alerts_batch, trips_sql.SURGE_ALERTS_SQL),
    (trips.surge_alert_lines, trips_sql.SURGE_ALERT_LINES_SQL),
    (trips.busiest_hour, trips_sql.BUSIEST_HOUR_SQL),
    (trips.zone_daily_summary, trips_sql.ZONE_DAILY_SUMMARY_SQL),
    (trips.hourly_count_files, trips_sql.HOURLY_COUNT_FILES_SQL),
    (trips.zone_peak_windows, trips_sql.ZONE_PEAK_WINDOWS_SQL),
    (corpus.corpus_phrases, corpus_sql.CORPUS_PHRASES_SQL),
    (trips.trip_table_load, trips_sql.TRIP_TABLE_LOAD_SQL),
    (trips.trip_takings, trips_sql.TRIP_TAKINGS_SQL),
    (trips.zone_trip_flows, trips_sql.ZONE_TRIP_FLOWS_SQL),
    (records.ledger_statement, records_sql.LEDGER_STATEMENT_SQL),
    (records.ledger_guarded_increments, records_sql.LEDGER_GUARDED_INCREMENTS_SQL),
    (records.member_id_lookup, records_sql.MEMBER_ID_LOOKUP_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, scale, job, sql):
    root = data_dir(scale)
    result = job(spark, root)
    cols, expected = duckdb_rows(sql, root)
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    assert diff([tuple(r) for r in result.collect()], expected) == []


@pytest.mark.parametrize("scale", SCALES)
def test_zone_hourly_report_matches_sql(spark, scale):
    root = data_dir(scale)
    result = trips.zone_hourly_report(spark, root)
    names = trips.zone_names(spark, root)
    cols, expected = duckdb_rows(trips_sql.zone_hourly_report_sql(names), root)
    assert result.columns == cols
    assert diff([tuple(r) for r in result.collect()], expected) == []
