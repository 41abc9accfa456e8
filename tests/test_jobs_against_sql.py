"""Tests that every job with an exact result matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, run_sql
from wardlens.plans import (
    charts,
    charts_sql,
    cleaning,
    cleaning_sql,
    cohorts,
    cohorts_sql,
    column_lists,
    column_lists_sql,
    correlations,
    correlations_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    models,
    models_sql,
    profiling,
    profiling_sql,
    publishing,
    publishing_sql,
    run_logs,
    run_logs_sql,
    timelines,
    timelines_sql,
)
from wardlens.streaming import cohort, feed, feed_sql

SQL_BY_JOB = {
    ingest.export_validation_report: ingest_sql.EXPORT_VALIDATION_REPORT,
    ingest.load_observation_export: ingest_sql.LOAD_OBSERVATION_EXPORT,
    ingest.sheet_files_to_cohort: ingest_sql.SHEET_FILES_TO_COHORT,
    ingest.sheet_header_report: ingest_sql.SHEET_HEADER_REPORT,
    ingest.load_sheets_by_header: ingest_sql.LOAD_SHEETS_BY_HEADER,
    publishing.publish_cohort_versions: publishing_sql.COHORT_VERSION_CHANGES,
    timelines.apply_per_visit_function: timelines_sql.SMOOTHED_VITALS,
    ingest.merge_feed_into_observations: ingest_sql.MERGE_FEED_INTO_OBSERVATIONS,
    cleaning.fill_within_visit: cleaning_sql.FILL_WITHIN_VISIT,
    cleaning.fill_across_visits: cleaning_sql.FILL_ACROSS_VISITS,
    cleaning.fill_source_audit: cleaning_sql.FILL_SOURCE_AUDIT,
    cleaning.carried_fill_gaps: cleaning_sql.CARRIED_FILL_GAPS,
    cleaning.incomplete_rows_after_fill: cleaning_sql.INCOMPLETE_ROWS_AFTER_FILL,
    cleaning.rows_missing_patient_details: cleaning_sql.ROWS_MISSING_PATIENT_DETAILS,
    cleaning.blood_gas_measured_flag: cleaning_sql.BLOOD_GAS_MEASURED_FLAG,
    cohorts.first_window_cohort: cohorts_sql.FIRST_WINDOW_COHORT,
    cohorts.carried_fill_cohort: cohorts_sql.CARRIED_FILL_COHORT,
    cohorts.icu_anytime_label: cohorts_sql.ICU_ANYTIME_LABEL,
    cohorts.cohort_attrition: cohorts_sql.COHORT_ATTRITION,
    cohorts.cohort_outcome_leak_audit: cohorts_sql.COHORT_OUTCOME_LEAK_AUDIT,
    profiling.table_overview: profiling_sql.TABLE_OVERVIEW,
    profiling.first_rows_preview: profiling_sql.FIRST_ROWS_PREVIEW,
    profiling.missing_by_column: profiling_sql.MISSING_BY_COLUMN,
    profiling.outcome_balance: profiling_sql.OUTCOME_BALANCE,
    profiling.window_outcome_crosstab: profiling_sql.WINDOW_OUTCOME_CROSSTAB,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    charts.category_shares: charts_sql.CATEGORY_SHARES,
    charts.center_statistics: charts_sql.CENTER_STATISTICS,
    charts.measure_histograms: charts_sql.MEASURE_HISTOGRAMS,
    charts.box_statistics_by_outcome: charts_sql.BOX_STATISTICS_BY_OUTCOME,
    charts.outcome_quartile_gaps: charts_sql.OUTCOME_QUARTILE_GAPS,
    charts.jarque_bera_screen: charts_sql.JARQUE_BERA_SCREEN,
    charts.entry_comparison_rows: charts_sql.ENTRY_COMPARISON_ROWS,
    charts.entry_respiratory_box: charts_sql.ENTRY_RESPIRATORY_BOX,
    charts.entry_category_counts: charts_sql.ENTRY_CATEGORY_COUNTS,
    features.joined_feature_table: features_sql.JOINED_FEATURE_TABLE,
    features.clinical_features: features_sql.CLINICAL_FEATURES,
    features.feature_vectors: features_sql.FEATURE_VECTORS,
    features.constant_columns: features_sql.CONSTANT_COLUMNS,
    features.ordinal_age_encoding: features_sql.ORDINAL_AGE_ENCODING,
    features.onehot_encoding: features_sql.ONEHOT_ENCODING,
    features.natural_join_profiles: features_sql.NATURAL_JOIN_PROFILES,
    features.final_column_comparison: features_sql.FINAL_COLUMN_COMPARISON,
    column_lists.feature_list_overlap: column_lists_sql.FEATURE_LIST_OVERLAP,
    column_lists.feature_list_extracts: column_lists_sql.FEATURE_LIST_EXTRACTS,
    correlations.correlation_matrix: correlations_sql.CORRELATION_MATRIX,
    correlations.correlated_pairs_report: correlations_sql.CORRELATED_PAIRS_REPORT,
    correlations.median_set_correlated_pairs: correlations_sql.MEDIAN_SET_CORRELATED_PAIRS,
    correlations.candidate_correlation_heat_map: correlations_sql.CANDIDATE_CORRELATION_HEAT_MAP,
    correlations.blood_count_comparison: correlations_sql.BLOOD_COUNT_COMPARISON,
    correlations.prune_earlier_correlated: correlations_sql.PRUNE_EARLIER_CORRELATED,
    correlations.prune_later_correlated: correlations_sql.PRUNE_LATER_CORRELATED,
    models.naive_bayes_fit: models_sql.NAIVE_BAYES_FIT,
    run_logs.confusion_matrix_cells: run_logs_sql.CONFUSION_MATRIX_CELLS,
    run_logs.exact_roc_auc: run_logs_sql.EXACT_ROC_AUC,
    run_logs.roc_curve_points: run_logs_sql.ROC_CURVE_POINTS,
    run_logs.run_scorecard: run_logs_sql.RUN_SCORECARD,
    run_logs.holdout_median_scores: run_logs_sql.HOLDOUT_MEDIAN_SCORES,
    run_logs.kfold_score_table: run_logs_sql.KFOLD_SCORE_TABLE,
    run_logs.grid_score_surface: run_logs_sql.GRID_SCORE_SURFACE,
    run_logs.best_grid_point: run_logs_sql.BEST_GRID_POINT,
    feed.stream_window_upsert: feed_sql.CURRENT_WINDOWS,
    feed.stream_last_known_measures: feed_sql.LAST_KNOWN_MEASURES,
    feed.stream_icu_entries: feed_sql.ICU_ENTRIES,
    feed.stream_daily_missing_counts: feed_sql.DAILY_MISSING_COUNTS,
    cohort.stream_first_window_cohort: cohorts_sql.FIRST_WINDOW_COHORT,
}

SAMPLE_DATA_JOBS = (
    ingest.load_sheets_by_header,
    publishing.publish_cohort_versions,
    ingest.load_observation_export,
    ingest.sheet_files_to_cohort,
    ingest.merge_feed_into_observations,
    cohorts.first_window_cohort,
    cohorts.carried_fill_cohort,
    run_logs.run_scorecard,
)

EMPTY_TABLE_JOBS = (
    ingest.load_sheets_by_header,
    publishing.publish_cohort_versions,
    timelines.apply_per_visit_function,
    cohorts.carried_fill_cohort,
    cleaning.fill_source_audit,
    cleaning.carried_fill_gaps,
    cohorts.first_window_cohort,
    cohorts.cohort_attrition,
    profiling.table_overview,
    profiling.outcome_balance,
    profiling.numeric_summary,
    charts.entry_category_counts,
    charts.measure_histograms,
    features.constant_columns,
    correlations.correlation_matrix,
    run_logs.run_scorecard,
    feed.stream_icu_entries,
)

CASES = [
    pytest.param(job, folder, id=f"{job.__name__}-{folder}")
    for folder, jobs in (
        ("odd", SQL_BY_JOB),
        ("small", SAMPLE_DATA_JOBS),
        ("empty", EMPTY_TABLE_JOBS),
    )
    for job in jobs
]


@pytest.fixture(scope="module")
def folders(odd_dir, small_dir, empty_dir):
    return {"odd": odd_dir, "small": small_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected jobs concurrently, since Spark overhead dominates on small data."""

    def run_job(job, folder):
        return job(spark, folders[folder]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["folder"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "folder"), CASES)
def test_job_matches_reference_sql(job, folder, folders, results):
    expected = run_sql(SQL_BY_JOB[job], folders[folder])
    assert_tables_equal(results[job, folder].result(), expected)
