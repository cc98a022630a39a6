"""Compare every plan that has a SQL equivalent against its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywood.plans import (
    browsing,
    comparing,
    feeds,
    forms,
    loading,
    preparing,
    profiling,
    runs,
    survival,
)
from tests.support import assert_rows, run_duckdb, physical_plan

EXPECTED_SQL = {
    survival.survival_by_sex_class: survival.SURVIVAL_BY_SEX_CLASS_SQL,
    survival.age_bins: survival.AGE_BINS_SQL,
    survival.age_distribution: survival.AGE_DISTRIBUTION_SQL,
    survival.survival_by_route: survival.SURVIVAL_BY_ROUTE_SQL,
    survival.survival_by_sex_class_age: survival.SURVIVAL_BY_SEX_CLASS_AGE_SQL,
    survival.survival_by_fare_quartile: survival.SURVIVAL_BY_FARE_QUARTILE_SQL,
    survival.survival_by_feature_value: survival.SURVIVAL_BY_FEATURE_VALUE_SQL,
    survival.survival_by_missingness: survival.SURVIVAL_BY_MISSINGNESS_SQL,
    profiling.table_info: profiling.TABLE_INFO_SQL,
    profiling.describe_all: profiling.DESCRIBE_ALL_SQL,
    profiling.describe_numeric: profiling.DESCRIBE_NUMERIC_SQL,
    profiling.describe_by_route: profiling.DESCRIBE_BY_ROUTE_SQL,
    profiling.missing_report: profiling.MISSING_REPORT_SQL,
    profiling.missing_patterns: profiling.MISSING_PATTERNS_SQL,
    profiling.incomplete_columns: profiling.INCOMPLETE_COLUMNS_SQL,
    profiling.distinct_counts: profiling.DISTINCT_COUNTS_SQL,
    profiling.age_value_counts: profiling.AGE_VALUE_COUNTS_SQL,
    profiling.top_values_per_column: profiling.TOP_VALUES_PER_COLUMN_SQL,
    profiling.distinct_values_in_order: profiling.DISTINCT_VALUES_IN_ORDER_SQL,
    profiling.column_modes: profiling.COLUMN_MODES_SQL,
    profiling.correlation_matrix: profiling.CORRELATION_MATRIX_SQL,
    profiling.correlation_by_route: profiling.CORRELATION_BY_ROUTE_SQL,
    browsing.head_rows: browsing.HEAD_ROWS_SQL,
    browsing.tail_rows: browsing.TAIL_ROWS_SQL,
    browsing.preview_rows: browsing.PREVIEW_ROWS_SQL,
    browsing.row_at_position: browsing.ROW_AT_POSITION_SQL,
    preparing.fill_embarked_mode: preparing.FILL_EMBARKED_MODE_SQL,
    preparing.fill_age_mean: preparing.FILL_AGE_MEAN_SQL,
    preparing.fill_effect_report: preparing.FILL_EFFECT_REPORT_SQL,
    preparing.filled_embarked_counts: preparing.FILLED_EMBARKED_COUNTS_SQL,
    preparing.clean_passengers: preparing.CLEAN_PASSENGERS_SQL,
    preparing.clean_by_route: preparing.CLEAN_BY_ROUTE_SQL,
    preparing.category_dictionary: preparing.CATEGORY_DICTIONARY_SQL,
    preparing.feature_table: preparing.FEATURE_TABLE_SQL,
    preparing.encode_tickets: preparing.ENCODE_TICKETS_SQL,
    preparing.prepare_test_table: preparing.PREPARE_TEST_TABLE_SQL,
    comparing.train_test_profile: comparing.TRAIN_TEST_PROFILE_SQL,
    comparing.train_test_categories: comparing.TRAIN_TEST_CATEGORIES_SQL,
    comparing.multi_table_profile: comparing.MULTI_TABLE_PROFILE_SQL,
    forms.wide_profile: forms.WIDE_PROFILE_SQL,
    forms.wide_correlation: forms.WIDE_CORRELATION_SQL,
    forms.wide_clean: forms.WIDE_CLEAN_SQL,
    loading.csv_read_typed: loading.CSV_READ_TYPED_SQL,
    loading.csv_rejected_lines: loading.CSV_REJECTED_LINES_SQL,
    loading.csv_infer_types: loading.CSV_INFER_TYPES_SQL,
    loading.csv_row_index: loading.CSV_ROW_INDEX_SQL,
    loading.csv_read_multiline: loading.CSV_READ_MULTILINE_SQL,
    loading.csv_layouts: loading.CSV_LAYOUTS_SQL,
    loading.csv_write_round_trip: loading.CSV_WRITE_ROUND_TRIP_SQL,
    runs.report_job: runs.REPORT_CELLS_SQL,
    runs.inspect_job: runs.DATASET_PROFILE_SQL,
    runs.clean_job: runs.CLEAN_LINES_SQL,
    feeds.stream_csv_ingest: feeds.LINE_COUNTS_SQL,
    feeds.stream_numeric_summary: feeds.FEED_SUMMARY_SQL,
    feeds.stream_correlation: feeds.FEED_CORRELATION_SQL,
    feeds.stream_daily_missing: feeds.DAILY_MISSING_SQL,
    feeds.stream_passenger_upsert: feeds.CURRENT_PASSENGERS_SQL,
    feeds.stream_survival_by_sex_class: feeds.FEED_SURVIVAL_SQL,
    feeds.incremental_age_distribution: feeds.CURRENT_AGE_DISTRIBUTION_SQL,
}


@pytest.fixture(scope="module")
def started(request, spark, data_dir):
    """Run the selected plans in a thread pool, since each spends most of its time waiting."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, result_df.collect()

    cases = (item for item in request.session.items if item.module is request.module)
    selected_queries = dict.fromkeys(case.callspec.params["query"] for case in cases)
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in selected_queries}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_plan_matches_reference_sql(started, data_dir, query):
    result_df, actual_rows = started[query].result()
    expected = run_duckdb(data_dir, EXPECTED_SQL[query])
    assert result_df.columns == expected.columns
    assert_rows(actual_rows, expected.fetchall())
    plan = physical_plan(result_df)
    for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
