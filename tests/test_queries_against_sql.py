"""Compare each query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from logweir.plans import (
    batches,
    batches_sql,
    etl,
    etl_sql,
    history,
    history_sql,
    lines,
    lines_sql,
    staging,
    staging_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
    upkeep,
    upkeep_sql,
    visitors,
    visitors_sql,
)
from tests.compare import assert_matches_sql, create_duckdb_with_views

SQL_BY_QUERY = {
    etl.etl_run_stored: etl_sql.REPORTS_THROUGH_STORE,
    etl.etl_run_direct: etl_sql.REPORTS_WITH_ERROR_FREE_HOURS,
    etl.etl_run_staged: etl_sql.REPORTS_THROUGH_BATCH_FILES,
    etl.etl_run_resume: etl_sql.RESUMED_BATCHES,
    etl.etl_run_recovery: etl_sql.RECOVERED_OUTPUTS,
    etl.set_aside_report_rows: etl_sql.REJECTED_ROWS,
    etl.load_record_store: etl_sql.STORED_DATES,
    lines.parse_access_log: lines_sql.PARSED_RECORDS,
    lines.classify_malformed_lines: lines_sql.REJECTION_REASONS,
    lines.quarantine_malformed_lines: lines_sql.QUARANTINED_LINES,
    lines.parse_statistics: lines_sql.PARSE_STATISTICS,
    lines.malformed_summary: lines_sql.MALFORMED_SUMMARY,
    lines.malformed_top_reasons: lines_sql.RANKED_REASONS,
    lines.file_statistics: lines_sql.FILE_STATISTICS,
    lines.normalize_legacy_records: lines_sql.NORMALIZED_LEGACY_RECORDS,
    lines.recover_quarantined_lines: lines_sql.RECOVERED_RECORDS,
    lines.repeated_lines_by_file: lines_sql.DUPLICATE_LINES_BY_FILE,
    lines.late_records_by_file: lines_sql.LATE_RECORDS_BY_FILE,
    batches.assign_fixed_batches: batches_sql.FIXED_BATCHES,
    batches.assign_file_batches: batches_sql.FILE_BATCHES,
    batches.assign_adaptive_batches: batches_sql.ADAPTIVE_BATCHES,
    batches.batch_progress: batches_sql.BATCH_PROGRESS,
    batches.load_summary: batches_sql.LOAD_SUMMARY,
    staging.stage_batch_files: staging_sql.BATCH_FILE_LINES,
    staging.read_staged_rows: staging_sql.STAGED_ROWS,
    staging.staged_input_check: staging_sql.STAGED_FILE_FAULTS,
    staging.staged_daily_traffic: staging_sql.STAGED_DAILY_TRAFFIC,
    staging.staged_top_resources: staging_sql.STAGED_TOP_RESOURCES,
    staging.staged_hourly_errors: staging_sql.STAGED_HOURLY_ERRORS,
    staging.read_result_lines: staging_sql.TYPED_REPORT_LINES,
    traffic.daily_traffic: traffic_sql.DAILY_TRAFFIC,
    traffic.top_resources: traffic_sql.TOP_RESOURCES,
    traffic.hourly_errors: traffic_sql.HOURLY_ERRORS,
    traffic.hourly_errors_joined: traffic_sql.HOURLY_ERRORS,
    traffic.hourly_errors_by_lookup: traffic_sql.HOURLY_ERRORS,
    traffic.hourly_traffic: traffic_sql.HOURLY_TRAFFIC,
    traffic.hourly_error_hosts: traffic_sql.HOURLY_ERROR_HOSTS,
    traffic.resource_statistics: traffic_sql.RESOURCE_STATISTICS,
    traffic.daily_top_resources: traffic_sql.DAILY_TOP_RESOURCES,
    traffic.failing_resources: traffic_sql.FAILING_RESOURCES,
    traffic.directory_traffic: traffic_sql.DIRECTORY_TRAFFIC,
    traffic.traffic_rollup: traffic_sql.TRAFFIC_ROLLUP,
    traffic.daily_host_activity: traffic_sql.DAILY_HOST_ACTIVITY,
    traffic.traffic_gaps: traffic_sql.TRAFFIC_GAPS,
    traffic.error_rate_spikes: traffic_sql.ERROR_RATE_SPIKES,
    traffic.cache_savings: traffic_sql.CACHE_SAVINGS,
    visitors.top_hosts: visitors_sql.TOP_HOSTS,
    visitors.host_request_bursts: visitors_sql.HOST_REQUEST_BURSTS,
    visitors.host_resource_tfidf: visitors_sql.HOST_RESOURCE_TFIDF,
    visitors.scanner_groups: visitors_sql.SCANNER_GROUPS,
    visitors.visitor_sessions: visitors_sql.VISITOR_SESSIONS,
    visitors.page_transitions: visitors_sql.PAGE_TRANSITIONS,
    visitors.page_cooccurrence: visitors_sql.PAGE_COOCCURRENCE,
    visitors.click_depth: visitors_sql.CLICK_DEPTH,
    visitors.dead_link_sources: visitors_sql.DEAD_LINK_SOURCES,
    history.run_report: history_sql.LATEST_RUNS_REPORT,
    history.compare_latest_runs: history_sql.LATEST_RUNS_COMPARED,
    history.list_runs: history_sql.RUN_LIST,
    history.batch_statistics: history_sql.BATCH_STATISTICS,
    history.batch_timing_summary: history_sql.BATCH_TIMING_SUMMARY,
    history.backend_benchmark: history_sql.BACKEND_BENCHMARK,
    history.report_daily_traffic: history_sql.READABLE_DAILY_TRAFFIC,
    history.report_top_resources: history_sql.READABLE_TOP_RESOURCES,
    history.report_hourly_errors: history_sql.READABLE_HOURLY_ERRORS,
    history.report_malformed: history_sql.READABLE_MALFORMED_SUMMARY,
    history.audit_result_constraints: history_sql.CONSTRAINT_VIOLATIONS,
    history.reconcile_run_totals: history_sql.RUN_TOTAL_GAPS,
    history.compare_backend_results: history_sql.DIFFERENCES_FROM_BASELINES,
    upkeep.init_result_store: upkeep_sql.TABLE_SIZES,
    upkeep.delete_runs_cascade: upkeep_sql.TABLE_SIZES_AFTER_DELETION,
    upkeep.expire_old_records: upkeep_sql.DATES_AFTER_EXPIRY,
    upkeep.export_report_csv: upkeep_sql.EXPORTED_REPORTS,
    upkeep.save_result_rows: upkeep_sql.SAVE_OUTCOMES,
    upkeep.upsert_current_daily_traffic: upkeep_sql.CURRENT_DAILY_TRAFFIC,
    upkeep.merge_daily_traffic: upkeep_sql.MERGED_DAILY_TRAFFIC,
    upkeep.merge_resource_statistics: upkeep_sql.MERGED_RESOURCE_STATISTICS,
    streams.stream_ingest_lines: streams_sql.INGESTED_LINES_BY_FILE,
    streams.stream_ingest_progress: streams_sql.LINE_OUTCOMES,
    streams.stream_daily_traffic: streams_sql.DAILY_TRAFFIC_FROM_LINES,
    streams.stream_top_resources: streams_sql.TOP_RESOURCES,
    streams.stream_hourly_errors: streams_sql.HOURLY_ERRORS,
    streams.stream_error_alerts: streams_sql.ERROR_ALERTS,
    streams.stream_distinct_records: streams_sql.DISTINCT_RECORDS,
    streams.stream_visitor_sessions: streams_sql.SESSIONS_WITHOUT_PATHS,
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, spread_spark, data_dirs, query, tables):
    result_df = query(spread_spark if tables == "odd" else spark, data_dirs[tables])
    assert_matches_sql(
        result_df, create_duckdb_with_views(data_dirs[tables]), SQL_BY_QUERY[query]
    )
