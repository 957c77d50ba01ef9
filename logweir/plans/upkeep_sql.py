"""DuckDB reference SQL for the queries in ``upkeep``."""

from logweir.plans import shared_sql as sql
from logweir.plans.staging_sql import TYPED_REPORT_LINES
from logweir.schemas import RUN_TABLE_SCHEMAS

TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT run_id) AS run_count FROM {table}"
    for table in RUN_TABLE_SCHEMAS
)

TABLE_SIZES_AFTER_DELETION = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
        count(DISTINCT run_id) FILTER (kept) AS runs_after
    FROM (
        SELECT run_id, run_id NOT IN (
            SELECT run_id FROM etl_runs QUALIFY started_at < max(started_at) OVER () - INTERVAL 2160 HOURS) AS kept
        FROM {table})""" for table in RUN_TABLE_SCHEMAS)

_SAVED_REPORTS = """(
    SELECT 'q1' AS query_name, id, run_id, log_date, status_code, request_count, total_bytes FROM run_daily_traffic
    UNION ALL BY NAME
    SELECT 'q2' AS query_name, id, run_id, resource_path, request_count, total_bytes,
        distinct_host_count AS host_count
    FROM run_top_resources
    UNION ALL BY NAME
    SELECT 'q3' AS query_name, id, run_id, log_date, log_hour, error_rate, total_request_count AS request_count,
        error_request_count AS error_count, distinct_error_hosts AS host_count
    FROM run_hourly_errors)"""

EXPORTED_REPORTS = f"""
SELECT query_name, id, run_id, log_date, log_hour::INTEGER AS log_hour, status_code::INTEGER AS status_code,
    resource_path, request_count, total_bytes, error_count, error_rate, host_count::BIGINT AS host_count
FROM {_SAVED_REPORTS} SEMI JOIN etl_runs USING (run_id)"""

_WRITTEN_RATE = "try_cast(split_part(line_text, chr(9), 5) AS DECIMAL(30, 24))"

SAVE_OUTCOMES = f"""
WITH offered AS (
    SELECT *, {sql.divide_half_even("digits", str(10**24), 6)} AS millionths,
        (query_name = 'q2' OR {sql.parse_date("log_date")} IS NOT NULL)
        AND coalesce(status_code, log_hour, 0) BETWEEN -32768 AND 32767
        AND coalesce(host_count, 0) BETWEEN -2147483648 AND 2147483647
        AND coalesce(length(resource_path), 0) <= 2048
        AND (query_name <> 'q3' OR abs(millionths) < 10000000000) AS fits
    FROM (
        SELECT *, replace({_WRITTEN_RATE}::VARCHAR, '.', '')::HUGEINT AS digits
        FROM ({TYPED_REPORT_LINES}) JOIN result_lines USING (run_id, query_name, line_number))),
offers AS (
    SELECT run_id, query_name, count(*) AS offered_rows, count(*) FILTER (fits) AS fitting,
        sum(millionths) FILTER (fits)::BIGINT * 0.000001 AS offered_rates
    FROM offered GROUP BY run_id, query_name),
earlier AS (SELECT run_id, query_name, count(*) AS saved, sum(error_rate) AS rates FROM {_SAVED_REPORTS} GROUP BY ALL)
SELECT run_id, query_name, CASE
    WHEN run_id NOT IN (SELECT run_id FROM etl_runs) THEN 'unknown_run'
    WHEN saved > 0 THEN 'already_saved' ELSE 'saved' END AS outcome,
    offered_rows, if(is_taken, fitting, 0) AS appended_rows, coalesce(saved, appended_rows) AS stored_rows,
    if(is_taken, offered_rates, rates)::DECIMAL(20, 6) AS stored_rate_sum
FROM (
    SELECT *, saved IS NULL AND run_id IN (SELECT run_id FROM etl_runs) AS is_taken
    FROM offers LEFT JOIN earlier USING (run_id, query_name))"""

CURRENT_DAILY_TRAFFIC = """
SELECT run.backend, log_date, status_code::INTEGER AS status_code, run_id, request_count, total_bytes
FROM run_daily_traffic JOIN etl_runs run USING (run_id)
QUALIFY rank() OVER (PARTITION BY run.backend, log_date ORDER BY started_at DESC, run_id DESC) = 1
    AND row_number() OVER (PARTITION BY run_id, log_date, status_code ORDER BY id) = 1"""

_COMBINED_LOADS = f"""(
    SELECT *, false AS is_new FROM access_records
    UNION ALL BY NAME SELECT *, true AS is_new FROM {sql.PARSED_RECORDS})"""

MERGED_DAILY_TRAFFIC = f"""
SELECT log_date, status_code, {sql.VOLUME_AGGREGATES},
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS merge_action
FROM {_COMBINED_LOADS} GROUP BY log_date, status_code"""

MERGED_RESOURCE_STATISTICS = f"""
SELECT resource_path, {sql.VOLUME_AGGREGATES}, count(DISTINCT host) AS distinct_host_count,
    count(DISTINCT host) - count(DISTINCT host) FILTER (NOT is_new) AS new_host_count
FROM {_COMBINED_LOADS} GROUP BY resource_path"""

DATES_AFTER_EXPIRY = f"""
SELECT log_date, if(expired, 0, request_count) AS stored_records, if(expired, 0, total_bytes) AS stored_bytes,
    if(expired, request_count, 0) AS archived_requests, if(expired, total_bytes, 0) AS archived_bytes
FROM (
    SELECT *, day IS NOT NULL AND row_number() OVER (ORDER BY day DESC NULLS LAST) > 30 AS expired
    FROM (SELECT log_date, {sql.parse_date("log_date")} AS day, {sql.VOLUME_AGGREGATES} FROM access_records GROUP BY log_date))"""
