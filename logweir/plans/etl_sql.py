"""DuckDB SQL equivalents of the queries in ``etl``."""

from logweir.plans import shared_sql as sql
from logweir.plans.staging_sql import BATCH_FILE_LINES, filter_not_null, staged_rows_sql


def saved_reports_sql(relation: str, fewest_errors: int = 1) -> str:
    """Build SQL that unions the three reports, keeping only rows that satisfy the run table constraints."""
    return f"""
    WITH source AS MATERIALIZED (FROM {relation})
    SELECT query_name, {sql.parse_date("log_date")} AS log_date, log_hour, status_code, resource_path,
        request_count, total_bytes, error_count, error_rate, host_count
    FROM (
        SELECT 'q1' AS query_name, * FROM ({sql.daily_traffic_sql(filter_not_null("source", "log_date", "status_code"))})
        WHERE {sql.parse_date("log_date")} IS NOT NULL AND status_code BETWEEN -32768 AND 32767
        UNION ALL BY NAME
        SELECT 'q2' AS query_name, *, distinct_host_count AS host_count
        FROM ({sql.top_resources_sql(filter_not_null("source", "resource_path", "host"))})
        WHERE length(resource_path) <= 2048
        UNION ALL BY NAME
        SELECT 'q3' AS query_name, *, total_requests AS request_count, distinct_error_hosts AS host_count
        FROM ({sql.hourly_errors_sql(filter_not_null("source", "log_date", "log_hour", "status_code"), fewest_errors)})
        WHERE {sql.parse_date("log_date")} IS NOT NULL)"""


REPORTS_THROUGH_STORE = saved_reports_sql(sql.PARSED_RECORDS)

REPORTS_WITH_ERROR_FREE_HOURS = saved_reports_sql(sql.PARSED_RECORDS, fewest_errors=0)

REPORTS_THROUGH_BATCH_FILES = saved_reports_sql(
    staged_rows_sql(f"({BATCH_FILE_LINES})")
)

RESUMED_BATCHES = f"""
SELECT batch_id, if(batch_id <= ceil(max(batch_id) OVER () / 2), 1, 2) AS attempt, count(*) AS record_count,
    sum(bytes_transferred)::BIGINT AS total_bytes, arg_max(file_id, record_number) AS last_file_id,
    arg_max(line_number, record_number) AS last_line_number
FROM {sql.NUMBERED_RECORDS} GROUP BY batch_id"""

STORED_DATES = f"""
SELECT log_date, count(*) AS record_count, sum(bytes_transferred)::BIGINT AS total_bytes,
    count(DISTINCT host) AS distinct_hosts
FROM {sql.PARSED_RECORDS} GROUP BY log_date"""

_OUTPUT_TOTALS = {
    "record_store": (sql.PARSED_RECORDS, "bytes_transferred"),
    "quarantine": ("malformed", "length(raw_line)"),
    "etl_runs": ("(SELECT count(*) AS lines FROM log_lines)", "lines"),
    "run_batches": (f"({RESUMED_BATCHES})", "record_count"),
    "run_daily_traffic": ("reports WHERE query_name = 'q1'", "request_count"),
    "run_top_resources": ("reports WHERE query_name = 'q2'", "request_count"),
    "run_hourly_errors": ("reports WHERE query_name = 'q3'", "error_count"),
    "run_malformed": ("(SELECT count(*) AS lines FROM malformed)", "lines"),
}

RECOVERED_OUTPUTS = f"""
WITH reports AS MATERIALIZED ({REPORTS_THROUGH_STORE}),
malformed AS MATERIALIZED (FROM log_lines ANTI JOIN {sql.PARSED_RECORDS} USING (file_id, line_number))
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS output_name, count(*) AS row_count, coalesce(sum({measure}), 0)::BIGINT AS total FROM {relation}"
    for name, (relation, measure) in _OUTPUT_TOTALS.items()
)

REJECTED_ROWS = f"""
WITH source AS MATERIALIZED (FROM {sql.PARSED_RECORDS})
SELECT query_name, log_date, log_hour, status_code, resource_path, request_count, total_bytes, error_count,
    error_rate, host_count,
    CASE WHEN query_name <> 'q2' AND {sql.parse_date("log_date")} IS NULL THEN 'bad_date'
        WHEN status_code NOT BETWEEN -32768 AND 32767 THEN 'status_out_of_range'
        WHEN length(resource_path) > 2048 THEN 'path_too_long' END AS reason
FROM (
    SELECT 'q1' AS query_name, * FROM ({sql.daily_traffic_sql("source")})
    UNION ALL BY NAME
    SELECT 'q2' AS query_name, *, distinct_host_count AS host_count FROM ({sql.top_resources_sql("source")})
    UNION ALL BY NAME
    SELECT 'q3' AS query_name, *, total_requests AS request_count, distinct_error_hosts AS host_count
    FROM ({sql.hourly_errors_sql("source")}))
WHERE reason IS NOT NULL"""
