"""DuckDB reference SQL for the final results of the queries in ``streams``, computed over full tables."""

from logweir.plans import shared_sql as sql
from logweir.plans.lines_sql import LINES_PER_REASON
from logweir.plans.visitors_sql import VISITOR_SESSIONS

INGESTED_LINES_BY_FILE = f"""
SELECT file_id, count(host) AS stored_records, coalesce(sum(bytes_transferred), 0)::BIGINT AS stored_bytes,
    count(*) - count(host) AS quarantined_lines
FROM log_lines LEFT JOIN {sql.PARSED_RECORDS} USING (file_id, line_number) GROUP BY file_id"""

LINE_OUTCOMES = f"""
SELECT reason AS outcome, line_count, line_count / greatest(sum(line_count) OVER (), 1) AS line_share
FROM (FROM {LINES_PER_REASON} UNION ALL SELECT 'parsed', count(*) FROM {sql.PARSED_RECORDS})"""

DAILY_TRAFFIC_FROM_LINES = sql.daily_traffic_sql(sql.PARSED_RECORDS)

TOP_RESOURCES = sql.top_resources_sql("access_records")

HOURLY_ERRORS = sql.hourly_errors_sql("access_records")

ERROR_ALERTS = f"""
SELECT {sql.epoch_to_timestamp("(floor(t / 900) - back) * 900")} AS window_start,
    count(*) FILTER ({sql.IS_ERROR}) AS error_count, count(*) AS total_requests,
    error_count / total_requests AS error_rate
FROM (SELECT *, unnest(range(4)) AS back FROM {sql.with_epoch_second("access_records")})
GROUP BY window_start HAVING error_count >= 5 AND 5 * error_count >= total_requests"""

DISTINCT_RECORDS = "SELECT DISTINCT * EXCLUDE (record_id) FROM access_records"

SESSIONS_WITHOUT_PATHS = (
    f"SELECT * EXCLUDE (entry_path, exit_path) FROM ({VISITOR_SESSIONS})"
)
