"""DuckDB reference SQL for the queries in ``staging``."""

from logweir.plans import shared_sql as sql


def staged_rows_sql(relation: str) -> str:
    return f"""(
    SELECT * EXCLUDE (field), nullif(field[1], '') AS host, nullif(field[2], '') AS log_date,
        {sql.parse_plain_integer("field[3]", "INTEGER")} AS log_hour, nullif(field[4], '') AS http_method,
        nullif(field[5], '') AS resource_path, nullif(field[6], '') AS protocol,
        {sql.parse_plain_integer("field[7]", "INTEGER")} AS status_code,
        {sql.parse_plain_integer("field[8]", "BIGINT")} AS bytes_transferred
    FROM (SELECT *, string_split(line_text, chr(9)) AS field FROM {relation}))"""


def filter_not_null(relation: str, *columns: str) -> str:
    return f"(FROM {relation} WHERE {' AND '.join(f'{column} IS NOT NULL' for column in columns)})"


_PARSED_STAGED_LINES = staged_rows_sql("staged_lines")

BATCH_FILE_LINES = f"""
SELECT batch_id, concat_ws(chr(9), host, if(possible, log_date, ''), if(possible, log_hour, -1), http_method,
    resource_path, protocol_version, status_code, bytes_transferred) AS line_text
FROM (SELECT *, {sql.is_valid_local_time("log_timestamp")} AS possible FROM {sql.NUMBERED_RECORDS})"""

STAGED_ROWS = f"SELECT * EXCLUDE (line_text) FROM {_PARSED_STAGED_LINES}"

STAGED_FILE_FAULTS = f"""
SELECT batch_file_id, count(*) AS line_count,
    count(*) FILTER (len(string_split(line_text, chr(9))) <> 8) AS wrong_field_count,
    count(*) - count(host) AS no_host, count(*) - count(log_date) AS no_date,
    count(*) FILTER (log_hour IS NULL OR log_hour NOT BETWEEN 0 AND 23) AS bad_hour,
    count(*) FILTER (status_code IS NULL OR status_code NOT BETWEEN 100 AND 999) AS bad_status,
    count(status_code) FILTER (log_date IS NOT NULL) AS usable_rows,
    coalesce(list(line_text ORDER BY line_number) FILTER (trim(line_text, ' ' || chr(9)) <> ''), [])[:2]
        AS sample_lines
FROM {_PARSED_STAGED_LINES} GROUP BY batch_file_id"""

STAGED_DAILY_TRAFFIC = sql.daily_traffic_sql(
    filter_not_null(_PARSED_STAGED_LINES, "log_date", "status_code")
)

STAGED_TOP_RESOURCES = sql.top_resources_sql(
    filter_not_null(_PARSED_STAGED_LINES, "resource_path", "host")
)

STAGED_HOURLY_ERRORS = sql.hourly_errors_sql(
    filter_not_null(_PARSED_STAGED_LINES, "log_date", "log_hour", "status_code")
)

TYPED_REPORT_LINES = rf"""
WITH cut AS (SELECT run_id, query_name, line_number, string_split(line_text, chr(9)) AS f FROM result_lines),
q1 AS (
    SELECT *, f[1] AS log_date, {sql.parse_plain_integer("f[2]", "INTEGER")} AS status_code,
        {sql.parse_plain_integer("f[3]", "BIGINT")} AS request_count,
        {sql.parse_plain_integer("f[4]", "BIGINT")} AS total_bytes
    FROM cut WHERE query_name = 'q1' AND len(f) = 4),
q2 AS (
    SELECT *, f[1] AS resource_path, {sql.parse_plain_integer("f[2]", "BIGINT")} AS request_count,
        {sql.parse_plain_integer("f[3]", "BIGINT")} AS total_bytes,
        {sql.parse_plain_integer("f[4]", "BIGINT")} AS host_count
    FROM cut WHERE query_name = 'q2' AND len(f) = 4),
q3 AS (
    SELECT *, f[1] AS log_date, {sql.parse_plain_integer("f[2]", "INTEGER")} AS log_hour,
        {sql.parse_plain_integer("f[3]", "BIGINT")} AS error_count,
        {sql.parse_plain_integer("f[4]", "BIGINT")} AS request_count,
        if(regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(f[5] AS DOUBLE), NULL)
            AS error_rate,
        {sql.parse_plain_integer("f[6]", "BIGINT")} AS host_count
    FROM cut WHERE query_name = 'q3' AND len(f) = 6)
SELECT run_id, query_name, line_number, log_date, log_hour, status_code, resource_path, request_count,
    total_bytes, error_count, error_rate, host_count
FROM (
    FROM q1 WHERE COLUMNS(*) IS NOT NULL
    UNION ALL BY NAME FROM q2 WHERE COLUMNS(*) IS NOT NULL
    UNION ALL BY NAME FROM q3 WHERE COLUMNS(*) IS NOT NULL AND isfinite(error_rate))"""
