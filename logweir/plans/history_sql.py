"""DuckDB SQL equivalents of the queries in ``history``."""

from logweir.plans import shared_sql as sql

_NEWEST_FIRST = "ORDER BY started_at DESC, run_id DESC"
_LATEST_RUNS = f"(FROM etl_runs QUALIFY row_number() OVER (PARTITION BY backend {_NEWEST_FIRST}) = 1)"


def _format_count(count: str) -> str:
    return f"format('{{:,}}', {count})"


def _format_bytes(size: str) -> str:
    unit_index = f"len(list_filter(range(1, 6), lambda power: abs(({size})::HUGEINT) >= (1::BIGINT << 10 * power)))"
    tenths = sql.divide_half_even(size, f"1::BIGINT << 10 * {unit_index}", 1)
    return f"({tenths}::BIGINT * 0.1)::VARCHAR || ' ' || ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][{unit_index} + 1]"


def _format_percent(count: str, total: str) -> str:
    return f"(if({total} > 0, {sql.divide_half_even(count, total, 4)}, 0)::BIGINT * 0.01)::VARCHAR || '%'"


def _run_aggregate_sql(table: str, aggregate: str) -> str:
    return f"(SELECT {aggregate} FROM {table} WHERE run_id = run.run_id)"


LATEST_RUNS_REPORT = f"""
SELECT backend, run_id, row_number() OVER ({_NEWEST_FIRST}) = 1 AS is_newest, started_at, runtime_seconds,
    total_records, num_batches, if(batch_size IN (0, -1), 'file-per-batch', 'fixed-size') AS batch_strategy,
    coalesce({_run_aggregate_sql("run_daily_traffic", "sum(request_count)")}, 0)::BIGINT AS total_requests,
    coalesce({_run_aggregate_sql("run_daily_traffic", "sum(total_bytes)")}, 0)::BIGINT AS total_bytes,
    {_run_aggregate_sql("run_top_resources", "first(resource_path ORDER BY request_count DESC, resource_path)")}
        AS top_resource,
    coalesce(errors, 0)::BIGINT AS total_errors, if(requests > 0, 100 * errors / requests, 0) AS error_percent,
    {_run_aggregate_sql("run_malformed", "arg_min(total_malformed, id)")} AS total_malformed
FROM {_LATEST_RUNS} run LEFT JOIN (
    SELECT run_id, sum(error_request_count) AS errors, sum(total_request_count) AS requests
    FROM run_hourly_errors GROUP BY run_id) USING (run_id)"""

LATEST_RUNS_COMPARED = f"""
SELECT backend, position, run_id IS NOT NULL AS found, run_id, total_records, num_batches, avg_batch_size,
    runtime_seconds, malformed_records
FROM (VALUES ('pig', 1), ('mapreduce', 2), ('mongodb', 3), ('hive', 4)) AS asked(backend, position)
LEFT JOIN {_LATEST_RUNS} USING (backend)"""

RUN_LIST = f"""
SELECT run_id, backend, started_at, total_records, runtime_seconds,
    row_number() OVER ({_NEWEST_FIRST}) AS position,
    row_number() OVER (PARTITION BY backend {_NEWEST_FIRST}) AS backend_position
FROM etl_runs"""

_TIMED_BATCHES = f"""(
    SELECT *, if(completed_at > started_at, epoch_us(completed_at) - epoch_us(started_at), NULL) AS micros,
        {sql.divide_half_even("records_in_batch::BIGINT * 1000000", "micros", 2)} / 100 AS speed
    FROM run_batches QUALIFY row_number() OVER (PARTITION BY run_id, batch_id ORDER BY id) = 1)"""

BATCH_STATISTICS = f"""
SELECT run_id, batch_id, records_in_batch, coalesce(micros, 0) / 1e6 AS wall_seconds,
    coalesce(speed, 0) AS records_per_second
FROM {_TIMED_BATCHES}"""

BATCH_TIMING_SUMMARY = f"""
SELECT run_id, count(micros) AS timed_batches, coalesce(sum(micros), 0) / 1e6 AS total_wall_seconds,
    coalesce(max(speed), 0) AS peak_records_per_second,
    coalesce(first(batch_id ORDER BY records_in_batch / micros, batch_id) FILTER (micros > 0), 0)
        AS slowest_batch_id
FROM {_TIMED_BATCHES} GROUP BY run_id"""

BACKEND_BENCHMARK = """
SELECT backend, batch_size, count(*) AS run_count, count(seconds) AS timed_runs,
    median(seconds) AS median_seconds, sum(total_records) FILTER (seconds > 0) / sum(seconds) AS records_per_second
FROM (SELECT *, if(runtime_seconds > 0, runtime_seconds::DOUBLE, NULL) AS seconds FROM etl_runs) GROUP BY ALL"""

READABLE_DAILY_TRAFFIC = f"""
SELECT id, run_id, position, log_date, status_code::INTEGER AS status_code,
    {_format_count("request_count")} AS requests_text, {_format_bytes("total_bytes")} AS bytes_text,
    run_requests, {_format_bytes("run_bytes")} AS run_bytes_text
FROM (
    SELECT *, (row_number() OVER (run ORDER BY log_date, status_code, id))::INTEGER AS position,
        (sum(request_count) OVER run)::BIGINT AS run_requests, sum(total_bytes) OVER run AS run_bytes
    FROM run_daily_traffic SEMI JOIN etl_runs USING (run_id) WINDOW run AS (PARTITION BY run_id))"""

READABLE_TOP_RESOURCES = f"""
SELECT id, run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY request_count DESC, resource_path, id))::INTEGER AS position,
    resource_path, {_format_count("request_count")} AS requests_text, {_format_bytes("total_bytes")} AS bytes_text,
    {_format_count("distinct_host_count")} AS hosts_text
FROM run_top_resources SEMI JOIN etl_runs USING (run_id)"""

READABLE_HOURLY_ERRORS = f"""
SELECT id, run_id, position, log_date, printf('%02d:00', log_hour) AS hour_text,
    {_format_count("error_request_count")} AS errors_text, {_format_count("total_request_count")} AS requests_text,
    {_format_count("distinct_error_hosts")} AS hosts_text,
    {_format_percent("error_rate * 1000000", "1000000")} AS rate_text,
    {_format_percent("errors", "requests")} AS run_rate_text
FROM (
    SELECT *, (row_number() OVER (run ORDER BY log_date, log_hour, id))::INTEGER AS position,
        sum(error_request_count) OVER run AS errors, sum(total_request_count) OVER run AS requests
    FROM run_hourly_errors SEMI JOIN etl_runs USING (run_id) WINDOW run AS (PARTITION BY run_id))"""

READABLE_MALFORMED_SUMMARY = """
SELECT run_id, total_malformed, empty_line_count, bad_timestamp_count, bad_status_count, truncated_count,
    missing_brackets_count + missing_quotes_count + bad_bytes_count + unknown_count AS other_count,
    if(list_distinct(json_type(document, '$[*]')) = ['VARCHAR'],
        list_transform((document ->> '$[*]')[:3], lambda line: substring(line, 1, 80)), []) AS samples
FROM (SELECT *, if(json_valid(sample_lines), sample_lines, '[]') AS document FROM run_malformed)
SEMI JOIN etl_runs USING (run_id) QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY id) = 1"""


def _violations_sql(table: str, key_columns: str) -> str:
    exclude_nullable = {
        "run_batches": "EXCLUDE (started_at, completed_at)",
        "run_malformed": "EXCLUDE (sample_lines)",
    }
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(* {exclude_nullable.get(table, "")}) IS NOT NULL)
            AS null_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT run_id, {key_columns} FROM {table})) AS repeated_rows,
        count(*) FILTER (NOT EXISTS (FROM etl_runs run WHERE run.run_id = saved.run_id)) AS unknown_run_rows,
        count(*) FILTER (
            EXISTS (FROM etl_runs run WHERE run.run_id = saved.run_id AND run.backend <> saved.backend))
            AS wrong_backend_rows
    FROM {table} saved"""


CONSTRAINT_VIOLATIONS = f"""
SELECT *, null_rows + repeated_rows + unknown_run_rows + wrong_backend_rows = 0 AS passed
FROM ({_violations_sql("etl_runs", "1")}
    UNION ALL {_violations_sql("run_batches", "batch_id")}
    UNION ALL {_violations_sql("run_daily_traffic", "log_date, status_code")}
    UNION ALL {_violations_sql("run_top_resources", "resource_path")}
    UNION ALL {_violations_sql("run_hourly_errors", "log_date, log_hour")}
    UNION ALL {_violations_sql("run_malformed", "1")})"""

RUN_TOTAL_GAPS = f"""
SELECT * EXCLUDE (summaries), CASE
    WHEN batch_gap <> 0 OR traffic_gap <> 0 OR malformed_gap <> 0 OR error_gap <> 0 THEN 'inconsistent'
    WHEN summaries = 0 THEN 'incomplete' ELSE 'ok' END AS verdict
FROM (
    SELECT run_id, total_records - malformed_records AS parsed_records,
        {_run_aggregate_sql("run_batches", "sum(records_in_batch)")}::BIGINT - parsed_records AS batch_gap,
        {_run_aggregate_sql("run_daily_traffic", "sum(request_count)")}::BIGINT - parsed_records AS traffic_gap,
        {_run_aggregate_sql("run_malformed", "sum(total_malformed)")}::BIGINT - malformed_records AS malformed_gap,
        {_run_aggregate_sql("run_hourly_errors", "sum(error_request_count)")}::BIGINT
            - {_run_aggregate_sql("run_daily_traffic", f"sum(if({sql.IS_ERROR}, request_count, 0))")}::BIGINT AS error_gap,
        {_run_aggregate_sql("run_malformed", "count(*)")} AS summaries
    FROM etl_runs run)"""


def _baseline_diff_sql(
    query_name: str, table: str, key_columns: str, measure_columns: str
) -> str:
    return f"""(
    WITH reports AS (
        SELECT run_id, total_records, malformed_records, started_at,
            list(row({key_columns})) AS keys, list(row({key_columns}, {measure_columns})) AS whole
        FROM (FROM {table} QUALIFY row_number() OVER (PARTITION BY run_id, {key_columns} ORDER BY id) = 1)
        JOIN etl_runs USING (run_id) GROUP BY ALL),
    baselines AS (
        FROM reports QUALIFY 1 = row_number() OVER (
            PARTITION BY total_records, malformed_records ORDER BY started_at, run_id))
    SELECT run.run_id, '{query_name}' AS query_name, base.run_id AS baseline_run_id,
        len(list_intersect(run.whole, base.whole)) AS equal_rows,
        len(list_intersect(run.keys, base.keys)) - equal_rows AS changed_rows,
        len(list_filter(base.keys, lambda k: NOT list_contains(run.keys, k))) AS missing_rows,
        len(list_filter(run.keys, lambda k: NOT list_contains(base.keys, k))) AS extra_rows
    FROM reports run JOIN baselines base USING (total_records, malformed_records)
    WHERE run.run_id <> base.run_id)"""


_HOURLY_MEASURES = (
    "error_request_count, total_request_count, error_rate, distinct_error_hosts"
)

DIFFERENCES_FROM_BASELINES = " UNION ALL ".join(
    [
        _baseline_diff_sql(
            "q1",
            "run_daily_traffic",
            "log_date, status_code",
            "request_count, total_bytes",
        ),
        _baseline_diff_sql(
            "q2",
            "run_top_resources",
            "resource_path",
            "request_count, total_bytes, distinct_host_count",
        ),
        _baseline_diff_sql(
            "q3", "run_hourly_errors", "log_date, log_hour", _HOURLY_MEASURES
        ),
    ]
)
