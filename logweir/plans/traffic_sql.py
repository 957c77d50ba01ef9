"""DuckDB reference SQL for the queries in ``traffic``."""

from logweir.plans import shared_sql as sql

DAILY_TRAFFIC = sql.daily_traffic_sql("access_records")

TOP_RESOURCES = sql.top_resources_sql("access_records")

HOURLY_ERRORS = sql.hourly_errors_sql("access_records")

HOURLY_TRAFFIC = sql.hourly_errors_sql("access_records", fewest_errors=0)

RESOURCE_STATISTICS = sql.resource_statistics_sql("access_records")

HOURLY_ERROR_HOSTS = f"""
SELECT log_date, log_hour, host, count(*) AS error_count,
    list(DISTINCT status_code ORDER BY status_code) AS status_codes
FROM access_records WHERE {sql.IS_ERROR} GROUP BY ALL"""

DAILY_TOP_RESOURCES = f"""
SELECT log_date, resource_path,
    (row_number() OVER (PARTITION BY log_date ORDER BY count(*) DESC, resource_path))::INTEGER AS position,
    {sql.VOLUME_AGGREGATES}, count(DISTINCT host) AS distinct_host_count,
    count(*) / sum(count(*)) OVER (PARTITION BY log_date) AS day_share
FROM access_records GROUP BY log_date, resource_path QUALIFY position <= 20"""

FAILING_RESOURCES = f"""
SELECT resource_path, count(*) AS total_requests, count(*) FILTER ({sql.IS_ERROR}) AS error_count,
    count(*) FILTER (status_code = 404) AS not_found_count,
    count(*) FILTER (status_code BETWEEN 500 AND 599) AS server_error_count,
    {sql.rate("error_count", "total_requests")} AS error_rate,
    count(DISTINCT host) FILTER ({sql.IS_ERROR}) AS distinct_error_hosts,
    first(status_code ORDER BY alike DESC, status_code) FILTER ({sql.IS_ERROR}) AS top_error_status
FROM (SELECT *, count(*) OVER (PARTITION BY resource_path, status_code) AS alike FROM access_records)
GROUP BY resource_path HAVING error_count > 0"""

DIRECTORY_TRAFFIC = f"""
SELECT array_to_string(parts[:depth], '/') || '/' AS folder, (depth - 1)::INTEGER AS folder_depth,
    {sql.VOLUME_AGGREGATES}, count(DISTINCT host) AS distinct_hosts
FROM (
    SELECT *, unnest(range(1, len(parts))) AS depth
    FROM (SELECT *, string_split(split_part(resource_path, '?', 1), '/') AS parts FROM access_records)
    WHERE resource_path LIKE '/%')
GROUP BY ALL"""

TRAFFIC_ROLLUP = f"""
SELECT grain, period, {sql.VOLUME_AGGREGATES}, count(*) FILTER ({sql.IS_ERROR}) AS error_count,
    count(DISTINCT host) AS distinct_hosts
FROM (
    SELECT *, unnest(['hour', 'day', 'month', 'all']) AS grain,
        unnest([printf('%s %02d', log_date, log_hour), log_date, substring(log_date, 1, 7), 'all']) AS period
    FROM access_records)
GROUP BY ALL"""

DAILY_HOST_ACTIVITY = f"""
WITH visits AS MATERIALIZED (
    SELECT DISTINCT host, {sql.parse_date("log_date")} AS day FROM access_records WHERE day IS NOT NULL)
SELECT day AS log_date, count(*) AS active_hosts,
    count(*) FILTER (NOT EXISTS (FROM visits o WHERE o.host = v.host AND o.day < v.day)) AS new_hosts,
    count(*) FILTER (EXISTS (FROM visits o WHERE o.host = v.host AND o.day = v.day + 1)) AS back_next_day,
    (SELECT count(DISTINCT host) FROM visits o WHERE o.day BETWEEN v.day - 6 AND v.day) AS hosts_last_7_days
FROM visits v GROUP BY day"""

TRAFFIC_GAPS = f"""
SELECT {sql.epoch_to_timestamp("previous")} AS gap_start, {sql.epoch_to_timestamp("t")} AS gap_end, t - previous AS gap_seconds
FROM (SELECT t, lag(t) OVER (ORDER BY t) AS previous FROM {sql.with_epoch_second("access_records")})
WHERE t - previous > 3600"""

ERROR_RATE_SPIKES = f"""
WITH hours AS (
    SELECT floor(t / 3600)::BIGINT AS hour, count(*) FILTER ({sql.IS_ERROR}) AS errors, count(*) AS requests
    FROM {sql.with_epoch_second("access_records")} GROUP BY ALL)
SELECT {sql.epoch_to_timestamp("hour * 3600")} AS hour_start, errors AS error_count, requests AS total_requests,
    errors / requests AS error_rate, sum(errors) OVER past / sum(requests) OVER past AS baseline_rate
FROM hours WINDOW past AS (ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY errors >= 5 AND errors * sum(requests) OVER past > 3 * requests * sum(errors) OVER past"""

CACHE_SAVINGS = f"""
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT resource_path, t, record_id, bytes_transferred, unnest([60, 3600, 86400]) AS ttl_seconds
    FROM {sql.with_epoch_second("access_records")} WHERE http_method = 'GET' AND status_code = 200),
linked AS MATERIALIZED (
    SELECT resource_path, ttl_seconds, t, arg_min(bytes_transferred, record_id) AS first_bytes,
        min(t) OVER (PARTITION BY resource_path, ttl_seconds ORDER BY t
            RANGE BETWEEN ttl_seconds FOLLOWING AND UNBOUNDED FOLLOWING) AS next_miss
    FROM requests GROUP BY resource_path, ttl_seconds, t),
misses(resource_path, ttl_seconds, t) AS (
    SELECT resource_path, ttl_seconds, min(t) FROM linked GROUP BY ALL
    UNION ALL
    SELECT resource_path, ttl_seconds, next_miss FROM misses NATURAL JOIN linked WHERE next_miss IS NOT NULL)
SELECT resource_path, ttl_seconds, request_count, request_count - missed AS hit_count, total_bytes,
    (total_bytes - fetched)::BIGINT AS saved_bytes
FROM (SELECT resource_path, ttl_seconds, {sql.VOLUME_AGGREGATES} FROM requests GROUP BY ALL)
NATURAL JOIN (
    SELECT resource_path, ttl_seconds, count(*) AS missed, sum(first_bytes) AS fetched
    FROM misses NATURAL JOIN linked GROUP BY ALL)"""
