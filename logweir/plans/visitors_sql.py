"""DuckDB reference SQL for the queries in ``visitors``."""

from logweir.plans import shared_sql as sql

_TIMESTAMPED_RECORDS = sql.with_epoch_second("access_records")

TOP_HOSTS = f"""
SELECT host, (row_number() OVER (ORDER BY count(*) DESC, host))::INTEGER AS position, {sql.VOLUME_AGGREGATES},
    count(*) FILTER ({sql.IS_ERROR}) AS error_count, count(DISTINCT resource_path) AS distinct_resources,
    count(DISTINCT log_date) AS active_days
FROM {sql.PARSED_RECORDS} GROUP BY host QUALIFY position <= 20"""

HOST_REQUEST_BURSTS = f"""
SELECT host, count(*) AS request_count, max(burst) AS peak_requests,
    {sql.epoch_to_timestamp("first(t ORDER BY burst DESC, t)")} AS peak_start
FROM (
    SELECT host, t,
        count(*) OVER (PARTITION BY host ORDER BY t RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS burst
    FROM {_TIMESTAMPED_RECORDS})
GROUP BY host"""

HOST_RESOURCE_TFIDF = """
SELECT host, resource_path, count(*) AS request_count,
    count(*) OVER (PARTITION BY resource_path) AS resource_hosts,
    count(*) / sum(count(*)) OVER (PARTITION BY host)
        * ln((SELECT count(DISTINCT host) FROM access_records) / resource_hosts) AS weight
FROM access_records GROUP BY host, resource_path"""

SCANNER_GROUPS = """
WITH RECURSIVE suspects AS (
    SELECT host, count(*) FILTER (status_code = 404) AS not_found_count FROM access_records
    GROUP BY host HAVING not_found_count >= 5 AND 2 * not_found_count > count(*)),
probes AS (
    SELECT DISTINCT host, resource_path FROM access_records SEMI JOIN suspects USING (host)
    WHERE status_code = 404),
reach(host, other) AS (
    SELECT host, host FROM suspects
    UNION
    SELECT reach.host, b.host FROM reach JOIN probes a ON a.host = other JOIN probes b USING (resource_path))
SELECT host, not_found_count, min(other) AS group_host, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM suspects JOIN reach USING (host) GROUP BY host, not_found_count"""

VISITOR_SESSIONS = f"""
SELECT host, {sql.epoch_to_timestamp("min(t)")} AS session_start, {sql.epoch_to_timestamp("max(t)")} AS session_end, {sql.VOLUME_AGGREGATES},
    count(*) FILTER ({sql.IS_ERROR}) AS error_count,
    first(resource_path ORDER BY t, record_id) AS entry_path,
    last(resource_path ORDER BY t, record_id) AS exit_path
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY host ORDER BY t, record_id) AS visit
    FROM (SELECT *, t - lag(t) OVER (PARTITION BY host ORDER BY t, record_id) AS pause FROM {_TIMESTAMPED_RECORDS}))
GROUP BY host, visit"""

PAGE_TRANSITION_EVENTS = f"""
SELECT host, record_id, t, lag(resource_path) OVER views AS from_page, resource_path AS to_page
FROM {_TIMESTAMPED_RECORDS} WHERE {sql.IS_PAGE_VIEW}
WINDOW views AS (PARTITION BY host ORDER BY t, record_id)
QUALIFY from_page <> to_page AND t - lag(t) OVER views <= 1800"""

PAGE_TRANSITIONS = f"""
SELECT from_page, to_page, count(*) AS transition_count, count(DISTINCT host) AS distinct_hosts,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
FROM ({PAGE_TRANSITION_EVENTS}) GROUP BY from_page, to_page"""

PAGE_COOCCURRENCE = f"""
WITH views AS MATERIALIZED (
    SELECT host, resource_path AS page, count(*) OVER (PARTITION BY resource_path) AS hosts,
        count(DISTINCT host) OVER () AS viewers
    FROM access_records WHERE {sql.IS_PAGE_VIEW} GROUP BY host, resource_path)
SELECT a.page AS page_a, b.page AS page_b, count(*) AS shared_hosts, a.hosts AS hosts_a, b.hosts AS hosts_b,
    count(*) * a.viewers / (a.hosts * b.hosts) AS lift
FROM views a JOIN views b ON a.host = b.host AND a.page < b.page
GROUP BY a.page, b.page, a.hosts, b.hosts, a.viewers HAVING count(*) >= 3 AND count(*) * 1000 >= a.viewers"""

CLICK_DEPTH = f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT DISTINCT from_page, to_page FROM ({PAGE_TRANSITION_EVENTS})),
pages AS (SELECT from_page AS page FROM links UNION SELECT to_page FROM links),
reached(page, min_clicks, previous_page) USING KEY (page) AS (
    SELECT page, 0, NULL::VARCHAR FROM pages WHERE page = '/'
    UNION ALL
    SELECT to_page, min(min_clicks) + 1, min(from_page) FROM reached JOIN links ON from_page = page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached) GROUP BY to_page)
FROM pages LEFT JOIN reached USING (page)"""

DEAD_LINK_SOURCES = f"""
SELECT resource_path AS missing_path, if(t - seen.t <= 1800, seen.page, NULL) AS source_page,
    count(*) AS not_found_count, count(DISTINCT host) AS distinct_hosts, {sql.epoch_to_timestamp("max(t)")} AS last_seen
FROM (
    SELECT *, last_value(if({sql.IS_PAGE_VIEW}, {{'t': t, 'page': resource_path}}, NULL) IGNORE NULLS)
        OVER (PARTITION BY host ORDER BY t, record_id) AS seen
    FROM {_TIMESTAMPED_RECORDS})
WHERE status_code = 404 GROUP BY missing_path, source_page"""
