"""DuckDB SQL equivalents of the queries in ``lines``."""

from logweir.plans import shared_sql as sql

PARSED_RECORDS = f"FROM {sql.PARSED_RECORDS}"

CLASSIFIED_LINES = f"""(
SELECT file_id, line_number, file_name, raw_line, CASE
    WHEN len(tokens) = 0 THEN 'empty_line'
    WHEN opens = 0 OR closes = 0 THEN 'missing_brackets'
    WHEN strpos(raw_line, '"') = 0 THEN 'missing_quotes'
    WHEN closes < opens OR NOT regexp_full_match(raw_line[opens + 1:closes - 1], '{sql.TIMESTAMP}')
        THEN 'bad_timestamp'
    WHEN len(tokens) < 7 THEN 'truncated'
    WHEN {sql.parse_log_integer("tail[1]", "INTEGER")} IS NULL THEN 'bad_status_code'
    WHEN tail[2] IS DISTINCT FROM '-' AND {sql.parse_log_integer("tail[2]", "BIGINT")} IS NULL
        THEN 'bad_bytes_field'
    ELSE 'unknown' END AS reason
FROM (
    SELECT *, regexp_extract_all(raw_line, '{sql.TOKEN}') AS tokens,
        regexp_extract_all(string_split(raw_line, '"')[-1], '{sql.TOKEN}') AS tail,
        strpos(raw_line, '[') AS opens, strpos(raw_line, ']') AS closes
    FROM log_lines ANTI JOIN {sql.PARSED_RECORDS} USING (file_id, line_number)))"""

LINES_PER_REASON = f"""(
SELECT reason, count(raw_line) AS line_count
FROM unnest(['empty_line', 'missing_brackets', 'missing_quotes', 'bad_timestamp', 'truncated',
    'bad_status_code', 'bad_bytes_field', 'unknown']) AS reasons(reason)
LEFT JOIN {CLASSIFIED_LINES} USING (reason) GROUP BY reason)"""

REJECTION_REASONS = f"SELECT file_id, line_number, reason FROM {CLASSIFIED_LINES}"

QUARANTINED_LINES = f"""
SELECT file_id, line_number, file_name, NULL::BIGINT AS batch_id, reason, raw_line FROM {CLASSIFIED_LINES}"""

PARSE_STATISTICS = f"""
SELECT count(*) AS total_lines, count(host) AS parsed_ok, count(*) - count(host) AS malformed,
    {sql.rate("count(host)", "count(*)")} AS parse_rate,
    coalesce(list(substring(raw_line, 1, 120) ORDER BY file_id, line_number) FILTER (host IS NULL), [])[:10]
        AS malformed_examples
FROM log_lines LEFT JOIN {sql.PARSED_RECORDS} USING (file_id, line_number)"""

MALFORMED_SUMMARY = f"""
SELECT count(*) AS total_malformed,
    count(*) FILTER (reason = 'empty_line') AS empty_line_count,
    count(*) FILTER (reason = 'missing_brackets') AS missing_brackets_count,
    count(*) FILTER (reason = 'missing_quotes') AS missing_quotes_count,
    count(*) FILTER (reason = 'bad_timestamp') AS bad_timestamp_count,
    count(*) FILTER (reason = 'bad_status_code') AS bad_status_count,
    count(*) FILTER (reason = 'bad_bytes_field') AS bad_bytes_count,
    count(*) FILTER (reason = 'truncated') AS truncated_count,
    count(*) FILTER (reason = 'unknown') AS unknown_count,
    coalesce(list(raw_line ORDER BY file_id, line_number), [])[:5] AS sample_lines
FROM {CLASSIFIED_LINES}"""

RANKED_REASONS = f"""
SELECT *, (row_number() OVER (ORDER BY line_count DESC, reason))::INTEGER AS position, position <= 5 AS in_top
FROM {LINES_PER_REASON}"""

FILE_STATISTICS = f"""
SELECT file_id, file_name, row_number() OVER (ORDER BY file_id) AS file_index, count(*) AS total_lines,
    count(host) AS parsed_ok, count(*) - count(host) AS malformed,
    min(log_date) AS first_date, max(log_date) AS last_date
FROM log_lines LEFT JOIN {sql.PARSED_RECORDS} USING (file_id, line_number) GROUP BY file_id, file_name"""

NORMALIZED_LEGACY_RECORDS = rf"""
SELECT legacy_id, coalesce(nullif(doc.host, ''), doc.ip, '') AS host,
    coalesce(strftime(doc.ts_value, '%Y-%m-%d'), if(is_time, {sql.extract_log_date("stamp")}, '')) AS log_date,
    coalesce(hour(doc.ts_value), if(is_time, try_cast(stamp[13:14] AS INTEGER), -1))::INTEGER AS log_hour,
    coalesce(nullif(doc.method, ''), doc.http_method, '') AS http_method,
    coalesce(nullif(doc.url, ''), doc.resource_path, '') AS resource_path,
    coalesce(nullif(doc.protocol, ''), doc.protocol_version, '') AS protocol,
    coalesce(nullif(doc.status, 0), doc.status_code, 0) AS status_code,
    coalesce(nullif(doc.size, 0), nullif(doc.bytes, 0), doc.bytes_transferred, 0) AS bytes_transferred
FROM (
    SELECT *, regexp_matches(stamp, '^\d\d/[A-Za-z]{{3}}/\d{{4}}:\d\d:\d\d:\d\d')
        AND {sql.is_valid_local_time("stamp")} AS is_time
    FROM (SELECT *, doc.ts_text AS stamp FROM legacy_records))"""

_RECOVERED_RAW_FIELDS = sql.extract_raw_fields(
    CLASSIFIED_LINES, r'(.*?)" (\d{3}) (-|\d{1,18})(?: |$)'
)

RECOVERED_RECORDS = f"SELECT * EXCLUDE (log_timestamp, protocol_version) FROM {sql.with_fields(_RECOVERED_RAW_FIELDS)}"

DUPLICATE_LINES_BY_FILE = """
SELECT file_id, count(*) AS line_count, count(*) FILTER (seen) AS seen_in_earlier_file,
    count(DISTINCT raw_line) FILTER (NOT seen) AS new_lines,
    line_count - seen_in_earlier_file - new_lines AS repeated_in_file
FROM (SELECT *, min(file_id) OVER (PARTITION BY raw_line) < file_id AS seen FROM log_lines)
GROUP BY file_id"""

LATE_RECORDS_BY_FILE = f"""
SELECT file_id, count(*) AS timed_records, count(*) FILTER (late > 0) AS late_records,
    count(*) FILTER (late > 3600) AS late_over_hour, max(late) AS max_late_seconds
FROM (
    SELECT file_id, max(t) OVER (PARTITION BY file_id ORDER BY line_number) - t AS late
    FROM {sql.with_epoch_second(sql.PARSED_RECORDS)})
GROUP BY file_id"""
