"""DuckDB SQL equivalents of the queries in ``batches``."""

from logweir.plans import shared_sql as sql

FIXED_BATCHES = (
    f"SELECT file_id, line_number, record_number, batch_id FROM {sql.NUMBERED_RECORDS}"
)

FILE_BATCHES = f"""
SELECT row_number() OVER (ORDER BY file_id) AS batch_id, file_id, count(*) AS record_count,
    min(record_number) AS first_record_number, min(line_number) AS first_line_number,
    max(line_number) AS last_line_number
FROM {sql.NUMBERED_RECORDS} GROUP BY file_id"""

ADAPTIVE_BATCHES = f"""
WITH RECURSIVE sized AS MATERIALIZED (
    SELECT file_id, line_number, record_number, count(*) OVER () AS all_records,
        sum(length(resource_path) + length(host) + 64) OVER (ORDER BY record_number)::BIGINT AS bytes
    FROM {sql.NUMBERED_RECORDS}),
cuts(setting, max_bytes, max_records, batch_id, records_before, bytes_before, records_after, bytes_after) AS (
    SELECT *, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT
    FROM (VALUES ('default', 52428800, 200000), ('tight', 1048576, 10240))
    UNION ALL
    SELECT setting, max_bytes, max_records, batch_id + 1, records_after, bytes_after,
        min(record_number), min(bytes)
    FROM cuts JOIN sized ON record_number > records_after
    WHERE bytes - bytes_after >= max_bytes OR record_number IN (records_after + max_records, all_records)
    GROUP BY ALL)
SELECT setting, batch_id, records_after - records_before AS record_count,
    bytes_after - bytes_before AS estimated_bytes, file_id AS first_file_id, line_number AS first_line_number
FROM cuts JOIN sized ON record_number = records_before + 1 WHERE batch_id > 0"""

BATCH_PROGRESS = f"""
WITH places AS MATERIALIZED (
    SELECT file_id, batch_id, record_number, row_number() OVER (ORDER BY file_id, line_number) AS place
    FROM log_lines LEFT JOIN {sql.NUMBERED_RECORDS} USING (file_id, line_number))
SELECT batch_id, 50000 AS batch_size_config, count(*) AS records_in_batch, max(record_number) AS total_parsed,
    coalesce(lead(min(place)) OVER (ORDER BY batch_id) - 1, (SELECT count(*) FROM places))
        - max(record_number) AS total_malformed,
    max(file_id) AS last_file_id
FROM places WHERE batch_id IS NOT NULL GROUP BY batch_id"""

LOAD_SUMMARY = f"""
WITH sizes AS (
    SELECT 'fixed-size' AS batch_strategy, count(*) AS size FROM {sql.NUMBERED_RECORDS} GROUP BY batch_id
    UNION ALL SELECT 'file-per-batch', record_count FROM ({FILE_BATCHES})
    UNION ALL SELECT 'adaptive', record_count FROM ({ADAPTIVE_BATCHES}) WHERE setting = 'default'),
totals AS (
    SELECT batch_strategy, (SELECT count(*) FROM log_lines) AS total_lines,
        coalesce(sum(size), 0)::BIGINT AS parsed_ok, count(size) AS total_batches,
        min(size) AS smallest_batch, max(size) AS largest_batch
    FROM unnest(['fixed-size', 'file-per-batch', 'adaptive']) AS strategies(batch_strategy)
    LEFT JOIN sizes USING (batch_strategy) GROUP BY batch_strategy)
SELECT batch_strategy, total_lines, parsed_ok, total_lines - parsed_ok AS malformed,
    {sql.rate("parsed_ok", "total_lines")} AS parse_rate, total_batches,
    (({sql.divide_half_even("parsed_ok", "greatest(total_batches, 1)", 4)} + 50) // 100 * 0.01)::DECIMAL(12, 2)
        AS avg_batch_size,
    smallest_batch, largest_batch
FROM totals"""
