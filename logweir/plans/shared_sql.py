"""DuckDB SQL fragments shared by multiple queries."""

SPACE = r"[\x09-\x0d\x1c-\x20\x{85}\x{a0}]"
TOKEN = r"[^\x09-\x0d\x1c-\x20\x{85}\x{a0}]+"
MONTH_NAMES = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
TIMESTAMP = rf"\d\d/(?:{MONTH_NAMES})/\d{{4}}:\d\d:\d\d:\d\d [+-]\d{{4}}"
IS_ERROR = "status_code BETWEEN 400 AND 599"
IS_PAGE = "(resource_path LIKE '%/' OR resource_path LIKE '%.html')"
IS_PAGE_VIEW = f"http_method = 'GET' AND status_code IN (200, 304) AND {IS_PAGE}"
VOLUME_AGGREGATES = "count(*) AS request_count, coalesce(sum(bytes_transferred), 0)::BIGINT AS total_bytes"


def divide_half_even(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for the quotient times ``10 ** scale``, rounded half-even to an integer using integer arithmetic."""
    dividend = f"(abs(({numerator})::HUGEINT) * {10**scale})"
    divisor = f"({denominator})::HUGEINT"
    quotient = f"({dividend} // {divisor})"
    should_round_up = f"2 * ({dividend} % {divisor}) + {quotient} % 2 > {divisor}"
    return f"(sign({numerator}) * ({quotient} + ({should_round_up})::INTEGER))"


def rate(count: str, total: str) -> str:
    return f"CASE WHEN {total} > 0 THEN {divide_half_even(count, total, 6)}::DOUBLE / 1e6 ELSE 0 END"


def parse_log_integer(expr: str, dtype: str) -> str:
    return rf"if(regexp_full_match({expr}, '[+-]?\d+(_\d+)*'), try_cast(replace({expr}, '_', '') AS {dtype}), NULL)"


def parse_plain_integer(expr: str, dtype: str) -> str:
    return (
        rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS {dtype}), NULL)"
    )


def parse_date(expr: str) -> str:
    return rf"if(regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001', try_cast({expr} AS DATE), NULL)"


def extract_log_date(timestamp: str) -> str:
    month = f"printf('%02d', list_position(string_split(upper('{MONTH_NAMES}'), '|'), upper({timestamp}[4:6])))"
    return f"({timestamp}[8:11] || '-' || {month} || '-' || {timestamp}[1:2])"


def is_valid_local_time(timestamp: str) -> str:
    in_range = f"{timestamp}[13:14] <= '23' AND {timestamp}[16:17] <= '59' AND {timestamp}[19:20] <= '59'"
    return f"({parse_date(extract_log_date(timestamp))} IS NOT NULL AND {in_range})"


def with_fields(raw_fields: str) -> str:
    """Build SQL that parses the ``piece`` struct (host, stamp, request, status, size) into typed record fields."""
    return f"""(
    SELECT file_id, line_number, piece.host AS host, piece.stamp AS log_timestamp,
        {extract_log_date("piece.stamp")} AS log_date, try_cast(piece.stamp[13:14] AS INTEGER) AS log_hour,
        coalesce(words[1], 'UNKNOWN') AS http_method, coalesce(words[2], piece.request) AS resource_path,
        coalesce(words[3], '') AS protocol_version,
        {parse_log_integer("piece.status", "INTEGER")} AS status_code,
        if(piece.size = '-', 0, {parse_log_integer("piece.size", "BIGINT")}) AS bytes_transferred
    FROM (
        SELECT *, if(regexp_full_match(piece.request, '{TOKEN}( {TOKEN}){{1,2}}'),
            string_split(piece.request, ' '), NULL) AS words
        FROM {raw_fields})
    WHERE status_code IS NOT NULL AND bytes_transferred IS NOT NULL)"""


def extract_raw_fields(lines: str, pattern_suffix: str) -> str:
    pattern = rf'^({TOKEN}) {TOKEN} {TOKEN} \[({TIMESTAMP})\] "{pattern_suffix}'
    return f"""(
    SELECT *, regexp_extract(regexp_replace(raw_line, '^{SPACE}+|{SPACE}+$', '', 'g'), '{pattern}',
        ['host', 'stamp', 'request', 'status', 'size']) AS piece
    FROM {lines})"""


def parsed_records_sql(lines: str) -> str:
    return with_fields(extract_raw_fields(lines, f'([^"]*)" ({TOKEN}) ({TOKEN})$'))


def with_epoch_second(records: str) -> str:
    """Build SQL that keeps records with a valid timestamp and adds it in epoch seconds as column ``t``."""

    def parse_two_digits(start: int) -> str:
        return f"try_cast(log_timestamp[{start}:{start + 1}] AS INTEGER)"

    return f"""(
    SELECT *, ({parse_date(extract_log_date("log_timestamp"))} - DATE '1970-01-01') * 86400
        + {parse_two_digits(13)} * 3600 + {parse_two_digits(16)} * 60 + {parse_two_digits(19)}
        - if(log_timestamp[22] = '-', -60, 60) * ({parse_two_digits(23)} * 60 + {parse_two_digits(25)}) AS t
    FROM {records}
    WHERE regexp_full_match(log_timestamp, '{TIMESTAMP}') AND {is_valid_local_time("log_timestamp")}
        AND log_timestamp[23:26] <= '1800' AND log_timestamp[25:26] <= '59')"""


def epoch_to_timestamp(epoch_seconds: str) -> str:
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def daily_traffic_sql(relation: str) -> str:
    return f"SELECT log_date, status_code, {VOLUME_AGGREGATES} FROM {relation} GROUP BY ALL"


def resource_statistics_sql(relation: str) -> str:
    return f"""
    SELECT resource_path, row_number() OVER (ORDER BY count(*) DESC, resource_path) AS position,
        {VOLUME_AGGREGATES}, count(DISTINCT host) AS distinct_host_count
    FROM {relation} GROUP BY resource_path"""


def top_resources_sql(relation: str) -> str:
    ranked_sql = resource_statistics_sql(relation)
    return f"SELECT * REPLACE (position::INTEGER AS position) FROM ({ranked_sql}) WHERE position <= 20"


def hourly_errors_sql(relation: str, fewest_errors: int = 1) -> str:
    return f"""
    SELECT log_date, log_hour, error_count, total_requests,
        {rate("error_count", "total_requests")} AS error_rate, distinct_error_hosts
    FROM (
        SELECT log_date, log_hour, count(*) FILTER ({IS_ERROR}) AS error_count, count(*) AS total_requests,
            count(DISTINCT host) FILTER ({IS_ERROR}) AS distinct_error_hosts
        FROM {relation} GROUP BY ALL)
    WHERE error_count >= {fewest_errors}"""


PARSED_RECORDS = parsed_records_sql("log_lines")

NUMBERED_RECORDS = f"""(
    SELECT *, row_number() OVER (ORDER BY file_id, line_number) AS record_number,
        (record_number - 1) // 50000 + 1 AS batch_id
    FROM {PARSED_RECORDS})"""
