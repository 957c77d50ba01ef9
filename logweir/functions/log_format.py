"""Parse the Common Log Format: ``host ident user [timestamp] "request" status bytes``.

Each line is first validated against a full-line regex. Matching lines are then split on spaces and
fields are extracted by position, which is much cheaper than running one regex per field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweir.functions.clock import TIMESTAMP, extract_date_string, extract_hour

# Latin-1 whitespace characters. Java's \s matches only some of them.
WHITE_SPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# Rejection reasons, in order of precedence.
REJECTION_REASONS = (
    "empty_line",
    "missing_brackets",
    "missing_quotes",
    "bad_timestamp",
    "truncated",
    "bad_status_code",
    "bad_bytes_field",
    "unknown",
)

UNKNOWN_METHOD = "UNKNOWN"

_SPACES = "".join(rf"\x{ord(character):02x}" for character in WHITE_SPACE)
_TOKEN = f"[^{_SPACES}]+"
_WORD = f'[^"{_SPACES}]+'
_INTEGER = r"[+-]?\d++(?:_\d++)*+"
_REQUEST_PREFIX = rf'{_TOKEN} {_TOKEN} {_TOKEN} \[{TIMESTAMP}\] "'

_LINE = rf'\A{_REQUEST_PREFIX}[^"]*" {_TOKEN} {_TOKEN}\z'
_FAST_PATH_LINE = (
    rf'\A{_REQUEST_PREFIX}{_WORD} {_WORD} {_WORD}" \d\d\d (?:\d{{1,18}}|-)\z'
)
_RECOVERABLE_PREFIX = rf'(?s)\A{_REQUEST_PREFIX}.*?" \d\d\d (?:\d{{1,18}}|-)(?= |\z)'

_MIN_TOKENS = 7


def trim_line(raw_line: Column) -> Column:
    return F.btrim(raw_line, F.lit(WHITE_SPACE))


def is_fast_path_record(raw_line: Column) -> Column:
    """Check whether a line matches the common case, which needs no further validation.

    This requires no surrounding whitespace, a three-token request and numbers too short to overflow.
    """
    return raw_line.rlike(_FAST_PATH_LINE)


def is_record(raw_line: Column, is_fast_path: Column | None = None) -> Column:
    """Check whether a line is well-formed. Fast-path lines skip trimming and range checks."""
    line = trim_line(raw_line)
    status = F.substring_index(F.substring_index(line, " ", -2), " ", 1)
    size = F.substring_index(line, " ", -1)
    well_formed = line.rlike(_LINE) & _is_status(status) & _is_size(size)
    return F.when(
        is_fast_path_record(raw_line) if is_fast_path is None else is_fast_path, True
    ).otherwise(well_formed)


def _parse_integer(text: Column, data_type: str) -> Column:
    return F.replace(text, F.lit("_")).try_cast(data_type)


def _is_integer(text: Column, data_type: str) -> Column:
    return text.rlike(rf"\A{_INTEGER}\z") & _parse_integer(text, data_type).isNotNull()


def _is_status(text: Column) -> Column:
    return _is_integer(text, "int")


def _is_size(text: Column) -> Column:
    return (text == "-") | _is_integer(text, "bigint")


def split_line(line: Column) -> Column:
    """Split a trimmed line on every space."""
    return F.split(line, " ")


def extract_host(line: Column) -> Column:
    """Extract the host from a trimmed line, allowing filtering before a full parse."""
    return F.substring_index(line, " ", 1)


def extract_request(line: Column) -> Column:
    """Extract the text between the last two quotes, since the first three tokens may also contain quotes."""
    return F.substring_index(F.substring_index(line, '"', -2), '"', 1)


def count_request_tokens(request: Column) -> Column:
    """Return 3 for ``METHOD path protocol``, 2 for ``METHOD path`` and 0 for any other non-null request."""
    return (
        F.when(request.rlike(rf"\A{_TOKEN} {_TOKEN} {_TOKEN}\z"), 3)
        .when(request.rlike(rf"\A{_TOKEN} {_TOKEN}\z"), 2)
        .when(request.isNotNull(), 0)
    )


def parse_record_fields(
    tokens: Column, request: Column, request_token_count: Column
) -> dict[str, Column]:
    """Parse the nine record fields, given the result of ``count_request_tokens``.

    An unparseable request is preserved in full as the path.
    """
    local_time = F.substring(tokens[3], 2, 20)
    size = F.element_at(tokens, -1)
    quoted_token = F.element_at(tokens, -3)
    last_token = F.substring(quoted_token, 1, F.length(quoted_token) - 1)
    return {
        "host": tokens[0],
        "log_timestamp": F.concat(local_time, F.lit(" "), F.substring(tokens[4], 1, 5)),
        "log_date": extract_date_string(local_time),
        "log_hour": extract_hour(local_time),
        "http_method": F.when(request_token_count == 0, UNKNOWN_METHOD).otherwise(
            F.substr(tokens[5], F.lit(2))
        ),
        "resource_path": F.when(request_token_count == 3, tokens[6])
        .when(request_token_count == 2, last_token)
        .otherwise(request),
        "protocol_version": F.when(request_token_count < 3, "").otherwise(last_token),
        "status_code": _parse_integer(F.element_at(tokens, -2), "int"),
        "bytes_transferred": F.when(size == "-", 0).otherwise(
            _parse_integer(size, "bigint")
        ),
    }


def rejection_reason(raw_line: Column) -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies to a malformed line, without trimming it."""
    token_count = F.regexp_count(raw_line, F.lit(_TOKEN))
    trailing_tokens = F.regexp_extract_all(
        F.substring_index(raw_line, '"', -1), F.lit(_TOKEN), 0
    )
    status, size = (
        F.coalesce(F.get(trailing_tokens, index), F.lit("")) for index in (0, 1)
    )
    return (
        F.when(token_count == 0, "empty_line")
        .when(~(raw_line.contains("[") & raw_line.contains("]")), "missing_brackets")
        .when(~raw_line.contains('"'), "missing_quotes")
        .when(~raw_line.rlike(rf"\A[^\[\]]*+\[{TIMESTAMP}\]"), "bad_timestamp")
        .when(token_count < _MIN_TOKENS, "truncated")
        .when(~_is_status(status), "bad_status_code")
        .when(~_is_size(size), "bad_bytes_field")
        .otherwise("unknown")
    )


def extract_recoverable_prefix(raw_line: Column) -> Column:
    """Return the line up to and including the first valid closing quote, status and size, or null if none match."""
    return F.nullif(
        F.regexp_extract(trim_line(raw_line), _RECOVERABLE_PREFIX, 0), F.lit("")
    )


def recover_request(prefix: Column) -> Column:
    """Extract the request, including embedded quotes, from the result of ``extract_recoverable_prefix``."""
    return F.regexp_extract(prefix, rf'(?s)\A{_REQUEST_PREFIX}(.*)"', 1)
