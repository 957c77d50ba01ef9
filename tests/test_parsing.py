"""Tests for log line parsing. All log lines, including malformed ones, are synthetic."""

import re
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from logweir.functions.clock import to_epoch_seconds
from logweir.operators.legacy import normalize_legacy_records
from logweir.operators.log_quality import (
    malformed_summary,
    parse_statistics,
    rank_rejection_reasons,
)
from logweir.operators.parsing import (
    validate_lines,
    malformed_lines,
    parse_records,
    recover_records,
)
from logweir.schemas import RECORD_FIELDS
from tests.builders import make_df, make_log_line, log_lines, stamp
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import generate_fuzzed_line

MONTHS = [datetime(2023, month, 1).strftime("%b") for month in range(1, 13)]
TIMESTAMP_PATTERN = re.compile(r"\[(\d\d)/(...)/(\d{4}):(\d\d):\d\d:\d\d [+-]\d{4}\] ")


def fields(spark, raw_lines, *columns) -> list:
    """Parse the lines and return the selected columns in input order, with None for each rejected line."""
    parsed_by_line = {
        row[0]: row[1:]
        for row in collect_rows(
            parse_records(log_lines(spark, raw_lines)).select("line_number", *columns)
        )
    }
    return [
        parsed_by_line.get(line_number) for line_number in range(1, len(raw_lines) + 1)
    ]


def reference_parse_line(line: str) -> tuple | None:
    """Parse a line using Python's built-in whitespace and integer rules, returning None if it is malformed."""
    try:
        host, ident, user, rest = line.strip().split(" ", 3)
        timestamp_field, request, numeric_fields = rest.split('"')
        status_prefix, status, size = numeric_fields.split(" ")
        day, month, year, hour = TIMESTAMP_PATTERN.fullmatch(timestamp_field).groups()
        date = f"{year}-{MONTHS.index(month) + 1:02d}-{day}"
        status_code = int(status)
        bytes_sent = 0 if size == "-" else int(size)
    except (ValueError, AttributeError):
        return None
    if status_prefix or any(
        token.split() != [token] for token in (host, ident, user, status, size)
    ):
        return None
    if status_code not in range(-(2**31), 2**31) or bytes_sent not in range(
        -(2**63), 2**63
    ):
        return None
    tokens = request.split()
    request_fields = (
        (*tokens, "")[:3]
        if len(tokens) in (2, 3) and tokens == request.split(" ")
        else ("UNKNOWN", request, "")
    )
    return (
        host,
        timestamp_field[1:-2],
        date,
        int(hour),
        *request_fields,
        status_code,
        bytes_sent,
    )


def test_parses_line_into_nine_typed_fields(spark):
    line = (
        'h.example - frank [15/Aug/2023:23:59:58 -0400] "POST /login HTTP/1.1" 302 512'
    )
    assert fields(spark, [line], *RECORD_FIELDS) == [
        (
            "h.example",
            "15/Aug/2023:23:59:58 -0400",
            "2023-08-15",
            23,
            "POST",
            "/login",
            "HTTP/1.1",
            302,
            512,
        )
    ]


def test_date_and_hour_are_not_validated_or_timezone_adjusted(spark):
    timestamps = [f"01/{month}/2023:07:00:00 +1400" for month in MONTHS] + [
        "99/Feb/2023:99:00:00 +9999"
    ]
    expected = [(f"2023-{month:02d}-01", 7) for month in range(1, 13)] + [
        ("2023-02-99", 99)
    ]
    assert (
        fields(
            spark,
            [make_log_line(timestamp=ts) for ts in timestamps],
            "log_date",
            "log_hour",
        )
        == expected
    )


def test_unparseable_request_does_not_reject_line(spark):
    cases = {
        "GET /a": ("GET", "/a", ""),
        "": ("UNKNOWN", "", ""),
        "GET": ("UNKNOWN", "GET", ""),
        "a b c d": ("UNKNOWN", "a b c d", ""),
        "GET  /a": ("UNKNOWN", "GET  /a", ""),
        "GET /a\xa0b": ("UNKNOWN", "GET /a\xa0b", ""),
    }
    raw_lines = [make_log_line(request=request) for request in cases]
    assert fields(
        spark, raw_lines, "http_method", "resource_path", "protocol_version"
    ) == list(cases.values())


def test_numeric_fields_must_be_integers_within_range(spark):
    cases = {
        ("200", "-"): (200, 0),
        ("+2_00", "007"): (200, 7),
        ("-2147483648", "9223372036854775807"): (-(2**31), 2**63 - 1),
        ("0" * 5000 + "1", "1_" * 5 + "1"): (1, 111111),
        ("2147483648", "1"): None,
        ("200", "9223372036854775808"): None,
        ("200", "1_" * 5000 + "1"): None,
        ("-", "1"): None,
        ("2__0", "1"): None,
        ("200.0", "1"): None,
    }
    raw_lines = [make_log_line(status=status, size=size) for status, size in cases]
    assert fields(spark, raw_lines, "status_code", "bytes_transferred") == list(
        cases.values()
    )


def test_parser_matches_reference_on_fuzzed_lines(spark):
    rng = Random(7)
    raw_lines = [generate_fuzzed_line(rng) for _ in range(20_000)]
    expected = [reference_parse_line(line) for line in raw_lines]
    assert 0.2 < expected.count(None) / len(raw_lines) < 0.6
    assert fields(spark, raw_lines, *RECORD_FIELDS) == expected
    validated_df = validate_lines(log_lines(spark, raw_lines), RECORD_FIELDS).select(
        "line_number", "is_record", *RECORD_FIELDS
    )
    assert_same_rows(
        validated_df,
        (
            (n, bool(row), *(row or [None] * 9))
            for n, row in enumerate(expected, start=1)
        ),
    )


def test_reports_first_matching_rejection_reason(spark):
    cases = {
        "": "empty_line",
        " \t\x85": "empty_line",
        make_log_line().replace("[", ""): "missing_brackets",
        make_log_line().replace('"', ""): "missing_quotes",
        make_log_line(timestamp=stamp()[:-6]): "bad_timestamp",
        make_log_line(timestamp=stamp().replace("May", "may")): "bad_timestamp",
        "] " + make_log_line(): "bad_timestamp",
        f'h [{stamp()}] "GET"': "truncated",
        make_log_line(status="OK", size="many"): "bad_status_code",
        make_log_line(status="", size=""): "bad_status_code",
        make_log_line(size="many"): "bad_bytes_field",
        make_log_line(size=""): "bad_bytes_field",
        make_log_line() + " extra": "unknown",
    }
    assert_same_rows(
        malformed_lines(log_lines(spark, [*cases, make_log_line()])).select(
            "raw_line", "reason"
        ),
        cases.items(),
    )


def test_recovery_ends_request_at_first_valid_closing_quote(spark):
    raw_lines = [
        make_log_line(path='/"a"', status=404, size="-"),
        make_log_line(path="/b", size=5) + ' "http://from.example/" "agent" 200 9',
        make_log_line(path="/c", status=4040) + " x",
        make_log_line(path="/d", size="1" * 19) + " x",
    ]
    recovered_df = recover_records(malformed_lines(log_lines(spark, raw_lines)))
    expected = [('/"a"', 404, 0), ("/b", 200, 5)]
    assert_same_rows(
        recovered_df.select("resource_path", "status_code", "bytes_transferred"),
        expected,
    )


def test_statistics_sample_first_malformed_lines_in_input_order(spark):
    malformed = [f"{i:02d}" + "x" * 200 for i in range(12)]
    lines_df = log_lines(
        spark,
        [make_log_line(), *malformed[:4]],
        [*malformed[4:], make_log_line(), make_log_line(), make_log_line()],
    ).repartition(3)
    assert collect_rows(parse_statistics(lines_df)) == [
        (16, 4, 12, 0.25, [line[:120] for line in malformed[:10]])
    ]
    assert collect_rows(malformed_summary(malformed_lines(lines_df))) == [
        (12, 0, 12, 0, 0, 0, 0, 0, 0, malformed[:5])
    ]


def test_zero_count_rejection_reasons_are_ranked_by_name(spark):
    ranked_df = rank_rejection_reasons(
        malformed_lines(
            log_lines(spark, [make_log_line(status="x")] * 5 + [""] * 3 + ["junk"])
        )
    )
    assert collect_rows(ranked_df.where("in_top").select("reason", "line_count")) == [
        ("bad_status_code", 5),
        ("empty_line", 3),
        ("missing_brackets", 1),
        ("bad_bytes_field", 0),
        ("bad_timestamp", 0),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "01/May/2023:05:30:00 +0530",
        "01/Jan/1970:00:00:07 +1800",
        "31/Dec/9999:23:59:59 -0330",
        "01/Jan/0001:00:00:00 +0100",
    ],
)
def test_to_epoch_seconds_applies_utc_offset(spark, text):
    expected = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z").timestamp()
    assert (
        make_df(spark, [(text,)], "text string")
        .select(to_epoch_seconds(F.col("text")))
        .first()[0]
        == expected
    )


def test_missing_legacy_fields_get_default_values(spark):
    documents_df = make_df(
        spark, [({"ip": "h", "size": 3},)], "doc struct<ip: string, size: int>"
    )
    assert collect_rows(normalize_legacy_records(documents_df)) == [
        ("h", "", -1, "", "", "", 0, 3)
    ]
