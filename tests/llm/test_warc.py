import random
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import functions as F

from logweir.llm import warc
from logweir.llm.urls import canonical_url

# All hosts, user names and records in this module are synthetic.
URL_CASES = {
    "HTTP://Example.COM:80": "http://example.com/",
    "<https://user:word@example.com.:443/A/b/#top>": "https://example.com/A/b/",
    " https://example.com:80/x? ": "https://example.com:80/x",
    "http://example.com/a/./b/../../../c/d/..": "http://example.com/c/",
    "http://example.com/%7euser/%2f%41%zz%": "http://example.com/~user/%2FA%zz%",
    "http://example.com?z=1&utm_source=feed&a=2&&a=1&gclid": "http://example.com/?a=2&a=1&z=1",
    "http://[::1]:80/.well-known": "http://[::1]/.well-known",
    "mailto:someone@example.com": None,
    "http:///path": None,
    "": None,
    None: None,
}
REVISIT_PROFILE_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
START_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def record(
    record_type: str,
    record_id: str,
    path: str,
    second: int | None,
    http_message: bytes,
    *fields: str,
) -> bytes:
    date = (
        "yesterday"
        if second is None
        else f"{START_TIME + timedelta(seconds=second):%Y-%m-%dT%H:%M:%SZ}"
    )
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: http://example.com{path}",
        f"WARC-Date: {date}",
        *fields,
        f"Content-Length: {len(http_message)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + http_message + b"\r\n\r\n"


def make_http_response(
    status: int, headers: tuple[str, ...], body: bytes = b""
) -> bytes:
    return (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode("latin-1")
        + body
    )


def response(record_id, path, second, *headers, status=200, fields=()):
    return record(
        "response",
        record_id,
        path,
        second,
        make_http_response(status, headers, b"body of " + record_id.encode()),
        *fields,
    )


def revisit(record_id, path, second, *headers, profile="server-not-modified"):
    return record(
        "revisit",
        record_id,
        path,
        second,
        make_http_response(304, headers),
        REVISIT_PROFILE_PREFIX + profile,
    )


def parsed(spark, records):
    return warc.parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary").coalesce(3)
    )


def test_canonical_urls(spark):
    urls_df = spark.createDataFrame([(url,) for url in URL_CASES], "url string")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == URL_CASES


def test_parsing_preserves_binary_payloads_and_handles_malformed_records(spark):
    body = b"\xff\xfe\r\n\r\n\x00\xc3"
    valid_record = record(
        "response",
        "a",
        "/é",
        1,
        make_http_response(200, ("X-Long: one", "\ttwo", "x-name:caf\xe9 "), body),
    )
    subsecond_record = valid_record.replace(b":01Z", b":01.25Z")
    df = parsed(
        spark,
        [valid_record, subsecond_record, valid_record[:-9], None, b"", b"\xff junk"],
    ).withColumn("date", F.unix_millis("date"))
    valid_row, subsecond_row, truncated_row, *malformed_rows = df.collect()
    assert valid_row[:7] == (
        "a",
        "response",
        "http://example.com/é",
        START_TIME.timestamp() * 1000 + 1000,
        None,
        False,
        200,
    )
    assert (
        valid_row.headers == [("X-Long", "one two"), ("x-name", "café")]
        and valid_row.payload == body
    )
    assert subsecond_row.date == valid_row.date + 250 and truncated_row.is_partial
    assert {(row.record_type, row.status) for row in malformed_rows} == {(None, None)}


def test_revisit_without_http_message_is_validated_using_warc_fields(spark):
    warc_fields = {
        "same": 'WARC-Etag: "1"',
        "other": 'WARC-Etag: "2"',
        "later": "WARC-Last-Modified: noon",
        "bare": "X: y",
    }
    revisits = [
        record(
            "revisit",
            record_id,
            "/",
            2,
            b"",
            REVISIT_PROFILE_PREFIX + "server-not-modified",
            warc_fields[record_id],
        )
        for record_id in warc_fields
    ]
    records_df = parsed(
        spark, [response("full", "/", 1, 'ETag: "1"', "Last-Modified: dawn"), *revisits]
    )
    assert sorted(
        warc.resolve_revisits(records_df)
        .select("record_id", "outcome", "validator", "payload")
        .collect()
    ) == [
        ("bare", "resolved", None, b"body of full"),
        ("later", "validator_mismatch", "last_modified", None),
        ("other", "validator_mismatch", "etag", None),
        ("same", "resolved", "etag", b"body of full"),
    ]


def test_revisit_outcomes_and_merged_headers(spark):
    stored_headers = (
        'ETag: "2"',
        "Content-Length: 11",
        "Link: old",
        "link: older",
        "X-Own: kept",
        "Last-Modified: noon",
    )
    revisit_headers = (
        'etag: W/"2"',
        "Content-Length: 0",
        "LINK: new",
        "Connection: close, X-Own",
        "X-Own: of the hop",
    )
    records = [
        response("old", "/a", 10, 'ETag: "1"'),
        *[response("new", "/a", 20, *stored_headers)] * 2,
        response("range", "/a", 21, 'ETag: "3"', status=206),
        response("cut", "/a", 22, 'ETag: "3"', fields=["WARC-Truncated: length"]),
        revisit("merged", ":80/./a?utm_medium=x#y", 30, *revisit_headers),
        revisit("same instant", "/a", 20, 'ETag: "1"'),
        revisit("stale", "/a", 31, 'ETag: "1"', "Last-Modified: noon"),
        revisit("by time", "/a", 32, "Last-Modified: noon"),
        revisit("other time", "/a", 33, "Last-Modified: dusk"),
        *[
            record(
                "revisit",
                "bare",
                "/a",
                34,
                b"",
                REVISIT_PROFILE_PREFIX + "server-not-modified",
            )
        ]
        * 2,
        revisit("too early", "/a", 10),
        revisit("other url", "/A", 40),
        revisit("undated", "/a", None),
        revisit("by digest", "/a", 40, profile="identical-payload-digest"),
        *(
            response(record_id, "/b", 1, 'ETag: W/"w"')
            for record_id in ("tie 2", "tie 1")
        ),
        revisit("weak", "/b", 2, 'ETag: W/"w"'),
        revisit("strong", "/b", 2, 'ETag: "w"'),
        revisit("unknown validator", "/b", 2, "Last-Modified: noon"),
        None,
    ]
    conflicting_columns = {
        name: F.lit("clash")
        for name in ("outcome", "latest", "canonical_url", "_range")
    }
    rows = warc.resolve_revisits(
        parsed(spark, records).withColumns(conflicting_columns)
    ).collect()
    assert len(rows) == 14
    assert {
        row.record_id: (row.outcome, row.validator, row.response_id, row.payload)
        for row in rows
    } == {
        "merged": ("resolved", "etag", "new", b"body of new"),
        "same instant": ("resolved", "etag", "old", b"body of old"),
        "stale": ("validator_mismatch", "etag", "new", None),
        "by time": ("resolved", "last_modified", "new", b"body of new"),
        "other time": ("validator_mismatch", "last_modified", "new", None),
        "bare": ("resolved", None, "new", b"body of new"),
        "too early": ("no_earlier_response", None, None, None),
        "other url": ("no_earlier_response", None, None, None),
        "undated": ("unplaced", None, None, None),
        "by digest": ("other_profile", None, None, None),
        "weak": ("resolved", "etag", "tie 2", b"body of tie 2"),
        "strong": ("validator_mismatch", "etag", "tie 2", None),
        "unknown validator": ("validator_mismatch", None, "tie 2", None),
    }
    assert next(row.headers for row in rows if row.record_id == "merged") == [
        ("Content-Length", "11"),
        ("X-Own", "kept"),
        ("Last-Modified", "noon"),
        ("etag", 'W/"2"'),
        ("LINK", "new"),
    ]


def test_skewed_url_spanning_many_ranges_and_salts_matches_brute_force(
    spread_spark, monkeypatch
):
    monkeypatch.setattr(
        warc, "salted_join", partial(warc.salted_join, rows_per_salt=20)
    )
    rng = random.Random(2)
    paths = ["/hot"] * 30 + [f"/{i}" for i in range(10)]
    visits = [(rng.randrange(500), str(i), rng.choice(paths)) for i in range(1500)]
    responses, revisits = visits[:12], visits[12:]
    records = [
        *(
            response(record_id, path, second)
            for second, record_id, path in responses * 2
        ),
        *(revisit(record_id, path, second) for second, record_id, path in revisits),
    ]
    expected = {
        record_id: max(
            (
                candidate
                for candidate in responses
                if candidate[2] == path and candidate[0] < second
            ),
            default=(None, None),
        )[1]
        for second, record_id, path in revisits
    }
    resolved_df = warc.resolve_revisits(parsed(spread_spark, records))
    assert sorted(
        resolved_df.select("record_id", "response_id", "payload").collect()
    ) == sorted(
        (record_id, response_id, response_id and f"body of {response_id}".encode())
        for record_id, response_id in expected.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert warc.resolve_revisits(parsed(spark, [])).collect() == []
