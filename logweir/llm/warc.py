"""Resolve "server not modified" revisit records in WARC files (ISO 28500).

A crawler stores no body for a 304 response. The body is taken from the latest earlier full response for the
same URL, provided that the validators match; that response's headers are updated as specified in RFC 9111.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.evaluation import evaluate_once
from logweir.llm.columns import let
from logweir.llm.urls import canonical_url
from logweir.operators.ordering import MAXIMUM, with_preceding_aggregates
from logweir.operators.skew import salted_join
from logweir.storage.scratch import ScratchTable, materialize

# Headers that a 304 does not update: hop-by-hop headers and those that describe the stored payload.
NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_VALIDATORS = ("ETag", "Last-Modified")
_BLANK_LINE = "\r\n\r\n"


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse a binary column with one uncompressed WARC record per row into the input for ``resolve_revisits``.

    Returns ``record_id``, ``record_type``, ``url``, ``date``, ``profile``, ``is_partial`` (truncated, segmented or
    shorter than declared), and the HTTP message's ``status``, ``headers`` (``name``, ``value``) and ``payload``.
    Missing or unparseable values are null. Some crawlers store no HTTP message for a revisit and record its
    validators as ``WARC-Etag`` and ``WARC-Last-Modified``; those are then used as its ``headers``.
    """
    record, head, block, http = map(F.col, ("record", "head", "block", "http"))

    def get_field(name: str) -> Column:
        """Extract a WARC header field. One regex per field is much cheaper than parsing all fields."""
        return F.get(
            F.regexp_extract_all("warc", F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*\S)")), 0
        )

    # Without these optimizer barriers, a downstream filter would repeat the parsing in each predicate.
    raw = records.select(evaluate_once(F.col(column).cast("binary")).alias("record"))
    with_text = raw.withColumn("head", _extract_header_bytes(record)).withColumn(
        "warc", evaluate_once(_decode_headers(head))
    )
    with_length = with_text.withColumn(
        "length", get_field("content-length").try_cast("int")
    )
    message = record.substr(
        F.length(head) + len(_BLANK_LINE) + 1, F.coalesce("length", F.length(record))
    )
    with_http = with_length.withColumn("block", message).withColumn(
        "http", evaluate_once(_extract_header_bytes(block))
    )
    is_partial = get_field("warc-(?:truncated|segment-number)").isNotNull() | ~F.length(
        block
    ).eqNullSafe(F.col("length"))
    validators = (
        F.struct(F.lit(name).alias("name"), get_field(f"warc-{name}").alias("value"))
        for name in _VALIDATORS
    )
    fallback_headers = F.filter(
        F.array(*validators), lambda field: field["value"].isNotNull()
    )
    return with_http.select(
        get_field("warc-record-id").alias("record_id"),
        F.lower(get_field("warc-type")).alias("record_type"),
        get_field("warc-target-uri").alias("url"),
        F.try_to_timestamp(
            get_field("warc-date"), F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX")
        ).alias("date"),
        get_field("warc-profile").alias("profile"),
        is_partial.alias("is_partial"),
        F.regexp_extract(http.cast("string"), r"^HTTP/[0-9.]+ +([0-9]{3})\b", 1)
        .try_cast("int")
        .alias("status"),
        F.when(F.length(http) == 0, fallback_headers)
        .otherwise(_fields(http))
        .alias("headers"),
        F.substr(block, F.length(http) + len(_BLANK_LINE) + 1).alias("payload"),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the revisits in the output of ``parse_records``, one row per revisit. Extra columns are ignored.

    Returns ``record_id``, ``url``, ``canonical_url``, ``date``, ``outcome``, the ``validator`` that was compared,
    the ``response_id`` and ``response_date`` of the matched response, and for a resolved revisit the
    merged ``headers`` and the ``payload``. The outcome is the first of these that applies:

    ``other_profile``
        the revisit neither has the not-modified profile nor is a 304 without a profile.
    ``unplaced``
        the revisit has no date or no valid URL.
    ``no_earlier_response``
        no complete 200 response for the URL has a strictly earlier date.
    ``validator_mismatch``
        the latest response differs in ETag (falling back to Last-Modified) or has none of the revisit's validators.
    ``resolved``
        the validator matches, or the revisit has no validators.

    Ties between responses with the same date are broken by the greatest ``record_id``. Duplicate revisits are
    each resolved, while duplicate responses are deduplicated.
    """
    is_revisit = F.col("record_type") == "revisit"
    is_complete = ~F.coalesce("is_partial", F.lit(False)) & F.isnotnull("payload")
    is_response = (
        (F.col("record_type") == "response") & (F.col("status") == 200) & is_complete
    )
    not_modified = F.coalesce(
        F.col("profile").rlike("/server-not-modified>?$"),
        F.col("status") == 304,
        F.lit(False),
    )
    # Record IDs should be unique, but the hash still distinguishes payloads when they are not.
    body_key = F.concat_ws(" ", F.xxhash64("url", "payload"), "record_id")
    metadata = records.where(is_revisit | is_response).select(
        "record_id",
        "url",
        F.coalesce(canonical_url("url"), F.lit("")).alias("canonical_url"),
        "date",
        F.coalesce("headers", F.array()).alias("headers"),
        (~is_revisit).alias("is_response"),
        not_modified.alias("not_modified"),
        body_key.alias("body_key"),
    )
    with ScratchTable(metadata) as stored:
        revisits = materialize(_classify_revisits(_with_latest_response(stored)))
    # Bodies are excluded from the sort. They are shuffled once, after deduplication within each task.
    bodies = records.where(F.col("status") == 200).select(
        body_key.alias("body_key"), "payload"
    )
    resolved = salted_join(
        revisits.where(F.isnotnull("body_key")),
        bodies,
        "body_key",
        "left",
        lookup_repeats=True,
    )
    return (
        revisits.where(F.isnull("body_key"))
        .unionByName(resolved, allowMissingColumns=True)
        .drop("body_key")
    )


def header(fields: Column, name: str) -> Column:
    """Return the first value of a header, matched case-insensitively. ``name`` must be lowercase."""
    return F.get(F.filter(fields, lambda field: F.lower(field["name"]) == name), 0)[
        "value"
    ]


def merge_headers(stored: Column, fresh: Column) -> Column:
    """Return the ``stored`` headers that are not overridden, followed by the updatable headers from ``fresh``."""
    connection = F.array_join(
        F.filter(fresh, lambda field: F.lower(field["name"]) == "connection")["value"],
        ",",
    )
    non_updatable = F.concat(
        F.lit(list(NON_UPDATABLE_HEADERS)), F.split(F.lower(connection), r"\s*,\s*")
    )

    def drop_headers(fields: Column, names: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                fields, lambda x: ~F.array_contains(excluded, F.lower(x["name"]))
            ),
        )

    def apply_updates(updates: Column) -> Column:
        return F.concat(
            drop_headers(
                stored, F.transform(updates, lambda field: F.lower(field["name"]))
            ),
            updates,
        )

    return let(drop_headers(fresh, non_updatable), apply_updates)


def _with_latest_response(metadata: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier response for its URL.

    Uses a running maximum over sorted ranges, so a hot URL can span many ranges.
    """
    has_url_and_date = (F.col("canonical_url") != "") & F.isnotnull("date")
    response = F.when(
        F.col("is_response"), F.struct("date", "record_id", "body_key", "headers")
    )
    timeline = metadata.where(has_url_and_date | ~F.col("is_response")).withColumns(
        {
            "response": response,
            "is_placed": has_url_and_date,
            "tie": F.monotonically_increasing_id(),
        }
    )
    sort_keys = ["date", "is_response", "tie"]
    return with_preceding_aggregates(
        timeline, sort_keys, MAXIMUM, {"latest": "response"}, ["canonical_url"]
    ).where("not is_response")


def _classify_revisits(revisits: DataFrame) -> DataFrame:
    fresh = F.col("headers")
    stored = F.col("latest.headers")
    with_validators = revisits.withColumns(
        {
            f"{side}_{alias}": F.nullif(header(fields, name), F.lit(""))
            for side, fields in (("fresh", fresh), ("stored", stored))
            for alias, name in (("tag", "etag"), ("time", "last-modified"))
        }
    )
    fresh_etag = F.col("fresh_tag")
    fresh_last_modified = F.col("fresh_time")
    stored_etag = F.col("stored_tag")
    stored_last_modified = F.col("stored_time")
    # A weak ETag also matches the strong ETag with the same value, but a strong ETag requires an exact match.
    etag_matches = (fresh_etag == stored_etag) | (
        fresh_etag == F.concat(F.lit("W/"), stored_etag)
    )
    last_modified_matches = fresh_last_modified == stored_last_modified
    is_match = F.coalesce(
        etag_matches,
        last_modified_matches,
        fresh_etag.isNull() & fresh_last_modified.isNull(),
    )
    outcome = (
        F.when(~F.col("not_modified"), "other_profile")
        .when(~F.col("is_placed"), "unplaced")
        .when(F.isnull("latest"), "no_earlier_response")
        .when(~is_match, "validator_mismatch")
        .otherwise("resolved")
    )
    is_resolved = F.col("outcome") == "resolved"
    was_compared = F.col("outcome").isin("resolved", "validator_mismatch")
    validator = F.when(etag_matches.isNotNull(), "etag").when(
        last_modified_matches.isNotNull(), "last_modified"
    )
    return with_validators.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        F.nullif("canonical_url", F.lit("")).alias("canonical_url"),
        "date",
        "outcome",
        F.when(was_compared, validator).alias("validator"),
        F.when(was_compared, F.col("latest.record_id")).alias("response_id"),
        F.when(was_compared, F.col("latest.date")).alias("response_date"),
        F.when(is_resolved, merge_headers(stored, fresh)).alias("headers"),
        F.when(is_resolved, F.col("latest.body_key")).alias("body_key"),
    )


def _extract_header_bytes(message: Column) -> Column:
    """Return the bytes before the first blank line. The search is byte-based, so the body need not be text."""
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1).cast("binary")


def _decode_headers(header_bytes: Column) -> Column:
    """Decode headers as UTF-8, falling back to ISO-8859-1, and unfold continuation lines."""
    text = F.coalesce(
        F.try_validate_utf8(header_bytes.cast("string")),
        F.decode(header_bytes, "ISO-8859-1"),
    )
    return F.regexp_replace(text, r"\r\n[ \t]+", " ")


def _fields(header_bytes: Column) -> Column:
    """Parse the ``name: value`` lines after the start line into an array of structs."""
    lines = F.split(_decode_headers(header_bytes), "\n")

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t\r"))
        return F.struct(
            F.rtrim(F.substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )
