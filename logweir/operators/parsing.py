"""Parse raw log lines into typed records. All functions support both batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions import clock, log_format
from logweir.functions.evaluation import evaluate_once
from logweir.schemas import RECORD_FIELDS

INPUT_ORDER = ("file_id", "line_number")


def match_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_record`` and the fast-path flag ``is_usual`` used by ``with_record_fields`` (first parsing step)."""
    raw_line = F.col("raw_line")
    matched = lines.withColumn(
        "is_usual", evaluate_once(log_format.is_fast_path_record(raw_line))
    )
    return matched.withColumn(
        "is_record", log_format.is_record(raw_line, F.col("is_usual"))
    )


def with_record_fields(matched: DataFrame) -> DataFrame:
    """Add the nine record fields, which are null for malformed lines (second parsing step)."""
    is_fast_path = F.col("is_usual")
    raw_line = F.col("raw_line")
    line = F.when(is_fast_path, raw_line).when(
        F.col("is_record"), log_format.trim_line(raw_line)
    )
    lines = matched.withColumn("_line", line)
    return _with_fields(
        lines, log_format.extract_request(F.col("_line")), is_fast_path
    ).drop("is_usual")


def parse_records(
    lines: DataFrame, passthrough_cols: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """Return one row per well-formed line, with ``passthrough_cols`` and the nine record fields."""
    return with_record_fields(match_lines(lines).where("is_record")).select(
        *passthrough_cols, *RECORD_FIELDS
    )


def validate_lines(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Flag every line as valid or malformed in a single pass.

    Valid records include the requested ``fields``. Malformed lines include their ``raw_line`` and a ``reason``.
    """
    is_malformed = ~F.col("is_record")
    raw_line = F.col("raw_line")
    matched = match_lines(lines)
    return (with_record_fields(matched) if fields else matched).select(
        *lines.drop("raw_line").columns,
        "is_record",
        F.when(is_malformed, log_format.rejection_reason(raw_line)).alias("reason"),
        F.when(is_malformed, raw_line).alias("raw_line"),
        *fields,
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that fail to parse, each with its rejection ``reason``."""
    raw_line = F.col("raw_line")
    malformed = lines.where(~log_format.is_record(raw_line))
    return malformed.withColumn("reason", log_format.rejection_reason(raw_line))


def recover_records(
    malformed: DataFrame, passthrough_cols: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """Recover records from malformed lines whose only defects are quotes in the request or extra fields."""
    prefixes = malformed.withColumn(
        "_line", evaluate_once(log_format.extract_recoverable_prefix(F.col("raw_line")))
    )
    recoverable = prefixes.where(F.col("_line").isNotNull())
    request = log_format.recover_request(F.col("_line"))
    return _with_fields(recoverable, request, F.lit(False)).select(
        *passthrough_cols, *RECORD_FIELDS
    )


def with_epoch_second(records: DataFrame) -> DataFrame:
    """Add the timestamp in epoch seconds as ``second``, dropping records with an invalid timestamp."""
    parsed = records.withColumn(
        "second", evaluate_once(clock.to_epoch_seconds(F.col("log_timestamp")))
    )
    return parsed.where(F.col("second").isNotNull())


def with_valid_date(df: DataFrame) -> DataFrame:
    """Convert ``log_date`` to a date, dropping rows where it is invalid."""
    parsed = df.withColumn(
        "log_date", evaluate_once(clock.parse_date(F.col("log_date")))
    )
    return parsed.where(F.col("log_date").isNotNull())


def _with_fields(
    lines: DataFrame, request: Column, has_three_tokens: Column
) -> DataFrame:
    token_count = F.when(has_three_tokens, 3).otherwise(
        log_format.count_request_tokens(request)
    )
    tokenized = lines.withColumns(
        {"_parts": log_format.split_line(F.col("_line")), "_words": token_count}
    )
    parsed = tokenized.withColumns(
        log_format.parse_record_fields(F.col("_parts"), request, F.col("_words"))
    )
    return parsed.drop("_line", "_parts", "_words")
