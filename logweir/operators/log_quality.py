"""Data quality metrics for logs: parse failures and their reasons, duplicate lines and late records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import HOUR
from logweir.functions.log_format import REJECTION_REASONS
from logweir.functions.numbers import rate, total
from logweir.operators.line_blocks import BLOCK, with_line_block
from logweir.operators.ordering import (
    MAXIMUM,
    top_n_rows,
    with_global_row_number,
    with_preceding_aggregates,
)
from logweir.operators.parsing import (
    INPUT_ORDER,
    validate_lines,
    malformed_lines,
    with_epoch_second,
)
from logweir.storage.scratch import materialize

# Maps each rejection reason to its count column in the malformed summary.
REASON_COLUMNS = {
    "empty_line": "empty_line_count",
    "missing_brackets": "missing_brackets_count",
    "missing_quotes": "missing_quotes_count",
    "bad_timestamp": "bad_timestamp_count",
    "bad_status_code": "bad_status_count",
    "bad_bytes_field": "bad_bytes_count",
    "truncated": "truncated_count",
    "unknown": "unknown_count",
}


def _first_malformed_lines(malformed: DataFrame, limit: int) -> Column:
    """Return the first ``limit`` malformed lines, in input order, as an array."""
    first_lines = (
        malformed.select(*INPUT_ORDER, "raw_line").orderBy(*INPUT_ORDER).limit(limit)
    )
    return first_lines.agg(
        F.sort_array(F.collect_list(F.struct("*")))["raw_line"]
    ).scalar()


def parse_statistics(
    lines: DataFrame, max_examples: int = 10, example_length: int = 120
) -> DataFrame:
    """Return one row of parse counts, with truncated examples of the first malformed lines."""
    line_prefix = F.substring("raw_line", 1, example_length).alias("raw_line")
    malformed = materialize(malformed_lines(lines).select(*INPUT_ORDER, line_prefix))
    total_lines = F.lit(lines.count()).cast("long")
    malformed_count = F.count("*")
    counts = malformed.agg(
        total_lines.alias("total_lines"),
        (total_lines - malformed_count).alias("parsed_ok"),
        malformed_count.alias("malformed"),
        rate(total_lines - malformed_count, total_lines).alias("parse_rate"),
    )
    return counts.withColumn(
        "malformed_examples", _first_malformed_lines(malformed, max_examples)
    )


def malformed_summary(malformed: DataFrame, max_samples: int = 5) -> DataFrame:
    """Return one row of malformed line counts, in total and by reason, with the first few lines as samples."""
    counts = malformed.agg(
        F.count("*").alias("total_malformed"),
        *(
            F.count_if(F.col("reason") == reason).alias(column)
            for reason, column in REASON_COLUMNS.items()
        ),
    )
    return counts.withColumn(
        "sample_lines", _first_malformed_lines(malformed, max_samples)
    )


def fill_missing_labels(
    counts: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return exactly one row for each of ``labels``, with its ``line_count`` and the grand total as ``all_lines``."""
    label_structs = (
        F.struct(
            F.lit(label).alias(label_col),
            total(F.when(F.col(label_col) == label, F.col("line_count"))).alias(
                "line_count"
            ),
        )
        for label in labels
    )
    summary = counts.agg(
        F.array(*label_structs).alias("labels"), total("line_count").alias("all_lines")
    )
    return summary.select(F.inline("labels"), "all_lines")


def rank_rejection_reasons(malformed: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank all rejection reasons by descending frequency and flag the first ``top_n``."""
    counts = malformed.groupBy("reason").agg(F.count("*").alias("line_count"))
    all_reasons = fill_missing_labels(counts, "reason", REJECTION_REASONS).drop(
        "all_lines"
    )
    ranked = top_n_rows(
        all_reasons, [-F.col("line_count"), "reason"], len(REJECTION_REASONS)
    )
    return ranked.withColumn("in_top", F.col("position") <= top_n)


def file_statistics(lines: DataFrame) -> DataFrame:
    """Return the line counts and date range of each file."""
    # Group by date first so the full scan uses a hash aggregate; min() on a string requires a sort aggregate.
    daily_counts = (
        validate_lines(lines, ["log_date"])
        .groupBy("file_id", "file_name", "is_record", "log_date")
        .count()
    )
    is_record = F.col("is_record")
    count = F.col("count")
    file_stats = daily_counts.groupBy("file_id", "file_name").agg(
        total(count).alias("total_lines"),
        total(F.when(is_record, count)).alias("parsed_ok"),
        total(F.when(~is_record, count)).alias("malformed"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
    )
    indexed = with_global_row_number(file_stats, ["file_id"], "file_index")
    return indexed.select("file_id", "file_name", "file_index", *file_stats.columns[2:])


def duplicate_lines_by_file(lines: DataFrame) -> DataFrame:
    """Count, per file, lines seen in an earlier file, new distinct lines, and duplicates of those new lines.

    Each distinct line is attributed to the first file that contains it. A file's remaining lines must have
    appeared earlier, so the distinct lines never have to be joined back to the input.
    """
    occurrences = lines.groupBy("raw_line", "file_id").agg(F.count("*").alias("copies"))
    first_occurrences = occurrences.groupBy("raw_line").agg(
        F.min("file_id").alias("file_id"), F.min_by("copies", "file_id").alias("copies")
    )
    new_line_counts = first_occurrences.groupBy("file_id").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("copies")
    )
    line_counts = lines.groupBy("file_id").agg(F.count("*").alias("line_count"))
    distinct_new_lines = F.zeroifnull("texts")
    total_new_lines = F.zeroifnull("copies")
    return line_counts.join(new_line_counts, "file_id", "left").select(
        "file_id",
        "line_count",
        (F.col("line_count") - total_new_lines).alias("seen_in_earlier_file"),
        distinct_new_lines.alias("new_lines"),
        (total_new_lines - distinct_new_lines).alias("repeated_in_file"),
    )


def late_records_by_file(records: DataFrame) -> DataFrame:
    """Count, per file, the records older than the running maximum timestamp, and report the maximum lateness."""
    event_times = with_line_block(
        materialize(with_epoch_second(records).select(*INPUT_ORDER, "second"))
    )
    block_maxima = event_times.groupBy(*BLOCK).agg(F.max("second").alias("latest"))
    preceding_maxima = with_preceding_aggregates(
        block_maxima,
        ["line_block"],
        MAXIMUM,
        {"latest_before": "latest"},
        groups=["file_id"],
    )
    running_window = (
        Window.partitionBy(*BLOCK)
        .orderBy("line_number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lateness = F.greatest(
        "latest_before", F.max("second").over(running_window)
    ) - F.col("second")
    per_file = (
        event_times.join(preceding_maxima, BLOCK)
        .select("file_id", lateness.alias("lateness"))
        .groupBy("file_id")
    )
    return per_file.agg(
        F.count("*").alias("timed_records"),
        F.count_if(F.col("lateness") > 0).alias("late_records"),
        F.count_if(F.col("lateness") > HOUR).alias("late_over_hour"),
        F.max("lateness").alias("max_late_seconds"),
    )
