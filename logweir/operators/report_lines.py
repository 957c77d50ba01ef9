"""Serialize report rows to unquoted, tab-separated lines and parse them back."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.evaluation import evaluate_each_once, evaluate_once
from logweir.functions.log_format import trim_line
from logweir.functions.numbers import parse_finite_double, parse_integer
from logweir.report_kinds import COMMON_COLUMNS, REPORTS, Report, normalize_column_names

logger = logging.getLogger(__name__)


def format_report(df: DataFrame, report: Report) -> DataFrame:
    """Sort the rows in report order and format each as tab-separated ``line_text``."""
    sorted_df = report.in_order(normalize_column_names(df))
    return sorted_df.select(F.concat_ws("\t", *report.columns).alias("line_text"))


def parse_report_lines(
    lines: DataFrame, reports: Sequence[Report] = REPORTS, tabs_in_text: bool = False
) -> DataFrame:
    """Add typed report columns parsed from ``line_text``, using the schema identified by ``query_name``.

    ``fits`` is true if the line has exactly its report's fields and all numbers are valid. ``written_rate``
    preserves the original error rate string. A report's only string column comes first, so ``tabs_in_text``
    can treat any extra tabs as part of that column.
    """
    query_name = F.col("query_name")
    parts = F.split("line_text", "\t")
    num_fields = F.coalesce(
        *(F.when(query_name == report.name, len(report.columns)) for report in reports)
    )
    fields = _rejoin_leading_text(parts, num_fields) if tabs_in_text else parts

    def get_raw_field(column: str) -> Column:
        matching_reports = (report for report in reports if column in report.columns)
        field_indexes = (
            F.when(query_name == report.name, report.columns.index(column))
            for report in matching_reports
        )
        return F.get("_fields", F.coalesce(*field_indexes))

    def parse_field(column: str, dtype: str) -> Column:
        if dtype == "string":
            return get_raw_field(column)
        return (
            parse_finite_double(get_raw_field(column))
            if dtype == "double"
            else parse_integer(get_raw_field(column), dtype)
        )

    report_columns = {column for report in reports for column in report.columns}
    columns = {
        column: parse_field(column, dtype)
        for column, dtype in COMMON_COLUMNS.items()
        if column in report_columns
    }
    num_parsed = sum(F.isnotnull(column).cast("int") for column in columns)
    is_valid = F.coalesce(
        (F.size("_fields") == num_fields) & (num_parsed == num_fields), F.lit(False)
    )
    parsed = lines.withColumn("_fields", evaluate_once(fields)).select(
        "*", evaluate_each_once(columns)
    )
    raw_columns = (
        {"written_rate": get_raw_field("error_rate")} if "error_rate" in columns else {}
    )
    return parsed.withColumns({**raw_columns, "fits": is_valid}).drop("_fields")


def _rejoin_leading_text(parts: Column, num_fields: Column) -> Column:
    num_text_parts = F.greatest(F.size(parts) - num_fields + 1, F.lit(1))
    return F.array_prepend(
        F.slice(parts, num_text_parts + 1, num_fields),
        F.array_join(F.slice(parts, 1, num_text_parts), "\t"),
    )


def filter_valid_rows(
    parsed: DataFrame, expected_reports: Sequence[Report] = REPORTS
) -> DataFrame:
    """Return the valid rows, logging the number of non-blank lines dropped and each expected report with no rows."""
    is_valid = F.col("fits")
    dropped_count, *row_counts = parsed.agg(
        F.count_if(~is_valid & (trim_line(F.col("line_text")) != "")),
        *(
            F.count_if(is_valid & (F.col("query_name") == report.name))
            for report in expected_reports
        ),
    ).first()
    if dropped_count:
        logger.warning(
            "dropped %d report lines that do not fit their report's layout",
            dropped_count,
        )
    for report, count in zip(expected_reports, row_counts):
        if not count:
            logger.warning("the %s report has no rows", report.title)
    return parsed.where(is_valid).drop("fits", "line_text")
