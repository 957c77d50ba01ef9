"""Format, parse and report on staged lines, which store records as eight unquoted, tab-separated fields."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logweir.functions.clock import has_valid_local_time
from logweir.functions.evaluation import evaluate_once
from logweir.functions.numbers import parse_integer
from logweir.operators import reports
from logweir.schemas import STAGED_ROW_SCHEMA

logger = logging.getLogger(__name__)


def format_staged_line() -> Column:
    """Serialize a record as a staged line. An invalid date or time is written as an empty date and hour -1."""
    is_valid_time = has_valid_local_time(F.col("log_timestamp"))
    date_and_hour = F.when(
        is_valid_time, F.concat_ws("\t", "log_date", "log_hour")
    ).otherwise("\t-1")
    request_columns = ("http_method", "resource_path", "protocol_version")
    return F.concat_ws(
        "\t",
        "host",
        date_and_hour,
        *request_columns,
        "status_code",
        "bytes_transferred"
    )


def with_staged_fields(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into eight typed columns and add its ``field_count``.

    A field that is missing, empty or invalid for its numeric type becomes null without affecting the others.
    """
    columns = {"field_count": F.size("_fields")}
    for index, field in enumerate(STAGED_ROW_SCHEMA):
        text = F.get("_fields", index)
        is_string = field.dataType == StringType()
        columns[field.name] = (
            F.when(text != "", text)
            if is_string
            else parse_integer(text, field.dataType)
        )
    split_df = lines.withColumn("_fields", evaluate_once(F.split("line_text", "\t")))
    return split_df.withColumns(columns).drop("_fields")


def _is_usable() -> Column:
    return F.col("log_date").isNotNull() & F.col("status_code").isNotNull()


def daily_traffic(rows: DataFrame) -> DataFrame:
    """Compute daily traffic from the staged rows that have a date and a status."""
    return reports.daily_traffic(rows.where(_is_usable()))


def top_resources(rows: DataFrame) -> DataFrame:
    """Compute top resources from the staged rows that have a path and a host."""
    return reports.top_resources(rows.dropna(subset=["resource_path", "host"]))


def hourly_errors(rows: DataFrame) -> DataFrame:
    """Compute hourly errors from the staged rows that have a date, an hour and a status."""
    return reports.hourly_errors(
        rows.where(_is_usable() & F.col("log_hour").isNotNull())
    )


def count_faults_by_file(rows: DataFrame) -> DataFrame:
    """Count each staged file's validation failures by type and the rows usable by the daily report."""

    def count_null_or_out_of_range(
        column: str, lower_bound: int, upper_bound: int
    ) -> Column:
        return F.count("*") - F.count_if(
            F.col(column).between(lower_bound, upper_bound)
        )

    return rows.groupBy("batch_file_id").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("field_count") != len(STAGED_ROW_SCHEMA)).alias(
            "wrong_field_count"
        ),
        F.count_if(F.isnull("host")).alias("no_host"),
        F.count_if(F.isnull("log_date")).alias("no_date"),
        count_null_or_out_of_range("log_hour", 0, 23).alias("bad_hour"),
        count_null_or_out_of_range("status_code", 100, 999).alias("bad_status"),
        F.count_if(_is_usable()).alias("usable_rows"),
    )


def with_sample_lines(
    files: DataFrame, lines: DataFrame, max_samples: int = 2
) -> DataFrame:
    """Add each file's first non-blank lines. Spark applies the per-file limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("batch_file_id").orderBy("line_number")
    )
    non_blank_lines = lines.where(F.col("line_text").rlike(r"[^ \t]"))
    first_lines = non_blank_lines.withColumn("place", row_number).where(
        F.col("place") <= max_samples
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "line_text")))[
        "line_text"
    ]
    samples = first_lines.groupBy("batch_file_id").agg(
        sorted_lines.alias("sample_lines")
    )
    joined_df = files.join(samples, "batch_file_id", "left")
    return joined_df.withColumn("sample_lines", F.coalesce("sample_lines", F.array()))


def warn_if_unusable(fault_counts: DataFrame) -> None:
    """Log a warning if there are no staged lines, or if a file has no usable rows."""
    unusable_id = F.when(F.col("usable_rows") == 0, F.col("batch_file_id"))
    file_count, unusable_count, first_unusable_id = fault_counts.agg(
        F.count("*"), F.count(unusable_id), F.min(unusable_id)
    ).first()
    if not file_count:
        logger.warning("the staged input is empty")
    elif unusable_count:
        logger.warning(
            "%d of %d staged files have no usable row; the first is %s",
            unusable_count,
            file_count,
            first_unusable_id,
        )
