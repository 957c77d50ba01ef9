"""The three reports of a run: daily traffic, top resources and hourly errors.

All use hash aggregates with partial aggregation before the shuffle. Distinct host counts are exact: Spark first
groups by key and host, which spreads a hot key across all tasks, and then counts. String comparisons are always exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.http import is_error
from logweir.functions.numbers import rate, total
from logweir.operators.ordering import top_n_rows

TOP_COUNT = 20
DAY_AND_STATUS = ("log_date", "status_code")
DAY_AND_HOUR = ("log_date", "log_hour")

# The record fields required by the three reports.
REPORT_FIELDS = (
    "host",
    "log_date",
    "log_hour",
    "resource_path",
    "status_code",
    "bytes_transferred",
)


def volume_aggregates() -> list[Column]:
    """Return aggregate expressions for request count and total bytes."""
    return [
        F.count("*").alias("request_count"),
        total("bytes_transferred").alias("total_bytes"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return sum expressions aliased to their input column names, for merging partial aggregates."""
    return [total(column).alias(column) for column in columns]


def daily_traffic(records: DataFrame) -> DataFrame:
    """Aggregate requests and bytes by date and status code."""
    return records.groupBy(*DAY_AND_STATUS).agg(*volume_aggregates())


def resource_totals(records: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate requests, bytes and distinct hosts by resource and any additional grouping columns in ``per``."""
    host_count = F.count_distinct("host").alias("distinct_host_count")
    return records.groupBy(*per, "resource_path").agg(*volume_aggregates(), host_count)


def top_by_request_count(
    totals: DataFrame, key_col: str, count: int = TOP_COUNT
) -> DataFrame:
    """Return the top rows by ``request_count`` with their ``position``, breaking ties by ascending ``key_col``."""
    ranked = top_n_rows(totals, [-F.col("request_count"), key_col], count)
    return ranked.select(key_col, "position", *totals.drop(key_col).columns)


def top_resources(records: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the most requested resources.

    Request counts shuffle little data. Distinct host counts shuffle more, so they are computed only for the top resources.
    """
    totals = records.groupBy("resource_path").agg(*volume_aggregates())
    top_totals = totals.orderBy(F.desc("request_count"), "resource_path").limit(count)
    per_resource = records.join(F.broadcast(top_totals), "resource_path").groupBy(
        *top_totals.columns
    )
    return top_by_request_count(
        per_resource.agg(F.count_distinct("host").alias("distinct_host_count")),
        "resource_path",
        count,
    )


def hourly_errors(records: DataFrame, include_error_free: bool = False) -> DataFrame:
    """Return errors, requests, error rate and distinct error hosts per hour, omitting error-free hours by default."""
    hourly_counts = records.groupBy(*DAY_AND_HOUR).agg(
        F.count_if(is_error()).alias("error_count"),
        F.count("*").alias("total_requests"),
        F.count_distinct(F.when(is_error(), F.col("host"))).alias(
            "distinct_error_hosts"
        ),
    )
    return with_error_rate(
        hourly_counts
        if include_error_free
        else hourly_counts.where(F.col("error_count") > 0)
    )


def hourly_error_counts(records: DataFrame) -> DataFrame:
    """Count errors and distinct error hosts per hour. The status filter is pushed down to the scan."""
    errors = records.where(is_error()).groupBy(*DAY_AND_HOUR)
    return errors.agg(
        F.count("*").alias("error_count"),
        F.count_distinct("host").alias("distinct_error_hosts"),
    )


def hourly_totals(records: DataFrame) -> DataFrame:
    """Count requests per hour, regardless of status."""
    return records.groupBy(*DAY_AND_HOUR).agg(F.count("*").alias("total_requests"))


def join_hourly_errors(error_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Join error counts and totals into the hourly error report. An hour with no total is treated as all errors."""
    hourly_counts = error_counts.join(totals, list(DAY_AND_HOUR), "left")
    return with_error_rate(
        hourly_counts.withColumn(
            "total_requests", F.coalesce("total_requests", "error_count")
        )
    )


def hourly_errors_from_parts(records: DataFrame) -> DataFrame:
    """Build the hourly error report by inner joining three aggregates: errors, total requests and error hosts."""
    errors = records.where(is_error())
    hour_keys = list(DAY_AND_HOUR)
    error_counts = errors.groupBy(*hour_keys).agg(F.count("*").alias("error_count"))
    host_counts = (
        errors.select(*hour_keys, "host")
        .distinct()
        .groupBy(*hour_keys)
        .agg(F.count("host").alias("distinct_error_hosts"))
    )
    return with_error_rate(
        error_counts.join(hourly_totals(records), hour_keys).join(
            host_counts, hour_keys
        )
    )


def with_error_rate(hourly_counts: DataFrame) -> DataFrame:
    """Add ``error_rate`` and select the columns of the hourly error report."""
    error_rate = rate(F.col("error_count"), F.col("total_requests")).alias("error_rate")
    return hourly_counts.select(
        *DAY_AND_HOUR,
        "error_count",
        "total_requests",
        error_rate,
        "distinct_error_hosts"
    )


def hourly_error_hosts(records: DataFrame) -> DataFrame:
    """Return the error count and distinct error status codes (at most 200 values) per hour and host."""
    status_codes = F.sort_array(F.collect_set("status_code")).alias("status_codes")
    errors = records.where(is_error()).groupBy(*DAY_AND_HOUR, "host")
    return errors.agg(F.count("*").alias("error_count"), status_codes)
