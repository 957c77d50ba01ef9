"""Traffic, error and resource queries over the record store."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import caching, reports, resources, traffic
from logweir.sources.tables import read_records


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests and bytes by date and status code."""
    return reports.daily_traffic(read_records(spark, data_dir)).orderBy(
        *reports.DAY_AND_STATUS
    )


def top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most requested resources with their total bytes and exact distinct host counts."""
    return reports.top_resources(read_records(spark, data_dir))


def hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error count, request count, error rate and distinct error hosts for each hour with errors."""
    return reports.hourly_errors(read_records(spark, data_dir)).orderBy(
        *reports.DAY_AND_HOUR
    )


def hourly_errors_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly error report by joining three separate aggregates, to cross-check the single-pass version."""
    return reports.hourly_errors_from_parts(read_records(spark, data_dir)).orderBy(
        *reports.DAY_AND_HOUR
    )


def hourly_errors_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly error report by joining error counts to hourly totals; only error rows need the host column."""
    records_df = read_records(spark, data_dir)
    hourly_df = reports.join_hourly_errors(
        reports.hourly_error_counts(records_df), reports.hourly_totals(records_df)
    )
    return hourly_df.orderBy(*reports.DAY_AND_HOUR)


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly error report for every hour with a request, so that its totals cover all traffic."""
    hourly_df = reports.hourly_errors(
        read_records(spark, data_dir), include_error_free=True
    )
    return hourly_df.orderBy(*reports.DAY_AND_HOUR)


def hourly_error_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error counts and distinct error status codes by hour and host."""
    return reports.hourly_error_hosts(read_records(spark, data_dir))


def resource_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each resource's request count, total bytes, exact distinct host count and rank."""
    return resources.rank_resources(read_records(spark, data_dir))


def daily_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 resources per date, with their share of that date's requests."""
    return resources.daily_top_resources(read_records(spark, data_dir))


def failing_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors by resource to distinguish dead links from intermittent failures."""
    return resources.failing_resources(read_records(spark, data_dir))


def directory_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic over the site's directory hierarchy."""
    return resources.directory_traffic(read_records(spark, data_dir))


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up requests, bytes, errors and exact distinct host counts by hour, day and month, with a grand total."""
    return traffic.traffic_rollup(read_records(spark, data_dir))


def daily_host_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, new and returning hosts, plus distinct hosts over a rolling seven-day window."""
    return traffic.daily_host_activity(read_records(spark, data_dir))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour between requests, which indicate outages or missing logs."""
    return traffic.traffic_gaps(read_records(spark, data_dir))


def error_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UTC hours whose error rate is more than three times that of the preceding 24 hours."""
    return traffic.error_rate_spikes(read_records(spark, data_dir))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate cache hits and bytes saved per resource for TTLs of one minute, one hour and one day."""
    return caching.cache_savings(read_records(spark, data_dir))
