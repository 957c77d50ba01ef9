"""Streaming job backfills, each replaying a full table in several batches with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from logweir.sources.tables import read_records, read_table
from logweir.storage.scratch import create_scratch_folder
from logweir.streaming import ingest, reports, sessions
from logweir.streaming.replay import replay


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store records and quarantine malformed lines exactly once, and count both per file."""
    return replay(
        read_table(spark, data_dir, "log_lines"),
        ingest.LineIngest(create_scratch_folder(spark)),
    )


def stream_ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest job's final progress metrics: counts of parsed lines and of rejected lines by reason."""
    job = ingest.LineIngest(create_scratch_folder(spark))
    replay(read_table(spark, data_dir, "log_lines"), job)
    return job.outcomes()


def watch_log_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files as they arrive, skipping duplicates, and return a summary of each distinct file."""
    return replay(
        read_table(spark, data_dir, "log_uploads"),
        ingest.FileIngest(create_scratch_folder(spark)),
    )


def stream_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily traffic report from raw lines."""
    return replay(
        read_table(spark, data_dir, "log_lines"),
        reports.DailyTraffic(create_scratch_folder(spark)),
    )


def stream_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the top 20 resources, with exact distinct host counts."""
    return replay(
        read_records(spark, data_dir),
        reports.TopResources(create_scratch_folder(spark)),
    )


def stream_hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly error report, applying late-arriving records to past hours."""
    return replay(
        read_records(spark, data_dir),
        reports.HourlyErrors(create_scratch_folder(spark)),
    )


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour sliding windows with at least five errors and an error rate of at least 20%."""
    return replay(
        read_records(spark, data_dir), reports.ErrorAlerts(create_scratch_folder(spark))
    )


def stream_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records redelivered by a log shipper."""
    return replay(
        read_records(spark, data_dir),
        ingest.DistinctRecords(create_scratch_folder(spark)),
    )


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize records as they arrive, extending and merging visitor sessions."""
    return replay(
        read_records(spark, data_dir),
        sessions.VisitorSessions(create_scratch_folder(spark)),
    )
