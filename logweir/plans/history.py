"""Run history reports and audits of saved results."""

from pyspark.sql import DataFrame, SparkSession

from logweir.operators import run_audit, run_display, run_history
from logweir.sources.tables import read_run_tables, read_table

# Values of etl_runs.backend, in comparison order.
COMPARED_BACKENDS = ("pig", "mapreduce", "mongodb", "hive")


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run per backend with its batching strategy and report totals."""
    return run_history.latest_runs_report(read_run_tables(spark, data_dir))


def compare_latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest runs of the backends in ``COMPARED_BACKENDS``."""
    return run_history.compare_latest_runs(
        _read_runs(spark, data_dir), COMPARED_BACKENDS
    )


def list_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all runs, newest first, numbered overall and within each backend."""
    return run_history.list_runs(_read_runs(spark, data_dir))


def batch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wall time and throughput per saved batch, to help locate bottlenecks in slow runs."""
    return run_history.batch_statistics(read_table(spark, data_dir, "run_batches"))


def batch_timing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total batch time, peak throughput and slowest batch for each run."""
    return run_history.batch_timing_summary(read_table(spark, data_dir, "run_batches"))


def backend_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and median runtime per backend and batch size across all runs."""
    return run_history.backend_benchmark(_read_runs(spark, data_dir))


def report_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's saved daily traffic with human-readable counts, sizes and run totals."""
    return run_display.daily_traffic(
        read_table(spark, data_dir, "run_daily_traffic"), _read_runs(spark, data_dir)
    )


def report_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's saved top resources with ranks and human-readable counts and sizes."""
    return run_display.top_resources(
        read_table(spark, data_dir, "run_top_resources"), _read_runs(spark, data_dir)
    )


def report_hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's saved hourly errors with hour labels, percentages and its overall error rate."""
    return run_display.hourly_errors(
        read_table(spark, data_dir, "run_hourly_errors"), _read_runs(spark, data_dir)
    )


def report_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's malformed-line summary with rare reasons combined and up to three truncated samples."""
    return run_display.malformed(
        read_table(spark, data_dir, "run_malformed"), _read_runs(spark, data_dir)
    )


def audit_result_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with nulls, duplicate keys, unknown run IDs or mismatched backends in each run table."""
    return run_audit.audit_constraints(read_run_tables(spark, data_dir))


def reconcile_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile totals across the run tables to flag incomplete or inconsistent runs."""
    return run_audit.reconcile_totals(read_run_tables(spark, data_dir))


def compare_backend_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report matches across runs on the same log."""
    return run_audit.compare_results(read_run_tables(spark, data_dir))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "etl_runs")
