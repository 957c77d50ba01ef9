"""Sketch-based approximate aggregations and ML model predictions."""

from pyspark.sql import DataFrame, SparkSession

from logweir.models import error_risk, forecast, host_segments, next_page, unusual_hosts
from logweir.operators import sketches
from logweir.operators.parsing import parse_records
from logweir.sources.tables import read_records, read_table
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.table import Table


def approx_resource_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each resource's distinct host count, using bounded memory per resource."""
    return sketches.resource_hosts(read_records(spark, data_dir))


def approx_period_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily host sketches and estimate distinct hosts per period from the sketches alone."""
    sketch_table = Table(create_scratch_folder(spark), sketches.HOST_SUMMARY_COLUMNS)
    sketch_table.append(sketches.daily_host_summaries(read_records(spark, data_dir)))
    return sketches.period_hosts(sketch_table.read())


def approx_response_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 response sizes per date and status."""
    return sketches.response_sizes(read_records(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts and resources that account for at least 0.5% of requests in the raw log."""
    return sketches.heavy_hitters(
        parse_records(read_table(spark, data_dir, "log_lines"))
    )


def cluster_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into five segments to distinguish casual visitors, heavy users, crawlers and scanners."""
    return host_segments.segment_hosts(read_records(spark, data_dir))


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest week's hourly requests with a forecast from earlier weeks, for capacity planning."""
    return forecast.backtest(read_records(spark, data_dir))


def predict_request_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the error probability of each request in the latest week, training on earlier weeks."""
    return error_risk.backtest(read_records(spark, data_dir))


def predict_next_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the top three next pages for each page transition in the latest week, training on earlier weeks."""
    return next_page.backtest(read_records(spark, data_dir))


def score_unusual_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per host and day to detect abuse that fixed rules miss."""
    return unusual_hosts.score_host_days(read_records(spark, data_dir))
