"""Queries over tab-separated batch files and report files."""

from pyspark.sql import DataFrame, SparkSession

from logweir.jobs.etl import STAGED_COMPUTATIONS
from logweir.operators import reports, staged
from logweir.operators.batches import FixedBatches
from logweir.operators.checked_log import CheckedLog
from logweir.operators.report_lines import filter_valid_rows, parse_report_lines
from logweir.report_kinds import DAILY_TRAFFIC, HOURLY_ERRORS, TOP_RESOURCES, Report
from logweir.schemas import RECORD_FIELDS
from logweir.sources.report_files import ReportFiles
from logweir.sources.staged_files import read_batch_lines, write_batch_files
from logweir.sources.tables import read_table
from logweir.storage.scratch import materialize, create_scratch_folder, scratch_scope


def stage_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records to batch files of 50,000 lines and read the lines back."""
    batch_dir = create_scratch_folder(spark) / "batches"
    with scratch_scope(), CheckedLog(
        read_table(spark, data_dir, "log_lines"), RECORD_FIELDS
    ) as log:
        write_batch_files(log.records(), FixedBatches().spans(log), batch_dir)
    return read_batch_lines(batch_dir).withColumnRenamed("batch_file_id", "batch_id")


def read_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged lines into eight typed columns, with nulls for unparseable values."""
    return staged.with_staged_fields(read_table(spark, data_dir, "staged_lines")).drop(
        "line_text", "field_count"
    )


def staged_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation errors per staged file to catch a schema mismatch before the reports filter out every row."""
    lines_df = read_table(spark, data_dir, "staged_lines")
    error_counts_df = materialize(
        staged.count_faults_by_file(staged.with_staged_fields(lines_df))
    )
    staged.warn_if_unusable(error_counts_df)
    return staged.with_sample_lines(error_counts_df, lines_df)


def staged_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily traffic from staged lines and round-trip the result through report files."""
    return DAILY_TRAFFIC.in_order(
        _round_trip_report_files(spark, data_dir, DAILY_TRAFFIC)
    )


def staged_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 20 resources from staged lines and round-trip the result through report files."""
    return reports.top_by_request_count(
        _round_trip_report_files(spark, data_dir, TOP_RESOURCES), "resource_path"
    )


def staged_hourly_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly errors from staged lines and round-trip the result through report files."""
    return HOURLY_ERRORS.in_order(
        _round_trip_report_files(spark, data_dir, HOURLY_ERRORS)
    )


def read_result_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse report file lines into typed rows, dropping those that do not match their report's schema."""
    return filter_valid_rows(
        parse_report_lines(read_table(spark, data_dir, "result_lines"))
    ).drop("written_rate")


def _round_trip_report_files(
    spark: SparkSession, data_dir: str, report: Report
) -> DataFrame:
    report_df = STAGED_COMPUTATIONS[report](read_staged_rows(spark, data_dir)).drop(
        "position"
    )
    return (
        ReportFiles(create_scratch_folder(spark), report)
        .write(report_df)
        .read()
        .toDF(*report_df.columns)
    )
