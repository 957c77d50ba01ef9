"""Ingestion, parsing and validation of raw log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs.run import Run
from logweir.operators import legacy, log_quality, parsing
from logweir.sources import log_files
from logweir.sources.tables import read_table
from logweir.storage.quarantine import Quarantine
from logweir.storage.result_store import ResultStore
from logweir.storage.scratch import ScratchTable, create_scratch_folder


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded files and return each line with its source file, line number and global position."""
    files = log_files.unpack_uploads(read_table(spark, data_dir, "log_uploads"))
    return (
        files.name_corrupt_files()
        .positioned_lines()
        .withColumnRenamed("file_id", "upload_id")
    )


def check_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate uploads before a run: flag corrupt, empty or duplicate files and count the records in each."""
    return log_files.validate_uploads(read_table(spark, data_dir, "log_uploads"))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line into a record with nine typed fields."""
    return parsing.parse_records(read_table(spark, data_dir, "log_lines"))


def classify_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejection reason for each malformed line."""
    return _read_malformed_lines(spark, data_dir).select(*parsing.INPUT_ORDER, "reason")


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all malformed lines to a new quarantine and return its contents."""
    quarantine = Quarantine(create_scratch_folder(spark))
    quarantine.flush(_read_malformed_lines(spark, data_dir), "log_lines")
    return quarantine.read()


def parse_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parse statistics, with the first ten malformed lines as examples."""
    return log_quality.parse_statistics(read_table(spark, data_dir, "log_lines"))


def malformed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a summary with counts per rejection reason and up to five sample lines."""
    run = Run(ResultStore(create_scratch_folder(spark)))
    with ScratchTable(_read_malformed_lines(spark, data_dir)) as malformed_lines:
        run.save_malformed(malformed_lines)
    summary_df = run.saved("run_malformed").drop("id", "run_id", "backend")
    return summary_df.withColumn(
        "sample_lines", F.from_json("sample_lines", "array<string>")
    )


def malformed_top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the eight rejection reasons by descending frequency and flag the top five."""
    return log_quality.rank_rejection_reasons(_read_malformed_lines(spark, data_dir))


def file_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, parsed record count and date range for each file."""
    return log_quality.file_statistics(read_table(spark, data_dir, "log_lines"))


def normalize_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize records from older parser versions to the eight-column staging schema."""
    return legacy.normalize_legacy_records(
        read_table(spark, data_dir, "legacy_records")
    )


def recover_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from lines rejected only for embedded quotes in the request or extra trailing fields."""
    return parsing.recover_records(_read_malformed_lines(spark, data_dir)).drop(
        "log_timestamp", "protocol_version"
    )


def repeated_lines_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate lines per file, within and across files, to detect re-uploads."""
    return log_quality.duplicate_lines_by_file(read_table(spark, data_dir, "log_lines"))


def late_records_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-time lateness per file to determine when hourly aggregates are final."""
    return log_quality.late_records_by_file(parse_access_log(spark, data_dir))


def _read_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.malformed_lines(read_table(spark, data_dir, "log_lines"))
