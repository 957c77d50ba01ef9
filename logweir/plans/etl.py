"""End-to-end ETL runs and loads, each writing to a new warehouse."""

import logging
from contextlib import suppress
from dataclasses import astuple, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.jobs.drill import (
    InjectedFailure,
    FailAfterFirstWave,
    FailOnSave,
    split_into_two_waves,
)
from logweir.jobs.etl import EtlJob
from logweir.jobs.progress import ProgressLines
from logweir.jobs.resumable_load import ResumableLoad
from logweir.jobs.run import RunSummary
from logweir.operators.run_history import find_runs
from logweir.report_kinds import select_reports, union_reports
from logweir.session import create_literal_df
from logweir.sources.log_input import LineTable
from logweir.sources.tables import read_table
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_SUMMARY_COLUMNS = (
    "run_id string, backend string, total_lines bigint, parsed_ok bigint, malformed bigint, parse_rate double, "
    "total_batches bigint, avg_batch_size double, runtime_seconds double, total_wall_seconds double, "
    "peak_records_per_second double, slowest_batch_id bigint"
)


def etl_run_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: load the log into a record store, build reports from it and return the saved reports."""
    return _run_on_lines(spark, data_dir, "stored")


def etl_run_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job without a record store; the hourly report also includes error-free hours."""
    return _run_on_lines(spark, data_dir, "direct")


def etl_run_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the records as TSV batch files and build the reports from those files."""
    return _run_on_lines(spark, data_dir, "staged")


def etl_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on uploaded plain and gzip files, saving only the daily traffic and hourly error reports."""
    job = EtlJob(
        Warehouse(create_scratch_folder(spark)),
        reports=select_reports(["Q3", "q1", "q1"]),
    )
    return _read_saved_reports(
        job, job.run_uploads(read_table(spark, data_dir, "log_uploads"))
    )


def etl_run_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the batches, resume from the checkpoint and summarize each stored batch."""
    warehouse = Warehouse(create_scratch_folder(spark))
    lines_df = read_table(spark, data_dir, "log_lines")
    waves = split_into_two_waves(lines_df)
    with suppress(InjectedFailure):
        ResumableLoad(
            warehouse,
            "drill",
            LineTable(lines_df),
            waves=waves,
            progress=FailAfterFirstWave(),
        ).run()
    ResumableLoad(warehouse, "drill", LineTable(lines_df)).run()
    by_file = (
        warehouse.record_store()
        .read_with_batches()
        .groupBy("batch_id", "attempt", "file_id")
    )
    file_totals_df = by_file.agg(
        F.count("*").alias("records"),
        F.sum("bytes_transferred").alias("bytes"),
        F.max("line_number").alias("last"),
    )
    return file_totals_df.groupBy("batch_id", "attempt").agg(
        F.sum("records").alias("record_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("file_id").alias("last_file_id"),
        F.max_by("last", "file_id").alias("last_line_number"),
    )


def etl_run_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover a run from injected load and save failures and return each output's row count and control total."""
    warehouse = Warehouse(create_scratch_folder(spark))
    lines_df = read_table(spark, data_dir, "log_lines")
    job = EtlJob(warehouse, keep=True)
    with suppress(InjectedFailure):
        replace(
            job, waves=split_into_two_waves(lines_df), progress=FailAfterFirstWave()
        ).run(lines_df, "drill")
    with suppress(InjectedFailure):
        replace(job, progress=FailOnSave("run_top_resources", "run_batches")).run(
            lines_df, "drill"
        )
    job.run(lines_df, "drill")
    stored_dfs = {
        "record_store": warehouse.record_store().read(),
        "quarantine": warehouse.quarantine.read(),
    }
    measures = {
        "record_store": "bytes_transferred",
        "quarantine": F.length("raw_line"),
        "etl_runs": "total_records",
        "run_batches": "records_in_batch",
        "run_daily_traffic": "request_count",
        "run_top_resources": "request_count",
        "run_hourly_errors": "error_request_count",
        "run_malformed": "total_malformed",
    }
    summary_dfs = (
        df.agg(F.lit(name), F.count("*"), total(measures[name])).toDF(
            "output_name", "row_count", "total"
        )
        for name, df in (stored_dfs | warehouse.results.read_all()).items()
    )
    return reduce(DataFrame.union, summary_dfs)


def etl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with progress logging and return a one-row summary including timings and throughput."""
    job = EtlJob(
        Warehouse(create_scratch_folder(spark)),
        progress=ProgressLines(show=logger.info),
    )
    return create_literal_df(
        spark,
        [astuple(job.run(read_table(spark, data_dir, "log_lines")))],
        _SUMMARY_COLUMNS,
    )


def set_aside_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job and return the report rows that violate run table constraints, with rejection reasons."""
    warehouse = Warehouse(create_scratch_folder(spark))
    return warehouse.results.set_aside_rows(
        EtlJob(warehouse).run(read_table(spark, data_dir, "log_lines")).run_id
    )


def load_record_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a prepopulated record store with the parsed log lines and return totals per date."""
    store = Warehouse(create_scratch_folder(spark)).record_store()
    store.replace(read_table(spark, data_dir, "access_records"))
    store.load(read_table(spark, data_dir, "log_lines"))
    by_date = store.read().groupBy("log_date")
    return by_date.agg(
        F.count("*").alias("record_count"),
        F.sum("bytes_transferred").alias("total_bytes"),
        F.count_distinct("host").alias("distinct_hosts"),
    )


def _run_on_lines(spark: SparkSession, data_dir: str, route: str) -> DataFrame:
    job = EtlJob(Warehouse(create_scratch_folder(spark)), route)
    return _read_saved_reports(job, job.run(read_table(spark, data_dir, "log_lines")))


def _read_saved_reports(job: EtlJob, summary: RunSummary) -> DataFrame:
    report_dfs = {
        report: find_runs(job.warehouse.results.read(report.table), summary.run_id)
        for report in job.reports
    }
    return union_reports(report_dfs).withColumn(
        "error_rate", F.col("error_rate").cast("double")
    )
