"""Table maintenance queries: create, load, merge, export and prune, each in a new scratch directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.jobs.expiry import TrafficArchive, expire_records
from logweir.jobs.finish_runs import save_report_rows
from logweir.jobs.incremental import (
    CurrentDailyTraffic,
    DailyTrafficTotals,
    ResourceTotals,
)
from logweir.operators.parsing import parse_records
from logweir.operators.report_lines import filter_valid_rows, parse_report_lines
from logweir.operators.run_audit import table_sizes
from logweir.report_kinds import REPORTS, union_reports
from logweir.schemas import RUN_TABLE_SCHEMAS
from logweir.sources.csv_export import CsvExport
from logweir.sources.tables import read_records, read_run_tables, read_table
from logweir.storage.result_store import ResultStore
from logweir.storage.scratch import create_scratch_folder
from logweir.storage.warehouse import Warehouse

RETENTION_DAYS = 90


def init_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the run tables, import the history, rerun creation to check idempotency, and return table sizes."""
    store = ResultStore(create_scratch_folder(spark))
    store.create()
    store.import_history(read_run_tables(spark, data_dir))
    store.create()
    return table_sizes(store.read_all())


def delete_runs_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete runs older than 90 days from a copy of the run history and return row counts before and after."""
    store = _copy_run_history(spark, data_dir, RUN_TABLE_SCHEMAS)
    before_df = table_sizes(store.read_all()).select(
        "table_name", F.col("row_count").alias("rows_before")
    )
    store.delete_runs_older_than(RETENTION_DAYS)
    return before_df.join(
        table_sizes(store.read_all()).toDF("table_name", "rows_after", "runs_after"),
        "table_name",
    )


def expire_old_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a record store in two appends, run expiry twice, and return stored and archived totals per date."""
    warehouse = Warehouse(create_scratch_folder(spark))
    records_df = read_records(spark, data_dir)
    store = warehouse.record_store()
    archive = TrafficArchive(warehouse.archive)
    is_first_batch = F.col("record_id") <= (
        records_df.agg(F.avg("record_id")).first()[0] or 0
    )
    for batch_filter in (is_first_batch, ~is_first_batch):
        store.append(records_df.where(batch_filter))
    expire_records(store, archive)
    expire_records(store, archive)
    grouped_by_date = (
        store.read()
        .unionByName(archive.read(), allowMissingColumns=True)
        .groupBy("log_date")
    )
    return grouped_by_date.agg(
        F.count("bytes_transferred").alias("stored_records"),
        total("bytes_transferred").alias("stored_bytes"),
        total("request_count").alias("archived_requests"),
        total("total_bytes").alias("archived_bytes"),
    )


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reports of all completed runs to CSV and read them back."""
    export = CsvExport(create_scratch_folder(spark))
    export.write(read_run_tables(spark, data_dir))
    return union_reports(export.read(), keep=["id", "run_id"])


def save_result_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete interrupted runs in a copy of the run history by saving the rows from their report files."""
    store = _copy_run_history(
        spark, data_dir, ["etl_runs", *(report.table for report in REPORTS)]
    )
    return save_report_rows(
        store,
        filter_valid_rows(
            parse_report_lines(read_table(spark, data_dir, "result_lines"))
        ),
    )


def upsert_current_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into one current daily traffic table, applying older runs last to simulate late arrival."""
    runs_df = read_table(spark, data_dir, "etl_runs")
    traffic_df = read_table(spark, data_dir, "run_daily_traffic")
    epoch_day = F.unix_date(F.to_date("started_at"))
    is_newer = epoch_day >= (runs_df.agg(F.avg(epoch_day)).first()[0] or 0)
    current_traffic = CurrentDailyTraffic(create_scratch_folder(spark))
    current_traffic.apply(runs_df.where(is_newer), traffic_df)
    current_traffic.apply(runs_df.where(~is_newer), traffic_df)
    return current_traffic.read()


def merge_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge log lines into the existing daily traffic totals, repeating the merge to check idempotency."""
    return _merge_lines(
        spark, data_dir, DailyTrafficTotals(create_scratch_folder(spark))
    )


def merge_resource_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge log lines into the existing resource statistics, repeating the merge to check idempotency."""
    return _merge_lines(spark, data_dir, ResourceTotals(create_scratch_folder(spark)))


def _merge_lines(
    spark: SparkSession, data_dir: str, totals: DailyTrafficTotals | ResourceTotals
) -> DataFrame:
    new_records_df = parse_records(read_table(spark, data_dir, "log_lines"))
    totals.merge("access_records", read_records(spark, data_dir))
    totals.merge("log_lines", new_records_df)
    totals.merge("log_lines", new_records_df)
    return totals.read("log_lines")


def _copy_run_history(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> ResultStore:
    store = ResultStore(create_scratch_folder(spark))
    store.import_history(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )
    return store
