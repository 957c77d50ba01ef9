"""Recover report files from runs that stopped before their reports were written to the run tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.skew import salted_join
from logweir.report_kinds import REPORTS, Report, union_reports
from logweir.session import run_concurrently
from logweir.storage.result_store import ResultStore
from logweir.storage.scratch import ScratchTable, materialize

_REPORT_KEYS = ["run_id", "query_name"]


def save_report_rows(store: ResultStore, report_df: DataFrame) -> DataFrame:
    """Save parsed report rows to the store and return the outcome for each run and report.

    The outcome is ``saved`` unless the run is not found (``unknown_run``) or the report already
    exists (``already_saved``), which makes the operation idempotent.
    """
    with ScratchTable(
        report_df.withColumn("error_rate", F.col("written_rate"))
    ) as staged_df:
        outcomes_df = materialize(_classify_reports(store, staged_df))
        accepted_df = outcomes_df.where(F.col("outcome") == "saved")

        def save(report: Report) -> None:
            is_report = F.col("query_name") == report.name
            runs_df = accepted_df.where(is_report).select(
                "run_id", "backend", "offered_rows"
            )
            store.save_report(
                report,
                salted_join(
                    staged_df.where(is_report),
                    runs_df,
                    "run_id",
                    row_count="offered_rows",
                ),
            )

        run_concurrently(
            report_df.sparkSession, *(partial(save, report) for report in REPORTS)
        )
    stored_rows = F.zeroifnull("stored_rows")
    return outcomes_df.join(_stored(store), _REPORT_KEYS, "left").select(
        *_REPORT_KEYS,
        "outcome",
        "offered_rows",
        (stored_rows - F.col("rows_before")).alias("appended_rows"),
        stored_rows.alias("stored_rows"),
        "stored_rate_sum",
    )


def _classify_reports(store: ResultStore, staged_df: DataFrame) -> DataFrame:
    counts_df = staged_df.groupBy(*_REPORT_KEYS).agg(F.count("*").alias("offered_rows"))
    runs_df = store.read("etl_runs").select("run_id", "backend")
    outcome = (
        F.when(F.isnull("backend"), "unknown_run")
        .when(F.isnotnull("stored_rows"), "already_saved")
        .otherwise("saved")
    )
    joined_df = counts_df.join(runs_df, "run_id", "left").join(
        _stored(store), _REPORT_KEYS, "left"
    )
    rows_before = F.zeroifnull("stored_rows").alias("rows_before")
    return joined_df.select(
        *counts_df.columns, "backend", outcome.alias("outcome"), rows_before
    )


def _stored(store: ResultStore) -> DataFrame:
    saved_df = union_reports(
        {report: store.read(report.table) for report in REPORTS}, keep=["run_id"]
    )
    return saved_df.groupBy(*_REPORT_KEYS).agg(
        F.count("*").alias("stored_rows"), F.sum("error_rate").alias("stored_rate_sum")
    )
