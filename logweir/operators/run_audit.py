"""Audits of the run tables: constraint checks, totals reconciliation and comparison across backends."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.http import is_error
from logweir.functions.numbers import total
from logweir.operators.run_history import RunTables, deduplicate_keep_first
from logweir.operators.skew import salted_join, with_group_totals
from logweir.report_kinds import COMMON_COLUMNS, REPORTS, union_reports
from logweir.schemas import RUN_TABLE_SCHEMAS
from logweir.storage.scratch import materialize

# Columns that uniquely identify a row within its run.
NATURAL_KEYS = {
    "run_batches": ("batch_id",),
    **{report.table: report.keys for report in REPORTS},
}


def table_sizes(tables: RunTables) -> DataFrame:
    """Return the row count and distinct run count of each table."""
    sizes = (
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("run_id").alias("run_count"),
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, sizes)


def audit_constraints(tables: RunTables) -> DataFrame:
    """Count not-null, uniqueness, foreign key and backend consistency violations in each run table."""
    backends = (
        tables["etl_runs"]
        .groupBy("run_id")
        .agg(F.min(F.struct("backend")).alias("run"))
    )
    audit_df = reduce(
        DataFrame.union,
        (_audit_table(name, tables[name], backends) for name in RUN_TABLE_SCHEMAS),
    )
    violation_columns = audit_df.drop("table_name", "row_count").columns
    return audit_df.withColumn("passed", F.greatest(*violation_columns) == 0)


def _audit_table(table_name: str, df: DataFrame, backends: DataFrame) -> DataFrame:
    """Count one table's constraint violations, pre-aggregating by run and backend before the join."""
    has_null = F.greatest(
        *(
            F.isnull(field.name)
            for field in RUN_TABLE_SCHEMAS[table_name]
            if not field.nullable
        )
    )
    counts = df.groupBy("run_id", "backend").agg(
        F.count("*").alias("rows"), F.count_if(has_null).alias("nulls")
    )
    distinct_keys = (
        df.select("run_id", *NATURAL_KEYS.get(table_name, ()))
        .distinct()
        .agg(F.count("*"))
        .scalar()
    )
    row_count = F.col("rows")
    return counts.join(backends, "run_id", "left").agg(
        F.lit(table_name).alias("table_name"),
        total(row_count).alias("row_count"),
        total("nulls").alias("null_rows"),
        (total(row_count) - distinct_keys).alias("repeated_rows"),
        total(F.when(F.isnull("run"), row_count)).alias("unknown_run_rows"),
        total(F.when(F.col("backend") != F.col("run.backend"), row_count)).alias(
            "wrong_backend_rows"
        ),
    )


def reconcile_totals(tables: RunTables) -> DataFrame:
    """Reconcile each run's totals across its tables, returning the differences and a ``verdict``."""

    def sum_by_run(table_name: str, **values: Column | str) -> DataFrame:
        return (
            tables[table_name]
            .groupBy("run_id")
            .agg(*(total(value).alias(name) for name, value in values.items()))
        )

    runs = tables["etl_runs"]
    for summary in (
        sum_by_run("run_batches", batched="records_in_batch"),
        sum_by_run(
            "run_daily_traffic",
            requests="request_count",
            daily_errors=F.when(is_error(), F.col("request_count")),
        ),
        sum_by_run("run_hourly_errors", hourly_errors="error_request_count"),
        sum_by_run("run_malformed", rejected="total_malformed"),
    ):
        runs = runs.join(summary, "run_id", "left")
    parsed_count = F.col("total_records") - F.col("malformed_records")
    differences = {
        "batch_gap": F.col("batched") - parsed_count,
        "traffic_gap": F.col("requests") - parsed_count,
        "malformed_gap": F.col("rejected") - F.col("malformed_records"),
        "error_gap": F.col("hourly_errors") - F.col("daily_errors"),
    }
    has_mismatch = F.greatest(*(difference != 0 for difference in differences.values()))
    verdict = (
        F.when(has_mismatch, "inconsistent")
        .when(F.isnull("rejected"), "incomplete")
        .otherwise("ok")
    )
    columns = {"parsed_records": parsed_count, **differences, "verdict": verdict}
    return runs.select(
        "run_id", *(value.alias(name) for name, value in columns.items())
    )


def compare_results(tables: RunTables) -> DataFrame:
    """Compare each run's reports by key with a baseline, the earliest run over the same log.

    Runs with equal line counts are assumed to have processed the same log. Missing and extra keys are
    counted by subtraction, which avoids replicating the baseline rows for every compared run.
    """
    report_rows = materialize(_keyed_report_rows(tables))
    report_pairs = materialize(_join_baseline_reports(report_rows, tables["etl_runs"]))
    expected_df = report_rows.toDF("baseline_report", "baseline_key", "expected")
    join_condition = (F.col("baseline.report") == F.col("baseline_report")) & (
        F.col("key") == F.col("baseline_key")
    )
    joined_df = salted_join(report_rows, report_pairs, "report", row_count="size").join(
        expected_df, join_condition, "left"
    )
    matched_count = F.count("expected")
    equal_count = F.count_if(F.col("measures") == F.col("expected"))
    baseline_run_id = F.col("baseline.report.run_id").alias("baseline_run_id")
    return joined_df.groupBy("report.run_id", "report.query_name", baseline_run_id).agg(
        equal_count.alias("equal_rows"),
        (matched_count - equal_count).alias("changed_rows"),
        (F.max("baseline.size") - matched_count).alias("missing_rows"),
        (F.count("*") - matched_count).alias("extra_rows"),
    )


def _keyed_report_rows(tables: RunTables) -> DataFrame:
    """Union and deduplicate all three reports as ``report``, ``key`` and ``measures`` structs."""
    keys = list(dict.fromkeys(key for report in REPORTS for key in report.keys))
    unioned_df = union_reports(
        {report: tables[report.table] for report in REPORTS}, keep=["id", "run_id"]
    )
    keyed_df = unioned_df.select(
        F.struct("run_id", "query_name").alias("report"),
        F.struct(*keys).alias("key"),
        F.struct(*(column for column in COMMON_COLUMNS if column not in keys)).alias(
            "measures"
        ),
        "id",
    )
    return deduplicate_keep_first(keyed_df, ["report", "key"]).drop("id")


def _join_baseline_reports(report_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each non-baseline ``report``, its ``size`` and its ``baseline`` (the earliest per log and report type)."""
    sizes = report_rows.groupBy("report").agg(F.count("*").alias("size"))
    log_key = F.struct("total_records", "malformed_records", "report.query_name").alias(
        "log"
    )
    reports = sizes.join(runs, F.col("report.run_id") == F.col("run_id")).select(
        log_key, "started_at", "report", "size"
    )
    earliest_report = F.min(F.struct("started_at", "report", "size"))
    report_pairs = with_group_totals(
        materialize(reports), "log", {"baseline": earliest_report}
    )
    return report_pairs.where(F.col("report") != F.col("baseline.report")).select(
        "report", "size", "baseline"
    )
