"""Order and format the saved reports of completed runs for display."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.display import byte_text, count_text, hour_text, percent_text
from logweir.functions.numbers import divide_and_round
from logweir.operators.ordering import SortOrder, with_group_row_number
from logweir.operators.run_history import (
    RunTables,
    find_runs,
    deduplicate_keep_first,
    latest_run,
    filter_completed_runs,
    with_report_totals,
)

# Spark's JSON parser coerces numbers to strings and ignores trailing text, so validate the format first.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_ITEM = f"{_JSON_SPACE}{_JSON_STRING}{_JSON_SPACE}"
_JSON_STRINGS = rf"\A{_JSON_SPACE}\[{_JSON_ITEM}(?:,{_JSON_ITEM})*+\]{_JSON_SPACE}\z"


def _with_position(
    rows: DataFrame, runs: DataFrame, sort_order: SortOrder, **run_totals: str
) -> DataFrame:
    completed_df = filter_completed_runs(rows.drop("backend", "query_name"), runs)
    totals = {name: F.col(column) for name, column in run_totals.items()}
    numbered_df = with_group_row_number(
        completed_df, ["run_id"], [*sort_order, "id"], "position", totals
    )
    return numbered_df.withColumn("position", F.col("position").cast("int"))


def daily_traffic(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Format saved daily traffic and add each run's totals."""
    sort_order = ["log_date", "status_code"]
    return _with_position(
        rows, runs, sort_order, run_requests="request_count", run_bytes="total_bytes"
    ).select(
        "id",
        "run_id",
        "position",
        "log_date",
        F.col("status_code").cast("int"),
        count_text(F.col("request_count")).alias("requests_text"),
        byte_text(F.col("total_bytes")).alias("bytes_text"),
        "run_requests",
        byte_text(F.col("run_bytes")).alias("run_bytes_text"),
    )


def top_resources(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Format saved top resources and add their rank."""
    return _with_position(
        rows, runs, [F.desc("request_count"), "resource_path"]
    ).select(
        "id",
        "run_id",
        "position",
        "resource_path",
        count_text(F.col("request_count")).alias("requests_text"),
        byte_text(F.col("total_bytes")).alias("bytes_text"),
        count_text(F.col("distinct_host_count")).alias("hosts_text"),
    )


def hourly_errors(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Format saved hourly errors and add each run's error rate over its reported hours."""
    totals = {
        "run_errors": "error_request_count",
        "run_requests": "total_request_count",
    }
    return _with_position(rows, runs, ["log_date", "log_hour"], **totals).select(
        "id",
        "run_id",
        "position",
        "log_date",
        hour_text(F.col("log_hour")).alias("hour_text"),
        count_text(F.col("error_request_count")).alias("errors_text"),
        count_text(F.col("total_request_count")).alias("requests_text"),
        count_text(F.col("distinct_error_hosts")).alias("hosts_text"),
        percent_text(F.col("error_rate")).alias("rate_text"),
        percent_text(
            divide_and_round(F.col("run_errors"), F.col("run_requests"), 4)
        ).alias("run_rate_text"),
    )


def malformed(
    rows: DataFrame, runs: DataFrame, max_samples: int = 3, max_sample_length: int = 80
) -> DataFrame:
    """Format saved malformed-line summaries, summing rare reasons into ``other_count`` and truncating samples."""
    rare_reason_columns = (
        "missing_brackets_count",
        "missing_quotes_count",
        "bad_bytes_count",
        "unknown_count",
    )
    samples_json = F.col("sample_lines")
    sample_lines = F.from_json(
        F.when(samples_json.rlike(_JSON_STRINGS), samples_json).otherwise("[]"),
        "array<string>",
    )
    summaries = deduplicate_keep_first(rows, ["run_id"]).join(
        runs, "run_id", "left_semi"
    )
    return summaries.select(
        "run_id",
        "total_malformed",
        "empty_line_count",
        "bad_timestamp_count",
        "bad_status_count",
        "truncated_count",
        sum(map(F.col, rare_reason_columns)).alias("other_count"),
        F.transform(
            F.slice(sample_lines, 1, max_samples),
            lambda line: line.substr(1, max_sample_length),
        ).alias("samples"),
    )


def build_run_report(
    tables: RunTables, run_id: str | None = None, backend: str | None = None
) -> dict[str, DataFrame]:
    """Return one run's report sections by title: metadata, malformed-line summary and three sorted reports.

    Uses the latest run that matches the optional ``run_id`` and ``backend`` filters.
    """
    selected_run = latest_run(find_runs(tables["etl_runs"], run_id, backend)).first()
    if selected_run is None:
        raise LookupError(
            f"there is no finished run{f' for {run_id or backend}' if run_id or backend else ''}"
        )
    run_tables = {
        name: find_runs(df, selected_run.run_id) for name, df in tables.items()
    }
    run_df = run_tables["etl_runs"]
    return {
        "Run": with_report_totals(run_df, run_tables),
        "Malformed lines": malformed(run_tables["run_malformed"], run_df),
        "Daily traffic": daily_traffic(run_tables["run_daily_traffic"], run_df).orderBy(
            "position"
        ),
        "Top resources": top_resources(run_tables["run_top_resources"], run_df).orderBy(
            "position"
        ),
        "Hourly errors": hourly_errors(run_tables["run_hourly_errors"], run_df).orderBy(
            "position"
        ),
    }
