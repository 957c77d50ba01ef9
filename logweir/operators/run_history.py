"""Run lookups, listings and timing statistics over the run tables."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import to_decimal, total
from logweir.operators.batches import FILE_BATCH_SIZES
from logweir.operators.ordering import with_global_row_number, with_group_row_number
from logweir.operators.skew import salted_join
from logweir.session import create_literal_df
from logweir.storage.scratch import materialize

logger = logging.getLogger(__name__)

RunTables = Mapping[str, DataFrame]

# Maximum run ids for predicate pushdown, which lets scans skip the files and row groups of other runs.
_MAX_PUSHDOWN_RUN_IDS = 1000


def newest_first() -> list[Column]:
    """Return a descending sort order by start time, breaking same-second ties by descending run id."""
    return [F.desc("started_at"), F.desc("run_id")]


def filter_completed_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the rows of completed runs. ``etl_runs`` is written last, so an interrupted run has no row there."""
    return salted_join(df, runs.select("run_id"), "run_id", "left_semi")


def deduplicate_keep_first(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest id."""
    value_columns = df.drop(*keys).columns
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*value_columns), "id").alias("row"))
        .select(*keys, "row.*")
    )


def find_runs(
    runs: DataFrame, run_id: str | None = None, backend: str | None = None
) -> DataFrame:
    """Filter runs by id and backend, returning all runs if neither is given."""
    for column, value in (("run_id", run_id), ("backend", backend)):
        if value is not None:
            runs = runs.where(F.col(column) == value)
    return runs


def latest_run(runs: DataFrame) -> DataFrame:
    """Return the latest run, or an empty DataFrame if there are no runs."""
    return runs.orderBy(*newest_first()).limit(1)


def latest_run_per_backend(runs: DataFrame) -> DataFrame:
    """Return the latest run for each backend. Backend names are compared exactly."""
    latest_row = F.max_by(
        F.struct(*runs.drop("backend").columns), F.struct("started_at", "run_id")
    )
    return (
        runs.groupBy("backend").agg(latest_row.alias("run")).select("backend", "run.*")
    )


def list_runs(runs: DataFrame) -> DataFrame:
    """List all runs, newest first, with global and per-backend row numbers."""
    summaries = runs.select(
        "run_id", "backend", "started_at", "total_records", "runtime_seconds"
    )
    numbered_df = with_global_row_number(summaries, newest_first(), "position")
    return with_group_row_number(
        numbered_df, ["backend"], ["position"], "backend_position"
    ).orderBy("position")


def compare_latest_runs(runs: DataFrame, backends: Sequence[str]) -> DataFrame:
    """Return the latest run for each of ``backends``, in the given order. Warn about backends with no runs."""
    names = list(dict.fromkeys(backends))
    requested_backends = create_literal_df(
        runs.sparkSession,
        list(enumerate(names, start=1)),
        "position int, backend string",
    )
    latest_runs = materialize(
        latest_run_per_backend(runs.where(F.col("backend").isin(names)))
    )
    found_backends = {row.backend for row in latest_runs.select("backend").collect()}
    for name in names:
        if name not in found_backends:
            logger.warning("back end %r has no runs", name)
    measures = (
        "run_id",
        "total_records",
        "num_batches",
        "avg_batch_size",
        "runtime_seconds",
        "malformed_records",
    )
    joined_df = requested_backends.join(latest_runs, "backend", "left")
    return joined_df.select(
        "backend", "position", F.isnotnull("run_id").alias("found"), *measures
    ).orderBy("position")


def batch_strategy() -> Column:
    """Infer a run's batching strategy from its ``batch_size``."""
    return F.when(
        F.col("batch_size").isin(*FILE_BATCH_SIZES), "file-per-batch"
    ).otherwise("fixed-size")


def with_report_totals(runs: DataFrame, tables: RunTables) -> DataFrame:
    """Add each run's batch strategy and the totals of its saved reports."""

    def aggregate_by_run(table_name: str, **aggregates: Column) -> DataFrame:
        return (
            tables[table_name]
            .groupBy("run_id")
            .agg(*(value.alias(name) for name, value in aggregates.items()))
        )

    top_resource = F.min(F.struct(F.bitwise_not("request_count"), "resource_path"))[
        "resource_path"
    ]
    errors = F.sum("error_request_count")
    requests = F.sum("total_request_count")
    error_percent = F.when(requests > 0, 100.0 * errors / requests)
    summaries = (
        aggregate_by_run(
            "run_daily_traffic",
            total_requests=F.sum("request_count"),
            total_bytes=F.sum("total_bytes"),
        ),
        aggregate_by_run("run_top_resources", top_resource=top_resource),
        aggregate_by_run(
            "run_hourly_errors", total_errors=errors, error_percent=error_percent
        ),
        aggregate_by_run(
            "run_malformed", total_malformed=F.min_by("total_malformed", "id")
        ),
    )
    report = runs.withColumn("batch_strategy", batch_strategy())
    for summary in summaries:
        report = report.join(summary, "run_id", "left")
    zero_fill_columns = (
        "total_requests",
        "total_bytes",
        "total_errors",
        "error_percent",
    )
    return report.withColumns(
        {column: F.zeroifnull(column) for column in zero_fill_columns}
    )


def latest_runs_report(tables: RunTables) -> DataFrame:
    """Return the latest run for each backend with its report totals, flagging the latest run overall."""
    latest_runs = latest_run_per_backend(tables["etl_runs"])
    run_ids = [
        row.run_id
        for row in latest_runs.orderBy(*newest_first())
        .limit(_MAX_PUSHDOWN_RUN_IDS + 1)
        .collect()
    ]
    if len(run_ids) <= _MAX_PUSHDOWN_RUN_IDS:
        tables = {
            name: df.where(F.col("run_id").isin(run_ids)) for name, df in tables.items()
        }
        latest_runs = latest_run_per_backend(tables["etl_runs"])
    report = with_report_totals(latest_runs, tables)
    run_columns = ("started_at", "runtime_seconds", "total_records", "num_batches")
    is_newest = F.col("run_id").isin(run_ids[:1]).alias("is_newest")
    return report.select(
        "backend",
        "run_id",
        is_newest,
        *run_columns,
        *report.drop(*latest_runs.columns).columns,
    )


def _with_batch_timing(batches: DataFrame) -> DataFrame:
    """Deduplicate batches and add duration (``micros``) and exact throughput (``speed``), null unless duration > 0."""
    elapsed = F.timestamp_diff("MICROSECOND", "started_at", "completed_at")
    micros = F.when(elapsed > 0, elapsed).alias("micros")
    deduped_df = deduplicate_keep_first(
        batches.select("run_id", "batch_id", "id", "records_in_batch", micros),
        ["run_id", "batch_id"],
    )
    return deduped_df.withColumn(
        "speed",
        to_decimal(F.col("records_in_batch").cast("long") * 1_000_000)
        / to_decimal(F.col("micros")),
    )


def batch_statistics(batches: DataFrame) -> DataFrame:
    """Return each batch's record count, wall time and throughput. The last two are 0 for untimed batches."""
    return _with_batch_timing(batches).select(
        "run_id",
        "batch_id",
        "records_in_batch",
        F.zeroifnull(F.col("micros") / 1e6).alias("wall_seconds"),
        F.zeroifnull(F.bround("speed", 2).cast("double")).alias("records_per_second"),
    )


def batch_timing_summary(batches: DataFrame) -> DataFrame:
    """Return each run's timed batch count, total wall time, peak throughput and slowest batch."""
    slowest_batch_id = F.min(
        F.when(F.isnotnull("speed"), F.struct("speed", "batch_id"))
    )["batch_id"]
    by_run = _with_batch_timing(batches).groupBy("run_id")
    return by_run.agg(
        F.count("micros").alias("timed_batches"),
        (total("micros") / 1e6).alias("total_wall_seconds"),
        F.zeroifnull(F.bround(F.max("speed"), 2).cast("double")).alias(
            "peak_records_per_second"
        ),
        F.zeroifnull(slowest_batch_id).alias("slowest_batch_id"),
    )


def backend_benchmark(runs: DataFrame) -> DataFrame:
    """Return the run count, exact median runtime and throughput per backend and batch size.

    The median is computed from row numbers because Spark's built-in median holds a whole group in memory.
    """
    group_keys = ["backend", "batch_size"]
    runtime = F.col("runtime_seconds")
    is_timed = runtime > 0
    ranked_df = with_group_row_number(
        runs.select(*group_keys, "run_id", runtime, "total_records"),
        group_keys,
        [runtime.desc(), "run_id"],
        "place",
        {"timed_runs": is_timed.cast("long")},
    )
    is_median_row = is_timed & (2 * F.col("place") - F.col("timed_runs")).between(0, 2)
    total_records = F.sum(F.when(is_timed, to_decimal(F.col("total_records")))).cast(
        "double"
    )
    total_seconds = F.sum(F.when(is_timed, runtime)).cast("double")
    return ranked_df.groupBy(*group_keys).agg(
        F.count("*").alias("run_count"),
        F.count_if(is_timed).alias("timed_runs"),
        F.avg(F.when(is_median_row, runtime)).cast("double").alias("median_seconds"),
        (total_records / total_seconds).alias("records_per_second"),
    )
