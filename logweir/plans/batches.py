"""Log batching queries and load metadata."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.jobs.run import Run
from logweir.operators import batches
from logweir.operators.batches import AdaptiveBatches, FileBatches, FixedBatches
from logweir.operators.checked_log import CheckedLog, count_lines
from logweir.operators.parsing import match_lines, parse_records
from logweir.session import run_concurrently
from logweir.sources.tables import read_table
from logweir.storage.result_store import ResultStore
from logweir.storage.scratch import materialize, create_scratch_folder

ADAPTIVE_SETTINGS = {
    "default": AdaptiveBatches(),
    "tight": AdaptiveBatches(1024 * 1024, 10_240),
}


def assign_fixed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number records in input order and assign them to batches of 50,000."""
    return FixedBatches().places(CheckedLog(read_table(spark, data_dir, "log_lines")))


def assign_file_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one batch to each file with at least one valid record."""
    return FileBatches.of(
        match_lines(read_table(spark, data_dir, "log_lines")).where("is_record")
    )


def assign_adaptive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch records by estimated memory size and record count, using both the default and tight settings."""
    sized_records = AdaptiveBatches.measure(
        parse_records(read_table(spark, data_dir, "log_lines"))
    )

    def build_batches(setting: str) -> DataFrame:
        return (
            ADAPTIVE_SETTINGS[setting]
            .cut(sized_records)
            .withColumn("setting", F.lit(setting))
        )

    batch_dfs = run_concurrently(
        spark, *(partial(build_batches, setting) for setting in ADAPTIVE_SETTINGS)
    )
    columns = (
        "setting",
        "batch_id",
        "record_count",
        "estimated_bytes",
        "first_file_id",
        "first_line_number",
    )
    return reduce(DataFrame.union, batch_dfs).select(*columns)


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one metadata row per batch and return the batches with running totals for the load."""
    run = Run(ResultStore(create_scratch_folder(spark)))
    strategy = FixedBatches()
    with CheckedLog(read_table(spark, data_dir, "log_lines")) as log:
        progress_df = materialize(strategy.progress(log))
    run.save_batches(
        progress_df.withColumnRenamed("records_in_batch", "record_count"), strategy.size
    )
    return progress_df


def record_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load metrics, save them to ``etl_runs`` and return the saved row."""
    run = Run(ResultStore(create_scratch_folder(spark)))
    strategy = FixedBatches()
    counts = count_lines(read_table(spark, data_dir, "log_lines"))
    run.finish(counts, strategy.count(counts.parsed), strategy.size)
    return run.saved("etl_runs").drop("backend")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the batch count and sizes each batching strategy would produce, to help choose one."""
    strategies = {
        "fixed-size": FixedBatches(),
        "file-per-batch": FileBatches(),
        "adaptive": AdaptiveBatches(),
    }

    def summarize_strategy(name: str) -> DataFrame:
        totals_df = batches.summarize_load(counts, strategies[name].batches(log))
        return totals_df.select(F.lit(name).alias("batch_strategy"), "*")

    with CheckedLog(read_table(spark, data_dir, "log_lines")) as log:
        counts = log.counts
        return reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(summarize_strategy, name) for name in strategies)
            ),
        )
