"""Streaming ingestion of lines and files, with progress tracking and deduplication."""

import logging
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.log_format import REJECTION_REASONS
from logweir.functions.numbers import total
from logweir.operators.log_quality import fill_missing_labels
from logweir.operators.reports import sum_columns
from logweir.schemas import RECORD_SCHEMA, RECORD_FIELDS
from logweir.session import run_concurrently, create_literal_df
from logweir.storage.files import SharedPath
from logweir.storage.table import Table
from logweir.storage.warehouse import Warehouse
from logweir.streaming.job import (
    LINES_INPUT,
    RECORDS_INPUT,
    UPLOADS_INPUT,
    StreamJob,
    get_commit_name,
    compute_running_totals,
)

logger = logging.getLogger(__name__)

OUTCOMES = ("parsed", *REJECTION_REASONS)

_PROGRESS_SCHEMA = "delivery bigint, total_parsed bigint, total_malformed bigint, records_per_second double, line_counts array<bigint>"


class LineIngest(StreamJob):
    """Writes records to the record store and malformed lines to the quarantine, each exactly once.

    Each micro-batch is parsed once and its records are written once, after which a row is appended to ``progress``.
    That row's ``line_counts`` holds the running total for each entry in ``OUTCOMES``.
    """

    input = LINES_INPUT
    output_mode = "append"
    # Concurrent writers let a task keep one file open per date partition instead of sorting its records first.
    settings = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

    def __init__(self, folder: SharedPath):
        warehouse = Warehouse(folder)
        super().__init__(folder, warehouse.record_store(names_kept=1))
        self.quarantine = warehouse.quarantine
        self.progress = Table(folder / "progress", _PROGRESS_SCHEMA, names_kept=1)

    def store(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        start_time = time.monotonic()
        commit_name = get_commit_name(micro_batch_id)
        with self.sink.appending_records(micro_batch_df, commit_name) as (
            total_lines,
            malformed_df,
        ):
            rejected_counts, _ = run_concurrently(
                micro_batch_df.sparkSession,
                lambda: dict(malformed_df.groupBy("reason").count().collect()),
                lambda: self.quarantine.append(malformed_df, commit_name),
            )
        counts = [
            total_lines - sum(rejected_counts.values()),
            *(rejected_counts.get(reason, 0) for reason in REJECTION_REASONS),
        ]
        self._note_progress(
            micro_batch_id, counts, counts[0] / (time.monotonic() - start_time)
        )

    def result(self) -> DataFrame:
        """Return the stored record count, total bytes transferred and quarantined line count for each file."""
        stored_df = self.sink.read().select("file_id", "bytes_transferred")
        rejected_df = self.quarantine.read().select("file_id", "reason")
        grouped_by_file = stored_df.unionByName(
            rejected_df, allowMissingColumns=True
        ).groupBy("file_id")
        return grouped_by_file.agg(
            F.count("bytes_transferred").alias("stored_records"),
            total("bytes_transferred").alias("stored_bytes"),
            F.count("reason").alias("quarantined_lines"),
        )

    def outcomes(self) -> DataFrame:
        """Return one row per outcome with its cumulative count and its share of all lines."""
        counts_by_outcome = F.map_from_arrays(F.lit(list(OUTCOMES)), "line_counts")
        latest_df = _latest(self.progress.read()).select(
            F.explode(counts_by_outcome).alias("outcome", "line_count")
        )
        share = F.zeroifnull(F.try_divide("line_count", "all_lines")).alias(
            "line_share"
        )
        return fill_missing_labels(latest_df, "outcome", OUTCOMES).select(
            "outcome", "line_count", share
        )

    def _note_progress(
        self, micro_batch_id: int, counts: list[int], records_per_second: float
    ) -> None:
        if previous_row := _latest(
            self.progress.read().where(F.col("delivery") < micro_batch_id)
        ).first():
            counts = [
                previous + delta
                for previous, delta in zip(previous_row.line_counts, counts)
            ]
        progress = (micro_batch_id, counts[0], sum(counts[1:]), records_per_second)
        logger.info(
            "delivery %d: %d parsed and %d malformed so far, %.0f records/s", *progress
        )
        progress_df = create_literal_df(
            self.folder.spark, [(*progress, counts)], self.progress.schema
        )
        self.progress.append(progress_df, get_commit_name(micro_batch_id))
        self.progress.compact_if_fragmented()


def _latest(progress_df: DataFrame) -> DataFrame:
    return progress_df.orderBy(F.desc("delivery")).limit(1)


class FileIngest(LineIngest):
    """Ingests whole files, deduplicating by content so that a file resent under any name is loaded only once."""

    input = UPLOADS_INPUT
    skips_copies = True

    def result(self) -> DataFrame:
        """Return the lowest file ID, file count, state and ingestion totals for each group of duplicate files."""
        file_stats_df = super().result()
        files_df = self.ledger.table.read().join(file_stats_df, "file_id", "left")
        groups_df = files_df.groupBy("content", "file_state").agg(
            F.min("file_id").alias("upload_id"),
            F.count("*").alias("delivered_files"),
            *sum_columns(*file_stats_df.columns[1:]),
        )
        return groups_df.select(
            "upload_id", "delivered_files", "file_state", *file_stats_df.columns[1:]
        )


class DistinctRecords(StreamJob):
    """Emits each distinct record once, regardless of how often or how late its duplicates arrive."""

    input = RECORDS_INPUT

    def __init__(self, folder: SharedPath):
        super().__init__(
            folder, Table(folder / "distinct_records", RECORD_SCHEMA, names_kept=1)
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return compute_running_totals(stream_df, RECORD_FIELDS).where("is_new")

    def store(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        self.sink.append(micro_batch_df, get_commit_name(micro_batch_id))
