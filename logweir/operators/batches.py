"""Strategies for splitting a log's records, in input order, into batches numbered from 1.

Batches are computed from the line index of a parsed log and represented as *spans*: the range of
lines that a batch covers within one block of a file. Full records are assigned to batches by joining to the
spans, which avoids a sort, and also a shuffle as long as the spans are small enough to broadcast.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import rate, divide_and_round, total, integer_divide
from logweir.operators.checked_log import LineCounts, ParsedLog
from logweir.operators.greedy_cuts import greedy_batches, pack_sizes
from logweir.operators.line_blocks import BLOCK, with_line_block
from logweir.operators.ordering import SUM, with_preceding_aggregates
from logweir.operators.skew import salted_join
from logweir.storage.scratch import materialize

DEFAULT_BATCH_SIZE = 50_000

# Sentinel batch sizes that select one batch per file.
FILE_BATCH_SIZES = (0, -1)

# Estimated memory overhead per record, in addition to the length of its host and path.
RECORD_OVERHEAD_BYTES = 64

_BATCHES_PER_TASK = 1_000_000


class BatchStrategy(Protocol):
    """Interface for determining batch boundaries."""

    @property
    def configured_size(self) -> int:
        """The batch size that is saved with a run."""

    def surely_complete(self, record_count: int) -> int:
        """Return a lower bound on the number of complete batches in the first ``record_count`` records."""

    def batches(self, log: ParsedLog) -> DataFrame:
        """Return one row per batch, with at least ``batch_id``, ``first_record_number`` and ``record_count``."""

    def spans(self, log: ParsedLog) -> DataFrame:
        """Return one row per batch and block. See ``LineIndex.spans``."""


@dataclass(frozen=True)
class FixedBatches:
    """Batches of ``size`` records that can cross file boundaries. Only the last batch may be smaller."""

    size: int = DEFAULT_BATCH_SIZE

    def __post_init__(self):
        if self.size < 1:
            raise ValueError(f"the batch size must be at least 1, not {self.size}")

    @property
    def configured_size(self) -> int:
        return self.size

    def surely_complete(self, record_count: int) -> int:
        return record_count // self.size

    def count(self, record_count: int) -> int:
        return -(-record_count // self.size)

    def batches(self, log: ParsedLog) -> DataFrame:
        record_count = log.counts.parsed
        batch_count = self.count(log.counts.parsed)
        index = F.col("id")
        return log.lines.sparkSession.range(
            0, batch_count, numPartitions=batch_count // _BATCHES_PER_TASK + 1
        ).select(
            (index + 1).alias("batch_id"),
            (index * self.size + 1).alias("first_record_number"),
            F.least(F.lit(self.size), record_count - index * self.size).alias(
                "record_count"
            ),
        )

    def spans(self, log: ParsedLog) -> DataFrame:
        bucket_id = F.col("stretch")
        batch_columns = {
            "batch_id": bucket_id + 1,
            "first_record_number": bucket_id * self.size + 1,
            "record_count": F.lit(self.size),
        }
        return log.index.spans(
            _assign_block_buckets(log, self.size).withColumns(batch_columns)
        )

    def places(self, log: ParsedLog) -> DataFrame:
        """Return the record number and batch ID of every record."""
        batch_id = integer_divide(F.col("record_number") - 1, self.size) + 1
        return log.index.record_numbers().withColumn("batch_id", batch_id)

    def progress(self, log: ParsedLog) -> DataFrame:
        """Return each batch with the load's running totals as of the start of the next batch."""
        spans = materialize(self.spans(log))
        batch_id = F.col("batch_id")
        batches = spans.groupBy(batch_id).agg(
            F.sum("record_count").alias("size"), F.max("file_id").alias("last_file_id")
        )
        malformed_totals = spans.groupBy((batch_id - 1).alias("batch_id")).agg(
            F.min("malformed_before").alias("so_far")
        )
        return batches.join(malformed_totals, "batch_id", "left").select(
            batch_id,
            F.lit(self.size).alias("batch_size_config"),
            F.col("size").alias("records_in_batch"),
            ((batch_id - 1) * self.size + F.col("size")).alias("total_parsed"),
            F.coalesce("so_far", F.lit(log.counts.malformed)).alias("total_malformed"),
            "last_file_id",
        )


@dataclass(frozen=True)
class FileBatches:
    """One batch per file that contains at least one record."""

    configured_size: int = -1

    def surely_complete(self, record_count: int) -> int:
        return 0

    def batches(self, log: ParsedLog) -> DataFrame:
        return self.of(log.index.record_numbers())

    def spans(self, log: ParsedLog) -> DataFrame:
        return log.index.spans(
            salted_join(log.index.blocks, self.batches(log), "file_id")
        )

    @staticmethod
    def of(records: DataFrame) -> DataFrame:
        """Compute per-file batches for any DataFrame with ``file_id`` and ``line_number`` columns."""
        file_stats = records.groupBy("file_id").agg(
            F.lit(1).alias("one"),
            F.count("*").alias("record_count"),
            F.min("line_number").alias("first_line_number"),
            F.max("line_number").alias("last_line_number"),
        )
        prefix_sums = {"files_before": "one", "records_before": "record_count"}
        return with_preceding_aggregates(
            file_stats, ["file_id"], SUM, prefix_sums
        ).select(
            (F.col("files_before") + 1).alias("batch_id"),
            "file_id",
            "record_count",
            (F.col("records_before") + 1).alias("first_record_number"),
            "first_line_number",
            "last_line_number",
        )


@dataclass(frozen=True)
class AdaptiveBatches:
    """Batches that end with the record that brings them to ``max_bytes`` of estimated memory or ``max_records``."""

    max_bytes: int = 50 * 1024 * 1024
    max_records: int = 200_000

    def __post_init__(self):
        if min(self.max_bytes, self.max_records) < 1:
            raise ValueError("max_bytes and max_records must be at least 1")

    @property
    def configured_size(self) -> int:
        return self.max_records

    @property
    def _longest(self) -> int:
        return min(self.max_records, -(-self.max_bytes // RECORD_OVERHEAD_BYTES))

    def surely_complete(self, record_count: int) -> int:
        return record_count // self._longest

    def batches(self, log: ParsedLog) -> DataFrame:
        return self.cut(self.measure(log.records()))

    def spans(self, log: ParsedLog) -> DataFrame:
        # The bucket size equals the maximum batch length, so each batch overlaps at most two buckets.
        bucket_ids = _explode_bucket_ids(
            F.col("first_record_number") - 1, F.col("record_count"), self._longest
        )
        batches = self.batches(log).withColumn("stretch", bucket_ids)
        overlaps = _assign_block_buckets(log, self._longest).join(batches, "stretch")
        return log.index.spans(overlaps.drop("stretch").distinct())

    @staticmethod
    def measure(records: DataFrame) -> DataFrame:
        """Estimate the size of each record. The result can be reused with any batch limits."""
        size = F.length("resource_path") + F.length("host") + RECORD_OVERHEAD_BYTES
        return pack_sizes(records.withColumn("size", size))

    def cut(self, record_sizes: DataFrame) -> DataFrame:
        return greedy_batches(record_sizes, self.max_bytes, self._longest)


def batching_for(batch_size: int) -> BatchStrategy:
    """Return the batching strategy for a configured batch size."""
    return (
        FileBatches(batch_size)
        if batch_size in FILE_BATCH_SIZES
        else FixedBatches(batch_size)
    )


def _explode_bucket_ids(
    records_before: Column, record_count: Column, bucket_size: int
) -> Column:
    """Explode a record range into the zero-based IDs of the buckets of ``bucket_size`` records that it overlaps."""
    last_index = records_before + record_count - 1
    return F.explode(
        F.sequence(
            integer_divide(records_before, bucket_size),
            integer_divide(last_index, bucket_size),
        )
    )


def _assign_block_buckets(log: ParsedLog, bucket_size: int) -> DataFrame:
    return log.index.blocks.withColumn(
        "stretch",
        _explode_bucket_ids(
            F.col("records_before"), F.col("block_records"), bucket_size
        ),
    )


def batch_sizes(spans: DataFrame) -> DataFrame:
    """Return the ``record_count`` of each batch."""
    return spans.groupBy("batch_id").agg(F.sum("record_count").alias("record_count"))


def with_span_column(
    records: DataFrame, spans: DataFrame, column: str, how: str = "inner"
) -> DataFrame:
    """Range-join records to their spans and add the span's ``column``. Use ``how="left"`` to keep unmatched records."""
    bounds = spans.select(*BLOCK, "first_line", "last_line", column).toDF(
        "_file", "_block", "_first", "_last", column
    )
    same_block = (F.col("file_id") == F.col("_file")) & (
        F.col("line_block") == F.col("_block")
    )
    in_span = F.col("line_number").between(F.col("_first"), F.col("_last"))
    return (
        with_line_block(records)
        .join(bounds, same_block & in_span, how)
        .select(*records.columns, column)
    )


def with_batch_id(records: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the records covered by ``spans``, with their ``batch_id`` added."""
    return with_span_column(records, spans, "batch_id")


def skip_completed_batches(df: DataFrame, completed_batches: int) -> DataFrame:
    """Filter out the records or spans of the first ``completed_batches`` batches, without renumbering the rest."""
    return df.where(F.col("batch_id") > completed_batches)


def average_batch_size(record_count: Column, batch_count: Column) -> Column:
    """Return records per batch as saved with a run: rounded half-even to four places, then half-up to two."""
    return divide_and_round(record_count, batch_count, 4).cast("decimal(12,2)")


def summarize_load(counts: LineCounts, batches: DataFrame) -> DataFrame:
    """Return a single row of parsing and batching statistics for a log."""
    parsed, malformed = (F.lit(count).cast("long") for count in counts)
    return batches.agg(
        (parsed + malformed).alias("total_lines"),
        parsed.alias("parsed_ok"),
        malformed.alias("malformed"),
        rate(parsed, parsed + malformed).alias("parse_rate"),
        F.count("*").alias("total_batches"),
        average_batch_size(total("record_count"), F.count("*")).alias("avg_batch_size"),
        F.min("record_count").alias("smallest_batch"),
        F.max("record_count").alias("largest_batch"),
    )
