"""Read plain and gzip log files as numbered lines.

Files are decoded as Latin-1, with LF, CRLF and a lone CR all treated as line endings. Files named ``*.gz``
are read as gzip. A gzip file that cannot be fully decompressed is marked corrupt and yields no lines.

Gzip is not splittable, so files are decompressed once into a scratch table of small chunks of lines.
All later passes read that table, which partitions evenly regardless of skew in file sizes.
"""

import io
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from logweir.functions.log_format import is_record
from logweir.operators.ordering import SUM, with_preceding_aggregates
from logweir.operators.skew import salted_join, with_group_totals
from logweir.sources.unpacking import CHUNK_SCHEMA, unpack_ranges
from logweir.storage.scratch import materialize

logger = logging.getLogger(__name__)

_CHUNKS_PER_SALT = 1000
_MAX_BROADCAST_RANGES = 2_000_000


@dataclass(frozen=True)
class LogFiles:
    """Decompressed log files. ``pieces`` holds chunks of whole lines; ``ranges`` has one row per byte range read."""

    pieces: DataFrame
    ranges: DataFrame

    def lines(self) -> DataFrame:
        """Return ``file_id``, ``file_name``, ``line_number`` (1-based within each file) and ``raw_line``."""
        return _split_into_lines(self.pieces).select(
            "file_id", "file_name", "line_number", "raw_line"
        )

    def positioned_lines(self) -> DataFrame:
        """Return the lines with their global ``input_position`` across all files."""
        offsets_df = with_preceding_aggregates(
            self.files().drop("digest"),
            ["file_id"],
            SUM,
            {"lines_before": "line_count"},
        )
        chunks_df = self._pieces_of(
            materialize(offsets_df.select("file_id", "lines_before", "pieces"))
        )
        position = (F.col("lines_before") + F.col("line_number")).alias(
            "input_position"
        )
        return _split_into_lines(chunks_df).select(
            "file_id", "line_number", "file_name", position, "raw_line"
        )

    def lines_of(self, files_df: DataFrame) -> DataFrame:
        """Return the lines of the files in ``files_df``, a subset of ``files()``."""
        return LogFiles(
            self._pieces_of(files_df.select("file_id", "pieces")), self.ranges
        ).lines()

    def files(self) -> DataFrame:
        """Return each file's ``line_count``, chunk count (``pieces``), content ``digest`` and ``file_state``."""
        digests = F.sort_array(F.collect_list(F.struct("range_start", "digest")))[
            "digest"
        ]
        line_count = F.sum("line_count")
        return self.ranges.groupBy("file_id", "file_name").agg(
            F.when(F.bool_or("corrupt"), "corrupt")
            .when(line_count == 0, "empty")
            .otherwise("ok")
            .alias("file_state"),
            line_count.alias("line_count"),
            F.sum("pieces").alias("pieces"),
            F.sha2(F.array_join(digests, ""), 256).alias("digest"),
        )

    def name_corrupt_files(self) -> "LogFiles":
        """Log a warning for each corrupt file, fetching the names to the driver one partition at a time."""
        corrupt_df = (
            self.ranges.where("corrupt")
            .select("file_id", "file_name")
            .hint("rebalance")
        )
        for file_id, file_name in corrupt_df.sortWithinPartitions(
            "file_id"
        ).toLocalIterator():
            logger.warning(
                "file %d, %s, is corrupt and gives no lines", file_id, file_name
            )
        return self

    def _pieces_of(self, files_df: DataFrame) -> DataFrame:
        return salted_join(
            self.pieces,
            files_df,
            "file_id",
            row_count="pieces",
            rows_per_salt=_CHUNKS_PER_SALT,
        )


def unpack_uploads(uploads: DataFrame) -> LogFiles:
    """Read files from an uploads table (``upload_id``, ``file_name``, ``file_bytes``). The ID defines file order."""
    files_df = uploads.withColumnRenamed("upload_id", "file_id")
    return read_file_ranges(
        files_df, F.col("file_bytes"), io.BytesIO, F.lit(0), F.length("file_bytes")
    )


def read_file_ranges(
    files_df: DataFrame,
    source: Column,
    open_source: Callable[..., BinaryIO],
    start: Column,
    end: Column,
) -> LogFiles:
    """Read the lines that begin in the byte range ``[start, end)`` of each row's ``source``, in a single job.

    ``files_df`` needs ``file_id`` and ``file_name``. Ranges must cover each file, and a gzip file must be one range.
    """
    input_df = files_df.select(
        "file_id", "file_name", source, start.cast("long"), end.cast("long")
    )
    is_summary_row = F.isnull("text")
    observation = Observation()
    needs_correction = F.col("corrupt") | (F.col("range_start") > 0)
    unpacked_df = input_df.mapInArrow(partial(unpack_ranges, open_source), CHUNK_SCHEMA)
    materialized_df = materialize(
        unpacked_df.observe(
            observation, F.count_if(is_summary_row & needs_correction).alias("ranges")
        )
    )
    ranges_df = materialized_df.where(F.isnotnull("digest")).drop("text", "first_line")
    chunks_df = materialized_df.where(~is_summary_row).select(
        "file_id", "file_name", "range_start", "first_line", "text"
    )
    if not observation.get["ranges"]:
        return LogFiles(chunks_df, ranges_df)

    # Line offsets and corrupt files are only known once every range has been read.
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("range_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = ranges_df.withColumn(
        "shift", F.sum("line_count").over(preceding_window)
    )
    corrections_df = offsets_df.where(needs_correction).select(
        "file_id", "range_start", "corrupt", "shift"
    )
    if observation.get["ranges"] <= _MAX_BROADCAST_RANGES:
        corrections_df = F.broadcast(corrections_df)
    valid_df = chunks_df.join(corrections_df, ["file_id", "range_start"], "left").where(
        ~F.col("corrupt").eqNullSafe(True)
    )
    renumbered_df = valid_df.withColumn(
        "first_line", F.col("first_line") + F.zeroifnull("shift")
    )
    return LogFiles(renumbered_df.select(*chunks_df.columns), ranges_df)


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Return each upload's state (ok, empty or corrupt), size, counts, and the earlier upload it duplicates, if any."""
    log_files = unpack_uploads(uploads)
    record_counts_df = (
        log_files.lines()
        .groupBy("file_id")
        .agg(F.count_if(is_record(F.col("raw_line"))).alias("records"))
    )
    sizes_df = uploads.select(
        F.col("upload_id").alias("file_id"),
        F.length("file_bytes").cast("long").alias("size_bytes"),
    )
    files_df = (
        log_files.files()
        .join(sizes_df, "file_id")
        .join(record_counts_df, "file_id", "left")
    )
    is_ok = F.col("file_state") == "ok"
    file_id = F.col("file_id")
    with_original_df = with_group_totals(
        materialize(files_df), "digest", {"original": F.min(F.when(is_ok, file_id))}
    )
    return with_original_df.select(
        file_id.alias("upload_id"),
        "file_name",
        "size_bytes",
        "file_state",
        "line_count",
        F.zeroifnull("records").alias("record_count"),
        F.when(is_ok & (F.col("original") < file_id), F.col("original")).alias(
            "copy_of"
        ),
    )


def _split_into_lines(chunks_df: DataFrame) -> DataFrame:
    lines_df = chunks_df.select(
        *chunks_df.drop("text").columns,
        F.posexplode(F.split("text", "\n")).alias("index", "raw_line"),
    )
    return lines_df.withColumn("line_number", F.col("first_line") + F.col("index"))
