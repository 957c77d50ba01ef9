"""Input sources for a run: a table of lines, a table of uploads or a list of files.

Each source can be fingerprinted without parsing its text and read in consecutive segments, which lets a run
checkpoint its progress and resume later.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.functions.numbers import total, integer_divide
from logweir.operators.line_blocks import BLOCK, with_line_block
from logweir.operators.ordering import SUM, with_preceding_aggregates
from logweir.operators.parsing import INPUT_ORDER
from logweir.sources.log_files import unpack_uploads
from logweir.sources.log_paths import get_file_metadata, read_files

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# Estimated bytes per line in plain and gzip files, used only for sizing.
_PLAIN_LINE_BYTES, _PACKED_LINE_BYTES = 100, 10


class Position(NamedTuple):
    """The input position immediately after a line."""

    file_id: int
    line_number: int

    def lies_ahead(self) -> Column:
        """Return a predicate for rows after this position. It can be pushed down to skip files and row groups."""
        is_later_in_file = (F.col("file_id") == self.file_id) & (
            F.col("line_number") > self.line_number
        )
        return (F.col("file_id") > self.file_id) | is_later_in_file


START = Position(_LOWEST, _LOWEST)
END = Position(_HIGHEST, _HIGHEST)


def between(rows: DataFrame, after: Position, through: Position) -> DataFrame:
    """Filter to the rows between ``after`` (exclusive) and ``through`` (inclusive)."""
    rows = rows if after == START else rows.where(after.lies_ahead())
    return rows if through == END else rows.where(~through.lies_ahead())


class LogInput(ABC):
    """Base class for log inputs, ordered by ``file_id`` and then ``line_number``."""

    @abstractmethod
    def lines(self, after: Position = START, through: Position = END) -> DataFrame:
        """Return ``file_id``, ``file_name``, ``line_number`` and ``raw_line`` for a segment of the log."""

    @abstractmethod
    def _units(self) -> DataFrame:
        """Return one row per read unit: ``file_id``, ``file_name``, last ``line_number`` and estimated ``lines``."""

    @abstractmethod
    def _marks(self) -> DataFrame:
        """Return change detection hashes (``mark``) and the estimated number of ``lines`` each covers."""

    @property
    def signature(self) -> str:
        """A fingerprint of the input that is stable across processes."""
        return self._overview[0]

    def files(self) -> DataFrame:
        """Return each file's ``file_id``, ``file_name`` and an upper bound on its ``line_number``."""
        return (
            self._units()
            .groupBy("file_id", "file_name")
            .agg(F.max("line_number").alias("line_number"))
        )

    def cuts(self, lines_per_segment: int) -> list[Position]:
        """Return sorted boundaries that split the input into segments of about ``lines_per_segment`` lines."""
        total_lines = self._overview[1]
        if total_lines <= lines_per_segment:
            return []
        units_df = with_preceding_aggregates(
            self._units(), INPUT_ORDER, SUM, {"before": "lines"}
        )
        start_offset = F.col("before")
        end_offset = F.col("before") + F.col("lines")
        crosses_boundary = integer_divide(
            start_offset, lines_per_segment
        ) < integer_divide(end_offset, lines_per_segment)
        boundaries_df = units_df.where(
            crosses_boundary & (end_offset < total_lines)
        ).select(*INPUT_ORDER)
        return sorted(map(Position._make, boundaries_df.collect()))

    @cached_property
    def _overview(self) -> tuple[str, int]:
        combined_hash, total_lines = (
            self._marks().agg(F.bit_xor("mark"), total("lines")).first()
        )
        return f"{total_lines}:{combined_hash}", total_lines


class LineTable(LogInput):
    """Input from a table of ``file_id``, ``file_name``, ``line_number`` and ``raw_line``."""

    def __init__(self, lines_df: DataFrame):
        self._lines = lines_df

    def lines(self, after: Position = START, through: Position = END) -> DataFrame:
        return between(self._lines, after, through)

    def _units(self) -> DataFrame:
        blocks = with_line_block(self._lines).groupBy(*BLOCK, "file_name")
        return blocks.agg(
            F.max("line_number").alias("line_number"), F.count("*").alias("lines")
        )

    def _marks(self) -> DataFrame:
        # For a file-backed table, hash file names, sizes and modification times instead of the text.
        is_relation = (
            self._lines._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
        )
        metadata_columns = (
            "_metadata.file_name",
            "_metadata.file_size",
            "_metadata.file_modification_time",
        )
        fingerprint_columns = (
            metadata_columns
            if is_relation and self._lines.inputFiles()
            else ("raw_line",)
        )
        row_hash = F.xxhash64(*INPUT_ORDER, "file_name", *fingerprint_columns)
        return self._lines.select(row_hash.alias("mark"), F.lit(1).alias("lines"))


class _WholeFileInput(LogInput):
    """Input where each file is one read unit. ``files`` needs ``file_id``, ``file_name`` and ``size``."""

    def __init__(self, files: DataFrame, fingerprint_column: str):
        self._files = files.withColumn("line_number", F.lit(_HIGHEST))
        self._content = fingerprint_column

    def _units(self) -> DataFrame:
        return self._files.select(*INPUT_ORDER, "file_name", self._estimated_lines())

    def _marks(self) -> DataFrame:
        file_hash = F.xxhash64("file_id", "file_name", "size", self._content)
        return self._files.select(file_hash.alias("mark"), self._estimated_lines())

    @staticmethod
    def _estimated_lines() -> Column:
        bytes_per_line = F.when(
            F.col("file_name").endswith(".gz"), _PACKED_LINE_BYTES
        ).otherwise(_PLAIN_LINE_BYTES)
        return F.ceil(F.col("size") / bytes_per_line).alias("lines")


class UploadInput(_WholeFileInput):
    """Input from an uploads table (``upload_id``, ``file_name``, ``file_bytes``)."""

    def __init__(self, uploads_df: DataFrame):
        files_df = uploads_df.select(
            F.col("upload_id").alias("file_id"), "file_name", "file_bytes"
        )
        super().__init__(
            files_df.withColumn("size", F.length("file_bytes")), "file_bytes"
        )

    def lines(self, after: Position = START, through: Position = END) -> DataFrame:
        return (
            unpack_uploads(between(self._files, after, through))
            .name_corrupt_files()
            .lines()
        )


class ListedFiles(_WholeFileInput):
    """Plain and gzip files in list order, fingerprinted by name, size and mtime. Raises if a file is missing."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        super().__init__(get_file_metadata(spark, paths), "modified")

    def lines(self, after: Position = START, through: Position = END) -> DataFrame:
        return (
            read_files(between(self._files, after, through))
            .name_corrupt_files()
            .lines()
        )
