"""A log that is validated once and reused by jobs that derive several results from it."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweir.operators import parsing
from logweir.operators.line_blocks import LineIndex
from logweir.storage.scratch import ScratchTable, materialize


class LineCounts(NamedTuple):
    parsed: int
    malformed: int


def line_count_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``LineCounts`` from the ``is_record`` column."""
    return [
        F.count_if("is_record").alias("parsed"),
        F.count_if(~F.col("is_record")).alias("malformed"),
    ]


def count_lines(lines: DataFrame) -> LineCounts:
    """Count parsed and malformed lines in a single pass."""
    return LineCounts(*parsing.match_lines(lines).agg(*line_count_aggregates()).first())


class ParsedLog:
    """The positions of all ``lines`` in a log, plus its records, ``malformed`` lines and line ``counts``."""

    def __init__(
        self,
        lines: DataFrame,
        records: DataFrame,
        malformed: DataFrame,
        counts: LineCounts,
    ):
        self.lines = lines
        self.malformed = malformed
        self.counts = counts
        self._records = records

    @cached_property
    def index(self) -> LineIndex:
        return LineIndex(self.lines, self.malformed)

    def records(self) -> DataFrame:
        return self._records

    def records_per_file(self) -> DataFrame:
        """Return the ``file_id`` and record ``count`` of each file with at least one record."""
        return self._records.groupBy("file_id").count()


class CheckedLog(ParsedLog):
    """A log that is counted in a single scan, which also materializes its malformed lines and record ``fields``.

    Without ``fields``, only the index is materialized, so reading records or malformed lines rescans the input.
    When used as a context manager, it deletes the materialized lines on exit.
    """

    def __init__(self, lines: DataFrame, fields: Sequence[str] = ()):
        self._checked = parsing.validate_lines(lines, fields)
        self._stored: ScratchTable | None = None
        if fields:
            observation = Observation()
            self._stored = ScratchTable(
                self._checked.observe(observation, *line_count_aggregates())
            )
            self._checked = self._stored.rows
            records = self._checked.where("is_record").select(
                *parsing.INPUT_ORDER, *fields
            )
            counts = LineCounts(**observation.get)
        else:
            records = parsing.parse_records(lines)
            counts = LineCounts(self.index.record_count, self.index.malformed_count)
        malformed = self._checked.where(~F.col("is_record")).select(
            *lines.columns, "reason"
        )
        super().__init__(self._checked if fields else lines, records, malformed, counts)

    @cached_property
    def index(self) -> LineIndex:
        return LineIndex(self._checked)

    def store_malformed_apart(self) -> None:
        """Materialize ``malformed`` separately so that repeated reads do not each scan all lines."""
        self.malformed = materialize(self.malformed)

    def __enter__(self) -> "CheckedLog":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._stored:
            self._stored.remove()
