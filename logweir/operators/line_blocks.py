"""Number records in input order: by file, then by line.

Each file is split into blocks of consecutive line numbers. Each block is aggregated into one row listing its
record lines, and only the per-block counts are sorted globally. Lines are never shuffled as individual
rows, one large file behaves like many small ones, and the storage layout of the lines does not matter.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from logweir.functions.numbers import total
from logweir.operators.ordering import SUM, with_preceding_aggregates
from logweir.operators.parsing import INPUT_ORDER
from logweir.storage.scratch import materialize

BLOCK = ["file_id", "line_block"]

# A block has at most 16,384 lines.
_BLOCK_BITS = 14


def with_line_block(lines: DataFrame) -> DataFrame:
    """Add ``line_block``, each line's block number within its file."""
    return lines.withColumn("line_block", F.shiftright("line_number", _BLOCK_BITS))


def _line_positions(
    df: DataFrame, is_line: bool, is_malformed: Column | bool
) -> DataFrame:
    """Return each row's position, with flags for whether it contributes to the total and malformed line counts."""
    positions = df.select(
        *INPUT_ORDER,
        F.lit(is_line).alias("is_line"),
        F.lit(is_malformed).alias("is_malformed"),
    )
    return with_line_block(positions).withColumn(
        "rejected", F.when(F.col("is_malformed"), F.col("line_number"))
    )


class LineIndex:
    """An index of which log lines are valid records, built from line numbers alone.

    Either ``lines`` must have an ``is_record`` column, or its ``malformed`` subset must be passed separately.
    ``record_count`` and ``malformed_count`` are collected while the index is built.

    ``blocks`` has one row per block with at least one record, holding its ``block_records`` count and the
    log-wide prefix sums ``records_before`` and ``malformed_before``.
    """

    def __init__(self, lines: DataFrame, malformed: DataFrame | None = None):
        if malformed is None:
            positions = _line_positions(
                lines, is_line=True, is_malformed=~F.col("is_record")
            )
        else:
            malformed_positions = _line_positions(
                malformed, is_line=False, is_malformed=True
            )
            positions = _line_positions(lines, is_line=True, is_malformed=False).union(
                malformed_positions
            )
        # A malformed line with a null line number cannot exclude any line, so it occupies an extra position instead.
        unnumbered_count = F.count_if("is_malformed") - F.count("rejected")
        record_lines = F.sort_array(
            F.array_except(F.collect_list("line_number"), F.collect_list("rejected"))
        )
        per_block = positions.groupBy(*BLOCK).agg(
            (F.count_if("is_line") - F.count_if("is_malformed")).alias("parsed"),
            F.count_if("is_malformed").alias("malformed"),
            (F.count_if("is_line") - F.count("rejected") + unnumbered_count).alias(
                "block_records"
            ),
            F.count("rejected").alias("block_malformed"),
            record_lines.alias("record_lines"),
            F.collect_list("rejected").alias("malformed_lines"),
        )
        # Observe after the shuffle so that tasks rerun to recover lost shuffle output are not double-counted.
        metrics = Observation()
        blocks = materialize(
            per_block.observe(
                metrics, *(total(name).alias(name) for name in ("parsed", "malformed"))
            )
        )
        self.record_count = metrics.get["parsed"]
        self.malformed_count = metrics.get["malformed"]
        self._lists = blocks.select(*BLOCK, "record_lines", "malformed_lines")
        prefix_sums = {
            "records_before": "block_records",
            "malformed_before": "block_malformed",
        }
        counts = with_preceding_aggregates(
            blocks.select(*BLOCK, *prefix_sums.values()), BLOCK, SUM, prefix_sums
        )
        self.blocks = counts.where(F.col("block_records") > 0).drop("block_malformed")

    def record_numbers(self) -> DataFrame:
        """Return each record's file ID, line number and consecutive ``record_number``, starting at 1."""
        exploded_lines = F.posexplode("record_lines").alias("index", "line_number")
        records = self._lists.join(self.blocks, BLOCK).select(
            "file_id", "records_before", exploded_lines
        )
        return records.select(
            *INPUT_ORDER,
            (F.col("records_before") + F.col("index") + 1).alias("record_number"),
        )

    def spans(self, overlaps: DataFrame) -> DataFrame:
        """Return the line range that each batch covers in each block.

        ``overlaps`` pairs rows of ``blocks`` with a ``batch_id`` and that batch's ``first_record_number``
        and ``record_count``. The result has the ``record_count``, ``first_line`` and ``last_line`` of each
        intersection, plus the number of preceding records in the batch (``earlier_in_batch``) and of
        preceding malformed lines in the log (``malformed_before``).
        """
        offset = F.col("first_record_number") - 1 - F.col("records_before")
        start = F.greatest(offset, F.lit(0))
        end = F.least(offset + F.col("record_count"), "block_records")
        first_line, last_line = (
            F.get("record_lines", index.cast("int")) for index in (start, end - 1)
        )
        malformed_before_in_block = F.size(
            F.filter("malformed_lines", lambda line: line < first_line)
        )
        return self._lists.join(overlaps.where(start < end), BLOCK).select(
            *BLOCK,
            "batch_id",
            (end - start).alias("record_count"),
            (start - offset).alias("earlier_in_batch"),
            first_line.alias("first_line"),
            last_line.alias("last_line"),
            (F.col("malformed_before") + malformed_before_in_block).alias(
                "malformed_before"
            ),
        )
