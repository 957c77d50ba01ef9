"""Exact greedy batching of a long sequence, in parallel.

Greedy batching appears sequential because the end of a batch depends on its start. However, batch
length is bounded, so the first batch to start in any segment of the sequence has a bounded number of
possible entry offsets. Each segment builds an exit table that maps every entry offset to the entry offset of
the next segment. As in a parallel prefix sum, an up-sweep composes these tables in a tree and a down-sweep
propagates the actual offsets. Each segment then computes its batch boundaries independently.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import total, integer_divide
from logweir.operators.line_blocks import BLOCK, with_line_block
from logweir.operators.ordering import (
    SUM,
    with_global_row_number,
    with_preceding_aggregates,
)
from logweir.session import create_literal_df, runs_in_tasks
from logweir.storage.scratch import materialize

SEGMENT_RECORDS = 262_144

_FAN_IN = 32
_BATCH_COLUMNS = (
    "first_record_number bigint, record_count bigint, estimated_bytes bigint, "
    "first_file_id bigint, first_line_number bigint"
)


def pack_sizes(records: DataFrame) -> DataFrame:
    """Materialize ``file_id``, ``line_number`` and ``size`` as one row per block to reduce shuffle cost."""
    by_block = with_line_block(records).groupBy(*BLOCK)
    record_sizes = F.collect_list(F.struct("line_number", "size")).alias("records")
    blocks = materialize(by_block.agg(F.count("*").alias("record_count"), record_sizes))
    offsets = with_preceding_aggregates(
        blocks.drop("records"), BLOCK, SUM, {"records_before": "record_count"}
    )
    return blocks.drop("record_count").join(materialize(offsets), BLOCK)


def greedy_batches(
    blocks: DataFrame,
    max_bytes: int,
    max_records: int,
    segment_size: int = SEGMENT_RECORDS,
) -> DataFrame:
    """Split the output of ``pack_sizes`` into batches and return one row per batch.

    A batch ends with the first record that brings it to ``max_bytes`` or to ``max_records``.
    """
    batcher = _SegmentBatcher(max(segment_size, max_records), max_bytes, max_records)
    # A segment also needs the first records of the next one, where its last batch may end.
    first_segment = integer_divide(
        F.greatest(F.col("records_before") - max_records, F.lit(0)),
        batcher.segment_size,
    )
    last_segment = integer_divide(
        F.col("records_before") + F.col("record_count") - 1, batcher.segment_size
    )
    segments = blocks.withColumn(
        "segment", F.explode(F.sequence(first_segment, last_segment))
    )
    segment_count = -(
        -blocks.agg(total("record_count")).first()[0] // batcher.segment_size
    )

    exits = segments.groupBy("segment").applyInArrow(
        lambda rows: batcher.exits(rows), "node bigint, exits array<int>"
    )
    with_offsets = segments.join(
        _entry_offsets(exits, segment_count).toDF("segment", "entry"), "segment"
    )
    batches = with_offsets.groupBy("segment").applyInArrow(
        lambda rows: batcher.cut(rows), _BATCH_COLUMNS
    )
    return with_global_row_number(
        materialize(batches), ["first_record_number"], "batch_id"
    )


def _entry_offsets(nodes: DataFrame, node_count: int) -> DataFrame:
    """Resolve the actual entry offsets of ``node_count`` consecutive nodes from their exit tables."""
    if node_count <= 1:
        return create_literal_df(nodes.sparkSession, [(0, 0)], "node bigint, entry int")
    sorted_tables = F.sort_array(F.collect_list(F.struct("node", "exits")))[
        "exits"
    ].alias("tables")
    parents = materialize(
        nodes.groupBy(integer_divide(F.col("node"), _FAN_IN).alias("node")).agg(
            sorted_tables
        )
    )
    composed_table = F.transform(
        F.get("tables", 0),
        lambda _, offset: _apply_exit_tables(offset, F.col("tables")),
    )
    offsets = _entry_offsets(
        parents.select("node", composed_table.alias("exits")), -(-node_count // _FAN_IN)
    )
    child_offsets = F.transform(
        "tables",
        lambda _, i: _apply_exit_tables(F.col("entry"), F.slice("tables", 1, i)),
    )
    children = parents.join(offsets, "node").select(
        "node", F.posexplode(child_offsets).alias("child", "entry")
    )
    return children.select(
        (F.col("node") * _FAN_IN + F.col("child")).alias("node"), "entry"
    )


def _apply_exit_tables(entry_offset: Column, exit_tables: Column) -> Column:
    return F.aggregate(
        exit_tables, entry_offset, lambda offset, exit_table: F.get(exit_table, offset)
    )


@runs_in_tasks
@dataclass(frozen=True)
class _SegmentBatcher:
    """Batching logic for one segment, given the blocks that overlap it or the next ``max_records`` records."""

    segment_size: int
    max_bytes: int
    max_records: int

    def exits(self, blocks: pa.Table) -> pa.Table:
        """Build the segment's exit table by pointer jumping over the batch ends of all records at once."""
        batch_ends, _ = self._batch_ends(self._records(blocks))
        record_count = min(self.segment_size, len(batch_ends))
        pointers = np.concatenate(
            (batch_ends[:record_count], np.arange(record_count, len(batch_ends) + 1))
        )
        while pointers[0] < record_count:
            pointers = pointers[pointers]
        exit_offsets = (pointers[: self.max_records] - record_count).astype(np.int32)
        return pa.table({"node": blocks["segment"][:1], "exits": [exit_offsets]})

    def cut(self, blocks: pa.Table) -> pa.Table:
        """Return the batches that start in the segment, beginning at its ``entry`` offset."""
        records = self._records(blocks)
        batch_ends, byte_offsets = self._batch_ends(records)
        boundaries = [blocks["entry"][0].as_py()]
        while boundaries[-1] < min(self.segment_size, len(records)):
            boundaries.append(batch_ends[boundaries[-1]])
        batch_starts = np.array(boundaries[:-1], dtype=np.int64)
        return pa.table(
            {
                "first_record_number": self._records_before(blocks) + batch_starts + 1,
                "record_count": np.diff(boundaries),
                "estimated_bytes": np.diff(byte_offsets[boundaries]),
                "first_file_id": records["file_id"].take(batch_starts),
                "first_line_number": records["line_number"].take(batch_starts),
            }
        )

    def _records_before(self, blocks: pa.Table) -> int:
        return blocks["segment"][0].as_py() * self.segment_size

    def _records(self, blocks: pa.Table) -> pa.Table:
        """Flatten the blocks into records in input order, starting at the segment's first record."""
        file_ids = blocks["file_id"].take(pc.list_parent_indices(blocks["records"]))
        records = pa.Table.from_struct_array(
            pc.list_flatten(blocks["records"])
        ).append_column("file_id", file_ids)
        sorted_records = records.sort_by(
            [("file_id", "ascending"), ("line_number", "ascending")]
        )
        return sorted_records.slice(
            self._records_before(blocks) - pc.min(blocks["records_before"]).as_py()
        )

    def _batch_ends(self, records: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the exclusive end index of a batch starting at each record, and the prefix sums of record sizes."""
        byte_offsets = np.concatenate(
            ([0], np.cumsum(records["size"].to_numpy(), dtype=np.int64))
        )
        ends_by_bytes = np.searchsorted(
            byte_offsets, byte_offsets[:-1] + self.max_bytes
        )
        ends_by_count = np.arange(len(records)) + self.max_records
        return (
            np.minimum(np.minimum(ends_by_bytes, ends_by_count), len(records)),
            byte_offsets,
        )
