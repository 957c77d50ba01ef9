"""Batched shuffles for tables with one entry per word, or per few bytes, of a corpus.

Storing each entry as a Spark row would take many times the disk space and processing time of the corpus. Instead,
each row is a *part*: a size-bounded document block or table shard whose cells each hold a compressed
Arrow table. Outgoing entries are batched into one *shuffle block* per target part, and Spark shuffles those
blocks. Parts are bucketed by key, so they are not reshuffled when joined with incoming blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.llm.arrays import (
    bounded_slices,
    byte_lengths,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    ranges,
)
from logweir.storage.files import SharedPath
from logweir.storage.scratch import ScratchTable

BLOCK_BYTES = 14 * 1024 * 1024

# Maximum shuffle blocks emitted per part. With more targets, a multi-stage shuffle keeps the blocks large.
FANOUT = 1024

# A single row may contain megabytes of already compressed data.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# Entries in a shuffle block are stored in contiguous runs, each with a single source and target.
_RUN_COLUMNS = ("sources", "targets", "sizes")
_SHUFFLE_BLOCK_SCHEMA = "key long, sources array<long>, targets array<long>, sizes array<long>, parcel binary"

Columns = Mapping[str, np.ndarray | pa.Array | pa.ChunkedArray]
Cells = Mapping[str, Columns | pa.Table]


class Shuffle(NamedTuple):
    """Entries shuffled between parts. Each target receives them sorted by ``source``, then in the order sent."""

    parcels: DataFrame
    schema: pa.Schema


class Parts:
    """A DataFrame with one row per part, holding its ``key`` and its cells.

    Transformations call a function once per part. Its arguments are the part's ``cells`` as Arrow tables,
    followed by one table of incoming entries for each shuffle in ``inbox``.
    """

    def __init__(
        self,
        rows: DataFrame,
        count: int,
        sizes: Mapping[str, int],
        table: ScratchTable | None = None,
    ):
        self.rows = rows
        self.count = count
        self.sizes = sizes
        self._table = table

    @classmethod
    def shards(cls, spark: SparkSession, size: int, size_per_shard: int) -> "Parts":
        """Create enough empty parts, keyed from 0, to hold ``size`` and to reach the default parallelism."""
        num_shards = max(
            math.ceil(size / size_per_shard), spark.sparkContext.defaultParallelism
        )
        return cls(spark.range(num_shards).toDF("key"), num_shards, {})

    @classmethod
    def blocks(
        cls,
        docs: DataFrame,
        func: Callable[[pa.Table], Cells],
        names: Sequence[str],
        block_bytes: int,
    ) -> "Parts":
        """Split each partition into blocks of about ``block_bytes`` of ``text`` and store the cells ``func`` returns."""

        def encode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_bounded_blocks(batches, block_bytes):
                yield from _part_row(
                    block["key"][0].as_py(), func(block.drop_columns("key")), names
                ).to_batches()
                pa.default_memory_pool().release_unused()

        keyed_df = docs.withColumn("key", F.monotonically_increasing_id())
        return cls.store(keyed_df.mapInArrow(encode_blocks, _part_schema(names)))

    @classmethod
    def store(cls, rows: DataFrame) -> "Parts":
        """Materialize ``rows`` in a bucketed scratch table. ``sizes`` holds the total entry count per cell."""
        names = [name for name, dtype in rows.dtypes if dtype == "binary"]
        table = ScratchTable(rows, bucket_by="key", options=_WRITE_OPTIONS)
        count, *sizes = table.rows.agg(
            F.count("*"), *(F.sum(f"{name}_size") for name in names)
        ).first()
        return cls(
            table.rows,
            count,
            {name: size or 0 for name, size in zip(names, sizes)},
            table,
        )

    @classmethod
    def load(cls, folder: SharedPath) -> "Parts":
        """Load parts written by ``save``."""
        return cls.store(folder.spark.read.parquet(folder.uri))

    def save(self, folder: SharedPath) -> None:
        """Write the parts to a new folder that persists after the Spark application ends."""
        self.rows.write.options(**_WRITE_OPTIONS).parquet(folder.uri)

    def apply(
        self,
        cells: Sequence[str],
        func: Callable[..., pa.Table],
        schema: StructType | str,
        inbox: Sequence[Shuffle] = (),
    ) -> DataFrame:
        """Apply ``func`` to each part and return its output as a regular DataFrame."""
        return self._each(cells, inbox, lambda part, *tables: func(*tables), schema)

    def derive(
        self,
        cells: Sequence[str],
        func: Callable[..., Cells],
        names: Sequence[str],
        inbox: Sequence[Shuffle] = (),
        keep: Sequence[str] = (),
    ) -> "Parts":
        """Materialize new parts with the same keys, containing the cells ``func`` returns and those in ``keep``."""
        retained_columns = [
            column for name in keep for column in (name, f"{name}_size")
        ]

        def encode_part(part: pa.Table, *tables: pa.Table) -> pa.Table:
            row = _part_row(part["key"][0].as_py(), func(*tables), names)
            return pa.table(
                [*row.columns, *part.select(retained_columns).columns],
                [*row.column_names, *retained_columns],
            )

        return self.store(
            self._each(
                cells,
                inbox,
                encode_part,
                _part_schema([*names, *keep]),
                retained_columns,
            )
        )

    def send(
        self,
        cells: Sequence[str],
        func: Callable[..., Columns],
        fields: Mapping[str, pa.DataType],
        to: "Parts",
        inbox: Sequence[Shuffle] = (),
    ) -> Shuffle:
        """Shuffle the entries ``func`` returns, which must contain ``fields`` and ``target``, a part key in ``to``.

        To respond to a request, use its ``source`` as the target. See ``restore_request_order``.
        """
        schema = pa.schema(fields)
        num_partitions = FANOUT
        fanout = FANOUT
        num_targets = to.count

        def partition_entries(part: pa.Table, *tables: pa.Table) -> pa.Table:
            columns = func(*tables)
            entries = _downcast_integers(pa.table(columns, schema))
            targets = np.asarray(columns["target"])
            if (targets[1:] < targets[:-1]).any():
                order = _stable_argsort(targets)
                entries = entries.take(order)
                targets = targets[order]
            bounds = _run_bounds(targets)
            runs = np.broadcast_arrays(
                part["key"][0].as_py(), targets[bounds[:-1]], np.diff(bounds)
            )
            return _build_shuffle_blocks(entries, np.stack(runs), fanout, num_targets)

        blocks_df = self._each(cells, inbox, partition_entries, _SHUFFLE_BLOCK_SCHEMA)
        while num_partitions < num_targets:
            blocks_df = _repartition_shuffle_blocks(
                blocks_df, num_partitions, fanout, num_targets
            )
            num_partitions *= fanout
        return Shuffle(blocks_df, schema)

    def remove(self) -> None:
        """Delete the backing scratch table. Queries that still depend on it must not run afterwards."""
        if self._table:
            self._table.remove()

    def _each(
        self,
        cells: Sequence[str],
        inbox: Sequence[Shuffle],
        func: Callable[..., pa.Table],
        schema: StructType | str,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        parts_df = self.rows.select(*dict.fromkeys(["key", *cells, *extra_columns]))
        schemas = [shuffle.schema for shuffle in inbox]

        def process_part(part: pa.Table, blocks: pa.Table | None) -> pa.Table:
            pa.default_memory_pool().release_unused()
            cell_tables = (_deserialize_table(part[name][0]) for name in cells)
            return func(
                part,
                *cell_tables,
                *(
                    _read_shuffle_entries(blocks, *indexed_schema)
                    for indexed_schema in enumerate(schemas)
                ),
            )

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield from process_part(
                        pa.table(batch.slice(index, 1)), None
                    ).to_batches()

        if not inbox:
            return parts_df.mapInArrow(process_batches, schema)
        blocks_df, *other_dfs = (
            shuffle.parcels.withColumn("mail", F.lit(index))
            for index, shuffle in enumerate(inbox)
        )
        for other_df in other_dfs:
            blocks_df = blocks_df.union(other_df)
        return (
            parts_df.groupBy("key")
            .cogroup(blocks_df.groupBy("key"))
            .applyInArrow(process_part, schema)
        )


def restore_request_order(responses: pa.Table, targets: np.ndarray) -> pa.Table:
    """Reorder responses to match their requests, given each request's ``target``. Expects one response per request."""
    indices = np.empty(len(targets), np.int64)
    indices[_stable_argsort(targets)] = np.arange(len(targets))
    return responses.drop_columns("source").take(indices)


def hash_partition(count: int, *columns: np.ndarray) -> np.ndarray:
    """Hash each row of the integer columns to a partition id in ``[0, count)``."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes += column.astype(np.uint64)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).view(
        np.int64
    )


def _iter_bounded_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        # Add a fixed per-row overhead so that blocks of empty texts are also bounded.
        sizes = byte_lengths(batch["text"]) + 16
        for row_slice in bounded_slices(sizes, block_bytes // 16):
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= block_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _part_schema(names: Sequence[str]) -> str:
    return ", ".join(
        ["key long", *(f"{name} binary, {name}_size long" for name in names)]
    )


def _part_row(key: int, cells: Cells, names: Sequence[str]) -> pa.Table:
    row = {"key": [key]}
    for name in names:
        table = pa.table(cells[name])
        row |= {
            name: [_serialize_table(table, store_schema=True)],
            f"{name}_size": [len(table)],
        }
    return pa.table(row)


def _build_shuffle_blocks(
    entries: pa.Table, runs: np.ndarray, num_partitions: int, num_targets: int
) -> pa.Table:
    """Build one shuffle block per target, or one per hash partition if ``num_targets`` exceeds ``num_partitions``."""
    _, targets, sizes = runs
    keys = (
        hash_partition(num_partitions, targets)
        if num_partitions < num_targets
        else targets
    )
    starts = lengths_to_offsets(sizes)
    order = _stable_argsort(keys)
    bounds = _run_bounds(keys[order])
    payloads = (
        (
            entries.take(ranges(starts[run_ids], sizes[run_ids]))
            if len(run_ids) > 1
            else entries.slice(*starts[run_ids], *sizes[run_ids])
        )
        for run_ids in np.split(order, bounds[1:])[:-1]
    )
    run_columns = {
        name: list_array(values[order], bounds)
        for name, values in zip(_RUN_COLUMNS, runs)
    }
    return pa.table(
        {
            "key": keys[order[bounds[:-1]]],
            **run_columns,
            "parcel": pa.array(map(_serialize_table, payloads), pa.binary()),
        }
    )


def _read_shuffle_blocks(blocks: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Deserialize shuffle blocks and return their concatenated entries and run metadata."""
    entries = pa.concat_tables(
        map(_deserialize_table, blocks["parcel"]), promote_options="permissive"
    ).combine_chunks()
    return entries, np.stack(
        [flatten_lists(blocks[name])[0].to_numpy() for name in _RUN_COLUMNS]
    )


def _repartition_shuffle_blocks(
    blocks_df: DataFrame, num_partitions: int, fanout: int, num_targets: int
) -> DataFrame:
    """Subdivide each hash partition, salting its key so that each group holds about one part's worth of data."""

    def repartition_group(group: pa.Table) -> pa.Table:
        return _build_shuffle_blocks(
            *_read_shuffle_blocks(group), num_partitions * fanout, num_targets
        )

    # The salt is independent of arrival order, so task retries route every block identically.
    salt = F.pmod(
        F.xxhash64(F.array_min("sources")),
        F.lit(math.ceil(num_targets / num_partitions)),
    )
    return (
        blocks_df.withColumn("salt", salt)
        .groupBy("key", "salt")
        .applyInArrow(repartition_group, _SHUFFLE_BLOCK_SCHEMA)
    )


def _read_shuffle_entries(
    blocks: pa.Table, shuffle_index: int, schema: pa.Schema
) -> pa.Table:
    blocks = blocks.filter(pc.equal(blocks["mail"], shuffle_index))
    if not len(blocks):
        return schema.append(pa.field("source", pa.int64())).empty_table()
    entries, (sources, _, sizes) = _read_shuffle_blocks(
        blocks.take(pc.sort_indices(pc.list_element(blocks["sources"], 0)))
    )
    if (sources[1:] < sources[:-1]).any():
        order = _stable_argsort(sources)
        entries = entries.take(ranges(lengths_to_offsets(sizes)[order], sizes[order]))
        sources, sizes = sources[order], sizes[order]
    return entries.cast(schema).append_column("source", [np.repeat(sources, sizes)])


def _downcast_integers(entries: pa.Table) -> pa.Table:
    """Downcast int64 columns to int32 where the values fit, halving the cost of sorting and compression."""

    def fits_int32(column: pa.ChunkedArray) -> bool:
        return column.type == pa.int64() and all(
            abs(bound or 0) < 2**31 for bound in pc.min_max(column).as_py().values()
        )

    columns = [
        column.cast(pa.int32(), safe=False) if fits_int32(column) else column
        for column in entries.columns
    ]
    return pa.table(columns, entries.column_names)


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.union1d(np.flatnonzero(values[1:] != values[:-1]) + 1, [0, len(values)])


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices, downcasting the keys first because NumPy uses radix sort for narrow integers."""
    return np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )


def _serialize_table(table: pa.Table, store_schema: bool = False) -> bytes:
    encodings = {}
    for field in table.schema:
        is_list = pa.types.is_list(field.type)
        path, dtype = (
            (f"{field.name}.list.element", field.type.value_type)
            if is_list
            else (field.name, field.type)
        )
        if dtype in (pa.int32(), pa.int64()):
            encodings[path] = "BYTE_STREAM_SPLIT"
        elif dtype == pa.binary():
            encodings[path] = "DELTA_BYTE_ARRAY"
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding=encodings,
        write_statistics=False,
        store_schema=store_schema,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_table(
    packed: pa.BinaryScalar, names: Sequence[str] | None = None
) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(packed.as_buffer())).read(
        names, use_threads=False
    )
