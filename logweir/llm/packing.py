"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap (remaining capacity) of exactly g tokens. Each piece is placed
to minimize the sum of N(g) squared (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing",
2006), which keeps many gap sizes available for exact fits. Since all pieces are known in advance, each shard
uses the better of two strategies: the published algorithm in random order, which suits pieces of similar length;
and longest first, opening a new sequence only when necessary, which suits pieces of widely varying length.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.llm.columns import columns_except
from logweir.storage.scratch import materialize

ID_BYTES = 4
PIECES_PER_SHARD = 20_000

# Number of shards whose least-filled sequences are repacked together in a second pass.
_SHARDS_PER_POOL = 32


def split_into_pieces(
    encoded_df: DataFrame, capacity: int, end_id: int | None = None
) -> DataFrame:
    """Split rows of ``doc_id`` and ``ids`` (little-endian 32-bit integers) into pieces of at most ``capacity`` tokens.

    ``end_id`` is appended before splitting. Only oversized documents are split, and every piece after the first is full.
    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``. Null ``ids`` are treated as empty,
    and a document with no token ids produces no pieces.
    """
    end_bytes = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
    terminated_df = encoded_df.select(
        "doc_id", F.concat(F.coalesce("ids", F.lit(b"")), F.lit(end_bytes)).alias("ids")
    )
    num_tokens = (F.length("ids") / ID_BYTES).cast("long")
    num_pieces = F.ceil(num_tokens / capacity).cast("int")
    exploded_df = terminated_df.withColumn(
        "piece", F.explode(F.when(num_pieces > 0, F.sequence(F.lit(0), num_pieces - 1)))
    )
    stop = num_tokens - (num_pieces - 1 - F.col("piece")) * capacity
    start = F.greatest(stop - capacity, F.lit(0))
    ids = F.col("ids").substr(
        (start * ID_BYTES + 1).cast("int"), ((stop - start) * ID_BYTES).cast("int")
    )
    return exploded_df.select(
        "doc_id",
        "piece",
        start.alias("start"),
        (stop - start).alias("length"),
        ids.alias("ids"),
    )


def pack(
    pieces_df: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Pack rows by ``length``, adding or overwriting the ``sequence_id`` and ``offset`` columns.

    All rows are packed, including duplicates, and each sequence is filled contiguously from offset 0. Ties are
    broken by tightest fit. Rows whose length is null, below 1 or above ``capacity`` get nulls.
    Rows are sharded by position, so skewed column values cannot unbalance the shards.
    """
    payload = F.struct(*columns_except(pieces_df, "sequence_id", "offset")).alias("row")
    row_id = F.monotonically_increasing_id().alias("number")
    length = F.col("length").cast("long")
    indexed_df = materialize(pieces_df.select(payload, row_id, length))
    needs_packing = F.coalesce(length.between(1, capacity - 1), F.lit(False))
    packable_df = indexed_df.where(needs_packing)
    num_shards = max(
        math.ceil(packable_df.count() / pieces_per_shard),
        pieces_df.sparkSession.sparkContext.defaultParallelism,
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        return _pack_shard(capacity, rows)

    def pack_by_shard(df: DataFrame) -> DataFrame:
        schema = (
            df.schema.toNullable()
            .add("sequence_id", "long")
            .add("offset", "long")
            .add("emptiest", "boolean")
        )
        return df.groupBy("shard").applyInArrow(pack_shard, schema)

    first_pass_df = materialize(
        pack_by_shard(
            packable_df.withColumn(
                "shard", F.pmod(F.xxhash64("number"), F.lit(num_shards))
            )
        )
    )
    pool_id = F.floor(F.col("shard") / _SHARDS_PER_POOL).alias("shard")
    repacked_df = pack_by_shard(
        first_pass_df.where("emptiest").select(*indexed_df.columns, pool_id)
    )
    is_full = length == capacity
    passthrough_df = indexed_df.where(~needs_packing).select(
        "row",
        F.when(is_full, F.col("number")).alias("sequence_id"),
        F.when(is_full, 0).cast("long").alias("offset"),
    )
    packed_df = (
        first_pass_df.where("not emptiest")
        .unionByName(repacked_df)
        .select(passthrough_df.columns)
    )
    return packed_df.union(passthrough_df).select("row.*", "sequence_id", "offset")


def sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    grouped_df = (
        packed_df.where(F.isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences_df = grouped_df.select(
        "sequence_id", ids, "pieces.doc_id", "pieces.offset"
    )
    return sequences_df.toDF("sequence_id", "ids", "doc_ids", "offsets")


def pack_by_sum_of_squares(
    lengths: np.ndarray, capacity: int, opens_freely: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. Return each piece's bin id (the index of its sequence's first piece) and offset.

    If ``opens_freely`` is false, a new sequence is opened only when the piece does not fit in an existing one.
    """
    gap_counts = np.zeros(capacity + 1, np.int64)
    open_bins_by_gap = defaultdict(list)
    bin_ids = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    for index, length in enumerate(lengths.tolist()):
        gap = capacity
        residual_gaps = np.flatnonzero(gap_counts[length:])
        if len(residual_gaps):
            # Placing the piece decrements N(g) and, unless it fills the sequence, increments N(g - length).
            cost_deltas = (
                1
                - 2 * gap_counts[residual_gaps + length]
                + (residual_gaps > 0) * (2 * gap_counts[residual_gaps] + 1)
            )
            best = cost_deltas.argmin()
            if (
                not opens_freely
                or cost_deltas[best] <= 2 * gap_counts[capacity - length] + 1
            ):
                gap = length + int(residual_gaps[best])
                bin_ids[index], offsets[index] = (
                    open_bins_by_gap[gap].pop(),
                    capacity - gap,
                )
                gap_counts[gap] -= 1
        if gap > length:
            open_bins_by_gap[gap - length].append(bin_ids[index])
            gap_counts[gap - length] += 1
    return bin_ids, offsets


def _pack_shard(capacity: int, pieces: pa.Table) -> pa.Table:
    lengths = pieces["length"].to_numpy()
    row_ids = pieces["number"].to_numpy()
    order = np.lexsort((row_ids, -lengths))
    bin_ids, offsets = pack_by_sum_of_squares(
        lengths[order], capacity, opens_freely=False
    )
    if np.count_nonzero(offsets == 0) > math.ceil(lengths.sum() / capacity):
        random_order = np.random.default_rng(0).permutation(order)
        candidate_bin_ids, candidate_offsets = pack_by_sum_of_squares(
            lengths[random_order], capacity
        )
        if np.count_nonzero(candidate_offsets == 0) < np.count_nonzero(offsets == 0):
            order = random_order
            bin_ids = candidate_bin_ids
            offsets = candidate_offsets
    pieces = pieces.take(order)
    lengths = lengths[order]
    emptiest_bin = bin_ids[np.bincount(bin_ids, lengths)[bin_ids].argmin()]
    new_columns = {
        "sequence_id": pieces["number"].take(bin_ids),
        "offset": offsets,
        "emptiest": bin_ids == emptiest_bin,
    }
    return pa.table({**dict(zip(pieces.column_names, pieces.columns)), **new_columns})
