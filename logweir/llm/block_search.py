"""Exact top-k search by inner product with block-max pruning (Mallia et al., 2024).

Candidates are split into blocks of consecutive IDs. A term is a signed dimension, and each block stores its
per-term maxima. The query-weighted sum of those maxima is an upper bound on every score in the block. Blocks are
scored from their forward index in descending bound order, until the next bound falls below the k-th score.

Spark cogroups size-bounded candidate shards and query batches into tiles, then merges the top k from each tile.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.llm.arrays import ArrowColumn, flatten_lists
from logweir.storage.scratch import materialize

BLOCK_SIZE = 32
COMPONENTS_PER_SHARD = 1 << 21

_LONG = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Compute ``floor(scale * x)`` for each component, clamped to the range of a long.

    Return null if the vector is null or contains a null or non-finite component.
    """
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )

    def quantize_component(x: Column) -> Column:
        return F.floor(
            F.greatest(
                F.least(x.cast("double") * scale, F.lit(2.0**63)), F.lit(-(2.0**63))
            )
        )

    return F.when(is_finite, F.transform(vector, quantize_component))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_size: int = BLOCK_SIZE,
    components_per_shard: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Return the top k candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller ID,
    and candidates with the query's own ID are excluded. Rows with a null ID, vector or component are dropped,
    and the rest are deduplicated on both columns. Shorter vectors are zero-padded. Scores are clamped to the
    range of a long.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and the block size must be at least 1")
    spark = candidates.sparkSession
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    component_count = F.sum(F.size("vector") + 1)
    query_size, candidate_size = (
        df.agg(component_count).first()[0] or 1 for df in (queries, candidates)
    )
    num_batches = math.ceil(query_size * 8 / components_per_shard)
    num_shards = max(
        math.ceil(candidate_size / components_per_shard),
        spark.sparkContext.defaultParallelism // num_batches,
    )

    def assign_tiles(
        df: DataFrame, start: Column, step: int, num_copies: int
    ) -> DataFrame:
        tile = F.explode(
            F.sequence(start, start + step * (num_copies - 1), F.lit(step).cast("long"))
        ).alias("tile")
        # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing by size.
        return df.select("*", tile).repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "tile"
        )

    batch_id = F.pmod(F.xxhash64("row"), F.lit(num_batches))
    shard_id = F.pmod(F.xxhash64(F.floor(F.col("row") / block_size)), F.lit(num_shards))
    tiles = assign_tiles(queries, batch_id * num_shards, 1, num_shards).groupBy("tile")
    hits_df = tiles.cogroup(
        assign_tiles(candidates, shard_id, num_shards, num_batches).groupBy("tile")
    ).applyInArrow(
        partial(_search_tile, k, block_size),
        "row long, query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class BlockIndex:
    """Block-max index over vectors sorted by ID, with a forward index and term maxima for each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        # Pad the last block by repeating its last vector, which leaves the maxima unchanged.
        slots = np.arange(-(-len(ids) // block_size) * block_size).reshape(
            -1, block_size
        )
        rows = np.argsort(ids)[np.minimum(slots, len(ids) - 1)]
        self._is_real = slots < len(ids)
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top k vectors, excluding ``own_id``."""
        bounds = _as_long(
            self._maxima @ np.concatenate([np.maximum(query, 0), np.maximum(-query, 0)])
        )
        ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        threshold = _LONG.min
        for blocks in _iter_growing_batches(np.argsort(bounds)[::-1]):
            # A block whose bound equals the k-th score can still win the tie-break on ID.
            blocks = blocks[bounds[blocks] >= threshold]
            if not len(blocks):
                break
            self.blocks_scored += len(blocks)
            new_ids = self._ids[blocks].ravel()
            new_scores = _as_long(
                self._forward[blocks].reshape(len(new_ids), -1) @ query
            )
            is_eligible = (
                (new_scores >= threshold)
                & self._is_real[blocks].ravel()
                & (new_ids != own_id)
            )
            ids = np.append(ids, new_ids[is_eligible])
            scores = np.append(scores, new_scores[is_eligible])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k:
                threshold = scores[-1]
        return ids, scores


def _iter_growing_batches(blocks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield increasingly large batches of blocks, starting small because the threshold rises quickly at first."""
    start, size = 0, 1
    while start < len(blocks):
        yield blocks[start : start + size]
        start, size = start + size, min(size * 4, 64)


def _as_long(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Drop rows containing nulls, deduplicate, and add a ``row`` number that increases in ID order."""
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.where(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    ).distinct()
    return materialize(
        valid_df.orderBy("vec_id", "vector").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )


def _to_matrix(vectors: ArrowColumn, width: int) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values.to_numpy()
    return matrix


def _search_tile(
    k: int, block_size: int, queries: pa.Table, candidates: pa.Table
) -> pa.Table:
    hits = [np.zeros((4, 0), np.int64)]
    if len(queries) and len(candidates):
        width = max(
            int(np.diff(flatten_lists(table["vector"])[1]).max(initial=1))
            for table in (queries, candidates)
        )
        query_vecs, candidate_vecs = (
            _to_matrix(table["vector"], width) for table in (queries, candidates)
        )
        # Doubles are fast, and exact as long as no sum can reach 2**53.
        score_bound = (
            width
            * np.abs(query_vecs.astype(float)).max()
            * np.abs(candidate_vecs.astype(float)).max()
        )
        dtype = float if score_bound < 2**52 else object
        index = BlockIndex(
            candidates["vec_id"].to_numpy(), candidate_vecs.astype(dtype), block_size
        )
        for row, own_id, query in zip(
            queries["row"].to_numpy(),
            queries["vec_id"].to_numpy(),
            query_vecs.astype(dtype),
        ):
            hits.append(
                np.stack(
                    np.broadcast_arrays(row, own_id, *index.search(query, k, own_id))
                )
            )
    return pa.table(list(np.hstack(hits)), ["row", "query_id", "vec_id", "score"])
