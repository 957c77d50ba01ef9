"""Exact Hamming-distance similarity search over 64-bit fingerprints using vantage-point trees.

Each tree node has a vantage point and a radius. By the triangle inequality, two fingerprints that differ
in at most d bits differ by at most d in their distance to the vantage point. A node therefore assigns points
within radius + d to its inner branch and points beyond the radius to its outer branch. Every close pair then
shares at least one branch, so no cross-branch comparisons are needed.

The upper levels are Spark projections that partition the fingerprints into overlapping shards, with radii chosen
from exact histograms. Each task builds the remaining subtree for its shard.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweir.operators.components import connected_components, label_local_components
from logweir.operators.skew import salted_join
from logweir.storage.scratch import ScratchTable

BITS = 64
SHARD_SIZE = 50_000

# Above this distance, a node's branches overlap so much that splitting no longer saves comparisons.
MAX_DISTANCE = 5

_LEAF_SIZE = 256
_LEVELS_PER_PASS = 8
_VANTAGE_TRIALS = 4
_COMPARISONS_PER_STEP = 1 << 21

# Maximum fraction of a node that a split may assign to its larger branch. Only fingerprints clustered in a
# small Hamming ball have no such split, and the volume of that ball bounds their number.
_MAX_SHARD_FRACTION = 0.8
_MAX_BRANCH_FRACTION = 0.7


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return all distinct ``fingerprint`` pairs (``low`` < ``high``) that differ in at most ``max_distance`` bits."""
    return _search(fingerprints, max_distance, shard_size, _find_shard_pairs).distinct()


def find_connected_components(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Map each ``fingerprint`` to its ``group``, the minimum of its connected component of close pairs.

    The minimum itself is omitted. Each shard emits at most one edge per fingerprint, however many pairs it finds.
    """
    edges = _search(fingerprints, max_distance, shard_size, _find_shard_components)
    return connected_components(edges).toDF("fingerprint", "group")


def assign_overlapping_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``fingerprint`` and ``shard`` so that every close pair shares a shard. Drop nulls and duplicates."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_DISTANCE} bits, not {max_distance}"
        )
    root = (
        fingerprints.select("fingerprint")
        .dropna()
        .distinct()
        .withColumn("shard", F.lit(0).cast("long"))
    )
    table = ScratchTable(root)
    rows_per_core = (
        table.rows.count() // root.sparkSession.sparkContext.defaultParallelism
    )

    def plan_splits(counts: pa.Table) -> pa.Table:
        return _choose_radii(
            max_distance, min(shard_size, max(rows_per_core, _LEAF_SIZE)), counts
        )

    for first_level in count(step=_LEVELS_PER_PASS):
        distances = [
            _distance_to_vantage_point(first_level + level)
            for level in range(_LEVELS_PER_PASS)
        ]
        distances_df = table.rows.select(
            "shard", F.posexplode(F.array(*distances)).alias("level", "distance")
        )
        histograms = (
            distances_df.groupBy("shard", "level", "distance").count().groupBy("shard")
        )
        with ScratchTable(
            histograms.applyInArrow(
                plan_splits, "shard long, size long, radii array<long>"
            )
        ) as plans:
            if plans.where(F.array_min("radii") < BITS).isEmpty():
                return table.rows
            with table as rows:
                with_radii = salted_join(rows, plans, "shard", row_count="size")
                table = ScratchTable(_descend(with_radii, distances, max_distance))


def iter_tree_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all close pairs among unsigned ``points``, leaf by leaf. Pairs may be duplicated."""
    for indices in iter_leaves(points, max_distance):
        values = points[indices]
        step = max(_COMPARISONS_PER_STEP // max(len(indices), 1), 1)
        for start in range(0, len(indices), step):
            is_close = (
                np.bitwise_count(values[start : start + step, None] ^ values[start:])
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), is_close.shape[1])
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def iter_leaves(points: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the point indices in each leaf, choosing every node's vantage point from its own points."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        for vantage_point in (
            values[:: len(values) // _VANTAGE_TRIALS]
            if len(values) > _LEAF_SIZE
            else ()
        ):
            distances = np.bitwise_count(values ^ vantage_point)
            radius, fraction = _best_radius(
                np.bincount(distances, minlength=BITS + 1), max_distance
            )
            if fraction <= _MAX_BRANCH_FRACTION:
                # Rotate the indices so that the child nodes try different vantage points.
                inner = indices[distances <= radius + max_distance]
                outer = indices[distances > radius]
                stack += [np.roll(inner, -1), np.roll(outer, -1)]
                break
        else:
            yield indices


def _search(
    fingerprints: DataFrame, max_distance: int, shard_size: int, search_fn: Callable
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        return search_fn(max_distance, shard)

    shards = assign_overlapping_shards(fingerprints, max_distance, shard_size)
    # Shards are small but compute-heavy, so Spark must not coalesce partitions by size.
    partitions = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        shards.repartition(partitions, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, "low long, high long")
    )


def _distance_to_vantage_point(level: int) -> Column:
    """Return the Hamming distance to the level's pseudo-random vantage point.

    All nodes of an upper level share that point, so one pass can compute distances for many levels.
    """
    vantage_point = xxh64_intdigest(str(level).encode()) - (1 << 63)
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(vantage_point)))


def _descend(df: DataFrame, distances: list[Column], max_distance: int) -> DataFrame:
    for level, distance in enumerate(distances):
        radius = F.col("radii")[level]
        branches = F.sequence(
            (distance > radius + max_distance).cast("int"),
            (distance > radius).cast("int"),
        )
        df = df.withColumn("branch", F.explode(branches)).withColumn(
            "shard", F.xxhash64("shard", "branch")
        )
    return df.select("fingerprint", "shard")


def _best_radius(histogram: np.ndarray, max_distance: int) -> tuple[int, float]:
    """Return the radius that minimizes the larger branch, and the fraction of the node in that branch."""
    cumulative = np.cumsum(histogram)
    larger_sizes = np.maximum(
        cumulative[max_distance:],
        cumulative[-1] - cumulative[: len(cumulative) - max_distance],
    )
    return int(larger_sizes.argmin()), larger_sizes.min() / cumulative[-1]


def _choose_radii(max_distance: int, shard_size: int, counts: pa.Table) -> pa.Table:
    """Choose a split radius per level until the estimated branch size is small enough.

    Unused levels keep the radius ``BITS``, which assigns every point to the inner branch.
    """
    histograms = np.zeros((_LEVELS_PER_PASS, BITS + 1), np.int64)
    histograms[counts["level"].to_numpy(), counts["distance"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    size = estimated_size = int(histograms[0].sum())
    radii = [BITS] * _LEVELS_PER_PASS
    for level, histogram in enumerate(histograms):
        radius, fraction = _best_radius(histogram, max_distance)
        # Leave a safety margin because the levels are not fully independent.
        if (
            size > shard_size
            and estimated_size > 0.7 * shard_size
            and fraction <= _MAX_SHARD_FRACTION
        ):
            radii[level], estimated_size = radius, estimated_size * fraction
    return pa.table({"shard": counts["shard"][:1], "size": [size], "radii": [radii]})


def _find_shard_pairs(max_distance: int, shard: pa.Table) -> pa.Table:
    points = np.sort(shard["fingerprint"].to_numpy())
    pair_indices = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *iter_tree_pairs(points.view(np.uint64), max_distance),
        ]
    )
    low, high = points[np.unique(np.sort(pair_indices, axis=0), axis=1)]
    return pa.table({"low": low, "high": high})


def _find_shard_components(max_distance: int, shard: pa.Table) -> pa.Table:
    points = np.sort(shard["fingerprint"].to_numpy())
    indices = np.arange(len(points))
    edges, num_buffered = [(indices, indices)], 0
    for pairs in iter_tree_pairs(points.view(np.uint64), max_distance):
        edges.append(pairs)
        num_buffered += len(pairs[0])
        if num_buffered > _COMPARISONS_PER_STEP:
            edges = [(indices, label_local_components(len(points), *np.hstack(edges)))]
            num_buffered = 0
    labels = label_local_components(len(points), *np.hstack(edges))
    return pa.table({"low": points[labels], "high": points}).filter(labels != indices)
