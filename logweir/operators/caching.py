"""Simulate a TTL cache in front of the site to measure the requests and bytes it would have saved.

Whether a request is a hit depends on the time of the last miss, so each path's requests must be processed in order.
Requests are pre-aggregated per second, which limits even a hot path to one row per second of the log.
Those rows stream through a task in sorted batches and are never all held in memory.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.clock import DAY, HOUR, MINUTE
from logweir.operators.parsing import with_epoch_second
from logweir.operators.reports import sum_columns, volume_aggregates
from logweir.session import runs_in_tasks

CACHE_TTLS = (MINUTE, HOUR, DAY)

_MEASURES = ("request_count", "hit_count", "total_bytes", "saved_bytes")

# Must exceed the number of seconds between any two timestamps plus any TTL.
_PATH_STRIDE = 1 << 40


def cache_savings(
    records: DataFrame, lifetimes: Sequence[int] = CACHE_TTLS
) -> DataFrame:
    """Return successful GET requests, cache hits, total bytes and bytes saved per resource and TTL.

    A request is a miss if it is the first for its path or comes at least ``ttl_seconds`` after the last miss.
    """
    if min(lifetimes) < 1:
        raise ValueError("a lifetime must be at least one second")
    cacheable = with_epoch_second(
        records.where((F.col("http_method") == "GET") & (F.col("status_code") == 200))
    )
    first_bytes = F.min_by("bytes_transferred", "record_id").alias("first_bytes")
    per_second = cacheable.groupBy("resource_path", "second").agg(
        *volume_aggregates(), first_bytes
    )
    ordered = per_second.repartition("resource_path").sortWithinPartitions(
        "resource_path", "second"
    )
    schema = ", ".join(
        [
            "resource_path string, ttl_seconds int",
            *(f"{measure} bigint" for measure in _MEASURES),
        ]
    )
    partial_totals = ordered.mapInArrow(
        partial(_simulate_cache, sorted(set(lifetimes))), schema
    )
    return partial_totals.groupBy("resource_path", "ttl_seconds").agg(
        *sum_columns(*_MEASURES)
    )


@runs_in_tasks
def _simulate_cache(
    lifetimes: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's cache metrics per path and TTL. Only the last path's expiry times carry over to the next."""
    last_path, expiry_by_ttl = None, {}
    for batch in filter(len, batches):
        paths = pc.run_end_encode(batch["resource_path"])
        starts = np.append(0, paths.run_ends.to_numpy()[:-1])
        seconds, requests, sizes, first_bytes = (
            batch[name].to_numpy() for name in batch.column_names[1:]
        )
        # Offset each path's timestamps far past the previous path's, so that its first request is a miss.
        path_offsets = (
            np.searchsorted(starts[1:], np.arange(len(batch)), "right") * _PATH_STRIDE
        )
        shifted_seconds = seconds + path_offsets
        if paths.values[0] != last_path:
            expiry_by_ttl = dict.fromkeys(lifetimes, shifted_seconds[0])
        for ttl in lifetimes:
            next_miss = np.searchsorted(shifted_seconds, shifted_seconds + ttl).tolist()
            miss_indices = []
            row_index = np.searchsorted(shifted_seconds, expiry_by_ttl[ttl])
            while row_index < len(batch):
                miss_indices.append(row_index)
                row_index = next_miss[row_index]
            if miss_indices:
                expiry_by_ttl[ttl] = seconds[miss_indices[-1]] + ttl
            is_miss = np.zeros(len(batch), np.int64)
            is_miss[miss_indices] = 1
            sums = np.add.reduceat(
                [requests, requests - is_miss, sizes, sizes - is_miss * first_bytes],
                starts,
                axis=1,
            )
            ttl_seconds = np.full(len(starts), ttl, np.int32)
            yield pa.record_batch(
                [paths.values, ttl_seconds, *sums],
                ["resource_path", "ttl_seconds", *_MEASURES],
            )
        last_path = paths.values[-1]
