"""Backfill a streaming job from a stored table."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from logweir.session import run_concurrently
from logweir.storage.files import OwnedPath
from logweir.storage.scratch import SMALL_ROW_GROUP_OPTIONS
from logweir.streaming.inbox import Inbox
from logweir.streaming.job import StreamJob

_ROWS_PER_STATE_PARTITION = 250_000

# Number of rows sampled by hash to pick micro-batch boundaries. Only affects how evenly the batches are sized.
_BOUNDARY_SAMPLE_ROWS = 300


def replay(df: DataFrame, job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Replay all rows of a table through a job in arrival order, and return the job's result.

    The job is stopped after the first micro-batch and restarted from its checkpoint for the rest, so a
    backfill also verifies that the job can resume.
    """
    order_cols = job.input.arrival_order
    sample = sorted(
        df.select(*order_cols)
        .orderBy(F.xxhash64(*order_cols))
        .limit(_BOUNDARY_SAMPLE_ROWS)
        .collect()
    )
    if not sample:
        return job.result()
    bounds = (
        _is_before_boundary(order_cols, sample[len(sample) * i // num_batches])
        for i in range(1, num_batches)
    )
    batches = [
        df.where(below_upper & ~below_lower)
        for below_lower, below_upper in pairwise([F.lit(False), *bounds, F.lit(True)])
    ]
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_dir = job.folder.new_folder("replay")
    try:
        # A single write partitioned by batch would make each task sort all its rows. Separate writes avoid the sort.
        batch_dirs = [work_dir.part(f"waiting/{i}") for i in range(num_batches)]
        sizes = run_concurrently(
            df.sparkSession,
            *(partial(_write_micro_batch, *args) for args in zip(batches, batch_dirs)),
        )
        partitions = min(sum(sizes) // _ROWS_PER_STATE_PARTITION + 2, max_partitions)
        _replay_micro_batches(
            [folder for folder, size in zip(batch_dirs, sizes) if size],
            Inbox(work_dir / "inbox"),
            job,
            partitions,
        )
    finally:
        work_dir.remove()
    return job.result()


def _is_before_boundary(order_cols: Sequence[str], boundary: Row) -> Column:
    """Build a predicate for rows that sort before ``boundary``, with nulls first.

    Unlike a struct comparison, it can be pushed down to the Parquet scan to skip rows of other batches.
    """
    is_before = F.lit(False)
    for name in reversed(order_cols):
        key, value = F.col(name), boundary[name]
        is_lower = F.lit(False) if value is None else key.isNull() | (key < value)
        is_before = is_lower | (key.eqNullSafe(value) & is_before)
    return is_before


def _write_micro_batch(rows: DataFrame, folder: OwnedPath) -> int:
    """Write a micro-batch to Parquet and return its row count."""
    rows.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri).count()


def _replay_micro_batches(
    batch_dirs: list[OwnedPath], inbox: Inbox, job: StreamJob, state_partitions: int
) -> None:
    batch_dirs[0].move_to(inbox.folder / "0")
    job.catch_up(inbox, state_partitions)
    query = job.start(inbox, state_partitions)
    try:
        for i, batch_dir in enumerate(batch_dirs[1:], start=1):
            batch_dir.move_to(inbox.folder / str(i))
            query.processAllAvailable()
    finally:
        query.stop()
