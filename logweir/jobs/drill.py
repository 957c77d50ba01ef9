"""Fault injection for testing run recovery on real input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.jobs.progress import Progress
from logweir.jobs.resumable_load import Waves
from logweir.operators.batches import FixedBatches
from logweir.operators.checked_log import CheckedLog, LineCounts
from logweir.sources.log_input import Position
from logweir.storage.scratch import scratch_scope


class InjectedFailure(Exception):
    """Raised to simulate a run failure."""


class FailAfterFirstWave(Progress):
    def batches_loaded(
        self, batch_ids: range, cumulative_counts: LineCounts, records_per_second: float
    ) -> None:
        raise InjectedFailure(f"after {cumulative_counts.parsed} records")


class FailOnSave(Progress):
    """Inject a failure before writing to the given run tables. Concurrent writes to other tables still proceed."""

    def __init__(self, *tables: str):
        self._tables = tables

    def saving(self, table: str) -> None:
        if table in self._tables:
            raise InjectedFailure(f"before saving to {table}")


def split_into_two_waves(
    lines_df: DataFrame, batching: FixedBatches = FixedBatches()
) -> Waves:
    """Build a policy that splits the load into two waves at the end of the middle batch."""
    with scratch_scope():
        log = CheckedLog(lines_df)
        middle_spans_df = batching.spans(log).where(
            F.col("batch_id") == (batching.count(log.counts.parsed) + 1) // 2
        )
        boundaries = (
            middle_spans_df.select("file_id", "last_line")
            .orderBy(F.desc("file_id"), F.desc("last_line"))
            .take(1)
        )
    return Waves(sum(log.counts) + 1, list(map(Position._make, boundaries)))
