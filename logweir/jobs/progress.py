"""Progress reporting for runs."""

import sys
from collections.abc import Callable

from logweir.operators.checked_log import LineCounts


class Progress:
    """No-op base listener for progress events. An exception in a listener aborts the run, which can be resumed.

    File events are emitted only if ``watches_files`` is set, because per-file record counts need an extra pass.
    """

    watches_files = False

    def file_started(self, file_number: int, total_files: int, name: str) -> None:
        """Called when the run starts reading a file. ``file_number`` is 1-based."""

    def file_finished(
        self, file_number: int, total_files: int, name: str, parsed_count: int
    ) -> None:
        """Called once all records in a file have been loaded."""

    def batches_loaded(
        self, batch_ids: range, running_counts: LineCounts, records_per_second: float
    ) -> None:
        """Called with the batches completed by a wave. They share the wave's running totals and throughput."""

    def saving(self, table: str) -> None:
        """Called before the run writes its rows to a run table."""

    def finished(self, batch_count: int, counts: LineCounts) -> None:
        """Called when the run completes."""


def _print_to_stderr(line: str) -> None:
    print(line, file=sys.stderr, flush=True)


class ProgressLines(Progress):
    """Print each file, every ``every``-th batch and the final totals. Defaults to stderr, separate from results."""

    watches_files = True

    def __init__(self, every: int = 10, show: Callable[[str], None] = _print_to_stderr):
        if every < 1:
            raise ValueError(
                f"progress can be shown for every batch at most, not every {every}"
            )
        self._every = every
        self._show = show

    def file_started(self, file_number: int, total_files: int, name: str) -> None:
        self._show(f"file {file_number} of {total_files}: reading {name}")

    def file_finished(
        self, file_number: int, total_files: int, name: str, parsed_count: int
    ) -> None:
        self._show(
            f"file {file_number} of {total_files}: {name} gave {parsed_count:,} records"
        )

    def batches_loaded(
        self, batch_ids: range, running_counts: LineCounts, records_per_second: float
    ) -> None:
        totals = f"{running_counts.parsed:,} parsed and {running_counts.malformed:,} malformed so far"
        for batch_id in batch_ids[-batch_ids.start % self._every :: self._every]:
            self._show(
                f"batch {batch_id} is loaded: {totals}, {records_per_second:,.0f} records/s"
            )

    def finished(self, batch_count: int, counts: LineCounts) -> None:
        self._show(
            f"done: {batch_count:,} batches, {counts.parsed:,} records, {counts.malformed:,} malformed lines"
        )
