"""Load a log in checkpointed waves, so progress can be monitored and an interrupted load can be resumed."""

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.jobs.checkpoint import Checkpoint, CheckpointFile, Wave
from logweir.jobs.progress import Progress
from logweir.operators.batches import BatchStrategy, FixedBatches, batch_sizes
from logweir.operators.checked_log import LineCounts, ParsedLog
from logweir.operators.ordering import with_global_row_number
from logweir.sources.log_input import END, START, LogInput, Position, between
from logweir.storage.scratch import materialize, scratch_scope
from logweir.storage.warehouse import Warehouse

# Roughly one minute of processing per core.
WAVE_LINES_PER_CORE = 5_000_000


@dataclass(frozen=True)
class Waves:
    """Checkpoint policy for a load: roughly every ``lines`` lines, and at each position in ``also_at``.

    The default wave size scales with the core count. Listed or uploaded files are never split across waves.
    """

    lines: int | None = None
    also_at: Sequence[Position] = ()

    def __post_init__(self):
        if self.lines is not None and self.lines < 1:
            raise ValueError(f"a wave needs at least 1 line, not {self.lines}")

    def ends(self, source: LogInput, cores: int) -> list[Position]:
        return sorted(
            {
                *source.cuts(self.lines or cores * WAVE_LINES_PER_CORE),
                *self.also_at,
                END,
            }
        )


class ResumableLoad:
    """One attempt to load ``source`` under a run ID. The constructor rejects input that changed between attempts.

    Each wave is a single parallel write, committed atomically with a receipt and then checkpointed. A wave
    committed just before an interruption is detected from its receipt and is not written again.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str,
        source: LogInput,
        batching: BatchStrategy = FixedBatches(),
        waves: Waves = Waves(),
        progress: Progress = Progress(),
        settings: str = "",
    ):
        started_at = datetime.now(UTC)
        self._warehouse = warehouse
        self._source = source
        self._batching = batching
        self._plan = waves
        self._progress = progress
        self._file = CheckpointFile(warehouse.checkpoints, run_id)
        self.checkpoint = self._file.begin_attempt(
            f"{source.signature} {batching} {settings}", started_at
        )
        self.store = warehouse.record_store()
        self.waves: list[Wave] = []

    def run(self) -> LineCounts:
        """Overwrite the record store with the log's records and batches, and quarantine malformed lines."""
        with scratch_scope():
            log = self.into_store()
            spans_df = materialize(self._batching.spans(log))
            self.store.save_spans(spans_df)
            self._warehouse.quarantine.flush(log.malformed, self.checkpoint.run_id)
            self.report_batches(batch_sizes(spans_df).count())
        self.finish()
        return log.counts

    def into_store(self) -> ParsedLog:
        """Write the remaining waves to the store and return the full log. Committed waves are not reread."""
        if self.checkpoint.store_version != self.store.location().name:
            version = self.store.begin_version().name
            self.checkpoint = self._file.save(
                replace(self._at_start(), attempts=1, store_version=version)
            )
        self.checkpoint = self._at_start()
        while self.store.has_commit(self._next_wave()):
            self._advance(Wave(*json.loads(self.store.receipt(self._next_wave()))))
        for end in self._remaining_wave_ends():
            self._store_wave(self.checkpoint.position, end)
        return self.store.log(self.checkpoint.counts)

    def in_one_wave[Log: ParsedLog](self, parse: Callable[[DataFrame], Log]) -> Log:
        """Pass the full log to ``parse`` instead of storing it. The result does not persist across attempts."""
        self.checkpoint = self._at_start()
        self._report_started(START, END)
        start_time = time.monotonic()
        log = parse(self._source.lines())
        self._completed(
            Wave(*END, *log.counts, time.monotonic() - start_time), START, log
        )
        return log

    def report_batches(self, count: int) -> None:
        """Notify the listener of the batches that could only be counted after the full log was loaded."""
        first_id, self.checkpoint = self.checkpoint.last_batch_id + 1, replace(
            self.checkpoint, last_batch_id=count
        )
        self._progress.batches_loaded(
            range(first_id, count + 1), self.checkpoint.counts, self.waves[-1].speed
        )

    def finish(self) -> None:
        """Delete the checkpoint and report completion. The run can no longer be resumed."""
        self._file.remove()
        self._progress.finished(self.checkpoint.last_batch_id, self.checkpoint.counts)

    def _remaining_wave_ends(self) -> list[Position]:
        """Return pending wave boundaries. Splitting a large log takes a scan, so skip it if the log is fully stored."""
        if self.checkpoint.position == END:
            return []
        ends = self._plan.ends(
            self._source, self.store.path.spark.sparkContext.defaultParallelism
        )
        return [end for end in ends if end > self.checkpoint.position]

    def _store_wave(self, after: Position, end: Position) -> None:
        self._report_started(after, end)
        start_time = time.monotonic()
        commit_id = self._next_wave()
        with scratch_scope():
            lines_df = self._source.lines(after, end).withColumn(
                "attempt", F.lit(self.checkpoint.attempts)
            )
            self.store.append_lines(
                lines_df,
                commit_id,
                lambda counts: json.dumps(
                    [*end, *counts, time.monotonic() - start_time]
                ),
            )
        self._completed(Wave(*json.loads(self.store.receipt(commit_id))), after)

    def _completed(
        self, wave: Wave, after: Position, log: ParsedLog | None = None
    ) -> None:
        first_id = self.checkpoint.last_batch_id + 1
        self._advance(wave)
        checkpoint = self.checkpoint = self._file.save(self.checkpoint)
        if self._progress.watches_files:
            self._report_finished(
                after, checkpoint.position, log or self.store.log(checkpoint.counts)
            )
        self._progress.batches_loaded(
            range(first_id, checkpoint.last_batch_id + 1), checkpoint.counts, wave.speed
        )

    def _advance(self, wave: Wave) -> None:
        self.waves.append(wave)
        total_parsed = self.checkpoint.total_parsed + wave.parsed
        self.checkpoint = replace(
            self.checkpoint,
            last_batch_id=self._batching.surely_complete(total_parsed),
            last_file_id=wave.file_id,
            last_line_number=wave.line_number,
            total_parsed=total_parsed,
            total_malformed=self.checkpoint.total_malformed + wave.malformed,
        )

    def _at_start(self) -> Checkpoint:
        state = self.checkpoint
        return Checkpoint(
            state.run_id,
            state.signature,
            state.created_at,
            "",
            state.attempts,
            state.store_version,
        )

    def _next_wave(self) -> str:
        return f"wave-{len(self.waves) + 1:06d}"

    @cached_property
    def _files(self) -> DataFrame:
        files_df = with_global_row_number(self._source.files(), ["file_id"], "place")
        return files_df.withColumn("files", F.lit(files_df.count()))

    def _report_started(self, after: Position, end: Position) -> None:
        if self._progress.watches_files:
            first_lines_df = self._files.withColumn(
                "line_number", F.lit(START.line_number)
            )
            for file in (
                between(first_lines_df, after, end).orderBy("place").toLocalIterator()
            ):
                self._progress.file_started(file.place, file.files, file.file_name)

    def _report_finished(self, after: Position, end: Position, log: ParsedLog) -> None:
        counts_df = log.records_per_file().where(
            F.col("file_id").between(after.file_id, end.file_id)
        )
        for file in (
            between(self._files, after, end)
            .join(counts_df, "file_id", "left")
            .orderBy("place")
            .toLocalIterator()
        ):
            self._progress.file_finished(
                file.place, file.files, file.file_name, file["count"] or 0
            )
