"""ETL job that parses a log, computes the selected reports and saves them with the run metadata.

A run uses one of three execution routes. Each parses the log once.

``stored``
    Loads records into the record store with a single shuffle and computes reports from the store.
``direct``
    Aggregates lines during parsing without persisting records, and also reports hours with no errors. Only
    memory-bounded batching needs a second pass, to compute record sizes.
``staged``
    Writes tab-separated batch files with a single shuffle and computes reports from those files.

The last two routes stage their results in report files. To resume a failed run, rerun it with the same ID:
writes are idempotent, and the ``stored`` route skips records it has already loaded.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from logweir.jobs.checkpoint import CheckpointFile
from logweir.jobs.progress import Progress
from logweir.jobs.resumable_load import ResumableLoad, Waves
from logweir.jobs.run import BatchTiming, Run, RunSummary, summarize_batch_timing
from logweir.operators import reports, staged
from logweir.operators.batches import BatchStrategy, FixedBatches
from logweir.operators.checked_log import CheckedLog, ParsedLog
from logweir.operators.tallied_log import AggregatedLog
from logweir.report_kinds import (
    DAILY_TRAFFIC,
    HOURLY_ERRORS,
    REPORTS,
    TOP_RESOURCES,
    Report,
)
from logweir.schemas import RECORD_FIELDS
from logweir.session import run_concurrently
from logweir.sources.log_input import LineTable, ListedFiles, LogInput, UploadInput
from logweir.sources.report_files import ReportFiles
from logweir.sources.staged_files import read_batch_lines, write_batch_files
from logweir.storage.files import SharedPath
from logweir.storage.scratch import materialize, scratch_scope
from logweir.storage.warehouse import Warehouse

Computations = Mapping[Report, Callable[[DataFrame], DataFrame]]

RECORD_COMPUTATIONS: Computations = {
    DAILY_TRAFFIC: reports.daily_traffic,
    TOP_RESOURCES: reports.top_resources,
    HOURLY_ERRORS: reports.hourly_errors,
}
STAGED_COMPUTATIONS: Computations = {
    DAILY_TRAFFIC: staged.daily_traffic,
    TOP_RESOURCES: staged.top_resources,
    HOURLY_ERRORS: staged.hourly_errors,
}
AGGREGATE_COMPUTATIONS = {
    DAILY_TRAFFIC: AggregatedLog.daily_traffic,
    TOP_RESOURCES: AggregatedLog.top_resources,
    HOURLY_ERRORS: AggregatedLog.hourly_traffic,
}
ROUTES = ("stored", "direct", "staged")


def get_route_backend(route: str) -> str:
    """Return the backend name recorded for runs that use the given route."""
    return f"spark-{route}"


@dataclass(frozen=True)
class EtlJob:
    """Batch job that computes and saves reports from access logs.

    Set ``keep`` to retain intermediate data: the record store, or the staged batch and report files.
    A new run ID is generated when ``run_id`` is omitted.
    """

    warehouse: Warehouse
    route: str = "stored"
    batching: BatchStrategy = FixedBatches()
    reports: Sequence[Report] = REPORTS
    keep: bool = False
    waves: Waves = Waves()
    progress: Progress = Progress()

    def __post_init__(self):
        if self.route not in ROUTES:
            raise ValueError(f"unknown route: {self.route}")

    def run(self, lines_df: DataFrame, run_id: str | None = None) -> RunSummary:
        """Process a DataFrame of log lines (``file_id``, ``file_name``, ``line_number``, ``raw_line``)."""
        return self._attempt(partial(LineTable, lines_df), run_id)

    def run_files(self, paths: Sequence[str], run_id: str | None = None) -> RunSummary:
        """Process plain and gzip files in the given order. Fail before any write if a file is missing."""
        return self._attempt(
            partial(ListedFiles, self.warehouse.path.spark, paths), run_id
        )

    def run_uploads(
        self, uploads_df: DataFrame, run_id: str | None = None
    ) -> RunSummary:
        """Process a DataFrame of uploaded files (``upload_id``, ``file_name``, ``file_bytes``)."""
        return self._attempt(partial(UploadInput, uploads_df), run_id)

    def _attempt(
        self, open_input: Callable[[], LogInput], run_id: str | None
    ) -> RunSummary:
        run = Run(self.warehouse.results, get_route_backend(self.route), run_id)
        if (
            run_id is not None
            and not CheckpointFile(self.warehouse.checkpoints, run_id).read()
        ):
            self.warehouse.results.refuse_known_run(run_id)
        route_handlers = {
            "stored": self._through_store,
            "direct": self._direct,
            "staged": self._through_batch_files,
        }
        settings = " ".join([self.route, *(report.name for report in self.reports)])
        with scratch_scope():
            source = open_input()
            load = ResumableLoad(
                self.warehouse,
                run.run_id,
                source,
                self.batching,
                self.waves,
                self.progress,
                settings,
            )
            run.began_no_later_than(datetime.fromisoformat(load.checkpoint.created_at))
            summary = route_handlers[self.route](run, load)
        load.finish()
        if self.route == "stored" and not self.keep:
            load.store.drop_rows()
        return summary

    def _through_store(self, run: Run, load: ResumableLoad) -> RunSummary:
        log = load.into_store()
        # Computing spans eagerly indexes the entire log, so skip it if an earlier attempt already saved them.
        if self.keep and not load.store.has_spans():
            load.store.save_spans(self.batching.spans(log))
        return self._save(
            run, load, log, lambda report: RECORD_COMPUTATIONS[report](log.records())
        )

    def _direct(self, run: Run, load: ResumableLoad) -> RunSummary:
        log = load.in_one_wave(AggregatedLog)
        with self._work_folder(run) as folder:
            return self._save(
                run,
                load,
                log,
                lambda report: AGGREGATE_COMPUTATIONS[report](log),
                folder,
            )

    def _through_batch_files(self, run: Run, load: ResumableLoad) -> RunSummary:
        log = load.in_one_wave(partial(CheckedLog, fields=RECORD_FIELDS))
        log.store_malformed_apart()
        with self._work_folder(run) as folder:
            write_batch_files(
                log.records(), self.batching.spans(log), folder / "batches"
            )
            parsed_df = staged.with_staged_fields(read_batch_lines(folder / "batches"))
            # Materialize so that validation and each report do not reparse the same text.
            staged_df = materialize(
                parsed_df.select("batch_file_id", "field_count", *reports.REPORT_FIELDS)
            )
            staged.warn_if_unusable(staged.count_faults_by_file(staged_df))
            return self._save(
                run,
                load,
                log,
                lambda report: STAGED_COMPUTATIONS[report](staged_df),
                folder,
            )

    def _save(
        self,
        run: Run,
        load: ResumableLoad,
        log: ParsedLog,
        compute_report: Callable[[Report], DataFrame],
        report_folder: SharedPath | None = None,
    ) -> RunSummary:
        """Save the reports and metadata concurrently, then write the run's row to ``etl_runs``."""

        def save_report(report: Report) -> None:
            self.progress.saving(report.table)
            report_df = compute_report(report)
            if report_folder:
                report_df = ReportFiles(report_folder, report).write(report_df).read()
            run.save_report(report, report_df)

        def save_malformed() -> None:
            self.progress.saving("run_malformed")
            run.save_malformed(log.malformed)

        def save_batches() -> BatchTiming:
            batches_df = self.batching.batches(log)
            timing = summarize_batch_timing(batches_df, load.waves)
            load.report_batches(timing.batches)
            self.progress.saving("run_batches")
            run.save_batches(batches_df, self.batching.configured_size)
            return timing

        flush_quarantine = partial(
            self.warehouse.quarantine.flush, log.malformed, run.run_id
        )
        report_tasks = (partial(save_report, report) for report in self.reports)
        *_, timing = run_concurrently(
            log.lines.sparkSession,
            *report_tasks,
            save_malformed,
            flush_quarantine,
            save_batches,
        )
        self.progress.saving("etl_runs")
        runtime = run.finish(log.counts, timing.batches, self.batching.configured_size)
        return RunSummary.of(run, runtime, log.counts, timing)

    @contextmanager
    def _work_folder(self, run: Run) -> Iterator[SharedPath]:
        folder = self.warehouse.work.new_folder(quote(run.run_id, safe=""))
        try:
            yield folder
        finally:
            if not self.keep:
                folder.remove()
