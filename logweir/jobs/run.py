"""Track a run's ID and timing, and persist its results under that ID."""

import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.jobs.checkpoint import Wave
from logweir.operators.batches import average_batch_size
from logweir.operators.checked_log import LineCounts
from logweir.operators.log_quality import malformed_summary
from logweir.operators.run_history import find_runs
from logweir.report_kinds import Report
from logweir.storage.result_store import ResultStore


class BatchTiming(NamedTuple):
    """Batch metrics, all 0 if there are no batches. A batch inherits the throughput of the wave that completed it."""

    batches: int
    total_wall_seconds: float
    peak_records_per_second: float
    slowest_batch_id: int


def summarize_batch_timing(batches_df: DataFrame, waves: Sequence[Wave]) -> BatchTiming:
    """Summarize timing for batches (``batch_id``, ``first_record_number``, ``record_count``) loaded in ``waves``."""
    last_record = F.col("first_record_number") + F.col("record_count") - 1
    wave_ends = F.array(
        *(F.lit(end).cast("long") for end in accumulate(wave.parsed for wave in waves))
    )
    by_wave = batches_df.groupBy(
        F.size(F.filter(wave_ends, lambda end: end < last_record)).alias("wave")
    )
    wave_stats = by_wave.agg(
        F.min("batch_id").alias("first"), F.count("*").alias("batches")
    ).collect()
    if not wave_stats:
        return BatchTiming(0, 0.0, 0.0, 0)
    rates = sorted((waves[row.wave].speed, row["first"]) for row in wave_stats)
    seconds = sum(wave.seconds for wave in waves)
    return BatchTiming(
        sum(row.batches for row in wave_stats),
        round(seconds, 4),
        round(rates[-1][0], 2),
        rates[0][1],
    )


@dataclass(frozen=True)
class RunSummary:
    """Metrics for a completed run. All timings are measured; see ``BatchTiming`` for the last three fields."""

    run_id: str
    backend: str
    total_lines: int
    parsed: int
    malformed: int
    parse_rate: float
    batches: int
    avg_batch_size: float
    runtime_seconds: float
    total_wall_seconds: float
    peak_records_per_second: float
    slowest_batch_id: int

    @classmethod
    def of(
        cls, run: "Run", runtime: float, counts: LineCounts, timing: BatchTiming
    ) -> "RunSummary":
        def divide_parsed(divisor: int, decimals: int) -> float:
            return float(round(Fraction(counts.parsed, divisor or 1), decimals))

        total_lines, (batch_count, *timing_metrics) = sum(counts), timing
        size_metrics = (
            total_lines,
            *counts,
            divide_parsed(total_lines, 6),
            batch_count,
            divide_parsed(batch_count, 2),
        )
        return cls(
            run.run_id, run.backend, *size_metrics, round(runtime, 3), *timing_metrics
        )


class Run:
    """A single run, timed from construction. Each result type is saved once; repeated saves are no-ops."""

    def __init__(
        self, store: ResultStore, backend: str = "spark", run_id: str | None = None
    ):
        self.run_id = run_id or str(uuid.uuid4())
        self.backend = backend
        self._store = store
        self._started_at = datetime.now(UTC)
        self._clock = time.monotonic()

    def began_no_later_than(self, timestamp: datetime) -> None:
        """Backdate the start time to that of an earlier attempt."""
        if timestamp < self._started_at:
            self._clock -= (self._started_at - timestamp).total_seconds()
            self._started_at = timestamp

    def saved(self, table: str) -> DataFrame:
        """Return this run's rows from a run table."""
        return find_runs(self._store.read(table), self.run_id)

    def save_report(self, report: Report, df: DataFrame) -> int:
        return self._store.save_report(report, self._tagged(df), self.run_id)

    def save_batches(self, batches_df: DataFrame, configured_size: int) -> int:
        """Save ``batch_id`` and ``record_count``. Timestamps are null because batches are processed together."""
        columns = {
            "batch_size_config": F.lit(configured_size),
            "records_in_batch": F.col("record_count"),
            "started_at": F.lit(None),
            "completed_at": F.lit(None),
        }
        tagged_df = self._tagged(batches_df.withColumns(columns)).hint("rebalance")
        return self._store.append("run_batches", tagged_df, self.run_id)

    def save_malformed(self, malformed_df: DataFrame) -> None:
        summary_df = malformed_summary(malformed_df).withColumn(
            "sample_lines", F.to_json("sample_lines")
        )
        self._store.append("run_malformed", self._tagged(summary_df), self.run_id)

    def finish(
        self, counts: LineCounts, batch_count: int, configured_size: int
    ) -> float:
        """Save the run's metadata row, making the run visible to reports, and return the runtime in seconds."""
        runtime = max(time.monotonic() - self._clock, 0.001)
        columns = {
            "batch_size": F.lit(configured_size),
            "total_records": F.lit(counts.parsed + counts.malformed),
            "malformed_records": F.lit(counts.malformed),
            "num_batches": F.lit(batch_count),
            "avg_batch_size": average_batch_size(
                F.lit(counts.parsed), F.lit(batch_count)
            ),
            "runtime_seconds": F.lit(runtime),
            "started_at": _truncate_to_seconds(self._started_at),
            "completed_at": _truncate_to_seconds(
                max(datetime.now(UTC), self._started_at)
            ),
        }
        single_row_df = self._store.spark.range(1, numPartitions=1)
        self._store.save_run(
            self.run_id, self._tagged(single_row_df.withColumns(columns)), self.run_id
        )
        self._store.create()
        return runtime

    def _tagged(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"run_id": F.lit(self.run_id), "backend": F.lit(self.backend)}
        )


def _truncate_to_seconds(timestamp: datetime) -> Column:
    """Truncate a UTC timestamp to seconds, passing it as a string so time zone settings cannot shift it."""
    return F.lit(timestamp.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
