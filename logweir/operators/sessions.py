"""Sessionization: group each host's requests into sessions separated by an inactivity gap.

Records are pre-aggregated by host and time bucket. The bucket width equals the maximum gap, so all
records in a bucket belong to one session. Even a high-volume host produces only one span per bucket,
and these spans are then merged into sessions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import MINUTE, time_bucket_start
from logweir.functions.http import is_error
from logweir.operators.parsing import with_epoch_second
from logweir.operators.reports import sum_columns, volume_aggregates

SESSION_GAP = 30 * MINUTE
SPAN_MEASURES = ("request_count", "total_bytes", "error_count")


def activity_spans(
    records: DataFrame, gap: int = SESSION_GAP, extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate measures by host and time bucket, with ``session_start`` and ``session_end`` in epoch seconds."""
    by_bucket = with_epoch_second(records).groupBy(
        "host", time_bucket_start(F.col("second"), gap).alias("slot")
    )
    return by_bucket.agg(
        F.min("second").alias("session_start"),
        F.max("second").alias("session_end"),
        *volume_aggregates(),
        F.count_if(is_error()).alias("error_count"),
        *extra_aggregates,
    ).drop("slot")


def with_session(spans: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Add ``session``, the start of each span's session in epoch seconds. Spans may overlap."""
    span_start = F.col("session_start")
    host_window = Window.partitionBy("host").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        max_previous_end.isNull() | (span_start - max_previous_end > gap), span_start
    )
    return spans.withColumn("session", new_session_start).withColumn(
        "session", F.max("session").over(host_window)
    )


def merge_session_spans(
    spans: DataFrame, extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    """Merge the output of ``with_session`` into one span per session."""
    merged_df = spans.groupBy("host", "session").agg(
        F.max("session_end").alias("session_end"),
        *sum_columns(*SPAN_MEASURES),
        *extra_aggregates,
    )
    return merged_df.withColumnRenamed("session", "session_start")


def with_timestamps(sessions: DataFrame) -> DataFrame:
    """Convert session start and end from epoch seconds to timestamps."""
    return sessions.withColumns(
        {
            column: F.timestamp_seconds(column)
            for column in ("session_start", "session_end")
        }
    )


def visitor_sessions(records: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Return sessions with their measures and entry and exit paths. Only inactivity over ``gap`` splits a session."""
    request = F.struct("second", "record_id", "resource_path")
    spans = activity_spans(
        records, gap, [F.min(request).alias("entry"), F.max(request).alias("exit")]
    )
    path_aggregates = [
        F.min("entry")["resource_path"].alias("entry_path"),
        F.max("exit")["resource_path"].alias("exit_path"),
    ]
    return with_timestamps(
        merge_session_spans(with_session(spans, gap), path_aggregates)
    )
