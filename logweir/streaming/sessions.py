"""Streaming sessionization of visitor activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import DAY
from logweir.operators import sessions
from logweir.storage.files import SharedPath
from logweir.storage.keyed_table import KeyedTable
from logweir.storage.scratch import ScratchTable
from logweir.streaming.job import RECORDS_INPUT, StreamJob, get_commit_name

# Sentinel partition for sessions that extend past the day after they start. It cannot collide with a real epoch day.
_LONG_SESSIONS_PARTITION = -(10**9)


class VisitorSessions(StreamJob):
    """Maintains visitor sessions, using the session table itself as state.

    Spark's session windows either need a watermark or emit every session after every micro-batch. Instead,
    each micro-batch is merged with the stored sessions of its hosts, and only the sessions it creates,
    extends or merges are written. Sessions are partitioned by start day, so a micro-batch reads only
    the days around its own records.
    """

    input = RECORDS_INPUT
    output_mode = "append"

    def __init__(self, folder: SharedPath, gap: int = sessions.SESSION_GAP):
        schema = (
            "host string, session_start bigint, session_end bigint, request_count bigint, "
            "total_bytes bigint, error_count bigint"
        )
        start_day = _to_epoch_day(F.col("session_start"))
        end_day = _to_epoch_day(F.col("session_end"))
        partition = F.when(end_day - start_day <= 1, start_day).otherwise(
            _LONG_SESSIONS_PARTITION
        )
        keys = ["host", "session_start", "session_end"]
        super().__init__(
            folder, KeyedTable(folder / "sessions", schema, keys, partition)
        )
        self._gap = gap

    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        is_old = F.col("is_old")
        start = F.col("session_start")
        end = F.col("session_end")
        with ScratchTable(sessions.activity_spans(batch_df, self._gap)) as incoming:
            partitions = F.array_append(
                F.sequence(
                    _to_epoch_day(start - self._gap) - 1, _to_epoch_day(end + self._gap)
                ),
                _LONG_SESSIONS_PARTITION,
            )
            existing = self.sink.read(
                incoming.select("host"), incoming.select(F.explode(partitions))
            ).withColumn("is_old", F.lit(True))
            spans = sessions.with_session(
                existing.unionByName(incoming.withColumn("is_old", F.lit(False))),
                self._gap,
            )
            updated = sessions.merge_session_spans(
                spans, [F.bool_and(is_old).alias("is_old")]
            ).where(~is_old)
            is_extended = (start != F.col("session")) | (
                end != F.max(end).over(Window.partitionBy("host", "session"))
            )
            superseded = (
                spans.withColumn("has_grown", is_extended)
                .where("is_old and has_grown")
                .select(updated.columns)
            )
            self.sink.upsert(
                updated.unionByName(superseded),
                get_commit_name(batch_number),
                delete=is_old,
            )

    def result(self) -> DataFrame:
        return sessions.with_timestamps(self.sink.read())


def _to_epoch_day(epoch_second: Column) -> Column:
    return F.floor(epoch_second / DAY)
