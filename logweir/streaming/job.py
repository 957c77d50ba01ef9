"""Base class and shared helpers for streaming jobs.

Log records can arrive days late and none may be dropped, so no job sets a watermark. State therefore
grows with the number of keys, and is kept in RocksDB rather than on the heap. Every commit is named
after its micro-batch, so replaying a micro-batch after a restart is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from logweir.schemas import ACCESS_RECORDS_SCHEMA, LOG_LINES_SCHEMA, TABLE_SCHEMAS
from logweir.session import temporary_settings
from logweir.sources.log_files import LogFiles, unpack_uploads
from logweir.sources.log_paths import read_files
from logweir.storage.files import SharedPath
from logweir.storage.keyed_table import KeyedTable
from logweir.storage.scratch import scratch_scope
from logweir.storage.table import MAX_COMMIT_FOLDERS, Table
from logweir.streaming.inbox import FileArrivalLog, Inbox
from logweir.streaming.ledger import FileLedger

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class InputSpec(NamedTuple):
    """A job's input schema, and the columns that sort a stored input table in arrival order."""

    schema: StructType
    arrival_order: Sequence[str]


LINES_INPUT = InputSpec(LOG_LINES_SCHEMA, ("file_id", "line_number"))
RECORDS_INPUT = InputSpec(ACCESS_RECORDS_SCHEMA, ("record_id",))
UPLOADS_INPUT = InputSpec(TABLE_SCHEMAS["log_uploads"], ("upload_id",))


class StreamJob(ABC):
    """Incrementally updates the ``sink`` table under ``folder`` from files that arrive in an inbox.

    The checkpoint is stored in the same folder, since it is only valid together with the job's tables.
    So is the ``ledger`` of a job that ingests whole files. Such a job stores their lines and is stateless.
    """

    input: ClassVar[InputSpec]
    output_mode: ClassVar[str] = "update"
    skips_copies: ClassVar[bool] = False
    settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, folder: SharedPath, sink: Table | KeyedTable):
        self.folder = folder
        self.sink = sink
        self.ledger = FileLedger(folder / "ledger", self.skips_copies)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's stateful streaming transformations."""
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_number: int) -> None:
        """Write the output of ``transform`` for one micro-batch. Batch numbers start at 1."""

    def condense(self, df: DataFrame) -> DataFrame:
        """Return the rows that an append-only sink should contain after compaction."""
        return df.hint("rebalance")

    def result(self) -> DataFrame:
        """Read the current result from the stored tables."""
        return self.sink.read()

    def start(
        self, inbox: Inbox, state_partitions: int | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        ``state_partitions`` only applies on the first start and defaults to the number of shuffle partitions.
        Log files that arrive later are only discovered by ``follow``.
        """
        if inbox.has_log_files:
            self._arrivals(inbox).announce()
            stream = self._arrivals(inbox).stream()
            unpack = read_files
        else:
            stream = inbox.stream(self.input.schema)
            unpack = unpack_uploads if self.input is UPLOADS_INPUT else None
        writer = self.transform(stream).writeStream
        writer = writer.outputMode(self.output_mode).foreachBatch(
            partial(self._store_batch, unpack)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        shuffle_conf = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with temporary_settings(
            inbox.folder.spark,
            {**_STATE_STORE_SETTINGS, **self.settings, **shuffle_conf},
        ):
            return writer.start(checkpointLocation=(self.folder / "checkpoint").uri)

    def catch_up(self, inbox: Inbox, state_partitions: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(inbox, state_partitions, availableNow=True).awaitTermination()

    def follow(self, inbox: Inbox, interval_seconds: float) -> None:
        """Process files as they arrive, until the streaming query is stopped or fails."""
        query = self.start(inbox, processingTime=f"{interval_seconds} seconds")
        try:
            while not query.awaitTermination(interval_seconds):
                if inbox.has_log_files:
                    self._arrivals(inbox).announce()
        finally:
            query.stop()

    def _arrivals(self, inbox: Inbox) -> FileArrivalLog:
        if self.input is RECORDS_INPUT:
            raise ValueError("this job takes parsed records, not log files")
        return FileArrivalLog(
            inbox, self.folder / "arrivals", again_if_replaced=self.skips_copies
        )

    def _store_batch(
        self,
        unpack: Callable[[DataFrame], LogFiles] | None,
        batch_df: DataFrame,
        batch_id: int,
    ) -> None:
        batch_number = batch_id + 1
        with scratch_scope():
            if unpack:
                log_files = unpack(batch_df)
                batch_df = log_files.lines_of(
                    self.ledger.enter(log_files.files(), get_commit_name(batch_number))
                )
            elif self.sink.has_commit(get_commit_name(batch_number)):
                # The write will be skipped, but Spark's state advances only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()
            self.store(batch_df, batch_number)
        if isinstance(self.sink, Table):
            # Compact less often as the table grows, to keep write amplification bounded.
            self.sink.compact_if_fragmented(
                self.condense, max(MAX_COMMIT_FOLDERS, batch_number // 4)
            )


def get_commit_name(batch_number: int) -> str:
    """Return the commit name under which a micro-batch is written exactly once to each table."""
    return f"delivery-{batch_number:06d}"


def compute_running_totals(
    stream: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key, setting ``is_new`` in the micro-batch where a key first appears.

    Unlike ``dropDuplicates``, an aggregation combines equal keys before the shuffle, so a heavily
    duplicated key does not overload one task. In a stream, ``current_timestamp`` is constant per micro-batch.
    """
    grouped = stream.withColumn("arrival", F.current_timestamp()).groupBy(*keys)
    return grouped.agg(
        (F.min("arrival") == F.max("arrival")).alias("is_new"), *aggregates
    )
