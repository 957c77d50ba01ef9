"""Intermediate tables in the cluster's shared checkpoint folder.

Unlike a cached DataFrame, a materialized table survives executor loss, truncates the lineage of iterative jobs
and gives the optimizer accurate size statistics. A scratch folder is deleted when its enclosing
``scratch_scope`` exits or, outside any scope, when the application exits.
"""

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from logweir.storage.files import OwnedPath, SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Small row groups let many tasks read the output of one large task in parallel.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(8 * 1024 * 1024)}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ACTIVE_WRITER_COUNTS: Counter[SparkSession] = Counter()
_PREVIOUS_CLEANUP_SETTINGS: dict[SparkSession, str] = {}
_WRITERS_LOCK = threading.Lock()

_SCOPE: ContextVar[list[OwnedPath] | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> OwnedPath:
    """Create an empty folder that is deleted when the enclosing scope or the application exits."""
    folder = SharedPath(spark, _shared_root(spark)).new_folder("logweir")
    folder.remove_at_exit()
    if (scope_folders := _SCOPE.get()) is not None:
        scope_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch tables created in this scope on exit. Intended for jobs that write out all their results."""
    scope_folders: list[OwnedPath] = []
    token = _SCOPE.set(scope_folders)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for folder in scope_folders:
            folder.remove()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup, since the files are not read again once a table is written."""
    with _WRITERS_LOCK:
        if not _ACTIVE_WRITER_COUNTS[spark]:
            _PREVIOUS_CLEANUP_SETTINGS[spark] = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _ACTIVE_WRITER_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _WRITERS_LOCK:
            _ACTIVE_WRITER_COUNTS[spark] -= 1
            if not _ACTIVE_WRITER_COUNTS[spark]:
                del _ACTIVE_WRITER_COUNTS[spark]
                spark.conf.set(
                    _SHUFFLE_CLEANUP_SETTING, _PREVIOUS_CLEANUP_SETTINGS.pop(spark)
                )


class ScratchTable:
    """A DataFrame materialized to scratch storage. As a context manager, it deletes its files on exit.

    With ``bucket_by``, later joins and aggregations on that column do not shuffle ``rows``. Each task
    writes one file per bucket in its input, so the rows should already be clustered by that column.
    """

    def __init__(
        self,
        rows: DataFrame,
        bucket_by: str | None = None,
        options: Mapping[str, str] | None = None,
    ):
        spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = create_scratch_folder(spark)
        writer = (
            rows.write.mode("append")
            .format("parquet")
            .options(**{**SMALL_ROW_GROUP_OPTIONS, **(options or {})})
        )
        if bucket_by is None:
            with _shuffle_cleanup_enabled(spark):
                writer.save(self._folder.uri)
            self.rows = self.read(spark)
            return
        # Bucketing metadata requires a catalog table. The table is external, so dropping it keeps the files.
        table_name = self._folder.name.replace("-", "_")
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with _shuffle_cleanup_enabled(spark):
            writer.bucketBy(num_buckets, bucket_by).saveAsTable(
                table_name, path=self._folder.qualified()
            )
        self.rows = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with ``spark``, which can be any session of the same application."""
        return spark.read.schema(self._schema).parquet(self._folder.uri)

    def remove(self) -> None:
        self._folder.remove()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage so that all later uses read the same rows."""
    return ScratchTable(rows).rows


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> ScratchTable:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(ScratchTable, build_df())
