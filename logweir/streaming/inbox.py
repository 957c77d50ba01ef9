"""The landing folder for a streaming job's input files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.sources.log_paths import FILE_METADATA_SCHEMA, list_files_recursively
from logweir.storage.files import SharedPath
from logweir.storage.table import Table


@dataclass(frozen=True)
class Inbox:
    """A landing folder for Parquet files or, with ``has_log_files``, plain and gzip log files of any name and size.

    Files must be moved in atomically. ``max_files`` limits the number of files per micro-batch.
    """

    folder: SharedPath
    has_log_files: bool = False
    max_files: int | None = None

    def stream(self, schema: StructType | str) -> DataFrame:
        """Read the folder's Parquet files as a streaming DataFrame."""
        # By default, Spark ignores files last modified more than a week before the newest file.
        reader = self.folder.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.schema(schema).parquet(self.folder.uri)


class FileArrivalLog:
    """A table of the log files discovered in an inbox, readable as a streaming source.

    Spark's file source would skip names starting with ``_`` or ``.`` and load each file into memory. This
    stream carries only file metadata instead, and each micro-batch is read like any other list of files.
    A file's ID is a hash of its path and, with ``again_if_replaced``, its size and modification time.
    """

    def __init__(self, inbox: Inbox, path: SharedPath, again_if_replaced: bool):
        self._inbox = inbox
        self._identity = (
            ("path", "size", "modified") if again_if_replaced else ("path",)
        )
        self._table = Table(
            path,
            FILE_METADATA_SCHEMA,
            options={"maxRecordsPerFile": str(inbox.max_files or 0)},
        )

    def announce(self) -> None:
        """Scan the inbox and append the metadata of any new files."""
        files_df = list_files_recursively(self._inbox.folder).withColumn(
            "file_id", F.xxhash64(*self._identity)
        )
        self._table.append(
            files_df.join(self._table.read(), "file_id", "left_anti").orderBy(
                "modified", "path"
            )
        )

    def stream(self) -> DataFrame:
        if not self._table.exists():
            self._table.begin_version()
        return Inbox(
            self._table.location(), max_files=self._inbox.max_files and 1
        ).stream(FILE_METADATA_SCHEMA)
