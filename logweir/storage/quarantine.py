"""Malformed lines, stored in full as JSON Lines for inspection and recovery."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.storage.files import SharedPath
from logweir.storage.table import Table

logger = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = "file string, line_number bigint, batch_id bigint, reason string, raw_line string, file_id bigint"


class Quarantine:
    """A table of malformed lines. Entries include a null ``batch_id`` because malformed lines belong to no batch."""

    def __init__(self, path: SharedPath):
        self.table = Table(
            path, _QUARANTINE_SCHEMA, "json", {"ignoreNullFields": "false"}
        )

    def append(self, malformed_df: DataFrame, commit_name: str) -> int:
        """Append the lines atomically, once per ``commit_name``, and return the number written."""
        entries_df = malformed_df.withColumns(
            {"file": F.col("file_name"), "batch_id": F.lit(None)}
        )
        return self.table.append(entries_df, commit_name)

    def flush(self, malformed_df: DataFrame, commit_name: str) -> int:
        """Like ``append``, but log failures and let the run continue, since the lines are still in the source log."""
        try:
            written_count = self.append(malformed_df, commit_name)
        except (OSError, PySparkException, Py4JJavaError) as error:
            logger.warning(
                "could not write to the quarantine at %s: %s", self.table.path, error
            )
            return 0
        logger.info("quarantined %d lines", written_count)
        return written_count

    def read(self) -> DataFrame:
        entries_df = self.table.read().withColumnRenamed("file", "file_name")
        return entries_df.select(
            "file_id", "line_number", "file_name", "batch_id", "reason", "raw_line"
        )
