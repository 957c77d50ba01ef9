"""Ingestion ledger that tracks every log file received by a streaming job."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.skew import salted_join
from logweir.storage.files import SharedPath
from logweir.storage.scratch import materialize
from logweir.storage.table import Table

logger = logging.getLogger(__name__)

_LEDGER_SCHEMA = "file_id bigint, file_name string, content string, file_state string, outcome string, delivery string"


class FileLedger:
    """Records each file's ingestion ``outcome``: ``loaded``, ``copy``, ``empty`` or ``corrupt``.

    Files have the same ``content`` key if their bytes are equal and both or neither have a ``.gz`` extension.
    """

    def __init__(self, path: SharedPath, skip_duplicates: bool):
        self.table = Table(path, _LEDGER_SCHEMA, names_kept=1)
        self._skips_copies = skip_duplicates

    def enter(self, files: DataFrame, commit_name: str) -> DataFrame:
        """Idempotently record a micro-batch's file outcomes, warn about skipped files, and return the files to load."""
        files = materialize(
            files.withColumn(
                "content",
                F.concat_ws(":", F.col("file_name").endswith(".gz"), "digest"),
            )
        )
        if not self.table.has_commit(commit_name):
            self.table.append(
                self._decided(files).withColumn("delivery", F.lit(commit_name)),
                commit_name,
            )
            self.table.compact_if_fragmented()
        entries = self.table.read().where(F.col("delivery") == commit_name)
        is_loaded = F.col("outcome") == "loaded"
        for file_name, outcome in (
            entries.where(~is_loaded).select("file_name", "outcome").toLocalIterator()
        ):
            logger.warning("skipped %s: %s", file_name, outcome)
        return files.join(entries.where(is_loaded), "file_id", "left_semi")

    def _decided(self, files: DataFrame) -> DataFrame:
        outcome = F.when(F.col("file_state") != "ok", F.col("file_state"))
        if not self._skips_copies:
            return files.withColumn("outcome", outcome.otherwise("loaded"))
        first_file_ids = files.groupBy("content").agg(F.min("file_id").alias("first"))
        joined = salted_join(
            files,
            first_file_ids.join(self.table.read(), "content", "left_anti"),
            "content",
            "left",
        )
        is_first = F.col("file_id") == F.col("first")
        return joined.withColumn(
            "outcome", outcome.when(is_first, "loaded").otherwise("copy")
        )
