"""Storage layout for all persisted run data under a single root folder."""

from pyspark.sql import SparkSession

from logweir.storage.files import SharedPath
from logweir.storage.quarantine import Quarantine
from logweir.storage.record_store import RecordStore
from logweir.storage.result_store import ResultStore


class Warehouse:
    """The stores and folders under a warehouse root, created lazily on first write."""

    def __init__(self, path: SharedPath):
        self.path = path
        self.results = ResultStore(path / "results")
        self.quarantine = Quarantine(path / "quarantine")
        self.archive = path / "archive"
        self.work = path / "work"
        self.checkpoints = path / "checkpoints"

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(SharedPath(spark, str(folder)))

    def record_store(self, names_kept: int | None = None) -> RecordStore:
        """Return a new instance on every call, so that a job deleting its own load cannot delete another job's."""
        return RecordStore(self.path / "records", names_kept)
