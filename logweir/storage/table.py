"""A file-based table with atomic, idempotent writes.

    <table>/v000002/commit=<name>/part-...

Spark writes to a hidden staging folder, which is then committed with a single rename. An append adds a commit
folder to the latest version, and an overwrite creates a new version. As a result, an interrupted job leaves the
table unchanged, a table can be rewritten from its own rows, and ``spark.read`` on the latest version
folder returns the current rows. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.session import create_literal_df
from logweir.storage.files import OwnedPath, SharedPath

MAX_COMMIT_FOLDERS = 16

_VERSION_PATTERN = re.compile(r"v(\d{6,})")
_COMMIT_PREFIX = "commit="
_COMPACTED_COMMITS = "_compacted_commits"


class Table:
    """A versioned table. Writes cast columns to the declared schema by name and drop any extra columns.

    ``names_kept`` limits how many commit names a rewrite retains. Use it only if commit names sort in
    ascending order and only the latest appends can be retried.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: StructType | str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
        names_kept: int | None = None,
    ):
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._format = file_format
        self._options = dict(options or {})
        self._partition_by = list(partition_by)
        self._names_kept = names_kept
        self._written: dict[OwnedPath, int] = {}

    def exists(self) -> bool:
        return self._version() > 0

    def create(self) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        is_missing = not self.exists()
        if is_missing:
            self.clear()
        return is_missing

    def location(self) -> SharedPath:
        """Return the folder of the current version."""
        return self._folder(self._version())

    def superseded(self) -> list[SharedPath]:
        """Return the folders of superseded versions. They are no longer read, so their owner may delete them."""
        return [self._folder(version) for version in self._versions()[:-1]]

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes are not visible in the returned DataFrame."""
        if not self.exists():
            return self._no_rows()
        reader = (
            self.path.spark.read.format(self._format)
            .options(**self._options)
            .schema(self.schema)
        )
        return reader.load(self.location().uri).select(*self.schema.fieldNames())

    def has_commit(self, commit_name: str) -> bool:
        """Return whether the current version includes the named commit."""
        folder = get_commit_folder(commit_name)
        return (
            self.location() / folder
        ).exists() or folder in self._compacted_commits()

    def commit_folders(self) -> list[str]:
        """Return the names of the commit folders in the current version."""
        return [
            name for name in self.location().names() if name.startswith(_COMMIT_PREFIX)
        ]

    def append(self, df: DataFrame, commit_name: str | None = None) -> int:
        """Append ``df`` and return the number of rows written. Empty input or a repeated ``commit_name`` is a no-op."""
        if commit_name and self.has_commit(commit_name):
            return 0
        with self.appending(commit_name) as staging_dir:
            if not (row_count := self.write(df, staging_dir)):
                staging_dir.remove()
        return row_count

    @contextmanager
    def appending(self, commit_name: str | None) -> Iterator[OwnedPath]:
        """Yield an empty staging folder and commit it on exit, unless the ``with`` block raises or deletes it."""
        with self._draft() as staging_dir:
            yield staging_dir
            if staging_dir.exists():
                version = max(self._version(), 1)
                self._written[
                    staging_dir.move_to(
                        self._folder(version) / get_commit_folder(commit_name)
                    )
                ] = version

    def write(self, df: DataFrame, folder: SharedPath) -> int:
        """Write ``df`` to a staging folder in the table's format and return the row count."""
        observation = Observation()
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        writer = typed_df.observe(observation, F.count("*").alias("rows")).write.mode(
            "append"
        )
        writer.format(self._format).options(**self._options).partitionBy(
            self._partition_by
        ).save(folder.uri)
        return observation.get["rows"]

    def replace(self, df: DataFrame, keep_commit_names: bool = False) -> int:
        """Overwrite the table with ``df`` and return the row count.

        With ``keep_commit_names``, earlier appends still count as committed, so retrying them remains a no-op.
        """
        version = self._version() + 1
        commit_folder = get_commit_folder(None)
        with self._draft() as staging_dir:
            row_count = self.write(df, staging_dir / commit_folder)
            if keep_commit_names:
                previous_commits = sorted(
                    {*self._compacted_commits(), *self.commit_folders()}, reverse=True
                )
                (staging_dir / _COMPACTED_COMMITS).write_text(
                    "\n".join(previous_commits[: self._names_kept])
                )
            version_dir = staging_dir.move_to(self._folder(version))
        self._written[version_dir.part(commit_folder)] = version
        # Retain the previous version for queries that are still reading it.
        self._remove_written(before_version=version - 1)
        return row_count

    def compact_if_fragmented(
        self,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        most_folders: int = MAX_COMMIT_FOLDERS,
    ) -> None:
        """Compact the table into well-sized files if it has more than ``most_folders`` commit folders."""
        if len(self.commit_folders()) > most_folders:
            compacted_df = (
                transform(self.read()) if transform else self.read().hint("rebalance")
            )
            self.replace(compacted_df, keep_commit_names=True)

    def clear(self) -> None:
        """Truncate the table, keeping its schema."""
        self.replace(self._no_rows())

    def begin_version(self) -> SharedPath:
        """Start a new, empty version without writing any files, and return its location."""
        with self._draft() as staging_dir:
            return staging_dir.move_to(self._folder(self._version() + 1))

    def drop_rows(self) -> None:
        """Truncate the table and delete the files written by this instance."""
        self.remove_own_writes()
        if self.commit_folders():
            self.begin_version()

    def remove_own_writes(self) -> None:
        """Delete the files written by this instance. Overwritten rows are not restored."""
        self._remove_written(before_version=self._version() + 1)

    def remove_own_superseded(self) -> None:
        """Delete the files written by this instance that belong to superseded versions."""
        self._remove_written(before_version=self._version())

    def _remove_written(self, before_version: int) -> None:
        for folder in [
            folder
            for folder, version in self._written.items()
            if version < before_version
        ]:
            folder.remove()
            del self._written[folder]

    def _compacted_commits(self) -> list[str]:
        manifest = self.location() / _COMPACTED_COMMITS
        return manifest.read_text().split() if manifest.exists() else []

    def _versions(self) -> list[int]:
        return sorted(
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self.path.names())
            if match
        )

    def _version(self) -> int:
        return max(self._versions(), default=0)

    def _folder(self, version: int) -> SharedPath:
        return self.path / f"v{version:06d}"

    def _no_rows(self) -> DataFrame:
        return create_literal_df(self.path.spark, [], self.schema).limit(0)

    @contextmanager
    def _draft(self) -> Iterator[OwnedPath]:
        staging_dir = self.path.new_folder("_draft")
        try:
            yield staging_dir
        finally:
            staging_dir.remove()


def get_commit_folder(commit_name: str | None) -> str:
    """Return a commit's folder name. Unnamed commits get a unique name that sorts first."""
    return _COMMIT_PREFIX + quote(commit_name or f"0{uuid.uuid4().hex}", safe="")
