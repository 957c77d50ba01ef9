"""Paths on any file system that Spark can access.

Only an ``OwnedPath`` can be deleted, and one is only obtained by creating a file or folder. This prevents
the library from deleting pre-existing data.
"""

import uuid
from contextlib import suppress
from dataclasses import dataclass
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path to a file or folder that may or may not exist."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _hadoop(self):
        path = self._hadoop_class("Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        filesystem, path = self._hadoop()
        return filesystem.exists(path)

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme, as used by Spark's readers."""
        filesystem, path = self._hadoop()
        return filesystem.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        filesystem, path = self._hadoop()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def new_folder(self, prefix: str) -> "OwnedPath":
        """Create an empty, uniquely named subfolder."""
        folder = OwnedPath(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").uri)
        filesystem, path = folder._hadoop()
        if not filesystem.mkdirs(path):
            raise OSError(f"cannot create {folder}")
        return folder

    def move_to(self, target: "SharedPath") -> Self:
        """Move this path with a single rename. The target must not exist."""
        filesystem, path = self._hadoop()
        if target.exists():
            raise FileExistsError(target.uri)
        destination = target._hadoop()[1]
        filesystem.mkdirs(destination.getParent())
        if not filesystem.rename(path, destination):
            raise OSError(f"cannot move {self} to {target}")
        return type(self)(self.spark, target.uri)

    def read_text(self) -> str:
        filesystem, path = self._hadoop()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> "OwnedPath":
        """Write a small file atomically, so readers see either the old or the complete new contents."""
        filesystem, path = self._hadoop()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._replace_with(temp_path)
        return OwnedPath(self.spark, self.uri)

    def _replace_with(self, temp_path) -> None:
        filesystem, path = self._hadoop()
        with suppress(Py4JJavaError):
            if filesystem.rename(temp_path, path):
                return
        # HDFS and object stores require the OVERWRITE option to rename onto an existing file.
        rename_enum = self._hadoop_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            filesystem.getUri(), filesystem.getConf()
        )
        context.rename(temp_path, path, options)


class OwnedPath(SharedPath):
    """A file or folder that this process created."""

    def part(self, name: str) -> "OwnedPath":
        """Return the path of a child that this process wrote to this folder."""
        return OwnedPath(self.spark, (self / name).uri)

    def remove(self) -> None:
        filesystem, path = self._hadoop()
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)

    def remove_at_exit(self) -> None:
        filesystem, path = self._hadoop()
        filesystem.deleteOnExit(path)
