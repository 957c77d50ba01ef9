"""A folder of text files for downstream tools that holds only the latest output."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.session import create_literal_df
from logweir.storage.files import OwnedPath, SharedPath

_MANIFEST_NAME = "_output_files"
_REPLACED_NAME = "_replaced"


class OutputFolder:
    """An output folder that tracks its files in a manifest and never modifies unlisted files.

    Replaced files are deleted if this instance wrote them. Files from an earlier process are moved to the sibling
    ``_replaced`` folder for their owner to delete. An interrupted write is repaired by the next write.
    """

    def __init__(
        self,
        parent: SharedPath,
        name: str,
        file_format: str,
        options: Mapping[str, str] | None = None,
    ):
        self.path = parent / name
        self._parent = parent
        self._format = file_format
        self._options = dict(options or {})
        self._written: dict[str, OwnedPath] = {}

    def files(self) -> list[SharedPath]:
        """Return the files of the latest output in manifest order."""
        existing_names = set(self.path.names())
        manifest_names = (
            (self.path / _MANIFEST_NAME).read_text().split()
            if _MANIFEST_NAME in existing_names
            else []
        )
        return [self.path / name for name in manifest_names if name in existing_names]

    def replace(self, df: DataFrame) -> int:
        """Overwrite the output with ``df`` and return the row count. If computing ``df`` fails, nothing changes."""
        staging_dir = self._parent.new_folder("_draft")
        observation = Observation()
        try:
            writer = df.observe(observation, F.count("*").alias("rows")).write.mode(
                "append"
            )
            writer.format(self._format).options(**self._options).save(staging_dir.uri)
            self._publish(
                staging_dir,
                [name for name in staging_dir.names() if name.startswith("part-")],
            )
        finally:
            staging_dir.remove()
        return observation.get["rows"]

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the latest output, or return an empty DataFrame if there is none."""
        if not (files := self.files()):
            return create_literal_df(self.path.spark, [], schema)
        reader = (
            self.path.spark.read.format(self._format)
            .options(**self._options)
            .schema(schema)
        )
        return reader.load([file.uri for file in files])

    def _publish(self, staging_dir: OwnedPath, file_names: list[str]) -> None:
        old_files = self.files()
        replaced_dir = (
            self._parent / _REPLACED_NAME / f"{self.path.name}-{uuid.uuid4().hex}"
        )
        (self.path / _MANIFEST_NAME).write_text(
            "\n".join([*(file.name for file in old_files), *file_names])
        )
        for file in old_files:
            if file.name in self._written:
                self._written[file.name].remove()
            else:
                file.move_to(replaced_dir / file.name)
        self._written = {
            name: staging_dir.part(name).move_to(self.path / name)
            for name in file_names
        }
