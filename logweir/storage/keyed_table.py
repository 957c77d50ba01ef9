"""A merge-on-read table with one current row per key. Upsert cost scales with the changed rows, not table size.

    <table>/commit=<name>/part=<number>/part-...
    <table>/_parts.json

An upsert writes only the changed rows, and a read selects the latest version of each key. The table is partitioned
by key. The ``_parts.json`` manifest lists each partition's commits, so only relevant partitions are read or compacted.
"""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweir.session import create_literal_df
from logweir.storage.files import OwnedPath, SharedPath
from logweir.storage.table import MAX_COMMIT_FOLDERS, get_commit_folder

NUM_KEY_BUCKETS = 16


def month_partition(date_column: str = "log_date") -> Column:
    """Return a monthly partition expression for a ``yyyy-MM-dd`` string column."""
    return F.hash(F.substring(date_column, 1, 7))


class KeyedTable:
    """A table partitioned by ``part``, an integer expression of the keys only (a hash bucket by default).

    A partition is compacted when it exceeds ``compact_after`` commits, which caps the number of versions per key.
    """

    def __init__(
        self,
        path: SharedPath,
        schema_ddl: str,
        keys: Sequence[str],
        part: Column | None = None,
        compact_after: int = MAX_COMMIT_FOLDERS,
    ):
        self._path = path
        self._schema = StructType.fromDDL(
            f"{schema_ddl}, change_number bigint, is_deleted boolean"
        )
        self._keys = list(keys)
        self._part = (
            F.pmod(F.xxhash64(*keys), F.lit(NUM_KEY_BUCKETS)) if part is None else part
        )
        self._compact_after = compact_after
        self._written: dict[tuple[str, str], OwnedPath] = {}

    def has_commit(self, commit_name: str) -> bool:
        """Return whether an upsert with this name has been committed."""
        return (self._path / get_commit_folder(commit_name)).exists()

    def read(
        self, among: DataFrame | None = None, partitions_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``among``, which holds some or all key columns.

        If the partition cannot be derived from ``among``, pass the partition IDs as a single-column ``partitions_df``.
        """
        if among is None:
            changes_df = self._changes(self._state()["commits"])
        else:
            partition_ids = (
                (among.select(self._part) if partitions_df is None else partitions_df)
                .distinct()
                .collect()
            )
            changes_df = self._changes(
                {f"part={partition_id}" for (partition_id,) in partition_ids}
            )
            changes_df = changes_df.join(among, among.columns, "left_semi").select(
                *changes_df.columns
            )
        return self._latest(changes_df).drop("change_number", "is_deleted")

    def added_to_stored(self, df: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Add each key's stored ``measures`` to those in ``df`` and set ``was_stored``. Evaluates ``df`` three times."""
        stored_df = self.read(among=df.select(*self._keys)).select(
            *self._keys, F.struct(*measures).alias("_stored")
        )
        sums = {
            measure: F.col(measure) + F.zeroifnull(F.col("_stored")[measure])
            for measure in measures
        }
        joined_df = df.join(stored_df, self._keys, "left")
        return joined_df.withColumns(
            {**sums, "was_stored": F.isnotnull("_stored")}
        ).drop("_stored")

    def upsert(
        self, df: DataFrame, commit_name: str, delete: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, deleting the keys of rows that match ``delete``.

        The rows and commit name are published together, so repeating a commit name is a no-op.
        """
        if self.has_commit(commit_name):
            return
        self._commit(
            df.withColumn("is_deleted", F.lit(False) if delete is None else delete),
            commit_name,
        )
        commits = self._state()["commits"]
        if partitions_to_compact := [
            partition
            for partition, folders in commits.items()
            if len(folders) > self._compact_after
        ]:
            self._commit(
                self._latest(self._changes(partitions_to_compact)),
                None,
                replacing=partitions_to_compact,
            )
            # Retain the files this compaction replaced, since in-flight queries may still be reading them.
            for folder, partition in list(self._written):
                if partition in partitions_to_compact and folder not in commits[
                    partition
                ] + self._state()["commits"].get(partition, []):
                    self._written.pop((folder, partition)).remove()

    def _commit(
        self, df: DataFrame, commit_name: str | None, replacing: Collection[str] = ()
    ) -> None:
        """Write a commit. The manifest is updated first, but only takes effect once the commit folder exists."""
        old_state = self._state()
        commit_folder = get_commit_folder(commit_name)
        staging_path = self._path.new_folder("_draft")
        versioned_df = df.withColumn("change_number", F.lit(old_state["number"] + 1))
        typed_df = versioned_df.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        try:
            partitioned_df = typed_df.withColumn("part", self._part).hint(
                "rebalance", "part"
            )
            partitioned_df.write.mode("append").partitionBy("part").parquet(
                staging_path.uri
            )
            partitions = [
                partition
                for partition in staging_path.names()
                if partition.startswith("part=")
            ]
            commits = {
                partition: folders
                for partition, folders in old_state["commits"].items()
                if partition not in replacing
            }
            commits |= {
                partition: [*commits.get(partition, []), commit_folder]
                for partition in partitions
            }
            new_state = {"number": old_state["number"] + 1, "commits": commits}
            (self._path / "_parts.json").write_text(
                json.dumps(
                    {"commit": commit_folder, "before": old_state, "after": new_state}
                )
            )
            commit_path = staging_path.move_to(self._path / commit_folder)
        finally:
            staging_path.remove()
        self._written |= {
            (commit_folder, partition): commit_path.part(partition)
            for partition in partitions
        }

    def _state(self) -> dict:
        manifest_path = self._path / "_parts.json"
        if not manifest_path.exists():
            return {"number": 0, "commits": {}}
        manifest = json.loads(manifest_path.read_text())
        return manifest[
            "after" if (self._path / manifest["commit"]).exists() else "before"
        ]

    def _changes(self, partitions: Collection[str]) -> DataFrame:
        commits = self._state()["commits"]
        paths = [
            (self._path / folder / partition).uri
            for partition in partitions
            for folder in commits.get(partition, [])
        ]
        if not paths:
            return create_literal_df(self._path.spark, [], self._schema).limit(0)
        return self._path.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self._keys).orderBy(
            F.desc("change_number")
        )
        ranked_df = changes_df.withColumn(
            "age", F.row_number().over(latest_first_window)
        )
        return ranked_df.where((F.col("age") == 1) & ~F.col("is_deleted")).drop("age")
