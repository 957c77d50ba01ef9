"""Read log files of any name and size from a shared file system.

Tasks open the files directly through Arrow's file systems. Spark's built-in readers would skip names that
begin with ``_`` or ``.``, strip a byte order mark, and decompress files with extensions other than ``.gz``.
A plain file is split into byte ranges; a gzip file is streamed by a single task.
"""

import math
import re
from collections.abc import Iterator, Sequence
from io import BufferedReader
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.session import runs_in_tasks
from logweir.sources.log_files import LogFiles, read_file_ranges
from logweir.storage.files import SharedPath
from logweir.storage.scratch import materialize

RANGE_BYTES = 64 * 1024 * 1024

FILE_METADATA_SCHEMA = (
    "file_id bigint, path string, file_name string, size bigint, modified bigint"
)

_MAX_MISSING_FILES_SHOWN = 10
_PATHS_PER_TASK = 1000
_READ_AHEAD_BYTES = 4 * 1024 * 1024
_URI_PATTERN = re.compile(r"([A-Za-z][\w+.-]*):(?://([^/]*))?(/.*)", re.DOTALL)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def read_log_paths(
    spark: SparkSession, paths: Sequence[str], range_bytes: int = RANGE_BYTES
) -> LogFiles:
    """Read files, assigning ``file_id`` from 1 in list order. Paths are not deduplicated."""
    return read_files(get_file_metadata(spark, paths), range_bytes)


def get_file_metadata(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return a ``FILE_METADATA_SCHEMA`` row per path. Raise ``FileNotFoundError`` if a path is not a file."""
    root, working_dir = (
        SharedPath(spark, base_path).qualified().rstrip("/") for base_path in ("/", ".")
    )
    qualified_paths = [
        (
            path
            if _URI_PATTERN.fullmatch(path)
            else root + path if path.startswith("/") else f"{working_dir}/{path}"
        )
        for path in map(str, paths)
    ]
    columns = {
        "file_id": pa.array(range(1, len(paths) + 1), pa.int64()),
        "path": pa.array(qualified_paths, pa.string()),
    }
    paths_df = spark.createDataFrame(pa.table(columns)).repartition(
        len(paths) // _PATHS_PER_TASK + 1
    )
    files_df = materialize(paths_df.mapInArrow(_stat_files, FILE_METADATA_SCHEMA))
    if (
        missing_files := files_df.where(F.isnull("size"))
        .orderBy("file_id")
        .limit(_MAX_MISSING_FILES_SHOWN)
        .collect()
    ):
        raise FileNotFoundError(
            f"no such log file: {', '.join(file.path for file in missing_files)}"
        )
    return files_df


def list_files_recursively(folder: SharedPath) -> DataFrame:
    """Return a ``FILE_METADATA_SCHEMA`` row, with a null ``file_id``, for each file in a folder and its subfolders."""
    folder_df = folder.spark.range(1, numPartitions=1).select(
        F.lit(folder.qualified()).alias("path")
    )
    return folder_df.mapInArrow(_list_folders, FILE_METADATA_SCHEMA)


def read_files(files: DataFrame, range_bytes: int = RANGE_BYTES) -> LogFiles:
    """Read the files described by a DataFrame of ``FILE_METADATA_SCHEMA`` rows."""
    size, start = F.col("size"), F.col("start")
    max_start = F.when(F.col("file_name").endswith(".gz") | (size == 0), 0).otherwise(
        size - 1
    )
    ranges_df = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), max_start, F.lit(range_bytes)))
    )
    end = F.least(start + range_bytes, size)
    range_count, total_bytes = ranges_df.agg(F.count("*"), F.sum(end - start)).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil((total_bytes or 0) / RANGE_BYTES), min(range_count, parallelism), 1
    )
    return read_file_ranges(
        ranges_df.repartition(num_partitions),
        F.col("path"),
        _FileSystemCache().open,
        start,
        end,
    )


@runs_in_tasks
class _FileSystemCache:
    """Caches connections so that a task connects to each file system only once."""

    def __init__(self):
        self._connected: dict[tuple[str, str | None], tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, uri_path = _URI_PATTERN.fullmatch(path).groups()
        if (scheme, authority) not in self._connected:
            uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
            self._connected[scheme, authority] = fs.FileSystem.from_uri(uri)
        filesystem, root = self._connected[scheme, authority]
        return filesystem, root.rstrip("/") + uri_path

    def open(self, path: str) -> BinaryIO:
        filesystem, fs_path = self.locate(path)
        return BufferedReader(filesystem.open_input_file(fs_path), _READ_AHEAD_BYTES)


def _stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = _FileSystemCache()
    for batch in batches:
        paths = batch["path"].to_pylist()
        file_infos = [
            filesystem.get_file_info(fs_path)
            for filesystem, fs_path in map(fs_cache.locate, paths)
        ]
        yield _build_metadata_batch(batch["file_id"], paths, file_infos)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = _FileSystemCache().locate(folder)
        files = [
            info
            for info in filesystem.get_file_info(
                fs.FileSelector(fs_path, recursive=True)
            )
            if info.is_file
        ]
        # Skip the checksum files that Hadoop writes next to local files.
        checksum_paths = {
            f"{info.path.removesuffix(info.base_name)}.{info.base_name}.crc"
            for info in files
        }
        for file_infos in batched(
            (info for info in files if info.path not in checksum_paths), _PATHS_PER_TASK
        ):
            paths = [folder + info.path.removeprefix(fs_path) for info in file_infos]
            yield _build_metadata_batch(
                pa.nulls(len(file_infos), pa.int64()), paths, file_infos
            )


def _build_metadata_batch(
    file_ids: pa.Array, paths: Sequence[str], file_infos: Sequence[fs.FileInfo]
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file_id": file_ids,
            "path": paths,
            "file_name": [info.base_name for info in file_infos],
            "size": pa.array(
                [info.size if info.is_file else None for info in file_infos], pa.int64()
            ),
            "modified": pa.array([info.mtime_ns for info in file_infos], pa.int64()),
        }
    )
