"""Executor-side reading and decompression of log file byte ranges. Memory use is bounded by the longest line."""

import gzip
import hashlib
import io
import math
import zlib
from collections.abc import Callable, Iterator
from itertools import batched
from typing import BinaryIO

import pyarrow as pa

from logweir.session import runs_in_tasks

# Each range yields its ``text`` chunks, followed by one summary row with null ``text``.
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "range_start": pa.int64(),
        "first_line": pa.int64(),
        "text": pa.string(),
        "corrupt": pa.bool_(),
        "line_count": pa.int64(),
        "pieces": pa.int64(),
        "digest": pa.string(),
    }
)
CHUNK_SCHEMA = (
    "file_id bigint, file_name string, range_start bigint, first_line bigint, text string, "
    "corrupt boolean, line_count bigint, pieces bigint, digest string"
)

_CHUNK_SIZE_CHARS = 64 * 1024
_CHUNKS_PER_BATCH = 64


@runs_in_tasks
def unpack_ranges(
    open_source: Callable[..., BinaryIO], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each (file ID, file name, source, start, end) range into ``CHUNK_SCHEMA`` rows."""

    def iter_chunks() -> Iterator[dict]:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            file_id, file_name, source, start, end = (value.as_py() for value in row)
            with open_source(source) as stream:
                for chunk in _read_chunks(
                    stream, file_name.endswith(".gz"), start, end
                ):
                    yield {
                        "file_id": file_id,
                        "file_name": file_name,
                        "range_start": start,
                        **chunk,
                    }

    for chunks in batched(iter_chunks(), _CHUNKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunks), _CHUNK_ARROW_SCHEMA)


def _read_chunks(
    stream: BinaryIO, is_gzip: bool, start: int, end: int
) -> Iterator[dict]:
    digest = hashlib.sha256()
    line_count = 0
    chunk_count = 0
    is_corrupt = False
    hashing_reader = _HashingReader(stream, digest)
    try:
        for text in (
            _read_line_blocks(gzip.open(hashing_reader), 0, math.inf)
            if is_gzip
            else _read_line_blocks(stream, start, end)
        ):
            if not is_gzip:
                digest.update(text.encode("latin-1"))
            text = text.replace("\r\n", "\n").replace("\r", "\n").removesuffix("\n")
            yield {"first_line": line_count + 1, "text": text}
            line_count, chunk_count = line_count + text.count("\n") + 1, chunk_count + 1
    except (gzip.BadGzipFile, EOFError, zlib.error):
        line_count, chunk_count, is_corrupt = 0, 0, True
        while hashing_reader.read(_CHUNK_SIZE_CHARS):
            pass
    yield {
        "corrupt": is_corrupt,
        "line_count": line_count,
        "pieces": chunk_count,
        "digest": digest.hexdigest(),
    }


def _read_line_blocks(stream: BinaryIO, start: int, end: float) -> Iterator[str]:
    """Yield blocks of whole lines, including line endings. Each line belongs to the range in which it begins."""
    if start:
        stream.seek(start - 1)
    reader = io.TextIOWrapper(stream, encoding="latin-1", newline="")
    position = start - 1 + len(reader.readline()) if start else 0
    while position < end and (
        text := reader.read(min(end - position, _CHUNK_SIZE_CHARS) - 1)
        + reader.readline()
    ):
        position += len(text)
        yield text


class _HashingReader:
    """A stream wrapper that updates a digest with every byte read."""

    def __init__(self, stream: BinaryIO, digest):
        self._stream = stream
        self._digest = digest

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self._digest.update(data)
        return data
