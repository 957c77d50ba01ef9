"""NumPy views of Arrow columns for vectorized text processing within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def whole(column: ArrowColumn) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths)
    indices = np.repeat(starts - ends + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: ArrowColumn) -> np.ndarray:
    """Return the byte length of each text. Nulls are treated as empty."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = whole(texts).cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = lengths_to_offsets(byte_lengths(texts))
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    _, offset_buf, data_buf = texts.buffers()
    return (
        np.frombuffer(
            data_buf,
            np.uint8,
            offsets[-1],
            np.frombuffer(offset_buf, np.int64)[texts.offset],
        ),
        offsets,
    )


def flatten_lists(lists: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of all lists and their offsets. Null lists are treated as empty."""
    lists = whole(lists)
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of ``flatten_lists``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_texts(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> pa.ListArray:
    """Split each text into chunks, starting one at its first byte and at every byte flagged in ``is_boundary``."""
    is_boundary[offsets[offsets < len(data)]] = True
    starts = np.flatnonzero(is_boundary)
    return list_array(
        binary_array(data, np.append(starts, len(data))),
        np.searchsorted(starts, offsets),
    )


def lowercase_words(texts: ArrowColumn) -> pa.ListArray:
    """Lowercase A-Z and split each text into words on ASCII whitespace (space and bytes 9 to 13)."""
    lowered = pc.ascii_lower(binary_array(*flatten_bytes(texts)).view("utf8"))
    words, word_offsets = flatten_lists(pc.ascii_split_whitespace(lowered))
    # Leading or trailing whitespace produces an empty token.
    is_empty = byte_lengths(words) == 0
    dropped_counts = np.searchsorted(np.flatnonzero(is_empty), word_offsets)
    return list_array(
        words.filter(~is_empty).view(pa.binary()), word_offsets - dropped_counts
    )


def dictionary_encode(column: ArrowColumn) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance and the dictionary index of each input value."""
    encoded = whole(column).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(keys, return_inverse=True)`` for non-negative integers.

    A direct sort is many times faster than argsort, so the high bits of each key are packed with its index and
    sorted. A merge sort, which is fast on nearly sorted input, then resolves the remaining low bits.
    """
    index_bits = len(keys).bit_length()
    dropped_bits = max(int(keys.max(initial=0)).bit_length() + index_bits - 63, 0)
    order = keys >> dropped_bits
    order <<= index_bits
    order |= np.arange(len(keys), dtype=np.int32)
    order.sort()
    order &= (1 << index_bits) - 1
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        permutation = np.argsort(sorted_keys, kind="stable")
        order = order[permutation]
        sorted_keys = sorted_keys[permutation]
    is_new = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_new[1:])
    inverse = np.empty(len(keys), np.int32)
    inverse[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return sorted_keys.compress(is_new), inverse


def totals(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    """Sum integer ``values`` by group ID."""
    return np.bincount(group_ids, values, min_groups).astype(np.int64)
