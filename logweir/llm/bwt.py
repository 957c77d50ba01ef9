"""Compute a capped longest common prefix (LCP) array from a Burrows-Wheeler transform (BWT).

Breadth-first backward extension finds LCP values in increasing order (Beller et al.,
"Computing the longest common prefix array based on the Burrows-Wheeler transform", 2013). It can therefore
stop at the minimum match length, since all remaining values are at least that large.
"""

import numpy as np

from logweir.llm.arrays import ranges


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets sorted by at least the first ``depth`` bytes, starting with the empty suffix.

    Each pass sorts on as many ranks from the previous pass as can be packed into 64 bits with the position.
    """
    size = len(data) + 1
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    ranks = np.append(data.astype(np.uint64) + np.uint64(1), np.uint64(0))
    prefix_length = 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(
            prefix_length, prefix_length * max(ranks_per_key, 2), prefix_length
        ):
            keys <<= np.uint64(rank_bits)
            keys[: max(size - offset, 0)] |= ranks[offset:]
        prefix_length *= max(ranks_per_key, 2)
        if ranks_per_key >= 2:
            keys <<= np.uint64(position_bits)
            keys |= positions
            keys.sort()
            order = (keys & np.uint64((1 << position_bits) - 1)).view(np.int64)
            keys >>= np.uint64(position_bits)
        else:
            order = keys.argsort()
            keys = keys[order]
        if prefix_length >= depth:
            return order
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint64)


def transform(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the BWT: each suffix's preceding byte plus one, or the sentinel 0 at the start of the text."""
    return np.append(np.uint16(0), data.astype(np.uint16) + np.uint16(1))[suffixes]


def common_prefix_lengths(symbols: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, capped at ``limit``.

    Step n processes intervals of rows whose suffixes share an n-byte prefix. Prepending a symbol maps its first
    and last occurrence in an interval to the bounds of a new interval. If the row after the new interval has no
    LCP value yet, it is set to n, and only then is that interval extended further.
    """
    size = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    is_same_symbol = np.diff(symbols[by_symbol]) == 0
    # For each row: its LF mapping, and the previous and next rows with the same symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[by_symbol] = np.arange(size, dtype=np.int32)
    prev_occurrence[by_symbol] = np.append(
        -1, np.where(is_same_symbol, by_symbol[:-1], -1)
    )
    next_occurrence[by_symbol] = np.append(
        np.where(is_same_symbol, by_symbol[1:], size), size
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, stops = np.array([0]), np.array([size])
    for prefix_length in range(limit):
        widths = stops - starts
        rows = ranges(starts, widths)
        targets = lf_mapping.take(rows)
        starts = np.sort(
            targets.compress(prev_occurrence.take(rows) < starts.repeat(widths))
        )
        stops = (
            np.sort(
                targets.compress(next_occurrence.take(rows) >= stops.repeat(widths))
            )
            + 1
        )
        is_new = lcp.take(stops) == limit
        starts = starts.compress(is_new)
        stops = stops.compress(is_new)
        if not len(stops):
            break
        lcp[stops] = prefix_length
    return lcp[:size]


def repeated_starts(data: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Flag positions that start a ``length``-byte substring whose ``weights`` sum to more than 1 across occurrences."""
    suffixes = suffix_array(data, length)
    group_ids = np.cumsum(
        common_prefix_lengths(transform(data, suffixes), length) < length
    )
    is_repeated = np.empty(len(suffixes), bool)
    is_repeated[suffixes] = (
        np.bincount(group_ids, np.append(weights, 0)[suffixes]) > 1
    )[group_ids]
    return is_repeated[:-1]
