"""Exact substring deduplication: remove passages that occur more than once in a corpus.

A *window* is ``min_length`` consecutive bytes of a text. Repeated windows are detected with the Burrows-Wheeler
transform of a shard (see ``bwt``), so all identical windows must be shuffled to the same shard:

1. Each window is assigned a *core*: a substring selected by content alone, as in winnowing.
   Adjacent windows with the same core form a *segment*.
2. Cores are counted by hash. A segment whose core occurs once has no repeated window and is not shuffled.
3. The remaining segments are partitioned by core, then deduplicated and counted within each shard.
   The shard indexes only the windows whose result can depend on another window.
4. Segments with a skewed core (too frequent for one task) are partitioned by their full content instead, and
   searched recursively with longer cores. At the last level, the core is the whole window.

Hashes are used only for routing, so a collision costs time but cannot change the result.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from xxhash import xxh3_64_intdigest

from logweir.llm import bwt
from logweir.llm.arrays import (
    binary_array,
    bounded_slices,
    byte_lengths,
    dictionary_encode,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    ranges,
    unique_with_inverse,
    segment_sums,
    totals,
)
from logweir.llm.columns import column, columns_except
from logweir.llm.parts import (
    BLOCK_BYTES,
    Cells,
    Columns,
    Shuffle,
    Parts,
    restore_request_order,
    hash_partition,
)

MIN_LENGTH = 400

# Maximum total size of the segments that a single core may send to a shard.
SKEW_THRESHOLD_BYTES = 1024 * 1024

_SHARD_BYTES = 16 * 1024 * 1024
_INDEX_BYTES = 250_000
_WINDOWS_PER_STEP = 60_000

_SEGMENT_FIELDS = {"core": pa.int64(), "text": pa.binary(), "copies": pa.int64()}
_FLAG_FIELDS = {"flags": pa.binary()}
_SPAN_SCHEMA = StructType().add("start", "long").add("end", "long")


class _Search(NamedTuple):
    """Search parameters. Cores start in a window's first ``choices`` bytes and span ``length - choices + 1`` bytes."""

    length: int
    choices: int
    crowd_bytes: int

    def finer(self) -> "_Search":
        return self._replace(choices=max(self.choices // 16, 1))

    def windows(self, text_lengths: np.ndarray) -> np.ndarray:
        return np.maximum(text_lengths - self.length + 1, 0)

    def bounds(self, segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop byte offsets of each segment."""
        starts = segments["start"].to_numpy()
        return starts, starts + segments["windows"].to_numpy() + self.length - 1


class _SearchResults(NamedTuple):
    """Parts holding ``texts`` and their ``rare`` and ``crowded`` (skewed) segments, with the responses for both."""

    parts: Parts
    answers: Sequence[Shuffle]
    receivers: Sequence[int]


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    crowd_bytes: int = SKEW_THRESHOLD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``spans`` and ``kept`` to every row, replacing any existing columns with those names.

    ``spans`` lists the maximal UTF-8 byte ranges (``start``, ``end``) of ``text`` covered by substrings of
    ``min_length`` bytes that also occur elsewhere, in this text or another. ``kept`` holds the remaining bytes.
    All occurrences are removed, including overlapping ones, and matches never cross text boundaries. Null text
    is treated as empty, and duplicate rows count as repeats of each other. Ids are ignored.

    With ``min_words``, repeated passages of that many words are also removed, regardless of byte length. Windows
    then shrink to the shortest possible such passage, and a span in which every window repeats is removed if it
    has at least ``min_words`` words or ``min_length`` bytes. Words are delimited by spaces and bytes 9 to 13.
    """
    if min_length < 1:
        raise ValueError(f"the minimum length must be at least 1, not {min_length}")
    if min_words is not None and min_words < 1:
        raise ValueError(
            f"the minimum number of words must be at least 1, not {min_words}"
        )
    window_size = (
        min_length if min_words is None else min(min_length, 2 * min_words - 1)
    )
    search = _Search(window_size, min(max(window_size * 5 // 8, 1), 4096), crowd_bytes)
    passthrough = F.struct(
        F.lit(0).alias("text"), *columns_except(docs, "text", "spans", "kept")
    )
    source = docs.select(passthrough.alias("others"), F.col("text").cast("binary"))

    def segment_block(block: pa.Table) -> Cells:
        return {
            "origins": block.select(["others"]),
            **_segment_texts(search, block["text"], np.ones(len(block), np.int64)),
        }

    results = _find(
        Parts.blocks(
            source, segment_block, ["origins", "texts", "segments"], block_bytes
        ),
        search,
    )
    receivers = results.receivers

    def remove_spans(
        origins: pa.Table, texts: pa.Table, *sent_and_answers: pa.Table
    ) -> pa.Table:
        is_repeated = _mark_repeated_window_starts(
            search, receivers, texts, *sent_and_answers
        )
        span_columns = _remove_repeated_spans(
            texts, is_repeated, window_size, min_length, min_words
        )
        return pa.table(
            {"others": origins["others"], "text": texts["text"], **span_columns}
        )

    schema = (
        StructType(source.schema.fields[:])
        .add("spans", ArrayType(_SPAN_SCHEMA))
        .add("kept", "binary")
    )
    rows = results.parts.apply(
        ["origins", "texts", "rare", "crowded"], remove_spans, schema, results.answers
    )
    text = F.col("text").cast(docs.select("text").schema[0].dataType)
    restored = (
        (text if name.lower() == "text" else F.col("others")[name]).alias(name)
        for name in docs.columns
    )
    return rows.select(
        *(
            value
            for value, name in zip(restored, docs.columns)
            if _is_passthrough_column(name)
        ),
        "spans",
        "kept",
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_words: int | None = None
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each row's ``text``.

    Characters partially covered by a span are removed entirely. Nulls are preserved, and a text may become empty.
    """
    passthrough = F.struct(F.lit(0).alias("text"), *columns_except(docs, "text")).alias(
        "row"
    )
    with_spans = find_repeats(
        docs.select(passthrough, "text"), min_length, min_words=min_words
    )
    with_spans = with_spans.withColumn("bytes", F.col("text").cast("binary"))
    starts = F.array_prepend("spans.end", F.lit(0))
    ends = F.array_append("spans.start", F.length("bytes"))

    def slice_complete_characters(start, end):
        fragment = F.decode(
            F.col("bytes").substr((start + 1).cast("int"), (end - start).cast("int")),
            "ISO-8859-1",
        )
        return F.encode(
            F.regexp_replace(fragment, _PARTIAL_UTF8_CHARACTER, ""), "ISO-8859-1"
        ).cast("string")

    remaining_text = F.array_join(
        F.zip_with(starts, ends, slice_complete_characters), ""
    )
    text = F.when(F.size("spans") > 0, remaining_text).otherwise(F.col("text"))
    rows = with_spans.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    return rows.select(*map(column, docs.columns))


# Matches a truncated UTF-8 character at the start or end of a byte sequence.
_PARTIAL_UTF8_CHARACTER = r"^[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def _is_passthrough_column(name: str) -> bool:
    return name.lower() not in ("spans", "kept")


def _find(parts: Parts, search: _Search) -> _SearchResults:
    """Search for repeats in parts with ``origins``, ``texts`` and ``segments`` cells. The input parts are deleted."""
    spark = parts.rows.sparkSession
    segment_bytes = search.length + search.choices // 2
    parts = _with_candidates(parts, search)
    shards = Parts.shards(spark, parts.sizes["rare"] * segment_bytes, _SHARD_BYTES)
    requests = parts.send(
        ["texts", "rare"],
        partial(_build_search_requests, search, shards.count),
        _SEGMENT_FIELDS,
        to=shards,
    )
    responses = shards.send(
        [], partial(_search_shard, search), _FLAG_FIELDS, to=parts, inbox=[requests]
    )
    if not parts.sizes["crowded"]:
        return _SearchResults(parts, [responses], [shards.count])

    # Segments overlap more in a finer search, so use smaller shards.
    skew_shards = Parts.shards(
        spark, parts.sizes["crowded"] * segment_bytes, _SHARD_BYTES // 4
    )
    requests = parts.send(
        ["texts", "crowded"],
        partial(_build_search_requests, search, skew_shards.count),
        _SEGMENT_FIELDS,
        to=skew_shards,
    )
    finer = search.finer()
    inner = _find(
        skew_shards.derive(
            [],
            partial(_segments_to_texts, finer),
            ["origins", "texts", "segments"],
            [requests],
        ),
        finer,
    )
    route_results = partial(_route_results_to_origins, finer, inner.receivers)
    skew_responses = inner.parts.send(
        ["origins", "texts", "rare", "crowded"],
        route_results,
        _FLAG_FIELDS,
        parts,
        inner.answers,
    )
    return _SearchResults(
        parts, [responses, skew_responses], [shards.count, skew_shards.count]
    )


def _with_candidates(parts: Parts, search: _Search) -> Parts:
    """Replace ``segments`` with those whose core repeats, split into ``rare`` and ``crowded`` (skewed) cells."""
    counter_shards = Parts.shards(
        parts.rows.sparkSession, parts.sizes["segments"], 1_000_000
    )
    num_shards = counter_shards.count
    count_fields = {"copies": pa.int64(), "segments": pa.int64()}

    def count_cores(segments: pa.Table) -> Columns:
        cores, inverse = np.unique(segments["core"].to_numpy(), return_inverse=True)
        copies = totals(inverse, segments["copies"].to_numpy())
        return {
            "target": hash_partition(num_shards, cores),
            "core": cores,
            "copies": copies,
            "segments": np.bincount(inverse),
        }

    def merge_counts(asked: pa.Table) -> Columns:
        inverse = np.unique(asked["core"].to_numpy(), return_inverse=True)[1]
        return {
            "target": asked["source"],
            **{
                name: totals(inverse, asked[name].to_numpy())[inverse]
                for name in count_fields
            },
        }

    def select_candidates(
        texts: pa.Table, segments: pa.Table, responses: pa.Table
    ) -> Cells:
        cores, inverse = np.unique(segments["core"].to_numpy(), return_inverse=True)
        global_counts = restore_request_order(
            responses, hash_partition(num_shards, cores)
        ).take(inverse)
        is_repeated = global_counts["copies"].to_numpy() > 1
        estimated_bytes = global_counts["segments"].to_numpy() * (
            search.length + search.choices
        )
        is_skewed = (estimated_bytes > search.crowd_bytes) & (search.choices > 1)
        rare, crowded = (
            segments.drop_columns("copies").filter(is_repeated & mask)
            for mask in (~is_skewed, is_skewed)
        )
        content_hashes = _hash_ranges(
            flatten_bytes(texts["text"])[0], *search.bounds(crowded)
        )
        return {
            "rare": rare,
            "crowded": crowded.drop_columns("core").append_column(
                "core", [content_hashes]
            ),
        }

    requests = parts.send(
        ["segments"],
        count_cores,
        {"core": pa.int64(), **count_fields},
        to=counter_shards,
    )
    responses = counter_shards.send(
        [], merge_counts, count_fields, to=parts, inbox=[requests]
    )
    candidates = parts.derive(
        ["texts", "segments"],
        select_candidates,
        ["rare", "crowded"],
        [responses],
        keep=["origins", "texts"],
    )
    parts.remove()
    return candidates


def _segment_texts(
    search: _Search, texts: pa.Array | pa.ChunkedArray, copies: np.ndarray
) -> Cells:
    """Build the ``texts`` and ``segments`` cells. A segment's ``copies`` counts the occurrences of its core."""
    data, offsets = flatten_bytes(texts)
    window_ends = offsets[:-1] + search.windows(np.diff(offsets))
    changes, anchors = _find_anchor_changes(data, search)
    # Find runs of windows that belong to the same text and share a core offset.
    starts = np.sort(np.append(changes, offsets[:-1]), kind="stable")
    text_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    stops = np.minimum(np.append(starts[1:], len(data)), window_ends[text_indices])
    starts, stops, text_indices = (
        values[starts < stops] for values in (starts, stops, text_indices)
    )
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    cores = _hash_ranges(data, anchors, anchors + search.length - search.choices + 1)
    # In periodic text the same core recurs every few bytes. Merge these runs, up to a bounded length.
    is_first = np.ones(len(starts), bool)
    is_first[1:] = (cores[1:] != cores[:-1]) | (text_indices[1:] != text_indices[:-1])
    offset_buckets = (
        starts - starts[is_first][np.cumsum(is_first) - 1]
    ) // search.choices
    is_first[1:] |= offset_buckets[1:] != offset_buckets[:-1]
    bounds = np.append(np.flatnonzero(is_first), len(starts))
    segments = {
        "start": starts[is_first],
        "windows": segment_sums(stops - starts, bounds),
        "core": cores[is_first],
        "copies": segment_sums(copies[text_indices], bounds),
    }
    return {"texts": {"text": texts, "copies": copies}, "segments": segments}


def _find_anchor_changes(
    data: np.ndarray, search: _Search
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor (the start of the core) changes, and the new anchors.

    A window's anchor is the candidate offset whose next few bytes have the smallest hash, leftmost on ties.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    next_bytes = np.ndarray(len(data), "<u8", padded, strides=1)
    # Shifting the multiplier discards bytes that would extend past the end of a short core.
    multiplier = np.uint64(
        (0x9E3779B97F4A7C15 << 8 * max(7 - search.length + search.choices, 0)) % 2**64
    )
    positions = np.arange(_WINDOWS_PER_STEP + search.choices, dtype=np.uint32)
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    num_windows = len(data) - search.length + 1
    for start in range(0, num_windows, _WINDOWS_PER_STEP):
        hashes = (
            next_bytes[
                start : min(start + _WINDOWS_PER_STEP, num_windows) + search.choices - 1
            ]
            * multiplier
        )
        minima = (hashes >> np.uint64(48)).astype(np.uint32) << np.uint32(
            16
        ) | positions[: len(hashes)]
        covered = 1
        while covered < search.choices:
            step = min(covered, search.choices - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        batch_changes = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        changes.append(start + batch_changes)
        anchors.append(start + (minima[batch_changes] & 0xFFFF).astype(np.int64))
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    is_new_anchor = np.diff(anchors, prepend=-1) != 0
    return changes[is_new_anchor], anchors[is_new_anchor]


def _hash_ranges(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    hashes = (
        xxh3_64_intdigest(view[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _deduplicate_segments(
    search: _Search, data: np.ndarray, segments: pa.Table
) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Return the distinct segment contents, their cores, and each input segment's index into them."""
    buffer, seen = data.tobytes(), {}
    bounds = zip(*(offsets.tolist() for offsets in search.bounds(segments)))
    inverse = np.fromiter(
        (seen.setdefault(buffer[start:stop], len(seen)) for start, stop in bounds),
        np.int64,
    )
    cores = np.empty(len(seen), np.int64)
    cores[inverse] = segments["core"].to_numpy()
    return list(seen), cores, inverse


def _build_search_requests(
    search: _Search, receivers: int, texts: pa.Table, segments: pa.Table
) -> Columns:
    data, offsets = flatten_bytes(texts["text"])
    contents, cores, inverse = _deduplicate_segments(search, data, segments)
    text_indices = np.searchsorted(offsets, segments["start"].to_numpy(), "right") - 1
    text = pa.array(contents, pa.binary())
    copies = totals(inverse, texts["copies"].to_numpy()[text_indices])
    return {
        "target": hash_partition(receivers, cores),
        "core": cores,
        "text": text,
        "copies": copies,
    }


def _search_shard(search: _Search, asked: pa.Table) -> Columns:
    """Return one flag byte per window of each requested segment, set to 1 if the window repeats."""
    contents, inverse = dictionary_encode(asked["text"])
    cores = np.empty(len(contents), np.int64)
    cores[inverse] = asked["core"].to_numpy()
    core_order = np.argsort(cores)
    contents = contents.take(core_order)
    copies = totals(inverse, asked["copies"].to_numpy())[core_order]
    # Different cores share no windows, so index a few cores at a time to keep the index in the CPU cache.
    bounds = np.append(np.unique(cores[core_order], return_index=True)[1], len(cores))
    lengths = byte_lengths(contents)
    flags = [np.zeros(0, bool)]
    for batch in bounded_slices(segment_sums(lengths, bounds), _INDEX_BYTES):
        rows = slice(bounds[batch.start], bounds[batch.stop])
        flags.append(_find_repeated_windows(search, contents[rows], copies[rows]))
    responses = binary_array(
        np.concatenate(flags), lengths_to_offsets(search.windows(lengths))
    )
    return {
        "target": asked["source"],
        "flags": responses.take(np.argsort(core_order)[inverse]),
    }


def _find_repeated_windows(
    search: _Search, contents: pa.Array, copies: np.ndarray
) -> np.ndarray:
    """Return a mask of the repeated windows in a batch of distinct segments.

    Windows that share a hash are compared with the BWT, unless all of them are in segments with multiple copies.
    """
    data, offsets = flatten_bytes(contents)
    window_counts = search.windows(np.diff(offsets))
    starts = ranges(offsets[:-1], window_counts)
    is_repeated = np.repeat(copies > 1, window_counts)
    _, inverse = unique_with_inverse(_window_hashes(data, starts, search.length))
    needs_comparison = (
        (np.bincount(inverse) > 1) & (totals(inverse, ~is_repeated) > 0)
    )[inverse]
    is_start = np.zeros(len(data), bool)
    is_start[starts[needs_comparison]] = True
    cumulative_starts = np.cumsum(is_start, dtype=np.int32)
    is_needed = (
        cumulative_starts > np.pad(cumulative_starts, (search.length, 0))[: len(data)]
    )
    is_start = is_start[is_needed]
    is_repeated[needs_comparison] |= bwt.repeated_starts(
        data[is_needed], is_start, search.length
    )[is_start]
    return is_repeated


def _window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return the top 40 bits of each window's polynomial rolling hash."""
    powers = np.cumprod(np.full(len(data) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.cumsum(np.append(np.uint8(0), data) * powers)
    return (
        (sums[starts + length] - sums[starts]) * powers[len(data) - starts]
        >> np.uint64(24)
    ).view(np.int64)


def _segments_to_texts(search: _Search, asked: pa.Table) -> Cells:
    """Convert skewed segments into the input texts of a finer search."""
    contents, inverse = dictionary_encode(asked["text"])
    origins = {"source": asked["source"], "place": inverse}
    return {
        "origins": origins,
        **_segment_texts(search, contents, totals(inverse, asked["copies"].to_numpy())),
    }


def _route_results_to_origins(
    search: _Search,
    receivers: Sequence[int],
    origins: pa.Table,
    texts: pa.Table,
    *sent_and_answers: pa.Table,
) -> Columns:
    is_repeated = _mark_repeated_window_starts(
        search, receivers, texts, *sent_and_answers
    )
    lengths = byte_lengths(texts["text"])
    window_counts = search.windows(lengths)
    flags = binary_array(
        is_repeated[
            _coverage_mask(
                lengths_to_offsets(lengths)[:-1], window_counts, len(is_repeated)
            )
        ],
        lengths_to_offsets(window_counts),
    )
    return {
        "target": origins["source"],
        "flags": flags.take(origins["place"].to_numpy()),
    }


def _mark_repeated_window_starts(
    search: _Search,
    receivers: Sequence[int],
    texts: pa.Table,
    rare: pa.Table,
    crowded: pa.Table,
    *responses: pa.Table,
) -> np.ndarray:
    """Return a mask over the text bytes that is true wherever a repeated window starts."""
    data, _ = flatten_bytes(texts["text"])
    is_repeated = np.zeros(len(data), bool)
    for segments, response, num_shards in zip((rare, crowded), responses, receivers):
        _, cores, inverse = _deduplicate_segments(search, data, segments)
        flags, _ = flatten_bytes(
            restore_request_order(response, hash_partition(num_shards, cores))[
                "flags"
            ].take(inverse)
        )
        is_repeated[
            _coverage_mask(
                segments["start"].to_numpy(), segments["windows"].to_numpy(), len(data)
            )
        ] = flags
    return is_repeated


def _remove_repeated_spans(
    texts: pa.Table,
    is_repeated: np.ndarray,
    window_size: int,
    min_length: int,
    min_words: int | None,
) -> Columns:
    """Build the ``spans`` and ``kept`` columns from the mask of repeated window starts."""
    data, offsets = flatten_bytes(texts["text"])
    continues_run = np.append(False, is_repeated)[:-1] & is_repeated
    continues_run[offsets[offsets < len(data)]] = False
    starts = np.flatnonzero(is_repeated & ~continues_run)
    ends = (
        np.flatnonzero(is_repeated & ~np.append(continues_run, False)[1:]) + window_size
    )
    if min_words is not None:
        is_long = (ends - starts >= min_length) | (
            _count_span_words(data, starts, ends) >= min_words
        )
        starts, ends = starts[is_long], ends[is_long]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_indices = text_indices[is_boundary[:-1]]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[text_indices], ends - offsets[text_indices]], ["start", "end"]
    )
    cumulative_removed = lengths_to_offsets(
        totals(text_indices, ends - starts, len(texts))
    )
    return {
        "spans": list_array(
            spans, lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        ),
        "kept": binary_array(
            data[~_coverage_mask(starts, ends - starts, len(data))],
            offsets - cumulative_removed,
        ),
    }


def _count_span_words(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the words in each byte range, including partial words."""
    in_word = (data != 32) & ((data < 9) | (data > 13))
    word_boundaries = np.flatnonzero(in_word[1:] & ~in_word[:-1])
    return (
        in_word[starts]
        + np.searchsorted(word_boundaries, ends - 1)
        - np.searchsorted(word_boundaries, starts)
    )


def _coverage_mask(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Return a mask covering the given ranges, which must be sorted and non-overlapping."""
    bounds = np.concatenate(
        [[0], np.column_stack([starts, starts + lengths]).ravel(), [size]]
    )
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))
