"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweir.llm.arrays import (
    bounded_slices,
    byte_lengths,
    flatten_bytes,
    flatten_lists,
    lowercase_words,
    ranges,
)
from logweir.llm.columns import columns_except
from logweir.llm.vantage_tree import BITS, SHARD_SIZE, find_connected_components
from logweir.operators.skew import salted_join, with_group_totals
from logweir.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_BYTES_PER_STEP = 1 << 20

# Eight one-byte counters are packed into a 64-bit integer, so summing more hashes than this could overflow them.
_HASHES_PER_SUM = 255


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash. Each bit is set if it is set in more than half of the text's shingle hashes.

    A shingle is ``shingle_words`` lower-cased words joined by spaces, hashed with XXH64; every occurrence counts.
    A text with fewer words is a single shingle. Null text and text without words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        batches = bounded_slices(byte_lengths(texts) + BITS, _BYTES_PER_STEP)
        return pa.chunked_array(
            [_simhash(texts[rows], shingle_words) for rows in batches], pa.int64()
        ).combine_chunks()

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest
    ``doc_id`` in the connected component. Null and empty texts are linked like any other. A row with a null or
    duplicate id is linked by its own text; a component with only null ids has a null id. Other columns are ignored.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    grouped = _with_group_representative(
        fingerprints, "doc_id", max_distance, shard_size
    ).drop("doc_id")
    return salted_join(fingerprints, grouped, "fingerprint", row_count="copies").select(
        "doc_id", "fingerprint", F.col("first").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Exact duplicates are reduced to one row.
    """
    dedup_key = F.concat_ws(":", F.xxhash64("text"), "doc_id").alias("identity")
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", dedup_key).alias("rank")
    fingerprints = docs.select(
        sort_key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = _with_group_representative(fingerprints, "rank", max_distance, shard_size)
    representatives = grouped.where(F.col("rank") == F.col("first")).select(
        "first.identity"
    )
    distinct_docs = docs.select(
        dedup_key, F.struct(*columns_except(docs)).alias("row")
    ).dropDuplicates(["identity"])
    return distinct_docs.join(representatives, "identity").select("row.*")


def _with_group_representative(
    fingerprints: DataFrame, order_col: str, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each fingerprint's row count (``copies``), minimum ``order_col`` and group-wide minimum (``first``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), F.min(order_col).alias(order_col)
        )
    )
    with_components = distinct.join(
        find_connected_components(distinct, max_distance, shard_size),
        "fingerprint",
        "left",
    )
    grouped = materialize(
        with_components.withColumn("group", F.coalesce("group", "fingerprint"))
    )
    return materialize(
        with_group_totals(grouped, "group", {"first": F.min(order_col)}).drop("group")
    )


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, text_offsets = flatten_lists(lowercase_words(texts))
    data, word_offsets = flatten_bytes(pc.binary_join_element_wise(words, b"", b" "))
    word_counts = np.diff(text_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    starts = ranges(text_offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, shingle_words), shingle_counts)
    buffer = data.tobytes()
    shingles = (
        buffer[start:stop]
        for start, stop in zip(
            word_offsets[starts].tolist(), (word_offsets[ends] - 1).tolist()
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )
    majority = 2 * _count_set_bits(hashes, shingle_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _count_set_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count how many of each text's hashes have each bit set. ``counts`` is the number of hashes per text."""
    sums_per_text = -(-counts // _HASHES_PER_SUM)
    text_indices = np.repeat(np.arange(len(counts)), sums_per_text)
    starts = (np.cumsum(counts) - counts)[text_indices] + ranges(
        np.zeros_like(counts), sums_per_text
    ) * _HASHES_PER_SUM
    low_bit_mask = np.uint64(0x0101010101010101)
    sums = [
        np.add.reduceat(hashes >> np.uint64(bit) & low_bit_mask, starts).astype("<u8")
        for bit in range(8)
    ]
    partial_counts = np.stack(
        [packed.view(np.uint8) for packed in sums], axis=1
    ).reshape(-1, BITS)
    bit_counts = np.zeros((len(counts), BITS), np.int64)
    np.add.at(bit_counts, text_indices, partial_counts.astype(np.int64))
    return bit_counts
