"""Dictionary-encoded document blocks, each with its own dictionary of distinct words.

Only the dictionaries are shuffled. A word has one entry per block regardless of its frequency.
"""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructField, StructType

from logweir.llm.arrays import (
    ArrowColumn,
    bounded_slices,
    dictionary_encode,
    flatten_lists,
    list_array,
    whole,
)
from logweir.llm.parts import (
    Cells,
    Columns,
    Shuffle,
    Parts,
    restore_request_order,
    hash_partition,
)

WORDS_PER_SHARD = 500_000

WordSplitter = Callable[[ArrowColumn], pa.ListArray]


def build_word_blocks(
    docs: DataFrame, text: Column, split: WordSplitter, block_bytes: int
) -> Parts:
    """Encode and store documents as blocks with the cells ``docs`` (``doc_id``, ``codes``) and ``words`` (``word``)."""

    def encode(block: pa.Table) -> Cells:
        words, offsets = flatten_lists(split(block["text"]))
        words, codes = dictionary_encode(words)
        # Assign codes by descending frequency, breaking ties by word, so both codes and words compress best.
        word_counts = pa.table({"count": np.bincount(codes), "word": words})
        by_frequency = pc.sort_indices(
            word_counts, [("count", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(by_frequency).astype(np.int32)
        return {
            "docs": {
                "doc_id": block["doc_id"],
                "codes": list_array(ranks[codes], offsets),
            },
            "words": {"word": words.take(by_frequency)},
        }

    return Parts.blocks(
        docs.select("doc_id", text.alias("text")),
        encode,
        ["docs", "words"],
        block_bytes,
    )


def create_word_shards(blocks: Parts) -> Parts:
    """Create enough empty shards to hold the words in ``blocks``."""
    return Parts.shards(
        blocks.rows.sparkSession, blocks.sizes["words"], WORDS_PER_SHARD
    )


def get_word_shard_ids(words: pa.Table, num_shards: int) -> np.ndarray:
    """Return the shard ID of each ``word`` using hash partitioning."""
    return hash_partition(
        num_shards,
        np.fromiter(map(zlib.crc32, words["word"].to_numpy()), np.int64, len(words)),
    )


def shuffle_words_to_shards(blocks: Parts, shards: Parts) -> Shuffle:
    """Shuffle each block's distinct words to their shards."""
    num_shards = shards.count

    def route_words(words: pa.Table) -> Columns:
        return {"target": get_word_shard_ids(words, num_shards), "word": words["word"]}

    return blocks.send(["words"], route_words, {"word": pa.binary()}, to=shards)


def encode_by_chunks(
    docs: DataFrame,
    text: Column,
    split: WordSplitter,
    tokenize: Callable[[pa.Array], pa.ListArray],
    build_columns: Callable[[pa.ListArray], Columns],
    fields: str,
    block_bytes: int,
) -> DataFrame:
    """Tokenize documents and return ``doc_id`` and ``fields``. Tokens must not span the chunks from ``split``.

    ``tokenize`` processes each distinct chunk in the corpus once. The token IDs are joined back to the blocks and
    expanded to every occurrence of the chunk. ``build_columns`` computes ``fields`` from each batch's token IDs.
    """
    blocks = build_word_blocks(docs, text, split, block_bytes)
    shards = create_word_shards(blocks)
    num_shards = shards.count

    def tokenize_shard(requests: pa.Table) -> Columns:
        chunks, indices = dictionary_encode(requests["word"])
        return {"target": requests["source"], "ids": tokenize(chunks).take(indices)}

    def join_token_ids(
        block: pa.Table, words: pa.Table, responses: pa.Table
    ) -> pa.Table:
        chunk_token_ids = whole(
            restore_request_order(responses, get_word_shard_ids(words, num_shards))[
                "ids"
            ]
        )
        doc_codes, batches = whole(block["codes"]), []
        for row_slice in bounded_slices(np.diff(flatten_lists(doc_codes)[1]), 100_000):
            codes, chunk_offsets = flatten_lists(doc_codes[row_slice])
            token_ids, offsets = flatten_lists(chunk_token_ids.take(codes))
            columns = build_columns(list_array(token_ids, offsets[chunk_offsets]))
            batches.append(pa.table({"doc_id": block["doc_id"][row_slice], **columns}))
        return pa.concat_tables(batches)

    responses = shards.send(
        [],
        tokenize_shard,
        {"ids": pa.list_(pa.int32())},
        to=blocks,
        inbox=[shuffle_words_to_shards(blocks, shards)],
    )
    return blocks.apply(
        ["docs", "words"],
        join_token_ids,
        schema_with_doc_id(docs, fields),
        inbox=[responses],
    )


def schema_with_doc_id(docs: DataFrame, fields: str) -> StructType:
    """Build a schema with ``doc_id``, typed as in ``docs``, followed by the columns in the DDL string ``fields``."""
    return StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            *StructType.fromDDL(fields),
        ]
    )
