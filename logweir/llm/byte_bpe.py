"""Byte-level BPE encoding of documents that tokenizes each distinct chunk only once."""

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from logweir.llm.arrays import (
    ArrowColumn,
    binary_array,
    split_texts,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from logweir.llm.parts import BLOCK_BYTES, Columns
from logweir.llm.word_blocks import encode_by_chunks

_CHUNKS_PER_TEXT = 200
_TEXTS_PER_CALL = 50

# The possible first and second-to-last bytes of any non-ASCII whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WHITESPACE_PENULTIMATE_BYTES = (0xC2, 0x80, 0x81, 0x9A, 0xA0)

_SENTENCE_MARKS = b".,"


def encode(
    docs: DataFrame, tokenizer_path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode ``text`` with a ``tokenizers`` file and return ``doc_id`` and ``ids`` for every row.

    ``ids`` holds token IDs as little-endian uint32 values, with no special tokens added. Null or empty text yields
    no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows with a null or duplicate ``doc_id`` are encoded
    normally; other columns are ignored. If the tokenizer does not use standard byte-level pre-tokenization, each
    text is encoded as a single chunk.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    can_split = _splits_at_words(json.loads(tokenizer_json))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, can_split and _token_byte_lengths(json.loads(tokenizer_json)))
    )

    def split_into_chunks(texts: ArrowColumn) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        return split_texts(
            data,
            offsets,
            _find_safe_boundaries(data) if can_split else np.zeros(len(data), bool),
        )

    def tokenize_chunks(distinct_chunks: pa.Array) -> pa.ListArray:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value[0])
        token_byte_lengths = tokenizer_broadcast.value[1]
        if not can_split:
            return list_array(*_tokenize(tokenizer, distinct_chunks))
        # Per-chunk call overhead costs as much as tokenization, so concatenate chunks wherever the tokenizer is
        # guaranteed to split them again.
        data, offsets = flatten_bytes(distinct_chunks)
        is_concatenated = np.append(_find_safe_boundaries(data), False)[offsets]
        is_concatenated[::_CHUNKS_PER_TEXT] = False
        ids, _ = _tokenize(tokenizer, binary_array(data, offsets[~is_concatenated]))
        return list_array(
            ids, np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets)
        )

    return encode_by_chunks(
        docs,
        F.make_valid_utf8("text"),
        split_into_chunks,
        tokenize_chunks,
        _serialize_ids,
        "ids binary",
        block_bytes,
    )


def _tokenize(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts in batches and return the flattened token IDs and per-text offsets."""
    ids, lengths = [np.zeros(0, np.int32)], []
    for batch in batched(
        texts.view("utf8").to_numpy(zero_copy_only=False), _TEXTS_PER_CALL
    ):
        batch_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
        lengths += map(len, batch_ids)
    return np.concatenate(ids), lengths_to_offsets(lengths)


def _token_byte_lengths(config: dict) -> np.ndarray:
    """Return each token's length in bytes, indexed by ID. Each vocabulary character represents one byte."""
    length_by_id = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)],
        np.int32,
    )


def _serialize_ids(lists: pa.ListArray) -> Columns:
    ids, offsets = flatten_lists(lists)
    return {"ids": binary_array(ids.to_numpy().astype("<u4"), 4 * offsets)}


def _splits_at_words(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens_are_safe = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (config["normalizer"] or config["truncation"] or config["padding"])
        and added_tokens_are_safe
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(character in model["vocab"] for character in ByteLevel.alphabet())
    )


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where the byte-level regex always splits, regardless of context.

    These are: before a space or line feed that follows a visible character, after a line feed between two
    visible characters, and between an ASCII letter and a period or comma.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    ends_visible = is_visible.copy()
    starts_visible = is_visible
    ends_visible[non_ascii_indices] = ~np.isin(
        data[non_ascii_indices - 1], _WHITESPACE_PENULTIMATE_BYTES
    )
    starts_visible[non_ascii_indices] = ~np.isin(
        data[non_ascii_indices], _WHITESPACE_LEAD_BYTES
    )
    is_line_feed = data == ord("\n")
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = ends_visible[:-1] & (is_line_feed[1:] | (data[1:] == ord(" ")))
    is_boundary[2:] |= ends_visible[:-2] & is_line_feed[1:-1] & starts_visible[2:]
    for punctuation_byte in _SENTENCE_MARKS:
        is_boundary[1:] |= is_letter[:-1] & (data[1:] == punctuation_byte)
    return is_boundary
