"""Document-level features that distinguish prose from low-quality text in any whitespace-delimited language."""

import string

import numpy as np
import pyarrow as pa

from logweir.llm.arrays import (
    bounded_slices,
    byte_lengths,
    dictionary_encode,
    flatten_bytes,
    flatten_lists,
    lowercase_words,
    segment_sums,
)

FEATURE_NAMES = (
    "capitals",
    "sentence_marks",
    "symbols",
    "short_words",
    "words_ending_in_symbol",
    "immediate_repeats",
    "commonest_word",
    "distinct_words",
    "word_length",
    "words",
)

_BYTES_PER_STEP = 1 << 20
_SHORT_WORD_BYTES = 3
_SENTENCE_MARKS = ".,;:?'\"()-"


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_CAPITAL = _byte_mask(string.ascii_uppercase)
_IS_MARK = _byte_mask(_SENTENCE_MARKS)
_IS_SYMBOL = _byte_mask(string.punctuation) & ~_IS_MARK


def compute_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry of ``FEATURE_NAMES``.

    Ratios use the arcsine square root transform and sizes use a log transform, which brings both
    closer to a normal distribution. All features are 0 for null or empty text.
    """
    batches = bounded_slices(byte_lengths(texts) + 1, _BYTES_PER_STEP)
    return np.vstack(
        [
            np.zeros((0, len(FEATURE_NAMES))),
            *(_compute_batch_features(texts[rows]) for rows in batches),
        ]
    )


def _compute_batch_features(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    byte_counts = [
        segment_sums(mask[data], offsets)
        for mask in (_IS_CAPITAL, _IS_MARK, _IS_SYMBOL)
    ]

    words, text_offsets = flatten_lists(lowercase_words(texts))
    word_bytes, word_offsets = flatten_bytes(words)
    vocabulary, word_ids = dictionary_encode(words)
    words_per_text = np.diff(text_offsets)
    word_lengths = np.diff(word_offsets)
    text_word_keys = (
        np.repeat(np.arange(len(texts)) * len(vocabulary), words_per_text) + word_ids
    )
    unique_keys, term_frequencies = np.unique(text_word_keys, return_counts=True)
    text_indices = unique_keys // max(len(vocabulary), 1)
    max_frequencies = np.ones(len(texts), np.int64)
    np.maximum.at(max_frequencies, text_indices, term_frequencies)
    word_counts = [
        segment_sums(word_lengths <= _SHORT_WORD_BYTES, text_offsets),
        segment_sums(_IS_SYMBOL[word_bytes[word_offsets[1:] - 1]], text_offsets),
        segment_sums(np.diff(text_word_keys, prepend=-1) == 0, text_offsets),
        max_frequencies - 1,
        np.bincount(text_indices, minlength=len(texts)),
    ]

    ratios = [
        *(byte_counts / np.maximum(np.diff(offsets), 1)),
        *(word_counts / np.maximum(words_per_text, 1)),
    ]
    sizes = [
        segment_sums(word_lengths, text_offsets) / np.maximum(words_per_text, 1),
        words_per_text,
    ]
    return np.column_stack([*np.arcsin(np.sqrt(ratios)), *np.log1p(sizes)])
