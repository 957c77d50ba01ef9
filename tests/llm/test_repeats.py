import hashlib
import os
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logweir.llm import bwt, queries, repeats
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def reference_remove_repeats(
    texts, length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text, using brute-force window counts."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", removal_mask)], remaining_bytes)
        )
    return results


def reference_clean_texts(texts) -> list[str | None]:
    """Remove repeated spans of at least 51 words or 400 bytes from each text by counting all 101-byte windows."""
    encoded = [(text or "").encode() for text in texts]
    windows_by_doc = [
        [data[start : start + 101] for start in range(len(data) - 100)]
        for data in encoded
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for text, data, windows in zip(texts, encoded, windows_by_doc):
        remaining_parts, position = [], 0
        for run in re.finditer(b"\1+", bytes(counts[window] > 1 for window in windows)):
            start, end = run.start(), run.end() + 100
            if end - start >= 400 or len(data[start:end].split()) > 50:
                remaining_parts.append(data[position:start])
                position = end
        results.append(
            text
            and "".join(
                part.decode(errors="ignore")
                for part in [*remaining_parts, data[position:]]
            )
        )
    return results


def make_corpus_with_repeats(length: int) -> list[str | None]:
    rng = random.Random(length)

    def random_letters(size: int) -> str:
        return "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", k=size)
        )

    exact_length, too_short, in_doc_repeat, split_passage, frequent_passage = map(
        random_letters, (length, length - 1, length + 3, 2 * length, 2 * length)
    )
    return [
        *EDGE_CASE_TEXTS,
        *[
            f"1{exact_length}2{too_short}3",
            f"4{exact_length}5{too_short}6",
            f"{in_doc_repeat}-{in_doc_repeat}",
            f"{exact_length}{in_doc_repeat}",
            exact_length,
            exact_length[1:],
        ],
        *[
            split_passage[: length - 1],
            split_passage[length - 1 : 2 * length - 2],
            split_passage,
        ],
        *["=" * length, "+" * (length + 1), "xyé" * length, "word " * 30 * length],
        *[generate_text(1, length)] * 40,
        *(
            random_letters(rng.randrange(length))
            + frequent_passage[rng.randrange(length + 2) :]
            + random_letters(9)
            for _ in range(60)
        ),
        generate_text(2, 14_000) + generate_text(1, length),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab\0é", max_size=40), st.integers(1, 12))
def test_common_prefix_lengths_match_direct_comparison(text, limit):
    data = text.encode()
    symbols = np.frombuffer(data, np.uint8)
    suffix_array = bwt.suffix_array(symbols, limit)
    prefixes = [data[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(data) + 1)
    )
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert (
        bwt.common_prefix_lengths(bwt.transform(symbols, suffix_array), limit).tolist()
        == expected
    )


def test_handles_index_too_large_for_packed_sort_keys():
    data = np.random.default_rng(1).integers(0, 256, 2_200_000, np.uint8)
    data[5000:5013] = data[:13]
    starts = bwt.repeated_starts(data, np.ones(len(data), np.uint8), 12)
    assert np.flatnonzero(starts).tolist() == [0, 1, 5000, 5001]


def get_shard_results(segments: list[tuple[str, int]], length: int) -> list[bytes]:
    """Return a shard's repeat flags for (text, copies) pairs that share the same `core` key."""
    rows = [
        {"source": 0, "core": 0, "text": text.encode(), "copies": copies}
        for text, copies in segments
    ]
    return repeats._search_shard(
        repeats._Search(length, 1, 1), pa.Table.from_pylist(rows)
    )["flags"].to_pylist()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab\0", min_size=4, max_size=12), st.integers(1, 3)),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 4),
    st.sampled_from([1, 7, 1 << 40]),
)
def test_shard_search_is_exact_despite_hash_collisions(segments, length, hash_modulus):
    windows_by_segment = [
        [text[start : start + length] for start in range(len(text) - length + 1)]
        for text, _ in segments
    ]
    counts = Counter(
        window
        for windows, (_, copies) in zip(windows_by_segment, segments)
        for window in windows * copies
    )
    original_hash_fn = repeats._window_hashes
    with patch.object(
        repeats, "_window_hashes", lambda *args: original_hash_fn(*args) % hash_modulus
    ):
        assert get_shard_results(segments, length) == [
            bytes(counts[window] > 1 for window in windows)
            for windows in windows_by_segment
        ]


def test_shard_indexes_only_candidate_windows():
    with patch.object(bwt, "repeated_starts", wraps=bwt.repeated_starts) as search_spy:
        flags = get_shard_results(
            [("1same2", 1), ("3same", 2), ("twice", 2), ("alone", 1)], 4
        )
    assert flags == [b"\0\1\0", b"\1\1", b"\1\1", b"\0\0"]
    assert [call.args[0].tobytes() for call in search_spy.call_args_list] == [
        b"samesame"
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "length, crowd_bytes",
    [(400, 1 << 20), (400, 5000), (60, 500), (9, 100), (1, 1 << 20)],
)
def test_spans_match_brute_force(spread_spark, length, crowd_bytes):
    texts = make_corpus_with_repeats(length)
    result_df = repeats.find_repeats(
        documents(spread_spark, texts),
        length,
        block_bytes=30_000,
        crowd_bytes=crowd_bytes,
    )
    rows = sorted(result_df.collect(), key=lambda row: row.doc_id)
    assert [row.text for row in rows] == texts
    assert [(row.spans, row.kept) for row in rows] == reference_remove_repeats(
        texts, length
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "length, words, crowd_bytes", [(400, 51, 5000), (40, 4, 1 << 20)]
)
def test_spans_with_min_words_match_brute_force(
    spread_spark, length, words, crowd_bytes
):
    shared_passages = [
        generate_text(size, size) for size in range(words - 2, words + 3)
    ]
    texts = [
        *make_corpus_with_repeats(length),
        *shared_passages,
        *(f"<{text}>" for text in shared_passages),
        "".join(shared_passages[:2]),
    ]
    encoded = [(text or "").encode() for text in texts]
    window_size = 2 * words - 1
    windows_by_doc = [
        [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        for data in encoded
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    expected = []
    for data, windows in zip(encoded, windows_by_doc):
        removal_mask = bytearray(len(data))
        for run in re.finditer(b"\1+", bytes(counts[window] > 1 for window in windows)):
            start, end = run.start(), run.end() + window_size - 1
            if end - start >= length or len(data[start:end].split()) >= words:
                removal_mask[start:end] = b"\1" * (end - start)
        expected.append([run.span() for run in re.finditer(b"\1+", removal_mask)])
    result_df = repeats.find_repeats(
        documents(spread_spark, texts), length, 30_000, crowd_bytes, min_words=words
    )
    assert [row.spans for row in sorted(result_df.collect())] == expected


@pytest.mark.side_by_side
def test_remove_repeats_preserves_utf8_boundaries_and_all_columns(spark):
    # In UTF-8, é and © share their last byte, and è and ê share their first byte.
    texts = [
        "1é a shared passage è2",
        "3© a shared passage ê4",
        "untouched",
        None,
        *["the same row twice"] * 2,
    ]
    extra_columns = {
        name: F.lit(name) for name in ("spans", "kept", "others", "row", "key", "a.b")
    }
    docs = documents(spark, texts, [1, None, 3, 4, 5, 5]).withColumns(extra_columns)
    cleaned = repeats.remove_repeats(docs, 10)
    assert cleaned.columns == docs.columns
    expected = [(1, "12"), (None, "34"), (3, "untouched"), (4, None), (5, ""), (5, "")]
    assert Counter(cleaned.collect()) == Counter(
        (*row, *extra_columns) for row in expected
    )


@pytest.mark.side_by_side
def test_handles_empty_tables_and_overwrites_output_columns(spark):
    result_df = repeats.find_repeats(
        documents(spark, []).withColumns({"Spans": F.lit(1), "a.b": F.lit(2)})
    )
    assert (
        result_df.columns == ["doc_id", "text", "a.b", "spans", "kept"]
        and result_df.collect() == []
    )


@pytest.mark.side_by_side
def test_sample_digests_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    texts, expected = [doc.text for doc in docs], []
    for doc, (spans, remaining_bytes), cleaned in zip(
        docs, reference_remove_repeats(texts, 400), reference_clean_texts(texts)
    ):
        size = len((doc.text or "").encode())
        digests = (
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        expected.append(
            (doc.doc_id, *digests, cleaned, size - len((cleaned or "").encode()))
        )
    assert sorted(queries.repeated_passages(spark, data_dir).collect()) == sorted(
        expected
    )


@pytest.mark.side_by_side
def test_repeat_of_51_short_words_is_removed_from_text_but_not_digests(spark, tmp_path):
    passage, short_passage = (
        " ".join(f"{letter}{n}" for n in range(num_words))
        for letter, num_words in (("a", 51), ("b", 50))
    )
    texts = [
        f"({passage})",
        f"[{passage}]",
        f"({short_passage})",
        f"[{short_passage}]",
        "untouched",
        "",
        None,
    ]
    ids = [1, None, 3, 3, 5, 6, 7]
    documents(spark, texts, ids).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, cleaned in zip(ids, texts, ["()", "[]", *texts[2:]]):
        data = (text or "").encode()
        digests = (len(data), 0, 0, hashlib.sha256(data).hexdigest())
        expected.append(
            (doc_id, *digests, cleaned, 0 if cleaned == text else len(passage))
        )
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert Counter(result_df.collect()) == Counter(expected)
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
        "n_cut",
    ]
