import math
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweir.llm import packing, queries
from tests.llm.corpus import documents


def get_validated_sequence_lengths(rows, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that it has no gaps or overlaps and fits within capacity."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


@pytest.mark.parametrize("opens_freely", [True, False])
def test_each_placement_minimizes_sum_of_squares(opens_freely):
    capacity, rng = 20, random.Random(3)
    lengths = [rng.randrange(1, capacity + 1) for _ in range(400)]
    bin_ids, offsets = packing.pack_by_sum_of_squares(
        np.array(lengths), capacity, opens_freely
    )
    gaps, non_best_fit_count = {}, 0

    def get_placement_cost(bin_id: int, length: int) -> tuple[int, int]:
        counts = Counter({**gaps, bin_id: gaps.get(bin_id, capacity) - length}.values())
        return sum(count**2 for gap, count in counts.items() if gap), gaps.get(
            bin_id, capacity
        )

    for piece_id, (length, bin_id) in enumerate(zip(lengths, bin_ids)):
        feasible_bins = [candidate for candidate, gap in gaps.items() if gap >= length]
        costs = [
            get_placement_cost(candidate, length)
            for candidate in feasible_bins
            + [piece_id] * (opens_freely or not feasible_bins)
        ]
        assert get_placement_cost(bin_id, length) == min(costs)
        non_best_fit_count += min(costs)[1] > min(gap for _, gap in costs)
        assert offsets[piece_id] == capacity - gaps.setdefault(bin_id, capacity)
        gaps[bin_id] -= length
    assert non_best_fit_count


@pytest.mark.side_by_side
def test_similar_length_pieces_pack_near_lower_bound(spark):
    pieces = spark.range(24_000).select(
        (F.pmod(F.hash("id"), F.lit(31)) + 25).alias("length")
    )
    sequence_lengths = get_validated_sequence_lengths(
        packing.pack(pieces, 128).collect(), 128
    )
    assert len(sequence_lengths) <= 1.025 * sum(sequence_lengths) / 128


@pytest.mark.side_by_side
def test_splits_only_oversized_documents_and_preserves_token_ids(spark):
    ids_by_doc = [list(range(10 * size, 11 * size)) for size in (0, 1, 3, 4, 7, 8)]
    rows = [
        (doc_id, np.array(token_ids, "<u4").tobytes())
        for doc_id, token_ids in enumerate(ids_by_doc)
    ]
    pieces = packing.split_into_pieces(
        spark.createDataFrame([*rows, (6, None)], "doc_id long, ids binary"),
        4,
        end_id=9,
    )
    assert sorted(pieces.drop("ids").collect()) == [
        (0, 0, 0, 1),
        (1, 0, 0, 2),
        (2, 0, 0, 4),
        *[(3, 0, 0, 1), (3, 1, 1, 4)],
        *[(4, 0, 0, 4), (4, 1, 4, 4)],
        *[(5, 0, 0, 1), (5, 1, 1, 4), (5, 2, 5, 4)],
        (6, 0, 0, 1),
    ]
    packed = packing.pack(pieces, 4)
    sequences = {row.sequence_id: row for row in packing.sequences(packed).collect()}
    assert len(sequences) == 8
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


@pytest.mark.side_by_side
def test_sharded_packing_is_close_to_global_best_fit_decreasing(spark):
    rng = random.Random(5)
    lengths = [min(int(rng.lognormvariate(3, 1)) + 1, 128) for _ in range(4000)] + [
        40
    ] * 2000
    pieces = spark.createDataFrame(
        [(None, length) for length in lengths], "doc_id long, length int"
    )
    rows = packing.pack(pieces, 128, pieces_per_shard=150).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    gaps = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(gaps, length)
        insort(
            gaps,
            (gaps.pop(best_fit_index) if best_fit_index < len(gaps) else 128) - length,
        )
    assert len(get_validated_sequence_lengths(rows, 128)) <= 1.005 * len(gaps)


@pytest.mark.side_by_side
def test_handles_invalid_lengths_column_collisions_and_empty_tables(spark):
    pieces = spark.createDataFrame(
        [(length,) for length in (None, 0, 9, 8, 5, 3)], "length long"
    )
    extra_columns = {
        name: F.lit(name)
        for name in ("row", "number", "shard", "emptiest", "a.b", "Offset")
    }
    packed = packing.pack(pieces.withColumns(extra_columns), 8)
    assert packed.columns == [
        "length",
        "row",
        "number",
        "shard",
        "emptiest",
        "a.b",
        "sequence_id",
        "offset",
    ]
    rows = packed.collect()
    assert {row.length: row.offset for row in rows} == {
        None: None,
        0: None,
        9: None,
        8: 0,
        5: 0,
        3: 5,
    }
    assert {row.shard for row in rows} == {"shard"}
    assert queries.pack_documents(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_sample_packing_is_lossless_and_near_lower_bound(
    spark, sample_dir, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    ids_by_doc = {
        doc.doc_id: [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        for doc in docs
    }
    rows = queries.packed_pieces(spark, sample_dir).collect()
    packed_counts = Counter()
    for row in sorted(rows, key=lambda row: row.piece):
        assert row.start == packed_counts[row.doc_id] and (
            row.piece == 0 or row.length == 2048
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids_by_doc[row.doc_id][row.start :][: row.length], "<u4")
        )
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(get_validated_sequence_lengths(rows, 2048)) <= 1.01 * math.ceil(
        packed_counts.total() / 2048
    )
