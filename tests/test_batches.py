import re
from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from logweir.operators import batches
from logweir.operators.batches import AdaptiveBatches, FileBatches, FixedBatches
from logweir.operators.checked_log import CheckedLog
from logweir.operators.greedy_cuts import greedy_batches, pack_sizes
from logweir.schemas import RECORD_FIELDS
from logweir.sources.tables import read_table
from tests.builders import make_df, make_log_line, log_lines
from tests.compare import assert_same_rows, collect_rows
from tests.executions import executed_plans


@pytest.fixture(scope="module")
def log(spread_spark):
    """Build a log with seven records in three of four files, estimated at 66 bytes each (266 for the fourth record)."""
    short_line = make_log_line("h")
    long_line = make_log_line("h", path="/" + "x" * 200)
    lines_df = log_lines(
        spread_spark,
        [short_line],
        ["junk"],
        ["", short_line, short_line, "junk", long_line, short_line],
        [short_line, short_line, ""],
    )
    return CheckedLog(lines_df)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("batching", "expected"),
    [
        (FixedBatches(3), [1, 1, 1, 2, 2, 2, 3]),
        (FixedBatches(1), [1, 2, 3, 4, 5, 6, 7]),
        (FixedBatches(1000), [1] * 7),
        (FileBatches(), [1, 2, 2, 2, 2, 3, 3]),
        (AdaptiveBatches(max_bytes=200, max_records=3), [1, 1, 1, 2, 3, 3, 3]),
        (AdaptiveBatches(max_bytes=132, max_records=9), [1, 1, 2, 2, 3, 3, 4]),
    ],
)
def test_assigns_batch_id_to_every_record(log, batching, expected):
    records_df = batches.with_batch_id(log.records(), batching.spans(log))
    assert [
        row[2]
        for row in sorted(
            collect_rows(records_df.select("file_id", "line_number", "batch_id"))
        )
    ] == expected
    assert_same_rows(
        batching.batches(log).select("batch_id", "record_count"),
        Counter(expected).items(),
    )


@pytest.mark.parametrize(("fields", "passes"), [((), 1), (RECORD_FIELDS, 2)])
def test_index_adds_one_scan_only_when_records_are_stored(
    spark, data_root, fields, passes
):
    with executed_plans(spark) as plans:
        FixedBatches().spans(
            CheckedLog(
                read_table(spark, str(data_root / "sf0.001"), "log_lines"), fields
            )
        ).collect()
    assert (
        sum(len(re.findall("ReadSchema: .*line_number", plan)) for plan in plans)
        == passes
    )


@pytest.mark.parametrize("fields", [(), RECORD_FIELDS])
def test_counts_and_indexes_duplicate_empty_and_null_key_lines(spread_spark, fields):
    # Synthetic malformed rows.
    null_key_rows = [
        (None, 1, make_log_line()),
        (None, 2, "junk"),
        (1, None, make_log_line()),
        (1, None, "junk"),
    ]
    duplicate_key_rows = [
        (2, 1, make_log_line()),
        (2, 1, make_log_line()),
        (2, 2, "junk"),
        (2, 2, "junk"),
        (2, 3, make_log_line()),
        (2, 3, "junk"),
    ]
    empty_line_rows = [(3, 1, ""), (3, 2, None), (3, 3, make_log_line()), (4, 1, "")]
    rows = [
        (file_id, None, line_number, text)
        for file_id, line_number, text in null_key_rows
        + duplicate_key_rows
        + empty_line_rows
    ]
    checked_log = CheckedLog(make_df(spread_spark, rows, "log_lines"), fields)

    assert checked_log.counts == (6, 8) and checked_log.malformed.count() == 8
    blocks_df = checked_log.index.blocks.select(
        "file_id", "block_records", "records_before", "malformed_before"
    )
    assert_same_rows(
        blocks_df, [(None, 1, 0, 0), (1, 3, 1, 1), (2, 3, 4, 1), (3, 1, 7, 4)]
    )
    assert_same_rows(checked_log.index.record_numbers(), [(2, 1, 5), (3, 3, 8)])
    assert_same_rows(
        FixedBatches(7).progress(checked_log), [(1, 7, 3, 3, 6, 2), (2, 7, 1, 8, 8, 3)]
    )


def test_skipping_completed_batches_preserves_remaining_batch_ids(log):
    assert_same_rows(
        batches.batch_sizes(
            batches.skip_completed_batches(FixedBatches(2).spans(log), 2)
        ),
        [(3, 2), (4, 1)],
    )


def test_progress_counts_malformed_lines_up_to_the_next_batch(log):
    assert_same_rows(
        FixedBatches(3).progress(log),
        [(1, 3, 3, 3, 3, 3), (2, 3, 3, 6, 3, 4), (3, 3, 1, 7, 4, 4)],
    )


@pytest.mark.parametrize(
    ("make", "size"),
    [(FixedBatches, 0), (AdaptiveBatches, 0), (batches.batching_for, -2)],
)
def test_rejects_invalid_batch_size(make, size):
    with pytest.raises(ValueError, match="at least 1"):
        make(size)


def test_sizes_zero_and_minus_one_select_per_file_batching():
    assert [batches.batching_for(size) for size in (0, -1, 5)] == [
        FileBatches(0),
        FileBatches(-1),
        FixedBatches(5),
    ]


def test_average_batch_size_is_rounded_twice(spark):
    cases = [
        (9, 3, Decimal(3)),
        (100_496, 100_000, Decimal("1.01")),
        (0, 0, Decimal(0)),
    ]
    df = make_df(spark, cases, "records bigint, batches bigint, average decimal(12,2)")
    assert_same_rows(
        df.withColumn(
            "average", batches.average_batch_size(F.col("records"), F.col("batches"))
        ),
        cases,
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("count", "max_bytes", "max_records", "segment_size"),
    [
        (3000, 900, 12, 12),
        (3000, 900, 12, 700),
        (96, 10**9, 8, 32),
        (97, 1, 5, 16),
        (130, 3000, 64, 64),
        (5, 900, 12, 12),
    ],
)
def test_parallel_batching_matches_sequential_greedy_batching(
    spread_spark, count, max_bytes, max_records, segment_size
):
    rng = Random(count)
    sizes = [rng.choice([65, 66, 70, 80, 90, 300]) for _ in range(count)]
    reference_batches = [[]]
    for record_number, size in enumerate(sizes, start=1):
        if (
            len(reference_batches[-1]) == max_records
            or sum(size for _, size in reference_batches[-1]) >= max_bytes
        ):
            reference_batches.append([])
        reference_batches[-1].append((record_number, size))
    expected = [
        (
            batch[0][0],
            len(batch),
            sum(size for _, size in batch),
            7,
            999 * batch[0][0],
            batch_id,
        )
        for batch_id, batch in enumerate(reference_batches, start=1)
    ]
    rows = [
        (7, 999 * record_number, size)
        for record_number, size in enumerate(sizes, start=1)
    ]
    records_df = make_df(
        spread_spark, reversed(rows), "file_id bigint, line_number bigint, size int"
    )
    assert_same_rows(
        greedy_batches(pack_sizes(records_df), max_bytes, max_records, segment_size),
        expected,
    )
