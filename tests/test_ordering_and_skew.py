from collections import Counter
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from logweir.operators.ordering import (
    MAXIMUM,
    SUM,
    with_global_row_number,
    with_group_row_number,
    with_preceding_aggregates,
)
from logweir.operators.skew import salted_join, with_group_totals
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows

RANDOM = Random(3)
ROWS = [
    (RANDOM.choice(["hot"] * 6 + ["", "a", "z"]), key, RANDOM.randrange(-50, 50))
    for key in range(300)
]


@pytest.fixture(scope="module")
def rows(spread_spark):
    return make_df(
        spread_spark,
        Random(4).sample(ROWS, len(ROWS)),
        "group string, key int, value bigint",
    )


def test_global_row_number_spans_range_partitions(rows):
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[1]))
    expected = (
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    )
    assert_same_rows(
        with_global_row_number(rows, [F.desc("value"), "key"], "number"), expected
    )


def test_group_row_numbers_and_sums_span_range_partitions(rows):
    def expected_row(group, key, value):
        group_rows = [row for row in ROWS if row[0] == group]
        return (
            group,
            key,
            value,
            sum(row[1] <= key for row in group_rows),
            sum(row[2] for row in group_rows),
        )

    numbered_df = with_group_row_number(
        rows, ["group"], ["key"], "number", {"sum": F.col("value")}
    )
    assert_same_rows(numbered_df, (expected_row(*row) for row in ROWS))


def test_preceding_sums_start_at_zero(rows):
    prefix_sums = accumulate((value for _, _, value in ROWS), initial=0)
    assert_same_rows(
        with_preceding_aggregates(rows, ["key"], SUM, {"sum": "value"}),
        ((*row, s) for row, s in zip(ROWS, prefix_sums)),
    )


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_preceding_maxima_start_at_null(rows, groups):
    def preceding_max(group, key):
        return max(
            (row[2] for row in ROWS[:key] if not groups or row[0] == group),
            default=None,
        )

    result_df = with_preceding_aggregates(
        rows, ["key"], MAXIMUM, {"most": "value"}, groups
    )
    assert_same_rows(result_df, ((*row, preceding_max(*row[:2])) for row in ROWS))


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spread_spark, rows, how):
    lookup_df = make_df(
        spread_spark, [("hot", 1), ("", 2), ("unused", 3)], "group string, label int"
    )
    assert_same_rows(
        salted_join(rows, lookup_df, "group", how, rows_per_salt=5),
        collect_rows(rows.join(lookup_df, "group", how)),
    )


def test_salting_distributes_hot_key_across_partitions(rows):
    joined_df = salted_join(
        rows, rows.groupBy("group").count(), "group", row_count="count", rows_per_salt=5
    )
    partition_sizes = Counter(collect_rows(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < 0.4 * len(ROWS)


def test_group_totals_are_added_to_every_row(rows):
    group_sizes = Counter(group for group, _, _ in ROWS)
    assert_same_rows(
        with_group_totals(rows, "group", {"size": F.count("*")}),
        ((*row, group_sizes[row[0]]) for row in ROWS),
    )
