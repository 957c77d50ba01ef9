"""Row numbers and running aggregates over a total order, without a single-partition window.

Rows are range-partitioned into roughly equal sizes, sorted and materialized. Each partition is then aggregated,
and only those summaries, one row per partition and group, are combined to compute each partition's offset.
A skewed group simply spans many partitions. The sort order should have no ties.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.storage.scratch import materialize

SortOrder = Sequence[Column | str]

_RANGE_COLUMN = "_range"
_ROW_COLUMN = "_row"


class Fold(NamedTuple):
    """An associative operation on integers in three forms: over a group, on two columns and on two Python values."""

    aggregate: Callable[[Column | str], Column]
    columns: Callable[[Column, Column], Column]
    values: Callable[[int, int], int]


SUM = Fold(
    F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right), operator.add
)
MAXIMUM = Fold(F.max, F.greatest, max)


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number across all rows."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = sorted(
        sorted_df.groupBy(_RANGE_COLUMN).agg(F.count("*"), F.min(_ROW_COLUMN)).collect()
    )
    start_positions = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = {
        partition_id: start - min_row_id
        for (partition_id, _, min_row_id), start in zip(
            partition_stats, start_positions
        )
    }
    return sorted_df.withColumn(
        output_col, F.col(_ROW_COLUMN) + _lookup_by_partition(offsets)
    ).drop(_RANGE_COLUMN, _ROW_COLUMN)


def with_group_row_number(
    df: DataFrame,
    groups: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, and the group's sum of each expression in ``totals``.

    The grouping columns must not be null.
    """
    totals = totals or {}
    sorted_df = _range_partition_and_sort(df, [*groups, *order_by])
    partition_stats = sorted_df.groupBy(_RANGE_COLUMN, *groups).agg(
        F.count("*").alias("_size"),
        F.min(_ROW_COLUMN).alias("_first_row"),
        *(F.sum(expr).alias(name) for name, expr in totals.items()),
    )
    group_window = Window.partitionBy(*groups)
    preceding_count = F.sum("_size").over(group_window.orderBy(_RANGE_COLUMN)) - F.col(
        "_size"
    )
    offsets = partition_stats.select(
        _RANGE_COLUMN,
        *groups,
        (preceding_count + 1 - F.col("_first_row")).alias("_shift"),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
    )
    numbered_df = sorted_df.join(offsets, [_RANGE_COLUMN, *groups]).withColumn(
        output_col, F.col(_ROW_COLUMN) + F.col("_shift")
    )
    return numbered_df.select(*df.columns, output_col, *totals)


def with_preceding_aggregates(
    df: DataFrame,
    order_by: SortOrder,
    fold: Fold,
    columns: Mapping[str, str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add, for each ``name: column``, the aggregate of that column over all preceding rows in the group.

    For the first row, a sum is 0 and a maximum is null. The grouping columns must not be null. Without ``groups``,
    the aggregated columns must not be null. With ``groups``, a maximum also supports non-integer types and skips nulls.
    """
    sorted_df = _range_partition_and_sort(df, [*groups, *order_by])
    partial_aggs = sorted_df.groupBy(_RANGE_COLUMN, *groups).agg(
        *(fold.aggregate(column).alias(name) for name, column in columns.items())
    )
    if groups:
        preceding_partitions = _preceding_rows_window(groups, [_RANGE_COLUMN])
        prefix_aggs = partial_aggs.withColumns(
            {name: fold.aggregate(name).over(preceding_partitions) for name in columns}
        )
        sorted_df = sorted_df.join(prefix_aggs, [_RANGE_COLUMN, *groups])
    else:
        partition_stats = sorted(partial_aggs.collect())
        for name in columns:
            running_values = accumulate(
                (row[name] for row in partition_stats), fold.values
            )
            prefix_aggs = {
                row[_RANGE_COLUMN]: value
                for row, value in zip(partition_stats[1:], running_values)
            }
            sorted_df = sorted_df.withColumn(name, _lookup_by_partition(prefix_aggs))
    partition_window = _preceding_rows_window([_RANGE_COLUMN, *groups], order_by)
    running_aggs = (
        fold.columns(F.col(name), fold.aggregate(column).over(partition_window)).alias(
            name
        )
        for name, column in columns.items()
    )
    return sorted_df.select(*df.columns, *running_aggs)


def top_n_rows(
    df: DataFrame, sort_keys: SortOrder, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the ``n`` rows with the lowest ``sort_keys``, each with its 1-based position.

    Each task keeps only its local top rows, which avoids a global sort of the input.
    """
    keyed_df = df.select(
        F.struct(*sort_keys).alias("key"), F.struct(*df.columns).alias("row")
    )
    top_df = (
        keyed_df.orderBy("key")
        .limit(n)
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("best"))
    )
    exploded_df = top_df.select(F.posexplode("best.row").alias("index", "row"))
    return exploded_df.select("row.*", (F.col("index") + 1).alias(output_col))


def _range_partition_and_sort(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition and sort the rows. Bounds are sampled, so materialize the result to keep them stable."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = {
        _RANGE_COLUMN: F.spark_partition_id(),
        _ROW_COLUMN: F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def _preceding_rows_window(groups: Sequence[str], order_by: SortOrder):
    return (
        Window.partitionBy(*groups)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    sql_literals = ",".join(
        str(values.get(partition_id, "null"))
        for partition_id in range(max(values, default=0) + 1)
    )
    return F.get(
        F.expr(f"cast(array({sql_literals}) as array<bigint>)"), F.col(_RANGE_COLUMN)
    )
