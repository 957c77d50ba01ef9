"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.operators.reports import DAY_AND_STATUS, sum_columns
from logweir.operators.traffic import explode_periods

# 2**14 HyperLogLog registers: at most about 8 KB, for a standard error of 0.8%. Small sets use less space.
_HOST_SKETCH_BITS = 14

# A KLL sketch of this size has a normalized rank error of at most about 0.07%.
_QUANTILE_SKETCH_SIZE = 4096

# With this many counters, a frequent-items sketch overcounts by at most 7% of the heavy-hitter threshold.
_COUNTERS_PER_HEAVY_ITEM = 50
_SKETCH_SHARDS = 512

HOST_SUMMARY_COLUMNS = "log_date string, request_count bigint, host_sketch binary"


def _host_sketch() -> Column:
    # Hash the host first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64("host"), _HOST_SKETCH_BITS)


def _estimate_distinct_hosts(sketch: Column) -> Column:
    # Union the sketch with itself because an unmerged sketch uses an estimator that depends on input order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias("approx_hosts")


def resource_hosts(records: DataFrame) -> DataFrame:
    """Return the request count and approximate distinct host count for each resource."""
    return records.groupBy("resource_path").agg(
        F.count("*").alias("request_count"), _estimate_distinct_hosts(_host_sketch())
    )


def daily_host_summaries(records: DataFrame) -> DataFrame:
    """Build one bounded-size summary per date, which ``period_hosts`` rolls up into longer periods."""
    return records.groupBy("log_date").agg(
        F.count("*").alias("request_count"), _host_sketch().alias("host_sketch")
    )


def period_hosts(summaries: DataFrame) -> DataFrame:
    """Roll up requests and approximate distinct hosts by day, month and overall. A date may have many summaries."""
    exploded_df = summaries.select(
        "request_count", "host_sketch", explode_periods("day", "month", "all")
    )
    return exploded_df.groupBy("grain", "period").agg(
        *sum_columns("request_count"),
        _estimate_distinct_hosts(F.hll_union_agg("host_sketch")),
    )


def response_sizes(
    records: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate response size percentiles per date and status. Each estimate is an observed value."""
    sketch = F.kll_sketch_agg_bigint("bytes_transferred", _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit([percentile / 100 for percentile in percentiles])
    )
    aggregated_df = records.groupBy(*DAY_AND_STATUS).agg(
        F.count("*").alias("request_count"), quantiles.alias("sizes")
    )
    columns = {
        f"p{percentile}_bytes": F.col("sizes")[index]
        for index, percentile in enumerate(percentiles)
    }
    return aggregated_df.withColumns(columns).drop("sizes")


def heavy_hitters(records: DataFrame, share_denominator: int = 200) -> DataFrame:
    """Find hosts and resources with at least ``1 / share_denominator`` of all requests in a single pass.

    Counts are never underestimated, so there are no false negatives, but items just below the threshold
    may be included. Sketches are merged in two stages so that no single task has to merge them all.
    """
    num_counters = F.lit(_COUNTERS_PER_HEAVY_ITEM * share_denominator)
    unpivoted_items = F.stack(
        F.lit(2), F.lit("host"), "host", F.lit("resource"), "resource_path"
    ).alias("item_kind", "item")
    sharded_df = records.select(
        unpivoted_items, (F.spark_partition_id() % _SKETCH_SHARDS).alias("shard")
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("item"), num_counters
    ).alias("sketch")
    shard_sketches = sharded_df.groupBy("item_kind", "shard").agg(
        F.count("*").alias("requests"), sketch
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(2 * share_denominator)
    ).alias("leaders")
    top_k_by_kind = shard_sketches.groupBy("item_kind").agg(
        *sum_columns("requests"), top_k
    )
    candidates = top_k_by_kind.select(
        "requests", "item_kind", F.inline("leaders").alias("item", "approx_requests")
    )
    return candidates.where(
        F.col("approx_requests") * share_denominator >= F.col("requests")
    ).drop("requests")
