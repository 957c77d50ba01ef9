"""Host-level analytics: top hosts, request bursts, resource TF-IDF and scanner detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions import log_format
from logweir.functions.clock import MINUTE, time_bucket_start
from logweir.functions.http import is_error, is_not_found
from logweir.operators.components import connected_components
from logweir.operators.parsing import parse_records, with_epoch_second
from logweir.operators.reports import TOP_COUNT, top_by_request_count, volume_aggregates
from logweir.operators.skew import salted_join, with_group_totals
from logweir.storage.scratch import materialize

_WINDOWS_PER_SLICE = 360


def top_hosts(lines: DataFrame, limit: int = TOP_COUNT) -> DataFrame:
    """Return traffic statistics for the ``limit`` hosts with the most requests in the raw lines.

    The first pass only counts requests per host. The expensive distinct counts are then computed for
    the top hosts only, by filtering to their lines before parsing.
    """
    request_counts = parse_records(lines).groupBy("host").count()
    top_host_names = [
        row.host
        for row in request_counts.orderBy(F.desc("count"), "host")
        .limit(limit)
        .collect()
    ]
    top_host_lines = lines.where(
        log_format.extract_host(log_format.trim_line(F.col("raw_line"))).isin(
            top_host_names
        )
    )
    by_host = parse_records(top_host_lines).groupBy("host")
    totals = by_host.agg(
        *volume_aggregates(),
        F.count_if(is_error()).alias("error_count"),
        F.count_distinct("resource_path").alias("distinct_resources"),
        F.count_distinct("log_date").alias("active_days"),
    )
    return top_by_request_count(totals, "host", limit)


def request_bursts(records: DataFrame, window_seconds: int = MINUTE) -> DataFrame:
    """Return each host's peak request count in a sliding window of ``window_seconds``, and the first peak's start.

    Requests are counted per second and partitioned by host and time slice. Each slice overlaps the first
    seconds of the next one, so that it fully contains every window that starts in it.
    """
    second = F.col("second")
    requests = F.col("requests")
    per_second = (
        with_epoch_second(records)
        .groupBy("host", "second")
        .agg(F.count("*").alias("requests"))
    )
    slice_seconds = window_seconds * _WINDOWS_PER_SLICE
    primary_slice = time_bucket_start(second, slice_seconds)
    slices = F.array_distinct(
        F.array(
            primary_slice,
            time_bucket_start(second - (window_seconds - 1), slice_seconds),
        )
    )
    sliding_window = (
        Window.partitionBy("host", "slice")
        .orderBy("second")
        .rangeBetween(0, window_seconds - 1)
    )
    sliced = per_second.withColumn("slice", F.explode(slices))
    bursts = sliced.withColumn("burst", F.sum(requests).over(sliding_window)).where(
        F.col("slice") == primary_slice
    )
    # Both aggregation stages use plain numeric values; the first needs no shuffle and leaves few rows per host.
    partial_totals = bursts.groupBy("host", "slice", "burst").agg(
        F.sum(requests).alias("requests"), F.min(second).alias("second")
    )
    return partial_totals.groupBy("host").agg(
        F.sum(requests).alias("request_count"),
        F.max("burst").alias("peak_requests"),
        F.timestamp_seconds(F.min(F.struct(-F.col("burst"), second))["second"]).alias(
            "peak_start"
        ),
    )


def resource_tfidf(records: DataFrame) -> DataFrame:
    """Compute a TF-IDF weight per host and requested resource, treating hosts as documents and resources as terms."""
    requests = F.col("request_count")
    pair_counts = materialize(
        records.groupBy("host", "resource_path").agg(
            F.count("*").alias("request_count")
        )
    )
    host_totals = materialize(
        pair_counts.groupBy("host").agg(
            F.sum(requests).alias("host_requests"), F.count("*").alias("host_resources")
        )
    )
    with_doc_frequency = with_group_totals(
        pair_counts, "resource_path", {"resource_hosts": F.count("*")}
    )
    tfidf = (
        requests
        / F.col("host_requests")
        * F.log(F.lit(host_totals.count()) / F.col("resource_hosts"))
    )
    joined = salted_join(
        with_doc_frequency, host_totals, "host", row_count="host_resources"
    )
    return joined.select(
        "host", "resource_path", requests, "resource_hosts", tfidf.alias("weight")
    )


def scanner_groups(records: DataFrame, min_not_found: int = 5) -> DataFrame:
    """Group hosts that mostly get 404s into connected components, linked by the 404 paths they share."""
    not_found_count = F.col("not_found_count")
    host_totals = records.groupBy("host").agg(
        F.count_if(is_not_found()).alias("not_found_count"),
        F.count("*").alias("requests"),
    )
    is_suspect = (not_found_count >= min_not_found) & (
        not_found_count * 2 > F.col("requests")
    )
    suspects = materialize(host_totals.where(is_suspect).drop("requests"))
    not_found_paths = (
        records.where(is_not_found()).select("host", "resource_path").distinct()
    )
    probes = salted_join(
        not_found_paths, suspects, "host", "left_semi", row_count="not_found_count"
    )
    # Link each host that probed a path to that path's minimum host, giving one edge per host instead of one per pair.
    edges = with_group_totals(
        materialize(probes), "resource_path", {"lowest": F.min("host")}
    )
    components = connected_components(edges.select("host", "lowest")).toDF(
        "host", "group_host"
    )
    members = suspects.join(components, "host", "left").withColumn(
        "group_host", F.coalesce("group_host", "host")
    )
    with_group_size = with_group_totals(
        members, "group_host", {"group_size": F.count("*")}
    )
    return with_group_size.select("host", "not_found_count", "group_host", "group_size")
