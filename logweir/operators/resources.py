"""Resource metrics: rankings, daily top resources, failing resources and traffic by directory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.http import (
    path_without_query,
    is_error,
    is_not_found,
    is_server_error,
)
from logweir.functions.numbers import rate, total
from logweir.operators.ordering import with_global_row_number
from logweir.operators.reports import (
    TOP_COUNT,
    resource_totals,
    sum_columns,
    volume_aggregates,
)


def rank_resources(records: DataFrame) -> DataFrame:
    """Return every resource with its totals, ranked by request count with ties broken by ascending path."""
    ranked = with_global_row_number(
        resource_totals(records), [F.desc("request_count"), "resource_path"], "position"
    )
    return ranked.select(
        "resource_path",
        "position",
        "request_count",
        "total_bytes",
        "distinct_host_count",
    )


def daily_top_resources(records: DataFrame, top_n: int = TOP_COUNT) -> DataFrame:
    """Return each date's most requested resources with their share of that date's requests.

    Spark applies the ``row_number`` limit in every task before the shuffle, so no single partition
    receives all of a date's resources.
    """
    rank_window = Window.partitionBy("log_date").orderBy(
        F.desc("request_count"), "resource_path"
    )
    ranked = resource_totals(records, per=["log_date"]).withColumn(
        "position", F.row_number().over(rank_window)
    )
    daily_totals = records.groupBy("log_date").agg(F.count("*").alias("day_requests"))
    top_ranked = ranked.where(F.col("position") <= top_n).join(daily_totals, "log_date")
    return top_ranked.select(
        "log_date",
        "resource_path",
        "position",
        "request_count",
        "total_bytes",
        "distinct_host_count",
        (F.col("request_count") / F.col("day_requests")).alias("day_share"),
    )


def failing_resources(records: DataFrame) -> DataFrame:
    """Return error counts, error rate, most common error status and affected host count per resource with errors."""
    request_count = F.col("requests")
    status_counts = records.groupBy("resource_path", "status_code").agg(
        F.count("*").alias("requests")
    )
    error_sort_key = F.when(is_error(), F.struct(-request_count, "status_code"))
    resource_stats = status_counts.groupBy("resource_path").agg(
        total(request_count).alias("total_requests"),
        total(F.when(is_error(), request_count)).alias("error_count"),
        total(F.when(is_not_found(), request_count)).alias("not_found_count"),
        total(F.when(is_server_error(), request_count)).alias("server_error_count"),
        F.min(error_sort_key)["status_code"].alias("top_error_status"),
    )
    errors = records.where(is_error()).groupBy("resource_path")
    host_counts = errors.agg(F.count_distinct("host").alias("distinct_error_hosts"))
    return resource_stats.join(host_counts, "resource_path").select(
        *resource_stats.drop("top_error_status").columns,
        rate(F.col("error_count"), F.col("total_requests")).alias("error_rate"),
        "distinct_error_hosts",
        "top_error_status",
    )


def directory_traffic(records: DataFrame) -> DataFrame:
    """Aggregate requests, bytes and distinct hosts for every directory, including its subdirectories.

    Records are pre-aggregated by parent directory and host before being exploded to all ancestor directories.
    """
    parent_dir = F.regexp_extract(path_without_query(), r"(?s)\A.*/", 0).alias(
        "innermost"
    )
    partial_aggs = (
        records.where(F.col("resource_path").startswith("/"))
        .groupBy(parent_dir, "host")
        .agg(*volume_aggregates())
    )
    depths = F.sequence(F.lit(0), F.size(F.split("innermost", "/")) - 2)
    ancestor_dir = F.call_function(
        "substring_index", F.col("innermost"), F.lit("/"), F.col("folder_depth") + 1
    )
    ancestors = partial_aggs.withColumn("folder_depth", F.explode(depths))
    return ancestors.groupBy(
        F.concat(ancestor_dir, F.lit("/")).alias("folder"), "folder_depth"
    ).agg(
        *sum_columns("request_count", "total_bytes"),
        F.count_distinct("host").alias("distinct_hosts"),
    )
