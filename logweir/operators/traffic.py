"""Traffic time series: rollups, daily active hosts, outages and error spikes.

On a busy site many records share a date or timestamp, so they are grouped by the raw string before it
is parsed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweir.functions.clock import HOUR, time_bucket_start
from logweir.functions.http import is_error
from logweir.functions.numbers import to_decimal, total
from logweir.operators.ordering import MAXIMUM, with_preceding_aggregates
from logweir.operators.parsing import with_epoch_second, with_valid_date
from logweir.operators.reports import DAY_AND_HOUR, sum_columns, volume_aggregates
from logweir.storage.scratch import materialize


def explode_periods(*grains: str) -> Column:
    """Generate one (``grain``, ``period``) row for each requested grain: hour, day, month or all."""
    period_by_grain = {
        "hour": F.format_string("%s %02d", *DAY_AND_HOUR),
        "day": F.col("log_date"),
        "month": F.substring("log_date", 1, 7),
        "all": F.lit("all"),
    }
    pairs = (
        F.struct(F.lit(grain).alias("grain"), period_by_grain[grain].alias("period"))
        for grain in grains
    )
    return F.inline(F.array(*pairs))


def traffic_rollup(records: DataFrame) -> DataFrame:
    """Aggregate requests, bytes, errors and exact distinct hosts by hour, day, month and overall.

    Each host is counted only in its first active hour of a period. This makes distinct host counts
    additive, so coarser grains can be rolled up from the hourly aggregates alone.
    """
    measures = ("request_count", "total_bytes", "error_count")
    error_count = F.count_if(is_error()).alias("error_count")
    host_hours = records.groupBy("host", *DAY_AND_HOUR).agg(
        *volume_aggregates(), error_count
    )
    date = F.col("log_date")
    previous_date = F.col("previous_date")
    host_window = Window.partitionBy("host").orderBy(*DAY_AND_HOUR)
    by_hour = host_hours.withColumn(
        "previous_date", F.lag(date).over(host_window)
    ).groupBy(*DAY_AND_HOUR)
    first_seen_counts = {
        "hour": F.count("*"),
        "day": F.count_if(~previous_date.eqNullSafe(date)),
        "month": F.count_if(~previous_date.substr(1, 7).eqNullSafe(date.substr(1, 7))),
        "all": F.count_if(previous_date.isNull()),
    }
    counts_by_grain = F.map_from_arrays(
        F.lit(list(first_seen_counts)), F.array(*first_seen_counts.values())
    ).alias("newcomers")
    exploded_df = by_hour.agg(*sum_columns(*measures), counts_by_grain).select(
        *measures, "newcomers", explode_periods(*first_seen_counts)
    )
    distinct_hosts = F.sum(F.col("newcomers")[F.col("grain")]).alias("distinct_hosts")
    return exploded_df.groupBy("grain", "period").agg(
        *sum_columns(*measures), distinct_hosts
    )


def daily_host_activity(records: DataFrame, window_days: int = 7) -> DataFrame:
    """Count active, new, next-day returning and rolling ``window_days``-day distinct hosts per valid date.

    A visit counts its host until the next visit or for ``window_days`` days, whichever is sooner. These spans
    never overlap, so the rolling distinct count is a sum and host rows need not be replicated per day.
    """
    visits = with_valid_date(records.select("host", "log_date").distinct())
    host_window = Window.partitionBy("host").orderBy("log_date")
    days_to_next_visit = F.datediff(F.lead("log_date").over(host_window), "log_date")
    spans = visits.select(
        "log_date",
        F.lag("log_date").over(host_window).isNull().alias("is_new"),
        (days_to_next_visit == 1).alias("is_back"),
        F.least(days_to_next_visit, F.lit(window_days)).alias("span"),
    )
    cohorts = spans.groupBy(*spans.columns).agg(F.count("*").alias("hosts"))
    exploded_df = cohorts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    )
    is_visit_day = F.col("age") == 0
    host_count = F.col("hosts")
    daily_counts = exploded_df.groupBy(
        F.date_add("log_date", "age").alias("log_date")
    ).agg(
        total(F.when(is_visit_day, host_count)).alias("active_hosts"),
        total(F.when(is_visit_day & F.col("is_new"), host_count)).alias("new_hosts"),
        total(F.when(is_visit_day & F.col("is_back"), host_count)).alias(
            "back_next_day"
        ),
        total(host_count).alias(f"hosts_last_{window_days}_days"),
    )
    return daily_counts.where(F.col("active_hosts") > 0)


def traffic_gaps(records: DataFrame, threshold_seconds: int = HOUR) -> DataFrame:
    """Find intervals longer than ``threshold_seconds`` with no requests.

    No such gap fits inside a time bucket of that width, so only each bucket's first and last timestamps matter.
    """
    timestamps = with_epoch_second(records.select("log_timestamp").distinct())
    by_bucket = timestamps.groupBy(
        time_bucket_start(F.col("second"), threshold_seconds).alias("slot")
    )
    bucket_bounds = by_bucket.agg(
        F.min("second").alias("first"), F.max("second").alias("last")
    )
    gaps = with_preceding_aggregates(
        bucket_bounds, ["slot"], MAXIMUM, {"previous": "last"}
    ).select(
        F.timestamp_seconds("previous").alias("gap_start"),
        F.timestamp_seconds("first").alias("gap_end"),
        (F.col("first") - F.col("previous")).alias("gap_seconds"),
    )
    return gaps.where(F.col("gap_seconds") > threshold_seconds)


def error_rate_spikes(
    records: DataFrame, baseline_hours: int = 24, factor: int = 3, min_errors: int = 5
) -> DataFrame:
    """Find UTC hours whose error rate exceeds ``factor`` times the rate over the preceding ``baseline_hours``."""
    timestamp_totals = records.groupBy("log_timestamp").agg(
        F.count_if(is_error()).alias("errors"), *volume_aggregates()
    )
    by_hour = with_epoch_second(timestamp_totals).groupBy(
        time_bucket_start(F.col("second"), HOUR).alias("hour")
    )
    hourly_totals = materialize(by_hour.agg(*sum_columns("errors", "request_count")))
    hour = F.col("hour")
    errors = F.col("errors")
    requests = F.col("request_count")
    following_hours = F.sequence(hour + HOUR, hour + baseline_hours * HOUR, F.lit(HOUR))
    by_target_hour = hourly_totals.withColumn(
        "hour", F.explode(following_hours)
    ).groupBy("hour")
    baselines = by_target_hour.agg(
        F.sum(errors).alias("past_errors"), F.sum(requests).alias("past_requests")
    )
    past_errors = F.col("past_errors")
    past_requests = F.col("past_requests")
    is_spike = to_decimal(errors) * to_decimal(past_requests) > to_decimal(
        past_errors * factor
    ) * to_decimal(requests)
    spikes = (
        hourly_totals.where(errors >= min_errors)
        .join(baselines, "hour")
        .where(is_spike)
    )
    return spikes.select(
        F.timestamp_seconds(hour).alias("hour_start"),
        errors.alias("error_count"),
        requests.alias("total_requests"),
        (errors / requests).alias("error_rate"),
        (past_errors / past_requests).alias("baseline_rate"),
    )
