"""Seasonal forecast of hourly requests: the weekday's traffic level times the hour's share of daily traffic.

Levels are medians of daily totals and shares are averaged across days, making both robust to outages and
traffic spikes. Daily weights decay exponentially with a four-week half-life, which lets the
forecast track growing or declining traffic.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweir.models.holdout import split_latest_dates
from logweir.operators.reports import DAY_AND_HOUR, hourly_totals
from logweir.storage.scratch import materialize

HOURS = range(24)
WEEKDAYS = range(7)

_HALF_LIFE_DAYS = 28
_WEIGHT_SCALE = 1000


@dataclass(frozen=True)
class TrafficForecast:
    """Seasonal model of daily requests from Monday to Sunday and each hour's share of daily traffic."""

    weekday_levels: list[float]
    hour_shares: list[float]

    @classmethod
    def fit(cls, hourly_counts: DataFrame) -> "TrafficForecast":
        """Fit the model on ``total_requests`` per ``log_date`` (a date column) and ``log_hour``."""
        age_days = F.datediff(hourly_counts.agg(F.max("log_date")).scalar(), "log_date")
        weight = F.greatest(
            F.round(_WEIGHT_SCALE * F.pow(0.5, age_days / _HALF_LIFE_DAYS)).cast(
                "long"
            ),
            F.lit(1),
        )
        weighted = hourly_counts.where(F.col("log_hour").isin(*HOURS)).withColumn(
            "weight", weight
        )

        daily_counts = weighted.groupBy("log_date", "weight").agg(
            F.sum("total_requests").alias("requests")
        )
        per_weekday = daily_counts.withColumn("weekday", F.weekday("log_date")).rollup(
            "weekday"
        )
        levels = dict(
            per_weekday.agg(F.percentile("requests", 0.5, F.col("weight"))).collect()
        )
        share_of_day = F.col("total_requests") / F.sum("total_requests").over(
            Window.partitionBy("log_date")
        )
        per_hour = weighted.withColumn("share", share_of_day * F.col("weight")).groupBy(
            "log_hour"
        )
        shares = dict(per_hour.sum("share").collect())
        fallback = levels.get(None, 0.0)
        share_sum = sum(shares.values()) or 1
        return cls(
            [levels.get(day, fallback) for day in WEEKDAYS],
            [shares.get(hour, 0) / share_sum for hour in HOURS],
        )

    def predict(self, dates: DataFrame) -> DataFrame:
        """Return ``predicted_requests`` for all 24 hours of each ``log_date``."""
        level = F.get(F.lit(self.weekday_levels), F.weekday("log_date"))
        hours = dates.select(
            "log_date", F.posexplode(F.lit(self.hour_shares)).alias("log_hour", "share")
        )
        return hours.select(
            *DAY_AND_HOUR, (level * F.col("share")).alias("predicted_requests")
        )


def backtest(records: DataFrame) -> DataFrame:
    """Train on earlier days and return actual and predicted hourly request counts for the latest week."""
    train_df, test_df = split_latest_dates(materialize(hourly_totals(records)))
    forecast = TrafficForecast.fit(train_df).predict(
        test_df.select("log_date").distinct()
    )
    actual = F.zeroifnull("total_requests").alias("actual_requests")
    return forecast.join(test_df, list(DAY_AND_HOUR), "left").select(
        *DAY_AND_HOUR, actual, "predicted_requests"
    )
