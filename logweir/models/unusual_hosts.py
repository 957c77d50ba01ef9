"""Anomaly detection on daily host activity.

Normal behaviour is modelled by the mean and covariance of daily host features, and the anomaly score
is the Mahalanobis distance from that mean. It is high for both extreme values and unusual
combinations, such as many page requests with no image requests. The model is refitted without
outliers, so that abusive traffic in the data does not contaminate the baseline.
"""

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.functions.evaluation import evaluate_once
from logweir.functions.http import is_error, is_page
from logweir.storage.scratch import materialize

FEATURES = (
    "requests",
    "resources",
    "page_requests",
    "errors",
    "other_methods",
    "active_hours",
    "kilobytes",
)

_REFITS = 2
_OUTLIER_THRESHOLD = 5.0

# Assume at least about 30% variation in every direction, or one error would make a low-traffic day an outlier.
_VARIANCE_FLOOR = 0.1


def daily_host_features(records: DataFrame) -> DataFrame:
    """Aggregate count features per host and date."""
    hour_bit = F.call_function("shiftleft", F.lit(1), F.pmod("log_hour", F.lit(24)))
    return records.groupBy("host", "log_date").agg(
        F.count("*").alias("requests"),
        F.count_distinct("resource_path").alias("resources"),
        F.count_if(is_page()).alias("page_requests"),
        F.count_if(is_error()).alias("errors"),
        F.count_if(F.col("http_method") != "GET").alias("other_methods"),
        F.bit_count(F.bit_or(hour_bit)).alias("active_hours"),
        F.ceil(F.sum(F.greatest("bytes_transferred", F.lit(0)) / 1024)).alias(
            "kilobytes"
        ),
    )


@dataclass(frozen=True)
class NormalBehaviour:
    """Baseline model holding the mean and inverse covariance of the log-transformed features."""

    mean: np.ndarray
    precision: np.ndarray

    @classmethod
    def fit(cls, host_days: DataFrame) -> "NormalBehaviour":
        model = cls._fit_once(host_days)
        for _ in range(_REFITS):
            model = cls._fit_once(
                model.score(host_days).where(F.col("score") < _OUTLIER_THRESHOLD)
            )
        return model

    @classmethod
    def _fit_once(cls, host_days: DataFrame) -> "NormalBehaviour":
        log_features = [F.log1p(name) for name in FEATURES]
        means = F.array(*map(F.avg, log_features))
        products = F.array(
            *(F.array(*(F.avg(x * y) for y in log_features)) for x in log_features)
        )
        mean, moments = (
            np.nan_to_num(np.array(stat, dtype=float))
            for stat in host_days.agg(means, products).first()
        )
        covariance = moments - np.outer(mean, mean)
        return cls(
            mean, np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(len(FEATURES)))
        )

    def score(self, host_days: DataFrame) -> DataFrame:
        """Add the anomaly ``score`` and its largest contributor, ``main_feature``."""
        centred = F.array(
            *(F.log1p(name) - mean for name, mean in zip(FEATURES, self.mean.tolist()))
        )
        deltas = [F.col("offsets")[index] for index in range(len(FEATURES))]
        weighted_deltas = (
            sum(map(operator.mul, deltas, weights))
            for weights in self.precision.tolist()
        )
        contributions = host_days.withColumn("offsets", centred).withColumn(
            "parts", F.array(*map(operator.mul, deltas, weighted_deltas))
        )
        squared_distance = sum(F.col("parts")[index] for index in range(len(FEATURES)))
        main_feature_index = F.array_position("parts", F.array_max("parts")).cast("int")
        return contributions.select(
            *host_days.columns,
            evaluate_once(F.sqrt(F.greatest(squared_distance, F.lit(0.0)))).alias(
                "score"
            ),
            F.element_at(F.lit(list(FEATURES)), main_feature_index).alias(
                "main_feature"
            ),
        )


def score_host_days(records: DataFrame) -> DataFrame:
    """Return the features, anomaly score and outlier flag for each host and date."""
    host_days = materialize(daily_host_features(records))
    return (
        NormalBehaviour.fit(host_days)
        .score(host_days)
        .withColumn("is_unusual", F.col("score") >= _OUTLIER_THRESHOLD)
    )
