"""Predict the probability that a request fails, using only features known at request time.

A naive Bayes model over three features: the path, the host, and the method with its protocol. Training is
a single count of requests and errors per feature value. Each value's error rate is smoothed towards a prior,
more strongly for rarer values. For paths, the prior is the error rate of paths requested only once,
since an unseen path is usually a typo or a probe.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.http import is_error
from logweir.functions.numbers import total
from logweir.models.holdout import split_latest_dates
from logweir.operators.skew import salted_join
from logweir.storage.scratch import materialize

# Prior weights as request pseudocounts. A path tends to fail always or never, so it needs little smoothing.
_PATH_PRIOR_WEIGHT = 1
_OTHER_PRIOR_WEIGHT = 50


def _explode_features() -> Column:
    features = {
        "path": F.col("resource_path"),
        "host": F.col("host"),
        "form": F.concat_ws(" ", "http_method", "protocol_version"),
    }
    pairs = (
        F.struct(F.lit(kind).alias("kind"), value.alias("value"))
        for kind, value in features.items()
    )
    return F.explode(F.array(*pairs)).alias("trait")


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


@dataclass(frozen=True)
class ErrorRisk:
    """Naive Bayes error model. ``counts`` holds ``requests`` and ``errors`` per observed feature value (``trait``)."""

    counts: DataFrame
    base_rate: float
    new_path_rate: float

    @classmethod
    def fit(cls, records: DataFrame) -> "ErrorRisk":
        per_feature = records.select(_explode_features(), "status_code").groupBy(
            "trait"
        )
        counts = materialize(
            per_feature.agg(
                F.count("*").alias("requests"), F.count_if(is_error()).alias("errors")
            )
        )
        path_counts = counts.where(F.col("trait.kind") == "path")
        is_singleton = F.col("requests") == 1
        base_rate = (total("errors") + 1) / (total("requests") + 2)
        new_path_rate = (total(F.when(is_singleton, F.col("errors"))) + base_rate) / (
            F.count_if(is_singleton) + 1
        )
        return cls(counts, *path_counts.agg(base_rate, new_path_rate).first())

    def score(self, requests: DataFrame, *keys: Column | str) -> DataFrame:
        """Return ``keys`` and ``error_probability`` for each request. ``keys`` must uniquely identify a request."""
        is_path = F.col("trait.kind") == "path"
        base_log_odds = _log_odds(F.lit(self.base_rate))
        prior = F.when(is_path, self.new_path_rate).otherwise(self.base_rate)
        weight = F.when(is_path, _PATH_PRIOR_WEIGHT).otherwise(_OTHER_PRIOR_WEIGHT)
        failures = F.zeroifnull("errors") + weight * prior
        successes = F.zeroifnull(F.col("requests") - F.col("errors")) + weight * (
            1 - prior
        )
        # Decimal sums are order-independent, so identical requests get identical scores.
        log_odds = base_log_odds + F.sum(
            (F.log(failures / successes) - base_log_odds).cast("decimal(18,12)")
        )

        features = requests.select(*keys, _explode_features())
        per_request = salted_join(features, self.counts, "trait", "left").groupBy(
            *features.drop("trait").columns
        )
        return per_request.agg((1 / (1 + F.exp(-log_odds))).alias("error_probability"))


def backtest(records: DataFrame) -> DataFrame:
    """Train on earlier days and return the actual outcome and error probability of the latest week's records."""
    train_df, test_df = split_latest_dates(records)
    return ErrorRisk.fit(train_df).score(
        test_df, "record_id", is_error().alias("is_error")
    )
