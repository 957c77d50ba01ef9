"""Document quality classification using regularized quadratic discriminant analysis (Friedman, 1989).

Each class is modeled as a multivariate Gaussian over text features. Spark aggregates the moments of all labelled
rows, so only the statistics for two means and two covariance matrices are collected to the driver.
"""

import json
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.llm.arrays import list_array
from logweir.llm.text_statistics import FEATURE_NAMES, compute_features
from logweir.storage.files import SharedPath

POOLING = 0.1
SHRINKAGE = 0.1

_BITMAP_BITS = 1 << 23

# Keeps the covariance matrix invertible when a feature is constant across all labelled rows.
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution. ``whitening`` is the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log density, up to an additive constant that depends only on the dimension."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class-conditional distributions for labels 0 (bad) and 1 (good), and the prior log odds of label 1."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature vector."""
        log_odds = (
            self.prior_log_odds
            + self.good.log_density(features)
            - self.bad.log_density(features)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null is treated as empty."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(compute_features(texts)))

        return quality(text)

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add or overwrite the ``score`` and ``predicted`` columns. ``predicted`` is 1 when ``score >= threshold``."""
        scored_df = docs.withColumn("score", self.score("text"))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that ``classify`` predicts as 1, leaving their columns unchanged."""
        return docs.where(self.score("text") >= threshold)

    def save(self, file: SharedPath) -> None:
        """Write the model as JSON, including its whitening matrices, so that ``load`` restores it exactly."""
        file.write_text(json.dumps(asdict(self), default=np.ndarray.tolist))


def load(file: SharedPath) -> QualityModel:
    """Load a model written by ``QualityModel.save``."""
    state = json.loads(file.read_text())
    bad, good = (
        Gaussian(np.array(params["mean"]), np.array(params["whitening"]))
        for params in (state["bad"], state["good"])
    )
    return QualityModel(bad, good, state["prior_log_odds"])


def fit(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit a model on documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``, using only ``text`` for features.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the diagonal matrix
    of overall variances by ``shrinkage``. Other labels and null ids are ignored. Labels are deduplicated but
    documents are not; a document with both labels contributes to both classes. If either class has no
    examples, every text scores the smoothed prior of label 1, which is 0.5 when both classes are empty.
    """
    if not (0 <= pooling <= 1 and 0 <= shrinkage <= 1):
        raise ValueError("pooling and shrinkage must lie between 0 and 1")
    label = F.col("label").cast("double")
    valid_labels_df = (
        labels.where(label.isin(0, 1))
        .select("doc_id", label.cast("int").alias("label"))
        .distinct()
    )
    # Extract features before the join because they are much smaller than the raw text.
    features_df = _prefilter_labelled(docs, valid_labels_df).select(
        "doc_id", extract_features("text").alias("point")
    )
    counts, sums, products = _compute_moments(
        features_df.join(valid_labels_df, "doc_id")
    )
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        standard_normal = Gaussian(
            np.zeros(len(FEATURE_NAMES)), np.eye(len(FEATURE_NAMES))
        )
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    means = sums / counts[:, None]
    covariances = (
        products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    )
    pooled_covariance = np.average(covariances, axis=0, weights=counts)
    variances = np.diag(products.sum(axis=0)) / counts.sum() - np.square(
        sums.sum(axis=0) / counts.sum()
    )
    shrunk_covariances = (1 - shrinkage) * (
        (1 - pooling) * covariances + pooling * pooled_covariance
    ) + shrinkage * np.diag(variances)
    bad, good = map(
        Gaussian.of,
        means,
        shrunk_covariances + _MIN_VARIANCE * np.eye(len(FEATURE_NAMES)),
    )
    return QualityModel(bad, good, prior_log_odds)


def extract_features(text: Column | str) -> Column:
    """Return the text's features as an array column, in the order of ``text_statistics.FEATURE_NAMES``."""

    @F.arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        return list_array(
            compute_features(texts).ravel(),
            np.arange(len(texts) + 1) * len(FEATURE_NAMES),
        )

    return text_statistics(text)


def _prefilter_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Prefilter documents without shuffling them, using a broadcast bitmap of hashed ids from ``labels``.

    Keeps all labelled documents. The bitmap is fixed at 1 MB, so millions of labels only raise the false positive rate.
    """
    texts_df = docs.select("doc_id", "text")
    slot = (
        F.pmod(
            F.xxhash64(F.col("doc_id").try_cast(texts_df.schema[0].dataType)),
            F.lit(_BITMAP_BITS),
        )
        + 1
    )
    bucket = F.bitmap_bucket_number(slot).alias("bucket")
    bit = F.bitmap_bit_position(slot).cast("int")
    bitmaps_df = labels.groupBy(bucket).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(
        F.hex(F.substr("bitmap", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10
    ).cast("int")
    return (
        texts_df.select("*", bucket)
        .join(F.broadcast(bitmaps_df), "bucket")
        .where(F.getbit(byte, bit % 8) == 1)
    )


def _compute_moments(
    examples_df: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, sum and sum of outer products of the feature vectors for each label."""
    num_features = len(FEATURE_NAMES)
    features = F.col("point")
    pairs = list(combinations_with_replacement(range(num_features), 2))
    moments_df = examples_df.groupBy("label").agg(
        F.count("*"),
        F.array(*(F.sum(features[i]) for i in range(num_features))),
        F.array(*(F.sum(features[i] * features[j]) for i, j in pairs)),
    )
    counts = np.zeros(2)
    sums = np.zeros((2, num_features))
    products = np.zeros((2, num_features, num_features))
    rows, columns = np.transpose(pairs)
    for label, count, feature_sums, upper_triangle in moments_df.collect():
        counts[label], sums[label] = count, feature_sums
        products[label, rows, columns] = products[label, columns, rows] = upper_triangle
    return counts, sums, products
