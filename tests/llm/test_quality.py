import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logweir.llm import quality, queries
from logweir.llm.text_statistics import FEATURE_NAMES, compute_features
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_features_match_hand_computed_values():
    features = dict(
        zip(
            FEATURE_NAMES,
            compute_features(pa.array(["x", "The the cat## sleeps.", None]))[1],
        )
    )
    ratios = {name: np.sin(value) ** 2 for name, value in features.items()}
    assert [ratios[name] * 21 for name in FEATURE_NAMES[:3]] == pytest.approx([1, 1, 2])
    assert [ratios[name] * 4 for name in FEATURE_NAMES[3:8]] == pytest.approx(
        [2, 1, 1, 1, 3]
    )
    assert np.expm1([features["word_length"], features["words"]]) == pytest.approx(
        [4.5, 4]
    )
    assert not compute_features(pa.array([None, ""], pa.string())).any()


@pytest.mark.side_by_side
def test_scores_match_reference_formula(spark):
    # Synthetic low-quality texts: all uppercase, half of them with symbols between words.
    low_quality_texts = [
        generate_text(seed, 20 + seed).upper().replace(" ", "#! " if seed % 2 else " ")
        for seed in range(30)
    ]
    texts = [
        *low_quality_texts,
        *(generate_text(seed, 5 * seed) for seed in range(1, 61)),
    ]
    labels = np.repeat([0, 1], [30, 60])
    noisy_labels = [(0, 0), (None, 1), (1, None), (2, 7), (999, 1)]
    model = quality.fit(
        documents(spark, texts),
        make_labels_df(spark, [*enumerate(labels.tolist()), *noisy_labels]),
        0.2,
        0.3,
    )

    train_features = compute_features(pa.array(texts))
    test_features = compute_features(pa.array([*texts, *EDGE_CASE_TEXTS]))
    class_covariances = [
        np.cov(train_features[labels == label].T, bias=True) for label in (0, 1)
    ]
    for label, gaussian in enumerate((model.bad, model.good)):
        blended_covariance = (
            0.8 * class_covariances[label]
            + 0.2 * (class_covariances[0] + 2 * class_covariances[1]) / 3
        )
        covariance = 0.7 * blended_covariance + np.diag(
            0.3 * train_features.var(axis=0) + 1e-6
        )
        centred = test_features - train_features[labels == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        assert gaussian.log_density(test_features) == pytest.approx(
            -(distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    assert model.prior_log_odds == pytest.approx(np.log(61 / 31))

    docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS, generate_text(0, 300_000)]
    ).withColumn("score", F.lit("clash"))
    rows = sorted(model.classify(docs).select("doc_id", "score", "predicted").collect())
    assert [row.predicted for row in rows[:90]] == labels.tolist()
    assert [row.score for row in rows[:-1]] == pytest.approx(
        model.probabilities(test_features)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    accepted_rows = model.keep_good(docs).select("doc_id", "score").collect()
    assert sorted(accepted_rows) == [
        (row.doc_id, "clash") for row in rows if row.predicted
    ]


@pytest.mark.side_by_side
def test_save_and_load_preserves_scores(spark, folder):
    docs = documents(
        spark, [generate_text(seed, 3 * seed) for seed in range(40)]
    ).withColumn("bucket", F.lit("clash"))
    model = quality.fit(
        docs,
        make_labels_df(
            spark, [(doc_id, int(doc_id > 12)) for doc_id in range(0, 40, 2)]
        ),
    )
    model.save(folder / "model.json")
    features = compute_features(pa.array(EDGE_CASE_TEXTS))
    assert (
        quality.load(folder / "model.json").probabilities(features).tolist()
        == model.probabilities(features).tolist()
    )


@pytest.mark.side_by_side
def test_prefilter_keeps_all_labelled_documents_with_few_false_positives(spark):
    docs = spark.range(-50_000, 50_000).select(
        F.col("id").alias("doc_id"), F.lit("text").alias("text")
    )
    labels = spark.range(-50_000, 50_000, 10).select(
        F.col("id").cast("int").alias("doc_id")
    )
    candidate_ids = {
        row.doc_id
        for row in quality._prefilter_labelled(docs, labels).select("doc_id").collect()
    }
    assert (
        candidate_ids >= set(range(-50_000, 50_000, 10)) and len(candidate_ids) < 10_300
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (0, 1)], 0.5)]
)
def test_falls_back_to_prior_with_too_few_labels(spark, labels, score):
    docs = documents(spark, ["one text", None])
    model = quality.fit(docs, make_labels_df(spark, labels))
    assert [row.score for row in model.classify(docs).collect()] == pytest.approx(
        [score] * 2
    )
    assert model.classify(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = queries.quality_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        predictions.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.1
