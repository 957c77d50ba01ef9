import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm import katz, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

# Words never contain spaces, so these sentinels cannot collide with real tokens.
BEGIN, END = " begin", " end"

TRAINING_TEXTS = [
    *(generate_text(seed, 10 + 7 * seed, 3000) for seed in range(40)),
    *["only ever this"] * 9,
    *EDGE_CASE_TEXTS[:5],
]


def get_padded_ngrams(text: str | None, order: int) -> list[tuple[str, ...]]:
    tokens = [*[BEGIN] * (order - 1), *split_words(text), END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def reference_katz(texts, order: int):
    """Return an n-gram probability function using the standard Katz backoff recursion over dictionaries."""
    next_word_counts = defaultdict(Counter)
    for ngram in (ngram for text in texts for ngram in get_padded_ngrams(text, order)):
        for start in range(order):
            next_word_counts[ngram[start:-1]][ngram[-1]] += 1
    count_of_counts = Counter(
        (len(history), count)
        for history, counts in next_word_counts.items()
        for count in counts.values()
    )

    def discount_count(history_len: int, count: int) -> float:
        if count > 5 or not count_of_counts[history_len, 1]:
            return count
        cutoff_ratio = (
            6 * count_of_counts[history_len, 6] / count_of_counts[history_len, 1]
        )
        factor = (
            (count + 1)
            * count_of_counts[history_len, count + 1]
            / (count * count_of_counts[history_len, count])
            - cutoff_ratio
        ) / (1 - cutoff_ratio)
        return count * factor if 0 < factor < 1 else count

    @cache
    def get_observed_probs(history):
        discounted_counts = {
            word: discount_count(len(history), count)
            for word, count in next_word_counts[history].items()
        }
        total = next_word_counts[history].total() + (
            discounted_counts == next_word_counts[history]
        )
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def get_backoff_weight(history):
        lower_order_mass = (
            sum(
                get_probability((*history[1:], word))
                for word in get_observed_probs(history)
            )
            if history
            else 0
        )
        return (1 - sum(get_observed_probs(history).values())) / (1 - lower_order_mass)

    def get_probability(ngram):
        return get_observed_probs(ngram[:-1]).get(ngram[-1]) or get_backoff_weight(
            ngram[:-1]
        ) * (get_probability(ngram[1:]) if ngram[1:] else 1)

    return get_probability


@pytest.mark.side_by_side
@pytest.mark.parametrize("order", [1, 2, 3])
def test_probabilities_match_reference_and_sum_to_one(spread_spark, order):
    model = katz.fit(documents(spread_spark, TRAINING_TEXTS), order, block_bytes=8000)
    vocabulary = sorted({word for text in TRAINING_TEXTS for word in split_words(text)})
    histories = ["", "ta re", "only ever", "never seen"]
    continuations = [
        f"{history} {word}"
        for history in histories
        for word in [*vocabulary, "unknown", ""]
    ]
    texts = [
        *continuations,
        *TRAINING_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(99, 5000, 5000),
    ]
    scores = [
        row.scores
        for row in sorted(
            model.token_scores(documents(spread_spark, texts), 40_000).collect()
        )
    ]

    get_probability = reference_katz(TRAINING_TEXTS, order)
    expected = [
        math.log10(get_probability(ngram))
        for text in texts
        for ngram in get_padded_ngrams(text, order)
    ]
    np.testing.assert_allclose(np.concatenate(scores), expected, atol=1e-9)
    for i, history in enumerate(histories):
        continuation_scores = scores[i * (len(vocabulary) + 2) :][: len(vocabulary) + 2]
        assert sum(
            10 ** token_scores[len(history.split())]
            for token_scores in continuation_scores
        ) == pytest.approx(1, abs=1e-9)


@pytest.mark.side_by_side
def test_save_and_load_preserves_scores(spark, folder):
    docs = documents(spark, TRAINING_TEXTS[:5])
    model = katz.fit(docs)
    model.save(folder / "model")
    assert sorted(katz.load(folder / "model").score(docs).collect()) == sorted(
        model.score(docs).collect()
    )


def test_total_discount_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35])
    factors = katz.good_turing_discounts(count_of_counts)
    assert (np.arange(7) * count_of_counts) @ (1 - factors) == pytest.approx(1000)
    assert katz.good_turing_discounts(np.zeros(7)).tolist() == [1] * 7


def test_deduplicate_ngrams_handles_large_word_ids():
    ngrams, inverse = katz._deduplicate_ngrams(
        [
            np.array([2**40, 1, 2**40]),
            np.array([2**41, 2**41, 2**41]),
            np.array([3, 3, 3]),
        ]
    )
    assert inverse.tolist() == [1, 0, 1] and ngrams[0].tolist() == [1, 2**40]


@pytest.mark.side_by_side
def test_handles_empty_tables_null_or_duplicate_ids_and_column_collisions(spark):
    model = katz.fit(documents(spark, []))
    docs = documents(spark, ["a b", "a b", None], [1, 1, None]).withColumns(
        {"score": F.lit(1), "key": F.lit(1)}
    )
    assert Counter(model.score(docs).collect()) == {
        (1, 3, 0, 0.0, 0.0): 2,
        (None, 1, 0, 0.0, 0.0): 1,
    }
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.side_by_side
def test_sample_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    tokens = {doc.doc_id: [*split_words(doc.text), END] for doc in docs}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert len(rows) == len(docs)
    for row in rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            np.log10(
                np.add(token_counts, 0.1) / (total + 0.1 * (len(counts) + 1))
            ).sum()
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
