"""Responses are matched to requests by position, so a retried task must emit identical entries."""

import pytest

from logweir.llm import queries
from tests.compare import assert_same_rows, collect_rows
from tests.losses import losing_shuffles

QUERIES = (
    queries.language_model_scores,
    queries.piece_round_trip,
    queries.nearest_vectors,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = collect_rows(query(spark, data_dir))
    with losing_shuffles(spark):
        assert_same_rows(query(spark, data_dir), expected)
