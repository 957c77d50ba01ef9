import numpy as np
import pyarrow as pa
import pytest

from logweir.llm import parts
from logweir.llm.arrays import unique_with_inverse
from logweir.llm.parts import Parts, restore_request_order, hash_partition
from tests.llm.corpus import documents


@pytest.mark.parametrize("fanout", [1024, 3])
def test_responses_match_request_order_with_and_without_relays(
    spark, monkeypatch, fanout
):
    monkeypatch.setattr(parts, "FANOUT", fanout)
    blocks = Parts.blocks(
        documents(spark, ["x" * 30] * 200), lambda block: {"docs": block}, ["docs"], 800
    )
    shards = Parts.shards(spark, 11, 1)
    num_shards = shards.count

    def build_requests(docs):
        return {
            "target": hash_partition(num_shards, docs["doc_id"].to_numpy()),
            "number": docs["doc_id"],
        }

    def build_responses(requests):
        return {
            "target": requests["source"],
            "square": requests["number"].to_numpy() ** 2,
        }

    def align_responses(docs, responses):
        squares = restore_request_order(
            responses, hash_partition(num_shards, docs["doc_id"].to_numpy())
        )["square"]
        return pa.table({"doc_id": docs["doc_id"], "square": squares})

    requests = blocks.send(["docs"], build_requests, {"number": pa.int64()}, to=shards)
    responses = shards.send(
        [], build_responses, {"square": pa.int64()}, to=blocks, inbox=[requests]
    )
    result_df = blocks.apply(
        ["docs"], align_responses, "doc_id long, square long", [responses]
    )
    assert blocks.count > 9 and blocks.sizes == {"docs": 200}
    assert sorted(result_df.collect()) == [(doc_id, doc_id**2) for doc_id in range(200)]
    assert "Bucketed: true" in result_df._jdf.queryExecution().executedPlan().toString()


def test_hash_partitions_are_balanced():
    sizes = np.bincount(
        hash_partition(50, np.arange(0, 5_000_000, 50), np.full(100_000, 7))
    )
    assert len(sizes) == 50 and sizes.max() < 1.15 * sizes.mean()


@pytest.mark.parametrize("count, lowest", [(0, 0), (5000, 0), (5000, 2**63 - 9000)])
def test_unique_with_inverse_matches_numpy(count, lowest):
    keys = lowest + np.random.default_rng(1).integers(0, 9000, count)
    np.testing.assert_equal(
        unique_with_inverse(keys), np.unique(keys, return_inverse=True)
    )
