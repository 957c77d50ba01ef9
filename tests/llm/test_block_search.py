import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm import block_search, queries, queries_sql

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(rows, k: int):
    valid_rows = {
        (key, tuple(vector))
        for key, vector in rows
        if None not in (key, vector) and None not in vector
    }
    results = []
    for query_id, query in (row for row in valid_rows if row[0] % 10 == 0):
        scores = (
            (sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in valid_rows
            if key != query_id
        )
        top_k = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), key) for score, key in scores
        )[:k]
        results += [
            (query_id, rank, key, -score) for rank, (score, key) in enumerate(top_k, 1)
        ]
    return sorted(results)


def random_rows(count: int, max_abs: int) -> list:
    return list(
        enumerate(
            np.random.default_rng(count)
            .integers(-max_abs, max_abs + 1, (count, 6))
            .tolist(),
            -30,
        )
    )


ROWS = {
    "dense": random_rows(700, 1000),
    "ties": [*random_rows(400, 1), *((key, [1] * 6) for key in range(1000, 1200))],
    "huge": random_rows(40, 2**32),
    "odd": [
        (0, [1, 2]),
        (0, [1, 2]),
        (0, [-1]),
        (1, []),
        (2, None),
        (3, [None, 1]),
        (None, [9]),
        (10, [3, 0, 5]),
    ],
    "single": [(0, [1])],
    "empty": [],
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("case", ROWS)
def test_top_k_matches_brute_force(spread_spark, case):
    vectors = spread_spark.createDataFrame(ROWS[case], SCHEMA).withColumns(
        {"row": F.lit(1), "tile": F.lit(1)}
    )
    actual = block_search.top_k(
        vectors.where("vec_id % 10 = 0"),
        vectors,
        5,
        block_size=4,
        components_per_shard=900,
    )
    assert sorted(actual.collect()) == reference_top_k(ROWS[case], 5)


def test_search_prunes_unrelated_blocks():
    weights = np.random.default_rng(1).integers(1, 100, (3200, 50))
    vectors = weights * (np.arange(50) == np.arange(3200)[:, None] // 64)
    index = block_search.BlockIndex(np.arange(3200), vectors.astype(float), 16)
    ids, scores = index.search(vectors[700].astype(float), 5, own_id=700)
    expected = sorted(
        (-score, key) for key, score in enumerate(vectors @ vectors[700]) if key != 700
    )[:5]
    assert list(zip(-scores, ids)) == expected
    assert index.blocks_scored <= 4


@pytest.mark.side_by_side
def test_quantize_floors_values_and_rejects_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.0001, 0.0],
        [],
        [3e38],
        None,
        [None],
        [math.nan],
        [1.0, -math.inf],
    ]
    df = spark.createDataFrame(
        list(enumerate(vectors)), "id int, embedding array<float>"
    )
    actual = [
        vector
        for _, vector in sorted(
            df.select("id", block_search.quantize("embedding", 1024)).collect()
        )
    ]
    assert actual == [[512, -1, 0], [], [2**63 - 1], None, None, None, None]


@pytest.mark.side_by_side
def test_nearest_vectors_matches_sql_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.1"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = connection.sql(queries_sql.NEAREST_VECTORS).fetchall()
    assert sorted(queries.nearest_vectors(spark, str(data_dir)).collect()) == sorted(
        expected
    )
