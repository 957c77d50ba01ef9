from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from logweir.operators.cooccurrence import build_salted_baskets, page_cooccurrence
from tests.builders import access_records, record
from tests.compare import assert_same_rows


@pytest.mark.side_by_side
@pytest.mark.parametrize("largest_whole_basket", [512, 4])
def test_pairs_match_brute_force_with_crawlers_and_relative_min_support(
    spread_spark, largest_whole_basket
):
    rng = Random(6)
    pages = [f"/{i}.html" for i in range(60)]
    weights = [1 / (rank + 1) for rank in range(len(pages))]
    baskets = [pages] * 3 + [
        rng.choices(pages, weights, k=rng.randrange(1, 7)) for _ in range(498)
    ]
    records = [
        record(f"h{i}", path=page)
        for i, basket in enumerate(baskets)
        for page in basket
    ]
    records += [
        record("no viewer", path="/0.html", status=404),
        record("no viewer", path="/0.png"),
    ]

    host_counts = Counter(page for basket in baskets for page in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            host_counts[a],
            host_counts[b],
            count * len(baskets) / (host_counts[a] * host_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count * 100 >= len(baskets)
    ]
    assert 0 < len(expected) < len(pair_counts)
    pairs_df = page_cooccurrence(
        access_records(spread_spark, records), 3, Fraction(1, 100), largest_whole_basket
    )
    assert_same_rows(pairs_df, expected)


def test_large_basket_is_salted_across_all_partitions(spark):
    views_df = spark.range(600).select(
        F.lit("crawler").alias("host"), F.col("id").alias("number")
    )
    partition_ids = [
        partition_id
        for (partition_id,) in build_salted_baskets(views_df, 512)
        .select(F.spark_partition_id())
        .collect()
    ]
    assert len(partition_ids) == 64 and len(set(partition_ids)) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
