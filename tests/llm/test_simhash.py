import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logweir.llm import queries, simhash, vantage_tree
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words


def reference_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance and components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by random walks of up to four bit flips per step, with a third clustered around one point."""
    rng, points = random.Random(7), []

    def flip_random_bits(point: int) -> int:
        return point ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))

    while len(points) < count * 2 // 3:
        points.append(
            flip_random_bits(points[-1])
            if points and rng.random() < 0.7
            else rng.getrandbits(64)
        )
    points += [flip_random_bits(points[0]) for _ in range(count // 3)]
    return sorted({point - 2**63 for point in points})


@pytest.mark.side_by_side
@pytest.mark.parametrize("size", [1, 3])
def test_fingerprints_match_reference(spark, size):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c d",
        "a " * 600,
        *(generate_text(num_words, num_words) for num_words in (256, 257, 258, 9000)),
        "",
    ]
    rows = sorted(
        documents(spark, texts)
        .select("doc_id", simhash.fingerprint("text", size))
        .collect()
    )
    assert [value % 2**64 for _, value in rows] == [
        reference_simhash(text, size) for text in texts
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_close_pairs_from_overlapping_shards_match_brute_force(
    spread_spark, max_distance
):
    points = generate_clustered_fingerprints(1500)
    df = spread_spark.createDataFrame(
        [(point,) for point in [*points, *points[:9], None]], "fingerprint long"
    )
    expected = [
        pair
        for pair in combinations(points, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]
    assert (
        sorted(
            vantage_tree.find_close_pairs(df, max_distance, shard_size=100).collect()
        )
        == expected
    )


@pytest.mark.side_by_side
def test_connected_components_merge_across_shards(spread_spark):
    points = generate_clustered_fingerprints(1200)
    df = spread_spark.createDataFrame(
        [(point,) for point in points], "fingerprint long"
    )
    expected = reference_connected_components({point: point for point in points}, 2)
    components = dict(
        vantage_tree.find_connected_components(df, 2, shard_size=100).collect()
    )
    assert components == {
        point: component_id
        for point, component_id in expected.items()
        if point != component_id
    }


def test_tree_prunes_most_comparisons_without_missing_pairs():
    points = np.random.default_rng(1).integers(0, 2**64, 40_000, np.uint64)
    points[20_000:] = points[:20_000] ^ (
        np.uint64(5) << (np.arange(20_000) % 62).astype(np.uint64)
    )
    assert (
        sum(len(leaf) ** 2 for leaf in vantage_tree.iter_leaves(points, 2))
        < len(points) ** 2 / 20
    )
    actual = {
        tuple(sorted(pair))
        for pairs in vantage_tree.iter_tree_pairs(points, 2)
        for pair in zip(*pairs)
    }
    assert actual == {(i, i + 20_000) for i in range(20_000)}


@pytest.mark.side_by_side
def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    texts = [
        generate_text(1, 900),
        generate_text(1, 900) + " more",
        *[generate_text(2, 50)] * 3,
        None,
        "",
        generate_text(3, 50),
        generate_text(4, 50),
    ]
    extra_columns = {
        name: F.lit(name) for name in ("fingerprint", "identity", "row", "a.b")
    }
    docs = documents(spark, texts, [5, 4, None, 7, 7, 8, 9, None, 4]).withColumns(
        extra_columns
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    rows = deduplicated.collect()
    assert len(rows) == 5 and {row.fingerprint for row in rows} == {"fingerprint"}
    assert {row[:2] for row in rows} == {
        (4, texts[1]),
        (7, texts[2]),
        (8, None),
        (None, texts[7]),
        (4, texts[8]),
    }


@pytest.mark.side_by_side
def test_handles_empty_tables_and_rejects_unsupported_distances(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        vantage_tree.find_close_pairs(spark.range(3).toDF("fingerprint"), 20)


@pytest.mark.side_by_side
def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, 2
        ).items()
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == sorted(
        expected
    )
