import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.llm import bottom_k
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

pytestmark = pytest.mark.side_by_side


def make_numbered_words(start: int, stop: int, tag: int = 0) -> str:
    return " ".join(f"w{tag}x{i}" for i in range(start, stop))


def collect_estimates(spark, pairs):
    df = spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(pairs)], "id int, a string, b string"
    )
    sketches = df.select(
        "id", bottom_k.sketch("a").alias("a"), bottom_k.sketch("b").alias("b")
    )
    estimates = sketches.select(
        "id",
        bottom_k.resemblance("a", "b"),
        bottom_k.containment("a", "b"),
        bottom_k.distinct_count("a"),
    )
    assert "Python" not in estimates._jdf.queryExecution().executedPlan().toString()
    return [row[1:] for row in sorted(estimates.collect())]


def test_estimates_are_exact_for_short_and_edge_case_texts(spark):
    cases = {
        (make_numbered_words(0, 14), make_numbered_words(5, 34)): (5 / 30, 0.5, 10),
        ("A b  c\nd É", " a b c d é "): (1, 1, 1),
        ("a b", "a b c"): (0, 0, 1),
        ("ab c", "a bc"): (0, 0, 1),
        ("la " * 5000, "la " * 5): (1, 1, 1),
        (None, " "): (1, 1, 0),
        ("", "word"): (0, 1, 0),
        ("word", None): (0, 0, 1),
    }
    assert collect_estimates(spark, list(cases)) == list(cases.values())


def test_estimates_are_accurate_and_unbiased(spark):
    pairs = [
        (make_numbered_words(0, 2004, tag), make_numbered_words(1000, 4004, tag))
        for tag in range(60)
    ]
    estimates = np.array(collect_estimates(spark, pairs))
    assert estimates.mean(axis=0) == pytest.approx([0.25, 0.5, 2000], rel=0.06)
    assert (estimates.std(axis=0) < [0.055, 0.075, 250]).all()


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = generate_text(1, 20_000).split()
    chunks = documents(
        spark,
        [
            None,
            *(
                " ".join(words[start : start + 304])
                for start in range(0, len(words) - 4, 300)
            ),
        ],
    )
    sketches = chunks.select(
        F.when(F.col("doc_id") > 0, "a").alias("hash"),
        bottom_k.sketch("text").alias("sketch"),
    )
    half_sketches = (
        bottom_k.sketch(F.lit(" ".join(half))) for half in (words[:9004], words[9000:])
    )
    full_sketch, all_hashes, merged_sketch = (
        documents(spark, [" ".join(words)])
        .select(
            bottom_k.sketch("text"),
            bottom_k.sketch("text", 10**6),
            bottom_k.merge(*half_sketches),
        )
        .first()
    )
    assert len(all_hashes) == len(
        {tuple(words[start : start + 5]) for start in range(len(words) - 4)}
    )
    assert full_sketch == merged_sketch == sorted(all_hashes)[: bottom_k.SIZE]
    assert dict(
        bottom_k.merge_groups(sketches.union(sketches), ["hash"]).collect()
    ) == {"a": full_sketch, None: []}
    assert bottom_k.merge_groups(sketches.limit(0), ["hash"]).collect() == []


def test_hexadecimal_round_trip(spark):
    sketches = documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 500)]).select(
        bottom_k.sketch("text").alias("sketch")
    )
    hex_col = bottom_k.to_hex("sketch")
    for hashes, encoded, decoded in sketches.select(
        "sketch", hex_col, bottom_k.from_hex(hex_col)
    ).collect():
        assert (
            encoded == "".join(f"{value:016x}" for value in hashes)
            and decoded == hashes
        )
