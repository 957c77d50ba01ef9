from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, generate_text
from tests.losses import losing_shuffles

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PASSAGE = generate_text(100, 150)
ORIGINAL = generate_text(101, 2000)

# Synthetic documents: prose, low-quality text, duplicates, a repeated passage and edge cases.
TEXTS = {
    **{doc_id: generate_text(doc_id, 50 + 60 * doc_id) for doc_id in range(40)},
    **{
        doc_id: generate_text(doc_id, 200).upper().replace(" ", "## ")
        for doc_id in range(40, 55)
    },
    60: ORIGINAL,
    61: ORIGINAL,
    62: ORIGINAL + " postscript",
    63: f"{generate_text(63, 200)}<{PASSAGE}>",
    64: f"({PASSAGE}){generate_text(64, 200)}",
    65: None,
    66: "",
    None: generate_text(67, 300),
}
QUALITY_FILTERED_TEXTS = {
    doc_id: TEXTS[doc_id] for doc_id in (*range(40), *range(60, 65), None)
}
DEDUPLICATED_TEXTS = {
    doc_id: text
    for doc_id, text in QUALITY_FILTERED_TEXTS.items()
    if doc_id not in (61, 62)
}
CLEANED_TEXTS = DEDUPLICATED_TEXTS | {
    63: f"{generate_text(63, 200)}<>",
    64: f"(){generate_text(64, 200)}",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in TEXTS.items()
    ]
    spark.createDataFrame([*rows, rows[5]], DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(50)]
    spark.createDataFrame(
        [*labels, (None, None)], "doc_id long, quality int"
    ).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_produces_expected_output_and_preserves_colliding_columns(
    spark, tables, tmp_path
):
    extra_cols = {
        name: F.lit(name) for name in ("score", "fingerprint", "spans", "length", "ids")
    }
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns(extra_cols)
    stage_outputs = []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, tables).write.parquet(str(tmp_path / name))
        input_docs = docs
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_docs.dtypes and docs.select(
            *extra_cols
        ).distinct().collect() == [tuple(extra_cols)]
        stage_outputs.append(Counter(docs.select("doc_id", "text").collect()))

    assert stage_outputs == [
        Counter([*QUALITY_FILTERED_TEXTS.items(), (5, TEXTS[5])]),
        Counter(DEDUPLICATED_TEXTS.items()),
        Counter(CLEANED_TEXTS.items()),
    ]
    assert docs.where("n_chars != length(text)").isEmpty()
    first_pieces = pack(spark, docs, tables).where("piece = 0").collect()
    assert Counter(row.doc_id for row in first_pieces) == Counter(set(CLEANED_TEXTS))


def test_removes_repeated_passages_of_at_least_51_words_or_400_bytes(spark, tables):
    # Synthetic passages on either side of both thresholds. The first is the shortest possible 51-word passage.
    removed = [
        " ".join("a" * 51),
        " ".join(f"w{i}" for i in range(51)),
        "".join(map(str, range(1000, 1100))),
    ]
    retained = [
        " ".join(f"v{i}" for i in range(50)),
        "".join(map(str, range(2000, 2100)))[1:],
    ]
    texts = [
        text
        for passage in (*removed, *retained)
        for text in (f"<{passage}>", f"({passage})")
    ]
    rows = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, texts), tables
    ).collect()
    assert [row.text for row in sorted(rows)] == ["<>", "()"] * len(removed) + texts[
        2 * len(removed) :
    ]


def test_written_sequences_match_cleaned_texts_despite_shuffle_loss(
    spark, tables, tokenizer_dir, tmp_path
):
    with losing_shuffles(spark):
        corpus_pipeline.write_training_data(spark, tables, str(tmp_path))
    cleaned = spark.read.parquet(str(tmp_path / "documents.parquet"))
    assert Counter(cleaned.select("doc_id", "text").collect()) == Counter(
        CLEANED_TEXTS.items()
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    expected = []
    actual = []
    for doc_id, text in CLEANED_TEXTS.items():
        token_ids = (*tokenizer.encode(text, add_special_tokens=False).ids, 0)
        expected += [
            (doc_id, token_ids[max(stop - 2048, 0) : stop])
            for stop in range(len(token_ids), 0, -2048)
        ]
    for row in spark.read.parquet(str(tmp_path / "sequences.parquet")).collect():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) <= 2048
        actual += [
            (doc_id, tuple(piece))
            for doc_id, piece in zip(row.doc_ids, np.split(token_ids, row.offsets[1:]))
        ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("condition, documents", [("true", 44), ("false", 0)])
def test_pipeline_end_to_end(spark, tables, tmp_path, condition, documents):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{tables}/{name}").where(condition).write.parquet(
            f"{tmp_path}/{condition}/{name}"
        )
    assert (
        corpus_pipeline.run(spark, f"{tmp_path}/{condition}").where("piece = 0").count()
        == documents
    )
