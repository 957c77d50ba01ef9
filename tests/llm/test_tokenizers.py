import hashlib
import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logweir.llm import byte_bpe, queries
from logweir.llm.arrays import list_array, lowercase_words
from logweir.llm.sentence_pieces import PieceTokenizer
from logweir.llm.word_blocks import encode_by_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic fragments that are concatenated to exercise every kind of token boundary.
FRAGMENTS = [
    *"aZé1 .,'\n\t▁東",
    "  ",
    "'s",
    "\n\n",
    "\u00a0",
    "\u2003",
    "\u0085",
    "’",
    "<|endoftext|>",
    "<s>",
    " the",
]


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 40_000),
        "x" * 5000,
        " " * 100,
        generate_text(2, 30),
        generate_text(2, 30),
    ]


def test_piece_tokenizer_matches_sentencepiece(spark, tokenizer_dir):
    path = str(tokenizer_dir / "piece_bpe_32k.model")
    texts = make_edge_case_texts()
    tokenizer = PieceTokenizer(spark, path)
    reference = SentencePieceProcessor(model_file=path)
    assert not tokenizer.pieces_cross_markers
    encoded = tokenizer.encode(
        documents(spark, texts).withColumn("ids", F.lit("clash")), block_bytes=20_000
    )
    expected = [reference.encode(text or "") for text in texts]
    assert sorted(encoded.withColumn("decoded", tokenizer.decode("ids")).collect()) == [
        (doc_id, ids, reference.decode(ids) if ids else "")
        for doc_id, ids in enumerate(expected)
    ]


def test_encodes_whole_texts_when_pieces_cross_markers(spark, tokenizer_dir):
    path = str(tokenizer_dir / "piece_bpe_32k.model")
    tokenizer = PieceTokenizer(spark, path)
    tokenizer.pieces_cross_markers = True
    expected = SentencePieceProcessor(model_file=path).encode(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert sorted(
        tokenizer.encode(documents(spark, EDGE_CASE_TEXTS)).collect()
    ) == list(enumerate(expected))


def test_handles_null_or_duplicate_ids_and_empty_tables(spark, tokenizer_dir):
    tokenizer = PieceTokenizer(spark, str(tokenizer_dir / "piece_bpe_32k.model"))
    docs = documents(spark, ["a b", "a b", "c"], [1, 1, None])
    decoded = tokenizer.encode(docs).select("doc_id", tokenizer.decode("ids"))
    assert sorted(decoded.collect(), key=lambda row: row[1]) == [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
    ]
    assert tokenizer.encode(documents(spark, [])).collect() == []
    assert spark.range(1).select(
        tokenizer.decode(F.lit(None).cast("array<int>"))
    ).first() == (None,)


@pytest.mark.parametrize("prefix_space", [False, True])
def test_byte_bpe_ids_match_huggingface_tokenizers(
    spark, tokenizer_dir, tmp_path, prefix_space
):
    config = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text())
    texts = make_edge_case_texts()
    config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config))
    reference = Tokenizer.from_file(str(path))
    rows = sorted(
        byte_bpe.encode(
            documents(spark, texts), str(path), block_bytes=20_000
        ).collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_each_distinct_chunk_is_tokenized_once(spark):
    tokenized_count = spark.sparkContext.accumulator(0)

    def tokenize(chunks):
        tokenized_count.add(len(chunks))
        return list_array(np.zeros(len(chunks), np.int32), np.arange(len(chunks) + 1))

    docs = documents(spark, ["a b c a", "c d"] * 50)
    encoded = encode_by_chunks(
        docs,
        docs.text,
        lowercase_words,
        tokenize,
        lambda ids: {"v": ids},
        "v array<int>",
        200,
    )
    assert len(encoded.collect()) == 100 and tokenized_count.value == 4


def test_sample_round_trip_digests_match_sentencepiece(
    spark, sample_dir, tokenizer_dir
):
    reference = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    expected = []
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        ids = reference.encode(doc.text or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(queries.piece_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
