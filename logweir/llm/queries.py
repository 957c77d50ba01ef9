"""Predefined queries over the corpus tables in a directory. Each applies one operator to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import (
    block_search,
    byte_bpe,
    html_text,
    katz,
    packing,
    quality,
    repeats,
    simhash,
)
from logweir.llm.sentence_pieces import PieceTokenizer
from logweir.storage.scratch import materialize_with_cleanup

SEQUENCE_LENGTH = 2048
END_ID = 0
PASSAGE_WORDS = 51


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _tokenize_into_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    encoded = byte_bpe.encode(docs, _tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    return packing.split_into_pieces(encoded, SEQUENCE_LENGTH, END_ID)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE ids and return each piece's position and checksum."""
    pieces = _tokenize_into_pieces(docs, tokenizer_dir)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents as in ``pack_documents`` and return one row per sequence with its token ids."""
    return packing.sequences(
        packing.pack(_tokenize_into_pieces(docs, tokenizer_dir), SEQUENCE_LENGTH)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return one row per piece."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a classifier on ``labels.quality``, holding out a third of the ids for evaluation."""
    return quality.fit(
        docs,
        labels.where(_assign_fold(3) != 1).select(
            "doc_id", F.col("quality").alias("label")
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    predictions = train_quality_model(
        docs, read_table(spark, data_dir, "labels")
    ).classify(docs)
    return predictions.select(
        "doc_id", (_assign_fold(3) == 1).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a back-off model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(10) == 0
    model = katz.fit(docs.where(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def _text_bytes() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long")


def _with_repeat_digests(docs: DataFrame) -> DataFrame:
    return repeats.find_repeats(docs).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "text",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 400-byte substrings, and hash the remainder.

    Passages of over 50 words are often shorter than 400 bytes, so the original texts are searched for those too.
    ``text`` is the document with both kinds of repeats removed, and ``n_cut`` is the number of bytes removed.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    with materialize_with_cleanup(
        lambda: _with_repeat_digests(docs)
    ) as docs_with_digests:
        cleaned = repeats.remove_repeats(docs_with_digests, min_words=PASSAGE_WORDS)
    return cleaned.withColumn("n_cut", F.col("n_bytes") - _text_bytes())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding by fixed-point inner product, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", block_search.quantize("embedding", 1024).alias("vector")
    )
    return block_search.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors, 10)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    tokenizer = PieceTokenizer(
        spark, _tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    return tokenizer.encode(
        read_table(spark, data_dir, "documents"), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every page, preserving block, list and table layout."""
    return read_table(spark, data_dir, "pages").select(
        "page_id", "url", html_text.extract_visible_text("html").alias("text")
    )
