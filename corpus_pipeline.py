"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. It gets all that the stage before it kept, and all stages
but the last return the columns of the documents. Any further column is carried along unchanged, and no rows give
no rows. To run it: ``spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER``.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm import queries, repeats, simhash
from logweir.session import build_session
from logweir.storage.scratch import create_scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table in ``sf_dir``.

    Classification depends only on the full text (null is treated as empty), so duplicate rows get the same result.
    """
    return queries.train_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates using SimHash over 3-word shingles, keeping the lowest ID in each cluster.

    Fingerprints within a Hamming distance of 2 are linked into clusters. Null IDs sort last, one copy of
    duplicate rows is kept, and all texts without words form a single cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of at least 51 words or 400 bytes, and recompute ``n_chars``.

    No rows are dropped and null text stays null. Text in duplicate rows is treated like any other duplicate passage.
    """
    cleaned_df = repeats.remove_repeats(docs, min_length=400, min_words=51)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk.

    Every row is packed regardless of its ID. Null or empty text produces only the end-of-document token.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet."""
    return _apply_stages(spark, sf_dir, STAGES)


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Writes what a trainer needs: the cleaned ``documents.parquet``, and their ids in ``sequences.parquet``.

    It is ``run`` with a last stage that keeps the ids. Neither table may exist in ``output`` yet.
    """
    with scratch_scope():
        _apply_stages(spark, sf_dir, STAGES[:-1]).write.parquet(
            f"{output_dir}/documents.parquet"
        )
    with scratch_scope():
        cleaned_df = queries.read_table(spark, output_dir, "documents")
        queries.training_sequences(cleaned_df).write.parquet(
            f"{output_dir}/sequences.parquet"
        )


def _apply_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
) -> DataFrame:
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in stages:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.mode("append").parquet(folder.uri)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet(folder.uri)
        previous_folder = folder
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder for the cleaned documents and the training sequences",
    )
    options = parser.parse_args()
    write_training_data(build_session(), options.tables, options.output)
