"""Build training batches from a raw corpus: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. The first
stage drops null and empty texts. Extra columns pass through all but the last stage, and empty input
produces empty output. See :mod:`spokeflow.llm.curation` for the transformations and their settings.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from spokeflow.llm import curation, jaccard_join
from spokeflow.llm.queries import END_ID, WORD_VOCABULARY, read_table
from spokeflow.llm.tokenizing import vocabulary_path
from spokeflow.session import build_session
from spokeflow.storage.scratch import create_scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages or contain no letters.

    Documents tied between two languages are kept, and duplicate rows get the same result.
    """
    return curation.filter_by_language(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    A score of exactly 0.5 counts as toxic, and duplicate rows get the same result.
    """
    return curation.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group and all documents without words."""
    return jaccard_join.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once. No rows are dropped, and null texts stay null."""
    return curation.remove_repeated_passages(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split very long ones, and assign each sequence a slot in a length-bucketed batch.

    Duplicate rows and rows with null ids get their own slots. Ties in length are broken by a hash.
    """
    return curation.pack_documents(docs, vocabulary_path(WORD_VOCABULARY), END_ID)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the ``documents`` table to batched token ids, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        scratch_dir = create_scratch_folder(spark, name)
        scratch_dir.remove_at_exit()
        with scratch_scope():
            scratch_dir.write_parquet(stage(spark, docs, sf_dir), mode="append")
        docs = spark.read.parquet(scratch_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and batch a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the batched token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
