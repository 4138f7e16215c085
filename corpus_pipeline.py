"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the SparkSession, the previous stage's output and the data directory. All but the
last preserve the input schema, including extra columns. Empty input produces empty output, and
nulls in columns that a stage does not use pass through unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.dataset import read
from tidemark.llm.groups import materialize_and_free_shuffles
from tidemark.llm.jobs import pack_for_training
from tidemark.llm.language import fit_language_model, filter_by_language
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.quality import filter_by_quality
from tidemark.llm.substring_dedup import deduplicate_corpus


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or not prose."""
    return filter_by_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on rows with a `lang` label and drop documents in other languages.

    If no rows are labelled, only null texts and texts without letters are dropped.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate paragraphs and substrings, recompute `n_chars`, and drop emptied texts."""
    return deduplicate_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, treating null text as empty, and pack its chunks into sequences."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_substrings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean and pack a corpus for training."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
