"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that the one before kept, written as Parquet
in between, so that a failed stage restarts from a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import (decontamination, ngram_join, packing,
                          quality_classifier, suffix_dedup)
from waitline.session import cut_lineage
from waitline.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str
                       ) -> DataFrame:
    """Drop documents that a classifier trained on the labels rejects."""
    return quality_classifier.keep_good(docs, read_table(spark, sf_dir,
                                                         "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str
                         ) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    A group without any id keeps one document too.
    """
    return ngram_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str
                          ) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once out of the texts.

    Documents without any text left, which includes null texts, are dropped.
    """
    return suffix_dedup.remove_repeated(docs).where(
        F.length("text") > 0).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str
                        ) -> DataFrame:
    """Drop documents that share ten words in a row with the benchmark."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str
                   ) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
