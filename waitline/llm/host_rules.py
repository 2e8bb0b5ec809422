"""Quality rules for documents and for the hosts that they come from."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import text as tx
from waitline.llm.statistics import document_statistics
from waitline.session import cut_lineage
from waitline.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines",
          "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A host goes as a whole if most of its documents are believed to fail.
MAX_HOST_FAILURE = 0.5


def count_texts(docs: DataFrame, text_col: str, keep: list[str],
                counts: list[str]) -> DataFrame:
    """The ``keep`` columns of every row with ``counts`` of its text."""
    rows = docs.select(*keep, F.col(text_col).alias("_text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.text_chunks(batches, "_text"):
            found = document_statistics(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(found[c], pa.int64())
                                        for c in counts)],
                names=[*keep, *counts])

    schema = docs.select(*keep).schema
    for name in counts:
        schema = schema.add(name, "long")
    return rows.mapInArrow(run, schema)


def host_verdicts(judged: DataFrame, host_col: str, failed_col: str
                  ) -> DataFrame:
    """Per host, its failure rate shrunk towards that of all hosts.

    The beta prior is fitted to the hosts' own rates by their mean and
    variance, so a host with few documents is judged mostly by what is usual,
    and a host with many by its own record.
    """
    hosts = judged.where(F.col(host_col).isNotNull()).groupBy(
        F.col(host_col).alias("host")).agg(
        F.count("*").alias("documents"),
        F.sum(F.col(failed_col).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    mean = F.sum("failures") / F.sum("documents")
    spread = hosts.agg(mean.alias("mean"), F.var_pop(rate).alias("variance"),
                       F.avg(1 / F.col("documents")).alias("noise"))
    # The variance between hosts is what sampling noise does not explain.
    binomial = F.col("mean") * (1 - F.col("mean"))
    between = F.greatest(F.col("variance") - binomial * F.col("noise"),
                         F.lit(1e-6))
    mean, strength = spread.select(
        "mean", F.greatest(binomial / between - 1, F.lit(1.0))).first()
    mean, strength = mean or 0.0, strength or 1.0
    return hosts.withColumn(
        "failure_rate", (F.col("failures") + mean * strength)
        / (F.col("documents") + strength))


def judge_documents(docs: DataFrame, text_col: str = "text",
                    host_col: str = "source", id_col: str = "doc_id"
                    ) -> DataFrame:
    """Per document its counts, ``base_failed`` and ``kept``.

    A document fails by itself with fewer than 50 words or when over half of
    its words lie in three-word sequences that it repeats.  It is kept if it
    passes and its host's shrunk failure rate is at most one half.  Null and
    empty texts fail; a document without a host stands for itself; repeated
    rows are judged and counted each.  An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.col(host_col).alias("host"),
                       F.col(text_col).alias("text"))
    counted = count_texts(rows, "text", ["doc_id", "host"], COUNTS)
    judged = cut_lineage(counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words")
           > MAX_REPEATED_PERCENT * F.col("n_words"))), "judged")
    hosts = host_verdicts(judged, "host", "base_failed")
    return judged.join(hosts.select("host", "failure_rate"), "host", "left"
                       ).select(
        "doc_id", *COUNTS, "base_failed",
        (~F.col("base_failed") & (F.coalesce("failure_rate", F.lit(0.0))
                                  <= MAX_HOST_FAILURE)).alias("kept"),
        F.col("failure_rate").alias("host_failure_rate"))


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind it."""
    return judge_documents(read_table(spark, root, "documents"))
