"""A quality classifier: regularised quadratic discriminant analysis.

Each class is a normal distribution of transformed document statistics.  Its
covariance is shrunk towards the pooled one and towards its own diagonal, and
factored once; a document's score comes from the difference of its two log
densities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from waitline.llm import text as tx
from waitline.llm.statistics import document_statistics
from waitline.session import cut_lineage
from waitline.sources.tables import read_table

THRESHOLD = 0.3


def features(texts: tx.Texts) -> np.ndarray:
    """Statistics of each text on scales where classes look roughly normal."""
    s = {k: v.astype(float) for k, v in document_statistics(texts).items()}
    words, chars = s["n_words"] + 1, s["n_chars"] + 1
    root = np.sqrt
    return np.stack([
        np.log(words),
        np.log(s["word_chars"] + 1) - np.log(words),
        root(s["n_symbols"] / words),
        root(s["n_exclaimed"] / words),
        root(s["n_punctuation"] / words),
        root(s["n_upper"] / chars),
        root(s["n_digits"] / chars),
        root(s["n_repeat_words"] / words),
        root(s["n_dup_words"] / words),
        root(s["n_dup_lines"] / (s["n_lines"] + 1)),
        np.log(words) - np.log(s["n_lines"] + 1),
    ], axis=1)


N_FEATURES = 11


class Discriminant(NamedTuple):
    """Per class (0, 1): mean, inverse Cholesky factor and log weight."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        density = [offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(*self)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def with_features(docs: DataFrame, text_col: str, keep: list[str],
                  features_col: str = "features") -> DataFrame:
    """The ``keep`` columns of every row and the features of its text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.text_chunks(batches, "_text"):
            found = features(texts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], tx.list_column(
                    np.full(len(texts), N_FEATURES), pa.array(found.ravel()))],
                names=[*keep, features_col])

    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(
        run, docs.select(*keep).schema.add(
            features_col, ArrayType(DoubleType())))


def fit(labelled: DataFrame, label_col: str, features_col: str = "features",
        pooled: float = 0.1, diagonal: float = 0.05) -> Discriminant:
    """Learn from all rows labelled 0 or 1; only per-class sums reach the
    driver.  Without rows of both classes every score is one half."""
    d = N_FEATURES
    x = [F.col(features_col)[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    rows = labelled.where(F.col(label_col).isin(0, 1)).groupBy(
        F.col(label_col).cast("int").alias("label")).agg(
        F.count("*").alias("n"), F.array(*map(F.sum, x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")
    ).collect()
    if len(rows) < 2:
        return Discriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    rows.sort(key=lambda r: r.label)
    total = sum(r.n for r in rows)
    means, covariances = [], []
    for r in rows:
        mean = np.array(r.sums) / r.n
        second = np.zeros((d, d))
        for (i, j), value in zip(pairs, r.products):
            second[i, j] = second[j, i] = value / r.n
        means.append(mean)
        covariances.append(second - np.outer(mean, mean))
    shared = sum(c * r.n for c, r in zip(covariances, rows)) / total
    factors, offsets = [], []
    for r, own in zip(rows, covariances):
        own = (1 - pooled) * own + pooled * shared
        own = (1 - diagonal) * own + diagonal * np.diag(np.diag(own))
        own += 1e-4 * np.eye(d)
        factor = np.linalg.cholesky(own)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log(r.n / total) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


def with_scores(featured: DataFrame, model: Discriminant, keep: list[str],
                features_col: str = "features") -> DataFrame:
    """The ``keep`` columns of every row and its ``score`` between 0 and 1."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(len(keep)).flatten().to_numpy(
                zero_copy_only=False).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(model.score(x))],
                names=[*keep, "score"])

    return featured.select(*keep, features_col).mapInArrow(
        run, featured.select(*keep).schema.add("score", "double"))


def is_held_out(id_col: str = "doc_id"):
    """A fifth of all ids, fixed by the id alone, that training never sees."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))
                   .cast("binary")) % 5 == 0


def train(featured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on the labelled rows of ``featured`` that are not held out."""
    known = labels.where(~is_held_out()).select("doc_id", "quality")
    return fit(featured.join(known, "doc_id"), "quality")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document, ``held_out``, ``score`` and ``predicted``.

    Null and empty texts are scored as texts without words.  Labels without a
    document, null labels and null ids teach nothing; repeated rows count
    each.  An empty table gives no rows.
    """
    featured = cut_lineage(with_features(docs, "text", ["doc_id"]),
                           "features")
    scored = with_scores(featured, train(featured, labels), ["doc_id"])
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose score reaches the threshold, unchanged."""
    featured = cut_lineage(with_features(docs, "text", ["doc_id"]),
                           "features")
    model = train(featured, labels)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in tx.text_chunks([batch], "text"):
                good = model.score(features(texts)) >= THRESHOLD
                yield part.filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return score_documents(read_table(spark, root, "documents"),
                           read_table(spark, root, "labels"))
