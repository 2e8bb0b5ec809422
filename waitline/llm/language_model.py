"""Stupid-backoff scores of documents against the rest of their corpus.

Documents are gathered into chunks of a few megabytes.  Each chunk sends its
distinct n-grams, partitioned by hash, to the count tables and gets their
corpus counts back; scores are then summed per document.  Only
distinct n-grams of a chunk are shuffled, so frequent ones cost no more than
rare ones and no task receives all places of one.  N-grams of each length are
counted in turn, so that the disk holds the hashes of one length at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import text as tx
from waitline.llm.statistics import group_sizes
from waitline.session import cut_lineage, shuffles_freed
from waitline.sources.tables import read_table

BACKOFF = 0.4
ORDER = 3
_CHUNK_BYTES = 2 << 20
# Text whose n-grams of one length fill a partition of the count tables.
_PARTITION_BYTES = 24 << 20


def _packed(values: np.ndarray) -> bytes:
    """64-bit values compressed byte plane by byte plane."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk of documents, with their ids and joined texts."""
    for batch, texts in tx.text_chunks(batches, "_text", _CHUNK_BYTES):
        yield pa.RecordBatch.from_pydict({
            "chunk": pa.array([uuid.uuid4().int >> 65], pa.int64()),
            "ids": tx.list_column(np.array([len(texts)]), batch.column(0)),
            "sizes": tx.list_column(np.array([len(texts)]),
                                    pa.array(np.diff(texts.offsets))),
            "words": pa.array([len(tx.split_words(texts, tx.SPACED).doc)],
                              pa.int64()),
            "texts": pa.array([zstandard.compress(texts.data.tobytes())],
                              pa.binary())})


def _texts(sizes: pa.Scalar, raw: pa.Scalar) -> tx.Texts:
    return tx.Texts(np.frombuffer(zstandard.decompress(raw.as_buffer()),
                                  np.uint8),
                    np.append(0, np.cumsum(sizes.values.to_numpy())))


def _grams(words: tx.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each n-gram of one length."""
    if length == 1:
        return np.arange(len(words.doc)), words.hashes
    return tx.window_hashes(words, length)


def _count_in_chunk(batches: Iterable[pa.RecordBatch], partitions: int,
                    length: int) -> Iterator[pa.RecordBatch]:
    """Distinct n-grams of each chunk and their counts, by hash range."""
    for batch in batches:
        for i in range(batch.num_rows):
            texts = _texts(batch.column("sizes")[i], batch.column("texts")[i])
            _, grams = _grams(tx.split_words(texts, tx.SPACED), length)
            grams, counts = np.unique(grams, return_counts=True)
            cuts = np.searchsorted(grams, _bounds(partitions))
            steps = np.diff(grams, prepend=np.uint64(0))
            rows = [(p, a, b) for p, (a, b) in enumerate(
                zip(cuts, np.append(cuts[1:], len(grams)))) if b > a]
            steps[[a for _, a, _ in rows]] = grams[[a for _, a, _ in rows]]
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([batch.column("chunk")[i].as_py()]
                                  * len(rows), pa.int64()),
                "part": pa.array([p for p, _, _ in rows], pa.int64()),
                "steps": pa.array([_packed(steps[a:b]) for _, a, b in rows],
                                  pa.binary()),
                "counts": pa.array([_packed(counts[a:b]) for _, a, b in rows],
                                   pa.binary())})


def _bounds(partitions: int) -> np.ndarray:
    """Smallest hash of each partition."""
    return np.array([(i << 64) // partitions for i in range(partitions)],
                    np.uint64)


def _count_in_corpus(batches: Iterable[pa.RecordBatch]
                     ) -> Iterator[pa.RecordBatch]:
    """Answer each chunk with the corpus counts of its n-grams, in order."""
    for table in tx.whole_groups(batches, "part"):
        grams = [np.cumsum(_unpacked(s.as_py())) for s in table["steps"]]
        size = [len(g) for g in grams]
        grams = np.concatenate(grams)
        order = np.argsort(grams)
        grams = grams[order]
        new = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        repeats = np.diff(np.append(new, len(grams)))
        del grams
        counts = np.concatenate([_unpacked(c.as_py())
                                 for c in table["counts"]])
        total = np.empty_like(counts)
        total[order] = np.repeat(np.add.reduceat(counts[order], new), repeats)
        for i, found in enumerate(np.split(total, np.cumsum(size)[:-1])):
            yield pa.RecordBatch.from_pydict({
                "chunk": table["chunk"].slice(i, 1).combine_chunks(),
                "part": table["part"].slice(i, 1).combine_chunks(),
                "totals": pa.array([_packed(found)], pa.binary())})


def _scores(texts: tx.Texts, totals: np.ndarray, corpus_words: int,
            order: int) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text and the sum of their log scores.

    ``totals`` are corpus counts of the distinct n-grams of each length in
    hash order, shorter ones first.  A text's own n-grams do not count in its
    favour.
    """
    words = tx.split_words(texts, tx.SPACED)
    n = len(texts)
    own = np.bincount(words.doc, minlength=n)
    for length in range(1, order + 1):
        first, grams = _grams(words, length)
        distinct, index = np.unique(grams, return_inverse=True)
        others = (totals[:len(distinct)][index].astype(np.int64)
                  - group_sizes(grams, words.doc[first]))
        totals = totals[len(distinct):]
        if length == 1:
            # Unseen words count as seen once, so that every score is finite.
            rest = np.maximum(corpus_words - own, 1)[words.doc]
            log = np.log(np.maximum(others, 1) / rest)
        else:
            last = first + length - 1
            log[last] += np.log(BACKOFF)
            seen = others > 0
            before = np.searchsorted(shorter_first, first[seen])
            log[last[seen]] = np.log(others[seen] / shorter[before])
        shorter_first, shorter = first, others
    return own, np.bincount(words.doc, log, n)


def score_documents(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", order: int = ORDER) -> DataFrame:
    """Per row: ``doc_id, n_words, log_score, mean_log_score``.

    A word scores its frequency after the ``order - 1`` words before it.  Where
    no other document has that n-gram, it scores 0.4 times what it scores after
    one word less, down to its frequency among all words.  Repeated rows
    support each other.  Null and empty texts have no words, a sum of 0
    and a null mean.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("_text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    chunks = cut_lineage(rows.mapInArrow(
        _chunks, f"chunk long, ids array<{kind}>, sizes array<long>, "
        "words long, texts binary"), "chunks")
    corpus_words, size = (n or 0 for n in chunks.agg(
        F.sum("words"), F.sum(F.aggregate(
            "sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first())
    partitions = 1 + size // _PARTITION_BYTES
    answers = []
    for length in range(1, order + 1):
        found = chunks.select("chunk", "sizes", "texts").mapInArrow(
            partial(_count_in_chunk, partitions=partitions, length=length),
            "chunk long, part long, steps binary, counts binary").repartition(
            partitions, "part").sortWithinPartitions("part").mapInArrow(
            _count_in_corpus, "chunk long, part long, totals binary")
        with shuffles_freed(docs.sparkSession):
            answers.append(cut_lineage(found, "counts").withColumn(
                "length", F.lit(length)))
    joined = chunks.join(reduce(DataFrame.union, answers).groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("length", "part", "totals"))
                     ).alias("answers")), "chunk", "left")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                texts = _texts(batch.column("sizes")[i],
                               batch.column("texts")[i])
                found = batch.column("answers")[i].as_py() or []
                totals = np.concatenate([np.zeros(0, np.uint64), *(
                    _unpacked(a["totals"]) for a in found)])
                words, log = _scores(texts, totals, corpus_words, order)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("ids")[i].values,
                    "n_words": pa.array(words, pa.int64()),
                    "log_score": pa.array(log, pa.float64())})

    scored = joined.select("ids", "sizes", "texts", "answers").mapInArrow(
        run, f"doc_id {kind}, n_words long, log_score double")
    return scored.withColumn("mean_log_score", F.when(
        F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """How usual the wording of each document is in the whole corpus."""
    return score_documents(read_table(spark, root, "documents"))
