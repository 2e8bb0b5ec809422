"""Removal of long byte strings that a corpus repeats.

Every 200-byte window is assigned to one *anchor*, the 32-byte string with the
smallest hash inside it.  Equal windows have equal anchors, so the windows can
be partitioned by anchor and each partition sorted on its own: the union of
the partitions is the suffix array of the corpus, cut where no two suffixes
share a window.  Windows whose anchor occurs once are unique and are never
shipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import text as tx
from waitline.llm.keys import KEY, keyed, plainly_named
from waitline.llm.suffix_array import common_prefixes, suffix_order
from waitline.session import cut_lineage
from waitline.sources.tables import read_table

ANCHOR_BYTES = 32
# Above this many places of one anchor its windows are partitioned singly, by
# their whole content, so that no task receives an unbounded group.
HOT_PLACES = 5000

_KEY_DDL = f"{KEY[0]} long, {KEY[1]} long"


def _anchor_runs(texts: tx.Texts, width: int
                 ) -> tuple[np.ndarray, ...]:
    """Anchor hash, first and last+1 window of each run with one anchor, and
    whether the run may hold equal windows itself.

    Equal windows in one run mean periodic text.  The anchor then starts a
    window of the run before the last one, which it never does otherwise.
    """
    size = min(ANCHOR_BYTES, width)
    data, offsets = texts
    n = len(data)
    if n < width:
        none = np.zeros(0, int)
        return none.astype(np.uint64), none, none, none.astype(bool)
    at = np.arange(n - size + 1)
    grams = tx.byte_range_hashes(data, at, at + size)
    anchor = tx.sliding_min(grams, width - size + 1)
    steps = np.zeros(n + 1, np.int32)
    long = np.diff(offsets) >= width
    np.add.at(steps, offsets[:-1][long], 1)
    np.add.at(steps, offsets[1:][long] - width + 1, -1)
    valid = np.cumsum(steps)[:len(anchor)] > 0
    begin, end = tx.runs(anchor, valid)
    early = np.cumsum(grams[:len(anchor)] == anchor)
    starts = early[end - 1] - early[begin] + (grams[begin] == anchor[begin])
    periodic = starts > (grams[end - 1] == anchor[end - 1])
    return anchor[begin], begin, end, periodic


def _distinct_rows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """First row of each text key in the chunk, and how often it occurs."""
    keys = np.stack([batch.column(c).to_numpy() for c in KEY], axis=1)
    _, first, copies = np.unique(keys, axis=0, return_index=True,
                                 return_counts=True)
    order = np.argsort(first)
    return first[order], copies[order]


def _take(texts: tx.Texts, rows: np.ndarray) -> tx.Texts:
    if len(rows) == len(texts):
        return texts
    begin, end = texts.offsets[:-1][rows], texts.offsets[1:][rows]
    return tx.texts_of(tx.gather(texts.data, begin, end))


def _find_anchors(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.text_chunks(batches, "_text"):
            rows, copies = _distinct_rows(batch)
            texts = _take(texts, rows)
            anchor, begin, end, periodic = _anchor_runs(texts, width)
            doc = np.searchsorted(texts.offsets, begin, "right") - 1
            yield pa.RecordBatch.from_pydict({
                KEY[0]: batch.column(KEY[0]).to_numpy()[rows][doc],
                KEY[1]: batch.column(KEY[1]).to_numpy()[rows][doc],
                "begin": begin - texts.offsets[doc],
                "windows": end - begin,
                "anchor": tx.signed(anchor),
                "copies": copies[doc] + periodic})
    return run


def _cut_contexts(width: int):
    """Bytes around repeated anchors; equal ones once per chunk."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.text_chunks(batches, "_text"):
            rows, copies = _distinct_rows(batch)
            batch = batch.take(pa.array(rows))
            texts = _take(texts, rows)
            places = batch.column("places")
            doc = np.repeat(np.arange(len(rows)),
                            places.value_lengths().to_numpy())
            flat = places.flatten()
            begin, count, route, hot = (
                flat.field(i).to_numpy(zero_copy_only=False)
                for i in range(4))
            begin = begin + texts.offsets[doc]
            # One piece per run of windows, or per window of a hot anchor.
            pieces = np.where(hot, count, 1)
            step = (np.arange(pieces.sum())
                    - np.repeat(np.cumsum(pieces) - pieces, pieces))
            doc, hot = np.repeat(doc, pieces), np.repeat(hot, pieces)
            begin = np.repeat(begin, pieces) + step
            end = (begin + np.where(hot, 1, np.repeat(count, pieces))
                   + width - 1)
            content = tx.signed(tx.byte_range_hashes(texts.data, begin, end))
            route = np.where(hot, content, np.repeat(route, pieces))
            order = np.lexsort((content, route))
            new = np.ones(len(order), bool)
            new[1:] = ((route[order][1:] != route[order][:-1])
                       | (content[order][1:] != content[order][:-1]))
            total = (np.add.reduceat(copies[doc][order], np.flatnonzero(new))
                     if len(order) else order)
            chosen = order[new]
            index = np.full(len(order), -1)
            index[chosen] = np.arange(len(chosen))
            context = tx.gather(texts.data, begin[chosen], end[chosen])
            weight = np.zeros(len(order), np.int64)
            weight[chosen] = total
            yield pa.RecordBatch.from_pydict({
                KEY[0]: batch.column(KEY[0]).to_numpy()[doc],
                KEY[1]: batch.column(KEY[1]).to_numpy()[doc],
                "begin": begin - texts.offsets[doc],
                "route": route, "content": content, "copies": weight,
                "context": context.take(pa.array(index, mask=index < 0))})
    return run


def _sort_suffixes(width: int):
    """Spans of each context whose windows occur more than once."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tx.whole_groups(batches, "route"):
            route = table["route"].to_numpy()
            content = table["content"].to_numpy()
            new = np.ones(len(route), bool)
            new[1:] = ((route[1:] != route[:-1])
                       | (content[1:] != content[:-1]))
            first = np.flatnonzero(new)
            copies = np.add.reduceat(table["copies"].to_numpy(), first)
            texts = tx.texts_of(table["context"].take(pa.array(first)))
            data, offsets = texts
            row = np.repeat(np.arange(len(first)), np.diff(offsets))
            wanted = np.arange(len(data)) + width <= offsets[1:][row]
            order = suffix_order(data, wanted, width)
            equal = common_prefixes(data, order, width) >= width
            repeated = np.zeros(len(data), bool)
            repeated[order[equal]] = True
            repeated[order[:-1][equal[1:]]] = True
            repeated |= wanted & (copies[row] > 1)
            begin, end = tx.runs(row, repeated)
            owner = row[begin]
            yield pa.RecordBatch.from_pydict({
                "route": route[first][owner],
                "content": content[first][owner],
                "first": begin - offsets[owner],
                "last": end - offsets[owner] + width - 1})
    return run


def repeated_spans(docs: DataFrame, text_col: str = "text",
                   width: int = 200, spans_col: str = "repeated_spans"
                   ) -> DataFrame:
    """Add the byte spans of each text that the corpus repeats.

    A byte belongs to a span if a string of ``width`` bytes that covers it
    starts anywhere else too, in the same or another text.  ``spans_col``
    holds ``struct<first, last>`` with ``last`` exclusive, in any order and
    possibly overlapping; it is null where nothing repeats, which includes
    null, empty and shorter texts.  Repeated rows are copies of each other.
    All other columns are returned as they are, whatever their names.
    """
    names = [*docs.columns, spans_col]
    docs, [text_col] = plainly_named(docs, text_col)
    rows = keyed(docs, text_col)
    texts = rows.select(*KEY, F.col(text_col).alias("_text")).where(
        F.octet_length("_text") >= width)
    places = cut_lineage(texts.mapInArrow(
        _find_anchors(width), f"{_KEY_DDL}, begin long, windows long, "
        "anchor long, copies long"), "anchors")
    repeated = places.groupBy("anchor").agg(
        F.sum("copies").alias("total"), F.count("*").alias("places")
    ).where("total > 1").select(
        "anchor", (F.col("places") > HOT_PLACES).alias("hot"))
    per_text = places.join(repeated, "anchor").groupBy(*KEY).agg(
        F.collect_set(F.struct("begin", "windows", "anchor", "hot"))
        .alias("places"))
    pieces = cut_lineage(texts.join(per_text, KEY).mapInArrow(
        _cut_contexts(width), f"{_KEY_DDL}, begin long, route long, "
        "content long, copies long, context binary"), "contexts")
    found = (pieces.where("context is not null")
             .select("route", "content", "copies", "context")
             .repartition("route").sortWithinPartitions("route", "content")
             .mapInArrow(_sort_suffixes(width),
                         "route long, content long, first long, last long"))
    spans = (pieces.select(*KEY, "begin", "route", "content")
             .join(found, ["route", "content"])
             .groupBy(*KEY).agg(F.collect_set(F.struct(
                 (F.col("begin") + F.col("first")).alias("first"),
                 (F.col("begin") + F.col("last")).alias("last")))
                 .alias("spans")))
    return rows.join(spans, KEY, "left").drop(*KEY).toDF(*names)


def _merged(spans: pa.Array, i: int) -> tuple[np.ndarray, np.ndarray]:
    found = spans[i].values
    if found is None:
        return np.zeros(0, int), np.zeros(0, int)
    return tx.merge_spans(found.field(0).to_numpy(),
                          found.field(1).to_numpy())


def _kept(text: bytes, begin: np.ndarray, end: np.ndarray) -> bytes:
    cuts = [0, *np.stack([begin, end], axis=1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def remove_repeated(docs: DataFrame, text_col: str = "text",
                    width: int = 200) -> DataFrame:
    """``docs`` without the strings of ``width`` bytes that it repeats.

    The schema stays the same.  A character that is cut in two goes as a
    whole.  Null, empty and short texts are returned unchanged; a text that
    consists of repeated strings alone becomes empty.
    """
    plain, [text_col] = plainly_named(docs, text_col)
    marked = repeated_spans(plain, text_col, width)
    names = plain.columns
    at = names.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(len(names))
            texts = batch.column(at).to_pylist()
            for i in np.flatnonzero(spans.is_valid().to_numpy(
                    zero_copy_only=False)):
                texts[i] = _kept(texts[i].encode(), *_merged(spans, i)
                                 ).decode("utf-8", "ignore")
            columns = batch.columns[:len(names)]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return marked.mapInArrow(run, plain.schema).toDF(*docs.columns)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in tx.text_chunks(batches, "text"):
        spans = batch.column("repeated_spans")
        removed, count, digest = [], [], []
        for i in range(len(texts)):
            begin, end = _merged(spans, i)
            removed.append(int((end - begin).sum()))
            count.append(len(begin))
            digest.append(hashlib.sha256(
                _kept(texts.piece(i), begin, end)).hexdigest())
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": np.diff(texts.offsets),
            "n_removed": pa.array(removed, pa.int64()),
            "n_spans": pa.array(count, pa.int64()),
            "kept_sha256": pa.array(digest, pa.string())})


def repeated_string_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it the corpus repeats and a digest of the
    rest, to audit what a removal would leave."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeated_spans(docs).mapInArrow(
        _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, "
        "kept_sha256 string")
