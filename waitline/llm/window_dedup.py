"""Removal of word windows that a corpus has seen before.

Repeated windows are found level by level.  A window can only repeat if the
shorter ones inside it do, so windows of a quarter of the width are counted
first, those that repeat are extended to half the width, and only what still
repeats is compared at full width.  At each level one shorter window stands
for a full one: the quarter with the smallest hash, then the half around it.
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
from waitline.session import cut_lineage
from waitline.sources.tables import read_table

WIDTH = 20


def _at_each_word(words: tx.Words, width: int) -> np.ndarray:
    """Hash of the window at each word; the largest value where none fits."""
    out = np.full(len(words.hashes), np.iinfo(np.uint64).max, np.uint64)
    first, hashes = tx.window_hashes(words, width)
    out[first] = hashes
    return out


def _quarters(words: tx.Words, width: int) -> tuple[np.ndarray, ...]:
    """First word, quarter's hash and quarter's place of each full window."""
    size = width // 4
    grams = _at_each_word(words, size)
    choices = width - size + 1
    lowest = tx.sliding_min(grams, choices)
    begin = np.flatnonzero(words.doc[width - 1:]
                           == words.doc[:max(0, len(words.doc) - width + 1)])
    lowest = lowest[begin]
    place = begin.copy()
    for step in range(choices - 1, -1, -1):
        here = grams[begin + step] == lowest
        place[here] = begin[here] + step
    return begin, lowest, place


def _runs(begin: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where a new run of successive windows with one ``place`` starts."""
    new = np.ones(len(begin), bool)
    new[1:] = (place[1:] != place[:-1]) | (begin[1:] != begin[:-1] + 1)
    return np.flatnonzero(new)


def _count_quarters(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.text_chunks(batches, "_text"):
            words = tx.split_words(texts, tx.SPACED)
            begin, quarter, place = _quarters(words, width)
            first = _runs(begin, place)
            doc = words.doc[begin[first]]
            start = np.searchsorted(words.doc, np.arange(len(texts)))
            yield pa.RecordBatch.from_pydict({
                KEY[0]: batch.column(KEY[0]).to_numpy()[doc],
                KEY[1]: batch.column(KEY[1]).to_numpy()[doc],
                "place": place[first] - start[doc],
                "quarter": tx.signed(quarter[first])})
    return run


def _later(hashes: np.ndarray, order: np.ndarray, begin: np.ndarray
           ) -> np.ndarray:
    """Which windows have an equal one in an earlier place."""
    by = np.lexsort((begin, order, hashes))
    h, o, b = hashes[by], order[by], begin[by]
    new = np.ones(len(by), bool)
    new[1:] = h[1:] != h[:-1]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    out = np.empty(len(by), bool)
    out[by] = (o != o[first]) | (b != b[first])
    return out


def _extend(width: int):
    """Full windows around repeated quarters, routed by their halves.

    Windows that an earlier one in the same chunk equals are settled here.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.text_chunks(batches, "_text"):
            words = tx.split_words(texts, tx.SPACED)
            start = np.searchsorted(words.doc, np.arange(len(texts)))
            begin, _, place = _quarters(words, width)
            places = batch.column("places")
            kept = np.zeros(len(words.doc), bool)
            kept[places.flatten().to_numpy() + np.repeat(
                start, places.value_lengths().to_numpy())] = True
            alive = kept[place]
            begin, place = begin[alive], place[alive]
            # The half starts with the quarter, or ends the window's reach.
            half = np.where(place - begin <= width // 2, place,
                            place - width // 4)
            full = _at_each_word(words, width)[begin]
            route = _at_each_word(words, width // 2)[half]
            order = batch.column("_order").to_numpy()[words.doc[begin]]
            offset = begin - start[words.doc[begin]]
            later = _later(full, order, offset)
            first = _runs(begin, 2 * half + later)
            last = np.append(first[1:], len(begin))[:len(first)]
            done, doc = later[first], words.doc[begin[first]]
            raw = tx.gather(full.view(np.uint8), 8 * first, 8 * last)
            yield pa.RecordBatch.from_pydict({
                KEY[0]: batch.column(KEY[0]).to_numpy()[doc],
                KEY[1]: batch.column(KEY[1]).to_numpy()[doc],
                "_order": order[first], "begin": offset[first],
                "windows": last - first, "settled": done,
                "route": tx.signed(route[first]),
                "hashes": raw.take(pa.array(np.arange(len(first)),
                                            mask=done))})
    return run


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of one half that an earlier place has too."""
    for table in tx.whole_groups(batches, "route"):
        route = table["route"].to_numpy()
        alone = np.ones(len(route), bool)
        alone[1:] &= route[1:] != route[:-1]
        alone[:-1] &= route[1:] != route[:-1]
        table = table.filter(pa.array(~alone))
        count = table["windows"].to_numpy()
        row = np.repeat(np.arange(len(count)), count)
        step = np.arange(len(row)) - (np.cumsum(count) - count)[row]
        hashes = tx.texts_of(table["hashes"]).data.copy().view(np.uint64)
        begin = table["begin"].to_numpy()[row] + step
        later = _later(hashes, table["_order"].to_numpy()[row], begin)
        first, last = tx.runs(row, later)
        owner = row[first]
        yield pa.RecordBatch.from_pydict(
            {c: table[c].to_numpy()[owner] for c in (*KEY, "_order")}
            | {"begin": begin[first], "windows": last - first})


def repeated_windows(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", width: int = WIDTH,
                     spans_col: str = "repeated_windows") -> DataFrame:
    """Add the word spans of each text that occurred earlier in the corpus.

    A word belongs to a span if a window of ``width`` words that covers it
    starts earlier too: in a row with a smaller whole-number id, or earlier
    in the same text.  A null id is the smallest; rows with equal ids are one
    place, so none of them is earlier.  Spans are ``struct<first, last>`` in
    words, may overlap, and are null where nothing repeats, as in null, empty
    and shorter texts.  ``width`` is a multiple of four.
    """
    spans = "_order long, begin long, windows long"
    keys = f"{KEY[0]} long, {KEY[1]} long"
    names = [*docs.columns, spans_col]
    docs, [id_col, text_col] = plainly_named(docs, id_col, text_col)
    rows = keyed(docs, text_col).withColumn("_order", F.coalesce(
        F.col(id_col).cast("long"), F.lit(-2**63)))
    texts = rows.select(*KEY, "_order", F.col(text_col).alias("_text")).where(
        F.octet_length("_text") >= 2 * width - 1)
    places = cut_lineage(texts.mapInArrow(
        _count_quarters(width), f"{keys}, place long, quarter long"),
        "quarters")
    often = places.groupBy("quarter").agg(F.count("*").alias("n")).where(
        "n > 1").select("quarter")
    per_text = places.join(often, "quarter").groupBy(*KEY).agg(
        F.collect_set("place").alias("places"))
    pieces = cut_lineage(texts.join(per_text, KEY).mapInArrow(
        _extend(width), f"{keys}, {spans}, settled boolean, route long, "
        "hashes binary"), "windows")
    found = pieces.where("not settled").drop("settled").repartition(
        "route").sortWithinPartitions("route").mapInArrow(
        _compare, f"{keys}, {spans}")
    settled = pieces.where("settled").select(found.columns)
    last = F.col("begin") + F.col("windows") + width - 1
    merged = found.union(settled).groupBy(*KEY, "_order").agg(F.collect_set(
        F.struct(F.col("begin").alias("first"), last.alias("last")))
        .alias("spans"))
    return rows.join(merged, [*KEY, "_order"], "left").drop(
        *KEY, "_order").toDF(*names)


def _kept_words(texts: tx.Texts, spans: pa.Array) -> Iterator[tuple]:
    """Per text: its words, how many lie in spans, and the others joined."""
    words = tx.split_words(texts, tx.SPACED)
    bounds = np.searchsorted(words.doc, np.arange(len(texts) + 1))
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        keep = np.ones(b - a, bool)
        if (found := spans[i].values) is not None:
            for first, last in zip(found.field(0).to_numpy(),
                                   found.field(1).to_numpy()):
                keep[first:last] = False
        at = np.flatnonzero(keep) + a
        yield b - a, int((~keep).sum()), b" ".join(
            tx.gather(texts.data, words.begin[at], words.end[at]).to_pylist())


def remove_seen_windows(docs: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", width: int = WIDTH
                        ) -> DataFrame:
    """``docs`` without the windows seen before; the schema stays the same.

    A text that loses words has the others joined by single spaces.
    """
    plain, [id_col, text_col] = plainly_named(docs, id_col, text_col)
    marked = repeated_windows(plain, id_col, text_col, width)
    names, at = plain.columns, plain.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.text_chunks(batches, text_col):
            old = batch.column(at).to_pylist()
            new = [kept.decode() if removed else text for text, (
                _, removed, kept) in zip(old, _kept_words(
                    texts, batch.column(len(names))))]
            columns = batch.columns[:len(names)]
            columns[at] = pa.array(new, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return marked.mapInArrow(run, plain.schema).toDF(*docs.columns)


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in tx.text_chunks(batches, "text"):
        rows = [(n, removed, hashlib.sha256(kept).hexdigest())
                for n, removed, kept in _kept_words(
                    texts, batch.column("repeated_windows"))]
        total, removed, digest = zip(*rows)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_words": pa.array(total, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
            "kept_sha256": pa.array(digest, pa.string())})


def seen_window_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words earlier ones hold, and a digest of the
    rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return repeated_windows(docs).mapInArrow(
        _digest, "doc_id long, n_words long, n_removed long, "
        "kept_sha256 string")
