"""Finding and removing documents that contain benchmark text.

The corpus is cut into shards of a few megabytes.  Each gets a suffix array
over its words, and every suffix of every benchmark item is looked up in it by
binary search.  Suffixes of the corpus whose first words no benchmark item has
cannot match and are left out of the arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField,
                               StructType)

from waitline.llm import text as tx
from waitline.sources.tables import read_table

WINDOW = 10
# Benchmark text is sent to the tasks in blocks of at most this size, one pass
# over the corpus each.
BLOCK_BYTES = 16 << 20
_SEED_WORDS = 4
_TABLE_BITS = 22

FOUND = StructType([
    StructField("n_words", LongType()), StructField("n_hit", LongType()),
    StructField("items", ArrayType(StringType())),
    StructField("matches", ArrayType(StructType([
        StructField("first", LongType()), StructField("last", LongType())]))),
])


class Probe(NamedTuple):
    """Benchmark windows as search keys, and the items that hold each."""

    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    item_of: np.ndarray
    window_of: np.ndarray
    items: list[str | None]
    seeds: dict[int, np.ndarray]


def _words(texts: tx.Texts) -> tx.Words:
    return tx.split_words(tx.Texts(tx.lower_ascii(texts.data), texts.offsets),
                          tx.ALNUM)


def _suffix_keys(words: tx.Words, at: np.ndarray, width: int,
                 fill: int = 0, length: np.ndarray | None = None
                 ) -> np.ndarray:
    """The next ``width`` words at each place as one comparable value.

    Places past the text's end, or past ``length`` words, hold ``fill``.
    """
    n = len(words.hashes)
    keys = np.full((len(at), width), np.uint64(fill), ">u8")
    for i in range(width):
        inside = at + i < n
        inside[inside] = (words.doc[at[inside] + i] == words.doc[at[inside]])
        if length is not None:
            inside &= i < length
        keys[inside, i] = words.hashes[at[inside] + i]
    return keys.reshape(-1).view(f"S{8 * width}")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def prepare(texts: tx.Texts, items: list[str | None], width: int) -> Probe:
    """Search keys for every suffix of the benchmark that a window fits in.

    An item of fewer words than ``width`` is one window as a whole.
    """
    words = _words(texts)
    total = np.bincount(words.doc, minlength=len(texts))
    begin = np.cumsum(total) - total
    place = np.arange(len(words.doc)) - begin[words.doc]
    length = np.minimum(total, width)[words.doc]
    at = np.flatnonzero(place + length <= total[words.doc])
    length = length[at]
    seeds = {}
    for size in np.unique(np.minimum(length, _SEED_WORDS)).tolist():
        own = at[np.minimum(length, _SEED_WORDS) == size]
        table = np.zeros(1 << _TABLE_BITS, bool)
        table[_slots(tx.group_hashes(words, own, own + size))] = True
        seeds[size] = table
    low = _suffix_keys(words, at, width, length=length)
    low, first, window = np.unique(low, return_index=True,
                                   return_inverse=True)
    high = _suffix_keys(words, at[first], width, 2**64 - 1, length[first])
    index: dict[str | None, int] = {}
    item = np.array([index.setdefault(k, i) for i, k in enumerate(items)], int)
    owners = np.unique(np.stack([window, item[words.doc[at]]], axis=1), axis=0)
    return Probe(low, high, length[first], owners[:, 1], owners[:, 0], items,
                 seeds)


class Matches(NamedTuple):
    words: np.ndarray
    hits: np.ndarray
    doc: np.ndarray
    first: np.ndarray
    last: np.ndarray
    pair_doc: np.ndarray
    pair_item: np.ndarray


def search(texts: tx.Texts, probe: Probe, width: int) -> Matches:
    """Look every benchmark suffix up in the suffix array of ``texts``."""
    words = _words(texts)
    n = len(words.hashes)
    wanted = np.zeros(n, bool)
    for size, table in probe.seeds.items():
        first, grams = tx.window_hashes(words, size)
        wanted[first[table[_slots(grams)]]] = True
    at = np.flatnonzero(wanted)
    keys = _suffix_keys(words, at, width)
    order = np.argsort(keys, kind="stable")
    suffixes, keys = at[order], keys[order]

    low = np.searchsorted(keys, probe.low, "left")
    high = np.searchsorted(keys, probe.high, "right")
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    rank = (np.arange(count.sum())
            - np.repeat(np.cumsum(count) - count, count) + low[window])
    begin = suffixes[rank]
    end = begin + probe.length[window]
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, begin, 1)
    np.add.at(steps, end, -1)
    hit = np.cumsum(steps[:-1]) > 0
    first, last = tx.runs(words.doc, hit)

    found = np.unique(np.stack([window, words.doc[begin]], axis=1), axis=0)
    # Each window and document once, with each item that holds the window.
    a = np.searchsorted(probe.window_of, found[:, 0], "left")
    b = np.searchsorted(probe.window_of, found[:, 0], "right")
    owner = (np.arange((b - a).sum())
             - np.repeat(np.cumsum(b - a) - (b - a), b - a)
             + np.repeat(a, b - a))
    pairs = np.unique(np.stack([np.repeat(found[:, 1], b - a),
                                probe.item_of[owner]], axis=1), axis=0)
    total = np.bincount(words.doc, minlength=len(texts))
    start = np.cumsum(total) - total
    doc = words.doc[first]
    return Matches(total, np.bincount(words.doc[hit], minlength=len(texts)),
                   doc, first - start[doc], last - start[doc],
                   pairs[:, 0], pairs[:, 1])


def _blocks(benchmark: DataFrame, id_col: str, text_col: str
            ) -> Iterator[list[tuple]]:
    """The benchmark in lists of at most ``BLOCK_BYTES``, read one by one."""
    held, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col
                                ).toLocalIterator():
        held.append(tuple(row))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES // 4:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_matches(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text",
                 width: int = WINDOW, found_col: str = "found",
                 keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of every row (all by default) and what it shares
    with the benchmark.

    ``found_col`` is a struct: the text's words, how many lie in a shared
    window of ``width`` words, the ids of the items whose windows occur, and
    the longest matching stretches as word positions.  Words are runs of
    digits, letters and non-ASCII characters; A-Z count as a-z.  An item with
    fewer words is one window; null texts and texts without words match
    nothing; an item without an id is matched but not named.
    """
    keep = docs.columns if keep is None else keep
    names = [f"_{i}" for i in range(len(keep))]
    rows = docs.select(*(F.col(c).alias(n) for c, n in zip(keep, names)),
                       F.col(text_col).alias("_text"))
    blocks = _blocks(benchmark, item_id_col, item_text_col)
    block = next(blocks, [])
    parts: list[str] = []
    while block is not None:
        texts = tx.texts_of(pa.array([t for _, t in block], pa.string()))
        probe = docs.sparkSession.sparkContext.broadcast(
            prepare(texts, [i for i, _ in block], width))
        part = f"_found{len(parts)}"
        rows = _searched(rows, probe, width, part)
        parts.append(part)
        block = next(blocks, None)
    return rows.select(*(F.col(n).alias(c) for c, n in zip(keep, names)),
                       _united(parts).alias(found_col))


def _searched(rows: DataFrame, probe, width: int, part: str) -> DataFrame:
    """Add one block's matches as column ``part``."""
    names = rows.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in tx.text_chunks(batches, "_text"):
            m = search(texts, probe.value, width)
            ids = [probe.value.items[i] for i in m.pair_item.tolist()]
            named = np.array([i is not None for i in ids], bool)
            spans = pa.StructArray.from_arrays(
                [pa.array(m.first, pa.int64()), pa.array(m.last, pa.int64())],
                ["first", "last"])
            n = len(texts)
            found = pa.StructArray.from_arrays([
                pa.array(m.words, pa.int64()), pa.array(m.hits, pa.int64()),
                tx.list_column(
                    np.bincount(m.pair_doc[named], minlength=n),
                    pa.array([i for i in ids if i is not None], pa.string())),
                tx.list_column(np.bincount(m.doc, minlength=n), spans)],
                ["n_words", "n_hit", "items", "matches"])
            yield pa.RecordBatch.from_arrays([*batch.columns, found],
                                             names=[*names, part])

    return rows.mapInArrow(run, StructType(
        [*rows.schema.fields, StructField(part, FOUND)]))


def _united(parts: list[str]):
    """Matches of several benchmark blocks as those of one."""
    if len(parts) == 1:
        return F.col(parts[0])
    spans = F.array_sort(F.flatten(F.array(*(f"{p}.matches" for p in parts))))
    # Walk the sorted spans, extending the last one while they overlap.
    merged = F.aggregate(spans, F.slice(spans, 1, 0), lambda out, s: F.when(
        (F.size(out) > 0) & (F.element_at(out, -1)["last"] >= s["first"]),
        F.concat(F.slice(out, 1, F.size(out) - 1), F.array(F.struct(
            F.element_at(out, -1)["first"].alias("first"),
            F.greatest(F.element_at(out, -1)["last"], s["last"])
            .alias("last"))))).otherwise(F.concat(out, F.array(s))))
    return F.struct(
        F.col(f"{parts[0]}.n_words").alias("n_words"),
        F.aggregate(merged, F.lit(0).cast("long"),
                    lambda n, s: n + s["last"] - s["first"]).alias("n_hit"),
        F.array_distinct(F.flatten(F.array(*(f"{p}.items" for p in parts))))
        .alias("items"), merged.alias("matches"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark."""
    found = find_matches(docs, benchmark, found_col="_found")
    return found.where("_found.n_hit = 0").select(
        *(F.col(f"`{c}`") for c in docs.columns))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it and which items a benchmark shares."""
    found = find_matches(read_table(spark, root, "documents"),
                         read_table(spark, root, "benchmark"),
                         keep=["doc_id"])
    items = F.array_sort("found.items")
    return found.select(
        "doc_id", "found.n_words", "found.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max(F.transform(
            "found.matches", lambda s: s["last"] - s["first"])), F.lit(0))
        .alias("longest_match"))
