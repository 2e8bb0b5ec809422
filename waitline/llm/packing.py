"""Packing of tokenised documents into training sequences of one length.

Items of equal length are interchangeable, so the packing is planned on the
number of items per length: a table as long as a sequence, whatever the size
of the corpus.  The plan is then dealt out to the documents in parallel.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waitline.llm import text as tx
from waitline.llm.numbering import numbered
from waitline.session import cut_lineage
from waitline.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
# Distinct words whose ids a worker remembers before it starts afresh.
_MEMORY_WORDS = 3_000_000


class WordTokenizer:
    """Encodes each distinct word once.

    For tokenizers that treat words between white space independently.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, texts: tx.Texts, words: tx.Words, hashes: np.ndarray,
               first: np.ndarray) -> None:
        """Encode those of the distinct words that are not known yet."""
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if len(self.known) + new.sum() > _MEMORY_WORDS:
            self.forget()
            new[:] = True
        if not new.any():
            return
        at = first[new]
        spelled = tx.gather(texts.data, words.begin[at], words.end[at])
        found = [e.ids for e in self.tokenizer.encode_batch_fast(
            spelled.cast(pa.string()).to_pylist(), add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.uint32,
                           int(size.sum()))
        known = np.concatenate([self.known, hashes[new]])
        begin = np.concatenate([self.begin,
                                len(self.ids) + np.cumsum(size) - size])
        order = np.argsort(known, kind="stable")  # merges two sorted parts
        self.known, self.begin = known[order], begin[order]
        self.size = np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, flat])

    def encode(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``END_ID`` after each, and their offsets."""
        words = tx.split_words(texts, tx.SPACED)
        hashes, first, word = np.unique(words.hashes, return_index=True,
                                        return_inverse=True)
        self._learn(texts, words, hashes, first)
        at = np.searchsorted(self.known, hashes)
        # Every text ends with one more word, whose only id is END_ID.
        ids = np.append(self.ids, np.uint32(END_ID))
        ends = np.searchsorted(words.doc, np.arange(len(texts)), "right")
        begin = np.insert(self.begin[at][word], ends, len(self.ids))
        size = np.insert(self.size[at][word], ends, 1)
        total = np.zeros(len(size) + 1, np.int64)
        np.cumsum(size, out=total[1:])
        index = np.arange(total[-1]) + np.repeat(begin - total[:-1], size)
        offsets = np.zeros(len(texts) + 1, np.int64)
        offsets[1:] = total[ends + np.arange(len(texts)) + 1]
        return ids[index], offsets


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One per Python worker, so that its tasks share the words they learn."""
    return WordTokenizer(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str,
                 id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False
                 ) -> DataFrame:
    """The token ids of every text, cut where they exceed ``max_tokens``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, on
    demand, ``ids``.  A null or empty text is one piece of the end id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _tokenizer(definition.value)
        for batch, texts in tx.text_chunks(batches, "_text"):
            ids, offsets = tokenizer.encode(texts)
            count = -(-np.diff(offsets) // max_tokens)
            doc = np.repeat(np.arange(len(texts)), count)
            piece = np.arange(len(doc)) - (np.cumsum(count) - count)[doc]
            begin = offsets[doc] + piece * max_tokens
            end = np.minimum(begin + max_tokens, offsets[doc + 1])
            raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": piece * max_tokens, "length": end - begin,
                "ids_crc32": pa.array([
                    zlib.crc32(raw[4 * a:4 * b])
                    for a, b in zip(begin.tolist(), end.tolist())],
                    pa.int64())}
            if with_ids:
                columns["ids"] = tx.list_column(
                    end - begin, pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("_text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, "
        "ids_crc32 long" + ", ids array<int>" * with_ids)


# A pattern is what one sequence holds: pairs of length and how many of them.
Pattern = tuple[tuple[int, int], ...]


def fix_dominating(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Take out of ``counts`` the sets that some best packing contains.

    With an item of length ``a``, the longest item ``b`` that still fits is a
    best partner if it fills the sequence, or if no two items fit beside
    ``a``: whatever else stood there can take the place of ``b``.  An item
    that nothing fits beside stays alone.  Passes go on until none is found.
    """
    capacity = len(counts) - 1
    fixed: list[tuple[Pattern, int]] = []
    changed = True
    while changed:
        changed = False
        for a in np.flatnonzero(counts)[::-1].tolist():
            while counts[a]:
                counts[a] -= 1
                fits = np.flatnonzero(counts[:capacity - a + 1])
                counts[a] += 1
                if not len(fits):
                    fixed.append((((a, 1),), int(counts[a])))
                    counts[a] = 0
                    changed = True
                    break
                b, least = int(fits[-1]), int(fits[0])
                if counts[least] - (least == a) > 1:
                    two = 2 * least
                else:
                    two = least + int(fits[1]) if len(fits) > 1 else capacity
                if a + b < capacity and a + two <= capacity:
                    break
                if a == b:
                    times = int(counts[a]) // 2
                    fixed.append((((a, 2),), times))
                    counts[a] -= 2 * times
                else:
                    # The reason still holds after each set that goes.
                    times = int(min(counts[a], counts[b]))
                    fixed.append((((a, 1), (b, 1)), times))
                    counts[[a, b]] -= times
                changed = True
    return fixed


def best_fit(counts: np.ndarray) -> list[tuple[Pattern, int]]:
    """Pack the items longest first, each where it leaves the least room."""
    capacity = len(counts) - 1
    room: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for space in sorted(r for r in room if r >= length):
            groups = room.pop(space)
            while groups and left:
                pattern, times = groups.pop()
                # The fullest sequence stays the best fit until it is full.
                each = space // length
                full = min(times, left // each)
                if full:
                    room[space - each * length].append(
                        (pattern + ((length, each),), full))
                    left -= full * each
                if full < times and left:
                    room[space - left * length].append(
                        (pattern + ((length, left),), 1))
                    left, full = 0, full + 1
                if full < times:
                    groups.append((pattern, times - full))
            room[space] += groups
            if not left:
                break
        each = capacity // length
        if left // each:
            room[capacity - each * length].append(
                (((length, each),), left // each))
        if left % each:
            room[capacity - left % each * length].append(
                (((length, left % each),), 1))
    return [group for groups in room.values() for group in groups]


def plan(lengths: dict[int, int], capacity: int = SEQUENCE_TOKENS
         ) -> list[tuple[Pattern, int]]:
    """How many sequences of which pattern hold all items."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    return fix_dominating(counts) + best_fit(counts)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``.

    ``pieces`` needs ``doc_id, piece, length`` between 1 and ``capacity`` and
    should be a written table.  Repeated rows get places of their own.
    """
    lengths = {r.length: r.n for r in pieces.groupBy("length").agg(
        F.count("*").alias("n")).collect()}
    taken: dict[int, int] = defaultdict(int)
    deals, sequence = [], 0
    for pattern, times in plan(lengths, capacity):
        offset = 0
        for length, each in pattern:
            deals.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    deals = np.array(sorted(deals), np.int64).reshape(-1, 5)
    starts = deals[:, :2].copy().view([("length", "i8"), ("rank", "i8")]
                                      ).ravel()
    names = [*pieces.columns, "sequence_id", "offset"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_rank").to_numpy()
            want = np.stack([length, rank], axis=1).view(starts.dtype).ravel()
            _, first, each, sequence, offset = deals[
                np.searchsorted(starts, want, "right") - 1].T
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:-1],
                pa.array(sequence + (rank - first) // each),
                pa.array(offset + (rank - first) % each * length)],
                names=names)

    ranked = numbered(pieces, "length", ["doc_id", "piece"], "_rank")
    schema = pieces.select("*").schema
    for name in names[-2:]:
        schema = schema.add(name, "long")
    return ranked.select(*pieces.columns, "_rank").mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str,
                   max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies among packed sequences."""
    return pack(cut_lineage(token_pieces(
        docs, tokenizer_path, max_tokens=max_tokens), "pieces"), max_tokens)


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"),
                          default_tokenizer())
