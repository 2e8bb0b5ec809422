"""Rearranging texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix, and the middle moves to the
end, each part behind a mark of its own.  Texts travel in chunks of about a
thousand tokens, keyed by document and place in the output.  Spark sorts them
there, so whoever reads them holds one chunk at a time, however long a text
is.  The same chunks, sorted by their old places, give the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import text as tx
from waitline.sources.tables import read_table

PREFIX, MIDDLE, SUFFIX = MARKS = (b"<P>", b"<M>", b"<S>")
# The marked parts of an output, in order.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"
CHUNK_TOKENS = 1024
# No part has this many chunks.
_FAR = 1 << 40

_FACTS = [("n", pa.int64()), ("form", pa.string()),
          ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
# Rows that agree in these are copies of each other.
_KEY = [("doc_id", pa.int64()), ("key", pa.int64()), ("key2", pa.int64())]
_CHUNKS = pa.schema([*_KEY, ("at", pa.int64()), ("chunk", pa.binary()),
                     *_FACTS])
_READ = pa.schema([*_KEY, ("at", pa.int64()), ("chunk", pa.binary()), *_FACTS,
                   ("output_sha256", pa.string()), ("copies", pa.int64())])
_DIGESTS = pa.schema([("doc_id", pa.int64()), *_FACTS,
                      ("output_sha256", pa.string()),
                      ("restored_sha256", pa.string())])
_TEXTS = pa.schema([("doc_id", pa.int64()), ("form", pa.string()),
                    ("text", pa.string())])
_TYPES = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_TYPES[f.type]}" for f in schema)


def _batches(rows: Iterable[tuple], schema: pa.Schema
             ) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few thousand."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else [[]] * len(schema)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema)],
            schema=schema)
    for row in rows:
        held.append(row)
        if len(held) == 2000:
            yield batch()
            held.clear()
    yield batch()


def draw(doc_id: int | None, n: int, seed: int, fim_percent: int,
         spm_percent: int) -> tuple[str, int, int]:
    """Form and middle of a text of ``n`` tokens, drawn from its id, so that
    every run draws the same.  The middle is a range of tokens."""
    name = "" if doc_id is None else doc_id
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    a, b, c, d = (int.from_bytes(digest[i:i + 4], "big")
                  for i in range(0, 16, 4))
    first, last = sorted((a % (n + 1), b % (n + 1)))
    if c % 100 >= fim_percent:
        return PLAIN, first, last
    return ("spm" if d % 100 < spm_percent else "psm"), first, last


def token_ends(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where each token ends, and how many tokens end before each text.

    A token is a word with the white space before it; white space at the end
    of a text is a token too.
    """
    data, offsets = texts
    inside = tx.SPACED[data]
    ends = inside & ~np.append(inside[1:], False)
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = True
    # A word that touches the next text ends with its own text.
    found = np.flatnonzero(ends) + 1
    return found, np.searchsorted(found, offsets, "right")


def _cut(seed: int, fim_percent: int, spm_percent: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch, texts in tx.text_chunks(batches, "_text"):
            data = texts.data
            ends, bounds = token_ends(texts)
            chars = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
            keys = zip(*(batch.column(c).to_pylist() for c, _ in _KEY))
            for i, key in enumerate(keys):
                text, n = texts.piece(i), int(bounds[i + 1] - bounds[i])
                # Borders between tokens, as places among the bytes.
                edge = np.append(texts.offsets[i],
                                 ends[bounds[i]:bounds[i + 1]])
                form, first, last = draw(key[0], n, seed, fim_percent,
                                         spm_percent)
                if not text or any(mark in text for mark in MARKS):
                    form = PLAIN
                if form == PLAIN:
                    parts, facts = [(b"", 0, n)], (n, form, None, None)
                else:
                    places = {PREFIX: (0, first), MIDDLE: (first, last),
                              SUFFIX: (last, n)}
                    parts = [(m, *places[m]) for m in ORDERS[form]]
                    at = chars[edge[[0, first, last]]]
                    facts = (n, form, int(at[1] - at[0]), int(at[2] - at[1]))
                place = 0
                for mark, a, b in parts:
                    yield *key, place, mark, *facts
                    place += 1
                    for start in range(a, b, CHUNK_TOKENS):
                        stop = edge[min(start + CHUNK_TOKENS, b)]
                        yield (*key, place, data[edge[start]:stop].tobytes(),
                               *facts)
                        place += 1

    return lambda batches: _batches(rows(batches), _CHUNKS)


def output_chunks(docs: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", seed: int = 42,
                  fim_percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """The rearranged texts in chunks, each text's in order in one partition.

    ``fim_percent`` of the texts are rearranged, ``spm_percent`` of these with
    the suffix first.  Empty and null texts and those that contain a mark
    stay plain.  Repeated rows give repeated chunks; ids are whole numbers
    and may be null; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.xxhash64(text).alias("key"),
                       F.xxhash64(F.lit(1), text).alias("key2"),
                       text.alias("_text"))
    names = [name for name, _ in _KEY]
    return rows.mapInArrow(_cut(seed, fim_percent, spm_percent),
                           _ddl(_CHUNKS)).repartition(
        *names).sortWithinPartitions(*names, "at")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _texts(batches: Iterable[pa.RecordBatch]
           ) -> Iterator[tuple[tuple, Iterator[tuple[int, list[tuple]]]]]:
    """Each text's key with its chunks: how often each comes, and its row."""
    def chunks(rows: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
        for _, same in groupby(rows, lambda row: row[3]):
            first = next(same)
            yield 1 + sum(1 for _ in same), first

    for key, rows in groupby(_rows(batches), lambda row: row[:3]):
        yield key, chunks(rows)


def texts_of(chunks: DataFrame) -> DataFrame:
    """Training texts put together: ``doc_id, form, text``."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, found in _texts(batches):
            pieces = []
            for copies, row in found:
                pieces.append(row[4])
            text = b"".join(pieces).decode()
            for _ in range(copies):
                yield key[0], row[6], text

    return chunks.mapInArrow(lambda b: _batches(rows(b), _TEXTS),
                             _ddl(_TEXTS))


def _read_output(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Digest each output and send its chunks back to their old places."""
    for key, found in _texts(batches):
        digest, part = hashlib.sha256(), 0
        for copies, row in found:
            at, chunk, facts = row[3], row[4], row[5:]
            digest.update(chunk)
            if facts[1] != PLAIN and chunk in MARKS:
                part = MARKS.index(chunk) * _FAR
            else:
                yield (*key, part + at, chunk, *[None] * len(_FACTS), None,
                       None)
        yield *key, -1, None, *facts, digest.hexdigest(), copies


def _read_restored(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for key, found in _texts(batches):
        _, (*_, n, form, prefix, middle, output, copies) = next(found)
        digest = hashlib.sha256()
        for _, row in found:
            digest.update(row[4])
        for _ in range(copies):
            yield (key[0], n, form, prefix, middle, output,
                   digest.hexdigest())


def digests_of(chunks: DataFrame) -> DataFrame:
    """Per text: its tokens, form, part sizes in characters, and digests of
    the output and of the text restored from it."""
    names = [name for name, _ in _KEY]
    # The chunks of a text share a partition, so only their order changes.
    return chunks.mapInArrow(
        lambda b: _batches(_read_output(b), _READ), _ddl(_READ)
    ).sortWithinPartitions(*names, "at").mapInArrow(
        lambda b: _batches(_read_restored(b), _DIGESTS), _ddl(_DIGESTS))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document is rearranged, with a proof that it reads back."""
    return digests_of(output_chunks(read_table(spark, root, "documents")))
