"""Vectorised reading, splitting and hashing of texts inside Spark tasks.

Texts are handled as one UTF-8 byte array per chunk with document offsets, so
that NumPy works on millions of bytes at a time.  Chunks hold a few megabytes,
whatever the size of the Arrow batch, which bounds a task's memory; a single
longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

CHUNK_BYTES = 2 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(7).integers(
    1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


class Texts(NamedTuple):
    """Bytes of several texts, one after the other."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def piece(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Words of a chunk in order: hash, byte range and document index."""

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The column's bytes without copying; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary()
    filled = pc.fill_null(column.cast(pa.large_string())
                          if pa.types.is_string(column.type) else column,
                          "" if not pa.types.is_binary(column.type) else b"")
    filled = filled.cast(kind)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset:filled.offset + len(filled) + 1]
    data = (np.frombuffer(data, np.uint8) if data is not None
            else np.zeros(0, np.uint8))
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def text_chunks(batches: Iterable[pa.RecordBatch], text_col: str,
                size: int = CHUNK_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Split batches into row ranges of about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = texts_of(batch.column(text_col))
        first = 0
        while first < len(texts):
            limit = texts.offsets[first] + size
            last = max(first + 1, int(np.searchsorted(
                texts.offsets, limit, "right")) - 1)
            a, b = texts.offsets[first], texts.offsets[last]
            yield (batch.slice(first, last - first),
                   Texts(texts.data[a:b], texts.offsets[first:last + 1] - a))
            first = last


def zipped(texts: Texts, chosen: Iterable[int]) -> pa.Array:
    """Chosen texts, each compressed, for rows that are shuffled."""
    pack = zstandard.ZstdCompressor().compress
    return pa.array([pack(texts.piece(i)) for i in chosen], pa.binary())


def zipped_chunks(batches: Iterable[pa.RecordBatch], text_col: str,
                  size: int = CHUNK_BYTES
                  ) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """As ``text_chunks``, for a column of compressed texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        first, held, found = 0, 0, []
        for i, raw in enumerate(batch.column(text_col), 1):
            found.append(unpack(raw.as_buffer()))
            held += len(found[-1])
            if held >= size or i == batch.num_rows:
                yield (batch.slice(first, i - first),
                       texts_of(pa.array(found, pa.binary())))
                first, held, found = i, 0, []


def byte_class(separators: Iterable[int]) -> np.ndarray:
    """Lookup table that is true for bytes inside words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


# Words are runs of anything but ASCII white space.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
# Words are runs of digits, lower-case letters and non-ASCII characters.
ALNUM = byte_class([*range(0x00, 0x30), *range(0x3A, 0x61),
                    *range(0x7B, 0x80)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash, in place."""
    x ^= x >> np.uint64(32)
    x *= _MIX
    x ^= x >> np.uint64(29)
    x *= _ODD
    x ^= x >> np.uint64(32)
    return x


_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64; short tables are kept."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(n, np.uint64(base), np.uint64)
        have[:1] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


def _range_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray,
                  base: int) -> np.ndarray:
    """Polynomial hash of ``codes[begin:end]`` for many ranges at once."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(base, len(codes)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    out = sums[end] - sums[begin]
    out *= _power(inverse, len(codes) + 1)[begin]
    return mix(out)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(
        np.uint8)


def split_words(texts: Texts, inside: np.ndarray) -> Words:
    """Words of every text; a word never crosses texts."""
    data, offsets = texts
    n = len(data)
    is_word = np.zeros(n + 2, bool)
    is_word[1:-1] = inside[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    begin = np.flatnonzero(is_word[1:] & (cut | ~is_word[:-1]))
    end = np.flatnonzero(is_word[:-1] & (cut | ~is_word[1:]))
    hashes = _range_hashes(_BYTE_CODES[data], begin, end, 0x5851F42D4C957F2D)
    return Words(hashes, begin, end,
                 np.searchsorted(offsets, begin, "right") - 1)


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of each run of ``width`` words of one text."""
    n = len(words.hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.doc[width - 1:] == words.doc[:n])
    return first, _range_hashes(words.hashes, first, first + width,
                                0x2545F4914F6CDD1D)


def group_hashes(words: Words, first: np.ndarray, last: np.ndarray
                 ) -> np.ndarray:
    """Hash of the word sequences ``first:last``, as ``window_hashes``."""
    return _range_hashes(words.hashes, first, last, 0x2545F4914F6CDD1D)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values)
    if n < width:
        return values[:0]
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max,
                     np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])


def runs(keys: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs of equal keys among valid places."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    change = np.flatnonzero((keys[1:] != keys[:-1])
                            | (valid[1:] != valid[:-1])) + 1
    begin = np.concatenate([[0], change])
    end = np.concatenate([change, [len(keys)]])
    keep = valid[begin]
    return begin[keep], end[keep]


def merge_spans(begin: np.ndarray, end: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """Union of half-open spans, touching ones joined."""
    if not len(begin):
        return begin, end
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], begin[1:] > reach[:-1]])
    last = np.concatenate([new[1:], [True]])
    return begin[new], reach[last]


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)


def byte_range_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray
                      ) -> np.ndarray:
    """Content hashes of many byte ranges."""
    return _range_hashes(_BYTE_CODES[data], begin, end, 0x369DEA0F31A53F85)


def gather(data: np.ndarray, begin: np.ndarray, end: np.ndarray
           ) -> pa.Array:
    """The byte ranges of ``data`` as an Arrow binary column."""
    length = end - begin
    offsets = np.zeros(len(begin) + 1, np.int64)
    np.cumsum(length, out=offsets[1:])
    index = (np.arange(offsets[-1])
             + np.repeat(begin - offsets[:-1], length))
    return pa.Array.from_buffers(
        pa.large_binary(), len(begin),
        [None, pa.py_buffer(offsets), pa.py_buffer(data[index])]
    ).cast(pa.binary())


def whole_groups(batches: Iterable[pa.RecordBatch], key: str,
                 min_bytes: int = CHUNK_BYTES) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that never split a key's rows."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        step = max(1, batch.num_rows * min_bytes // max(1, batch.nbytes))
        for i in range(0, batch.num_rows, step):
            part = batch.slice(i, step)
            held.append(part)
            size += part.nbytes
            if size < min_bytes:
                continue
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            change = np.flatnonzero(keys[1:] != keys[:-1])
            if len(change):
                cut = int(change[-1]) + 1
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held)


def list_column(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """An Arrow list column whose rows take ``counts`` values each."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), values)
