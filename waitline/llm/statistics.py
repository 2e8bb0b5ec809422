"""Counts that describe a text: words, symbols, repetition and letter use."""

from __future__ import annotations

import numpy as np

from waitline.llm import text as tx

SYMBOLS = tx.byte_class(b"#*$%&|<>")
_UPPER = ~tx.byte_class(range(65, 91))
_DIGIT = ~tx.byte_class(range(48, 58))
_PUNCT = ~tx.byte_class(b"!?.,;:'\"()-")
_STRONG = ~tx.byte_class(b"!?")


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flagged places lie in each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def group_sizes(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each item, how many items of its text have the same hash."""
    keys = tx.mix(hashes + (doc.astype(np.uint64) + np.uint64(1))
                  * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    size = np.diff(np.append(new, len(keys)))
    out = np.empty(len(keys), np.int64)
    out[order] = np.repeat(size, size)
    return out


def _surplus(sizes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Per text, the items that equal an earlier one."""
    distinct = np.bincount(doc, 1 / sizes, n) if len(doc) else np.zeros(n)
    return (np.bincount(doc, minlength=n) - np.rint(distinct)).astype(np.int64)


def document_statistics(texts: tx.Texts) -> dict[str, np.ndarray]:
    """One array per count, with an entry per text; empty texts have zeros."""
    data, offsets = texts
    n = len(texts)
    words = tx.split_words(texts, tx.SPACED)
    in_word = tx.SPACED[data]
    leads = (data & 0xC0) != 0x80

    first, grams = tx.window_hashes(words, 3)
    repeated = first[group_sizes(grams, words.doc[first]) > 1]
    covered = np.zeros(len(words.doc), bool)
    for i in range(3):
        covered[repeated + i] = True

    breaks = np.zeros(len(data) + 1, bool)
    breaks[np.flatnonzero(data == 10) + 1] = True
    breaks[offsets] = True
    begin = np.flatnonzero(breaks[:-1])
    end = np.append(begin[1:], len(data))[:len(begin)]
    end = end - (data[end - 1] == 10) if len(begin) else end
    inked = np.zeros(len(data) + 1, np.int64)
    np.cumsum(in_word, out=inked[1:])
    full = inked[end] > inked[begin]
    begin, end = begin[full], end[full]
    doc = np.searchsorted(offsets, begin, "right") - 1
    lines = group_sizes(tx.byte_range_hashes(data, begin, end), doc)

    return {
        "n_words": np.bincount(words.doc, minlength=n),
        "word_chars": _per_text(in_word & leads, offsets),
        "n_symbols": _per_text(~SYMBOLS[data], offsets),
        "n_dup_lines": _surplus(lines, doc, n),
        "n_repeat_words": np.bincount(words.doc[covered], minlength=n),
        "n_chars": _per_text(leads, offsets),
        "n_lines": np.bincount(doc, minlength=n),
        "n_dup_words": _surplus(group_sizes(words.hashes, words.doc),
                                words.doc, n),
        "n_upper": _per_text(_UPPER[data], offsets),
        "n_digits": _per_text(_DIGIT[data], offsets),
        "n_punctuation": _per_text(_PUNCT[data], offsets),
        "n_exclaimed": _per_text(_STRONG[data], offsets),
    }
