"""Short fingerprints that tell how alike two texts are.

One-permutation MinHash: each five-word shingle is hashed once and falls into
one of ``BINS`` bins, which keeps its least hash.  Every empty bin tries the
others in a random order of its own and copies the first full one, so similar
texts copy alike.  The fingerprint keeps the low bits of each bin, and
``likeness`` corrects for bins that agree by chance.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitline.functions.barrier import once
from waitline.sources.tables import read_table

SHINGLE_WORDS = 5
_SPACE = r"[\x20\x09-\x0D]+"
_BIN_BITS = 7
BINS = 1 << _BIN_BITS

# Rows whose texts are brought together to find each one's successor, on
# average, and the most such blocks, whose borders every task holds.
BLOCK_ROWS = 1000
MAX_BLOCKS = 1 << 16
_SAMPLED_PER_BLOCK = 32


def _bin(hash: Column) -> Column:
    return F.shiftright(hash, 64 - _BIN_BITS)


def _last_of_bin() -> list[int]:
    """The greatest hash of each bin, which stands for an empty one."""
    width = 1 << (64 - _BIN_BITS)
    return [b * width + width - 1 for b in range(-BINS // 2, BINS // 2)]


def _copy_ranks() -> list[list[int]]:
    """For each bin, when it tries each other: attempt times BINS, plus bin."""
    dice = random.Random(13)
    return [[attempt * BINS + b for b, attempt in enumerate(
        dice.sample(range(BINS), BINS))] for _ in range(BINS)]


def _constant(values: list, kind: str) -> Column:
    """A nested list as one literal, however many values it has."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def with_fingerprint(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column as hexadecimal text.

    Words are runs of anything but ASCII white space, in lower case.  A text
    with one to four words has one shingle; one without words, like a null,
    has an empty fingerprint.
    """
    kept = rows.columns
    words = F.array_remove(F.split(F.lower(text_col), _SPACE), "")
    step = rows.select(*kept, once(F.transform(
        words, lambda w: F.xxhash64(w))
        .alias("_words")))
    starts = F.sequence(F.lit(1), F.greatest(
        F.size("_words") - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = F.transform(starts, lambda i: F.xxhash64(
        F.slice("_words", i, SHINGLE_WORDS)))
    ends = _constant(_last_of_bin(), "array<bigint>")
    step = step.select(*kept, once(F.when(
        F.size("_words") > 0, F.sort_array(F.concat(shingles, ends)))
        .alias("_sorted")))
    # Sorted, the first hash of each bin is its least.
    step = step.select(*kept, once(F.filter("_sorted", lambda x, i: (i == 0) | (
        _bin(x) != _bin(F.get("_sorted", i - 1)))).alias("_bins")))

    low = (1 << (64 - _BIN_BITS)) - 1

    def is_full(hash: Column) -> Column:
        return hash.bitwiseAND(low) != low
    full = F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)),
                    lambda b: is_full(F.get("_bins", b)))
    step = step.select(*kept, "_bins", once(full.alias("_full")))

    ranks = _constant(_copy_ranks(), "array<array<int>>")

    def source(b: Column) -> Column:
        """The full bin that the empty bin ``b`` tries first."""
        return F.array_min(F.transform("_full", lambda j: F.get(F.get(
            ranks, b), j))).bitwiseAND(BINS - 1)

    digits = _constant([f"{i:02x}" for i in range(256)], "array<string>")
    # Hashed with the bin, so that bins with one value agree by chance alone.
    dense = F.transform("_bins", lambda x, b: F.get(digits, F.xxhash64(
        b, F.when(is_full(x), x).otherwise(F.get("_bins", source(b)))
    ).bitwiseAND(255).cast("int")))
    return step.select(*kept, once(F.coalesce(
        F.array_join(dense, ""), F.lit("")).alias(name)))


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard similarity of the shingles behind two fingerprints,
    from 0 to 1.  Two texts without words are alike, one is like no other."""
    def digits(name: str, i: Column) -> Column:
        return F.substr(F.col(name), i * 2 + 1, F.lit(2))
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0),
        lambda n, i: n + (digits(a, i) == digits(b, i)).cast("int"))
    chance = 1 / 256
    return F.when(F.col(a) == F.col(b), 1.0).when(
        (F.col(a) == "") | (F.col(b) == ""), 0.0).otherwise(
        F.greatest((same / BINS - chance) / (1 - chance), F.lit(0.0)))


def in_blocks(rows: DataFrame) -> DataFrame:
    """Deal rows to blocks of neighbouring ``doc_id``s: adds ``block, guest``.

    The first row of each block, by falling id, also visits the block before
    it, where it is a guest.  Each row thus meets its successor, though no
    task sees more than its blocks.  Only ids are read to set this up.
    """
    key = F.col("doc_id")
    n = rows.count()
    blocks = min(1 + n // BLOCK_ROWS, MAX_BLOCKS)
    # Ids that stand for all when borders are set; no row depends on them.
    every = 1 + n // (blocks * _SAMPLED_PER_BLOCK)
    some = sorted(r.doc_id for r in rows.where(key.isNotNull() & (
        F.pmod(F.xxhash64(key), F.lit(every)) == 0)).select(
        "doc_id").distinct().collect())[::_SAMPLED_PER_BLOCK]

    # Binary search for the number of borders that are not above the id.
    borders = _constant(some, "array<bigint>")
    steps = [1 << i for i in range(len(some).bit_length())][::-1]
    block = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, s:
                        F.when(F.get(borders, at + s - 1) <= key, at + s)
                        .otherwise(at)) if some else F.lit(0)
    found = sorted((r.block, r.first) for r in rows.select(
        "doc_id", block.alias("block")).groupBy("block").agg(
        F.max("doc_id").alias("first")).collect())
    first, above = ([None] * (len(some) + 1) for _ in range(2))
    for (b, doc_id), (up, _) in zip(found, found[1:] + found[:1]):
        first[b], above[b] = doc_id, up

    dealt = rows.select("*", once(block.alias("_own")))
    stay = F.struct(F.col("_own").alias("block"), F.lit(False).alias("guest"))
    visit = F.struct(F.get(_constant(above, "array<int>"), F.col("_own"))
                     .alias("block"), F.lit(True).alias("guest"))
    leads = key.eqNullSafe(F.get(_constant(first, "array<bigint>"),
                                 F.col("_own")))
    return dealt.select(*rows.columns, F.inline(F.when(
        leads, F.array(stay, visit)).otherwise(F.array(stay))))


def with_successor(dealt: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` to the rows of ``in_blocks``: the value of the
    row with the next smaller ``doc_id``; after the last comes the first.

    Null ids come last; rows with equal ids follow each other by ``columns``.
    """
    order = Window.partitionBy("block").orderBy(
        "guest", F.desc_nulls_last("doc_id"), *columns)
    return dealt.select(
        "*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)
    ).where(~F.col("guest")).drop("block", "guest")


def compare_edited(docs: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Fingerprint each text and the text after an edit that changes half.

    The edit puts the start of the next document, by falling id, in place of
    the text's second half.  Per row: ``doc_id``, ``n_chars``, the edited
    text's digest, both fingerprints, and how alike the text is to its edited
    form (``near_edited``) and to the next document (``near_next``).  Null
    texts are empty; repeated rows get a row each; ids are whole numbers and
    may be null; other columns are ignored.
    """
    rows = with_fingerprint(in_blocks(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))),
        "text", "fingerprint")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = with_successor(rows, ["text", "fingerprint"]).select(
        "doc_id", "fingerprint", "next_fingerprint",
        F.length("text").cast("long").alias("n_chars"), once(F.concat(
            F.substr("text", F.lit(1), F.length("text") - half),
            F.substr("next_text", F.lit(1), half)).alias("edited")))
    both = with_fingerprint(edited, "edited", "edited_fingerprint")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """All documents' fingerprints, tried on an edit of each."""
    return compare_edited(read_table(spark, root, "documents"))
