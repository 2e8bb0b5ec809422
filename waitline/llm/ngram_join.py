"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Shingles are ordered from rare to frequent.  Two similar sets share several
of the first shingles in that order, so only these prefixes are indexed: rare
shingles singly, frequent ones in pairs, for which the prefix is a little
longer.  Each indexed token links its holders to one of them first; pairs
that are still apart afterwards are compared one by one.  Equal sets count as
one node throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline.llm import text as tx
from waitline.llm.components import components
from waitline.llm.keys import plainly_named
from waitline.session import cut_lineage
from waitline.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
# Counters of the frequency table; its size does not depend on the corpus.
_CELL_BITS = 22
_BAND = 1.25
# Text that a task turns into shingles at a time; bounds its memory.
_CHUNK_BYTES = 1 << 20
_SALT_ROWS = 500
# Each set's parity sketch: 64 bits a column, one flipped by every shingle.
_SKETCH = [f"s{i}" for i in range(8)]
# The smallest of a set's index tokens in each of eight classes of tokens.
_LEAST = [f"t{i}" for i in range(8)]


def shingles(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each distinct shingle, ordered by both.

    A text with fewer words has one shingle of all of them.
    """
    words = tx.split_words(tx.Texts(tx.lower_ascii(texts.data),
                                    texts.offsets), tx.SPACED)
    first, hashes = tx.window_hashes(words, SHINGLE_WORDS)
    bounds = np.searchsorted(words.doc, np.arange(len(texts) + 1))
    size = np.diff(bounds)
    short = np.flatnonzero((size > 0) & (size < SHINGLE_WORDS))
    doc = np.concatenate([words.doc[first], short])
    hashes = np.concatenate([hashes, tx.group_hashes(
        words, bounds[short], bounds[short + 1])])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]


def _nodes(doc: np.ndarray, hashes: np.ndarray, n: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Size and content hash of each text's shingle set."""
    size = np.bincount(doc, minlength=n)
    sums = np.zeros(len(doc) + 1, np.uint64)
    np.cumsum(tx.mix(hashes.copy()), out=sums[1:])
    ends = np.cumsum(size)
    return size, tx.signed(tx.mix(sums[ends] - sums[ends - size]
                                  + size.astype(np.uint64)))


def _sketches(doc: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Parity sketch of each set; two differ in at most as many bits as the
    sets differ in shingles."""
    bits = 64 * len(_SKETCH)
    place = doc * bits + (hashes % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(place, minlength=n * bits) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(n, bits), axis=1).view(np.int64)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in tx.text_chunks(batches, "_text", _CHUNK_BYTES):
        doc, hashes = shingles(texts)
        size, node = _nodes(doc, hashes, len(texts))
        sketch = _sketches(doc, hashes, len(texts))
        yield pa.RecordBatch.from_pydict({
            "id": batch.column("id"), "key": batch.column("key"),
            "text_key": batch.column("text_key"),
            "n": pa.array(size, pa.int64()), "node": node} | {
                c: np.ascontiguousarray(x)
                for c, x in zip(_SKETCH, sketch.T)})


def _count_cells(batches: Iterable[pa.RecordBatch]
                 ) -> Iterator[pa.RecordBatch]:
    """One partial frequency table per task, in slices."""
    total = np.zeros(1 << _CELL_BITS, np.int64)
    for _, texts in tx.text_chunks(batches, "_text", _CHUNK_BYTES):
        np.add.at(total, _cells(shingles(texts)[1]), 1)
    for part, counts in enumerate(total.reshape(64, -1)):
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int64()),
            "counts": pa.array([counts.tobytes()], pa.binary())})


def _add_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, raw in zip(*(c.to_pylist() for c in batch.columns)):
            totals[part] = totals.get(part, 0) + np.frombuffer(raw, np.int64)
    yield pa.RecordBatch.from_pydict({
        "part": pa.array(totals, pa.int64()),
        "counts": pa.array([x.tobytes() for x in totals.values()],
                           pa.binary())})


def frequency_table(texts: DataFrame) -> np.ndarray:
    """How many shingles of the corpus fall into each of 2 ** 22 cells."""
    rows = texts.select("_text").mapInArrow(
        _count_cells, "part long, counts binary").repartition(
        64, "part").mapInArrow(_add_cells, "part long, counts binary")
    counts = np.zeros((64, (1 << _CELL_BITS) // 64), np.int32)
    for part, raw in rows.collect():
        counts[part] = np.minimum(np.frombuffer(raw, np.int64), 2**31 - 1)
    return counts.ravel()


def _classes(level: np.ndarray) -> np.ndarray:
    """Classes that frequent shingles of sets near one size are dealt to."""
    return np.maximum(_BAND ** level / 10, 1).astype(np.int64)


def signatures(doc: np.ndarray, hashes: np.ndarray, size: np.ndarray,
               counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index tokens of each set: rare shingles and pairs of frequent ones.

    Similar sets of sizes ``n`` and ``m`` share at least 80 % of either, so
    the first ``k`` shingles they share lie within the first ``0.2 n + k`` of
    each.  With ``c`` classes of frequent shingles and ``k = c + 1``, they
    share a rare one or two of one class.  Sizes that can be similar have a
    size level in common, which fixes ``c``.
    """
    often = counts[_cells(hashes)]
    usual = counts.mean()
    frequent = often > usual + 6 * math.sqrt(usual) + 8
    order = np.lexsort((hashes, often, doc))
    doc, hashes, frequent = doc[order], hashes[order], frequent[order]
    begin = np.cumsum(size) - size
    rank = np.arange(len(doc)) - begin[doc]
    n = size[doc]
    base = n - -(-n * SIMILAR_PERCENT // 100)
    low = np.floor(np.log(np.maximum(n, 1)) / math.log(_BAND) + 1e-9)
    linked = n > 3  # smaller sets are similar only if they are equal
    single = linked & ~frequent & (rank <= base + _classes(low + 1))
    docs, tokens = [doc[single]], [tx.mix(hashes[single].copy())]
    for level in (low, low + 1):
        classes = _classes(level)
        at = np.flatnonzero(linked & frequent & (rank <= base + classes))
        own = hashes[at] % classes[at].astype(np.uint64)
        at = at[np.lexsort((hashes[at], own, doc[at]))]
        own = hashes[at] % classes[at].astype(np.uint64)
        salt = tx.mix(level[at].astype(np.uint64) + np.uint64(99))
        for gap in range(1, len(at)):
            same = ((doc[at[gap:]] == doc[at[:-gap]])
                    & (own[gap:] == own[:-gap]))
            if not same.any():
                break
            a, b = at[:-gap][same], at[gap:][same]
            docs.append(doc[a])
            tokens.append(tx.mix(hashes[a] * np.uint64(3) + hashes[b]
                                 + salt[:-gap][same]))
    return np.concatenate(docs), np.concatenate(tokens)


def _index(counts):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in tx.text_chunks(batches, "_text", _CHUNK_BYTES):
            doc, hashes = shingles(texts)
            size, node = _nodes(doc, hashes, len(texts))
            _, chosen = np.unique(node, return_index=True)
            keep = np.isin(np.arange(len(texts)), chosen)
            inside = keep[doc]
            owner, token = signatures(doc[inside], hashes[inside],
                                      np.where(keep, size, 0), counts.value)
            yield pa.RecordBatch.from_pydict({
                "token": tx.signed(token), "node": node[owner],
                "n": pa.array(size[owner], pa.int64())})
    return run


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose token another node has too, with the first such node.

    Reads rows sorted by token and node and holds one row back, so a token
    may have any number of rows.
    """
    held = np.zeros((0, 5), np.int64)  # token, node, n, center, its n
    used = False  # whether the held row already has company
    for batch in batches:
        new = np.stack([c.to_numpy() for c in batch.columns], axis=1)
        rows = np.concatenate([held, np.hstack([new, new[:, 1:3]])])
        if not len(rows):
            continue
        again = np.append(False, (rows[1:, :2] == rows[:-1, :2]).all(axis=1))
        rows = rows[~again]
        same = np.append(False, rows[1:, 0] == rows[:-1, 0])
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(rows))))
        rows[:, 3:] = rows[first, 3:]
        company = same | np.append(same[1:], False)
        company[0] |= used
        held, used = rows[-1:], bool(company[-1])
        yield _shared_batch(rows[:-1][company[:-1]])
    if used:
        yield _shared_batch(held)


def _shared_batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(c)) for c in rows.T],
        names=["token", "node", "n", "center", "center_n"])


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its group's first, which comes before it."""
    center, known = None, None
    for batch, texts in tx.zipped_chunks(batches, "_text", _CHUNK_BYTES):
        doc, hashes = shingles(texts)
        bounds = np.searchsorted(doc, np.arange(len(texts) + 1))
        a, b = (batch.column(c).to_pylist() for c in ("a", "b"))
        links = []
        for i, (left, right) in enumerate(zip(a, b)):
            own = hashes[bounds[i]:bounds[i + 1]]
            if right is None:
                center, known = left, own
                continue
            assert center == left
            at = np.searchsorted(known, own)
            at[at == len(known)] = 0
            common = int((known[at] == own).sum())
            union = len(own) + len(known) - common
            if 100 * common >= SIMILAR_PERCENT * union:
                links.append((left, right))
        yield pa.RecordBatch.from_pydict({
            "a": pa.array([x for x, _ in links], pa.int64()),
            "b": pa.array([x for _, x in links], pa.int64())})


def _similar(pairs: DataFrame, rows: DataFrame, facts: DataFrame
             ) -> DataFrame:
    """Those of the node pairs ``a, b`` whose sets are similar enough.

    ``rows`` holds all texts and ``facts`` their nodes; only texts of the
    pairs' nodes are read as words.  A node with many partners is compared
    with them in several groups.
    """
    pairs = cut_lineage(pairs, "pairs")
    sizes = pairs.groupBy("a").agg(F.count("*").alias("partners"))
    salts = F.floor(F.col("partners") / _SALT_ROWS)
    heads = sizes.select(
        F.col("a").alias("node"), "a", F.lit(None).cast("long").alias("b"),
        F.explode(F.sequence(F.lit(0).cast("long"), salts)).alias("salt"))
    others = pairs.join(sizes, "a").select(
        F.col("b").alias("node"), "a", "b",
        F.pmod(F.xxhash64("b"), salts + 1).alias("salt"))
    # Written first, so that Spark knows its size when it joins the texts.
    places = cut_lineage(heads.union(others), "places")
    needed = cut_lineage(places.select("node").distinct().join(
        facts, "node").groupBy("node").agg(F.min("text_key").alias("text_key")
                                           ), "needed")
    texts = _node_texts(rows, needed)
    return cut_lineage(places.join(texts, "node").repartition("a", "salt")
                       .sortWithinPartitions("a", "salt", "b")
                       .select("a", "b", "_text")
                       .mapInArrow(_verify, "a long, b long"), "similar")


def _close(n: str, m: str) -> Column:
    """Whether sets of these sizes can be similar."""
    return 100 * F.least(n, m) >= SIMILAR_PERCENT * F.greatest(n, m)


def _may_link(n: str, m: str) -> Column:
    """Whether sizes and sketches (``s0..`` and ``s0b..``) allow a link."""
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{c}b")))
                  for c in _SKETCH), F.lit(0))
    return _close(n, m) & (
        (100 + SIMILAR_PERCENT) * differ
        <= (100 - SIMILAR_PERCENT) * (F.col(n) + F.col(m)))


def _at_first_token() -> Column:
    """Whether ``token`` is where a pair of sets that share it is listed.

    Sets with many tokens in common nearly always have the same least token
    in some class, and are listed only there; others at each common token.
    """
    return F.col("token") == F.coalesce(
        *(F.when(F.col(c) == F.col(f"{c}b"), F.col(c)) for c in _LEAST),
        "token")


def _candidates(shared: DataFrame, labels: DataFrame, sketches: DataFrame
                ) -> DataFrame:
    """Node pairs ``a, b`` with a common token in different components.

    Sizes and sketches rule out most pairs before they become rows.
    """
    placed = shared.join(labels, "node", "left").select(
        "token", "node", "n",
        F.coalesce("component", "node").alias("component"))
    # Of tokens that the same nodes hold, one is enough.
    tokens = placed.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("node")).alias("set"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("set2")
    ).where("low != high").groupBy("holders", "set", "set2").agg(
        F.min("token").alias("token")).select("token")
    apart = cut_lineage(placed.join(tokens, "token"), "apart")
    least = apart.groupBy("node").agg(*(
        F.min(F.when(F.pmod("token", F.lit(len(_LEAST))) == i,
                     F.col("token"))).alias(c)
        for i, c in enumerate(_LEAST)))
    left = cut_lineage(apart.join(sketches.join(least, "node"), "node"),
                       "compared")
    right = left.select("token", F.col("node").alias("b"),
                        F.col("n").alias("m"),
                        F.col("component").alias("other"),
                        *(F.col(c).alias(f"{c}b") for c in _SKETCH + _LEAST))
    return left.join(right, "token").where(
        (F.col("node") < F.col("b")) & (F.col("component") != F.col("other"))
        & _at_first_token() & _may_link("n", "m")
    ).select(F.col("node").alias("a"), "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, n_shingles, component_id``.

    Two texts link if their sets of five-word shingles, with A-Z as a-z, have
    a Jaccard similarity of 0.8 or more; ``component_id`` is the smallest
    whole-number id that links reach.  A text with one to four words is one
    shingle.  Null texts and texts without words have none and link with
    nothing.  Rows without an id take part but name no component unless it
    has no other id; repeated rows get a row each.
    """
    joined = _grouped(docs.select(F.col(id_col).cast("long").alias("id"),
                                  F.lit(0).cast("long").alias("key"),
                                  F.col(text_col).alias("_text")))
    smallest = joined.where("n > 0").groupBy("component").agg(
        F.min("id").alias("component_id"))
    return joined.join(smallest, "component", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
        .alias("component_id"))


def _grouped(rows: DataFrame) -> DataFrame:
    """``id, key, n, component`` for each of ``rows`` (``id, key, _text``).

    ``n`` counts the text's shingles.  Linked texts have the same component;
    that of texts without shingles means nothing.
    """
    facts = cut_lineage(rows.withColumn(
        "text_key", F.xxhash64("_text")).mapInArrow(
        _describe, "id long, key long, text_key long, n long, node long, "
        + ", ".join(
            f"{c} long" for c in _SKETCH)), "nodes")
    counts = rows.sparkSession.sparkContext.broadcast(frequency_table(rows))
    shared = cut_lineage(rows.select("_text").mapInArrow(
        _index(counts), "token long, node long, n long").repartition("token")
        .sortWithinPartitions("token", "node").mapInArrow(
        _shared, "token long, node long, n long, center long, "
        "center_n long"), "shared")

    sketches = cut_lineage(facts.select("node", *_SKETCH).dropDuplicates(
        ["node"]), "sketches")
    others = sketches.select(F.col("node").alias("b"),
                             *(F.col(c).alias(f"{c}b") for c in _SKETCH))
    stars = cut_lineage(shared.where(F.col("node") != F.col("center")).where(
        _close("n", "center_n")).select(
        F.col("center").alias("node"), F.col("node").alias("b"),
        F.col("center_n").alias("n"), F.col("n").alias("m")).distinct().join(
        sketches, "node").join(others, "b").where(_may_link("n", "m")).select(
        F.col("node").alias("a"), "b"), "stars")
    links = _similar(stars, rows, facts)
    labels = components(links)

    # What one token still leaves in different components is compared too.
    rest = _candidates(shared, labels, sketches).join(
        stars, ["a", "b"], "left_anti")
    labels = components(links.union(_similar(rest, rows, facts)))

    return cut_lineage(facts.join(labels, "node", "left").select(
        "id", "key", "n", F.coalesce("component", "node").alias("component")),
        "classes")


def _node_texts(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """One compressed text for each of ``nodes`` (``node, text_key``)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in tx.text_chunks(batches, "_text", _CHUNK_BYTES):
            node = _nodes(*shingles(texts), len(texts))[1]
            _, first = np.unique(node, return_index=True)
            yield pa.RecordBatch.from_pydict({
                "node": node[first], "_text": tx.zipped(texts, first)})

    found = rows.join(nodes, F.xxhash64("_text") == F.col("text_key"),
                      "left_semi").select("_text").mapInArrow(
        run, "node long, _text binary")
    return found.join(nodes, "node", "left_semi").dropDuplicates(["node"])


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each component, that with the smallest id.

    A row without an id stays if no row of its component has one.  A row that
    occurs several times stays once.  Rows without words are in no component
    and all stay, apart from such repeats.
    """
    plain, [id_col, text_col] = plainly_named(docs, "doc_id", "text")
    keyed = plain.withColumn("_key", F.xxhash64(*plain.columns))
    rows = _grouped(keyed.select(F.col(id_col).cast("long").alias("id"),
                                 F.col("_key").alias("key"),
                                 F.col(text_col).alias("_text")))
    alone = F.col("n") == 0
    first = rows.groupBy(alone, F.when(alone, F.col("key")).otherwise(
        F.col("component"))).agg(F.min(F.struct(
            F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first"))
    # Repeats collapse before the shuffle, so that many of one row are no load.
    return keyed.dropDuplicates(["_key"]).join(
        first.select(F.col("first.key").alias("_key")), "_key", "left_semi"
    ).select(plain.columns).toDF(*docs.columns)


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates(read_table(spark, root, "documents"))
