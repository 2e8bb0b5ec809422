"""How far the wording of each source departs from other sources.

Texts of a language become exact sparse vectors of term counts, which are
summed per source.  A source is then compared with every other source of its
language and, term by term, with the language as a whole.  Shares of terms are
whole billionths, so every figure is exact and does not depend on the order of
summation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waitline.llm import text as tx
from waitline.session import cut_lineage, scratch_path, shuffles_freed
from waitline.sources.tables import read_table

# Terms are runs of letters; every character beyond ASCII counts as one.  This
# byte table lower-cases A-Z and turns what is no letter into blanks.
_FOLD = bytes(b if b > 127 or chr(b).isalpha() else 32
              for b in bytes(range(256)).lower())
BILLION = 1_000_000_000
MAX_INT = 2**31 - 1
# Terms that the driver and every task hold at a time, as a vocabulary.
SLICE_TERMS = 2_000_000
# One term in so many is counted to learn how large the vocabulary is.
_ESTIMATE_BY = 64
# Bytes of text that are bundled together, and terms in one list of a bundle.
_BUNDLE_BYTES = 16 << 20
_LIST_TERMS = 1000

GROUP = ["lang", "source"]
_LISTS = pa.schema([("lang", pa.string()), ("source", pa.string()),
                    ("weight", pa.int64()), ("seen", pa.list_(pa.string())),
                    ("words", pa.list_(pa.string()))])


def _summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The different keys, ascending, and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return [keys[first], *(np.add.reduceat(v[order], first) for v in values)]


def _bundle(part: pa.RecordBatch, texts: tx.Texts, min_docs: int
            ) -> Iterator[pa.RecordBatch]:
    folded = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(texts.offsets.astype(np.int32)),
        pa.py_buffer(texts.data.tobytes().translate(_FOLD)))
    split = pc.ascii_split_whitespace(folded)
    found = split.flatten().dictionary_encode()
    terms, v = found.dictionary, len(found.dictionary)
    # A key is a text, or a group of texts, times v plus the term's number.
    keys = pc.list_parent_indices(split).to_numpy() * v
    keys += found.indices.to_numpy()
    # Blanks at the ends of a text leave empty terms.
    empty = terms.index("").as_py()
    if empty >= 0:
        keys = keys[keys % v != empty]
    if not len(keys):
        return
    langs, sources = (part.column(c).dictionary_encode() for c in GROUP)
    n = len(sources.dictionary)
    group = langs.indices.to_numpy().astype(np.int64) * n
    group += sources.indices.to_numpy()

    def lists(keys: np.ndarray, weight: int | None) -> pa.RecordBatch:
        of, term = np.divmod(keys, v)
        first = np.flatnonzero((np.diff(of, prepend=-1) != 0)
                               | (np.arange(len(of)) % _LIST_TERMS == 0))
        lang = langs.dictionary.take(pa.array(of // n))
        words = pa.ListArray.from_arrays(
            pa.array(np.append(first, len(of)), pa.int32()),
            pc.binary_join_element_wise(lang, terms.take(pa.array(term)), " "))
        none = pa.nulls(len(first), words.type)
        return pa.RecordBatch.from_arrays([
            lang.take(pa.array(first)),
            sources.dictionary.take(pa.array(of[first] % n)),
            pa.array([weight] * len(first), pa.int64()),
            *((words, none) if weight is None else (none, words))],
            schema=_LISTS)

    keys, count = np.unique(keys, return_counts=True)
    text, term = np.divmod(keys, v)
    keys, count, docs = _summed(group[text] * v + term, count,
                                np.ones_like(count))
    for bit in range(int(count.max()).bit_length()):
        chosen = keys[count >> bit & 1 == 1]
        if len(chosen):
            yield lists(chosen, 1 << bit)
    keys, docs = _summed(keys // (n * v) * (n * v) + keys % v, docs)
    for least in range(1, min(min_docs, int(docs.max())) + 1):
        yield lists(keys[docs >= least], None)


def _bundles(docs: DataFrame, min_docs: int) -> DataFrame:
    """Texts as lists of different terms: ``lang, source, weight, seen, words``.

    Terms stand behind their language and a blank, so that one vocabulary
    keeps the languages apart.  Some megabytes of texts are taken together:

    * ``words`` are terms of one source, each of which counts ``weight``
      times.  Weights are powers of two; a term that occurs five times is in
      a list of weight 4 and in one of weight 1.
    * ``seen`` has a language's terms once for each text that has them, up to
      ``min_docs`` times, each time in another list.  So a term is in
      ``min_docs`` lists if, and only if, it is in as many texts.

    A row has one of the two; the other is null.  Texts are first dealt out by
    their source, as those of one source share more terms.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in tx.text_chunks(batches, "text", _BUNDLE_BYTES):
            yield from _bundle(part, texts, min_docs)
    # The row number spreads a large source over several tasks.
    return docs.select(
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in GROUP), "text",
        F.monotonically_increasing_id().alias("row")).repartitionByRange(
        *GROUP, "row").select(*GROUP, "text").mapInArrow(
        run, "lang string, source string, weight long, seen array<string>, "
             "words array<string>")


def _slice_counts(bundles: DataFrame, min_docs: int
                  ) -> tuple[DataFrame, DataFrame]:
    """``lang, source, index, count`` of the terms in ``min_docs`` texts, and
    their text: ``index, item``."""
    path = scratch_path(bundles.sparkSession, "vocabulary")
    model = CountVectorizer(inputCol="seen", outputCol="vector",
                            minDF=min_docs, vocabSize=MAX_INT).fit(
        bundles.select("seen").where(F.col("seen").isNotNull()))
    # Read back as a table, so that the terms need not pass through Python.
    model.write().save(path)
    terms = bundles.sparkSession.read.parquet(f"{path}/data").select(
        F.posexplode("vocabulary").alias("index", "word")).select(
        "index", F.substring_index("word", " ", -1).alias("item"))
    # A list has no term twice, so all values of its vector are 1.
    sums = model.setInputCol("words").transform(
        bundles.select(*GROUP, "weight", "words").where(
            F.col("words").isNotNull())).select(
        *GROUP, "weight",
        F.explode(F.unwrap_udt("vector")["indices"]).alias("index")
    ).groupBy(*GROUP, "index").agg(F.sum("weight").alias("count"))
    return sums, terms


def term_counts(docs: DataFrame, min_docs: int = 3
                ) -> tuple[DataFrame, DataFrame]:
    """How often each source uses each term that at least ``min_docs`` texts
    of its language have: ``lang, source, term, count``, without zeros.

    ``term`` is a number, which no two languages share; the second table has
    its text: ``term, item``.  A vocabulary larger than ``SLICE_TERMS`` is
    counted in slices by a hash of the terms, so memory does not grow with it.
    """
    with shuffles_freed(docs.sparkSession):
        bundles = cut_lineage(_bundles(docs, min_docs), "words")
    some = bundles.select(F.explode("seen").alias("word")).where(
        F.pmod(F.xxhash64("word"), F.lit(_ESTIMATE_BY)) == 0)
    often = some.groupBy("word").count().where(F.col("count") >= min_docs)
    slices = 1 + _ESTIMATE_BY * often.count() // SLICE_TERMS
    found = None
    for i in range(slices):
        part = bundles if slices == 1 else bundles.withColumns({
            c: F.filter(c, lambda w: F.pmod(F.xxhash64(w), F.lit(slices)) == i)
            for c in ("seen", "words")})
        counts, terms = _slice_counts(part, min_docs)
        term = (F.col("index") + F.lit(i << 31).cast("long")).alias("term")
        new = (cut_lineage(counts.select(*GROUP, term, "count"), "term-counts"),
               terms.select(term, "item"))
        found = new if found is None else tuple(
            a.union(b) for a, b in zip(found, new))
    return found


def _share(count: Column) -> Column:
    """Billionths of a group's ``total`` words, each term counted once more
    than it occurs; never zero."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(BILLION)
    whole = F.call_function("div", scaled, F.col("total") + F.col("terms"))
    return 1 + whole


def _departure(p: str | Column, q: str | Column) -> Column:
    p, q = (F.col(c) if isinstance(c, str) else c for c in (p, q))
    return F.call_function("div", (p - q) * (p - q), q)


def _with_shares(counts: DataFrame, groups: DataFrame, by: list[str]
                 ) -> tuple[DataFrame, DataFrame]:
    """``groups`` with ``total``, ``terms`` (the language's) and ``none``, the
    share of an absent term; and ``counts`` with each term's ``share``."""
    totals = counts.groupBy(*by).agg(F.sum("count").alias("total"))
    known = cut_lineage(groups.join(totals, by, "left").withColumn(
        "total", F.coalesce("total", F.lit(0))).select(
        "*", F.when(F.col("terms") > 0, _share(F.lit(0))).alias("none")),
        "groups")
    shares = counts.join(known.select(*by, "total", "terms"), by).select(
        *by, "term", _share(F.col("count")).alias("share"))
    return known, shares


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for all pairs of a language's sources.

    Only terms that both sources use are compared one by one.  Those that one
    or neither uses depend on that one's shares alone, of which there are few
    different ones, so they are weighed by their number.
    """
    other = groups.select("lang", F.col("source").alias("item"),
                          F.col("none").alias("other_none"))
    pairs = groups.select("lang", "source", "terms", "none").join(
        other, "lang").where(F.col("source") != F.col("item"))
    spread = cut_lineage(shares.groupBy(*GROUP, "share").agg(
        F.count("*").alias("n")), "spread")
    key = ["lang", "source", "item"]
    n = F.col("n")
    # Each term of a source, as if the other source had none.
    own = pairs.join(spread, GROUP).select(*key, n.alias("used"), (
        n * _departure("share", "other_none")).alias("value"))
    others = pairs.join(spread.withColumnRenamed("source", "item"),
                        ["lang", "item"]).select(*key, n.alias("used"), (
                            n * _departure("none", "share")).alias("value"))
    # What that gets wrong for terms that both have.
    left = shares.join(groups.select(*GROUP, "none"), GROUP)
    right = left.select("term", F.col("source").alias("item"),
                        F.col("share").alias("other"),
                        F.col("none").alias("other_none"))
    def gap(p: str, p_none: str, q: str, q_none: str) -> Column:
        return F.sum(_departure(p, q) - _departure(p, q_none)
                     - _departure(p_none, q))
    both = cut_lineage(left.join(right, "term").where(
        F.col("source") < F.col("item")).groupBy(*key).agg(
        (-F.count("*")).alias("used"),
        gap("share", "none", "other", "other_none").alias("there"),
        gap("other", "other_none", "share", "none").alias("back")), "shared")
    shared = both.select(*key, "used", F.col("there").alias("value")).union(
        both.select("lang", "item", "source", "used", "back"))
    sums = own.union(others).union(shared).groupBy(*key).agg(
        F.sum("used").alias("used"), F.sum("value").alias("value"))
    unused = F.col("terms") - F.coalesce("used", F.lit(0))
    return pairs.join(sums, key, "left").select(*key, F.coalesce(
        F.coalesce("value", F.lit(0))
        + unused * _departure("none", "other_none"), F.lit(0)).alias("value"))


def compare_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200
                    ) -> DataFrame:
    """Departures of each source: ``lang, source, part, item, value, rank``.

    Part ``pair`` compares it with each other source of the language, over
    all terms.  Part ``term`` lists up to ``top_terms`` terms that it uses
    more than the language does.  A departure is ``(p - q)² / q``, rounded
    down per term, for the shares ``p`` of the source and ``q`` of what it is
    compared with.  Ranks count from 1, the greatest value first.

    ``docs`` has ``text, lang, source``; nulls are empty text, and other
    columns are ignored.  Repeated rows count each time.  A source without
    any term is compared too.  ``docs`` is read three times.
    """
    counts, texts = term_counts(docs, min_docs)
    total = cut_lineage(counts.groupBy("lang", "term").agg(
        F.sum("count").alias("count")), "term-totals")
    terms = total.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c)
                           for c in GROUP)).distinct().join(
        terms, "lang", "left").withColumn(
        "terms", F.coalesce("terms", F.lit(0)))
    groups, shares = _with_shares(counts, groups, GROUP)
    shares = cut_lineage(shares, "shares")
    _, usual = _with_shares(total, groups.select("lang", "terms").distinct(),
                            ["lang"])

    pairs = _pairs(groups, shares).withColumn("part", F.lit("pair"))
    often = shares.join(usual.select("term", F.col("share").alias("usual")),
                        "term").where(F.col("share") > F.col("usual")).select(
        *GROUP, "term", _departure("share", "usual").alias("value"))
    # Texts decide between equal values only, so few terms need theirs.
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    top = often.withColumn("rank", F.rank().over(by_value)).where(
        F.col("rank") <= top_terms).join(texts, "term").select(
        *GROUP, "item", "value", F.lit("term").alias("part"))
    order = by_value.orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    ranked = pairs.withColumn("rank", rank).unionByName(
        top.withColumn("rank", rank).where(F.col("rank") <= top_terms))
    return ranked.select(*GROUP, "part", "item", "value", "rank")


def document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ in wording."""
    return compare_sources(read_table(spark, root, "documents"))
