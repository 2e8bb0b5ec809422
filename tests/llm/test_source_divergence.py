import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from waitline.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def by_hand(rows, min_docs=3, top_terms=200):
    """Every term of every pair, compared one by one."""
    docs = [(lang or "", source or "", TERM.findall(lowered(text or "")))
            for _, text, lang, source, _ in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        df, counts = Counter(), defaultdict(Counter)
        for _, source, terms in (d for d in docs if d[0] == lang):
            df.update(set(terms))
            counts[source].update(terms)
        kept = [t for t in df if df[t] >= min_docs]
        v = len(kept)

        def shares(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (n + v) for t in kept}
        p = {s: shares(c) for s, c in counts.items()}
        usual = shares(sum(counts.values(), Counter()))

        def add(source, part, values, limit):
            ranked = sorted(values, key=lambda x: (-x[1], x[0].encode()))
            out.update((lang, source, part, item, value, i + 1)
                       for i, (item, value) in enumerate(ranked[:limit]))
        for s in p:
            add(s, "pair", [(o, sum((p[s][t] - q) ** 2 // q
                                    for t, q in p[o].items()))
                            for o in p if o != s], None)
            add(s, "term", [(t, (p[s][t] - usual[t]) ** 2 // usual[t])
                            for t in kept
                            if counts[s][t] and p[s][t] > usual[t]], top_terms)
    return out


def corpus():
    """Made-up texts, with odd rows among them."""
    dice = random.Random(11)
    words = ["Été", "été", "a", "B", "b", "日本", "naïve", "x1y", "don't",
             "\U0001f600", "É"] + [f"{c}{d}" for c in "klmn" for d in "opqrs"]
    rows = [(i, " ".join(dice.choices(words, k=dice.randint(0, 30))),
             dice.choice(["en", "fr", None, "two words"]),
             dice.choice(["s1", "s2", "s3", None, "é", "z"]), "x")
            for i in range(150)]
    return rows + [rows[0]] * 5 + [
        (900, None, "en", "silent", None), (901, "only here", "xx", "s1", None),
        (902, "", "xx", "s2", None), (None, "b " * 500, "en", "s1", None)]


@pytest.mark.parametrize("slice_terms", [10, 1_000_000])
def test_equals_the_plain_definition(spark, monkeypatch, slice_terms):
    monkeypatch.setattr(sd, "SLICE_TERMS", slice_terms)
    rows = corpus()
    got = sd.compare_sources(spark.createDataFrame(rows, SCHEMA),
                             top_terms=7).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == by_hand(rows, top_terms=7)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sd.compare_sources(none).count() == 0
    no_terms = spark.createDataFrame([(1, "1 2", "en", "a", None),
                                      (2, None, "en", "b", None)], SCHEMA)
    assert sorted(map(tuple, sd.compare_sources(no_terms).collect())) == [
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_repeated_terms_are_listed_few_times(spark, monkeypatch):
    cut, held = sd.cut_lineage, {}

    def keep(df, name):
        held[name] = cut(df, name)
        return held[name]
    monkeypatch.setattr(sd, "cut_lineage", keep)
    docs = spark.range(2000).select(
        F.lit("a b c d").alias("text"), F.lit("en").alias("lang"),
        F.concat(F.lit("s"), F.col("id") % 2).alias("source"))
    assert sd.compare_sources(docs).count() == 2
    # The texts have 8000 words.
    assert held["words"].select(F.explode("words")).count() < 1000
