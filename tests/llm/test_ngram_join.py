import random
import re

import numpy as np
import pytest

from waitline.llm import ngram_join


def shingles(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    """Component of each row by comparing all pairs."""
    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = {}
    for i, (key, _) in enumerate(rows):
        ids.setdefault(find(i), []).append(key)
    return [(key, len(s), min(ids[find(i)]))
            for i, ((key, _), s) in enumerate(zip(rows, sets))]


def corpus():
    """Chains of ever more edited copies, around the similarity limit."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    common = [word() for _ in range(60)]
    texts = []
    for size in (6, 8, 12, 20, 40, 90, 200, 700):
        for _ in range(6):
            words = [word() for _ in range(size)]
            for _ in range(12):
                texts.append(" ".join(words))
                for _ in range(max(1, size // 60)):
                    words[rng.randrange(len(words))] = word()
        texts += [" ".join(common + [word() for _ in range(rng.randint(1, 25))])
                  for _ in range(12)]
    texts += ["", None, " \n", "one", "ONE", "a b c d", "a b c d e", texts[0]]
    rows = list(enumerate(texts, 5))
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("all_frequent", [False, True])
def test_components_match_brute_force(spark, monkeypatch, all_frequent):
    if all_frequent:
        plain = ngram_join.frequency_table
        monkeypatch.setattr(ngram_join, "frequency_table",
                            lambda rows: _raised(plain(rows)))
    monkeypatch.setattr(ngram_join, "_SALT_ROWS", 5)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows],
                                 "doc_id long, text string, node int")
    found = sorted(tuple(r) for r in
                   ngram_join.near_duplicates(docs).collect())
    assert found == sorted(brute_force(rows))


def _raised(counts):
    """A table in which every shingle that occurs is frequent."""
    return np.where(counts > 0, counts + 10**6, 0)


def test_keeps_one_row_per_component(spark):
    rows = corpus()[:200]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows],
                                 "doc_id long, text string, n int")
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(
        i for i, _, c in brute_force(rows) if i == c)


def test_keeps_repeated_rows_once(spark):
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "x"), (3, "", "x"),
            (4, "g h", "x"), (4, "g h", "y"), (5, None, "x")]
    docs = spark.createDataFrame(rows * 3,
                                 "doc_id long, text string, source string")
    kept = ngram_join.keep_one_of_each(docs).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 4, 5]


def test_keeps_rows_without_id(spark):
    docs = spark.createDataFrame(
        [(None, "a b"), (3, "A b"), (None, "c d"), (None, "C d"), (None, "e"),
         (None, None), (7, "f")], "doc_id long, text string")
    kept = [(r.doc_id, r.text and r.text.lower())
            for r in ngram_join.keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == sorted(
        [(3, "a b"), (None, "c d"), (None, "e"), (None, None), (7, "f")],
        key=str)


def test_nulls_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "A b")],
                                 "doc_id long, text string")
    assert {r.component_id for r in
            ngram_join.near_duplicates(docs).collect()} == {3}
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0
