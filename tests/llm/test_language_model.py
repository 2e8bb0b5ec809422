import math
import random
import re
from collections import Counter

import pytest

from waitline.llm import language_model as lm
from waitline.session import cut_lineage

FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def plain_scores(texts, order):
    """The same scores from dictionaries of counts."""
    def count(words):
        return Counter(tuple(words[i:i + n]) for n in range(1, order + 1)
                       for i in range(len(words) - n + 1))

    split = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    counts = [count(words) for words in split]
    corpus = Counter()
    for own in counts:
        corpus.update(own)
    total = sum(map(len, split))
    for words, own in zip(split, counts):
        def others(gram):
            return corpus[gram] - own[gram]

        def value(gram):
            if len(gram) == 1:
                return max(others(gram), 1) / max(total - len(words), 1)
            if others(gram):
                return others(gram) / others(gram[:-1])
            return 0.4 * value(gram[1:])

        yield len(words), sum(
            math.log(value(tuple(words[max(0, i + 1 - order):i + 1])))
            for i in range(len(words)))


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_plain_counts(spark, monkeypatch, order):
    monkeypatch.setattr(lm, "_CHUNK_BYTES", 400)
    monkeypatch.setattr(lm, "_PARTITION_BYTES", 3000)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghé", range(1, 10), k=rng.randint(0, 80)))
             for _ in range(120)] + [None, "", "new", "a b " * 2000, "a b", "a b"]
    docs = spark.createDataFrame(
        [(i, t, "x") for i, t in enumerate(texts)],
        "doc_id long, text string, chunk string")
    found = {r.doc_id: r for r in lm.score_documents(
        docs, order=order).collect()}
    assert len(found) == len(texts)
    for i, (n, score) in enumerate(plain_scores(texts, order)):
        assert found[i].n_words == n
        assert found[i].log_score == pytest.approx(score)
        assert found[i].mean_log_score == (
            pytest.approx(score / n) if n else None)


def test_usual_pairs_in_unusual_order_score_lower(spark):
    texts = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    docs = spark.createDataFrame(list(enumerate(texts)),
                                 "doc_id long, text string")
    found = {r.doc_id: r.log_score for r in lm.score_documents(docs).collect()}
    assert found[4] == pytest.approx(math.log(2 / 12 * 2 / 2 * 0.4 * 2 / 4))


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b")],
                                 "doc_id long, text string")
    assert lm.score_documents(docs).count() == 2
    assert lm.score_documents(docs.limit(0)).count() == 0


def test_disk_holds_n_grams_of_one_length_at_a_time(spark, monkeypatch):
    freed = []

    def cut(df, name):
        freed.append((name, spark.conf.get(FREE, "false")))
        return cut_lineage(df, name)

    monkeypatch.setattr(lm, "cut_lineage", cut)
    before = spark.conf.get(FREE, "false")
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b d")],
                                 "doc_id long, text string")
    assert lm.score_documents(docs, order=3).count() == 2
    assert freed == [("chunks", before), *[("counts", "true")] * 3]
    assert spark.conf.get(FREE, "false") == before
