import re
from collections import Counter

from waitline.llm import host_rules


def counts(text):
    """The same counts, a word and a line at a time."""
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(grams)
    repeated = {i + j for i, g in enumerate(grams) if often[g] > 1
                for j in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


ODD = [None, "", " \n\t", "one", "a b c a b c", "x\n\nx\r\nx\n", "é# <ü>\nü",
       "\n" * 5 + "y\ny", "a\x00b\x85c d\xa0e", "w " * 3000, "|||", "last\n"]


def test_counts_match_plain_python(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = ODD + [r.text for r in docs.collect()]
    rows = spark.createDataFrame(
        [(i, t, None, 1) for i, t in enumerate(texts)],
        "doc_id long, text string, source string, n_words int")
    for r in host_rules.judge_documents(rows).collect():
        assert tuple(r[c] for c in host_rules.COUNTS) == counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50
                                 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


def test_hosts_are_judged_by_their_record(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [("bad", "junk")] * 95 + [("bad", good)] * 5
    rows += [(f"host{i}", good) for i in range(60) for _ in range(20)]
    rows += [("small", "junk"), ("small", good), (None, good), (None, "junk")]
    docs = spark.createDataFrame(
        [(i, h, t) for i, (h, t) in enumerate(rows)],
        "doc_id long, source string, text string")
    kept = {r.doc_id: r.kept for r in
            host_rules.judge_documents(docs).collect()}
    assert len(kept) == len(rows)
    for i, (host, text) in enumerate(rows):
        assert kept[i] == (text == good and host != "bad")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert host_rules.judge_documents(docs).count() == 0
