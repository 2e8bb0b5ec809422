import hashlib
import random
import re

from waitline.llm import window_dedup


def brute_force(rows, width):
    """Kept words per row, comparing every window with the first like it."""
    split = [re.findall("[^\x20\x09-\x0d]+", t or "") for _, t in rows]
    first = {}
    for (key, _), words in zip(rows, split):
        for i in range(len(words) - width + 1):
            window, place = tuple(words[i:i + width]), (key or -2**63, i)
            first[window] = min(first.get(window, place), place)
    out = []
    for (key, _), words in zip(rows, split):
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i:i + width])] < (key or -2**63, i):
                gone.update(range(i, i + width))
        out.append([w for i, w in enumerate(words) if i not in gone])
    return split, out


def corpus():
    rng = random.Random(8)
    line = lambda n: [rng.choice("abcdefghij") * rng.randint(1, 3)
                      for _ in range(n)]
    passages = [line(15) for _ in range(5)]
    texts = [" ".join(line(rng.randint(0, 12)) + rng.choice(passages)
                      + line(rng.randint(0, 3)) + rng.choice(passages)
                      + line(3)) for _ in range(80)]
    texts += texts[:4] + ["x " * 200, "x " * 50, "x y " * 40, "", None, "a b"]
    rows = [(i + 1, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows + [rows[0], (3, texts[1]), (None, texts[0])]


def test_removal_matches_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows],
                                 "doc_id long, text string, place int")
    split, kept = brute_force(rows, 12)
    want = sorted(((i, " ".join(k) if len(k) < len(s) else t)
                   for (i, t), s, k in zip(rows, split, kept)), key=str)
    got = window_dedup.remove_seen_windows(docs, width=12)
    assert got.schema == docs.schema
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == want


def test_report_on_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = [(r.doc_id, r.text) for r in
            spark.read.parquet(f"{root}/documents.parquet").collect()]
    found = {r.doc_id: r for r in
             window_dedup.seen_window_report(spark, root).collect()}
    assert len(found) == len(rows)
    for (key, _), words, kept in zip(rows, *brute_force(rows, 20)):
        r = found[key]
        assert (r.n_words, r.n_removed) == (len(words), len(words) - len(kept))
        assert r.kept_sha256 == hashlib.sha256(
            " ".join(kept).encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert window_dedup.remove_seen_windows(docs).count() == 0
