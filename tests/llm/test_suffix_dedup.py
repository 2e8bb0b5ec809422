import hashlib
import os
import random

import numpy as np

from waitline.llm import suffix_dedup
from waitline.llm.suffix_array import common_prefixes, suffix_order


def brute_force(texts, width):
    """Kept bytes of each text, by listing every window."""
    seen = {}
    for t in texts:
        for i in range(len(t) - width + 1):
            seen[t[i:i + width]] = seen.get(t[i:i + width], 0) + 1
    out = []
    for t in texts:
        gone = set()
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                gone.update(range(i, i + width))
        out.append(bytes(b for i, b in enumerate(t) if i not in gone))
    return out


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdé ") for _ in range(rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(14)) for _ in range(4)]
    texts = []
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(1, 30)))]
        parts += rng.choices(passages, k=rng.randint(0, 2))
        parts.append(word())
        texts.append(" ".join(parts))
    texts += texts[:5] + ["a" * 300, "a" * 299 + "b", "ab" * 200, "", None,
                          "short", "\0" * 90, passages[0] * 3]
    return texts


def test_suffix_order_and_prefixes_match_sorting():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n, width = rng.integers(1, 120), int(rng.choice([3, 8, 10, 17]))
        data = rng.integers(97, 97 + rng.integers(1, 4), n).astype(np.uint8)
        wanted = rng.random(n) < 0.6
        wanted[max(0, n - width + 1):] = False
        order = suffix_order(data, wanted, width)
        found = [data[i:i + width].tobytes() for i in order]
        assert sorted(order) == list(np.flatnonzero(wanted))
        assert found == sorted(found)
        shared = common_prefixes(data, order, width)
        for i in range(1, len(order)):
            assert shared[i] == len(os.path.commonprefix(found[i - 1:i + 1]))


def check(spark, texts, width):
    rows = [(i if i % 7 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, begin string")
    plain = [(t or "").encode() for t in texts]
    want = sorted(k.decode("utf-8", "ignore") for k in brute_force(plain, width))
    got = suffix_dedup.remove_repeated(docs, width=width)
    assert got.schema == docs.schema
    assert sorted(r.text or "" for r in got.collect()) == want


def test_removal_matches_brute_force(spark):
    check(spark, corpus(), 60)


def test_hot_anchors_are_split_without_changing_the_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "HOT_PLACES", 1)
    check(spark, corpus(), 60)


def test_digest_per_document(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = {r.doc_id: r for r in
            suffix_dedup.repeated_string_report(spark, root).collect()}
    docs = spark.read.parquet(f"{root}/documents.parquet").collect()
    kept = brute_force([d.text.encode() for d in docs], 200)
    assert len(rows) == len(docs)
    for d, k in zip(docs, kept):
        r = rows[d.doc_id]
        assert r.n_bytes == len(d.text.encode())
        assert r.n_removed == r.n_bytes - len(k)
        assert r.kept_sha256 == hashlib.sha256(k).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, spans int")
    assert suffix_dedup.remove_repeated(docs).count() == 0
