import re

import pytest

from waitline.llm import decontamination as dc


def words(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)


def brute_force(text, items, width):
    found, hit, ids = words(text), set(), set()
    for key, item in items:
        item = words(item)
        size = min(width, len(item))
        windows = {tuple(item[i:i + size])
                   for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(found)):
            if tuple(found[i:i + size]) in windows:
                hit.update(range(i, i + size))
                ids.add(key)
    return len(found), len(hit), sorted(str(i) for i in ids if i is not None)


ITEMS = [(1, "one two three four five six seven eight nine ten eleven"),
         (2, "Short Item"), (3, None), (4, "..."), (5, "solo"),
         (6, "two three four five six seven eight nine ten eleven twelve"),
         (7, "a b c d e f g h i j"), (7, "a b c d e f g h i j k"),
         (None, "nameless words"), (10, "É été été"), (11, "x " * 30)]
TEXTS = [None, "", "solo", "SOLO,solo short-item", "no match here",
         "zero one two three four five six seven eight nine ten eleven twelve",
         "one two three four five six seven eight nine", "nameless words été",
         "x " * 5000 + "y", "a b c d e f g h i j k l", "É été été", "short"]


@pytest.mark.parametrize("block_bytes", [dc.BLOCK_BYTES, 100])
def test_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(dc, "BLOCK_BYTES", block_bytes)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    docs = spark.createDataFrame(
        [(t, i) for i, t in enumerate(TEXTS)] * 2, "text string, n_hit int")
    rows = dc.find_matches(docs, items).collect()
    assert len(rows) == 2 * len(TEXTS)
    for r in rows:
        want = brute_force(r.text, ITEMS, 10)
        assert (r.found.n_words, r.found.n_hit, sorted(r.found.items)) == (
            want[0], want[1], sorted(set(want[2])))
        assert sum(m.last - m.first for m in r.found.matches) == want[1]
    kept = dc.remove_contaminated(docs, items)
    assert kept.schema == docs.schema
    assert {r.text for r in kept.collect()} == {
        t for t in TEXTS if not brute_force(t, ITEMS, 10)[1]}


def test_report_on_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(
        f"{root}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(
        f"{root}/documents.parquet").collect()}
    rows = dc.contamination_report(spark, root).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n, hit, ids = brute_force(texts[r.doc_id], items, 10)
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(ids))


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    items = spark.createDataFrame([], "item_id int, text string")
    assert dc.find_matches(docs, items).first().found.n_hit == 0
    assert dc.find_matches(docs.limit(0), items).count() == 0
