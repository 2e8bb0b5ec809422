import hashlib
import random
import re
from statistics import mean

import pytest

from waitline.llm import fingerprints as fp


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))
            if words}


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def successors(rows):
    """Each row with the one after it by falling id, null ids last."""
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    return list(zip(order, order[1:] + order[:1]))


def corpus():
    """Made-up texts of many lengths, some of them near copies."""
    dice = random.Random(5)
    rows = []
    for i in range(300):
        words = [f"w{dice.randrange(3000)}"
                 for _ in range(dice.choice([1, 3, 5, 8, 40, 150, 600]))]
        if i % 3 == 1 and len(words) > 1:
            words = rows[-1][1].split()
            words[dice.randrange(len(words))] = "Changed"
        rows.append((i * 7 - 90, " ".join(words)))
    return rows + [(5000, ""), (5001, " \n"), (5002, "日本 é"),
                   (2**62, "far away"), (-2**62, "one two three")]


@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_edits_and_likeness(spark, monkeypatch, block_rows):
    monkeypatch.setattr(fp, "BLOCK_ROWS", block_rows)
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows],
                                 "doc_id long, text string, block string")
    got = {r.doc_id: r for r in fp.compare_edited(docs).collect()}
    assert len(got) == len(rows)
    errors = []
    for (doc_id, text), (_, after) in successors(rows):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [abs(row.near_edited - jaccard(text, edited)),
                   abs(row.near_next - jaccard(text, after))]
    # With 128 bins the standard error is at most 0.045.
    assert max(errors) < 0.2 and mean(errors) < 0.02


def test_equal_texts_and_odd_rows(spark):
    rows = [(1, "same text as the other"), (2, "same text as the other"),
            (2, None), (2, None), (None, "a b"), (None, None)]
    got = fp.compare_edited(spark.createDataFrame(
        rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [
        (0, 0), (0, 3), (1, 22), (2, 0), (2, 0), (2, 22)]
    assert len({r.fingerprint for r in got if r.n_chars == 22}) == 1
    assert {r.fingerprint for r in got if not r.n_chars} == {""}
    assert all(0 <= x <= 1 for r in got for x in (r.near_edited, r.near_next))


def test_single_row_and_empty_table(spark):
    one = spark.createDataFrame([(3, "a b c d")], "doc_id long, text string")
    row = fp.compare_edited(one).first()
    assert row.near_next == 1.0
    assert fp.compare_edited(one.limit(0)).count() == 0


def test_plan_runs_without_python(spark, data_dir):
    rows = fp.document_fingerprints(spark, f"{data_dir}/sf0.001")
    plan = rows._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert rows.count() == 200
