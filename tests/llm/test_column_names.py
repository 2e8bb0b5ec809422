"""Operators that return a table's own columns leave all of them as they were."""

import pytest

from waitline.llm import ngram_join, suffix_dedup, window_dedup

NAMES = ["_text_key", "_text_key2", "_key", "_order", "spans", "key", "id",
         "in0", "a.b"]
PASSAGE = " ".join(f"word{i}" for i in range(60))


@pytest.mark.parametrize("operator", [
    suffix_dedup.remove_repeated, window_dedup.remove_seen_windows,
    ngram_join.keep_one_of_each])
def test_clashing_columns_come_back_unchanged(spark, operator):
    # Documents made up for the test; the first two share a passage.
    texts = [f"one {PASSAGE}", f"{PASSAGE} two and more", "short", None]
    rows = [(*(10 * i + j for j in range(len(NAMES))), i, text)
            for i, text in enumerate(texts)]
    kinds = ", ".join(f"`{name}` long" for name in [*NAMES, "doc_id"])
    docs = spark.createDataFrame(rows, f"{kinds}, text string")
    found = operator(docs)
    assert found.columns == docs.columns
    got = {r[-2]: tuple(r) for r in found.collect()}
    assert len(got) >= 3
    for i, row in got.items():
        assert row[:-1] == rows[i][:-1]
    assert got[2] == rows[2] and got[3] == rows[3]
