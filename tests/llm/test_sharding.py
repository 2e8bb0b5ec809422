import zlib
from collections import Counter

import pytest

from waitline.llm import numbering, sharding


def test_slots_shares_and_growth(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BLOCK_ROWS", 50)
    data = [(i, None if i % 9 == 0 else "é" * (i % 5), 1) for i in range(3000)]
    data += [(7, "again", 1)] * 40 + [(None, "x", 1)] * 3
    docs = spark.createDataFrame(data, "doc_id long, text string, shard int")
    rows = sharding.assign_shards(docs, [1, 1, 2]).collect()
    assert len(rows) == len(data)
    want = Counter((i, len((t or "").encode()) + 1,
                    zlib.crc32((t or "").encode())) for i, t, _ in data)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    count = Counter(r.shard for r in rows)
    for shard, n in count.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert count[2] / len(rows) == pytest.approx(0.5, abs=0.05)
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert moved and {r.grown_shard for r in moved} == {3}
    assert len(moved) / len(rows) == pytest.approx(0.25, abs=0.05)
    assert len({(r.doc_id, r.shard) for r in rows}) == 3001


def test_plan_runs_without_python(spark, data_dir):
    rows = sharding.document_shards(spark, f"{data_dir}/sf0.001")
    assert "Python" not in rows._jdf.queryExecution().toString()
    assert rows.count() == 200


def test_empty_table_and_bad_weights(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign_shards(docs, [1.0]).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(docs, [1.0, 0.0])
