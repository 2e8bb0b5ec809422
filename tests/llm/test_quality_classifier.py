import zlib

import numpy as np
import pytest

from waitline.llm import quality_classifier as qc


def test_held_out_documents_are_told_apart(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = qc.document_quality(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    found = [r for r in rows.join(labels, "doc_id").collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in found)
    good = np.array([r.score for r in found if r.quality == 1])
    bad = np.array([r.score for r in found if r.quality == 0])
    auc = ((good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2)
    print("AUC", auc, "good kept", (good >= 0.3).mean(),
          "bad rejected", (bad < 0.3).mean(), len(good), len(bad))
    assert auc > 0.95
    assert (good >= qc.THRESHOLD).mean() > 0.98
    assert (bad < qc.THRESHOLD).mean() > 0.8


def test_scores_follow_the_closed_form():
    rng = np.random.default_rng(3)
    means = rng.normal(size=(2, qc.N_FEATURES))
    spread = [np.diag(rng.uniform(0.5, 2, qc.N_FEATURES)) for _ in range(2)]
    x = rng.normal(size=(20, qc.N_FEATURES))
    model = qc.Discriminant(
        means, np.array([np.linalg.inv(np.linalg.cholesky(c)) for c in spread]),
        np.array([-0.5 * np.log(np.linalg.det(c)) for c in spread]))

    def density(row, i):
        away = row - means[i]
        return (np.exp(-0.5 * away @ np.linalg.inv(spread[i]) @ away)
                / np.sqrt(np.linalg.det(spread[i])))

    want = [density(r, 1) / (density(r, 0) + density(r, 1)) for r in x]
    assert model.score(x) == pytest.approx(want)


def test_odd_rows_get_scores(spark):
    rows = [(1, None, 3), (2, "", 3), (None, "a b", 3), (4, "word " * 5000, 3),
            (4, "word " * 5000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(4, 1), (2, None), (None, 0)],
                                   "doc_id long, quality int")
    found = qc.score_documents(docs, labels).collect()
    assert len(found) == 5 and all(r.score == 0.5 for r in found)
    assert qc.keep_good(docs, labels).schema == docs.schema
    assert qc.score_documents(docs.limit(0), labels).count() == 0
