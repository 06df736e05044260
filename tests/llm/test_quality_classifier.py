"""The quality score by its accuracy on documents that it has not seen."""

from __future__ import annotations

import os
import zlib

import numpy as np

from auditlake.llm.quality_classifier import document_quality_scores, pooled, quality_scores


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_quality_scores(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    unseen = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    by_label = [np.mean([p == y for y, p in unseen if y == k]) for k in (0, 1)]
    assert min(by_label) > 0.93, by_label


def test_pooled_curve_rises():
    x, y = pooled(np.arange(5.0), np.array([1.0, 0, 3, 2, 4]), np.array([4.0, 4, 4, 4, 4]))
    assert (np.diff(y) >= 0).all() and (np.diff(x) >= 0).all()
    assert y[0] == y[1] == 1.5 / 9


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (None, "a b", 1), (3, "a" * 100_000, 0), (3, "a", 0)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, None), (2, 7)], "doc_id long, quality int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == 5 and {r.score for r in got} == {0.5}
    assert quality_scores(docs.limit(0), labels).collect() == []
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality_scores(docs, labels).collect()}
    assert got[1] == got[2]
