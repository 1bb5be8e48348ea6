"""The quality classifier: held-out accuracy, odd texts and the flat layout of its trees."""

import numpy as np

from millstream.llm.quality import STATISTICS, FlatTrees, document_quality, score_quality, statistics
from millstream.llm.trees import boosted_chance, fit_boosted


def test_held_out_documents_are_judged_right(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    scored = document_quality(spark, medium)
    assert scored.count() == spark.read.parquet(f"{medium}/documents.parquet").count()
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    right = {q: [r.predicted == q for r in rows if r.quality == q] for q in (0, 1)}
    assert len(rows) > 50 and np.mean(right[1]) > 0.97 and np.mean(right[0]) > 0.85


def test_flat_trees_agree_with_single_trees():
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(500, 6))
    trees = fit_boosted(rows, (rows[:, 0] * rows[:, 1] > 0).astype(float), trees=15, depth=3)
    assert np.allclose(FlatTrees(trees, 3).chance(rows), boosted_chance(trees, rows))
    assert FlatTrees(trees, 3).chance(rows[:0]).shape == (0,)


def test_statistics_of_odd_texts():
    for text in ["", " ", "\n\n", "a", "\ud800", "🙂" * 10, "#" * 1_000_000, "w " * 1_000_000]:
        found = statistics(text)
        assert len(found) == len(STATISTICS) and np.isfinite(found).all()


def test_odd_rows_get_a_score(spark):
    docs = [(1, "ab cd ef", 0.1), (1, "ab cd ef", 0.1), (2, None, 0.2), (3, "", 0.3), (None, "x $$$", 0.4), (5, "$$ ## " * 300_000, 0.5)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (5, 0), (9, 1), (None, 1)], "doc_id long, quality int")
    got = score_quality(rows, labels).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 1, 2, 3, 5] and all(0 <= r.score <= 1 for r in got)
    assert [r.score for r in got if r.doc_id == 2] == [r.score for r in got if r.doc_id == 3]
    assert {(r.score, r.predicted) for r in score_quality(rows, labels.limit(0)).collect()} == {(0.5, 0)}
    assert score_quality(rows.limit(0), labels).collect() == []
