"""Vector operators against comparisons of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millstream.llm.near_vectors import TABLES, cells, near_vectors, nearest_lattice_point
from millstream.llm.neighbours import nearest


def test_lattice_points_are_nearest():
    x = np.random.default_rng(0).normal(0, 2, (500, 8))
    found = nearest_lattice_point(x)
    assert ((found % 2).min(axis=1) == (found % 2).max(axis=1)).all() and (found.sum(axis=1) % 4 == 0).all()
    distance = ((x - found / 2) ** 2).sum(axis=1)
    assert distance.max() <= 1 + 1e-9  # the covering radius of the lattice
    roots = [r for r in np.array(np.meshgrid(*[[-2, 0, 2]] * 8)).reshape(8, -1).T if (r**2).sum() == 8]
    roots += [r for r in np.array(np.meshgrid(*[[-1, 1]] * 8)).reshape(8, -1).T if r.sum() % 4 == 0]
    assert len(roots) == 240
    assert all((((x - (found + r) / 2) ** 2).sum(axis=1) >= distance - 1e-9).all() for r in roots)


@pytest.mark.parametrize("size", [8, 64, 128, 768])
def test_close_pairs_meet_at_any_width(size):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 1000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.951 * a + (1 - 0.951**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = np.zeros(len(a), dtype=bool)
    for table in range(TABLES):
        for x in cells(a, table):
            for y in cells(b, table):
                met |= x == y
    assert met.mean() >= 0.99


def made_up_vectors():
    """Vectors invented for the test: groups at various distances, copies and unusable rows."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 64))
    rows = [b + rng.normal(0, 0.12, 64) for b in base for _ in range(5)] + [base[0]] * 7 + [base[1] * 3]
    rows = [[float(x) for x in r] for r in rows]
    odd = [None, [0.0] * 64, [float("nan")] + [1.0] * 63, [None] + [1.0] * 63, [], [float("inf")] * 64]
    return rows, odd


@pytest.fixture(scope="module")
def vectors(spark):
    rows, odd = made_up_vectors()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>")
    return df.withColumn("cell", F.lit("own")).repartition(3)


def test_links_and_components(vectors):
    rows, odd = made_up_vectors()
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    low = np.arange(len(rows))
    for _ in rows:
        low = np.minimum(low, np.where(linked, low[None, :], len(rows)).min(axis=1))
    expected = [(i, int(linked[i].sum()), int(low[i]), low[i] == i) for i in range(len(rows))]
    expected += [(len(rows) + i, 0, len(rows) + i, True) for i in range(len(odd))]
    got = sorted(map(tuple, near_vectors(vectors).collect()))
    assert len(got) == len(expected)
    assert sum(a == b for a, b in zip(got, expected, strict=True)) >= 0.98 * len(got)
    assert near_vectors(vectors.limit(0)).count() == 0


def test_recall_of_nearest(spark, medium):
    table = spark.read.parquet(f"{medium}/embeddings.parquet")
    ids, x = zip(*((r.vec_id, r.embedding) for r in table.collect()), strict=True)
    ids, x = np.array(ids), np.array(x)
    got = nearest(table, F.col("vec_id") % 20 == 0).collect()
    right = total = 0
    for q in np.flatnonzero(ids % 20 == 0):
        own = sorted((r for r in got if r.query_id == ids[q]), key=lambda r: r["rank"])
        score = x @ x[q]
        assert [r["rank"] for r in own] == list(range(1, 21))
        assert all(r.score == pytest.approx(score[ids == r.vec_id][0]) for r in own)
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        best = ids[np.argsort(np.where(ids == ids[q], -9, -score))[:20]]
        right, total = right + len({r.vec_id for r in own} & set(best.tolist())), total + 20
    assert right >= 0.9 * total


def test_nearest_with_odd_rows_and_ties(vectors):
    rows, _ = made_up_vectors()
    score = np.round(np.array(rows) @ np.array(rows[300]), 9)
    score[300] = -np.inf
    got = nearest(vectors, F.col("vec_id") == 300, k=12, visits=400).orderBy("rank").collect()
    assert [r.vec_id for r in got] == np.argsort(-score, kind="stable")[:12].tolist()
    assert nearest(vectors.limit(0), F.lit(True)).collect() == []
    assert nearest(vectors, F.lit(True), k=1000, visits=400).where("vec_id > 307").count() == 0


def test_small_tables_give_all_candidates(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(10)]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).groupBy("query_id").count().collect()
    assert sorted(map(tuple, got)) == [(i, 9) for i in range(10)]


@pytest.mark.parametrize("scale", [1e-7, 1.0, 1e7])
def test_nearest_at_any_scale(spark, scale):
    rng = np.random.default_rng(4)
    x = np.repeat(rng.normal(size=(700, 16)), 2, axis=0) * scale
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = nearest(rows, F.col("vec_id") % 100 == 0, k=9, visits=400).orderBy("query_id", "rank").collect()
    for q in range(0, len(x), 100):
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:9]
        assert [(r.vec_id, r.score) for r in got if r.query_id == q] == [(i, scores[i]) for i in best]
