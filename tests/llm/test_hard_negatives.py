"""Hard negatives against a comparison of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from millstream.llm import hard_negatives
from millstream.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, anchor_id string"


def all_pairs(rows: list[tuple], step: int, positives: int, negatives: int) -> list[tuple]:
    good = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, label, v, *_ in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    anchors = {}
    for row in sorted(good):
        if row[0] % step == 0:
            anchors.setdefault(row[0], row)
    found = []
    for anchor, label, vector in anchors.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in good if len(v) == len(vector))
        near = [(-s, i) for s, i, other in scored if other == label and i != anchor][:positives]
        for score, positive in near:
            fitting = [(-s, i) for s, i, other in scored if other != label and 30 * score <= -100 * s <= 90 * score][:negatives]
            found += [(anchor, positive, rank, i, score, s) for rank, (s, i) in enumerate(fitting, 1)]
    return sorted(found)


def mined(spark, rows, step=10, positives=5, negatives=10):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in mine_hard_negatives(df, F.expr(f"vec_id % {step} = 0"), positives, negatives).collect())


@pytest.mark.parametrize("size, values", [(8, 1.0), (2, 0.01), (3, 1e6), (3, 1e-9)])
def test_equal_to_all_pairs(spark, size, values):
    rng = random.Random(size)
    rows = [(i, rng.randrange(3), [round(rng.uniform(-0.3, 1), 2) * values for _ in range(size)]) for i in range(400)]
    got = mined(spark, rows)
    assert got == all_pairs(rows, 10, 5, 10) and got


def test_copies_ties_and_odd_rows(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(2), [1.0, 0.5]) for i in range(300)]
    rows += [(i, rng.randrange(4), [rng.choice([0.0, 0.7, 0.8]), 0.1]) for i in range(300, 600)]
    rows += [(600, None, [1.0, 1.0]), (601, 1, None), (602, 1, [1.0, None]), (603, 2, [1.0, float("nan")]), (610, 2, [float("inf"), 0.0])]
    rows += [(620, 1, [1.0, 2.0, 3.0]), (621, 1, [1.0, 2.0, 2.0]), (622, 0, [0.5, 1.0, 1.5]), (630, 1, []), (631, 1, []), (632, 0, [])]
    rows += [(640, 3, [0.9, 0.9]), (640, 3, [0.9, 0.9]), (None, 1, [1.0, 1.0])]
    got = mined(spark, rows)
    assert got == all_pairs(rows, 10, 5, 10) and got


def test_many_cells_give_the_same(spark, monkeypatch):
    rng = random.Random(7)
    rows = [(i, rng.randrange(3), [rng.random() for _ in range(4)]) for i in range(500)]
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    monkeypatch.setattr(hard_negatives, "ROWS", 40)
    monkeypatch.setattr(hard_negatives, "STEP_ROWS", 7)
    assert mined(spark, rows, 5, 3, 4) == all_pairs(rows, 5, 3, 4)


def test_tables_without_rows_or_anchors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, 0, [1.0]), (2, 1, [1.0])]) == []
    assert mined(spark, [(10, 0, [1.0]), (11, 1, [0.5])]) == []
