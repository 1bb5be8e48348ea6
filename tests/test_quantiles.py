"""Exact nearest-rank percentiles against a plain-Python definition."""

import math
import random

from millstream.operators.quantiles import nearest_rank_percentiles


def _nearest_rank(values, q):
    ordered = sorted(values)
    return ordered[math.ceil(q * len(ordered)) - 1]


def test_percentiles_match_the_definition(spark):
    rng = random.Random(5)
    rows = []
    for group in range(40):
        size = rng.choice([1, 2, 3, 10, 99, 250])
        for _ in range(size):
            # Readings on a coarse grid, so groups hold many repeated values.
            rows.append((f"g{group % 7}", group, float(rng.randint(0, 30)) / 2))
        rows.append((f"g{group % 7}", group, None))
    df = spark.createDataFrame(rows, "machine string, day int, v double")
    qs = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p0": 0.0001, "p100": 1.0}
    out = nearest_rank_percentiles(df, ["machine", "day"], "v", qs, count_as="n").collect()
    groups = {}
    for m, d, v in rows:
        if v is not None:
            groups.setdefault((m, d), []).append(v)
    assert len(out) == len(groups)
    for r in out:
        values = groups[(r.machine, r.day)]
        assert r.n == len(values)
        for name, q in qs.items():
            assert r[name] == _nearest_rank(values, q), (name, q)
