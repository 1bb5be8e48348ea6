"""Mixing: budgets against plain arithmetic, and whole epochs plus a prefix."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from millstream.llm.mixing import leaf_budgets, mix


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "x", 10.0), ("a", "y", 1000.0), ("b", "z", 1000.0), ("c", "w", 20.0)], "top string, leaf string, tokens double"
    )
    got = leaf_budgets(leaves, ("top", "leaf"), {"top": {"b": 2.0}}, 400.0, 1).collect()
    found = {r.leaf: r.budget for r in got}
    # c lacks 80 of its 100, which a and b share 1 to 2; x lacks most of a's half, which y takes.
    assert found == pytest.approx({"w": 20, "x": 10, "y": 380 / 3 - 10, "z": 760 / 3})


def test_branches_left_out_have_no_capacity(spark):
    leaves = spark.createDataFrame([("a", "x", 50.0), ("a", "never", 1000.0), ("b", "y", 1000.0)], "top string, leaf string, tokens double")
    got = leaf_budgets(leaves, ("top", "leaf"), {"leaf": {"never": 0.0}}, 300.0, 1).collect()
    assert {r.leaf: r.budget for r in got} == pytest.approx({"x": 50, "y": 250})


def plain_words(n):
    return " ".join(["word"] * n)


def test_epochs_and_prefix(spark):
    rows = [(i, plain_words(10), "en", "big") for i in range(3000)] + [(9000 + i, plain_words(5), "en", "small") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("epoch", F.lit("x"))
    got = mix(docs, ("lang", "source"), {}, share=0.1, epochs=4).collect()
    tokens = Counter()
    for r in got:
        tokens[r.source] += len(r.text.split())
    assert tokens["small"] in range(1525, 1531)
    assert tokens["big"] in range(1525, 1536)
    times = Counter(r.doc_id for r in got if r.source == "small")
    assert len(times) == 100 and set(times.values()) == {3, 4}
    again = mix(docs, ("lang", "source"), {}, share=0.1, epochs=4).collect()
    assert sorted((r.doc_id, r.epoch) for r in got) == sorted((r.doc_id, r.epoch) for r in again)


def test_odd_rows(spark):
    rows = [(1, None, "en", "s"), (2, "", None, None), (3, "a b", None, None), (3, "a b", None, None), (None, "c", "en", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = mix(docs, ("lang", "source"), {}, epochs=1).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, "c"), (3, "a b"), (3, "a b")]
    assert mix(docs.limit(0), ("lang", "source"), {}).collect() == []
