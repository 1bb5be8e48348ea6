"""The similarity join against a comparison of all pairs."""

import random
import re

import pytest
from pyspark.sql import functions as F

from millstream.llm.similar_sets import similar_documents


def plain_components(rows, words, percent):
    """Component of each (id, text) row, from all pairs of sets."""
    sets = []
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        whole = {tuple(found)} if found else set()
        sets.append({tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or whole)
    low = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for x, (i, _) in enumerate(rows):
            for y, (j, _) in enumerate(rows[:x]):
                both = len(sets[x] & sets[y])
                near = sets[x] and sets[y] and 100 * both >= percent * len(sets[x] | sets[y])
                if i is not None and j is not None and near and low[i] != low[j]:
                    low[i] = low[j] = min(low[i], low[j])
                    changed = True
    return sorted((i, len(s), low.get(i)) for (i, _), s in zip(rows, sets, strict=True) if i is not None)


def made_up_texts(seed):
    """Texts invented for the test: families of edited copies around the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(300)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([1, 3, 8, 30, 80, 200]))
        for _ in range(rng.choice([1, 2, 12])):
            text = list(base)
            for _ in range(rng.randrange(5)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(text)))
    return rows


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, words, percent):
    rows = made_up_texts(words)
    rows += [(900, None), (901, ""), (902, " \n"), (903, "Same x y"), (904, "same X  y"), (905, "y" * 70000)]
    rows += [rows[3], (5, "another text of a known id"), (906, "another text of a known id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("x"))
    got = sorted(map(tuple, similar_documents(docs, words, percent).collect()))
    assert got == plain_components(rows, words, percent)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (1, "a b c d")], "doc_id long, text string")
    got = similar_documents(docs, 3, 90).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 2, 0), (0, 2, 0), (1, 2, 1)]
    assert similar_documents(docs.limit(0)).collect() == []


def test_large_family_is_cut_into_parts(spark):
    """More near copies than one part holds are still found as one group."""
    rng = random.Random(1)
    base = [f"w{k}" for k in range(100)]
    rows = []
    for i in range(700):
        text = list(base)
        text[rng.randrange(100)] = f"x{i}"
        rows.append((i + 10, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.component_id for r in similar_documents(docs, 3, 90).collect()} == {10}
