"""Secrets, all made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from millstream.llm.secrets import MASK, document_secrets, mask_secrets, scan_secrets
from millstream.llm.trees import fit_boosted, boosted_chance, fit_forest, forest_chance


def test_trees_learn_a_rule():
    x = np.random.default_rng(0).normal(size=(2000, 5))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0.5)).astype(float)
    for fit, chance in ((fit_forest, forest_chance), (fit_boosted, boosted_chance)):
        model = fit(x[:1500], y[:1500])
        assert ((chance(model, x[1500:]) >= 0.5) == y[1500:]).mean() > 0.9


def made_up_texts():
    rng = random.Random(0)
    rows = []
    for i in range(60):
        value = "".join(rng.choices("0123456789abcdef", k=rng.choice([18, 32, 40])))
        rows.append((i, f'some words here token = "{value}" and more words', value))
        rows.append((100 + i, f"see https://example.com/some/long/path-of-words-number-{i} or aninventedverylongwordwithoutdigits", None))
    return rows


def test_secrets_are_found_and_false_alarms_dropped(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").withColumn("kind", F.lit("own"))
    found = {}
    for r in scan_secrets(docs).where("secret").collect():
        found.setdefault(r.doc_id, []).append((r.start, r.end))
    for i, text, value in rows:
        assert [text[a:b] for a, b in found.get(i, [])] == ([value] if value else [])


def test_masking_keeps_rows_and_columns(spark):
    texts = ["password=b7db7aa4a5fcc78305 end", None, "", "nothing", "AKIA" + "ABCD1234" * 2, "x" * 10**6]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = mask_secrets(docs).orderBy("doc_id").collect()
    assert [r.text for r in got] == [f"password={MASK} end", None, "", "nothing", MASK, "x" * 10**6]
    assert [r.n_chars for r in got][:4] == [len(f"password={MASK} end"), 1, 0, 7]
    assert mask_secrets(docs.limit(0)).count() == 0


def test_long_secrets_are_masked_whole(spark):
    """Keys and values of random characters, made up for the test."""
    rng = random.Random(1)
    lines = ["".join(rng.choices("ABCDEFabcdef0123456789+/", k=64)) for _ in range(300)]
    head, tail = "-----BEGIN RSA PRIVATE KEY-----\n", "\n-----END RSA PRIVATE KEY-----"
    inside = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0123456789ABCDEF\n\n"
    keys = [head + inside + "\n".join(lines[:20]) + tail, head + "\n".join(lines) + tail, head + inside + "\n".join(lines[:20])]
    docs = spark.createDataFrame([(i, f"before {k}\nafter") for i, k in enumerate(keys)], "doc_id long, text string")
    assert [r.text for r in mask_secrets(docs).orderBy("doc_id").collect()] == [f"before {MASK}\nafter"] * 3
    value = "".join(rng.choices("abcdef0123456789", k=512))
    docs = spark.createDataFrame([(0, f"before {value} after")], "doc_id long, text string")
    assert [(r.start, r.end) for r in scan_secrets(docs).collect()] == [(7, 519)]


def test_documents(spark, medium):
    rows = document_secrets(spark, medium)
    assert rows.where("secret").count() > 0
    texts = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    named = texts.where(r"text rlike '(?i)(token = \"|password=)[0-9a-f]{12}'").select("doc_id")
    assert named.join(rows.where("secret"), "doc_id", "left_anti").count() == 0
