"""Licence notices and token ids."""

import re

import pytest
from pyspark.sql import functions as F

from millstream.llm.notices import find_notices, scan
from millstream.llm.pieces import PieceEncoder, decode_ids, default_model, encode_documents

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def plain_scan(text):
    words = re.findall(WORDS, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = [(i, v) for p, v in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in hits]
    return len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({v for _, v in hits}))


def test_base_phrases(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    odd = ["cc by cc by CC-BY ccby", "All rights\n\nreserved. all rights all rights reserved", None, "", "İ É cc by", "a " * 10**5 + "cc by"]
    docs = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(odd, 10**6)), "doc_id long, text string"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = find_notices(docs.withColumn("score", F.lit("own"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("x Licensed under the Apache License, Version 2.0. y", "apache-2.0"),
        ("x Licenced undr the Apache Lisense, Version 2.0. y", "apache-2.0"),
        ("Released under the M1T License", "mit"),
        ("This work is licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
        ("Licensed under a tree", ""),
    ],
)
def test_notices_with_errors(text, labels):
    assert scan(text)[5] == labels


def test_round_trip_and_parity(spark, medium):
    odd = [None, "", " ", "  a  b ", "a\n\nb\tc", "<s> </s>", "日本語 😀", "▁x ▁", "x" * 10**5]
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame(list(enumerate(odd, 10**6)), "doc_id long, text string")).withColumn("ids", F.lit("own"))
    rows = encode_documents(docs, default_model(), compare_every=1).cache()
    assert rows.count() == docs.count()
    assert rows.where("NOT restored OR NOT parity OR parity IS NULL OR n_tokens <> size(ids)").count() == 0
    back = {r.doc_id: r.text for r in decode_ids(rows, default_model()).collect()}
    for r in docs.collect():
        assert back[r.doc_id] == (r.text or "").replace("▁", " ")


def test_every_text_is_compared(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    assert encode_documents(docs, default_model()).where("parity IS NULL OR NOT parity").count() == 0


def test_wrong_ids_are_noticed():
    with open(default_model(), "rb") as file:
        encoder = PieceEncoder(file.read())
    right = encoder.words

    class Wrong:
        """Swaps the ids of one word for those of another."""

        decode_batch = right.decode_batch

        @staticmethod
        def encode_batch_fast(words, **options):
            return right.encode_batch_fast(["▁other" if w == "▁word" else w for w in words], **options)

    encoder.words = Wrong
    assert encoder.encode(["a word here", "nothing  else\nhere", ""])[2] == [False, True, True]
