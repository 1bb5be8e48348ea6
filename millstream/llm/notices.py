"""Licence notices in texts, found even when a few characters differ.

A notice that may have k errors is split into k + 1 pieces; wherever it stands in a
text, one piece stands there unchanged. An Aho-Corasick automaton finds the pieces of
all notices in one pass, and only the places that they point to are matched with
bounded errors. Base phrases are notices without errors that must fit whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from millstream.llm.tables import corpus_table

#: Phrases that count wherever their words stand side by side.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices, as words in lower case, and the labels that they give.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution": "creative-commons",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "gnu lesser general public license": "lgpl",
    "mozilla public license version 2 0": "mpl-2.0",
    "redistribution and use in source and binary forms": "bsd",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "may not be reproduced without written permission": "reserved-notice",
}
#: Characters of a notice for each error that it may have.
CHARS_PER_ERROR = 12

_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

RESULT = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label:string,first_word:long,last_word:long,errors:int>>"
)


def pieces(notice: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of about equal length, with their offsets."""
    cuts = [len(notice) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def _automaton() -> tuple[ahocorasick.Automaton, list]:
    """The pieces of all notices, and each notice's label, length, errors and pattern."""
    found: dict[str, list[tuple[int, int]]] = {}
    notices = []
    for phrase, label in BASE_PHRASES.items():
        found.setdefault(f" {phrase} ", []).append((len(notices), 0))
        notices.append((label, len(phrase) + 2, 0, None))
    for notice, label in NOTICES.items():
        errors = len(notice) // CHARS_PER_ERROR
        for offset, piece in pieces(notice, errors):
            found.setdefault(piece, []).append((len(notices), offset))
        pattern = regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")
        notices.append((label, len(notice), errors, pattern))
    automaton = ahocorasick.Automaton()
    for piece, uses in found.items():
        automaton.add_word(piece, (len(piece), uses))
    automaton.make_automaton()
    return automaton, notices


def scan(text: str | None) -> tuple:
    """The values of :data:`RESULT` for one text."""
    automaton, notices = _automaton()
    words = _WORDS.findall((text or "").translate(_UPPER) if text and not text.isascii() else (text or "").lower())
    line = f" {' '.join(words)} "
    base: list[tuple[int, str]] = []
    places: dict[int, list[int]] = {}
    for end, (length, uses) in automaton.iter(line):
        for notice, offset in uses:
            start = end + 1 - length - offset
            if notices[notice][3] is None:
                base.append((start, notices[notice][0]))
            else:
                places.setdefault(notice, []).append(start)
    word_at = lambda at: line.count(" ", 0, max(0, at) + 1) - 1
    spans, found = [], []
    for notice, starts in places.items():
        label, length, errors, pattern = notices[notice]
        done = -1
        for start in sorted(set(starts)):
            low = max(0, start - errors, done)
            if start + length // 2 <= done:
                continue
            match = pattern.search(line, low, min(len(line), start + length + errors))
            if match:
                done = match.end()
                edits = sum(match.fuzzy_counts)
                first = match.start() + (line[match.start()] == " ")
                found.append((edits, -length, match.start(), match.end(), len(spans)))
                spans.append((label, word_at(first), word_at(match.end() - 1 - (line[match.end() - 1] == " ")), edits))
    # Where notices overlap, the one with the fewest errors stays, then the longest.
    kept: list[tuple] = []
    for match in sorted(found):
        if all(match[3] <= other[2] or match[2] >= other[3] for other in kept):
            kept.append(match)
    spans = [spans[match[4]] for match in kept]
    score = 1.0 if base else max([0.0, *(1 + edits / length for edits, length, *_ in kept)])
    base_words = [word_at(start) for start, _ in (min(base), max(base))] if base else [None, None]
    base_labels = {label for _, label in base}
    return (
        len(words),
        len(base),
        *base_words,
        ",".join(sorted(base_labels)),
        ",".join(sorted(base_labels | {s[0] for s in spans})),
        score,
        [dict(zip(("label", "first_word", "last_word", "errors"), s, strict=True)) for s in sorted(spans, key=lambda s: s[1:])],
    )


def find_notices(docs: DataFrame) -> DataFrame:
    """One row per document with the licence phrases and notices in its whole text.

    Adds nothing but reads ``doc_id`` and ``text`` only. ``n_base``, ``first_word`` and
    ``last_word`` count the places of base phrases and give the smallest and largest word
    (from 0) where one starts; ``spans`` lists the notices matched with errors, in words.
    ``score`` is 1 for an exact phrase or notice, less by the share of wrong characters, 0
    without any. Null and empty texts have no words and no labels.
    """
    names = [part.split(" ")[0] for part in RESULT.split(", ")]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = zip(*(scan(t.as_py()) for t in batch.column(1)), strict=True)
                arrays = [pa.array(c, t) for c, t in zip(columns, [*types, pa.list_(span)], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", *names])

    docs = docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS string) AS text")
    return docs.mapInArrow(scanned, f"doc_id long, {RESULT}")


def document_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_notices(corpus_table(spark, tables, "documents"))
