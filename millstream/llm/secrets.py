"""Credentials in texts, with false alarms removed by a random forest.

Patterns find candidates: values assigned to a credential name, keys with a known
prefix, and long mixed strings. A forest then judges each by its length, the changes
between letters and digits, how much of it is ordinary words, whether it stands in a
path or address, and the words beside it. It is trained from labelled findings: those
given, or else those of the corpus that are clear from their form alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import corpus_table, tidy
from millstream.llm.trees import Tree, fit_forest, forest_chance

#: Findings that the forest is trained on, at most.
SAMPLE_FINDINGS = 5000
#: Findings of each label that are needed to train one.
LEAST_FINDINGS = 20
MASK = "[secret]"

_NAMES = r"(?:api[_-]?key|secret(?:[_-]?key)?|access[_-]?key|auth[_-]?token|token|passw(?:or)?d|pwd|private[_-]?key|credential)s?"
_BEGIN = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"
#: What follows the first line of a key whose last line is missing: its headers and encoded lines.
_KEY_LINES = r"(?:(?:\s|\\[nr])+(?:(?:Proc-Type|DEK-Info):[^\n\\]*|[A-Za-z0-9+/=]{16,}))*"
_PATTERNS = re.compile(
    rf"(?P<named>(?i:{_NAMES})[\"']?[ \t]*(?:=|:)[ \t]*[\"']?)(?P<value>[^\s\"'<>,;]{{6,}})"
    r"|(?P<key>(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|sk-[A-Za-z0-9_-]{20,}"
    r"|AIza[A-Za-z0-9_-]{35})(?![A-Za-z0-9]))"
    rf"|(?P<block>{_BEGIN}(?:(?:(?!{_BEGIN})[\s\S])*?-----END [A-Z ]{{0,30}}PRIVATE KEY-----|{_KEY_LINES}))"
    r"|(?P<string>(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}(?![A-Za-z0-9+/_=-]))"
)
#: A text without any of these, in lower case, and without long words has no candidate.
_HINTS = ("key", "token", "passw", "pwd", "secret", "credential", "akia", "aiza", "xox", "sk-", "ghp_", "gho_", "ghu_", "ghs_", "ghr_")
_WORD = re.compile(r"[^\W\d_]{4,}")
#: Text that stands for a value instead of being one.
_PLACEHOLDER = re.compile(r"(?i)^(?:[x*.#-]+|<.*>|\$?\{.*\}?|\$\w+|your|example|changeme|placeholder|none|null|true|false|todo)")
_NEAR_NAME = re.compile(rf"(?i){_NAMES}\W*$")

FEATURES = ("length", "changes", "digits", "upper", "entropy", "words", "path", "named", "quoted", "placeholder", "repeats")
FINDING = "start long, end long, kind string, traits array<double>, label int"


def candidates(text: str) -> Iterator[tuple[int, int, str, list[float], int | None]]:
    """Start, end, kind, traits and, where the form is clear, the label of each candidate."""
    folded = text.lower()
    if not any(hint in folded for hint in _HINTS) and max(map(len, text.split()), default=0) < 24:
        return
    own_words: set[str] | None = None
    for match in _PATTERNS.finditer(text):
        kind = match.lastgroup
        start, end = match.span(kind)
        if kind == "block":
            yield start, end, "private key", [0.0] * len(FEATURES), 1
            continue
        value = match[kind].rstrip(".!?):")
        end = start + len(value)
        if own_words is None:
            own_words = {w.lower() for w in _WORD.findall(_PATTERNS.sub(" ", text))}
        before, after = text[max(0, start - 40) : start], text[end : end + 3]
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:], strict=False)) / len(value)
        counts = Counter(value)
        entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
        in_words = sum(len(w) for w in _WORD.findall(value) if w.lower() in own_words) / len(value)
        digits = sum(map(str.isdigit, value)) / len(value)
        path = float("://" in before[-12:] or "/" in before[-1:] or value.count("/") > 1 or "@" in value or after[:1] == "/")
        named = float(kind == "value" or bool(_NEAR_NAME.search(before)))
        hidden = float(bool(_PLACEHOLDER.search(value)))
        traits = [
            float(len(value)), changes, digits, sum(map(str.isupper, value)) / len(value), entropy, in_words, path, named,
            float(before[-1:] in ("'", '"') and before != ""), hidden, max(counts.values()) / len(value),
        ]
        label = None
        if kind == "key" or (named and not hidden and not path and 0 < digits < 1 and in_words == 0 and entropy > 2):
            label = 1
        elif hidden or in_words > 0.5 or (path and not named) or (not digits and not named) or entropy < 1.5:
            label = 0
        yield start, end, {"value": "assigned value", "key": "access key", "string": "long string"}[kind], traits, label


def _found(docs: DataFrame) -> DataFrame:
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(t, label) for text in batch.column(0).to_pylist() if text for *_, t, label in candidates(text) if label is not None]
            if rows:
                traits, labels = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(traits), pa.array(labels, pa.int32())], ["traits", "label"])

    return docs.select("text").mapInArrow(tidy(scanned), "traits array<double>, label int")


def train(findings: DataFrame) -> list[Tree] | None:
    """A forest from findings with ``traits`` and ``label`` (1: a secret), or None if there are too few.

    It sees a fixed choice of at most ``SAMPLE_FINDINGS`` distinct findings, half of each label.
    """
    rows = []
    for label in (0, 1):
        one = findings.where(F.col("label") == label).select("traits").distinct()
        rows.append(one.orderBy(F.xxhash64("traits"), "traits").limit(SAMPLE_FINDINGS // 2).collect())
    if min(map(len, rows)) < LEAST_FINDINGS:
        return None
    x = np.array([r.traits for side in rows for r in side])
    return fit_forest(x, np.repeat([0.0, 1.0], [len(side) for side in rows]))


def judge(forest: list[Tree] | None) -> Callable[[list[str | None]], list[list[tuple]]]:
    """A function that lists start, end, kind and chance of each candidate of some texts."""

    def judged(texts: list[str | None]) -> list[list[tuple]]:
        found = [list(candidates(t)) if t else [] for t in texts]
        rows = [c for one in found for c in one]
        if forest and rows:
            chance = forest_chance(forest, np.array([c[3] for c in rows])).tolist()
        else:
            chance = [0.5 if c[4] is None else float(c[4]) for c in rows]
        scored = iter(1.0 if c[2] in ("private key", "access key") else p for c, p in zip(rows, chance, strict=True))
        return [[(*c[:3], next(scored)) for c in one] for one in found]

    return judged


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """One row for each candidate: ``doc_id``, ``start``, ``end``, ``kind``, ``chance``, ``secret``.

    Positions count characters of the whole text. ``secret`` is true from a chance of 0.5.
    ``findings`` are labelled ones to learn from; see :func:`train`. If there are too few to
    learn from, the form of a candidate decides. Null and empty texts have no rows.
    """
    docs = docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS string) AS text")
    of = judge(train(_found(docs) if findings is None else findings))
    names = ["doc_id", "start", "end", "kind", "chance"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = of(batch.column(1).to_pylist())
            rows = [(i, *c) for i, one in zip(batch.column(0).to_pylist(), found, strict=True) for c in one]
            if rows:
                types = [pa.int64()] * 3 + [pa.string(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    found = docs.mapInArrow(tidy(scanned), "doc_id long, start long, end long, kind string, chance double")
    return found.withColumn("secret", F.col("chance") >= 0.5)


def mask_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by a mask; all rows and columns stay.

    ``n_chars``, if there is such a column, is the length of the new text.
    """
    of = judge(train(_found(docs) if findings is None else findings))

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, found in enumerate(of(texts)):
                for start, end, _, chance in reversed(found):
                    if chance >= 0.5:
                        texts[i] = texts[i][:start] + MASK + texts[i][end:]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = docs.mapInArrow(tidy(masked), docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every candidate for a secret in the documents, judged."""
    return scan_secrets(corpus_table(spark, tables, "documents"))
