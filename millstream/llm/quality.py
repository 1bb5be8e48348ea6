"""Quality of documents, judged by boosted trees over statistics of their texts.

The statistics describe any text, whatever its language: what its characters are, how long its
words and lines are and how often they repeat. The trees are fitted on labelled documents,
then laid out in flat arrays that a whole batch of texts walks through at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import corpus_table, tidy
from millstream.llm.trees import Tree, fit_boosted

#: Labelled documents that the trees are fitted on, at most.
SAMPLE_DOCS = 20_000
#: Trees, their depth and the share of each that counts.
TREES, DEPTH, RATE = 60, 4, 0.2
#: A document is good from this score.
GOOD = 0.7

SPACE, LINE_END, LOWER, UPPER, DIGIT, STOP, SIGN, OTHER = range(8)
STATISTICS = (
    "spaces", "line ends", "small letters", "capitals", "digits", "punctuation", "signs", "other characters",
    "characters", "words", "word length", "spread of word lengths", "longest word", "distinct words", "commonest word",
    "repeated neighbours", "distinct word pairs", "lines", "distinct lines", "words a line", "words without letters",
    "words that end in a sign", "capital words",
)


def _kind(sign: str) -> int:
    if sign in "\n\r":
        return LINE_END
    if sign.isspace():
        return SPACE
    if sign.isalpha():
        return UPPER if sign.isupper() else LOWER
    if sign.isdigit():
        return DIGIT
    return STOP if sign in ".,;:?!'\"()-" else SIGN


#: The kind of each character up to this one; those beyond are of the kind ``OTHER``.
_KINDS = np.array([_kind(chr(c)) for c in range(0x2000)] + [OTHER])


def statistics(text: str) -> list[float]:
    """The values of ``STATISTICS`` for a whole text; shares lie between 0 and 1, an empty text has zeros."""
    if not text:
        return [0.0] * len(STATISTICS)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    shares = np.bincount(_KINDS[np.minimum(codes, len(_KINDS) - 1)], minlength=OTHER + 1) / len(codes)
    words = text.split()
    lines = [line for line in text.splitlines() if line]
    count = max(1, len(words))
    lengths = np.fromiter(map(len, words), dtype=np.float64, count=len(words)) if words else np.zeros(1)
    seen = Counter(words)
    pairs = len(set(zip(words, words[1:], strict=False)))
    return [
        *shares.tolist(),
        float(np.log1p(len(codes))),
        float(np.log1p(len(words))),
        float(lengths.mean()),
        float(lengths.std()),
        float(np.log1p(lengths.max())),
        len(seen) / count,
        max(seen.values(), default=0) / count,
        sum(map(eq, words, words[1:])) / count,
        pairs / max(1, len(words) - 1),
        float(np.log1p(len(lines))),
        len(set(lines)) / max(1, len(lines)),
        count / max(1, len(lines)),
        sum(n for w, n in seen.items() if not any(map(str.isalpha, w))) / count,
        sum(n for w, n in seen.items() if not w[-1].isalnum()) / count,
        sum(n for w, n in seen.items() if w.isupper()) / count,
    ]


class FlatTrees:
    """Trees in one set of arrays; each row walks through all of them at the same time.

    A leaf leads to itself, so every walk takes as many steps as the deepest tree.
    """

    def __init__(self, trees: list[Tree], depth: int) -> None:
        sizes = [len(t.feature) for t in trees]
        self.roots = np.cumsum([0, *sizes])[:-1].astype(np.int64)
        feature = np.concatenate([np.asarray(t.feature, dtype=np.int64) for t in trees])
        shift, own, leaf = np.repeat(self.roots, sizes), np.arange(len(feature)), feature < 0
        self.feature, self.depth = np.maximum(feature, 0), depth
        self.limit = np.concatenate([np.asarray(t.limit) for t in trees])
        self.left = np.where(leaf, own, np.concatenate([np.asarray(t.left, dtype=np.int64) for t in trees]) + shift)
        self.right = np.where(leaf, own, np.concatenate([np.asarray(t.right, dtype=np.int64) for t in trees]) + shift)
        self.value = np.concatenate([np.asarray(t.value) for t in trees])

    def chance(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        at = np.tile(self.roots, (len(rows), 1))
        line = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[line, self.feature[at]] <= self.limit[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-self.value[at].sum(axis=1)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> FlatTrees | None:
    """Trees fitted on a fixed choice of at most ``SAMPLE_DOCS`` labelled documents; None without any."""
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("long").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_DOCS)
    )

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(t or "") for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], ["found", "quality"])

    known = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "quality")
        .mapInArrow(tidy(described), "found array<double>, quality long")
        .toArrow()
    )
    if not len(known):
        return None
    rows = known["found"].combine_chunks().flatten().to_numpy().reshape(len(known), -1)
    good = (known["quality"].to_numpy() > 0).astype(np.float64)
    order = np.lexsort((good, *rows.T))
    return FlatTrees(fit_boosted(rows[order], good[order], TREES, DEPTH, RATE), DEPTH)


def scorer(docs: DataFrame, labels: DataFrame) -> Callable[[list[str | None]], np.ndarray]:
    """Fits the trees; returns what scores a list of texts inside a task."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality(docs, labels))

    def scores(texts: list[str | None]) -> np.ndarray:
        if shared.value is None or not texts:
            return np.full(len(texts), 0.5)
        return shared.value.chance(np.array([statistics(t or "") for t in texts]))

    return scores


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of ``GOOD``) of every document.

    ``docs`` needs ``doc_id`` and ``text``, of which only the text is scored; null counts as empty.
    ``labels`` has ``doc_id`` and ``quality``, 1 for good ones; an id with several labels is good if
    one says so. Without labels all scores are 0.5. Repeated rows are scored each.
    """
    docs = docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS string) AS text")
    scores = scorer(docs, labels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1).to_pylist()))], ["doc_id", "score"])

    return docs.mapInArrow(tidy(scored), "doc_id long, score double").withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def held_out() -> F.Column:
    """A quarter of all documents by id, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from the labels that aren't held out."""
    found = score_quality(corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "labels").where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
