"""Toxicity of documents, read through disguises.

Disguised words (``1d10t``, ``i d i o t``, ``iiidiot``) are restored as through a noisy
channel: each token spans a lattice of letters that its characters may stand for, and a
Viterbi search finds the reading that a character language model of the corpus likes
best. The restored words are then scored by a boosted list of words and word beginnings
learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import corpus_table, give_back, tidy

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE_DOCS = 5000
#: Documents that must hold a word or word beginning for it to be considered.
LEAST_DOCS = 3
#: Boosting: rounds at most, size of a step, gain below which it stops.
ROUNDS, STEP, LEAST_GAIN = 500, 0.3, 0.001
#: A trait counts alone if this share of its documents is toxic, and chance explains that so rarely.
CLEAR, CHANCE = 0.9, 0.01

#: Letters that a sign or digit is used for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
#: Letters of the language model: none, a to z, any other.
CLASSES = 28
#: Characters of text counted at once.
SLICE_CHARS = 1 << 20

_CLASS = np.full(0x250, CLASSES - 1, dtype=np.int32)
_CLASS[[c for c in range(0x250) if not chr(c).isalpha()]] = 0
_CLASS[97:123] = np.arange(1, 27)
_SPACED = re.compile(r"(?<!\S)\S(?:[ ]\S){3,}(?!\S)")
_REPEATED = re.compile(r"([^\W\d_])\1\1")
#: Signs, other than digits, that are used for letters.
SIGNS = "".join(s for s in STANDS_FOR if not s.isdigit())
_ENDS = re.compile(rf"^[^\w{re.escape(SIGNS)}]+|[^\w{re.escape(SIGNS)}]+$")
#: A number, maybe with a sign or currency, or one sign repeated: no word in disguise.
_NUMBER = re.compile(r"[+*|!$€]?\d(?:[\d_]|[$€](?=\d)|[^\w@$€!])*[$€]?[+*|!]*|([\W_])\1*")


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each run of four letters occurs in all texts: one number per possible run."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**4, dtype=np.int64)
        for batch in batches:
            text = " ".join(t for t in batch.column(0).to_pylist() if t).lower()
            for at in range(0, len(text), SLICE_CHARS):
                codes = np.frombuffer(text[at : at + SLICE_CHARS + 3].encode("utf-32-le", "replace"), dtype=np.uint32)
                kind = _CLASS[np.minimum(codes, len(_CLASS) - 1)]
                if len(kind) > 3:
                    runs = ((kind[:-3] * CLASSES + kind[1:-2]) * CLASSES + kind[2:-1]) * CLASSES + kind[3:]
                    total += np.bincount(runs, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["run", "n"])

    found = docs.select("text").mapInArrow(tidy(counted), "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(CLASSES**4)
    total[found["run"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.float64)
    return total


def letter_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a letter after the three before it, smoothed by shorter contexts."""
    four = counts.reshape((CLASSES,) * 4)
    chance = np.full(CLASSES, 1 / CLASSES)
    for depth in (3, 2, 1, 0):
        seen = four.sum(axis=tuple(range(depth)))
        chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(chance).astype(np.float32)


class Restorer:
    """Reads the words of a token through its disguise."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model

    @staticmethod
    def lattice(token: str) -> Iterator[list[tuple[str, float]]]:
        """For each character or run of one, what it may stand for and at which cost.

        Signs at the ends of the token are letters, see :func:`readings`, and so are all signs
        and digits of a token without letters.
        """
        bare = not any(map(str.isalpha, token))
        for run in re.finditer(r"(.)\1*", token, re.DOTALL):
            sign, length = run[1], len(run[0])
            if sign.isalpha():
                yield [(sign, -0.7), (sign * 2, -0.7)] if length > 2 else [(run[0], 0.0)]
            elif sign in STANDS_FOR:
                letters = STANDS_FOR[sign]
                counts = (length,) if length < 3 else (1, 2)
                sure = bare or (sign in SIGNS and (run.start() == 0 or run.end() == len(token)))
                yield [(x * n, -0.5 - math.log(len(letters))) for x in letters for n in counts] + ([] if sure else [("", -3.0), (" ", -3.0)])
            else:
                yield [("", -1.0), (" ", -1.0)]

    def words(self, token: str) -> list[str]:
        """The likeliest words behind ``token``, which is in lower case."""
        paths = {(0, 0, 0): (0.0, "")}
        for choices in [*self.lattice(token), [(" ", 0.0)]]:
            after: dict[tuple, tuple[float, str]] = {}
            for state, (score, text) in paths.items():
                for letters, cost in choices:
                    now, total = state, score + cost
                    for letter in letters:
                        kind = int(_CLASS[min(ord(letter), len(_CLASS) - 1)])
                        total += float(self.model[(*now, kind)])
                        now = (now[1], now[2], kind)
                    if now not in after or total > after[now][0]:
                        after[now] = (total, text + letters)
            paths = after
        return max(paths.values())[1].split()


def readings(token: str) -> set[str]:
    """``token`` without its plain punctuation, with and without the signs at either end.

    Such a sign may be a letter (``!diot``, ``a$$``) or punctuation (``idiot!``).
    """
    core = _ENDS.sub("", token)
    if core.isalpha():
        return {core}
    cuts = ("", "!|+*", SIGNS)
    found = {start.rstrip(cut) if cut else start for start in {core.lstrip(c) if c else core for c in cuts} for cut in cuts}
    return {r for r in found if r and not _NUMBER.fullmatch(r)}


def traits(word: str) -> list[int]:
    """Checksums of a word and of its beginnings, by which the classifier knows it."""
    parts = [word + "$"] + [word[:n] for n in range(3, min(10, len(word) + 1))]
    return [zlib.crc32(p.encode("utf-8", "replace")) for p in parts]


class Reader:
    """The traits of whole texts. Tokens seen before are looked up; ``KNOWN`` bounds them."""

    KNOWN = 300_000

    def __init__(self, model: np.ndarray, wanted: frozenset[int] | None = None) -> None:
        self.restorer, self.wanted = Restorer(model), wanted
        self.known: dict[str, tuple[int, ...]] = {}

    def token(self, token: str) -> tuple[int, ...]:
        found: set[int] = set()
        for core in readings(token):
            plain = core.isalpha() and not _REPEATED.search(core)
            found.update(t for w in ([core] if plain else self.restorer.words(core)) for t in traits(w))
        return tuple(found if self.wanted is None else found & self.wanted)

    def text(self, text: str | None) -> set[int]:
        text = (text or "").lower()
        found: set[int] = set()
        known = self.known
        for token in {*text.split(), *(m[0] for m in _SPACED.finditer(text))}:
            traits_of = known.get(token)
            if traits_of is None:
                if len(known) >= self.KNOWN:
                    known.clear()
                traits_of = known[token] = self.token(token)
            if traits_of:
                found.update(traits_of)
        return found


def family_shares(owner: np.ndarray, column: np.ndarray, seen: np.ndarray, count: int) -> np.ndarray:
    """A weight for each document, so that all near copies of a text together count once."""
    rare = (seen[column] > 1) & (seen[column] <= max(LEAST_DOCS, count // 50))
    order = np.random.default_rng(0).permutation(len(seen))
    least = np.full(count, len(seen))
    np.minimum.at(least, owner[rare], order[column[rare]])
    _, family, size = np.unique(least, return_inverse=True, return_counts=True)
    return np.where(least < len(seen), 1 / size[family], 1.0)


def learn(docs: list[np.ndarray], labels: np.ndarray) -> tuple[float, dict[int, float]]:
    """A constant and a weight for each telling trait; their sum over a text is its log odds.

    Boosting chooses traits one by one. It hardly looks at an insult that always comes with
    others, so every trait that is tied to toxicity beyond chance also gets a weight that
    makes it count alone.
    """
    if not len(labels):
        return -1.0, {}
    # Most traits are rare; they are left out before anything is kept for each place.
    every = np.sort(np.concatenate(docs))
    names = np.unique(every[LEAST_DOCS - 1 :][every[LEAST_DOCS - 1 :] == every[: 1 - LEAST_DOCS]])
    del every

    def columns(doc: np.ndarray) -> np.ndarray:
        at = np.searchsorted(names, doc)
        inside = at < len(names)
        return at[inside][names[at[inside]] == doc[inside]].astype(np.int32)

    places = [columns(d) for d in docs]
    owner, column = np.repeat(np.arange(len(docs), dtype=np.int32), [len(p) for p in places]), np.concatenate(places)
    del places
    seen, toxic = np.bincount(column, minlength=len(names)), labels > 0
    share = family_shares(owner, column, seen, len(labels))
    small, prior = 0.5 / share.sum(), share[toxic].sum() / share.sum()
    start = 0.5 * math.log((prior + small) / (1 - prior + small))
    if not len(names) or not toxic.any():
        return 2 * start, {}

    def split(load: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The load of the toxic and of the other documents that have each trait."""
        return tuple(np.bincount(column, weights=(load * side)[owner], minlength=len(names)) for side in (toxic, ~toxic))

    weights: dict[int, float] = {}
    total = np.full(len(labels), start)
    for _ in range(ROUNDS):
        load = share * np.exp(np.where(toxic, -total, total))
        good, bad = split(load / load.sum())
        # Only what speaks for toxicity counts, so that long clean passages can't hide an insult.
        gain = np.where(good > bad, np.sqrt(good) - np.sqrt(bad), 0)
        best = int(np.argmax(gain))
        if gain[best] ** 2 < LEAST_GAIN:
            break
        step = STEP * 0.5 * math.log((good[best] + small) / (bad[best] + small))
        weights[int(names[best])] = weights.get(int(names[best]), 0.0) + 2 * step
        total[owner[column == best]] += step
    good, bad = split(share)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = good * np.log(good / (good + bad) / prior)
        surprise += np.where(bad > 0, bad * np.log(bad / (good + bad) / (1 - prior)), 0)
    clear = (good >= CLEAR * (good + bad + 0.5)) & (surprise > math.log(len(names) / CHANCE))
    for i in np.flatnonzero(clear):
        alone = math.log((good[i] + 0.5) / (bad[i] + 0.5)) - 2 * start
        weights[int(names[i])] = max(weights.get(int(names[i]), 0.0), alone)
    return 2 * start, weights


def fit(docs: DataFrame, labels: DataFrame, model: np.ndarray) -> tuple[float, dict[int, float]]:
    """Learn from a fixed choice of at most ``SAMPLE_DOCS`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; an id with several labels counts as toxic if one says so.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE_DOCS)
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for batch in batches:
            found = [np.fromiter(reader.text(t), dtype=np.uint32).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["traits", "toxic"])

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "toxic")
        .mapInArrow(tidy(read), "traits binary, toxic long")
        .toArrow()
    )
    found = [np.frombuffer(t.as_buffer(), dtype=np.uint32) for t in rows.column("traits")]
    return learn(found, rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of every document.

    ``docs`` needs ``doc_id`` and ``text``. Only texts are scored: null and empty ones get the
    constant of the model, as do all if there are no labels.
    """
    score = scorer(docs, labels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = score()
        for batch in batches:
            scores = pa.array([of(t) for t in batch.column(1).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    docs = docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS string) AS text")
    found = docs.mapInArrow(tidy(scored), "doc_id long, score double")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def scorer(docs: DataFrame, labels: DataFrame) -> Callable[[], Callable[[str | None], float]]:
    """Fits the models; returns what makes a scoring function inside a task."""
    model = letter_model(letter_counts(docs))
    start, weights = fit(docs, labels, model)
    give_back()
    shared = docs.sparkSession.sparkContext.broadcast((model, start, weights))

    def make() -> Callable[[str | None], float]:
        model, start, weights = shared.value
        reader = Reader(model, frozenset(weights))
        return lambda text: 1 / (1 + math.exp(-start - sum(weights[t] for t in reader.text(text))))

    return make


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns kept, that aren't predicted to be toxic."""
    score = scorer(docs, labels)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = score()
        for batch in batches:
            yield batch.filter(pa.array([of(t) < 0.5 for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(tidy(kept), docs.schema)


def held_out() -> F.Column:
    """A fifth of all documents by id, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from the labels that aren't held out."""
    docs, labels = corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "labels")
    found = score_toxicity(docs, labels.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
