"""How text filters interact: what each removes, in every order they could run in.

Each document fails some of the filters. The documents of a part are counted by the set of
filters they fail, and these few counts form a decision diagram with one filter per level.
Swapping two neighbouring levels changes the order of two filters and touches nothing else, so
all orders are visited with one swap each. The path on which every filter passes then tells
what each step of an order removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import corpus_table, settled

COUNTS = "step int, filter string, kept long, removed long, redundant long, unique_fails long"
WHITE = "[ \\t-\\r]+"


def level_swaps(levels: int) -> Iterator[int]:
    """Upper levels of the swaps that lead through all orders, each order once."""
    if levels < 2:
        return
    up, down = list(range(levels - 2, -1, -1)), list(range(levels - 1))
    yield from up
    for turn, level in enumerate(level_swaps(levels - 1)):
        # The last level has just moved to one end; the others swap beside it.
        yield level + 1 - turn % 2
        yield from up if turn % 2 else down


class FailureDiagram:
    """Counts of documents by the filters they fail, one level of nodes per filter.

    A node leads to one node of the next level for documents that pass its filter and to one
    for those that fail; nodes that lead to the same two are one. ``weights`` holds the counts
    of all documents below each node.
    """

    def __init__(self, counts: np.ndarray) -> None:
        """``counts`` has a row for each set of failed filters; bit ``f`` of its number stands for filter ``f``."""
        size = len(counts).bit_length() - 1
        self.order = list(range(size))
        self.levels: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        leaves, below = np.unique(counts, axis=0, return_inverse=True)
        self.weights = [np.zeros((0, counts.shape[1]), dtype=np.int64)] * size + [leaves]
        below = below.reshape(-1)
        for level in reversed(range(size)):
            half = len(below) // 2
            below = self._place(level, list(zip(below[:half].tolist(), below[half:].tolist(), strict=True)))

    def _place(self, level: int, pairs: list[tuple[int, int]]) -> np.ndarray:
        """Makes the nodes of a level out of the pairs that they lead to; returns each pair's node."""
        nodes = {pair: i for i, pair in enumerate(dict.fromkeys(pairs))}
        self.levels[level] = list(nodes)
        passed, failed = np.array(list(nodes)).T
        self.weights[level] = self.weights[level + 1][passed] + self.weights[level + 1][failed]
        return np.array([nodes[pair] for pair in pairs])

    def swap(self, level: int) -> None:
        """Exchanges the filters of ``level`` and the next; nodes above and below stay as they are."""
        lower = self.levels[level + 1]
        pairs = []
        for passed, failed in self.levels[level]:
            (both, second), (first, none) = lower[passed], lower[failed]
            pairs += [(both, first), (second, none)]
        places = self._place(level + 1, pairs).tolist()
        self.levels[level] = list(zip(places[::2], places[1::2], strict=True))
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Filter, counts kept and counts removed of each step of the present order."""
        node = 0
        for level, name in enumerate(self.order):
            passed, failed = self.levels[level][node]
            yield name, self.weights[level + 1][passed], self.weights[level + 1][failed]
            node = passed


def audit_part(counts: np.ndarray, names: list[str]) -> list[tuple]:
    """Rows of :func:`filter_interactions` for one part, without the part itself.

    The first column of ``counts`` counts documents, the others those that are marked.
    """
    diagram = FailureDiagram(counts)
    swaps = level_swaps(len(names))
    fails = [int(counts[np.arange(len(counts)) >> f & 1 == 1, 0].sum()) for f in range(len(names))]
    shares, found = [0] * len(names), []
    while True:
        order = "".join(names[f] for f in diagram.order)
        for step, (f, kept, removed) in enumerate(diagram.steps(), 1):
            shares[f] += int(removed[0])
            found.append((order, step, f, int(kept[0]), *removed.tolist()))
        level = next(swaps, None)
        if level is None:
            break
        diagram.swap(level)
    return [
        (order, step, names[f], kept, gone, fails[f] - gone, int(counts[1 << f, 0]), *lost, shares[f])
        for order, step, f, kept, gone, *lost in found
    ]


def filter_interactions(rows: DataFrame, part: str, filters: list[str], marks: list[str]) -> DataFrame:
    """What each filter removes in every order of the filters, per value of ``part``.

    ``rows`` has a boolean column for each of ``filters`` (true: the row fails it; null: it
    passes) and for each of ``marks``, such as rows known to be good. Returns a row for each part,
    ``filter_order`` and ``step``: rows ``kept`` after it, ``removed`` by it, ``redundant`` (they
    fail its filter, but an earlier one removed them), ``unique_fails`` (they fail no other
    filter), marked rows among the removed (``<mark>_lost``) and ``shapley``, what the filter removes
    summed over all orders. A null part is a part of its own; without rows there are no parts.
    The number of orders is the factorial of the number of filters.
    """
    failed = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    counts = (
        rows.groupBy(F.col(part).alias("part"), failed.alias("failed"))
        .agg(F.count("*").alias("n"), *[F.count_if(m).alias(f"mark{i}") for i, m in enumerate(marks)])
        .groupBy("part")
        .agg(F.collect_list(F.array(F.col("failed").cast("long"), "n", *[f"mark{i}" for i in range(len(marks))])).alias("counts"))
    )
    lost = ", ".join(f"{m}_lost long" for m in marks)
    columns = f"filter_order string, {COUNTS}{', ' if lost else ''}{lost}, shapley long"
    names = [c.split()[0] for c in columns.split(", ")]
    types = [{"int": pa.int32(), "string": pa.string(), "long": pa.int64()}[c.split()[1]] for c in columns.split(", ")]
    kind = counts.schema["part"].dataType.simpleString()

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, own in enumerate(batch.column(1).to_pylist()):
                table = np.zeros((1 << len(filters), 1 + len(marks)), dtype=np.int64)
                for number, *values in own:
                    table[number] = values
                found = audit_part(table, filters)
                same = batch.column(0).take(pa.array([i] * len(found)))
                yield pa.RecordBatch.from_arrays([same, *map(pa.array, zip(*found, strict=True), types)], ["part", *names])

    return counts.mapInArrow(audited, f"part {kind}, {columns}")


def text_failures(text: Column) -> dict[str, Column]:
    """Four filters on a text: too short, too repetitive, too many capitals, odd signs.

    Words are whatever stands between white space of ASCII; a null text counts as empty.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, WHITE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals.cast("long") > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def repeated_texts(rows: DataFrame) -> DataFrame:
    """``rows`` with ``E``: whether the text of a smaller ``doc_id`` has the same ``digest``.

    Rows without an id repeat nothing and are repeated by nothing.
    """
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # Joined by text and id, so that a text with many copies is spread over all tasks.
    return rows.join(first, ["digest", "doc_id"], "left").withColumn("E", F.col("doc_id").isNotNull() & F.col("first").isNull())


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interactions of five filters on texts, per ``source`` (null: empty).

    The filters are those of :func:`text_failures` and ``E``, repeats of a text whose id is
    smaller. Other columns than ``doc_id``, ``text`` and ``source`` are ignored. ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; of several labels of an id the greatest holds, and
    ids without a label are neither good nor toxic.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = settled(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            *[c.alias(name) for name, c in text_failures(F.col("text")).items()],
        )
    )
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic")
    )
    return filter_interactions(repeated_texts(read).join(marked, "doc_id", "left"), "part", list("ABCDE"), ["good", "toxic"])


def document_filter_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Interactions of the text filters over all documents."""
    return audit_documents(corpus_table(spark, tables, "documents"), corpus_table(spark, tables, "labels"))
