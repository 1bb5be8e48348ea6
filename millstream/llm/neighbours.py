"""Approximate nearest neighbours from a forest of random-projection trees.

Each tree halves a bounded sample again and again along a random direction. Every vector
is filed in one leaf of each tree. A query goes through all trees at once with a shared
priority queue: the leaf whose borders are closest comes next, whichever tree it is in.
The vectors of the leaves that it visits are ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.llm.tables import corpus_table, settled, task_rows
from millstream.llm.vectors import matrix, usable

#: Vectors that the trees are fitted on, at most; all are indexed.
SAMPLE_ROWS = 10_000
#: Trees, levels of each, and leaves that a query visits in all trees together, at least.
TREES, DEPTH, VISITS = 12, 5, 64
#: Vectors of a leaf that are compared at once.
PART_ROWS = 4096


def fit_trees(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directions and thresholds of all inner nodes, by tree; node n has children 2n+1 and 2n+2."""
    rng = np.random.default_rng(0)
    inner = 2**DEPTH - 1
    directions = rng.normal(size=(TREES, inner, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    limits = np.zeros((TREES, inner))
    for tree in range(TREES):
        rows = {0: np.arange(len(sample))}
        for node in range(inner):
            own = rows.pop(node)
            at = sample[own] @ directions[tree, node]
            limits[tree, node] = np.median(at) if len(own) else 0.0
            rows[2 * node + 1], rows[2 * node + 2] = own[at <= limits[tree, node]], own[at > limits[tree, node]]
    return directions, limits


def leaves_of(margins: np.ndarray) -> np.ndarray:
    """The leaf of each vector in each tree, from its margins (vectors, trees, nodes)."""
    at = np.zeros(margins.shape[:2], dtype=np.int64)
    for _ in range(DEPTH):
        at = 2 * at + 1 + (np.take_along_axis(margins, at[:, :, None], 2)[:, :, 0] > 0)
    return at - (2**DEPTH - 1) + np.arange(margins.shape[1]) * 2**DEPTH


def visited(margins: np.ndarray, visits: int, held: list[int], enough: int) -> list[int]:
    """The leaves that one query visits, the nearest first, from its margins (trees, nodes).

    ``held`` has the number of vectors in each leaf. It goes on after ``visits`` leaves until
    those of one tree, which share no vector, hold ``enough`` of them.
    """
    inner, found, seen = margins.shape[1], [], [0] * len(margins)
    queue = [(0.0, tree, 0) for tree in range(len(margins))]
    margins = margins.tolist()
    while queue and (len(found) < visits or max(seen) < enough):
        away, tree, node = heapq.heappop(queue)
        while node < inner:
            margin = margins[tree][node]
            near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
            heapq.heappush(queue, (away + margin * margin, tree, far))
            node = near
        found.append(node - inner + tree * (inner + 1))
        seen[tree] += held[found[-1]]
    return found


def best_of(
    query: np.ndarray, own: int, x: np.ndarray, ids: np.ndarray, held: np.ndarray, products: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best of the ``held`` rows of ``x``, the smaller ids of equal scores.

    A matrix product may differ in its last digits for equal vectors. It only tells which rows can
    be among the best; these are summed again one by one, so that equal vectors have equal scores.
    """
    error = len(query) * 1e-15 * (np.abs(x[held]) @ np.abs(query))
    rows = ids[held] != own
    if rows.sum() > k:
        least = np.partition((products - error)[rows], -k)[-k]
        rows &= products + error >= least
    rows = held[rows]
    scores = (x[rows] * query).sum(axis=1)
    order = np.lexsort((ids[rows], -scores))[:k]
    return ids[rows][order], scores[order]


def nearest(vectors: DataFrame, is_query: F.Column, k: int = 20, visits: int = VISITS) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, by inner product.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; ``is_query`` marks the queries among
    them. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores rank
    the smaller id first. Vectors that are null, empty or zero, hold null or non-finite
    components, or differ in length from the first of the sample take no part.
    """
    rows = usable(vectors)
    schema = "query_id long, rank int, vec_id long, score double"
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    if not sample.num_rows:
        return rows.sparkSession.createDataFrame([], schema)
    size = len(sample.column("embedding")[0])
    sample = sample.filter(pa.array([len(v) == size for v in sample.column("embedding")]))
    shared = rows.sparkSession.sparkContext.broadcast(fit_trees(matrix(sample.column("embedding"))))
    rows = rows.where(F.size("embedding") == size).withColumn("query", F.coalesce(is_query, F.lit(False)))

    def margins_of(rows: pa.RecordBatch) -> np.ndarray:
        directions, limits = shared.value
        return np.einsum("nd,tid->nti", matrix(rows.column("embedding")), directions, optimize=True) - limits

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1024):
                rows = batch.slice(part, 1024)
                yield rows.append_column("stay", pa.array(leaves_of(margins_of(rows)).tolist(), pa.list_(pa.int64())))

    placed = settled(rows.mapInArrow(filed, "vec_id long, embedding array<double>, query boolean, stay array<long>"))
    held = [0] * (TREES * 2**DEPTH)
    for leaf, count in placed.select(F.explode("stay").alias("leaf")).groupBy("leaf").count().collect():
        held[leaf] = count

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 1024):
                rows = batch.slice(part, 1024)
                visit = [visited(m, visits, held, k + 1) for m in margins_of(rows)]
                yield rows.append_column("visit", pa.array(visit, pa.list_(pa.int64())))

    queries = placed.where("query").select("vec_id", "embedding")
    sent_out = settled(queries.mapInArrow(sent, "vec_id long, embedding array<double>, visit array<long>"))
    stay = placed.select("vec_id", "embedding", F.explode("stay").alias("leaf"))
    parts = stay.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    stay = stay.join(parts, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    ask = sent_out.select("vec_id", "embedding", F.explode("visit").alias("leaf")).join(parts, "leaf")
    # The queries of a leaf are cut into blocks too, and each block meets each part.
    blocks = ask.groupBy("leaf").agg(F.ceil(F.count("*") / PART_ROWS).alias("blocks"))
    stay = stay.join(blocks, "leaf").withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
    ask = (
        ask.join(blocks, "leaf")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        .withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)")))
    )
    task = F.xxhash64("leaf", "part", "block").alias("task")
    both = stay.select(task, F.lit(False).alias("asks"), "vec_id", "embedding").unionByName(
        ask.select(task, F.lit(True).alias("asks"), "vec_id", "embedding")
    )

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in task_rows(batches):
            asks = rows.column("asks").to_numpy()
            ids, x = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding"))
            order = np.argsort(ids, kind="stable")
            held = order[~asks[order]]
            for start in range(0, int(asks.sum()), 256) if len(held) else []:
                queries = np.flatnonzero(asks)[start : start + 256]
                best = [best_of(x[q], ids[q], x, ids, held, products, k) for q, products in zip(queries, x[queries] @ x[held].T, strict=True)]
                found = [pa.array(np.concatenate(part)) for part in zip(*best, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[queries], [len(b[0]) for b in best])), *found], ["query_id", "vec_id", "score"])

    found = (
        both.repartition("task").sortWithinPartitions("task").mapInArrow(ranked, "query_id long, vec_id long, score double").distinct()
    )
    by_rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(corpus_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
