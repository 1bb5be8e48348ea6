"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Each positive of an anchor opens a window of scores, from ``low`` to ``high`` percent of its own.
The windows overlap, but their upper ends cut the scores into slots that don't. One pass over
all rows keeps the best few of each slot, which is all that any window can need: its negatives
are the best of its own slot and the slots below, merged from the lowest slot upwards.

Anchors and rows are compared in cells of a grid, a bounded number of each at a time, so
neither passes through the driver or one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.llm.tables import settled

#: Anchors and rows that a cell of the grid holds on average, at most.
ANCHORS, ROWS = 1 << 12, 1 << 20
#: Rows that are compared with a cell's anchors at once.
STEP_ROWS = 512
#: Products summed in double precision stay exact below this.
EXACT = 2.0**53
NONE = np.iinfo(np.int64).min


def products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles; beyond 64 bits, the nearest such number."""
    size = one.shape[1]
    if not size or np.abs(one).max(initial=0) * np.abs(two).max(initial=0) * size < EXACT:
        return (one @ two.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(one) @ whole(two).T, -(2**63) + 1, 2**63 - 1).astype(np.int64)


class BestRows:
    """The ``count`` best rows of each anchor and slot so far: higher scores first, then smaller ids."""

    def __init__(self, anchors: int, slots: int, count: int) -> None:
        self.slots, self.count = slots, count
        self.group = self.score = self.row = np.zeros(0, dtype=np.int64)
        #: The worst row that a full slot holds.
        self.least = np.full(anchors * slots, NONE)
        self.last = np.full(anchors * slots, np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, slot: np.ndarray, rows: np.ndarray) -> None:
        """``scores`` and ``slot`` (-1: none) have a line for each anchor and a column for each of ``rows``."""
        group = slot + np.arange(len(slot))[:, None] * self.slots
        least = self.least[group]
        better = (slot >= 0) & ((scores > least) | ((scores == least) & (rows < self.last[group])))
        anchor, column = np.nonzero(better)
        if not len(anchor):
            return
        group = np.concatenate([self.group, group[anchor, column]])
        score = np.concatenate([self.score, scores[anchor, column]])
        row = np.concatenate([self.row, rows[column]])
        order = np.lexsort((row, -score, group))
        group, score, row = group[order], score[order], row[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        keep = place < self.count
        self.group, self.score, self.row = group[keep], score[keep], row[keep]
        full = place == self.count - 1
        self.least[group[full]], self.last[group[full]] = score[full], row[full]


def scaled(column: pa.Array, scale: int) -> np.ndarray:
    """Lists of equal length as rows of ``floor(scale * x)``."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.floor(scale * flat.reshape(len(column), -1 if len(flat) else 0).astype(np.float64))


def slots_of(scores: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The last limit of its anchor that each score doesn't exceed, as limits fall; -1 if it exceeds all."""
    slot = np.full(scores.shape, -1, dtype=np.int64)
    for column in limits.T:
        slot += scores <= column[:, None]
    return slot


def compare_cells(batches: Iterator[pa.RecordBatch], scale: int, slots: int, count: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor and slot within each cell, whose anchors come first.

    Without slots, rows with the anchor's label are compared, else those with another one.
    """
    cell, best = None, {}

    def found() -> Iterator[pa.RecordBatch]:
        for ids, _, _, _, held in best.values():
            anchor, slot = np.divmod(held.group, held.slots)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[anchor]), pa.array(slot), pa.array(held.score), pa.array(held.row)], ["anchor_id", "slot", "score", "vec_id"]
            )

    waiting: list[pa.RecordBatch] = []

    def open_cell() -> None:
        """Groups the anchors of the cell by the length of their vectors."""
        anchors = pa.Table.from_batches(waiting).combine_chunks()
        waiting.clear()
        sizes = anchors["size"].to_numpy()
        for size in np.unique(sizes):
            own = anchors.filter(pa.array(sizes == size)).combine_chunks()
            ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
            limits = own["limits"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) if slots else None
            best[int(size)] = (ids, labels, scaled(own["vector"].combine_chunks(), scale), limits, BestRows(len(ids), slots or 1, count))

    for batch in batches:
        cells, is_anchor = batch.column("cell").to_numpy(), batch.column("is_anchor").to_numpy(zero_copy_only=False)
        sizes = batch.column("size").to_numpy()
        kind = np.stack([cells, ~is_anchor, np.where(is_anchor, 0, sizes)], axis=1)
        cuts = [0, *(np.flatnonzero((kind[1:] != kind[:-1]).any(axis=1)) + 1).tolist(), len(cells)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a == b:
                continue
            if cells[a] != cell:
                yield from found()
                cell = cells[a]
                best.clear()
                waiting.clear()
            if is_anchor[a]:
                waiting.append(batch.slice(a, b - a))
                continue
            if waiting:
                open_cell()
            if int(sizes[a]) not in best:
                continue
            ids, labels, vectors, limits, held = best[int(sizes[a])]
            for start in range(a, b, STEP_ROWS):
                part = batch.slice(start, min(STEP_ROWS, b - start))
                rows, own = part.column("vec_id").to_numpy(), part.column("label").to_numpy()
                scores = products(vectors, scaled(part.column("vector"), scale))
                same = labels[:, None] == own
                if slots:
                    slot = np.where(same, -1, slots_of(scores, limits))
                else:
                    slot = np.where(same & (ids[:, None] != rows), 0, -1)
                held.add(scores, slot, rows)
    yield from found()


def best_rows(anchors: DataFrame, rows: DataFrame, scale: int, slots: int, count: int) -> DataFrame:
    """``anchor_id``, ``slot``, ``score`` and ``vec_id`` of the ``count`` best rows of each slot, with their ``place``."""
    spark = rows.sparkSession
    blocks = max(1, -(-anchors.count() // ANCHORS))
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS))

    def spread(df: DataFrame, own: int, other: int) -> tuple[Column, Column]:
        """The block of each row, and all blocks of the other side."""
        return F.pmod(F.xxhash64("vec_id"), F.lit(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long")))

    block, every_group = spread(anchors, blocks, groups)
    group, every_block = spread(rows, groups, blocks)
    columns = ["vec_id", "label", "vector", "limits", F.size("vector").alias("size")]
    left = anchors.select(*columns, F.lit(True).alias("is_anchor"), block.alias("block"), every_group.alias("group"))
    right = rows.withColumn("limits", F.lit(None).cast("array<long>")).select(
        *columns, F.lit(False).alias("is_anchor"), every_block.alias("block"), group.alias("group")
    )
    cells = left.unionByName(right).withColumn("cell", F.col("block") * groups + F.col("group")).drop("block", "group")
    found = (
        cells.repartitionById(blocks * groups, F.col("cell").cast("int"))
        .sortWithinPartitions("cell", F.desc("is_anchor"), "size")
        .mapInArrow(
            partial(compare_cells, scale=scale, slots=slots, count=count), "anchor_id long, slot long, score long, vec_id long"
        )
    )
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)


def window_negatives(positives: list[dict], slots: dict[int, list[dict]], count: int, low: int) -> Iterator[tuple[dict, list[dict]]]:
    """Each positive with its negatives, best first.

    ``slots`` has the best rows below each positive's upper limit and above the next one's.
    """
    merged: list[dict] = []
    for slot in reversed(range(len(positives))):
        merged = (slots.get(slot, []) + merged)[:count]
        yield positives[slot], [n for n in merged if 100 * n["score"] >= low * positives[slot]["score"]]


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels that aren't too near.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``; other columns are
    ignored. ``anchors`` is the condition that makes a row an anchor. Components are rounded down to
    multiples of ``1 / scale``, so that scores are whole numbers and equal on every machine. A score
    is the inner product of two such vectors; higher ones come first, then smaller ids. An anchor's
    positives are its ``positives`` best other rows of the same label. Their negatives are the
    ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of the positive.

    Rows without an id, label or vector, or with a null or non-finite component, take no part; vectors
    of different lengths aren't compared. Of several rows with an anchor's id, the least by label and
    vector is the anchor; as positives and negatives, repeated rows count as often as they occur.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"
    finite = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    rows = (
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), anchors.alias("chosen"))
        .where(usable)
        .where(finite)
    )
    chosen = rows.where("chosen").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*")
    rows = rows.drop("chosen")

    nearest = best_rows(chosen.withColumn("limits", F.lit(None).cast("array<long>")), rows, scale, 0, positives)
    entry = F.struct("place", "score", "vec_id")
    found = settled(nearest.groupBy("anchor_id").agg(F.array_sort(F.collect_list(entry)).alias("positives")))

    # A positive's limit is the greatest whole score within its window; missing positives have no slot.
    limit = f"cast(floor(cast(p.score AS decimal(38, 0)) * {high} / 100) AS long)"
    padded = f"concat(transform(positives, p -> {limit}), array_repeat({NONE + 1}L, {positives} - size(positives)))"
    limited = chosen.join(found, chosen["vec_id"] == found["anchor_id"]).select("vec_id", "label", "vector", F.expr(padded).alias("limits"))
    entry = F.struct("slot", "place", "score", "vec_id")
    slots = best_rows(limited, rows, scale, positives, negatives).groupBy("anchor_id").agg(F.array_sort(F.collect_list(entry)).alias("slots"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        for batch in batches:
            out = []
            for anchor in batch.to_pylist():
                slots: dict[int, list[dict]] = {}
                for row in anchor["slots"]:
                    slots.setdefault(row["slot"], []).append(row)
                for p, near in window_negatives(anchor["positives"], slots, negatives, low):
                    out += [(anchor["anchor_id"], p["vec_id"], i, n["vec_id"], p["score"], n["score"]) for i, n in enumerate(near, 1)]
            if out:
                columns = [pa.array(c, pa.int32() if name == "rank" else pa.int64()) for name, c in zip(names, zip(*out, strict=True), strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return found.join(slots, "anchor_id").mapInArrow(
        windows, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
