"""Near-duplicate vectors by lattice hashing.

Unit vectors are projected at random onto blocks of eight dimensions, and each block is
rounded to the nearest point of the E8 lattice, whose cells are nearly round. Vectors
that meet in a cell of one of several tables are compared exactly. Each vector is also
filed under the neighbouring cell that it is closest to, so that pairs on both sides of
a border meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.components import connected_components, spanning_links
from millstream.llm.tables import corpus_table, settled, task_rows
from millstream.llm.vectors import matrix, usable

#: Hash tables, lattice blocks of a cell, and lattice units for a vector of length 1.
TABLES, BLOCKS, SCALE = 12, 2, 4.0
#: Vectors of a crowded cell that are compared at once.
PART_ROWS = 1024


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The E8 point closest to each row of eight numbers, doubled to be whole."""

    def even(y: np.ndarray) -> np.ndarray:
        """The closest whole numbers with an even sum."""
        found = np.rint(y)
        off = y - found
        worst = np.argmax(np.abs(off), axis=1)
        rows = np.flatnonzero(found.sum(axis=1) % 2)
        found[rows, worst[rows]] += np.where(off[rows, worst[rows]] < 0, -1, 1)
        return found

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.rint(2 * np.where(nearer[:, None], half, whole)).astype(np.int64)


def cells(unit: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each unit vector in a table, and the neighbouring cell it is closest to."""
    size = unit.shape[1]
    rng = np.random.default_rng([table, size])
    blocks = [unit @ rng.normal(0, SCALE / 8, (size, 8)) for _ in range(BLOCKS)]
    steps = rng.integers(1, 1 << 62, (BLOCKS, 8)) | 1
    own, other, reach = np.full(len(unit), table), [], []
    for x, step in zip(blocks, steps, strict=True):
        point = nearest_lattice_point(x)
        rest = x - point / 2
        length = np.linalg.norm(rest, axis=1, keepdims=True)
        beyond = nearest_lattice_point(point / 2 + rest / np.maximum(length, 1e-9) * np.maximum(1.0, length + 0.2))
        own = own + point @ step
        other.append((beyond - point) @ step)
        reach.append(length[:, 0])
    nearest = np.argmax(reach, axis=0)
    return own, own + np.choose(nearest, other)


def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Vectors grouped by links of a cosine of at least ``cosine``.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; other columns are ignored. Returns
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    vec_id that links reach) and ``kept`` (whether that is the vector itself). Vectors that
    are null, empty or zero or hold null or non-finite components link with nothing, nor do
    vectors of different lengths; a null vec_id has a null component. Equal vectors are
    compared once, whatever their number.
    """
    good = usable(vectors)
    copies = settled(good.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("embedding")])
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                unit = matrix(rows.column("embedding"))
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                keys = np.stack([c for t in range(TABLES) for c in cells(unit, t)], axis=1) * 64 + int(size) % 64
                flat = pa.array(keys.ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * keys.shape[1], pa.int32()), flat)
                units = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * int(size), pa.int32()), pa.array(unit.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"), rows.column("copies"), units, lists], ["node", "copies", "unit", "cells"]
                )

    hashed = settled(copies.mapInArrow(filed, "node long, copies long, unit array<double>, cells array<long>"))
    places = hashed.select("node", F.explode(F.array_distinct("cells")).alias("cell"))
    crowded = places.groupBy("cell").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / PART_ROWS)
    # A crowded cell is cut into parts; each pair of parts is a task of its own.
    tasks = (
        places.join(crowded, "cell")
        .withColumns({"parts": parts, "part": F.pmod(F.xxhash64("node"), parts)})
        .withColumn("with", F.explode(F.expr("sequence(0L, parts - 1)")))
        .select("node", "cell", "part", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"))
        .withColumn("task", F.xxhash64("cell", "low", "high"))
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in task_rows(batches):
            unit, keys = matrix(rows.column("unit")), np.array(rows.column("cells").to_pylist())
            node, part = rows.column("node").to_numpy(), rows.column("part").to_numpy()
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            if part.min() < part.max():
                linked &= part[:, None] != part[None, :]
            i, j = np.nonzero(np.triu(linked))
            if not len(i):
                continue
            # A pair counts in the first cell that it shares only.
            first = np.full(len(i), np.iinfo(np.int64).max)
            for t in range(0, keys.shape[1], 2):
                for a in (0, 1):
                    for b in (0, 1):
                        same = keys[i, t + a] == keys[j, t + b]
                        first = np.where(same, np.minimum(first, keys[i, t + a]), first)
            new = first == rows.column("cell")[0].as_py()
            copies = rows.column("copies").to_numpy()
            found = np.bincount(i[new], copies[j[new]], len(node)) + np.bincount(j[new], copies[i[new]], len(node))
            some = np.flatnonzero(found)
            a, b = np.array(list(spanning_links(linked))).T
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([node[some], node[a]])),
                    pa.array(np.concatenate([node[some], node[b]])),
                    pa.array(np.concatenate([found[some].astype(np.int64), np.zeros(len(a), dtype=np.int64)])),
                ],
                ["a", "b", "links"],
            )

    found = settled(
        tasks.join(hashed, "node")
        .select("task", "cell", "part", "node", "copies", "unit", "cells")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(compared, "a long, b long, links long")
    )
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = connected_components(found.where("a <> b")).withColumnRenamed("vertex", "node")
    classes = copies.join(links, "node", "left").join(groups, "node", "left")
    rows = good.join(classes, "embedding").select(
        "vec_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    rest = vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(rows.select("vec_id"), "vec_id", "left_anti")
    return rows.unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )


def grouped_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_vectors(corpus_table(spark, tables, "embeddings"))
