"""Connected components of a link table, without collecting any component.

Alternates two steps until nothing changes: every vertex's larger neighbours are
linked to its smallest neighbour, then its smaller neighbours are. Each step is
one aggregation (combined before the shuffle) and one equi-join, so a component
that holds a large share of all vertices is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import settled


def _star(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Links from each vertex's neighbours on one side to its smallest neighbour."""
    smallest = links.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    side = F.col("b") > F.col("a") if keep_larger else F.col("b") < F.col("a")
    moved = links.where(side).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not keep_larger:
        moved = moved.unionByName(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked vertex.

    ``links`` has two columns of 64-bit ids; order, repeats, self-links and nulls
    don't matter. Returns ``vertex`` and ``component``, the smallest id that links
    reach; vertices without a link to another have no row.
    """
    a, b = links.columns[:2]
    now = settled(
        links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .select(F.greatest(a, b).cast("long").alias("a"), F.least(a, b).cast("long").alias("b"))
        .where("a > b")
        .distinct()
    )
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return now.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = settled(_star(_star(both, keep_larger=True), keep_larger=False))


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Just enough links of a symmetric matrix to connect all that it connects."""
    waiting = linked.any(axis=1)
    while waiting.any():
        reached = [int(np.argmax(waiting))]
        waiting[reached[0]] = False
        for i in reached:
            found = np.flatnonzero(linked[i] & waiting)
            waiting[found] = False
            reached.extend(found.tolist())
            for j in found.tolist():
                yield i, j
