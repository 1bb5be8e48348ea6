"""Jaccard self-join of documents on word shingles, by a token-group matrix.

Documents with equal shingle sets count once. The others are partitioned into groups of
similar documents, whose min-hash keys meet. Each document is first compared with the
leader of its group, which connects most near copies at the cost of one comparison
each. Only keys under which unconnected documents still meet need more: there the
documents are cut into blocks, each document is held against the union of the other
block's shingles, and only those whose overlap with that union could still reach the
threshold are compared with the block's members.

Every comparison is exact. The number of keys follows from the threshold, so that two
similar sets meet under none of them with a probability of at most ``MISSED``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.components import connected_components, spanning_links
from millstream.llm.shingles import mixed, shingle_sets
from millstream.llm.tables import corpus_table, settled, task_rows, tidy

#: Documents that a block holds on average, at most.
GROUP_ROWS = 256
#: Least hashes that make up one key.
KEY_HASHES = 3
#: Chance that two sets right at the threshold have no key in common.
MISSED = 1e-10
#: Leaders that a document is compared with before whole groups are. Results don't depend on it.
LEADERS = 2
#: Slots of the list of wanted ids: 2 to this power.
SLOT_BITS = 20
#: Matrix cells that are held at once while two blocks are compared.
BLOCK_CELLS = 1 << 22


def key_steps(percent: int) -> np.ndarray:
    """A multiplier for each hash of each key, one row per key."""
    keys = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** KEY_HASHES)) if percent < 100 else 1
    return mixed(np.arange(1, keys * KEY_HASHES + 1, dtype=np.uint64)).reshape(keys, KEY_HASHES) | np.uint64(1)


def group_keys(tokens: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Keys that similar sets are likely to share: the least hashes under several orders."""
    least = np.full(steps.size, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(tokens), 1024):
        np.minimum(least, (tokens[start : start + 1024] * steps.reshape(-1, 1)).min(axis=1), out=least)
    return mixed((mixed(least.reshape(steps.shape)) * steps).sum(axis=1, dtype=np.uint64)).view(np.int64)


def set_key(tokens: np.ndarray) -> bytes:
    """16 bytes that equal sets share."""
    mixed = tokens * np.uint64(0x9FB21C651E98DF25)
    mixed ^= mixed >> np.uint64(29)
    return (
        np.array([np.bitwise_xor.reduce(tokens), mixed.sum(dtype=np.uint64)], dtype=np.uint64).tobytes()
        if len(tokens)
        else b""
    )


def similar_pairs(
    one: list[np.ndarray], two: list[np.ndarray] | None, percent: int
) -> Iterator[tuple[int, int]]:
    """Positions (i, j) of sets with a Jaccard similarity of ``percent`` or more.

    Compares ``one`` with ``two``, or with itself if ``two`` is None. Of sets that are
    connected through each other, only links that connect them are returned.
    """
    sets = one if two is None else one + two
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    if two is None:
        shared = seen > 1
        other = shared[column]
    else:
        first = owner < len(one)
        in_one = np.bincount(column[first], minlength=len(values)) > 0
        in_two = np.bincount(column[~first], minlength=len(values)) > 0
        shared = in_one & in_two
        other = shared[column]
    # The other side's union of shingles bounds what any of its members can share.
    bound = np.bincount(owner[other], minlength=len(sets))
    open_rows = np.flatnonzero(100 * bound >= percent * sizes)
    if len(open_rows) < 2:
        return
    row_of = np.full(len(sets), -1)
    row_of[open_rows] = np.arange(len(open_rows))
    keep = other & (row_of[owner] >= 0)
    rows, (cols, column) = row_of[owner[keep]], np.unique(column[keep], return_inverse=True)
    common = np.zeros((len(open_rows), len(open_rows)), dtype=np.float32)
    width = max(1, BLOCK_CELLS // len(open_rows))
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for start in range(0, len(cols), width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(open_rows), min(width, len(cols) - start)), dtype=np.float32)
        block[rows[a:b], column[a:b] - start] = 1
        common += block @ block.T
    size = sizes[open_rows]
    linked = (100 + percent) * common.astype(np.int64) >= percent * (size[:, None] + size[None, :])
    np.fill_diagonal(linked, False)
    if two is not None:
        side = open_rows < len(one)
        linked &= side[:, None] != side[None, :]
    for i, j in spanning_links(linked):
        yield int(open_rows[i]), int(open_rows[j])


def linked_texts(docs: DataFrame, wanted: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between the two sides of each task, or within its only side.

    ``wanted`` has ``doc_id``, ``set_key``, ``task`` and ``side`` (0 or 1). Texts travel
    as they are: they take less room than their hashed shingles.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in task_rows(batches):
            nodes, side = rows.column("doc_id").to_numpy(), rows.column("side").to_numpy()
            tokens = [t for part in rows.column("text").chunks for t in shingle_sets(part, words)]
            # Another text may carry the same id.
            own = np.array([set_key(t) == k for t, k in zip(tokens, rows.column("set_key").to_pylist(), strict=True)])
            one, two = np.flatnonzero(own & (side == 0)), np.flatnonzero(own & (side == 1))
            order = nodes[np.concatenate([one, two])]
            others = [tokens[i] for i in two] if side.any() else None
            found = list(similar_pairs([tokens[i] for i in one], others, percent)) if len(order) > 1 else []
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(order[a]), pa.array(order[b])], ["a", "b"])

    # Most texts have no near copy; a list of bounded length keeps them out of the shuffle.
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << SLOT_BITS)).alias("slot")
    wanted = settled(wanted)
    return settled(
        docs.withColumn("slot", slot)
        .join(F.broadcast(wanted.select(slot).distinct()), "slot", "left_semi")
        .join(wanted, "doc_id")
        .select("doc_id", "text", "set_key", "task", "side")
        .repartition("task")
        .sortWithinPartitions("task")
        .mapInArrow(tidy(compared), "a long, b long")
    )


def open_keys(uses: DataFrame, links: DataFrame, turn: int) -> DataFrame:
    """The rows of ``uses`` whose key still joins unconnected documents, with the key's leader.

    Leaders come first in an order of all documents that changes with ``turn``, so that
    the keys of one group mostly agree on theirs.
    """
    found = connected_components(links).withColumnRenamed("vertex", "node")
    now = uses.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    leader = F.struct(F.xxhash64("node", F.lit(turn)).alias("place"), "node", "set_key", "component")
    keys = (
        now.groupBy("key")
        .agg(F.min(leader).alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("key", "leader")
    )
    return now.join(keys, "key")


def leader_tasks(rows: DataFrame) -> DataFrame:
    """Each document against one leader that it isn't connected with."""
    led = settled(
        rows.where("component <> leader.component")
        .groupBy("node", "set_key")
        .agg(F.min("leader").alias("leader"))
        .select("node", "set_key", F.col("leader.node").alias("leader"), F.col("leader.set_key").alias("leader_key"))
    )
    parts = led.groupBy("leader", "leader_key").agg(F.ceil(F.count("*") / GROUP_ROWS).alias("parts"))
    task = F.xxhash64("leader", "leader_key", "part").alias("task")
    followers = led.join(parts, ["leader", "leader_key"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    leaders = parts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return followers.select(F.col("node").alias("doc_id"), "set_key", task, F.lit(1).alias("side")).unionByName(
        leaders.select(F.col("leader").alias("doc_id"), F.col("leader_key").alias("set_key"), task, F.lit(0).alias("side"))
    )


def block_tasks(rows: DataFrame) -> DataFrame:
    """All pairs of blocks that may link unconnected documents of a group.

    Connected documents that fill a block have blocks of their own, which aren't compared
    with each other; the rest of the group shares blocks.
    """
    members = settled(
        rows.select(F.xxhash64("leader.node", "leader.set_key").alias("team"), "node", "set_key", "component").distinct()
    )
    connected = members.groupBy("team", "component").agg(F.count("*").alias("rows"))
    connected = connected.withColumn("own", F.when(F.col("rows") >= GROUP_ROWS, F.col("component")))
    large = connected.where("own IS NOT NULL").select("team", "component", "own")
    kind = F.struct(F.col("own").isNotNull().alias("connected"), F.coalesce("own", F.lit(0)).alias("component")).alias("kind")
    kinds = settled(connected.groupBy("team", kind).agg(F.ceil(F.sum("rows") / GROUP_ROWS).alias("parts"), F.sum("rows").alias("rows")))
    placed = (
        members.join(large, ["team", "component"], "left")
        .select("team", "node", "set_key", kind)
        .join(kinds, ["team", "kind"])
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    )

    def numbered(parts: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    one = kinds.select("team", F.col("kind").alias("kind_one"), F.col("parts").alias("parts_one"), "rows")
    two = kinds.select("team", F.col("kind").alias("kind_two"), F.col("parts").alias("parts_two"))
    tasks = (
        one.join(two, "team")
        .where("kind_one < kind_two OR (kind_one = kind_two AND NOT kind_one.connected AND rows > 1)")
        .withColumn("part_one", numbered("parts_one"))
        .withColumn("part_two", numbered("parts_two"))
        .where("kind_one < kind_two OR part_one <= part_two")
        .withColumn("task", F.xxhash64("team", "kind_one", "kind_two", "part_one", "part_two"))
    )
    same = "kind_one = kind_two AND part_one = part_two"
    sides = tasks.select("team", F.col("kind_one").alias("kind"), F.col("part_one").alias("part"), "task", F.lit(0).alias("side"))
    sides = sides.unionByName(
        tasks.where(f"NOT ({same})").select(
            "team", F.col("kind_two").alias("kind"), F.col("part_two").alias("part"), "task", F.lit(1).alias("side")
        )
    )
    return placed.join(sides, ["team", "kind", "part"]).select(F.col("node").alias("doc_id"), "set_key", "task", "side")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets are similar, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents
    link if ``100 * |A & B| >= percent * |A | B|`` for their sets of distinct
    ``words``-word shingles (shorter texts: the whole word sequence). Returns one row
    per input row: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id that links reach. Null and empty texts link with nothing. Rows that share
    a doc_id count as one document with several texts; a null doc_id keeps its row,
    links with nothing and has a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    steps = key_steps(percent)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, keys = [], [], []
            for tokens in shingle_sets(batch.column(1), words):
                sizes.append(len(tokens))
                names.append(set_key(tokens))
                keys.append(group_keys(tokens, steps))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_key", "keys"],
            )

    sets = settled(docs.mapInArrow(tidy(described), "doc_id long, n_shingles long, set_key binary, keys array<long>"))
    distinct_sets = settled(
        sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys"))
    )
    uses = distinct_sets.select("node", "set_key", F.explode("keys").alias("key"))
    shared = uses.groupBy("key").agg(F.count("*").alias("users")).where("users > 1").select("key")
    uses = settled(uses.join(shared, "key"))

    # Texts that share an id belong together.
    texts_of = sets.where("doc_id IS NOT NULL").join(distinct_sets.select("set_key", "node"), "set_key")
    several = sets.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count_distinct("set_key").alias("texts")).where("texts > 1")
    links = settled(texts_of.join(several, "doc_id").select(F.col("doc_id").alias("a"), F.col("node").alias("b")).distinct())
    for turn in range(LEADERS + 1):
        tasks = (leader_tasks if turn < LEADERS else block_tasks)(settled(open_keys(uses, links, turn)))
        links = links.unionByName(linked_texts(docs, tasks, words, percent))
    classes = distinct_sets.select("set_key", "node").join(
        connected_components(links).withColumnRenamed("vertex", "node"), "node", "left"
    )
    return sets.join(classes.select("set_key", F.coalesce("component", "node").alias("component")), "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def near_copies_by_words(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped at a similarity of 90% on three-word shingles."""
    return similar_documents(corpus_table(spark, tables, "documents"), words=3, percent=90)
