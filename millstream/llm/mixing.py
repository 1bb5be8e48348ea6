"""Mixing a corpus to target weights along a tree of domains, languages and sources.

A token budget is passed down the tree by weight. A branch can give at most its
tokens times the largest number of epochs; what it lacks goes to its siblings in
proportion to their weights, and only what a whole family lacks reaches the
branches beside its parent. A leaf then gives whole epochs and, from the next
epoch's seeded order, the documents that fill the rest of its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millstream.llm.tables import corpus_table, settled

LEVELS = ("domain", "lang", "source")
#: Relative weights of the branches that differ from 1.
WEIGHTS = {"domain": {"table": 0.25}, "lang": {"en": 3.0}, "source": {}}
#: Documents in a slice of a leaf's order, on average.
SLICE_ROWS = 1000


def with_domain(docs: DataFrame) -> DataFrame:
    """Adds ``domain``: ``table`` for texts laid out in columns with bars, else ``prose``."""
    return docs.withColumn("domain", F.when(F.col("text").contains(" | "), "table").otherwise("prose"))


def word_count(text: str) -> F.Column:
    """Number of words between white space; 0 for null and empty texts."""
    trimmed = F.trim(F.translate(text, "\t\n\r", "   "))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, " +"))).otherwise(0).cast("long")


def share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Splits ``budget`` among the nodes of each parent by ``weight``, none over ``capacity``.

    What full nodes can't take is shared by the others, again by weight.
    """
    family = Window.partitionBy(*parent)
    before = family.orderBy("_full_at", "_node").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    return (
        nodes.withColumn("_full_at", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("_taken", F.coalesce(F.sum("capacity").over(before), zero))
        .withColumn("_rest", F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), zero))
        .withColumn("_full", (F.col("weight") > 0) & (F.col("_taken") + F.col("_full_at") * F.col("_rest") <= F.col("budget")))
        .withColumn("_left", F.col("budget") - F.sum(F.when(F.col("_full"), F.col("capacity")).otherwise(zero)).over(family))
        .withColumn("_open", F.sum(F.when(F.col("_full"), zero).otherwise(F.col("weight"))).over(family))
        .withColumn(
            "budget",
            F.when(F.col("_full"), F.col("capacity"))
            .when(F.col("_open") > 0, F.col("_left") * F.col("weight") / F.col("_open"))
            .otherwise(zero),
        )
        .drop("_full_at", "_taken", "_rest", "_full", "_left", "_open")
    )


def leaf_budgets(leaves: DataFrame, levels: tuple[str, ...], weights: dict, budget: float, epochs: int) -> DataFrame:
    """The token budget of each leaf. ``leaves`` has the levels and ``tokens``."""

    def weight(level: str) -> Column:
        found = F.lit(1.0)
        for name, value in weights.get(level, {}).items():
            found = F.when(F.col(level) == name, F.lit(float(value))).otherwise(found)
        return found

    # Leaves that can't be drawn give their branches no capacity.
    for level in levels:
        leaves = leaves.where(weight(level) > 0)
    known = None
    for depth in range(1, len(levels) + 1):
        path = list(levels[:depth])
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(epochs)).alias("capacity")).withColumn("weight", weight(levels[depth - 1]))
        nodes = nodes.where("capacity > 0").withColumn("_node", F.col(levels[depth - 1]))
        if known is None:
            nodes = nodes.withColumns({"budget": F.lit(float(budget)), "_root": F.lit(0)})
            known = share_out(nodes, ["_root"]).drop("_root")
        else:
            known = share_out(nodes.join(known.select(*path[:-1], "budget"), path[:-1]), path[:-1])
    return known.select(*levels, "budget")


def mix(
    docs: DataFrame,
    levels: tuple[str, ...] = LEVELS,
    weights: dict | None = None,
    share: float = 1.0,
    epochs: int = 4,
    seed: int = 17,
) -> DataFrame:
    """Documents drawn so that their tokens follow the target weights.

    ``docs`` needs ``doc_id``, ``text`` and the ``levels``; a null level counts as a branch
    named ``""``. ``weights`` gives for each level the relative weights of its branches (1
    where none is given; 0 leaves a branch out). The budget is ``share`` times the tokens
    (words) of the input, and no document comes more than ``epochs`` times. Returns the
    columns of ``docs`` and ``epoch``, counted from 0, which replaces a column of that name;
    a document that is drawn again has a row for each epoch. A leaf exceeds its budget by
    less than one document; rows with equal ids are drawn together. Documents without
    words have no tokens to give and aren't drawn.
    """
    weights = WEIGHTS if weights is None else weights
    leaf = [f"_{c}" for c in levels]
    keys = {f"_{c}": F.coalesce(F.col(c).cast("string"), F.lit("")) for c in levels}
    narrow = settled(docs.select("doc_id", word_count("text").alias("tokens"), *(v.alias(k) for k, v in keys.items())))
    leaves = settled(narrow.groupBy(*leaf).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    named = {f"_{k}": v for k, v in weights.items()}
    plan = (
        leaves.join(leaf_budgets(leaves, tuple(leaf), named, share * total, epochs), leaf)
        .withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
        .withColumn("slices", F.ceil(F.col("rows") / SLICE_ROWS))
    )
    plan = settled(plan)
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed), "whole"), 11)
    placed = (
        narrow.where("tokens > 0")
        .join(plan.where("rest > 0.5").select(*leaf, "whole", "rest", "slices"), leaf)
        .withColumn("place", place)
        .withColumn("slice", F.floor(F.col("place") / F.lit(float(1 << 53)) * F.col("slices")))
    )
    # The slice of each leaf's order in which the budget runs out, then the document.
    sums = placed.groupBy(*leaf, "slice", "rest").agg(F.sum("tokens").alias("tokens"))
    so_far = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("slice"))
    last = (
        sums.withColumn("before", so_far - F.col("tokens"))
        .where("before < rest AND before + tokens >= rest")
        .select(*leaf, "slice", "before")
    )
    run = F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    ends = (
        placed.join(last, [*leaf, "slice"])
        .groupBy(*leaf, "place", "rest", "before")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("start", F.col("before") + run - F.col("tokens"))
        .where("start < rest")
        .groupBy(*leaf)
        .agg(F.max("place").alias("end"))
    )
    drawn = settled(plan.select(*leaf, "whole").join(ends, leaf, "left"))
    own = [c for c in docs.columns if c.lower() != "epoch"]
    partial = F.coalesce((place <= F.col("end")).cast("int"), F.lit(0))
    return (
        docs.select(*own, *(v.alias(k) for k, v in keys.items()))
        .where(word_count("text") > 0)
        .join(drawn, leaf)
        .withColumn("_times", F.col("whole") + partial)
        .where("_times > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        .select(*own, "epoch")
    )


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents drawn for a mix that favours English and prose, with their epochs."""
    docs = with_domain(corpus_table(spark, tables, "documents"))
    return mix(docs).select("doc_id", "domain", "lang", "source", "n_chars", "epoch")
