"""Shards under a byte limit by extendible hashing.

A directory is indexed by the leading bits of each row's hash. It starts as one
bucket, and only buckets over the limit are split on another bit, so shards
differ in depth and adding data splits few of them. The search works on sums per
hash prefix: ``ROUND_BITS`` bits are resolved by each pass over the rows of the
buckets that are still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import corpus_table, settled

#: Hash bits resolved by one pass, and all bits that the directory may use.
ROUND_BITS, ALL_BITS = 12, 60


def _directory(rows: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """For each prefix of ``high`` bits, the least depth at which its bucket fits.

    The depth is null where the bucket is still too large at ``high`` bits.
    """
    fine = rows.groupBy(F.shiftrightunsigned("_hash", 64 - high).alias("_fine")).agg(
        F.sum("_bytes").alias("bytes"), F.count("*").alias("rows")
    )
    steps = fine.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(_fine, {high} - depth)")
    )
    buckets = steps.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    fits = buckets.where((F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == ALL_BITS))
    first = steps.select("_fine", "depth", "prefix").join(fits, ["depth", "prefix"])
    return fine.select("_fine").join(
        first.groupBy("_fine").agg(F.min(F.struct("depth", "prefix", "bytes", "rows")).alias("_at")), "_fine", "left"
    )


def assign_shards(rows: DataFrame, key: Column, size: Column, limit: int) -> DataFrame:
    """``rows`` with the shard that each belongs to.

    Adds ``shard`` (the hash bits that lead to it, empty if everything fits into one),
    ``shard_depth``, ``shard_bytes`` and ``shard_rows``; they replace columns of these
    names. No shard holds more than ``limit`` bytes unless it is a single row that is
    larger. Rows with equal keys stay together as long as they fit; the rows of a larger
    key are spread by row. Null keys count as one key, null sizes as zero. An empty table
    gives an empty result. The rows are kept in the checkpoint folder meanwhile, so pass
    only the columns that are needed.
    """
    if limit <= 0:
        raise ValueError("limit must be positive")
    added = ["shard", "shard_depth", "shard_bytes", "shard_rows"]
    own = [c for c in rows.columns if c.lower() not in added]
    by_key = F.xxhash64(key).bitwiseAND(F.lit(-1 << 32))
    by_row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 32)
    left = settled(
        rows.withColumns({"_hash": by_key.bitwiseOR(by_row), "_bytes": F.coalesce(size.cast("long"), F.lit(0))}).select(
            *own, "_hash", "_bytes"
        )
    )
    done = None
    for low in range(0, ALL_BITS, ROUND_BITS):
        high = low + ROUND_BITS
        directory = settled(_directory(left, low + (low > 0), high, limit))
        found = left.withColumn("_fine", F.shiftrightunsigned("_hash", 64 - high)).join(directory, "_fine")
        ready = found.where("_at IS NOT NULL").select(
            *own,
            F.expr("if(_at.depth = 0, '', lpad(bin(_at.prefix), _at.depth, '0'))").alias("shard"),
            *(F.col(f"_at.{c}").alias(f"shard_{c}") for c in ("depth", "bytes", "rows")),
        )
        done = ready if done is None else done.unionByName(ready)
        if directory.where("_at IS NULL").isEmpty():
            break
        left = found.where("_at IS NULL").select(*own, "_hash", "_bytes")
    return done


def write_shards(rows: DataFrame, path: str) -> None:
    """Write assigned rows as Parquet, one folder for each shard, under a new ``path``."""
    spread = rows.withColumn("shard", F.concat(F.lit("b"), "shard"))
    spread.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables: str, limit: int = 4 << 20) -> DataFrame:
    """Every document's shard, none over ``limit`` bytes of UTF-8 text."""
    docs = corpus_table(spark, tables, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return assign_shards(docs, F.col("doc_id"), F.col("n_bytes"), limit)
