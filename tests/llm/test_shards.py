"""Shards: every row once, none over the limit, no needless split."""

from collections import defaultdict

from pyspark.sql import functions as F

from millstream.llm.shards import assign_shards, document_shards, write_shards


def test_shards_fit_and_split_only_when_needed(spark, medium):
    limit = 100_000
    rows = document_shards(spark, medium, limit).collect()
    assert len(rows) == spark.read.parquet(f"{medium}/documents.parquet").count()
    held = defaultdict(int)
    for r in rows:
        held[r.shard] += r.n_bytes
        assert len(r.shard) == r.shard_depth
    assert all(held[r.shard] == r.shard_bytes and (r.shard_bytes <= limit or r.shard_rows == 1) for r in rows)
    names = sorted(held)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    for name in names:  # a shard exists because all that shares its parent's bits was too large
        if name:
            assert sum(v for k, v in held.items() if k.startswith(name[:-1])) > limit


def test_hot_keys_nulls_and_large_rows(spark):
    rows = [(7, 10)] * 500 + [(None, None), (None, 5), (1, 5000)]
    df = spark.createDataFrame(rows, "k long, size long").withColumn("shard", F.lit("own"))
    got = assign_shards(df, F.col("k"), F.col("size"), 1000).collect()
    assert sorted((r.k or 0, r["size"] or 0) for r in got) == sorted((k or 0, s or 0) for k, s in rows)
    assert all(r.shard_bytes <= 1000 or r.shard_rows == 1 for r in got)
    assert assign_shards(df.limit(0), F.col("k"), F.col("size"), 10).collect() == []
    assert {r.shard for r in assign_shards(df, F.col("k"), F.col("size"), 10**9).collect()} == {""}


def test_written_shards_read_back(spark, small, tmp_path):
    rows = document_shards(spark, small, 50_000)
    write_shards(rows, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows.count()
