"""Partitioned Parquet tables: read, create, append and upsert.

Tables are addressed by path. Writes are partitioned by hour
(``year, month, day, hour``) and rebalanced so that a busy hour is split over
several files while quiet hours are coalesced.

Upserts (:func:`upsert`) replace whole rows by key and insert the rest. Only
the hour partitions that the source touches, or that hold a row the source
replaces, are rewritten, with dynamic partition overwrite. A table has a
single writer, and an upsert is not atomic across partitions: a failed run
can be repeated, since upserts are idempotent.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millstream.schemas import PARTS
from millstream.sources import key_index


def table_path(tables: str, name: str) -> str:
    """Path of table ``name`` in a folder holding ``<name>.parquet`` tables."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables, name))


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Current contents of a table with every column it has.

    A declared schema skips the search for columns and reads only its own.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    elif fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """These columns of a table that a stream maintains; no rows if none were written yet."""
    if table_exists(spark, path):
        return read_table(spark, path, schema).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def full_schema(
    spark: SparkSession, path: str, declared: T.StructType | None = None, fmt: str = "parquet"
) -> T.StructType:
    """The declared columns of a table, then those that earlier writes added."""
    stored = read_table(spark, path, fmt=fmt).schema
    fields = list(declared.fields) if declared is not None else []
    names = {f.name for f in fields}
    return T.StructType([*fields, *(f for f in stored.fields if f.name not in names)])


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a readable table exists at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def _sized_for_write(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    # Rebalance by hour: adaptive execution splits busy hours over several
    # tasks and merges quiet ones, so files stay near the advisory size.
    return df.hint("rebalance", *parts) if parts else df


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    parts: Sequence[str] = PARTS,
    fmt: str = "parquet",
    merge_schema: bool = False,
) -> None:
    """Create, replace (``overwrite``) or extend (``append``) a partitioned table."""
    writer = _sized_for_write(df, parts).write.format(fmt).mode(mode)
    if merge_schema:
        writer = writer.option("mergeSchema", "true")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(path)


def _partition_dir(path: str, parts: Sequence[str], values: Sequence) -> str:
    segments = [
        f"{p}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for p, v in zip(parts, values)
    ]
    return "/".join([path.rstrip("/"), *segments])


def upsert(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    parts: Sequence[str] = PARTS,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    rows_move: bool | None = None,
) -> None:
    """Upsert ``source`` into the partitioned table at ``path`` by ``keys``.

    Target rows whose keys equal a source row's are replaced whole, even when
    the source row lies in another partition; all other target rows stay,
    including rows with null keys (null never equals anything). Source keys
    must be unique. New source columns are added to the table; replaced rows
    keep their values in columns that the source doesn't have. A partition
    that loses all its rows is emptied. Tables in formats with a ``MERGE`` of
    their own are refused: their files must not be rewritten from outside.

    ``rows_move=False`` states that a key's partition never changes (the
    partition columns derive from the key); by default that is assumed only
    when the key contains the partition columns. Where rows with a single key
    column may move, an index of the stored keys names the partitions to look
    in (see :mod:`millstream.sources.key_index`); the first upsert builds it.
    """
    if fmt != "parquet":
        raise ValueError(f"use MERGE to upsert into a {fmt} table")
    keys = list(keys)
    parts = list(parts)
    schema = full_schema(spark, path, schema, fmt)
    target = read_table(spark, path, schema, fmt)
    source_keys = source.select(*keys).where(
        F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False)
    ) if len(keys) > 1 else source.select(*keys).where(F.col(keys[0]).isNotNull())

    if rows_move is None:
        rows_move = not set(parts) <= set(keys)
    source_parts = source.select(*parts).distinct()
    vacated: list[tuple] = []
    vacated_parts = None
    touched = source_parts
    if rows_move:
        # A replaced row may live in another partition than its new version.
        # Partitions that only lose rows are few; list them.
        if len(keys) == 1:
            ensure_index(spark, path, keys[0], parts)
            named = key_index.hours_of_keys(keyed(source, keys[0], parts), path)
            elsewhere = named.join(source_parts, parts, "left_anti").persist()
            held = key_index.really_held(keyed(target, keys[0], parts), elsewhere)
        else:
            held = target.select(*keys, *parts).join(source_keys, keys, "left_semi")
        moved_from = held.select(*parts).distinct().join(source_parts, parts, "left_anti")
        vacated = [tuple(r) for r in moved_from.collect()]
        if len(keys) == 1:
            elsewhere.unpersist()
            key_index.add_entries(keyed(source, keys[0], parts), path)
        if vacated:
            vacated_parts = spark.createDataFrame(vacated, source_parts.schema)
            touched = source_parts.unionByName(vacated_parts)

    # The touched partitions number at most the hours in the source plus the
    # hours holding replaced rows: a small table, and broadcasting it lets
    # dynamic partition pruning skip every other partition of the target.
    held = target.join(F.broadcast(touched), parts, "left_semi")
    kept = held.join(source_keys, keys, "left_anti")
    kept_columns = [c for c in target.columns if c not in source.columns]
    if kept_columns:
        source = source.join(held.select(*keys, *kept_columns), keys, "left")
    new_contents = kept.unionByName(source, allowMissingColumns=True)
    new_contents = new_contents.select(*dict.fromkeys([*schema.fieldNames(), *source.columns]))

    # A partition that received source rows keeps them; only a vacated one
    # can end up empty, and Spark's dynamic overwrite leaves a partition it
    # writes nothing to alone, so those are found first and emptied after.
    emptied: list[tuple] = []
    if vacated:
        still_held = {
            tuple(r)
            for r in kept.join(F.broadcast(vacated_parts), parts, "left_semi")
            .select(*parts)
            .distinct()
            .collect()
        }
        emptied = [v for v in vacated if v not in still_held]
    # Dynamic overwrite reads the old contents before it commits the new
    # files, so the target can be rewritten directly.
    _overwrite_partitions(new_contents, path, parts, fmt)
    if emptied:
        empty = spark.createDataFrame([], new_contents.drop(*parts).schema)
        for values in emptied:
            empty.write.format(fmt).mode("overwrite").save(_partition_dir(path, parts, values))


def keyed(df: DataFrame, key: str, parts: Sequence[str] = PARTS) -> DataFrame:
    """``key`` and the partition columns of the rows that have a key, as the key index takes them."""
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), *parts)


def ensure_index(spark: SparkSession, path: str, key: str, parts: Sequence[str] = PARTS) -> None:
    """Index the keys of a table that has no index yet."""
    if not table_exists(spark, key_index.index_path(path)):
        key_index.build_index(keyed(read_table(spark, path), key, parts), path)


def _overwrite_partitions(df: DataFrame, path: str, parts: Sequence[str], fmt: str) -> None:
    """Replace exactly the partitions ``df`` holds rows for."""
    (
        _sized_for_write(df, parts)
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .save(path)
    )


def create_or_upsert(
    spark: SparkSession,
    path: str,
    source: DataFrame,
    keys: Sequence[str],
    parts: Sequence[str] = PARTS,
    schema: T.StructType | None = None,
    create_mode: str = "overwrite",
    fmt: str = "parquet",
    rows_move: bool | None = None,
    whole_parts: bool = False,
) -> bool:
    """Create the table from ``source`` when missing, otherwise upsert into it.

    ``whole_parts=True`` states that ``source`` holds every row of its partitions and that no
    key moves: these partitions are replaced without reading them. Returns True when the table
    was created.
    """
    if table_exists(spark, path, fmt):
        if whole_parts:
            _overwrite_partitions(source, path, parts, fmt)
            return False
        upsert(spark, path, source, keys, parts, schema, fmt, rows_move)
        return False
    write_table(source, path, create_mode, parts, fmt, merge_schema=create_mode == "append")
    return True
