"""Replacing files of an hour-partitioned table while a stream goes on appending to it.

A stream's file sink lists the files it committed, and readers of its folder see no others. So
rewritten files lie beside them, in a folder of their own for each rewrite, under ``_rewrites`` in
the table's folder. A log there names the files that a rewrite adds and those that they replace.
Each rewrite adds one file to the log, at its very end: until then its files don't count, and from
then on the replaced ones don't. An interrupted rewrite therefore changes nothing.

:func:`current_rows` reads the table as the log has it. Replaced files stay in place, where older
readers and streams may still need them; :func:`replaced_files` lists them for whoever looks
after the storage. One rewrite may run at a time.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millstream.schemas import PARTS
from millstream.sources.tables import read_table, table_exists

#: Two files of an hour that are smaller than this together are worth merging.
TARGET_BYTES = 128 * 1024 * 1024

_FILE = T.StructType([T.StructField("file", T.StringType()), T.StructField("length", T.LongType())])
_LOG = T.StructType([*_FILE.fields, T.StructField("replaced", T.BooleanType())])


def _log_path(path: str) -> str:
    return f"{path.rstrip('/')}/_rewrites/log"


def _data_path(path: str) -> str:
    return f"{path.rstrip('/')}/_rewrites/data"


def _listed(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """The data files in a partitioned folder: name from the hour folders on, and length. None is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    name = F.substring_index("path", "/", -len(PARTS) - 1)
    return files.where(name.startswith(f"{PARTS[0]}=") & name.endswith(".parquet")).select(
        F.concat(F.lit(prefix), name).alias("file"), "length"
    )


def _with_hour(files: DataFrame) -> DataFrame:
    """Add ``hour_folder``, the partition that a file belongs to."""
    return files.withColumn("hour_folder", F.regexp_extract("file", f"({PARTS[0]}=.*)/", 1))


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.schema(_LOG).parquet(_log_path(path)) if table_exists(spark, _log_path(path)) else None


def live_files(spark: SparkSession, path: str) -> DataFrame:
    """Name and length of the files that hold the table's rows now."""
    # The files of rewrites start with an underscore folder, which listings of the table leave out.
    files, log = _listed(spark, path), _log(spark, path)
    if log is None:
        return files
    added, replaced = log.where("NOT replaced"), log.where("replaced")
    return files.unionByName(added.select("file", "length")).join(replaced, "file", "left_anti")


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """Paths of files that no longer count, so that they can be removed from the storage."""
    log = _log(spark, path)
    if log is None:
        return spark.createDataFrame([], "path string")
    folder = F.when(F.col("file").startswith("run="), _data_path(path)).otherwise(path.rstrip("/"))
    return log.where("replaced").select(F.concat_ws("/", folder, "file").alias("path"))


def _rows_of(spark: SparkSession, path: str, files: list[str], schema: T.StructType) -> DataFrame:
    """The rows of some files, each with a number, ``_spread``, that stays the same when a task is repeated."""
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("_spread")
    rows = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("_spread", T.LongType())]))
    for folder, rewritten in ((path.rstrip("/"), False), (_data_path(path), True)):
        own = [f"{folder}/{name}" for name in files if name.startswith("run=") == rewritten]
        if own:
            read = spark.read.schema(schema).option("basePath", folder).parquet(*own)
            rows = rows.unionByName(read.select(*schema.fieldNames(), place))
    return rows


def current_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows, from rewritten files where there are any.

    The files are listed in the driver, as for every table that Spark reads.
    """
    if not table_exists(spark, _log_path(path)):
        return read_table(spark, path, schema)
    return _rows_of(spark, path, [r.file for r in live_files(spark, path).collect()], schema).drop("_spread")


def _replace(spark: SparkSession, path: str, old: DataFrame, rows: DataFrame) -> None:
    """Let ``rows``, already dealt to tasks, take the place of the ``old`` files."""
    run = f"run=r{uuid.uuid4().hex}"
    rows.write.partitionBy(*PARTS).parquet(f"{_data_path(path)}/{run}")
    new = _listed(spark, f"{_data_path(path)}/{run}", f"{run}/")
    entries = new.withColumn("replaced", F.lit(False)).unionByName(old.select("file", "length").withColumn("replaced", F.lit(True)))
    # A single file, so that it appears as a whole or not at all.
    entries.coalesce(1).write.mode("append").parquet(_log_path(path))


def _crowded(files: DataFrame, target_bytes: int) -> DataFrame:
    """The files to merge, with the number of files that their hour's rows should fill.

    They are the small files of each hour in which two files together are below the target.
    """
    sizes = F.sort_array(F.collect_list("length"))
    small = F.sum(F.when(F.col("length") < target_bytes, F.col("length")))
    hours = _with_hour(files).groupBy("hour_folder").agg(sizes.alias("sizes"), small.alias("small"))
    hours = hours.where((F.size("sizes") > 1) & (F.get("sizes", F.lit(0)) + F.get("sizes", F.lit(1)) < target_bytes))
    fills = F.greatest(F.lit(1), F.floor(F.col("small") / target_bytes)).cast("int")
    return _with_hour(files).where(F.col("length") < target_bytes).join(hours.select("hour_folder", fills.alias("fills")), "hour_folder")


def compact(spark: SparkSession, path: str, schema: T.StructType, target_bytes: int = TARGET_BYTES) -> tuple[int, int]:
    """Merge small files until no hour has two that are below ``target_bytes`` together.

    Returns the numbers of files before and after. Hours that are in order are left alone, so a
    second run writes nothing. Rows keep their values and number, also those of the null hour.
    """
    before = live_files(spark, path).count()
    while True:
        # Every pass leaves fewer files; another one is needed only where merged rows take much less room.
        crowded = _crowded(live_files(spark, path), target_bytes).collect()
        if not crowded:
            return before, live_files(spark, path).count()
        old = spark.createDataFrame([(r.file, r.length) for r in crowded], _FILE)
        # Only hours that fill several files need to be dealt to several tasks.
        most = {r.hour_folder: r.fills for r in crowded}
        shared = [(*_hour_of(folder), fills) for folder, fills in most.items() if fills > 1]
        rows = _rows_of(spark, path, [r.file for r in crowded], schema)
        part = F.lit(0)
        if shared:
            fields = [*(schema[p] for p in PARTS), T.StructField("_fills", T.IntegerType())]
            table = spark.createDataFrame(shared, T.StructType(fields)).alias("h")
            rows = rows.alias("r").join(F.broadcast(table), _same_hour("r", "h"), "left").select("r.*", "_fills")
            part = F.pmod("_spread", F.coalesce("_fills", F.lit(1)))
        dealt = rows.withColumn("_part", part).repartition(sum(most.values()), *PARTS, "_part")
        _replace(spark, path, old, dealt.select(*schema.fieldNames()))


def _hour_of(folder: str) -> list[int | None]:
    values = [segment.split("=", 1)[1] for segment in folder.split("/")]
    return [int(v) if v.isdigit() else None for v in values]


def _same_hour(left: str, right: str) -> F.Column:
    same = F.lit(True)
    for p in PARTS:
        same = same & F.col(f"{left}.{p}").eqNullSafe(F.col(f"{right}.{p}"))
    return same


def remove_rows(spark: SparkSession, path: str, schema: T.StructType, old: F.Column, key: str, held: DataFrame) -> int:
    """Remove the rows that are ``old`` and whose ``key`` is in ``held``; return their number.

    Only hours that lose a row are rewritten. Rows without a key, or for which ``old`` is null, stay.
    """
    held = held.select(key).where(F.col(key).isNotNull())
    candidate = F.coalesce(old & F.col(key).isNotNull(), F.lit(False))
    leaving = current_rows(spark, path, schema).where(candidate).join(held, key, "left_semi")
    # One row for each hour of the table at most.
    hours = leaving.groupBy(*PARTS).count().collect()
    if not hours:
        return 0
    losing = {tuple(h[p] for p in PARTS) for h in hours}
    files = [r for r in _with_hour(live_files(spark, path)).collect() if tuple(_hour_of(r.hour_folder)) in losing]
    rows = _rows_of(spark, path, [r.file for r in files], schema).drop("_spread")
    kept = rows.where(~candidate).unionByName(rows.where(candidate).join(held, key, "left_anti").select(*rows.columns))
    _replace(spark, path, spark.createDataFrame([(r.file, r.length) for r in files], _FILE), kept.hint("rebalance", *PARTS))
    return sum(h["count"] for h in hours)
